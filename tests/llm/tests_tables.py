"""Small stored tables for the tests of the corpus queries."""

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"


def write_documents(spark, root, rows):
    """Store rows as the table of documents, with a column that no query asks for."""
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'extra' as node", "1 as at")
    docs.write.mode("overwrite").parquet(f"{root}/documents.parquet")
    return root
