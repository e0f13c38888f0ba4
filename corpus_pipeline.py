"""From raw documents to training tokens, in five stages.

STAGES lists them in order.  Each takes the documents that the stage before
kept and returns those it keeps, with the same columns; the last returns token
ids.  run() writes every stage's result and reads it back for the next one, so
a lost machine costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import contamination, languages, repeated_text, shingle_links, token_codec
from tidepool.llm.stages import Stages
from tidepool.session import table_path

#: Least probability of a document's language.
SURE_LANGUAGE = 0.5

#: Words in a row that count as a repeated passage.
PASSAGE_WORDS = 50


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents whose id is not in ``dropped``; those without an id stay.

    The ids are written first, so that Spark knows their size when it joins.
    """
    ids = Stages(spark, name).keep(dropped.select("doc_id").where("doc_id is not null").distinct())
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus has labels for."""
    found = languages.detect_languages(docs, languages.fit_languages(docs))
    unclear = (F.col("lang_pred") == languages.UNDETERMINED) | (F.col("score") < SURE_LANGUAGE)
    return _without(spark, docs, found.where(unclear), "known_language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = shingle_links.link_documents(docs, words=5, percent=80)
    return _without(spark, docs, groups.where("component_id <> doc_id"), "one_of_each_group")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeated_text.remove_repeats(docs, window=PASSAGE_WORDS, keep_layout=True, carry=others)
    changed = F.col("n_removed") > 0
    cut = cut.where(~changed | (F.col("n_removed") < F.col("n_words")))
    length = F.when(changed, F.char_length("kept")).otherwise(F.col("n_chars")) if "n_chars" in others else None
    columns = {"text": F.col("kept")} | ({"n_chars": length.cast(docs.schema["n_chars"].dataType)} if length is not None else {})
    return cut.select(*(columns.get(c, F.col(c)).alias(c) for c in docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = contamination.find_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(spark, docs, found, "without_benchmark_items")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, packed, and how many there are."""
    encoded = token_codec.encode_texts(docs, token_codec.default_ranks())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_items", without_benchmark_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    stages = Stages(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stages.keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
