"""Order lifecycle jobs: payment timeouts, payment reconciliation and a SQL
group window between catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_dir
from tidepool.sources.tables import read_table


def order_timeouts(spark: SparkSession, root: str, limit_minutes: int = 15) -> DataFrame:
    """Orders with no payment within ``limit_minutes`` of creation, with
    their first payment after creation if any.

    Orders and their payments share the key ``order_id``; the join is a
    co-partitioned equi-join with no hot key (an order has few events)."""
    ev = read_table(spark, root, "order_events")
    creates = ev.where(F.col("kind") == "create").groupBy("order_id").agg(
        F.min(F.struct("ts", "event_id", "user_id")).alias("_c")
    ).select("order_id", F.col("_c.user_id").alias("user_id"), F.col("_c.ts").alias("created_ts"))
    creates = creates.withColumn("deadline", F.col("created_ts") + F.expr(f"INTERVAL {int(limit_minutes)} MINUTES"))
    pays = ev.where(F.col("kind") == "pay").select("order_id", F.col("ts").alias("pay_ts"))
    j = creates.join(pays, "order_id", "left")
    after = F.col("pay_ts") >= F.col("created_ts")
    per_order = j.groupBy("order_id", "user_id", "created_ts", "deadline").agg(
        F.min(F.when(after, F.col("pay_ts"))).alias("paid_ts"),
        F.max(F.coalesce(after & (F.col("pay_ts") <= F.col("deadline")), F.lit(False))).alias("_in_time"),
    )
    return per_order.where(~F.col("_in_time")).select("order_id", "user_id", "created_ts", "deadline", "paid_ts")


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments matched to provider receipts by transaction id, with a
    status per transaction present on either side."""
    ev = read_table(spark, root, "order_events")
    pays = ev.where((F.col("kind") == "pay") & F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.min(F.struct("ts", "event_id", "amount")).alias("_p"), F.count(F.lit(1)).alias("pays"))
    rec = read_table(spark, root, "pay_receipts").groupBy("txn_id").agg(
        F.min(F.struct("ts", "receipt_id", "amount")).alias("_r"), F.count(F.lit(1)).alias("receipts"))
    j = pays.join(rec, "txn_id", "full_outer")
    pay_ts, rec_ts = F.col("_p.ts"), F.col("_r.ts")
    status = (
        F.when(F.col("_r").isNull(), "missing_receipt")
        .when(F.col("_p").isNull(), "unknown_receipt")
        .when((rec_ts < pay_ts - F.expr("INTERVAL 5 MINUTES")) | (rec_ts > pay_ts + F.expr("INTERVAL 1 HOUR")),
              "late_receipt")
        .when(F.col("_p.amount") != F.col("_r.amount"), "amount_mismatch")
        .otherwise("matched")
    )
    return j.select(
        "txn_id", status.alias("status"), F.col("_p.amount").alias("pay_amount"),
        F.col("_r.amount").alias("receipt_amount"), pay_ts.alias("pay_ts"), rec_ts.alias("receipt_ts"),
        F.coalesce("pays", F.lit(0)).alias("pays"), F.coalesce("receipts", F.lit(0)).alias("receipts"),
    )


def sql_catalog_group_window(spark: SparkSession, root: str, source: str = "tidepool_order_events",
                             target: str = "tidepool_order_hourly") -> DataFrame:
    """Register the order events as a catalog table, read it as a stream,
    aggregate in SQL over one-hour group windows and keep the result in a
    catalog table (rewritten whole each micro-batch from complete-mode
    state, so the table always holds final counts)."""
    base = work_dir(spark, "sql_catalog_group_window")
    spark.sql(f"DROP TABLE IF EXISTS {source}")
    read_table(spark, root, "order_events").write.mode("overwrite").option("path", f"{base}/source").saveAsTable(source)
    spark.readStream.table(source).createOrReplaceTempView("order_events_stream")
    agg = spark.sql(
        """
        SELECT window(ts, '1 hour') AS w, kind, COUNT(*) AS events, SUM(amount) AS amount_sum
        FROM order_events_stream GROUP BY window(ts, '1 hour'), kind
        """
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind", "events",
             "amount_sum")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("path", f"{base}/target").saveAsTable(target)

    q = (agg.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.table(target)


# Result SQL for DuckDB over the same tables; the tests compare each job with it.

ORDER_TIMEOUTS_SQL = """
WITH c AS (SELECT order_id, arg_min(user_id, (ts, event_id)) AS user_id, MIN(ts) AS created_ts
           FROM order_events WHERE kind = 'create' GROUP BY order_id),
p AS (SELECT c.*, c.created_ts + INTERVAL 15 MINUTE AS deadline,
             MIN(e.ts) FILTER (WHERE e.ts >= c.created_ts) AS paid_ts,
             COUNT(e.ts) FILTER (WHERE e.ts >= c.created_ts AND e.ts <= c.created_ts + INTERVAL 15 MINUTE) AS in_time
      FROM c LEFT JOIN order_events e ON e.order_id = c.order_id AND e.kind = 'pay'
      GROUP BY c.order_id, c.user_id, c.created_ts)
SELECT order_id, user_id, created_ts, deadline, paid_ts FROM p WHERE in_time = 0
"""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT txn_id, arg_min(amount, (ts, event_id)) AS pay_amount, MIN(ts) AS pay_ts, COUNT(*) AS pays
           FROM order_events WHERE kind = 'pay' AND txn_id IS NOT NULL GROUP BY txn_id),
r AS (SELECT txn_id, arg_min(amount, (ts, receipt_id)) AS receipt_amount, MIN(ts) AS receipt_ts, COUNT(*) AS receipts
      FROM pay_receipts GROUP BY txn_id)
SELECT COALESCE(p.txn_id, r.txn_id) AS txn_id,
       CASE WHEN r.txn_id IS NULL THEN 'missing_receipt'
            WHEN p.txn_id IS NULL THEN 'unknown_receipt'
            WHEN r.receipt_ts < p.pay_ts - INTERVAL 5 MINUTE OR r.receipt_ts > p.pay_ts + INTERVAL 1 HOUR
              THEN 'late_receipt'
            WHEN p.pay_amount <> r.receipt_amount THEN 'amount_mismatch'
            ELSE 'matched' END AS status,
       p.pay_amount, r.receipt_amount, p.pay_ts, r.receipt_ts,
       COALESCE(p.pays, 0) AS pays, COALESCE(r.receipts, 0) AS receipts
FROM p FULL OUTER JOIN r ON p.txn_id = r.txn_id
"""

SQL_CATALOG_GROUP_WINDOW_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(ts) / 3600) * 3600 + 3600) AS window_end, kind, COUNT(*) AS events,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS amount_sum
FROM order_events GROUP BY 1, 2, kind
"""
