"""Which products the same users buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.behaviour import EVENTS_SQL
from tidepool.session import work_dir
from tidepool.sinks.files import read_result, write_result
from tidepool.sources.tables import read_table

#: Products of one user that a task pairs with all others of that user.
PRODUCTS_PER_TASK = 1000


def common_buyers(baskets: DataFrame, per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """Pairs of products and how many users have both.

    baskets: distinct ``user_id`` and ``product``.  A user with very many
    products, such as a test account, is split over tasks.
    """
    many = baskets.groupBy("user_id").agg(F.ceil(F.count("*") / per_task).alias("slots"), F.count("*").alias("products"))
    sized = baskets.join(many.where("products > 1"), "user_id")
    one = sized.select("user_id", F.pmod(F.xxhash64("product"), F.col("slots")).alias("slot"), F.col("product").alias("product_a"))
    other = sized.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"), F.col("product").alias("product_b"))
    pairs = one.join(other, ["user_id", "slot"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("users"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products with common buyers, and how much more often than chance they are bought by the same user.

    A user counts once per product, however often they bought it.  A lift of 1
    is what independent purchases would give.
    """
    bought = F.lower(F.trim("event_type")) == "purchase"
    purchases = read_table(spark, root, "behaviour_events").where(bought & F.col("user_id").isNotNull() & F.col("product").isNotNull())
    out = work_dir(spark, "products_bought_together")
    distinct = purchases.select("user_id", "product").distinct()
    write_result(distinct, f"{out}/baskets")
    baskets = read_result(spark, f"{out}/baskets", distinct.schema)
    buyers = baskets.groupBy("product").agg(F.count("*").alias("buyers"))
    everyone = baskets.select(F.countDistinct("user_id")).scalar()
    pairs = common_buyers(baskets)
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"product_{side}")
    lift = F.col("users") * everyone / (F.col("buyers_a") * F.col("buyers_b"))
    return pairs.select("product_a", "product_b", "users", lift.alias("lift"))


# Result SQL for DuckDB over the same tables; the tests compare the job with it.

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, product FROM ({EVENTS_SQL})
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, COUNT(*) AS buyers FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS users
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product < y.product GROUP BY ALL)
SELECT product_a, product_b, users, users * (SELECT COUNT(DISTINCT user_id) FROM b) / (na.buyers * nb.buyers) AS lift
FROM p JOIN n na ON na.product = product_a JOIN n nb ON nb.product = product_b
"""
