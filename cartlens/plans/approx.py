"""Approximate and sampled answers for very large order histories.

Sketches replace exact distinct counts and quantiles where a few percent of
error buys a bounded, mergeable per-task state: HyperLogLog++ for distinct
counts and Greenwald-Khanna summaries for percentiles.  Heavy hitters are
counted exactly, which costs one row per task and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import ratio_percent
from cartlens.operators.aggregates import count_by_key
from cartlens.plans.reports import first_position_products, products_per_aisle
from cartlens.sources.tables import BasketTables

# Relative standard deviation asked of HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_first_in_cart_share(aisles: DataFrame, products: DataFrame, lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Report 5 with an estimated distinct count of first-position products."""
    firsts = products.select("product_id", "aisle_id").join(first_position_products(lines), "product_id", "left_semi")
    named = firsts.join(aisles.select("aisle_id", "aisle"), "aisle_id", "inner").join(
        products_per_aisle(products), "aisle_id", "inner"
    )
    shares = named.groupBy("aisle").agg(
        ratio_percent(F.approx_count_distinct("product_id", rsd), F.max("total_products")).alias("Percentage")
    )
    return shares.select(F.col("aisle").alias("Aisle_Name"), "Percentage").orderBy(F.col("Aisle_Name").asc_nulls_first())


def run_approx_first_in_cart_share(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return approx_first_in_cart_share(t.aisles, t.products, t.order_products)


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their share.

    Every task counts its own rows before the shuffle, so a product with very
    many lines sends one row per task.  The shares are exact.
    """
    total = lines.select(F.count(F.lit(1))).scalar()
    counted = count_by_key(lines, "product_id", name="lines")
    return counted.where(F.col("lines") >= F.lit(share) * total).select(
        "product_id", (F.col("lines") / total).cast("double").alias("share")
    )


def run_approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(BasketTables.from_parquet(spark, root).order_products)


APPROX_TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS lines FROM order_products GROUP BY product_id)
SELECT product_id, CAST(lines AS DOUBLE) / (SELECT count(*) FROM order_products) AS share
FROM c WHERE lines >= 0.01 * (SELECT count(*) FROM order_products)
"""


def basket_sizes_by_weekday(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_id, order_dow, basket_size) for orders with a valid weekday and lines."""
    sizes = count_by_key(lines.select("order_id"), "order_id", name="basket_size")
    days = orders.where(F.col("order_dow").between(0, 6)).select("order_id", "order_dow").distinct()
    return days.join(sizes, "order_id", "inner")


def approx_basket_size_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket size per weekday.

    ``accuracy`` bounds the rank error to 1 / accuracy of each weekday's
    count.
    """
    q = F.percentile_approx("basket_size", [0.5, 0.9, 0.99], accuracy)
    out = basket_sizes_by_weekday(orders, lines).groupBy("order_dow").agg(q.alias("q"))
    return out.select(
        F.col("order_dow").cast("int").alias("order_dow"),
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def run_approx_basket_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return approx_basket_size_quantiles(t.orders, t.order_products)


def approx_distinct_users_per_weekday(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct shoppers per valid weekday code."""
    valid = orders.where(F.col("order_dow").between(0, 6))
    return valid.groupBy(F.col("order_dow").cast("int").alias("order_dow")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


def run_approx_distinct_users_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_users_per_weekday(BasketTables.from_parquet(spark, root).orders)


def sample_order_lines(lines: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """A Bernoulli sample: each row kept independently with ``fraction``.

    Every task draws from its own generator seeded by ``seed`` and its
    partition, so the same seed over the same input files gives the same
    rows.
    """
    return lines.sample(withReplacement=False, fraction=fraction, seed=seed)


SAMPLE_SEED = 20260104


def run_sample_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return sample_order_lines(BasketTables.from_parquet(spark, root).order_products, SAMPLE_SEED)
