"""What the delivered feeds say over time: catalogue versions and differences from stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.operators.sequences import previous_value
from cartlens.session import new_run_dir
from cartlens.sources import feeds
from cartlens.sources.tables import read_table

PRODUCT_VALUES = ["product_name", "aisle_id", "department_id"]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def product_versions(feed_lines: DataFrame) -> DataFrame:
    """Every version of each product in order of delivery (file name, then line number).

    A line starts a version if it is the product's first or any value differs
    from the product's line before it.  Lines that break the schema are left out.
    The lines of a product that is delivered very often are compared in many
    tasks; only those that start a version are numbered together.
    """
    delivered = Window.partitionBy("product_id").orderBy("file_name", "line_no")
    good = feeds.validate_feed(feed_lines.where(F.col("file_name").startswith("products/")), "products").where("reason IS NULL")
    lines = good.select("product_id", "file_name", "line_no", F.struct(*PRODUCT_VALUES).alias("values"))
    starts = previous_value(lines, "product_id", ["file_name", "line_no"], "values", "before").where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("values"))
    )
    return starts.select(
        "product_id",
        F.row_number().over(delivered).alias("version"),
        "values.*",
        "file_name",
        "line_no",
        F.lead("line_no").over(delivered).isNull().alias("is_current"),
    )


def write_product_catalogue(feed_lines: DataFrame, output_root: str) -> DataFrame:
    """Write ``product_history`` and ``products`` (current versions) under ``output_root``; return the history.

    Both tables follow from the feeds alone, so a rerun replaces them with equal ones.
    """
    spark, history = feed_lines.sparkSession, f"{output_root}/product_history"
    product_versions(feed_lines).write.mode("overwrite").parquet(history)
    versions = spark.read.parquet(history)
    versions.where("is_current").select("product_id", *PRODUCT_VALUES).write.mode("overwrite").parquet(f"{output_root}/products")
    return versions


def run_product_catalogue_history(spark: SparkSession, root: str) -> DataFrame:
    return write_product_catalogue(read_table(spark, root, "feed_lines"), new_run_dir(spark, "catalogue"))


PRODUCT_CATALOGUE_HISTORY_SQL = f"""
WITH good AS (
  SELECT * FROM ({feeds.CSV_SCAN_PRODUCTS_SQL})
  WHERE (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM ({feeds.VALIDATE_FEED_ROWS_SQL}))),
placed AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_name, line_no) AS n FROM good),
starts AS (
  SELECT a.* FROM placed a LEFT JOIN placed b ON a.product_id = b.product_id AND a.n = b.n + 1
  WHERE b.n IS NULL OR a.product_name IS DISTINCT FROM b.product_name
     OR a.aisle_id IS DISTINCT FROM b.aisle_id OR a.department_id IS DISTINCT FROM b.department_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY n) AS INTEGER) AS version,
       product_name, aisle_id, department_id, file_name, line_no,
       n = max(n) OVER (PARTITION BY product_id) AS is_current
FROM starts
"""


def differing_orders(order_products: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Orders whose delivered lines are not the stored ones, repeated lines counted each time.

    Equal lines are counted before anything is shuffled.
    """
    own = feed_lines.where(F.col("file_name").startswith("order_products/"))
    delivered = feeds.parse_feed(own, "order_products", keep_position=False).where(F.col("order_id").isNotNull())
    lines = delivered.select(*LINE_COLUMNS, F.lit(1).alias("fed")).unionByName(
        order_products.where(F.col("order_id").isNotNull()).select(*LINE_COLUMNS, F.lit(0).alias("fed"))
    )
    counts = lines.groupBy(*LINE_COLUMNS).agg(
        F.sum("fed").alias("fed"), F.sum(1 - F.col("fed")).alias("held")
    )
    surplus = F.col("fed") - F.col("held")
    sums = counts.groupBy("order_id").agg(
        F.sum("fed").alias("delivered"),
        F.sum("held").alias("stored"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("only_delivered"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("only_stored"),
    )
    return sums.where("delivered > 0 AND only_delivered + only_stored > 0")


def run_reconcile_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return differing_orders(read_table(spark, root, "order_products"), read_table(spark, root, "feed_lines"))


RECONCILE_ORDER_LINES_SQL = f"""
WITH d AS (SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS n
           FROM ({feeds.CSV_SCAN_ORDER_LINES_SQL}) WHERE order_id IS NOT NULL GROUP BY ALL),
s AS (SELECT order_id, product_id, add_to_cart_order, reordered, count(*) AS n
      FROM order_products WHERE order_id IN (SELECT order_id FROM d) GROUP BY ALL),
m AS (SELECT coalesce(d.order_id, s.order_id) AS order_id, coalesce(d.n, 0) AS fed, coalesce(s.n, 0) AS held
      FROM d FULL JOIN s ON d.order_id = s.order_id AND d.product_id IS NOT DISTINCT FROM s.product_id
       AND d.add_to_cart_order IS NOT DISTINCT FROM s.add_to_cart_order AND d.reordered IS NOT DISTINCT FROM s.reordered)
SELECT order_id, CAST(sum(fed) AS BIGINT) AS delivered, CAST(sum(held) AS BIGINT) AS stored,
       CAST(sum(greatest(fed - held, 0)) AS BIGINT) AS only_delivered, CAST(sum(greatest(held - fed, 0)) AS BIGINT) AS only_stored
FROM m GROUP BY order_id HAVING sum(abs(fed - held)) > 0
"""
