"""The sales table: every order line once, with its user and date.

Later analyses read it instead of joining lines with orders again.  It is split
by date, so that a single date can be loaded anew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import new_run_dir
from cartlens.sources.releases import ReleasedTables
from cartlens.sources.tables import BasketTables, task_count, written_once

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
SALES_COLUMNS = ["order_id", "user_id", "order_date", "product_id", "add_to_cart_order", "reordered"]


def utc_date(time: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def dated_lines(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order lines with user_id, order_date and ``reason``, null for a sound line.

    Reasons, the first that applies: ``unknown_order``, ``undated_order`` and
    ``unknown_product``.  Lines meet their order before copies are removed, so
    both steps use one shuffle by order.
    """
    placed = orders.groupBy("order_id").agg(F.min(F.struct(F.col("placed_at").isNull(), "placed_at", "user_id")).alias("_order"))
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    dealt = lines.select(*LINE_COLUMNS).repartition(task_count(lines), "order_id")
    joined = dealt.join(placed, "order_id", "left").distinct().join(known.hint("shuffle_hash"), "product_id", "left")
    reason = (
        F.when(F.col("_order").isNull(), "unknown_order")
        .when(F.col("_order.placed_at").isNull(), "undated_order")
        .when(F.col("_known").isNull(), "unknown_product")
    )
    return joined.select(
        "order_id", "_order.user_id", utc_date("_order.placed_at").alias("order_date"), *LINE_COLUMNS[1:], reason.alias("reason")
    )


def build_sales_table(tables: BasketTables, output: str, day: date | None = None) -> ReleasedTables:
    """Load the tables ``sales`` and ``set_aside`` under ``output``, all dates or only ``day``.

    Both are released together.  Loading again replaces what it loads, so no
    line is added twice; loading one day leaves all others, and the lines
    without a date, as they are.
    """
    orders = tables.orders if day is None else tables.orders.where(utc_date("placed_at") == F.lit(day))
    checked = dated_lines(tables.products, orders, tables.order_products)
    if day is not None:
        checked = checked.where(F.col("order_date") == F.lit(day))
    checked = written_once(checked, "dated-lines")
    released = ReleasedTables(orders.sparkSession, output)
    released.publish(
        {
            "sales": checked.where(F.col("reason").isNull()).select(*SALES_COLUMNS),
            "set_aside": checked.where(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "reason"),
        },
        split_by="order_date",
        replaces=lambda value: day is None or value == day,
    )
    return released


def run_build_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales table of the tables under ``root`` into a new folder."""
    return build_sales_table(BasketTables.from_parquet(spark, root), new_run_dir(spark, "sales")).read("sales")


SALES_TABLE_SQL = """
SELECT DISTINCT l.order_id, o.user_id, CAST(timezone('UTC', o.placed_at) AS DATE) AS order_date,
       l.product_id, l.add_to_cart_order, l.reordered
FROM order_products l JOIN shop_orders o ON o.order_id = l.order_id AND o.placed_at IS NOT NULL
WHERE l.product_id IN (SELECT product_id FROM products)
"""
