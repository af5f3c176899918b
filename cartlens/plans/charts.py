"""Chart data: report previews, shares and bar labels.

The charts themselves are drawn by whatever tool reads these small tables;
what Spark computes is the data behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import column_total, ratio_percent, share_label, value_label
from cartlens.plans import reports
from cartlens.sources.tables import BasketTables

PREVIEW_ROWS = 20


def preview(report: DataFrame, *order: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` rows of a report in its sort order (nulls first).

    Planned as a top-k (each task keeps its best ``rows`` rows), so a preview
    never sorts the whole report.
    """
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(rows)


def run_report_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 rows of report 4 (department winners) in report order."""
    return preview(reports.run_top_reordered_products(spark, root), "Department_Name", "Product_Name")


REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({reports.TOP_REORDERED_PRODUCTS_SQL}) w
ORDER BY Department_Name NULLS FIRST, Product_Name NULLS FIRST
LIMIT {PREVIEW_ROWS}
"""


def weekday_order_share(orders: DataFrame) -> DataFrame:
    """Each weekday code's share of all counted orders, with a pie label.

    The total is a scalar subquery over report 2, so the share needs no
    cross join and no single-partition window.
    """
    counts = reports.orders_per_weekday(orders)
    counts = counts.withColumn("_total", column_total(counts, "Orders_Count"))
    total = F.col("_total")
    return counts.select(
        "Day_Of_Week",
        "Orders_Count",
        ratio_percent(F.col("Orders_Count"), total).alias("Percentage"),
        share_label(F.col("Orders_Count"), total).alias("Label"),
    ).orderBy("Day_Of_Week")


def run_weekday_order_share(spark: SparkSession, root: str) -> DataFrame:
    return weekday_order_share(BasketTables.from_parquet(spark, root).orders)


WEEKDAY_ORDER_SHARE_SQL = f"""
WITH c AS ({reports.ORDERS_PER_WEEKDAY_SQL}), t AS (SELECT sum(Orders_Count) AS total FROM c)
SELECT Day_Of_Week, Orders_Count,
       CAST(Orders_Count AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS Percentage,
       printf('%d.%d%%\n(%d )', (2000 * Orders_Count + total) // (2 * total) // 10,
              (2000 * Orders_Count + total) // (2 * total) % 10, Orders_Count) AS Label
FROM c, t
ORDER BY Day_Of_Week
"""


def department_count_labels(departments: DataFrame, products: DataFrame) -> DataFrame:
    """Report 1 with a text label per bar: the count as plain digits."""
    counts = reports.products_per_department(departments, products)
    return counts.withColumn("Label", value_label(F.col("Products_Count")))


def run_department_count_labels(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return department_count_labels(t.departments, t.products)


DEPARTMENT_COUNT_LABELS_SQL = f"""
SELECT Department_Name, Products_Count, CAST(Products_Count AS VARCHAR) AS Label
FROM ({reports.PRODUCTS_PER_DEPARTMENT_SQL}) c
ORDER BY Department_Name NULLS FIRST
"""
