"""Data quality: orphan lines, exact re-sends and a per-column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import new_run_dir
from cartlens.sources.tables import BasketTables, written_once

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def _unknown_keys(lines: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of the lines that ``table`` does not hold.

    Written as an outer join of the two distinct key sets (rather than an
    anti-join, which the optimizer would push below the line-side distinct),
    so each side is reduced by a partial aggregate before any shuffle.  The
    result is stored, so that later joins know its size when they are planned.
    """
    used = lines.select(key).distinct()
    known = table.select(key).distinct().withColumn("_known", F.lit(True))
    return written_once(used.join(known, key, "left").where(F.col("_known").isNull()).select(key), "unknown-keys")


def orphan_order_lines(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines whose product or order is unknown, flagged by what is missing.

    The unknown keys are found first on the distinct key sets (small next to
    the lines); the lines then meet only those few keys, which the planner
    can broadcast by their measured size, so the large and skewed line table
    is not shuffled by product or by order.
    """
    unknown_products = _unknown_keys(lines, products, "product_id").withColumn("missing_product", F.lit(True))
    unknown_orders = _unknown_keys(lines, orders, "order_id").withColumn("missing_order", F.lit(True))
    flagged = lines.select(*LINE_COLUMNS).join(unknown_products, "product_id", "left").join(
        unknown_orders, "order_id", "left"
    )
    return flagged.where(F.col("missing_product") | F.col("missing_order")).select(
        *LINE_COLUMNS,
        F.coalesce("missing_product", F.lit(False)).alias("missing_product"),
        F.coalesce("missing_order", F.lit(False)).alias("missing_order"),
    )


def run_orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return orphan_order_lines(t.products, t.orders, t.order_products)


ORPHAN_ORDER_LINES_SQL = """
SELECT op.order_id, op.product_id, op.add_to_cart_order, op.reordered,
       NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = op.product_id) AS missing_product,
       NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = op.order_id) AS missing_order
FROM order_products op
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = op.product_id)
   OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = op.order_id)
"""


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact copies removed; nulls compare equal."""
    return lines.select(*LINE_COLUMNS).distinct()


def write_deduplicated_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the de-duplicated lines as a Parquet table at ``path`` and read it back."""
    dedupe_order_lines(lines).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def run_dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = BasketTables.from_parquet(spark, root).order_products
    return write_deduplicated_lines(lines, new_run_dir(spark, "dedupe_order_lines"))


DEDUPE_ORDER_LINES_SQL = """
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_products
"""


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows per column of ``df``.

    Each column is profiled by grouping on that column alone (a one-column
    scan with a partial aggregate), which gives its row count, null count and
    exact distinct count in one pass.  The number of distinct whole rows is a
    scalar subquery shared by every column of the table.
    """
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    parts = []
    for name in df.columns:
        grouped = df.groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.agg(
                F.sum("_n").cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col(name).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
                F.count(name).cast("long").alias("distinct_values"),
            ).select(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                "nulls",
                "distinct_values",
            )
        )
    profile = parts[0]
    for part in parts[1:]:
        profile = profile.unionByName(part)
    return profile.withColumn("repeated_rows", (F.col("rows") - distinct_rows).cast("long"))


def table_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """The per-column profile of every table in ``tables``."""
    profiles = [column_profile(name, df) for name, df in tables.items()]
    out = profiles[0]
    for part in profiles[1:]:
        out = out.unionByName(part)
    return out


def run_table_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return table_quality_summary(BasketTables.from_parquet(spark, root).as_dict())


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows "
        f"FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


TABLE_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("departments", ["department_id", "department"]),
        _profile_sql("aisles", ["aisle_id", "aisle"]),
        _profile_sql("products", ["product_id", "product_name", "aisle_id", "department_id"]),
        _profile_sql("shop_orders", ["order_id", "user_id", "order_dow", "order_hour_of_day", "placed_at"]),
        _profile_sql("order_products", LINE_COLUMNS),
    ]
)
