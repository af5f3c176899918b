"""Reorder rates per product, department, aisle, cart position and user.

Lines are first reduced to (lines, reorders) per product id or order id, a
partial aggregate that a hot product or a heavy user cannot skew, and only
then joined to the small mapping tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.aggregates import flag_counts, rate
from cartlens.operators.relations import order_users, product_aisles, product_departments
from cartlens.sources.tables import BasketTables


def _flag_sums(lines: DataFrame, key: str) -> DataFrame:
    valid = lines.where(F.col("reordered").isin(0, 1))
    return valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("reordered").cast("long")).alias("reorders")
    )


def _regroup(per_key: DataFrame, mapping: DataFrame, key: str, group: str) -> DataFrame:
    joined = per_key.join(mapping, key, "inner")
    summed = joined.groupBy(group).agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("reorders").cast("long").alias("reorders")
    )
    return summed


def reorder_rate_per_product(lines: DataFrame) -> DataFrame:
    """Per product id: lines with flag 0 or 1, reorders and their ratio."""
    return flag_counts(lines, "product_id")


def run_reorder_rate_per_product(spark: SparkSession, root: str) -> DataFrame:
    return reorder_rate_per_product(BasketTables.from_parquet(spark, root).order_products)


REORDER_RATE_PER_PRODUCT_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(reordered) AS BIGINT) AS reorders,
       CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM order_products WHERE reordered IN (0, 1) GROUP BY product_id
"""


def reorder_rate_per_department(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per department id: its lines (once per distinct department of the product)."""
    summed = _regroup(_flag_sums(lines, "product_id"), product_departments(departments, products), "product_id", "department_id")
    named = summed.join(departments.select("department_id", "department"), "department_id", "inner")
    return named.select(
        "department_id", "department", "lines", "reorders", rate(F.col("reorders"), F.col("lines")).alias("reorder_rate")
    )


def run_reorder_rate_per_department(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return reorder_rate_per_department(t.departments, t.products, t.order_products)


REORDER_RATE_PER_DEPARTMENT_SQL = """
WITH m AS (SELECT DISTINCT p.product_id, p.department_id FROM products p
           WHERE p.department_id IN (SELECT department_id FROM departments))
SELECT d.department_id, d.department, CAST(count(*) AS BIGINT) AS lines, CAST(sum(op.reordered) AS BIGINT) AS reorders,
       CAST(sum(op.reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM order_products op JOIN m ON op.product_id = m.product_id JOIN departments d ON d.department_id = m.department_id
WHERE op.reordered IN (0, 1)
GROUP BY d.department_id, d.department
"""


def reorder_rate_per_aisle(aisles: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per aisle id: its lines (once per distinct aisle of the product)."""
    summed = _regroup(_flag_sums(lines, "product_id"), product_aisles(products, aisles), "product_id", "aisle_id")
    named = summed.join(aisles.select("aisle_id", "aisle"), "aisle_id", "inner")
    return named.select(
        "aisle_id", "aisle", "lines", "reorders", rate(F.col("reorders"), F.col("lines")).alias("reorder_rate")
    )


def run_reorder_rate_per_aisle(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return reorder_rate_per_aisle(t.aisles, t.products, t.order_products)


REORDER_RATE_PER_AISLE_SQL = """
WITH m AS (SELECT DISTINCT p.product_id, p.aisle_id FROM products p
           WHERE p.aisle_id IN (SELECT aisle_id FROM aisles))
SELECT a.aisle_id, a.aisle, CAST(count(*) AS BIGINT) AS lines, CAST(sum(op.reordered) AS BIGINT) AS reorders,
       CAST(sum(op.reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM order_products op JOIN m ON op.product_id = m.product_id JOIN aisles a ON a.aisle_id = m.aisle_id
WHERE op.reordered IN (0, 1)
GROUP BY a.aisle_id, a.aisle
"""


def reorder_rate_by_cart_position(lines: DataFrame) -> DataFrame:
    """Per cart position: lines with flag 0 or 1, reorders and their ratio."""
    return flag_counts(lines.where(F.col("add_to_cart_order").isNotNull()), "add_to_cart_order")


def run_reorder_rate_by_cart_position(spark: SparkSession, root: str) -> DataFrame:
    return reorder_rate_by_cart_position(BasketTables.from_parquet(spark, root).order_products)


REORDER_RATE_BY_CART_POSITION_SQL = """
SELECT add_to_cart_order, CAST(count(*) AS BIGINT) AS lines, CAST(sum(reordered) AS BIGINT) AS reorders,
       CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM order_products WHERE add_to_cart_order IS NOT NULL AND reordered IN (0, 1) GROUP BY add_to_cart_order
"""


def user_reorder_ratio(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user: lines with flag 0 or 1 in their orders, reorders and ratio."""
    summed = _regroup(_flag_sums(lines, "order_id"), order_users(orders), "order_id", "user_id")
    return summed.withColumn("reorder_ratio", rate(F.col("reorders"), F.col("lines")))


def run_user_reorder_ratio(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return user_reorder_ratio(t.orders, t.order_products)


USER_REORDER_RATIO_SQL = """
WITH m AS (SELECT DISTINCT order_id, user_id FROM shop_orders)
SELECT m.user_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(op.reordered) AS BIGINT) AS reorders,
       CAST(sum(op.reordered) AS DOUBLE) / count(*) AS reorder_ratio
FROM order_products op JOIN m ON op.order_id = m.order_id
WHERE op.reordered IN (0, 1)
GROUP BY m.user_id
"""
