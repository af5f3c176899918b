"""Building-block queries: the joins and groupings the reports are made of.

They are useful on their own (for example to feed a dashboard or a model)
and each one states its result as reference SQL below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import relations
from cartlens.operators.aggregates import count_by_key, count_distinct_by_key, distinct_rows, max_by_key
from cartlens.sources.tables import BasketTables


def run_department_products(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return relations.department_products(t.departments, t.products)


DEPARTMENT_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, d.department
FROM products p JOIN departments d ON p.department_id = d.department_id
"""


def run_department_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return relations.department_order_lines(t.departments, t.products, t.order_products)


DEPARTMENT_ORDER_LINES_SQL = """
SELECT op.order_id, op.product_id, op.add_to_cart_order, op.reordered,
       p.product_name, p.aisle_id, p.department_id, d.department
FROM order_products op
JOIN products p ON op.product_id = p.product_id
JOIN departments d ON p.department_id = d.department_id
"""


def run_aisle_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return relations.aisle_order_lines(t.aisles, t.products, t.order_products)


AISLE_ORDER_LINES_SQL = """
WITH totals AS (SELECT aisle_id, CAST(count(*) AS BIGINT) AS total_products FROM products GROUP BY aisle_id)
SELECT op.order_id, op.product_id, op.add_to_cart_order, op.reordered, a.aisle_id, a.aisle, t.total_products
FROM order_products op
JOIN products p ON op.product_id = p.product_id
JOIN aisles a ON p.aisle_id = a.aisle_id
JOIN totals t ON t.aisle_id = a.aisle_id
"""


def lines_per_cart_position(lines: DataFrame) -> DataFrame:
    """Order lines per cart position; a null position is its own group."""
    return count_by_key(lines.select("add_to_cart_order"), "add_to_cart_order", name="lines")


def run_lines_per_cart_position(spark: SparkSession, root: str) -> DataFrame:
    return lines_per_cart_position(BasketTables.from_parquet(spark, root).order_products)


LINES_PER_CART_POSITION_SQL = """
SELECT add_to_cart_order, CAST(count(*) AS BIGINT) AS lines FROM order_products GROUP BY add_to_cart_order
"""


def lines_per_position_and_flag(lines: DataFrame) -> DataFrame:
    """Order lines per (cart position, reorder flag); all values kept."""
    return count_by_key(
        lines.select("add_to_cart_order", "reordered"), "add_to_cart_order", "reordered", name="lines"
    )


def run_lines_per_position_and_flag(spark: SparkSession, root: str) -> DataFrame:
    return lines_per_position_and_flag(BasketTables.from_parquet(spark, root).order_products)


LINES_PER_POSITION_AND_FLAG_SQL = """
SELECT add_to_cart_order, reordered, CAST(count(*) AS BIGINT) AS lines
FROM order_products GROUP BY add_to_cart_order, reordered
"""


def distinct_department_product_names(products: DataFrame) -> DataFrame:
    """Distinct (department_id, product_name) pairs, compared byte for byte."""
    return distinct_rows(products, "department_id", "product_name")


def run_distinct_department_product_names(spark: SparkSession, root: str) -> DataFrame:
    return distinct_department_product_names(BasketTables.from_parquet(spark, root).products)


DISTINCT_DEPARTMENT_PRODUCT_NAMES_SQL = """
SELECT DISTINCT department_id, product_name FROM products
"""


def distinct_products_per_cart_position(lines: DataFrame) -> DataFrame:
    """Exact number of distinct products seen at each cart position."""
    return count_distinct_by_key(lines, "add_to_cart_order", "product_id", "products")


def run_distinct_products_per_cart_position(spark: SparkSession, root: str) -> DataFrame:
    return distinct_products_per_cart_position(BasketTables.from_parquet(spark, root).order_products)


DISTINCT_PRODUCTS_PER_CART_POSITION_SQL = """
SELECT add_to_cart_order, CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM order_products GROUP BY add_to_cart_order
"""


def largest_cart_position_per_order(lines: DataFrame) -> DataFrame:
    """The largest non-null cart position per order id (null if none)."""
    return max_by_key(lines, "order_id", "add_to_cart_order", "max_position")


def run_largest_cart_position_per_order(spark: SparkSession, root: str) -> DataFrame:
    return largest_cart_position_per_order(BasketTables.from_parquet(spark, root).order_products)


LARGEST_CART_POSITION_PER_ORDER_SQL = """
SELECT order_id, max(add_to_cart_order) AS max_position FROM order_products GROUP BY order_id
"""


def products_per_aisle_department(products: DataFrame) -> DataFrame:
    """Product rows per (department_id, aisle_id); nulls and unknown ids kept."""
    return count_by_key(products.select("department_id", "aisle_id"), "department_id", "aisle_id", name="products")


def run_products_per_aisle_department(spark: SparkSession, root: str) -> DataFrame:
    return products_per_aisle_department(BasketTables.from_parquet(spark, root).products)


PRODUCTS_PER_AISLE_DEPARTMENT_SQL = """
SELECT department_id, aisle_id, CAST(count(*) AS BIGINT) AS products FROM products GROUP BY department_id, aisle_id
"""


def position_filters(lines: DataFrame) -> DataFrame:
    """Lines passing each of the reports' equality filters, tagged by filter.

    The three filters are reorder flag 0 (report 3), reorder flag 1
    (report 4) and cart position 1 (report 5); null never passes.
    """
    tagged = [
        lines.where(F.col("reordered") == 0).withColumn("filter", F.lit("reordered = 0")),
        lines.where(F.col("reordered") == 1).withColumn("filter", F.lit("reordered = 1")),
        lines.where(F.col("add_to_cart_order") == 1).withColumn("filter", F.lit("add_to_cart_order = 1")),
    ]
    out = tagged[0]
    for part in tagged[1:]:
        out = out.unionByName(part)
    return out


def run_position_filters(spark: SparkSession, root: str) -> DataFrame:
    return position_filters(BasketTables.from_parquet(spark, root).order_products)


POSITION_FILTERS_SQL = """
SELECT *, 'reordered = 0' AS filter FROM order_products WHERE reordered = 0
UNION ALL
SELECT *, 'reordered = 1' AS filter FROM order_products WHERE reordered = 1
UNION ALL
SELECT *, 'add_to_cart_order = 1' AS filter FROM order_products WHERE add_to_cart_order = 1
"""
