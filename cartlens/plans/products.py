"""Product and basket analytics: basket sizes, best sellers, shares, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import ratio_percent, share_of_total
from cartlens.operators.aggregates import count_by_key
from cartlens.operators.relations import keep_group_max, order_users, product_aisles, product_departments
from cartlens.plans.reports import first_position_products
from cartlens.sources.tables import BasketTables


def lines_per_product(lines: DataFrame) -> DataFrame:
    """Order lines per product id, repeated lines and unknown products included."""
    return count_by_key(lines.select("product_id"), "product_id", name="lines")


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of orders per basket size (lines per order id)."""
    sizes = count_by_key(lines.select("order_id"), "order_id", name="basket_size")
    return count_by_key(sizes.select("basket_size"), "basket_size", name="orders")


def run_basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_distribution(BasketTables.from_parquet(spark, root).order_products)


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT order_id, count(*) AS basket_size FROM order_products GROUP BY order_id)
SELECT CAST(basket_size AS BIGINT) AS basket_size, CAST(count(*) AS BIGINT) AS orders FROM s GROUP BY basket_size
"""


def top_products_per_aisle(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each aisle id's product(s) with the most order lines, ties kept."""
    counted = lines_per_product(lines).join(product_aisles(products), "product_id", "inner")
    return keep_group_max(counted, ["aisle_id"], "lines").select("aisle_id", "product_id", "lines")


def run_top_products_per_aisle(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return top_products_per_aisle(t.products, t.order_products)


TOP_PRODUCTS_PER_AISLE_SQL = """
WITH c AS (SELECT product_id, count(*) AS lines FROM order_products GROUP BY product_id),
     m AS (SELECT DISTINCT product_id, aisle_id FROM products WHERE aisle_id IS NOT NULL),
     j AS (SELECT m.aisle_id, c.product_id, c.lines FROM c JOIN m ON c.product_id = m.product_id)
SELECT aisle_id, product_id, CAST(lines AS BIGINT) AS lines FROM j
WHERE lines = (SELECT max(j2.lines) FROM j j2 WHERE j2.aisle_id = j.aisle_id)
"""


def top_products_overall(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most order lines, ranked 1 to ``n``.

    Ties on the count are broken by ascending product id.  The limit is
    planned as a top-k, so no task sorts more than its own ``n`` best rows.
    """
    order = [F.col("lines").desc(), F.col("product_id").asc()]
    top = lines_per_product(lines).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "lines"
    )


def run_top_products_overall(spark: SparkSession, root: str) -> DataFrame:
    return top_products_overall(BasketTables.from_parquet(spark, root).order_products)


TOP_PRODUCTS_OVERALL_SQL = """
WITH c AS (SELECT product_id, count(*) AS lines FROM order_products GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id) AS INTEGER) AS rank, product_id, CAST(lines AS BIGINT) AS lines
FROM c ORDER BY lines DESC, product_id LIMIT 10
"""


def first_in_cart_share_per_department(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per department: distinct products, those ever first in a cart, and the share."""
    catalogue = products.select("department_id", "product_id").distinct().join(
        departments.select("department_id"), "department_id", "left_semi"
    )
    firsts = first_position_products(lines).withColumn("is_first", F.lit(1))
    marked = catalogue.join(firsts, "product_id", "left")
    counted = marked.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("catalogue"), F.count("is_first").alias("first_products")
    )
    named = counted.join(departments.select("department_id", "department"), "department_id", "inner")
    return named.select(
        "department_id",
        "department",
        "catalogue",
        "first_products",
        ratio_percent(F.col("first_products"), F.col("catalogue")).alias("percentage"),
    )


def run_first_in_cart_share_per_department(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return first_in_cart_share_per_department(t.departments, t.products, t.order_products)


FIRST_IN_CART_SHARE_PER_DEPARTMENT_SQL = """
WITH d AS (SELECT DISTINCT p.department_id, p.product_id FROM products p JOIN departments x ON p.department_id = x.department_id),
     f AS (SELECT DISTINCT product_id FROM order_products WHERE add_to_cart_order = 1)
SELECT d.department_id, x.department, CAST(count(*) AS BIGINT) AS catalogue,
       CAST(count(f.product_id) AS BIGINT) AS first_products,
       CAST(count(f.product_id) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS percentage
FROM d LEFT JOIN f ON d.product_id = f.product_id JOIN departments x ON x.department_id = d.department_id
GROUP BY d.department_id, x.department
"""


def never_ordered_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct catalogue product ids that no order line mentions."""
    ordered = lines.select("product_id").distinct()
    return products.select("product_id").distinct().join(ordered, "product_id", "left_anti")


def run_never_ordered_products(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return never_ordered_products(t.products, t.order_products)


NEVER_ORDERED_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_products op WHERE op.product_id = p.product_id)
"""


def shared_product_names(products: DataFrame) -> DataFrame:
    """(department_id, product_name) pairs carried by two or more product ids."""
    named = products.where(F.col("department_id").isNotNull() & F.col("product_name").isNotNull())
    counted = named.groupBy("department_id", "product_name").agg(F.count_distinct("product_id").alias("product_ids"))
    return counted.where(F.col("product_ids") >= 2)


def run_shared_product_names(spark: SparkSession, root: str) -> DataFrame:
    return shared_product_names(BasketTables.from_parquet(spark, root).products)


SHARED_PRODUCT_NAMES_SQL = """
SELECT department_id, product_name, CAST(count(DISTINCT product_id) AS BIGINT) AS product_ids
FROM products WHERE department_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY department_id, product_name HAVING count(DISTINCT product_id) >= 2
"""


def department_share_of_lines(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each department's percentage of all order lines that map to a department."""
    per_department = (
        lines_per_product(lines)
        .join(product_departments(departments, products), "product_id", "inner")
        .groupBy("department_id")
        .agg(F.sum("lines").cast("long").alias("lines"))
    )
    shares = share_of_total(per_department, "lines", "share")
    return shares.join(departments.select("department_id", "department"), "department_id").select(
        "department_id", "department", "lines", "share"
    )


def run_department_share_of_lines(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return department_share_of_lines(t.departments, t.products, t.order_products)


DEPARTMENT_SHARE_OF_LINES_SQL = """
WITH m AS (SELECT DISTINCT product_id, department_id FROM products
           WHERE department_id IN (SELECT department_id FROM departments)),
     c AS (SELECT m.department_id, count(*) AS lines FROM order_products op JOIN m ON op.product_id = m.product_id
           GROUP BY m.department_id)
SELECT c.department_id, d.department, CAST(c.lines AS BIGINT) AS lines,
       CAST(c.lines AS DOUBLE) / CAST((SELECT sum(lines) FROM c) AS DOUBLE) * 100 AS share
FROM c JOIN departments d ON d.department_id = c.department_id
"""


def lines_per_order_and_department(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_id, department_id, n): order lines that map to a department.

    Lines meet the small product map first, so that the only shuffle of the
    line table carries counts per order and department.
    """
    mapped = lines.select("order_id", "product_id").join(product_departments(departments, products), "product_id")
    return count_by_key(mapped.select("order_id", "department_id"), "order_id", "department_id", name="n")


def user_top_department(
    departments: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Each user's department(s) with the most order lines, ties kept.

    Lines are counted per order and department before meeting the users, and
    per user and department before the ranking.
    """
    per_user = (
        lines_per_order_and_department(departments, products, lines)
        .join(order_users(orders), "order_id", "inner")
        .groupBy("user_id", "department_id")
        .agg(F.sum("n").cast("long").alias("lines"))
    )
    return keep_group_max(per_user, ["user_id"], "lines").select("user_id", "department_id", "lines")


def run_user_top_department(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return user_top_department(t.departments, t.products, t.orders, t.order_products)


USER_TOP_DEPARTMENT_SQL = """
WITH pm AS (SELECT DISTINCT product_id, department_id FROM products
            WHERE department_id IN (SELECT department_id FROM departments)),
     um AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
     c AS (SELECT um.user_id, pm.department_id, count(*) AS lines
           FROM order_products op JOIN pm ON op.product_id = pm.product_id JOIN um ON op.order_id = um.order_id
           GROUP BY um.user_id, pm.department_id)
SELECT user_id, department_id, CAST(lines AS BIGINT) AS lines FROM c
WHERE lines = (SELECT max(c2.lines) FROM c c2 WHERE c2.user_id = c.user_id)
"""


def department_weekday_mix(
    departments: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Each department's share of its order lines per weekday code.

    Lines map to departments as in `department_share_of_lines` and to the
    weekday codes (0 to 6) of their order's distinct rows.  ``share`` is the
    percentage of the department's mapped lines falling on that weekday.
    """
    per_order = lines_per_order_and_department(departments, products, lines)
    days = orders.where(F.col("order_dow").between(0, 6)).select("order_id", "order_dow").distinct()
    counted = (
        per_order.join(days, "order_id", "inner")
        .groupBy("department_id", F.col("order_dow").cast("int").alias("order_dow"))
        .agg(F.sum("n").cast("long").alias("lines"))
    )
    totals = counted.groupBy("department_id").agg(F.sum("lines").alias("_department_lines"))
    return counted.join(totals, "department_id").select(
        "department_id", "order_dow", "lines", ratio_percent(F.col("lines"), F.col("_department_lines")).alias("share")
    )


def run_department_weekday_mix(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return department_weekday_mix(t.departments, t.products, t.orders, t.order_products)


DEPARTMENT_WEEKDAY_MIX_SQL = """
WITH pm AS (SELECT DISTINCT product_id, department_id FROM products
            WHERE department_id IN (SELECT department_id FROM departments)),
     od AS (SELECT DISTINCT order_id, order_dow FROM shop_orders WHERE order_dow BETWEEN 0 AND 6),
     c AS (SELECT pm.department_id, od.order_dow, count(*) AS lines
           FROM order_products op JOIN pm ON op.product_id = pm.product_id JOIN od ON op.order_id = od.order_id
           GROUP BY pm.department_id, od.order_dow)
SELECT department_id, order_dow, CAST(lines AS BIGINT) AS lines,
       CAST(lines AS DOUBLE) / CAST(sum(lines) OVER (PARTITION BY department_id) AS DOUBLE) * 100 AS share
FROM c
"""
