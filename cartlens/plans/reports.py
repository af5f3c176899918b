"""The five basket reports and their two intermediate tables.

Each report is a pure function of DataFrames: it reads no path, runs no
action and registers no view.  The plans reduce the order lines before any
join (a semi-join key set or per-product counts), so the largest table is
shuffled at most once and hot products cost a partial aggregate instead of a
skewed join partition.

Each ``*_SQL`` constant states the same result in plain join-then-group SQL
over tables named departments, aisles, products, shop_orders and
order_products; the tests run it on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.measures import ratio_percent
from cartlens.operators.aggregates import count_by_key
from cartlens.operators.relations import department_products, keep_group_max
from cartlens.session import work_dir
from cartlens.sources.csv_files import export_csv
from cartlens.sources.tables import BasketTables, written_once

# Export folder of each report, as the batch job names them.
EXPORT_FOLDERS = {
    "products_per_department": "totalProductsPerDepartment",
    "orders_per_weekday": "totalOrdersPerWeekdayReport",
    "first_purchase_products": "productsPerDepartmentOrderedOnceFromCustomers",
    "top_reordered_products": "mostOrderedProductsPerDepartment",
    "first_in_cart_share": "firstOrderedProductsPercentagePerAisle",
}


def products_per_department(departments: DataFrame, products: DataFrame) -> DataFrame:
    """Report 1: catalogue product rows per department name.

    Two department ids sharing a name merge; a null name is its own group; a
    department without products is absent.
    """
    joined = department_products(departments, products)
    counted = count_by_key(joined.select("department"), "department", name="Products_Count")
    return counted.select(
        F.col("department").alias("Department_Name"), F.col("Products_Count")
    ).orderBy(F.col("Department_Name").asc_nulls_first())


PRODUCTS_PER_DEPARTMENT_SQL = """
SELECT d.department AS Department_Name, CAST(count(*) AS BIGINT) AS Products_Count
FROM products p JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department
ORDER BY Department_Name NULLS FIRST
"""


def orders_per_weekday(orders: DataFrame) -> DataFrame:
    """Report 2: order rows per weekday code, codes as given, nulls dropped."""
    with_day = orders.select("order_dow").where(F.col("order_dow").isNotNull())
    counted = count_by_key(with_day, "order_dow", name="Orders_Count")
    return counted.select(
        F.col("order_dow").cast("int").alias("Day_Of_Week"), F.col("Orders_Count")
    ).orderBy("Day_Of_Week")


ORDERS_PER_WEEKDAY_SQL = """
SELECT order_dow AS Day_Of_Week, CAST(count(*) AS BIGINT) AS Orders_Count
FROM shop_orders
WHERE order_dow IS NOT NULL
GROUP BY order_dow
ORDER BY Day_Of_Week
"""


def first_purchase_products(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Report 3: by department, products with at least one non-reorder line.

    One line with flag 0 qualifies a product however often it is reordered
    elsewhere.  The lines are reduced to the distinct qualifying product ids
    before the semi-join, so the fact table never meets the catalogue row by
    row.  Products sharing a name stay apart (the id is part of the row).
    """
    first_time = lines.where(F.col("reordered") == 0).select("product_id").distinct()
    catalogue = department_products(departments, products).join(first_time, "product_id", "left_semi")
    return (
        catalogue.select(
            F.col("department").alias("Department_Name"),
            F.col("product_id").alias("Product_ID"),
            F.col("product_name").alias("Product_Name"),
        )
        .distinct()
        .orderBy(
            F.col("Department_Name").asc_nulls_first(),
            F.col("Product_Name").asc_nulls_first(),
            F.col("Product_ID").asc_nulls_first(),
        )
    )


FIRST_PURCHASE_PRODUCTS_SQL = """
SELECT DISTINCT d.department AS Department_Name, p.product_id AS Product_ID, p.product_name AS Product_Name
FROM products p
JOIN departments d ON p.department_id = d.department_id
JOIN order_products op ON op.product_id = p.product_id
WHERE op.reordered = 0
ORDER BY Department_Name NULLS FIRST, Product_Name NULLS FIRST, Product_ID NULLS FIRST
"""


def reorder_counts(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Report 4's intermediate: reorder lines per department and product name.

    Equal to joining every reorder line to its product rows and department
    and counting, but the lines are first counted per product id (a partial
    aggregate, so a hot product is one row per task), then joined to the
    catalogue and summed again by name.  A product row repeated in the
    catalogue counts its lines again, as the join would.
    """
    per_product = count_by_key(
        lines.where(F.col("reordered") == 1).select("product_id"), "product_id", name="reorders"
    )
    return reorder_counts_from_product_counts(departments, products, per_product)


def reorder_counts_from_product_counts(departments: DataFrame, products: DataFrame, per_product: DataFrame) -> DataFrame:
    """Report 4's intermediate from reorder lines already counted per product id.

    ``per_product`` has ``product_id`` and ``reorders``.
    """
    joined = department_products(departments, products).join(per_product, "product_id", "inner")
    return joined.groupBy("department", "product_name").agg(
        F.sum("reorders").cast("long").alias("ordered_count")
    )


REORDER_COUNTS_SQL = """
SELECT d.department, p.product_name, CAST(count(*) AS BIGINT) AS ordered_count
FROM order_products op
JOIN products p ON op.product_id = p.product_id
JOIN departments d ON p.department_id = d.department_id
WHERE op.reordered = 1
GROUP BY d.department, p.product_name
"""


def top_reordered_products(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Report 4: each department's most reordered product names, ties kept.

    Rows with a null department never qualify; a department without reorder
    lines is absent.
    """
    winners = keep_group_max(reorder_counts(departments, products, lines), ["department"], "ordered_count")
    return winners.select(
        F.col("department").alias("Department_Name"),
        F.col("product_name").alias("Product_Name"),
        F.col("ordered_count").alias("Max_Times_Ordered"),
    ).orderBy(F.col("Department_Name").asc_nulls_first(), F.col("Product_Name").asc_nulls_first())


TOP_REORDERED_PRODUCTS_SQL = f"""
WITH counts AS ({REORDER_COUNTS_SQL})
SELECT department AS Department_Name, product_name AS Product_Name, ordered_count AS Max_Times_Ordered
FROM counts c
WHERE c.ordered_count = (SELECT max(c2.ordered_count) FROM counts c2 WHERE c2.department = c.department)
ORDER BY Department_Name NULLS FIRST, Product_Name NULLS FIRST
"""


def products_per_aisle(products: DataFrame) -> DataFrame:
    """Report 5's intermediate: product rows per aisle id, null a group."""
    return count_by_key(products.select("aisle_id"), "aisle_id", name="total_products")


PRODUCTS_PER_AISLE_SQL = """
SELECT aisle_id, CAST(count(*) AS BIGINT) AS total_products
FROM products
GROUP BY aisle_id
"""


def first_position_products(lines: DataFrame) -> DataFrame:
    """Distinct product ids seen at cart position 1."""
    return lines.where(F.col("add_to_cart_order") == 1).select("product_id").distinct()


def first_in_cart_share(aisles: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Report 5: per aisle name, the percentage of its catalogue ever first in a cart.

    Numerator: distinct product ids with a position-1 line, per aisle name.
    Denominator: the largest catalogue size among the name's aisle ids that
    have such a line (every product row of the aisle counts, ordered or not,
    whatever its department).  Divides first, then multiplies by 100; aisles
    without a first-position line are absent.
    """
    return first_in_cart_share_from_firsts(aisles, products, first_position_products(lines))


def first_in_cart_share_from_firsts(aisles: DataFrame, products: DataFrame, first_products: DataFrame) -> DataFrame:
    """Report 5 from the product ids already known to have a position-1 line."""
    firsts = products.select("product_id", "aisle_id").join(first_products.select("product_id"), "product_id", "left_semi")
    named = firsts.join(aisles.select("aisle_id", "aisle"), "aisle_id", "inner").join(
        products_per_aisle(products), "aisle_id", "inner"
    )
    shares = named.groupBy("aisle").agg(
        ratio_percent(F.count_distinct("product_id"), F.max("total_products")).alias("Percentage")
    )
    return shares.select(F.col("aisle").alias("Aisle_Name"), "Percentage").orderBy(
        F.col("Aisle_Name").asc_nulls_first()
    )


FIRST_IN_CART_SHARE_SQL = f"""
WITH totals AS ({PRODUCTS_PER_AISLE_SQL})
SELECT a.aisle AS Aisle_Name,
       CAST(count(DISTINCT op.product_id) AS DOUBLE) / CAST(max(t.total_products) AS DOUBLE) * 100 AS Percentage
FROM aisles a
JOIN products p ON a.aisle_id = p.aisle_id
JOIN order_products op ON op.product_id = p.product_id
JOIN totals t ON t.aisle_id = a.aisle_id
WHERE op.add_to_cart_order = 1
GROUP BY a.aisle
ORDER BY Aisle_Name NULLS FIRST
"""


# Runners over a folder of Parquet tables, one per report.


def export_root(spark: SparkSession) -> str:
    """Where the latest export of each report lies."""
    return f"{work_dir(spark)}/cartlens/exports"


def exported(spark: SparkSession, name: str, report: DataFrame, *order: str) -> DataFrame:
    """Export a report to its folder in the shared work folder, replacing the last export, and return it.

    The report is computed and stored once; the export and the caller get the stored rows, sorted by ``order``.
    """
    rows = written_once(report, "reports").orderBy(*[F.col(column).asc_nulls_first() for column in order])
    export_csv(rows, f"{export_root(spark)}/{EXPORT_FOLDERS[name]}")
    return rows


def run_products_per_department(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return exported(spark, "products_per_department", products_per_department(t.departments, t.products), "Department_Name")


def run_orders_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    return exported(spark, "orders_per_weekday", orders_per_weekday(BasketTables.from_parquet(spark, root).orders), "Day_Of_Week")


def run_first_purchase_products(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    report = first_purchase_products(t.departments, t.products, t.order_products)
    return exported(spark, "first_purchase_products", report, "Department_Name", "Product_Name", "Product_ID")


def run_reorder_counts(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return reorder_counts(t.departments, t.products, t.order_products)


def run_top_reordered_products(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    report = top_reordered_products(t.departments, t.products, t.order_products)
    return exported(spark, "top_reordered_products", report, "Department_Name", "Product_Name")


def run_products_per_aisle(spark: SparkSession, root: str) -> DataFrame:
    return products_per_aisle(BasketTables.from_parquet(spark, root).products)


def run_first_in_cart_share(spark: SparkSession, root: str) -> DataFrame:
    t = BasketTables.from_parquet(spark, root)
    return exported(spark, "first_in_cart_share", first_in_cart_share(t.aisles, t.products, t.order_products), "Aisle_Name")
