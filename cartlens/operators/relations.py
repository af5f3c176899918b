"""Joins between the catalogue and the order lines.

Every join is an inner equi-join on one shared column: null and unmatched
keys drop out and duplicate keys multiply rows, as in SQL.  Departments and
aisles are small dimension tables; no broadcast is forced on them: the
planner broadcasts a side only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, and adaptive
execution revisits that choice with runtime sizes.  Products grow with the
data, so they are never hinted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlens.operators.aggregates import count_by_key

PRODUCT_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id")
LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")


def department_products(departments: DataFrame, products: DataFrame) -> DataFrame:
    """Each product row with its department's name (inner join on id)."""
    names = departments.select("department_id", "department")
    return products.select(*PRODUCT_COLUMNS).join(names, "department_id", "inner").select(
        *PRODUCT_COLUMNS, "department"
    )


def department_order_lines(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order line with its product and department (three-table join).

    The catalogue side is joined first (products x departments is small next
    to the lines), so the fact table is shuffled once.  A hot product makes one
    skewed join key; adaptive execution splits that partition.  Tasks hold their
    part of the catalogue in memory and let the lines pass, without sorting them.
    """
    catalogue = department_products(departments, products).hint("shuffle_hash")
    return lines.select(*LINE_COLUMNS).join(catalogue, "product_id", "inner").select(
        *LINE_COLUMNS, "product_name", "aisle_id", "department_id", "department"
    )


def aisle_catalogue(aisles: DataFrame, products: DataFrame) -> DataFrame:
    """Each aisle id with its name and the number of product rows carrying it."""
    totals = count_by_key(products.select("aisle_id"), "aisle_id", name="total_products")
    return aisles.select("aisle_id", "aisle").join(totals, "aisle_id", "inner")


def aisle_order_lines(aisles: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order line with its product's aisle and that aisle's catalogue size.

    Lines are not sorted, as in `department_order_lines`.
    """
    per_product = products.select("product_id", "aisle_id").join(
        aisle_catalogue(aisles, products), "aisle_id", "inner"
    )
    return lines.select(*LINE_COLUMNS).join(per_product.hint("shuffle_hash"), "product_id", "inner").select(
        *LINE_COLUMNS, "aisle_id", "aisle", "total_products"
    )


def product_departments(departments: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (product_id, department_id) pairs whose department exists."""
    pairs = products.select("product_id", "department_id").where(F.col("department_id").isNotNull()).distinct()
    return pairs.join(departments.select("department_id"), "department_id", "left_semi")


def product_aisles(products: DataFrame, aisles: DataFrame | None = None) -> DataFrame:
    """Distinct (product_id, aisle_id) pairs with a non-null aisle.

    With ``aisles`` given, only aisles that exist there are kept.
    """
    pairs = products.select("product_id", "aisle_id").where(F.col("aisle_id").isNotNull()).distinct()
    if aisles is not None:
        pairs = pairs.join(aisles.select("aisle_id"), "aisle_id", "left_semi")
    return pairs


def order_users(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, user_id) pairs; re-sent order rows collapse."""
    return orders.select("order_id", "user_id").distinct()


def keep_group_max(df: DataFrame, group: list[str], value: str, drop_null_groups: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` of their group, ties kept.

    This is a correlated "= (select max ...)" written as ``rank() == 1``.
    Spark plans a window group limit before the shuffle, so each task keeps
    only its local leaders per group and a large group never travels whole.
    Rows with a null value, and groups with a null key unless asked
    otherwise, never qualify.
    """
    candidates = df.where(F.col(value).isNotNull())
    if drop_null_groups:
        for key in group:
            candidates = candidates.where(F.col(key).isNotNull())
    ranked = candidates.withColumn(
        "_group_rank", F.rank().over(Window.partitionBy(*group).orderBy(F.col(value).desc()))
    )
    return ranked.where(F.col("_group_rank") == 1).drop("_group_rank")
