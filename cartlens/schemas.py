"""Typed schemas of the five basket tables and of the reports.

Ids are 64-bit so that no id is lost on large catalogues; codes and flags
(weekday, hour, cart position, reorder flag) are 32-bit.  Every field is
nullable: delivered data carries no guarantee of completeness.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(("department_id", LongType()), ("department", StringType()))

AISLES = _schema(("aisle_id", LongType()), ("aisle", StringType()))

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("aisle_id", LongType()),
    ("department_id", LongType()),
)

# The orders feed: four positional columns, as delivered in CSV files.
ORDERS = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("order_dow", IntegerType()),
    ("order_hour_of_day", IntegerType()),
)

# The order table of the shop, which also records when the order was placed.
SHOP_ORDERS = _schema(*[(f.name, f.dataType) for f in ORDERS.fields], ("placed_at", TimestampType()))

ORDER_PRODUCTS = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("add_to_cart_order", IntegerType()),
    ("reordered", IntegerType()),
)

# Positional schemas of the five delivered CSV feeds, keyed by feed name.
FEED_SCHEMAS: dict[str, StructType] = {
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_products": ORDER_PRODUCTS,
}

# Output schemas of the five exported reports, used to read exports back typed.
PRODUCTS_PER_DEPARTMENT = _schema(("Department_Name", StringType()), ("Products_Count", LongType()))
ORDERS_PER_WEEKDAY = _schema(("Day_Of_Week", IntegerType()), ("Orders_Count", LongType()))
FIRST_PURCHASE_PRODUCTS = _schema(
    ("Department_Name", StringType()), ("Product_ID", LongType()), ("Product_Name", StringType())
)
TOP_REORDERED_PRODUCTS = _schema(
    ("Department_Name", StringType()), ("Product_Name", StringType()), ("Max_Times_Ordered", LongType())
)
FIRST_IN_CART_SHARE = _schema(("Aisle_Name", StringType()), ("Percentage", DoubleType()))
