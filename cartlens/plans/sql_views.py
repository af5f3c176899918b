"""Report access for SQL users: tables as named views, reports as SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.tables import BasketTables

# Report 2 in Spark SQL over a view of the order table; ``{orders}`` is the
# view name.
ORDERS_PER_WEEKDAY_SPARK_SQL = """
SELECT CAST(order_dow AS INT) AS Day_Of_Week, count(*) AS Orders_Count
FROM {orders}
WHERE order_dow IS NOT NULL
GROUP BY order_dow
ORDER BY Day_Of_Week
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped view under its key.

    Registering a name again replaces the earlier view.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def orders_per_weekday_sql(spark: SparkSession, orders: DataFrame, view: str = "shop_orders") -> DataFrame:
    """Report 2 from its SQL text over ``orders`` registered as ``view``."""
    register_views({view: orders})
    return spark.sql(ORDERS_PER_WEEKDAY_SPARK_SQL.format(orders=view))


def run_sql_report_views(spark: SparkSession, root: str) -> DataFrame:
    tables = BasketTables.from_parquet(spark, root)
    register_views(tables.as_dict())
    return orders_per_weekday_sql(spark, tables.orders)
