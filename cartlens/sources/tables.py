"""Columnar (Parquet) tables of the basket data set.

`BasketTables` bundles the five tables a report may read.  Loading is lazy:
nothing is scanned until a report runs, and each report reads only the
columns and row groups it needs (column pruning and filter push-down happen
in the Parquet scan).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlens.session import new_run_dir

ROWS_PER_TASK = 2_000_000
TABLE_NAMES = ("departments", "aisles", "products", "shop_orders", "order_products")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared work folder, for results that are read several times."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(rows: DataFrame | int) -> int:
    """How many tasks should share ``rows`` (a table or their number), so that no task sorts or groups very many.

    Order lines compress so well that partitions sized by their bytes hold too many of them.
    """
    spark = SparkSession.active()
    least = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(least, -(-(rows if isinstance(rows, int) else rows.count()) // ROWS_PER_TASK))


@dataclass(frozen=True)
class BasketTables:
    departments: DataFrame
    aisles: DataFrame
    products: DataFrame
    orders: DataFrame
    order_products: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "BasketTables":
        return cls(
            departments=read_table(spark, root, "departments"),
            aisles=read_table(spark, root, "aisles"),
            products=read_table(spark, root, "products"),
            orders=read_table(spark, root, "shop_orders"),
            order_products=read_table(spark, root, "order_products"),
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "departments": self.departments,
            "aisles": self.aisles,
            "products": self.products,
            "shop_orders": self.orders,
            "order_products": self.order_products,
        }
