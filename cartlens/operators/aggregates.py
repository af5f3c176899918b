"""Grouping building blocks.

All of them are plain ``groupBy`` aggregations, so Spark plans a partial
(map-side) aggregate before the shuffle: a hot key such as a best-selling
product costs one row per task, not one row per order line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per value of ``keys``; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_by_key(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``column`` values per ``key``."""
    return df.groupBy(key).agg(F.count_distinct(column).alias(name))


def max_by_key(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Largest non-null ``column`` per ``key`` (null when the group has none)."""
    return df.groupBy(key).agg(F.max(column).alias(name))


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of ``columns``; nulls compare equal."""
    return df.select(*columns).distinct()


def flag_counts(df: DataFrame, *keys: str, flag: str = "reordered") -> DataFrame:
    """Lines and flagged lines per key, over rows whose flag is 0 or 1.

    Other flag values and nulls are ignored.  The result carries ``lines``,
    ``reorders`` and ``reorder_rate`` (reorders / lines as a double).
    """
    valid = df.where(F.col(flag).isin(0, 1))
    counted = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col(flag).cast("long")).alias("reorders"),
    )
    return counted.withColumn("reorder_rate", rate(F.col("reorders"), F.col("lines")))


def rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
