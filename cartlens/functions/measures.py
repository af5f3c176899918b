"""Percentages, shares and chart labels as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio_percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double, dividing first.

    Dividing first matters for exact results: one third gives
    33.33333333333333, whereas ``100 * 1 / 3`` gives 33.333333333333336.
    A zero denominator gives null instead of an error.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def column_total(df: DataFrame, column: str) -> Column:
    """The sum of ``column`` over all of ``df``, as a scalar subquery.

    Spark evaluates the subquery once and hands the value to every task, so a
    share of the total needs neither a cross join nor a single-partition
    window.
    """
    return df.select(F.sum(column)).scalar()


def share_of_total(df: DataFrame, count: str, name: str = "Percentage") -> DataFrame:
    """Add each row's percentage of the column total of ``count``."""
    with_total = df.withColumn("_total", column_total(df, count))
    return with_total.withColumn(name, ratio_percent(F.col(count), F.col("_total"))).drop("_total")


def share_label(count: Column, total: Column) -> Column:
    """Label '<pct>%\\n(<count> )' with the percentage rounded half up to tenths.

    The tenths are computed exactly in integers,
    ``(2000 * count + total) div (2 * total)``, so 6.25 prints as 6.3 and no
    floating-point rounding can shift a label.  A zero total gives null.
    """
    numerator = F.lit(2000) * count.cast("long") + total.cast("long")
    denominator = F.when(total > 0, F.lit(2) * total.cast("long"))
    tenths = F.call_function("div", numerator, denominator)
    return F.concat(
        F.call_function("div", tenths, F.lit(10)).cast("string"),
        F.lit("."),
        F.pmod(tenths, F.lit(10)).cast("string"),
        F.lit("%\n("),
        count.cast("string"),
        F.lit(" )"),
    )


def value_label(value: Column) -> Column:
    """A bar label: a count as plain decimal digits, with no separators."""
    return value.cast("long").cast("string")
