"""Analytics and building-block queries against their reference SQL."""

from __future__ import annotations

import pytest

from cartlens.plans import charts, products
from tests.helpers import duckdb_rows, normalise, spark_rows


def test_ordered_outputs_keep_their_order(spark, odd):
    for run, sql in [
        (charts.run_report_preview, charts.REPORT_PREVIEW_SQL),
        (charts.run_weekday_order_share, charts.WEEKDAY_ORDER_SHARE_SQL),
        (products.run_top_products_overall, products.TOP_PRODUCTS_OVERALL_SQL),
    ]:
        assert normalise(spark_rows(run(spark, odd))) == normalise(duckdb_rows(odd, sql))


def test_shares_sum_to_100(spark, odd):
    share = spark_rows(charts.run_weekday_order_share(spark, odd))
    assert abs(sum(r[2] for r in share) - 100.0) < 1e-9
    dept = spark_rows(products.run_department_share_of_lines(spark, odd))
    assert abs(sum(r[3] for r in dept) - 100.0) < 1e-9


def test_basket_sizes_account_for_every_line(spark, odd):
    from cartlens.sources.tables import read_table

    total = read_table(spark, odd, "order_products").count()
    assert sum(size * n for size, n in spark_rows(products.run_basket_size_distribution(spark, odd))) == total


def test_share_label_rounds_half_up(spark):
    from pyspark.sql import functions as F

    from cartlens.functions.measures import share_label

    df = spark.createDataFrame([(2, 5), (1, 16), (0, 3)], "n long, t long")
    labels = [r[0] for r in df.select(share_label(F.col("n"), F.col("t"))).collect()]
    assert labels == ["40.0%\n(2 )", "6.3%\n(1 )", "0.0%\n(0 )"]
