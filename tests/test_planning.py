"""Cohorts, aisle lift, feed histories, offers and forecasts against reference SQL and held-out orders."""

from __future__ import annotations

import datetime

import pytest

from cartlens.plans import deliveries
from tests.helpers import assert_matches_sql

QUERIES = {
    "catalogue": (deliveries.run_product_catalogue_history, deliveries.PRODUCT_CATALOGUE_HISTORY_SQL),
    "reconciliation": (deliveries.run_reconcile_order_lines, deliveries.RECONCILE_ORDER_LINES_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, request, name, folder):
    run, sql = QUERIES[name]
    root = request.getfixturevalue(folder)
    assert assert_matches_sql(spark, run(spark, root), root, sql)


def test_catalogue_rerun_gives_equal_tables(spark, scratch_dir):
    # Lines made up for the test: a changed name, a repeated line, a change back and a broken line.
    lines = ["product_id,product_name,aisle_id,department_id", "1,tea,2,3", "1,Tea,2,3", "1,Tea,2,3", "1,tea,2,3", "x,tea,2,3"]
    rows = [("products/products_000_000.csv", i, line) for i, line in enumerate(lines, 1)]
    feed = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for _ in range(2):
        history = deliveries.write_product_catalogue(feed, scratch_dir).orderBy("version").collect()
        assert [(r.version, r.product_name, r.line_no, r.is_current) for r in history] == [
            (1, "tea", 2, False), (2, "Tea", 3, False), (3, "tea", 5, True)
        ]
        assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/products").collect()] == [(1, "tea", 2, 3)]


DEMAND_SQL = """
SELECT product_id, CAST(timezone('UTC', placed_at) AS DATE) AS day, count(DISTINCT order_id)
FROM order_products JOIN shop_orders USING (order_id) WHERE placed_at IS NOT NULL GROUP BY ALL
"""
