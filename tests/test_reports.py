"""The five reports against their reference SQL, on generated and odd rows."""

from __future__ import annotations

import pytest

from cartlens.plans import reports as r
from tests.helpers import assert_matches_sql, spark_rows

CASES = [
    ("products_per_department", r.run_products_per_department, r.PRODUCTS_PER_DEPARTMENT_SQL, True),
    ("orders_per_weekday", r.run_orders_per_weekday, r.ORDERS_PER_WEEKDAY_SQL, True),
    ("first_purchase_products", r.run_first_purchase_products, r.FIRST_PURCHASE_PRODUCTS_SQL, True),
    ("reorder_counts", r.run_reorder_counts, r.REORDER_COUNTS_SQL, False),
    ("top_reordered_products", r.run_top_reordered_products, r.TOP_REORDERED_PRODUCTS_SQL, True),
    ("products_per_aisle", r.run_products_per_aisle, r.PRODUCTS_PER_AISLE_SQL, False),
    ("first_in_cart_share", r.run_first_in_cart_share, r.FIRST_IN_CART_SHARE_SQL, True),
]


@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, run, sql, ordered):
    root = request.getfixturevalue(folder)
    df = run(spark, root)
    rows = assert_matches_sql(spark, df, root, sql)
    assert rows, name
    if ordered:
        from tests.helpers import duckdb_rows, normalise

        assert normalise(rows) == normalise(duckdb_rows(root, sql)), "row order differs"


def test_report_columns(spark, sf001):
    assert r.run_products_per_department(spark, sf001).dtypes == [
        ("Department_Name", "string"),
        ("Products_Count", "bigint"),
    ]
    assert r.run_orders_per_weekday(spark, sf001).dtypes == [("Day_Of_Week", "int"), ("Orders_Count", "bigint")]
    assert r.run_first_purchase_products(spark, sf001).dtypes == [
        ("Department_Name", "string"),
        ("Product_ID", "bigint"),
        ("Product_Name", "string"),
    ]
    assert r.run_top_reordered_products(spark, sf001).dtypes == [
        ("Department_Name", "string"),
        ("Product_Name", "string"),
        ("Max_Times_Ordered", "bigint"),
    ]
    assert r.run_first_in_cart_share(spark, sf001).dtypes == [("Aisle_Name", "string"), ("Percentage", "double")]


def test_weekday_counts_sum_to_rows_with_a_day(spark, odd):
    from cartlens.sources.tables import read_table

    orders = read_table(spark, odd, "shop_orders")
    total = orders.where("order_dow is not null").count()
    assert sum(row[1] for row in spark_rows(r.run_orders_per_weekday(spark, odd))) == total
