"""Reports over a small hand-made catalogue with nulls, duplicates and orphans.

All names and values are made up for the test.
"""

from __future__ import annotations

import pytest

from cartlens import schemas
from cartlens.plans import reports as r
from tests.helpers import assert_same_rows, spark_rows

DEPARTMENTS = [(1, "bakery"), (2, "drinks"), (3, "garden"), (4, "bakery"), (5, "pets"), (6, None)]
AISLES = [(1, "bread"), (2, "juice"), (3, "misc"), (4, "bread"), (5, "seeds")]
PRODUCTS = [
    (10, "Bagel", 1, 1),
    (11, "Rye", 1, 1),
    (12, "Bagel", 4, 4),
    (13, "apple juice", 2, 2),
    (14, "Cola, 6 pack", 3, 2),
    (15, "Water", 2, 2),
    (16, "Ball", 3, 5),
    (17, "Orphan", 2, 99),
    (18, "Loose", None, 2),
    (19, "Mystery", 3, 6),
]
ORDERS = [
    (1, 100, 0, 9, None),
    (2, 100, 0, 17, None),
    (3, 101, 1, 8, None),
    (4, 101, 6, 23, None),
    (5, 102, None, 12, None),
    (6, 102, 9, 0, None),
]
LINES = [
    (1, 10, 1, 0),
    (1, 13, 2, 0),
    (1, 16, 3, 0),
    (2, 10, 1, 1),
    (2, 13, 2, 1),
    (3, 12, 1, 1),
    (3, 14, 2, 1),
    (4, 11, 1, 1),
    (4, 14, 2, 0),
    (5, 13, 1, 0),
    (5, 17, 2, 1),
    (5, 19, 3, 1),
    (6, 18, 1, None),
    (6, 999, 2, 0),
]


@pytest.fixture(scope="module")
def tables(spark):
    def make(rows, schema, copies):
        return spark.createDataFrame(rows * copies, schema)

    def build(copies=1):
        return (
            make(DEPARTMENTS, schemas.DEPARTMENTS, copies),
            make(AISLES, schemas.AISLES, copies),
            make(PRODUCTS, schemas.PRODUCTS, copies),
            make(ORDERS, schemas.SHOP_ORDERS, copies),
            make(LINES, schemas.ORDER_PRODUCTS, copies),
        )

    return build


def test_products_per_department(tables):
    d, _, p, _, _ = tables()
    assert spark_rows(r.products_per_department(d, p)) == [(None, 1), ("bakery", 3), ("drinks", 4), ("pets", 1)]


def test_orders_per_weekday(tables):
    _, _, _, o, _ = tables()
    assert spark_rows(r.orders_per_weekday(o)) == [(0, 2), (1, 1), (6, 1), (9, 1)]


def test_first_purchase_products(tables):
    d, _, p, _, lines = tables()
    assert spark_rows(r.first_purchase_products(d, p, lines)) == [
        ("bakery", 10, "Bagel"),
        ("drinks", 14, "Cola, 6 pack"),
        ("drinks", 13, "apple juice"),
        ("pets", 16, "Ball"),
    ]


def test_reorder_counts_and_winners(tables):
    d, _, p, _, lines = tables()
    assert_same_rows(
        spark_rows(r.reorder_counts(d, p, lines)),
        [
            (None, "Mystery", 1),
            ("bakery", "Bagel", 2),
            ("bakery", "Rye", 1),
            ("drinks", "Cola, 6 pack", 1),
            ("drinks", "apple juice", 1),
        ],
    )
    assert spark_rows(r.top_reordered_products(d, p, lines)) == [
        ("bakery", "Bagel", 2),
        ("drinks", "Cola, 6 pack", 1),
        ("drinks", "apple juice", 1),
    ]


def test_aisle_reports(tables):
    _, a, p, _, lines = tables()
    assert_same_rows(spark_rows(r.products_per_aisle(p)), [(None, 1), (1, 2), (2, 3), (3, 3), (4, 1)])
    assert spark_rows(r.first_in_cart_share(a, p, lines)) == [("bread", 150.0), ("juice", 33.33333333333333)]


def test_doubling_every_row(tables):
    d, a, p, o, lines = tables(copies=2)
    assert spark_rows(r.products_per_department(d, p)) == [(None, 4), ("bakery", 12), ("drinks", 16), ("pets", 4)]
    assert spark_rows(r.orders_per_weekday(o)) == [(0, 4), (1, 2), (6, 2), (9, 2)]
    assert len(spark_rows(r.first_purchase_products(d, p, lines))) == 4
    assert spark_rows(r.top_reordered_products(d, p, lines)) == [
        ("bakery", "Bagel", 16),
        ("drinks", "Cola, 6 pack", 8),
        ("drinks", "apple juice", 8),
    ]
    assert spark_rows(r.first_in_cart_share(a, p, lines)) == [("bread", 75.0), ("juice", 16.666666666666664)]
