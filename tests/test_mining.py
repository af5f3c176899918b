"""Approximate answers, sampling and basket mining against exact brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cartlens.plans import approx, reports
from cartlens.sources.tables import read_table
from tests.helpers import assert_matches_sql, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def py_baskets(spark, root):
    lines = read_table(spark, root, "order_products").select("order_id", "product_id").collect()
    out = defaultdict(set)
    for order_id, product_id in lines:
        out[order_id].add(product_id)
    return out


def test_approx_first_in_cart_share_within_5_percent(spark, root):
    exact = dict(spark_rows(reports.run_first_in_cart_share(spark, root)))
    estimate = dict(spark_rows(approx.run_approx_first_in_cart_share(spark, root)))
    assert set(exact) == set(estimate)
    for name, value in exact.items():
        assert abs(estimate[name] - value) <= 0.05 * value


def test_approx_top_products_exact_set(spark, root):
    assert_matches_sql(spark, approx.run_approx_top_products(spark, root), root, approx.APPROX_TOP_PRODUCTS_SQL)


def test_basket_quantiles_rank_error(spark, root):
    from pyspark.sql import functions as F

    o = read_table(spark, root, "shop_orders")
    lines = read_table(spark, root, "order_products")
    sizes = defaultdict(list)
    for day, size in approx.basket_sizes_by_weekday(o, lines).select("order_dow", "basket_size").collect():
        sizes[day].append(size)
    for day, p50, p90, p99 in spark_rows(approx.run_approx_basket_size_quantiles(spark, root)):
        values = sorted(sizes[day])
        n = len(values)
        for q, got in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_users(spark, root):
    o = read_table(spark, root, "shop_orders").where("order_dow between 0 and 6")
    from pyspark.sql import functions as F

    exact = dict(spark_rows(o.groupBy("order_dow").agg(F.count_distinct("user_id"))))
    for day, users in spark_rows(approx.run_approx_distinct_users_per_weekday(spark, root)):
        assert abs(users - exact[day]) <= 0.05 * exact[day]


def test_sample_is_reproducible_sub_multiset(spark, root):
    lines = read_table(spark, root, "order_products")
    a = Counter(spark_rows(approx.sample_order_lines(lines, 7)))
    b = Counter(spark_rows(approx.sample_order_lines(lines, 7)))
    assert a == b
    assert not a - Counter(spark_rows(lines))


def brute_itemsets(py_baskets, min_count):
    """Level-wise exact enumeration of frequent itemsets."""
    sets = [frozenset(b) for b in py_baskets.values()]
    items = Counter(i for b in sets for i in b)
    level = {frozenset([i]): c for i, c in items.items() if c >= min_count}
    found = dict(level)
    size = 1
    while level:
        size += 1
        candidates = {a | b for a in level for b in level if len(a | b) == size}
        counts = {c: sum(1 for b in sets if c <= b) for c in candidates}
        level = {c: n for c, n in counts.items() if n >= min_count}
        found.update(level)
    return found
