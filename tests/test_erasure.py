"""Releasing tables together, erasing users and loading the sales table."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.plans import erasure, jobs, reports, sales
from cartlens.sources.releases import ReleasedTables
from cartlens.sources.tables import BasketTables, read_table
from tests.helpers import assert_matches_sql, assert_same_rows

TABLES = ("shop_orders", "order_products", "feed_lines")


def failing(df):
    """``df`` with a column that can't be computed."""
    return df.withColumn("text", F.raise_error(F.lit("stopped part way")).cast("string"))


def test_a_stopped_job_releases_nothing(spark, scratch_dir):
    released = ReleasedTables(spark, scratch_dir)
    old = spark.createDataFrame([(1, "old")], "id long, text string")
    released.publish({"a": old, "b": old})
    new = spark.createDataFrame([(2, "new")], old.schema)
    with pytest.raises(Exception, match="stopped part way"):
        released.publish({"a": new, "b": failing(new)})
    assert [released.read(name).first().text for name in "ab"] == ["old", "old"]
    released.publish({"a": new})
    assert [released.read(name).first().text for name in "ab"] == ["new", "old"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erased_users_leave_nothing(spark, sf001, folder):
    root = sf001.replace("sf0.001", folder)
    assert_matches_sql(spark, erasure.run_erase_users(spark, root), root, erasure.ERASE_USERS_SQL)


def test_a_second_erasure_removes_nothing(spark, odd, scratch_dir):
    tables = [read_table(spark, odd, name) for name in TABLES]
    users = erasure.user_list(spark, [777, 777, -5])
    first = erasure.erase_users(*tables, users, f"{scratch_dir}/1").collect()
    assert {r.table_name for r in first if r.rows_removed} == set(TABLES)
    written = ReleasedTables(spark, f"{scratch_dir}/1")
    kept = [written.read(name) for name in TABLES]
    assert [df.schema for df in kept] == [df.schema for df in tables]
    again = erasure.erase_users(*kept, users, f"{scratch_dir}/2").collect()
    assert {r.table_name: (r.rows_removed, r.rows_left) for r in again} == {r.table_name: (0, r.rows_left) for r in first}


def test_lines_without_readable_ids_stay(spark, scratch_dir):
    orders = spark.createDataFrame([(1, 5, 0, 0, None), (2, 6, 0, 0, None)], schemas.SHOP_ORDERS)
    lines = spark.createDataFrame([(1, 10, 1, 0), (2, 10, 1, 0), (3, 10, 1, 0)], schemas.ORDER_PRODUCTS)
    texts = {
        "orders": ["order_id,user_id,order_dow,order_hour_of_day", "3,5,1,1", "7x,5,1,1", "2,6,1,1", "", "1,9,1,1", "4,5x,1,1"],
        "order_products": ["order_id,product_id", "3,10,1,0", "1,10", "4,10,1,0", "1x,10,1,0"],
        "products": ["product_id,product_name", "1,5,5,5"],
    }
    rows = [(f"{feed}/{feed}_000_001.csv", i + 1, text) for feed, part in texts.items() for i, text in enumerate(part)]
    feed_lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    counts = erasure.erase_users(orders, lines, feed_lines, erasure.user_list(spark, [5]), scratch_dir)
    assert {r.table_name: r.rows_removed for r in counts.collect()} == {"shop_orders": 1, "order_products": 2, "feed_lines": 5}
    left = ReleasedTables(spark, scratch_dir).read("feed_lines").where("line_no > 1")
    assert sorted(r.line for r in left.collect()) == ["", "1,5,5,5", "1x,10,1,0", "2,6,1,1", "4,10,1,0", "4,5x,1,1"]


def test_refreshed_reports_equal_the_rest(spark, odd, scratch_dir):
    tables = BasketTables.from_parquet(spark, odd)
    changes = {r.report: r for r in erasure.refresh_reports(tables, erasure.user_list(spark, [777]), scratch_dir).collect()}
    gone = tables.orders.where("user_id = 777")
    rest = BasketTables(
        tables.departments, tables.aisles, tables.products, tables.orders.where("user_id != 777"),
        tables.order_products.join(gone.select("order_id").distinct(), "order_id", "left_anti").select(schemas.ORDER_PRODUCTS.names),
    )
    assert len(changes) == 5
    for name in jobs.REPORT_ORDER:
        before, after = (Counter(map(tuple, jobs.REPORT_BUILDERS[name](t).collect())) for t in (tables, rest))
        change = changes[reports.EXPORT_FOLDERS[name]]
        assert (change.rows_before, change.rows_after) == (before.total(), after.total())
        assert change.rows_removed == sum(n for row, n in before.items() if row not in after)
        assert change.rows_added == sum(n for row, n in after.items() if row not in before)
    exported = jobs.export_summary(spark, scratch_dir)
    assert {r.report: r.row_count for r in exported.collect()} == {name: change.rows_after for name, change in changes.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_table(spark, sf001, folder):
    root = sf001.replace("sf0.001", folder)
    assert_matches_sql(spark, sales.run_build_sales_table(spark, root), root, sales.SALES_TABLE_SQL)


def test_one_day_is_loaded_anew(spark, scratch_dir):
    day, next_day = dt.datetime(2026, 1, 5, 12), dt.datetime(2026, 1, 6, 12)
    products = spark.createDataFrame([(10, "a", 1, 1), (10, "a ", 1, 1)], schemas.PRODUCTS)
    orders = spark.createDataFrame([(i, 5, 0, 0, t) for i, t in ((1, day), (1, day), (2, next_day), (3, None))], schemas.SHOP_ORDERS)

    def load(lines, only=None):
        table = spark.createDataFrame(lines, schemas.ORDER_PRODUCTS)
        released = sales.build_sales_table(BasketTables(None, None, products, orders, table), scratch_dir, only)
        return [sorted((r.order_id, r.product_id) for r in released.read(name).collect()) for name in ("sales", "set_aside")]

    lines = [(1, 10, 1, 0), (1, 10, 1, 0), (1, 10, None, 0), (2, 10, 1, 0), (2, 99, 1, 0), (3, 10, 1, 0), (4, 10, 1, 0)]
    full = [[(1, 10), (1, 10), (2, 10)], [(2, 99), (3, 10), (4, 10)]]
    assert load(lines) == full and load(lines) == full
    changed = [(1, 10, 7, 0), (2, 10, 7, 0), (2, 10, 8, 0)]
    assert load(changed, next_day.date()) == [[(1, 10), (1, 10), (2, 10), (2, 10)], [(3, 10), (4, 10)]]
    assert load(changed[:1], next_day.date()) == [[(1, 10), (1, 10)], [(3, 10), (4, 10)]]
