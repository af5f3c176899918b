"""Erasing users' data, and bringing the reports up to date afterwards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartlens.plans import jobs, reports
from cartlens.session import new_run_dir
from cartlens.sources import feeds
from cartlens.sources.releases import ReleasedTables
from cartlens.sources.tables import BasketTables, read_table, written_once

ERASED_USERS = (777,)


def user_list(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    return spark.createDataFrame([(i,) for i in set(ids)], "user_id long")


def with_line_keys(feed_lines: DataFrame) -> DataFrame:
    """Feed lines with the ``order_id`` and ``user_id`` that they hold.

    Both are null for headers, blank lines, other feeds and ids that can't be read.
    """
    feed, body = feeds.feed_name(F.col("file_name")), feeds.strip_carriage_return(F.col("line"))
    holds_data = feed.isin("orders", "order_products") & (F.col("line_no") != 1) & (body != "")
    fields = F.when(holds_data, F.transform(feeds.split_fields(body), feeds.decode_field))

    def number(place: int) -> Column:
        return feeds.parse_integer(F.get("_fields", F.lit(place)), LongType())

    tagged = feed_lines.withColumn("_fields", fields)
    return tagged.withColumn("order_id", number(0)).withColumn("user_id", F.when(feed == "orders", number(1))).drop("_fields")


def without(df: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not in ``removed``; rows without a key stay."""
    return df.join(removed, key, "left_anti").select(*df.columns)


def erase_users(orders: DataFrame, lines: DataFrame, feed_lines: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Write the three tables without the data of ``users``; (table_name, rows_removed, rows_left) of each.

    An order belongs to a user if the order table or a delivered orders line
    says so.  Removed are the users' rows and all rows of their orders, in
    delivered lines too; lines whose ids can't be read stay.  The tables are
    released together under ``output`` (see `ReleasedTables`): a job that
    stops part way changes nothing for readers.
    """
    users = users.select("user_id").distinct()
    delivered = with_line_keys(feed_lines)
    owned = orders.select("order_id", "user_id").unionByName(delivered.select("order_id", "user_id"))
    erased = owned.join(users, "user_id", "left_semi").select("order_id").where(F.col("order_id").isNotNull()).distinct()
    erased = written_once(erased, "erased-orders")
    released = ReleasedTables(orders.sparkSession, output)
    sources = {"shop_orders": orders, "order_products": lines, "feed_lines": feed_lines}
    released.publish(
        {
            "shop_orders": without(without(orders, users, "user_id"), erased, "order_id"),
            "order_products": without(lines, erased, "order_id"),
            "feed_lines": without(without(delivered, users, "user_id"), erased, "order_id").select(*feed_lines.columns),
        }
    )
    counts = None
    for name, source in sources.items():
        left, total = released.read(name).agg(F.count(F.lit(1)).alias("rows_left")), source.select(F.count(F.lit(1))).scalar()
        row = left.select(F.lit(name).alias("table_name"), (total - F.col("rows_left")).alias("rows_removed"), "rows_left")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def run_erase_users(spark: SparkSession, root: str, user_ids: Iterable[int] = ERASED_USERS) -> DataFrame:
    """Erase users from the tables under ``root`` into a new folder."""
    orders, lines, feed_lines = (read_table(spark, root, name) for name in ("shop_orders", "order_products", "feed_lines"))
    return erase_users(orders, lines, feed_lines, user_list(spark, user_ids), new_run_dir(spark, "erasure"))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, and the rows of each side that equal none of the other."""
    sides = before.withColumn("_before", F.lit(1)).unionByName(after.withColumn("_before", F.lit(0)))
    rows = sides.groupBy(*before.columns).agg(F.sum("_before").alias("old"), F.sum(1 - F.col("_before")).alias("new"))

    def total(column: str, condition: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    return rows.agg(
        total("old").alias("rows_before"),
        total("new").alias("rows_after"),
        total("old", F.col("new") == 0).alias("rows_removed"),
        total("new", F.col("old") == 0).alias("rows_added"),
    )


def refresh_reports(tables: BasketTables, users: DataFrame, output: str) -> DataFrame:
    """Export the five reports as they are without ``users``; how many rows of each changed.

    An export folder is replaced as a whole and marked complete last.  One row
    per report: report (its folder), rows_before, rows_after, rows_removed and
    rows_added; a row with a changed value is removed and added.
    """
    users = users.select("user_id").distinct()
    erased = written_once(tables.orders.join(users, "user_id", "left_semi").select("order_id").distinct(), "erased-orders")
    rest = BasketTables(
        departments=tables.departments,
        aisles=tables.aisles,
        products=tables.products,
        orders=without(tables.orders, users, "user_id"),
        order_products=without(tables.order_products, erased, "order_id"),
    )
    jobs.export_reports(rest, output)
    changes = None
    for name in jobs.REPORT_ORDER:
        build, folder = jobs.REPORT_BUILDERS[name], reports.EXPORT_FOLDERS[name]
        change = changed_rows(build(tables), build(rest)).select(F.lit(folder).alias("report"), "*")
        changes = change if changes is None else changes.unionByName(change)
    return changes


def run_refresh_reports(spark: SparkSession, root: str, user_ids: Iterable[int] = ERASED_USERS) -> DataFrame:
    """Refresh the exports in the shared work folder after an erasure."""
    return refresh_reports(BasketTables.from_parquet(spark, root), user_list(spark, user_ids), reports.export_root(spark))


def _erase_users_sql(user_ids: Iterable[int]) -> str:
    listed = ", ".join(map(str, user_ids))
    return f"""
WITH delivered AS (SELECT file_name, line_no, order_id, user_id FROM ({feeds.feed_scan_sql("orders")})
                   UNION ALL
                   SELECT file_name, line_no, order_id, NULL FROM ({feeds.feed_scan_sql("order_products")})),
     erased AS (SELECT order_id FROM shop_orders WHERE user_id IN ({listed})
                UNION SELECT order_id FROM delivered WHERE user_id IN ({listed}) AND order_id IS NOT NULL),
     removed AS (
       SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders
       WHERE user_id IN ({listed}) OR order_id IN (FROM erased)
       UNION ALL
       SELECT 'order_products', count(*) FROM order_products WHERE order_id IN (FROM erased)
       UNION ALL
       SELECT 'feed_lines', count(*) FROM delivered WHERE user_id IN ({listed}) OR order_id IN (FROM erased)),
     total AS (SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders
               UNION ALL SELECT 'order_products', count(*) FROM order_products
               UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines)
SELECT table_name, removed.n AS rows_removed, total.n - removed.n AS rows_left FROM removed JOIN total USING (table_name)
"""


ERASE_USERS_SQL = _erase_users_sql(ERASED_USERS)
