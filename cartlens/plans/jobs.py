"""The batch report job: load the delivered feeds, compute and export reports.

Stages, each writing to a shared folder so that a lost executor or a
stopped run never loses finished work:

1. parse the feed lines into five typed Parquet tables (optionally
   quarantining lines that break their schema);
2. compute the selected reports from those tables;
3. export each report as CSV with a header into its own folder, replacing
   earlier content, and report the rows found when reading the folders back.

A rerun with the same inputs and output root ends with the same folders as
one clean run: every export is written in overwrite mode, and Spark's
commit protocol publishes a folder's ``_SUCCESS`` marker only after all of
its part files are in place, so a half-written folder never reads as
complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.plans import reports
from cartlens.schemas import FEED_SCHEMAS
from cartlens.session import new_run_dir
from cartlens.sources import feeds
from cartlens.sources.csv_files import export_csv, read_export
from cartlens.sources.tables import BasketTables, read_table

# Report order of the job, with the function computing each from the tables
# and the schema used to read its export back.
REPORT_ORDER = (
    "products_per_department",
    "orders_per_weekday",
    "first_purchase_products",
    "top_reordered_products",
    "first_in_cart_share",
)
REPORT_BUILDERS: dict[str, Callable[[BasketTables], DataFrame]] = {
    "products_per_department": lambda t: reports.products_per_department(t.departments, t.products),
    "orders_per_weekday": lambda t: reports.orders_per_weekday(t.orders),
    "first_purchase_products": lambda t: reports.first_purchase_products(t.departments, t.products, t.order_products),
    "top_reordered_products": lambda t: reports.top_reordered_products(t.departments, t.products, t.order_products),
    "first_in_cart_share": lambda t: reports.first_in_cart_share(t.aisles, t.products, t.order_products),
}
REPORT_SCHEMAS = {
    "products_per_department": schemas.PRODUCTS_PER_DEPARTMENT,
    "orders_per_weekday": schemas.ORDERS_PER_WEEKDAY,
    "first_purchase_products": schemas.FIRST_PURCHASE_PRODUCTS,
    "top_reordered_products": schemas.TOP_REORDERED_PRODUCTS,
    "first_in_cart_share": schemas.FIRST_IN_CART_SHARE,
}
# Modes of the job's entry point: one report by number, or all five.
MODES = {str(i + 1): (name,) for i, name in enumerate(REPORT_ORDER)} | {"all": REPORT_ORDER}


def select_reports(mode: str | None) -> tuple[str, ...]:
    """The reports a mode selects; raises ValueError for an unknown mode."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use 1 to 5 or 'all'")
    return MODES[mode]


def write_feed_tables(feed_lines: DataFrame, output_root: str, quarantine: bool = False) -> dict[str, DataFrame]:
    """Parse the five feeds into Parquet tables under ``output_root/<feed>``.

    Without ``quarantine`` every data line is loaded permissively: each feed
    is parsed straight from its own lines (the file-name prefix filter is
    pushed into the scan, so a feed's pass skips the other feeds' row
    groups).  With ``quarantine`` lines are split, decoded and checked once
    for all feeds into a staging table partitioned by feed
    (``output_root/_lines``); each typed table is bound from its feed's good
    rows, and bad lines with their reason go to ``output_root/_quarantine``.
    Returns the written tables, read back from storage, so later stages start
    from Parquet rather than from the parse lineage.
    """
    spark = feed_lines.sparkSession
    tables = {}
    checked = None
    if quarantine:
        staging = f"{output_root}/_lines"
        feeds.check_lines(feed_lines).write.mode("overwrite").partitionBy("feed").parquet(staging)
        checked = spark.read.parquet(staging)
    for feed, schema in FEED_SCHEMAS.items():
        path = f"{output_root}/{feed}"
        if checked is not None:
            typed = feeds.bind_checked(checked.where(F.col("reason").isNull()), feed)
        else:
            own_lines = feed_lines.where(F.col("file_name").startswith(f"{feed}/"))
            typed = feeds.parse_feed(own_lines, feed, keep_position=False)
        typed.write.mode("overwrite").parquet(path)
        tables[feed] = spark.read.schema(schema).parquet(path)
    if checked is not None:
        bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "feed", "reason")
        bad.write.mode("overwrite").parquet(f"{output_root}/_quarantine")
    return tables


def read_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    """Bad lines written by `write_feed_tables`: file_name, line_no, feed, reason."""
    return spark.read.parquet(f"{output_root}/_quarantine")


def tables_from_feeds(tables: dict[str, DataFrame]) -> BasketTables:
    return BasketTables(
        departments=tables["departments"],
        aisles=tables["aisles"],
        products=tables["products"],
        orders=tables["orders"],
        order_products=tables["order_products"],
    )


def export_reports(
    tables: BasketTables,
    output_root: str,
    names: tuple[str, ...] = REPORT_ORDER,
    after_each: Callable[[str], None] | None = None,
) -> DataFrame:
    """Compute and export ``names`` under ``output_root``; summarise the folders.

    ``after_each`` is called with each report's name once its folder is
    complete (for progress logging).  The result has one row per folder:
    ``report`` (the folder name) and ``row_count`` (data rows read back).
    """
    for name in names:
        export_csv(REPORT_BUILDERS[name](tables), f"{output_root}/{reports.EXPORT_FOLDERS[name]}")
        if after_each is not None:
            after_each(name)
    return export_summary(tables.departments.sparkSession, output_root, names)


def export_summary(spark: SparkSession, output_root: str, names: tuple[str, ...] = REPORT_ORDER) -> DataFrame:
    """(report folder, data rows) for the exported ``names``, read from storage."""
    parts = []
    for name in names:
        folder = reports.EXPORT_FOLDERS[name]
        back = read_export(spark, f"{output_root}/{folder}", REPORT_SCHEMAS[name])
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(folder).alias("report"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_reports_from_feeds(
    feed_lines: DataFrame,
    output_root: str,
    mode: str | None = "all",
    after_each: Callable[[str], None] | None = None,
) -> DataFrame:
    """The whole job over raw feed lines, for the reports ``mode`` selects.

    An unknown mode fails before anything is written.  Typed tables are
    staged under ``output_root/_tables``; exports go to
    ``output_root/<report folder>``.
    """
    names = select_reports(mode)
    staged = write_feed_tables(feed_lines, f"{output_root}/_tables")
    return export_reports(tables_from_feeds(staged), output_root, names, after_each)


# Runners over a folder of Parquet tables holding feed_lines.


def run_load_feed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load every feed permissively into typed tables; summarise per feed."""
    lines = read_table(spark, root, "feed_lines")
    tables = write_feed_tables(lines, new_run_dir(spark, "feed_tables"))
    return feeds.feed_summary(tables, feeds.present_feeds(lines))


def run_validate_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load only good lines; return the quarantine table of bad lines."""
    lines = read_table(spark, root, "feed_lines")
    out = new_run_dir(spark, "validated_feeds")
    write_feed_tables(lines, out, quarantine=True)
    return read_quarantine(spark, out)


def run_csv_scan_products(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_feed(read_table(spark, root, "feed_lines"), "products")


def run_csv_scan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_feed(read_table(spark, root, "feed_lines"), "order_products")


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five reports from the feeds, exported under a fresh run folder."""
    lines = read_table(spark, root, "feed_lines")
    return run_reports_from_feeds(lines, new_run_dir(spark, "reports"), "all")


def run_report_by_mode(spark: SparkSession, root: str, mode: str = "all") -> DataFrame:
    """The job's entry point for one mode ('1' to '5' or 'all')."""
    select_reports(mode)
    lines = read_table(spark, root, "feed_lines")
    return run_reports_from_feeds(lines, new_run_dir(spark, "reports"), mode)


def run_export_readback(spark: SparkSession, root: str) -> DataFrame:
    """Export report 1 and read the whole folder back with inferred types."""
    t = BasketTables.from_parquet(spark, root)
    folder = f"{new_run_dir(spark, 'export_readback')}/{reports.EXPORT_FOLDERS['products_per_department']}"
    export_csv(reports.products_per_department(t.departments, t.products), folder)
    return read_export(spark, folder)


def _reports_over_feeds_sql(names: tuple[str, ...]) -> str:
    tables = {
        "departments": feeds.feed_scan_sql("departments"),
        "aisles": feeds.feed_scan_sql("aisles"),
        "products": feeds.feed_scan_sql("products"),
        "shop_orders": feeds.feed_scan_sql("orders"),
        "order_products": feeds.feed_scan_sql("order_products"),
    }
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    sql = {
        "products_per_department": reports.PRODUCTS_PER_DEPARTMENT_SQL,
        "orders_per_weekday": reports.ORDERS_PER_WEEKDAY_SQL,
        "first_purchase_products": reports.FIRST_PURCHASE_PRODUCTS_SQL,
        "top_reordered_products": reports.TOP_REORDERED_PRODUCTS_SQL,
        "first_in_cart_share": reports.FIRST_IN_CART_SHARE_SQL,
    }
    counts = "\nUNION ALL\n".join(
        f"SELECT '{reports.EXPORT_FOLDERS[n]}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({sql[n]})"
        for n in names
    )
    return f"WITH {ctes}\n{counts}"


# Rows per export folder when all five reports are computed from the feeds.
ALL_REPORTS_FROM_FEEDS_SQL = _reports_over_feeds_sql(REPORT_ORDER)

# Report 1 as read back from its CSV export: names trimmed, empty names null,
# counts as 32-bit integers.
EXPORT_READBACK_SQL = f"""
SELECT NULLIF(trim(Department_Name), '') AS Department_Name, CAST(Products_Count AS INTEGER) AS Products_Count
FROM ({reports.PRODUCTS_PER_DEPARTMENT_SQL})
"""
