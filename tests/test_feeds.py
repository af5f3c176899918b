"""Feed-line parsing and validation against a plain Python parser."""

from __future__ import annotations

import re

import pytest

from cartlens.schemas import FEED_SCHEMAS
from cartlens.sources import feeds
from cartlens.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows

INT_RANGES = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def closing_quote(body: str, start: int) -> int:
    """Index of the quote closing a field opened at ``start``, or -1."""
    j = start + 1
    while j < len(body):
        if body[j] == "\\":
            j += 2
        elif body[j] == '"':
            return j
        else:
            j += 1
    return -1


def py_fields(body: str) -> list[str | None]:
    """Split one CSV line body by hand: quotes, backslash escapes, empty as null."""
    out, i, n = [], 0, len(body)
    while True:
        end = closing_quote(body, i) if i < n and body[i] == '"' else -1
        if end >= 0:
            buf, j = [], i + 1
            while j < end:
                if body[j] == "\\":
                    buf.append(body[j + 1])
                    j += 2
                else:
                    buf.append(body[j])
                    j += 1
            value, nxt = "".join(buf), body.find(",", end + 1)
        else:
            nxt = body.find(",", i)
            value = body[i:] if nxt < 0 else body[i:nxt]
        out.append(value if value != "" else None)
        if nxt < 0:
            return out
        i = nxt + 1


def py_int(value, kind):
    if value is None or not re.fullmatch(r"-?[0-9]+", value):
        return None
    low, high = INT_RANGES[kind]
    number = int(value)
    return number if low <= number <= high else None


def py_parse(rows, feed):
    schema = FEED_SCHEMAS[feed]
    out = []
    for file_name, line_no, line in rows:
        if not file_name.startswith(feed + "/") or line_no == 1:
            continue
        body = line[:-1] if line.endswith("\r") else line
        if body == "":
            continue
        fields = py_fields(body)
        values = []
        for k, field in enumerate(schema.fields):
            value = fields[k] if k < len(fields) else None
            kind = field.dataType.simpleString()
            values.append(py_int(value, kind) if kind in INT_RANGES else value)
        out.append((file_name, line_no, *values))
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed_rows(request, spark):
    root = request.getfixturevalue(request.param)
    lines = read_table(spark, root, "feed_lines")
    return lines, [tuple(r) for r in lines.collect()]


@pytest.mark.parametrize("feed", list(FEED_SCHEMAS))
def test_parse_matches_python(feed_rows, feed):
    lines, rows = feed_rows
    assert_same_rows(spark_rows(feeds.parse_feed(lines, feed)), py_parse(rows, feed))


def test_split_handles_quotes_and_escapes(spark):
    # Made-up product lines for the test.
    df = spark.createDataFrame(
        [
            ("products/p_000.csv", 2, '6,"8\\" pie, big",2,3\r'),
            ("products/p_000.csv", 3, "3,short"),
            ("products/p_000.csv", 4, "4,long,2,3,9"),
            ("products/p_000.csv", 5, "x,badint,2,3"),
            ("products/p_000.csv", 6, "99999999999999999999,big,2,3"),
            ("products/p_000.csv", 7, "8, pad , 2,3"),
            ("products/p_000.csv", 8, "\r"),
            ("products/p_000.csv", 9, "5,,2,3"),
        ],
        "file_name string, line_no bigint, line string",
    )
    assert spark_rows(feeds.parse_feed(df, "products").orderBy("line_no")) == [
        ("products/p_000.csv", 2, 6, '8" pie, big', 2, 3),
        ("products/p_000.csv", 3, 3, "short", None, None),
        ("products/p_000.csv", 4, 4, "long", 2, 3),
        ("products/p_000.csv", 5, None, "badint", 2, 3),
        ("products/p_000.csv", 6, None, "big", 2, 3),
        ("products/p_000.csv", 7, 8, " pad ", None, 3),
        ("products/p_000.csv", 9, 5, None, 2, 3),
    ]


def test_rejection_reasons(spark):
    # Made-up order and order-line rows for the test.
    df = spark.createDataFrame(
        [
            ("orders/o_000.csv", 1, "order_id,user_id,order_dow,order_hour_of_day"),
            ("orders/o_000.csv", 2, "1,10,3,12"),
            ("orders/o_000.csv", 3, "2,10,3"),
            ("orders/o_000.csv", 4, "3x,10,3,12"),
            ("orders/o_000.csv", 5, ",10,3,12"),
            ("orders/o_000.csv", 6, "4,10,7,12"),
            ("orders/o_000.csv", 7, "5,10,3,24"),
            ("orders/o_000.csv", 8, "6,10,,"),
            ("order_products/l_000.csv", 2, "1,5,0,1"),
            ("order_products/l_000.csv", 3, "1,5,1,99999999999"),
            ("order_products/l_000.csv", 4, "1,5,1,2"),
            ("order_products/l_000.csv", 5, "1,5,1,1,7"),
            ("order_products/l_000.csv", 6, "1, 5,1,1"),
            ("order_products/l_000.csv", 7, "1,5,2,0"),
        ],
        "file_name string, line_no bigint, line string",
    )
    assert_same_rows(
        spark_rows(feeds.rejected_lines(df)),
        [
            ("orders/o_000.csv", 3, "orders", "field_count"),
            ("orders/o_000.csv", 4, "orders", "bad_integer"),
            ("orders/o_000.csv", 5, "orders", "missing_key"),
            ("orders/o_000.csv", 6, "orders", "out_of_range"),
            ("orders/o_000.csv", 7, "orders", "out_of_range"),
            ("order_products/l_000.csv", 2, "order_products", "out_of_range"),
            ("order_products/l_000.csv", 3, "order_products", "bad_integer"),
            ("order_products/l_000.csv", 4, "order_products", "out_of_range"),
            ("order_products/l_000.csv", 5, "order_products", "field_count"),
            ("order_products/l_000.csv", 6, "order_products", "bad_integer"),
        ],
    )


def test_summary_counts_keys_exactly(spark, odd):
    from decimal import Decimal

    from cartlens.plans.jobs import run_load_feed_tables

    lines = read_table(spark, odd, "feed_lines")
    rows = [tuple(r) for r in lines.collect()]
    summary = {r[0]: r[1:] for r in spark_rows(run_load_feed_tables(spark, odd))}
    for feed in FEED_SCHEMAS:
        parsed = py_parse(rows, feed)
        keys = [r[2] for r in parsed]
        expected_sum = sum(Decimal(k) for k in keys if k is not None) if any(k is not None for k in keys) else None
        assert summary[feed] == (len(parsed), sum(k is None for k in keys), expected_sum)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_queries_match_sql(spark, request, folder):
    from cartlens.plans import jobs
    from tests.helpers import assert_matches_sql

    root = request.getfixturevalue(folder)
    for run, sql in [
        (jobs.run_csv_scan_products, feeds.CSV_SCAN_PRODUCTS_SQL),
        (jobs.run_csv_scan_order_lines, feeds.CSV_SCAN_ORDER_LINES_SQL),
        (jobs.run_validate_feed_rows, feeds.VALIDATE_FEED_ROWS_SQL),
        (jobs.run_load_feed_tables, feeds.LOAD_FEED_TABLES_SQL),
    ]:
        assert_matches_sql(spark, run(spark, root), root, sql)
