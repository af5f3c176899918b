"""Delivered CSV feeds, held as a table of raw lines.

A feed file arrives as one row per physical line: ``file_name``,
``line_no`` (1-based) and ``line``.  The feed of a line is the folder part
of its file name (``products/products_000_001.csv`` belongs to
``products``); line 1 of every file is a header.

Parsing happens entirely in Spark SQL expressions, so it runs in the
executors' generated code and scales with the number of lines:

* one trailing carriage return is removed, and blank lines are skipped;
* fields are split at commas outside quotes; a field is quoted when its
  first character is a double quote, runs to the next unescaped quote, and
  ``\\"`` inside it stands for a quote;
* fields bind to the feed's schema by position; missing fields are null,
  extra fields are ignored, an empty field is null;
* an integer field is a number only if it is an optional minus sign and
  digits within its type's range; anything else (spaces included) is null,
  as a permissive CSV reader would make it.

`validate_feed` adds the reason a line breaks its schema, so that bad lines can
be quarantined instead of loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cartlens.schemas import FEED_SCHEMAS

# A field after a separating comma: either a double-quoted run in which a
# backslash escapes the next character, or any run of non-comma characters.
# A quote that never closes takes the rest of the line, as in Spark's reader.
# Possessive repeats never step back, so a field may have any length.
QUOTED_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
FIELD_PATTERN = f",({QUOTED_PATTERN}?|[^,]*)"
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Fields that must lie in a range, per feed: (column, lowest, highest), with
# None for an open end, or a set of allowed values.
RANGE_RULES: dict[str, list[tuple[str, object]]] = {
    "orders": [("order_dow", (0, 6)), ("order_hour_of_day", (0, 23))],
    "order_products": [("add_to_cart_order", (1, None)), ("reordered", {0, 1})],
}


def feed_name(file_name: Column) -> Column:
    """The feed of a file: the part of its name before the first '/'."""
    return F.substring_index(file_name, "/", 1)


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(body: Column) -> Column:
    """The raw fields of a line body, quotes still on, as array<string>."""
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD_PATTERN), 1)


def decode_field(raw: Column) -> Column:
    """A raw field's value: quotes removed and unescaped, empty as null.

    Inside quotes a backslash escapes a quote or a backslash and is an
    ordinary character before anything else.
    """
    closed = raw.rlike(rf"^{QUOTED_PATTERN}\z")
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), r'\\(["\\])', "$1")
    opened = F.substring(raw, F.lit(2), F.length(raw))
    value = F.when(closed, inner).when(raw.startswith('"'), opened).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_integer(value: Column, dtype) -> Column:
    """``value`` as ``dtype`` if it is strictly an integer in range, else null."""
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(dtype))


def _bind(fields: Column, schema: StructType) -> list[Column]:
    out = []
    for i, field in enumerate(schema.fields):
        value = F.get(fields, i)
        if isinstance(field.dataType, (LongType, IntegerType)):
            value = parse_integer(value, field.dataType)
        out.append(value.alias(field.name))
    return out


def data_lines(feed_lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Non-header, non-blank lines (of one feed, if named), with their fields.

    Adds ``feed``, ``body`` (the line without its trailing carriage return)
    and ``fields`` (decoded field values, each split and unquoted once).  The feed filter is a prefix test on the
    file name, which the Parquet scan can use to skip row groups.
    """
    lines = feed_lines
    if feed is not None:
        lines = lines.where(F.col("file_name").startswith(f"{feed}/"))
    body = strip_carriage_return(F.col("line"))
    return (
        lines.where(F.col("line_no") != 1)
        .select("file_name", "line_no", feed_name(F.col("file_name")).alias("feed"), body.alias("body"))
        .where(F.col("body") != "")
        .withColumn("fields", F.transform(split_fields(F.col("body")), decode_field))
    )


def parse_feed(feed_lines: DataFrame, feed: str, keep_position: bool = True) -> DataFrame:
    """Typed rows of one feed, bound by position to its schema.

    With ``keep_position`` the rows keep ``file_name`` and ``line_no``.
    """
    schema = FEED_SCHEMAS[feed]
    lines = data_lines(feed_lines, feed)
    typed = _bind(F.col("fields"), schema)
    position = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return lines.select(*position, *typed)


def _bad_integer(fields: Column, schema: StructType) -> Column:
    checks = []
    for i, field in enumerate(schema.fields):
        if isinstance(field.dataType, (LongType, IntegerType)):
            value = F.get(fields, i)
            checks.append(value.isNotNull() & parse_integer(value, field.dataType).isNull())
    out = F.lit(False)
    for check in checks:
        out = out | F.coalesce(check, F.lit(False))
    return out


def _out_of_range(fields: Column, feed: str, schema: StructType) -> Column:
    out = F.lit(False)
    names = [f.name for f in schema.fields]
    for column, rule in RANGE_RULES.get(feed, []):
        i = names.index(column)
        value = parse_integer(F.get(fields, i), schema.fields[i].dataType)
        if isinstance(rule, set):
            bad = ~value.isin(*sorted(rule))
        else:
            low, high = rule
            bad = F.lit(False)
            if low is not None:
                bad = bad | (value < low)
            if high is not None:
                bad = bad | (value > high)
        out = out | F.coalesce(bad, F.lit(False))
    return out


def rejection_reason(fields: Column, feed: str) -> Column:
    """Why a line breaks its feed's schema (the first rule that applies), or null.

    Rules in order: ``field_count`` (a different number of fields),
    ``bad_integer`` (a non-empty integer field that is not an integer in its
    type's range), ``missing_key`` (empty first field), ``out_of_range``
    (weekday, hour, cart position or reorder flag outside its domain).
    """
    schema = FEED_SCHEMAS[feed]
    return (
        F.when(F.size(fields) != len(schema.fields), "field_count")
        .when(_bad_integer(fields, schema), "bad_integer")
        .when(F.get(fields, 0).isNull(), "missing_key")
        .when(_out_of_range(fields, feed, schema), "out_of_range")
    )


def validate_feed(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Every data line of one feed with its typed columns and ``reason`` (null if good)."""
    schema = FEED_SCHEMAS[feed]
    lines = data_lines(feed_lines, feed)
    return lines.select(
        "file_name",
        "line_no",
        "feed",
        *_bind(F.col("fields"), schema),
        rejection_reason(F.col("fields"), feed).alias("reason"),
    )


def check_lines(feed_lines: DataFrame) -> DataFrame:
    """Every data line of the five feeds, split and decoded once, with its reason.

    Columns: file_name, line_no, feed, fields (decoded values) and reason
    (null for a good line).  One pass serves all feeds; `bind_checked`
    turns a feed's rows into typed rows.
    """
    lines = data_lines(feed_lines).where(F.col("feed").isin(*FEED_SCHEMAS))
    reason = None
    for feed in FEED_SCHEMAS:
        rule = rejection_reason(F.col("fields"), feed)
        reason = F.when(F.col("feed") == feed, rule) if reason is None else reason.when(F.col("feed") == feed, rule)
    return lines.select("file_name", "line_no", "feed", "fields", reason.alias("reason"))


def bind_checked(checked: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed from `check_lines` output (good and bad alike)."""
    return checked.where(F.col("feed") == feed).select(*_bind(F.col("fields"), FEED_SCHEMAS[feed]))


def rejected_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per bad line of the five feeds: file_name, line_no, feed, reason."""
    parts = [
        validate_feed(feed_lines, feed).where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "feed", "reason"
        )
        for feed in FEED_SCHEMAS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def present_feeds(feed_lines: DataFrame) -> DataFrame:
    """The known feeds that have at least one line (a header counts)."""
    names = feed_lines.select(feed_name(F.col("file_name")).alias("feed")).distinct()
    return names.where(F.col("feed").isin(*FEED_SCHEMAS))


def feed_summary(tables: dict[str, DataFrame], present: DataFrame | None = None) -> DataFrame:
    """Per loaded feed: rows, rows with a null key and the exact key sum.

    The key is each table's first column; the sum is a decimal(38,0) so it
    never overflows.  With ``present`` (see `present_feeds`) only those
    feeds get a row, an empty one included; otherwise feeds without rows
    are left out.
    """
    parts = []
    for feed, df in tables.items():
        key = F.col(df.columns[0])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(key.isNull(), F.lit(1))).alias("null_keys"),
                F.sum(key.cast("decimal(38,0)")).cast("decimal(38,0)").alias("key_sum"),
            ).select(F.lit(feed).alias("feed"), "rows", "null_keys", "key_sum")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    if present is None:
        return out.where(F.col("rows") > 0)
    return out.join(present, "feed", "left_semi")


# Reference SQL (DuckDB dialect, table feed_lines) stating the same parsing
# and validation rules, used by the tests as an independent check.


def _decoded_lines_sql(feed: str) -> str:
    decode = (
        "CASE WHEN f[1] = '\"' AND length(f) >= 2 "
        "THEN regexp_replace(f[2:length(f) - 1], '\\\\(.)', '\\1', 'g') ELSE f END"
    )
    return f"""
SELECT file_name, line_no,
       list_transform(regexp_extract_all(',' || body, ',("(?:[^"\\\\]|\\\\.)*"|[^,]*)', 1),
                      lambda f: CASE WHEN ({decode}) = '' THEN NULL ELSE ({decode}) END) AS v
FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS body
      FROM feed_lines WHERE starts_with(file_name, '{feed}/') AND line_no <> 1)
WHERE body <> ''"""


def _typed_sql(i: int, field) -> str:
    value = f"v[{i + 1}]"
    if isinstance(field.dataType, (LongType, IntegerType)):
        kind = "BIGINT" if isinstance(field.dataType, LongType) else "INTEGER"
        return f"CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN TRY_CAST({value} AS {kind}) END"
    return value


def feed_scan_sql(feed: str) -> str:
    """SQL typing one feed's lines by position, as `parse_feed` does."""
    schema = FEED_SCHEMAS[feed]
    columns = ", ".join(f"{_typed_sql(i, f)} AS {f.name}" for i, f in enumerate(schema.fields))
    return f"SELECT file_name, line_no, {columns} FROM ({_decoded_lines_sql(feed)})"


def _reason_sql(feed: str) -> str:
    schema = FEED_SCHEMAS[feed]
    bad_int = " OR ".join(
        f"(v[{i + 1}] IS NOT NULL AND ({_typed_sql(i, f)}) IS NULL)"
        for i, f in enumerate(schema.fields)
        if isinstance(f.dataType, (LongType, IntegerType))
    )
    names = schema.names
    ranges = []
    for column, rule in RANGE_RULES.get(feed, []):
        i = names.index(column)
        typed = _typed_sql(i, schema.fields[i])
        if isinstance(rule, set):
            ranges.append(f"coalesce(({typed}) NOT IN ({', '.join(map(str, sorted(rule)))}), false)")
        else:
            low, high = rule
            if low is not None:
                ranges.append(f"coalesce(({typed}) < {low}, false)")
            if high is not None:
                ranges.append(f"coalesce(({typed}) > {high}, false)")
    out_of_range = " OR ".join(ranges) or "false"
    return (
        f"CASE WHEN len(v) <> {len(names)} THEN 'field_count' WHEN {bad_int} THEN 'bad_integer' "
        f"WHEN v[1] IS NULL THEN 'missing_key' WHEN {out_of_range} THEN 'out_of_range' END"
    )


CSV_SCAN_PRODUCTS_SQL = feed_scan_sql("products")
CSV_SCAN_ORDER_LINES_SQL = feed_scan_sql("order_products")
VALIDATE_FEED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT file_name, line_no, '{feed}' AS feed, {_reason_sql(feed)} AS reason "
    f"FROM ({_decoded_lines_sql(feed)})) WHERE reason IS NOT NULL"
    for feed in FEED_SCHEMAS
)
LOAD_FEED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({schema.names[0]}) AS BIGINT) AS null_keys, "
    f"CAST(sum(CAST({schema.names[0]} AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS key_sum "
    f"FROM ({feed_scan_sql(feed)}) "
    f"HAVING (SELECT count(*) FROM feed_lines WHERE split_part(file_name, '/', 1) = '{feed}') > 0"
    for feed, schema in FEED_SCHEMAS.items()
)
VALIDATED_FEED_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({schema.names[0]}) AS BIGINT) AS null_keys, "
    f"CAST(sum(CAST({schema.names[0]} AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS key_sum "
    f"FROM (SELECT {', '.join(f'{_typed_sql(i, f)} AS {f.name}' for i, f in enumerate(schema.fields))}, "
    f"{_reason_sql(feed)} AS reason FROM ({_decoded_lines_sql(feed)})) WHERE reason IS NULL "
    f"HAVING (SELECT count(*) FROM feed_lines WHERE split_part(file_name, '/', 1) = '{feed}') > 0"
    for feed, schema in FEED_SCHEMAS.items()
)
