"""Property: any well-formed delivered line parses as a plain Python parser reads it."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlens.sources import feeds
from tests.helpers import assert_same_rows, spark_rows
from tests.test_feeds import py_parse

# Made-up field values: digits, signs, spaces, commas, quotes and accents.
TEXT = st.text(alphabet=list('ab ,"-0123456789é\\'), max_size=8)
INTEGER = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.sampled_from(["", " 1", "1x", "-", "007", "99999999999"]),
)


def quote(value: str) -> str:
    """Write a field as the feeds do: quoted with \\" escapes when needed."""
    if any(c in value for c in ',"') or value.startswith('"'):
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return value


LINE = st.tuples(INTEGER, TEXT, INTEGER, INTEGER, st.integers(min_value=-1, max_value=1), st.booleans())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=60))
def test_products_lines_parse_like_python(spark, lines):
    rows = [("products/p_000.csv", 1, "product_id,product_name,aisle_id,department_id")]
    for n, (pid, name, aisle, dept, width, crlf) in enumerate(lines, start=2):
        fields = [pid, quote(name), aisle, dept]
        if width < 0:
            fields = fields[:3]
        elif width > 0:
            fields = fields + ["9"]
        rows.append(("products/p_000.csv", n, ",".join(fields) + ("\r" if crlf else "")))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert_same_rows(spark_rows(feeds.parse_feed(df, "products")), py_parse(rows, "products"))
