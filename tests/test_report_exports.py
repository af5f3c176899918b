"""Report runners replace their export folder; feed fields parse as Spark's CSV reader does."""

from __future__ import annotations

import pytest

from cartlens.plans import reports
from cartlens.schemas import FEED_SCHEMAS
from cartlens.session import work_dir
from cartlens.sources import feeds
from cartlens.sources.csv_files import read_csv, read_export

RUNNERS = {
    "products_per_department": reports.run_products_per_department,
    "orders_per_weekday": reports.run_orders_per_weekday,
    "first_purchase_products": reports.run_first_purchase_products,
    "top_reordered_products": reports.run_top_reordered_products,
    "first_in_cart_share": reports.run_first_in_cart_share,
}


@pytest.mark.parametrize("name", RUNNERS)
def test_runner_replaces_its_folder(spark, sf001, name):
    first = RUNNERS[name](spark, sf001).collect()
    again = RUNNERS[name](spark, sf001)
    back = read_export(spark, f"{work_dir(spark)}/cartlens/exports/{reports.EXPORT_FOLDERS[name]}")
    assert again.collect() == first and back.columns == again.columns and back.count() == len(first) > 0


def test_quoted_fields_equal_the_csv_reader(spark, scratch_dir):
    """Lines made up for this test: backslashes, escapes, an open quote and a very long field."""
    lines = [
        "product_id,product_name,aisle_id,department_id",
        r'1,"C:\temp, x",1,1',
        r'2,"a\\,b",1,1',
        r'3,"a\"b",1,1',
        r'4,"x\\",1,1',
        r"5,a\\b,1,1",
        '6,"abc,1,1',
        '7,"' + "y" * 100_000 + '",1,1',
    ]
    spark.createDataFrame([(line,) for line in lines[1:]], "value string").write.text(f"{scratch_dir}/products")
    expected = read_csv(spark, f"{scratch_dir}/products", FEED_SCHEMAS["products"], header=False).collect()
    table = [("products/p.csv", i, line) for i, line in enumerate(lines, 1)]
    rows = feeds.parse_feed(spark.createDataFrame(table, "file_name string, line_no long, line string"), "products", False)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[0]) == sorted(map(tuple, expected), key=lambda r: r[0])
