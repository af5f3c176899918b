"""Typed positional CSV reads and exports with Spark's default CSV options."""

from __future__ import annotations

import glob
import os

from cartlens import schemas
from cartlens.sources.csv_files import export_csv, is_complete_export, read_csv, read_export

# Made-up product lines for the test, one edge case per line.
LINES = [
    "id,name,a,d",
    '2,"x, y",2,3',
    "3,short",
    "4,long,2,3,9",
    "x,badint,2,3",
    "3000000000000000000000,big,2,3",
    "5,,2,3",
    '6,"8\\" pie, big",2,3',
    "8, pad , 2,3",
    "",
]


def write_lines(folder: str) -> str:
    path = os.path.join(folder, "products.csv")
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(LINES) + "\r\n")
    return path


def test_read_by_position(spark, scratch_dir):
    path = write_lines(scratch_dir)
    rows = [tuple(r) for r in read_csv(spark, path, schemas.PRODUCTS).collect()]
    assert rows == [
        (2, "x, y", 2, 3),
        (3, "short", None, None),
        (4, "long", 2, 3),
        (None, "badint", 2, 3),
        (None, "big", 2, 3),
        (5, None, 2, 3),
        (6, '8" pie, big', 2, 3),
        (8, " pad ", None, 3),
    ]


def test_header_read_as_data(spark, scratch_dir):
    path = write_lines(scratch_dir)
    first = read_csv(spark, path, schemas.PRODUCTS, header=False).first()
    assert tuple(first) == (None, "name", None, None)


def test_export_overwrites_and_marks_completion(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "report")
    # Made-up report rows for the test.
    first = spark.createDataFrame([(" pad ", 1), ("", 2), (None, 3)], schemas.PRODUCTS_PER_DEPARTMENT)
    export_csv(spark.createDataFrame([("old", 9)], schemas.PRODUCTS_PER_DEPARTMENT), folder)
    export_csv(first.repartition(3), folder)
    assert is_complete_export(spark, folder)
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{folder}/part-*")))
    assert "old" not in text
    assert "pad," in text and '"",2' in text and "\n,3" in text
    back = sorted(map(tuple, read_export(spark, folder).collect()), key=repr)
    assert back == sorted([("pad", 1), (None, 2), (None, 3)], key=repr)


def test_empty_export_has_a_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "empty")
    export_csv(spark.createDataFrame([], schemas.ORDERS_PER_WEEKDAY), folder)
    text = "".join(open(p).read() for p in glob.glob(f"{folder}/part-*"))
    assert text.strip() == "Day_Of_Week,Orders_Count"
    assert read_export(spark, folder, schemas.ORDERS_PER_WEEKDAY).count() == 0
