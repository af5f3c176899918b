"""License texts, file headers and notices in documents."""

import pytest

from cartlens.llm import licenses

GNU_HEADER = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
"""


@pytest.fixture(scope="module")
def templates(spark):
    return spark.createDataFrame(licenses.license_templates(), "license_id string, text string")


def found(spark, templates, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs, templates).collect()
    return [sorted(r.license_id for r in rows if r.doc_id == i) for i in range(len(texts))]


def test_every_full_text_is_found_as_itself(spark, templates):
    files = sorted(licenses.TEXTS.glob("*.txt"))
    texts = [f"Copyright 2020 A. Writer\n\n{path.read_text(encoding='utf-8')}\nend of file" for path in files]
    assert found(spark, templates, texts) == [[path.stem] for path in files]


def test_file_headers_name_license_and_version(spark, templates):
    two, three = GNU_HEADER.format("", 2), GNU_HEADER.format("", 3)
    texts = [two, three, GNU_HEADER.format("Affero ", 3), GNU_HEADER.format("Lesser ", 3), two + "int x;" + three]
    expected = [["GPL-2.0-or-later"], ["GPL-3.0-or-later"], ["AGPL-3.0-or-later"], ["LGPL-3.0-or-later"]]
    assert found(spark, templates, texts) == [*expected, ["GPL-2.0-or-later", "GPL-3.0-or-later"]]


def test_notices_in_markup(spark, templates):
    texts = [mark + text + mark for _, text in licenses.NOTICES for mark in ("_", "**", "«")]
    assert all(found(spark, templates, texts))


def test_odd_tables(spark, templates):
    text = "Released under the MIT License. " + "nothing of note " * 100_000
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license_id string")
    assert [(r.doc_id, r.license_id) for r in licenses.find_licenses(docs, templates).collect()] == [(1, "MIT")]
    assert licenses.find_licenses(docs.limit(0), templates).count() == 0
