"""License notices and texts inside documents.

Documents and license templates are cut into overlapping windows of word
shingles.  A window and a template that share a MinHash band make a
candidate, which the exact share of the template's shingles found in the
document confirms.  Licenses share long passages: a match counts only if no
better match of another license explains everything it found.  So a text that
holds both the two-clause and the three-clause BSD license reports the latter.

A band is one MinHash value.  A window holds WINDOW shingles and every shingle
lies in WINDOW / STEP windows, so even a template of one shingle resembles two
windows by 1/4 and is missed with probability 0.75**(2 * BANDS), 1 in 10,000.
Longer templates contribute a window at every place and meet equal windows.  Of
a long template only the beginning is looked up: it has 2 * WINDOW shingles more
than a match may lack, so every match shares at least that many with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import ceil
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from cartlens.llm.corpus import documents, stored

SHINGLE_WORDS = 5
WINDOW, STEP = 4, 2  # shingles
MOST_SHINGLES = 5_000_000  # of all templates together, 8 bytes each
BANDS = 16
LONG_WORD = 7  # letters
MIN_CONTAINMENT = 0.9  # versions of one license differ in a single word

# Short notices by which works commonly name their license: (SPDX identifier, notice).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Released under the Apache License 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

# What source files say above their code: (SPDX identifier, name, version).
GNU_LICENSES = [
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
GNU_HEADERS = [
    (
        "-or-later",
        "free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
        "Free Software Foundation, either version {version} of the License, or (at your option) any later version",
    ),
    (
        "-only",
        "free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
        "Free Software Foundation, version {version}",
    ),
    (
        "-only",
        "free software: you can redistribute it and/or modify it under the terms of the {name} version {version} "
        "as published by the Free Software Foundation",
    ),
]
TEXTS = Path(__file__).with_name("license_texts")  # full texts, named by SPDX identifier


def license_templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of short notices, standard file headers and full license texts."""
    headers = [
        (spdx + suffix, header.format(name=name, version=version))
        for spdx, name, version in GNU_LICENSES
        for suffix, header in GNU_HEADERS
    ]
    return NOTICES + headers + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` needs it for every element."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(own: Column) -> Column:
    """Distinct hashes of all runs of SHINGLE_WORDS words; fewer words make one shingle, none make none."""

    def runs(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - SHINGLE_WORDS + 1))
        hashed = F.transform(places, lambda i: F.xxhash64(F.slice(w, i, F.lit(SHINGLE_WORDS))))
        return F.when(F.size(w) > 0, F.array_distinct(hashed)).otherwise(F.array().cast("array<bigint>"))

    return once(own, runs)


def band_keys(own: Column, step: int) -> Column:
    """Distinct band keys of all windows that begin at every ``step``-th shingle."""

    def band(windows: Column, k: int) -> Column:
        def smallest(window: Column) -> Column:
            return F.array_min(F.transform(window, lambda x: F.xxhash64(x, F.lit(k))))

        return F.transform(windows, lambda w: F.xxhash64(F.lit(k), smallest(w)))

    def keys(windows: Column) -> Column:
        return F.array_distinct(F.concat(*(band(windows, k) for k in range(BANDS))))

    def windows(s: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(s)), F.lit(step))
        return F.transform(starts, lambda i: F.slice(s, i, F.lit(WINDOW)))

    return once(once(own, windows), keys)


def hitting_words(templates: DataFrame, least: float) -> list[str]:
    """Words of which every document that matches a template has at least one.

    A match may lack a share of 1 - ``least`` of the template's shingles, so
    the words must lie in more of its shingles than that.  Long words are
    preferred, as they are rarer in prose.
    """
    chosen: set[str] = set()
    for row in templates.select(words(F.col("text")).alias("words")).coalesce(1).toLocalIterator():
        own = row["words"]
        runs = {tuple(own[i : i + SHINGLE_WORDS]) for i in range(max(1, len(own) - SHINGLE_WORDS + 1))} - {()}
        may_lack = len(runs) - max(1, ceil(least * len(runs) - 1e-9))
        left = [run for run in runs if chosen.isdisjoint(run)]
        while runs and len(runs) - len(left) <= may_lack:
            hits = Counter(word for run in left for word in set(run))
            best = max(hits, key=lambda w: (min(len(w), LONG_WORD), hits[w], w))
            chosen.add(best)
            left = [run for run in left if best not in run]
    return sorted(chosen)


def find_licenses(docs: DataFrame, templates: DataFrame, least: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, license_id, template_shingles, shared_shingles, containment), one row per document and license.

    ``templates`` has license_id and text; a license may have several texts,
    of which the best match counts.  Null and empty texts match nothing, and
    a template without words is never found.  Every task holds all templates,
    so there may be no more than `MOST_SHINGLES` of their shingles.
    """
    empty = "doc_id long, license_id string, template_shingles int, shared_shingles int, containment double"
    hitting = hitting_words(templates, least)
    if not hitting:
        return docs.sparkSession.createDataFrame([], empty)
    possible = docs.where(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(hitting)})(?![\p{{L}}\p{{N}}])"))
    texts = possible.select("doc_id", shingles(words(F.col("text"))).alias("shingles"))
    wanted = stored(
        templates.coalesce(1)
        .select("license_id", shingles(words(F.col("text"))).alias("template"))
        .where(F.size("template") > 0)
        .withColumn("template_id", F.xxhash64("license_id", "template")),
        "license-templates",
    )
    if (wanted.agg(F.sum(F.size("template"))).first()[0] or 0) > MOST_SHINGLES:
        raise ValueError(f"the templates have more than {MOST_SHINGLES} shingles")
    looked_up = F.ceil((1 - least) * F.size("template")).cast("int") + 2 * WINDOW
    beginning = F.slice("template", F.lit(1), looked_up)
    template_keys = wanted.select("template_id", F.explode(band_keys(beginning, 1)).alias("key"))
    met = (
        texts.select("doc_id", F.explode(band_keys(F.col("shingles"), STEP)).alias("key"))
        .join(F.broadcast(template_keys), "key")
        .select("doc_id", "template_id")
        .distinct()
    )
    # Templates are attached, and those that do not match dropped, before a document's matches are brought together.
    matching = (
        met.join(texts, "doc_id")
        .join(F.broadcast(wanted), "template_id")
        .select("doc_id", "license_id", "template", F.array_intersect("shingles", "template").alias("shared"))
        .where(F.size("shared") / F.size("template") >= least)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("license_id", "template", "shared")).alias("matching"))
    )

    def explained(m: Column, other: Column) -> Column:
        better = (F.size(other.shared) > F.size(m.shared)) | (F.size(other.template) < F.size(m.template))
        return (other.license_id != m.license_id) & better & (F.size(F.array_except(m.shared, other.template)) == 0)

    def own_matches(compared: Column) -> Column:
        return F.filter(compared, lambda m: ~F.exists(compared, lambda other: explained(m, other)))

    matches = (
        matching.select("doc_id", F.explode(once(F.col("matching"), own_matches)).alias("m"))
        .select(
            "doc_id",
            "m.license_id",
            F.size("m.template").alias("template_shingles"),
            F.size("m.shared").alias("shared_shingles"),
            (F.size("m.shared") / F.size("m.template")).alias("containment"),
        )
    )
    best = F.max(F.struct("containment", "template_shingles", "shared_shingles")).alias("best")
    return (
        matches.groupBy("doc_id", "license_id")
        .agg(best)
        .select("doc_id", "license_id", "best.template_shingles", "best.shared_shingles", "best.containment")
    )


def run_find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Find common licenses in all documents, by notice, file header or full text."""
    templates = spark.createDataFrame(license_templates(), "license_id string, text string")
    return find_licenses(documents(spark, root), templates)
