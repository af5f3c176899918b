"""Exact, near and passage duplicates against brute force, on small made-up rows."""

import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from cartlens.llm import exact_duplicates, near_duplicates, repeated_text, secrets


def table(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, name string")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice("lorem ipsum dolor sit amet consectetur adipiscing elit sed do".split()) + str(rng.randrange(40)) for _ in range(words))


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 512), (5, 80, 512), (3, 85, 2), (5, 80, 3)])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, size, percent, block):
    """Small blocks make every meeting place crowded, so that it is split by rare shingles."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(size)
    texts = ["", None, " \n", "one", "ONE", "two words", "same words " * 40, "same  WORDS " * 40]
    for seed in range(12):
        base = prose(seed, 60 + 30 * seed).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    sets = [shingle_set(t, size) for t in texts]
    component = list(range(len(texts)))
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table(spark, texts), size, percent).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, []), 3, 85).count() == 0


def test_pairs_left_in_different_groups_are_compared(spark):
    """A meeting place whose first member is unlike two others that are alike."""
    a, b = prose(1, 300).split(), prose(2, 300).split()
    mixed = a[:200] + b[200:]
    texts = [" ".join(a), " ".join(mixed), " ".join([*mixed[:290], *["x"] * 10])]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 1}


def test_units_of_empty_and_cut_batches():
    def batch(keys):
        return pa.RecordBatch.from_pydict({c: pa.array(keys, pa.int64()) for c in ("key", "low", "high")})

    assert list(near_duplicates.whole_units([batch([])])) == []
    units = near_duplicates.whole_units([batch([]), batch([1, 1, 2]), batch([]), batch([2, 3])])
    assert [table["key"].to_pylist() for table, _ in units if table.num_rows] == [[1, 1], [2, 2], [3]]


def template_group(members):
    """Sets of 100 shingles that share 89, a similarity of 0.80; the last two share 98."""
    sets = [list(range(89)) + [1000 * i + n for n in range(100, 111)] for i in range(1, members)]
    return [*sets, [*sets[-1][:98], -1, -2]]


@pytest.mark.parametrize("members", [40, 400])
def test_a_group_just_under_the_similarity_is_not_compared_pair_by_pair(spark, members):
    rows = [(i, sorted(shingles)) for i, shingles in enumerate(template_group(members))]
    sets = spark.createDataFrame(rows, "id long, shingles array<long>")
    keys = near_duplicates.rare_shingle_keys(sets.select("id"), sets, 85).collect()
    met, compared = {}, set()
    for row in keys:
        met.setdefault(row.key, []).append(row)
    for rows in met.values():
        compared |= {frozenset((a.id, b.id)) for a in rows if a.leads for b in rows if a.id != b.id}
    assert {members - 2, members - 1} in compared
    assert len(compared) <= 2 * members


def test_exact_duplicates_equal_brute_force(spark):
    long = "x" * (exact_duplicates.BLOCK_BYTES * 5 + 3)
    texts = ["a", "A", "a ", "a", None, "", long, long, long + "y", long[:-1], "é" * 5000, "é" * 5000, "e" * 10000, "a"]
    rows = exact_duplicates.exact_duplicate_groups(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        equal = [i for i, t in enumerate(texts) if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(equal), len(equal), r.doc_id == max(equal))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert exact_duplicates.exact_duplicate_groups(table(spark, [])).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    passages = [prose(100 + i, 60 + 20 * i) for i in range(4)]
    texts = [None, "", "short", "a" * 1000, "a" * 399, "ab" * 450, prose(7, 80)[:400], prose(7, 80)[:400], prose(8, 90)[:399], prose(8, 90)[:399]]
    for i in range(25):
        parts = [prose(1000 + 50 * i + j, rng.randrange(1, 90)) for j in range(3)]
        parts.insert(1, rng.choice(passages)[rng.randrange(30) :])
        texts.append("é ".join(parts))
    texts += [texts[-1], texts[-2][5:-7]]
    size = repeated_text.MATCH
    data = [(t or "").encode() for t in texts]
    seen = {}
    for own in data:
        for p in range(len(own) - size + 1):
            seen[own[p : p + size]] = seen.get(own[p : p + size], 0) + 1
    rows = {r.doc_id: r for r in repeated_text.removal_digests(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, own in enumerate(data):
        gone = bytearray(len(own))
        for p in range(len(own) - size + 1):
            if seen[own[p : p + size]] > 1:
                gone[p : p + size] = b"\x01" * size
        kept = bytes(b for b, g in zip(own, gone) if not g)
        spans = len(re.findall(b"\x01+", bytes(gone)))
        r = rows[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(own), sum(gone), spans), i
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_text.removal_digests(table(spark, [])).count() == 0


def test_secret_scan_learns_from_findings(spark):
    """All keys below are random strings made up for this test."""
    rng = random.Random(5)
    texts = []
    for i in range(200):
        value = "".join(rng.choice("0123456789abcdef") for _ in range(32))
        texts.append(f"the api token = {value} was used" if i % 2 else f"card {rng.randrange(10**15, 10**16)} and word")
    docs = table(spark, [*texts, None, ""])
    findings = secrets.find_candidates(docs.where("doc_id < 150"), path="name").selectExpr("*", "CAST(doc_id % 2 AS INT) AS label")
    words = spark.createDataFrame([("token",), ("nothing",), ("ordinary",)], "word string")
    rows = secrets.scan_secrets(docs, findings, words, path="name").collect()
    assert len(rows) == 200
    assert all(r.is_secret == bool(r.doc_id % 2) for r in rows)
