"""Very long texts and empty tables."""

import math
import random
import struct

import pytest
import xxhash

from cartlens.llm import decontamination, language, near_duplicates, repeated_text, sharding, toxicity


def table(spark, texts):
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def long_prose(seed, words):
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(10**9):x}" for _ in range(words))


def test_passages_across_the_pieces_of_long_texts(spark):
    passage = long_prose(0, 500)
    first, second = long_prose(1, 150_000), long_prose(2, 150_000)
    at = repeated_text.PIECE - len(passage) // 2  # the passage lies across the end of a piece
    texts = [first[:at] + "<" + passage + ">" + first[at:], second[:-100] + "[" + passage + "]" + second[-100:], first[:300]]
    assert all(len(text) > 2 * repeated_text.PIECE for text in texts[:2])
    rows = {r.doc_id: r for r in repeated_text.removal_digests(table(spark, texts)).collect()}
    assert [(rows[i].n_removed, rows[i].n_spans, rows[i].n_kept) for i in range(3)] == [
        (len(passage), 1, len(first) + 2),
        (len(passage), 1, len(second) + 2),
        (0, 0, 300),
    ]


def test_near_copies_of_a_long_text(spark):
    text = long_prose(3, 300_000)
    rows = near_duplicates.near_duplicate_groups(table(spark, [text, text + " end", "start " + text[5_000:], long_prose(4, 300_000)]), 5, 80)
    assert {r.doc_id: r.component_id for r in rows.collect()} == {0: 0, 1: 0, 2: 0, 3: 3}


def test_shards_equal_a_plain_draw(spark):
    """Each key goes to the shard with the lowest -ln(u) / weight."""
    weights = [1.0, 2.5, 0.5, 1.0]

    def winner(key):
        scores = []
        for shard, weight in enumerate(weights):
            seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
            uniform = ((xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 11) + 0.5) / 2**53
            scores.append((-math.log(uniform) / weight, shard))
        return min(scores)[1]

    keys = spark.range(-500, 3000)
    rows = keys.select("id", sharding.rendezvous_shard(keys.id, weights).alias("shard")).collect()
    assert all(r["shard"] == winner(r.id) for r in rows)


def test_long_texts_are_scored_and_sharded(spark):
    docs = table(spark, ["word " * 2_000_000, "word"])
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity_scores(docs, labels).collect())
    assert {r.doc_id: r["size"] for r in sharding.shard_documents(docs).collect()} == {0: 10_000_001, 1: 5}


@pytest.mark.parametrize("operator", [
    lambda docs, labels, items: toxicity.toxicity_scores(docs, labels),
    lambda docs, labels, items: language.identify_languages(docs),
    lambda docs, labels, items: decontamination.find_contamination(docs, items),
])
def test_no_documents(spark, operator):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert operator(table(spark, []), labels, items).count() == 0
