"""Encoding, scoring and scanning of single documents, on small made-up rows."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import bpe, decontamination, language, licenses, sharding, toxicity

# Texts with characters that tokenizers treat in special ways; all made up.
ODD_TEXTS = [
    "Hello, WORLD's  don't I'LL 123 4½",
    "<|startoftext|>hi<|endoftext|> a<|endoftext|>b",
    "ΑΣ ΟΔΟΣ Σ",
    "a\x1cb \x1f! x\x0by\x85z",
    "",
    " \n ",
    "aaaaaaaaaa aaa aaaa",
    "é é İstanbul ǅ ﬁ",
    "日本語 テスト 😀😀😀!!!",
    "x" * 30_000,
    "<|x|>",
    None,
]


def table(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.default_tokenizer()


def test_encoding_equals_the_tokenizers_library(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    docs = table(spark, ODD_TEXTS * 2)
    ids = {r.doc_id: r.ids for r in bpe.encode_documents(docs, tokenizer).collect()}
    digests = {r.doc_id: r for r in bpe.encoding_digests(docs, tokenizer).collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer).collect()}
    assert len(ids) == 2 * len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS * 2):
        expected = library.encode(text or "", add_special_tokens=False).ids
        text_back = library.decode(expected, skip_special_tokens=False)
        assert ids[i] == expected and decoded[i] == text_back
        assert digests[i].n_tokens == len(expected)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(text_back.encode()).hexdigest()


def test_encoding_an_empty_table(spark, tokenizer):
    assert bpe.encoding_digests(table(spark, []), tokenizer).count() == 0


def test_shards_are_gapless_and_only_the_new_shard_gains(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    rows = sharding.shard_documents(docs).collect()
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 260
    assert all(r.size == 3 and r.grown_shard in (r.shard, 16) for r in rows)
    assert 0 < sum(r.grown_shard == 16 for r in rows) < 300
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_shard_weights_and_files(spark, scratch_dir):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    sharding.write_shards(docs, "doc_id", [1.0, 3.0], f"{scratch_dir}/shards")
    counts = {r["shard"]: r["count"] for r in spark.read.parquet(f"{scratch_dir}/shards").groupBy("shard").count().collect()}
    assert counts[0] + counts[1] == 4000 and 2.5 < counts[1] / counts[0] < 3.5


def test_null_text_has_one_byte_in_its_shard(spark):
    row = sharding.shard_documents(table(spark, [None])).first()
    assert (row["size"], row.text_crc32, row.slot) == (1, 0, 0)


def test_toxicity_learns_marked_words(spark):
    # Made-up documents: "grumblefish" stands for an insult.
    texts = [f"word{i % 7} plain talk {'grumblefish, you' if i % 3 == 0 else 'thank you'} word{i % 5}" for i in range(600)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    held_out = [r for r in rows.values() if r.held_out and r.doc_id < 600]
    assert len(held_out) > 80
    assert all(r.predicted == int(r.doc_id % 3 == 0) for r in held_out)
    assert 0 <= rows[600].score <= 1 and rows[600].score == rows[601].score


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(table(spark, ["a", None]), labels).collect()] == [0.5, 0.5]


def test_language_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert total > 100 and right / total > 0.9


def test_language_of_odd_texts(spark):
    network = language.ByteNetwork(["aa", "bb"])
    rows = language.predict_languages(table(spark, ["123 !", None, "", "abc", "long text " * 50_000]), network).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3
    assert all(r.lang_pred in ("aa", "bb") and 0 <= r.score <= 1 for r in rows[3:])
    empty = language.identify_languages(spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string"))
    assert empty.first().lang_pred == "und"


def test_contamination_equals_brute_force(spark):
    item = " ".join(f"w{i}" for i in range(30))
    filler = " ".join(f"f{i}" for i in range(3000))
    texts = [
        f"{filler} {item.upper()} {filler}",  # hidden in a long text
        item.replace("w15", "changed"),  # 5 of 26 shingles lost: 0.81
        item.replace("w15", "changed").replace("w25", "changed"),  # below 0.8
        "two words",
        "only two words here",
        None,
        "",
    ]
    items = spark.createDataFrame([(7, item), (8, "two words"), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.find_contamination(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7), (3, 8), (4, 8)}
    assert decontamination.find_contamination(table(spark, texts), items.limit(0)).count() == 0


def test_items_of_every_size_are_found(spark):
    random = np.random.default_rng(4)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    texts = [" ".join(random.choice(vocabulary, 700)) for _ in range(300)]
    items = []
    for i, text in enumerate(texts):
        for n in (1, 2, 3, 5, 6, 7, 8, 9, 12, 30):
            at = int(random.integers(0, 700 - n))
            items.append((len(items), " ".join(text.split()[at : at + n]), i))
    shingled = [sets(text) for text in texts]
    expected = set()
    for item, text, _ in items:
        size = min(5, len(text.split()))
        own = sets(text)[size]
        expected |= {(i, item) for i, sets_of in enumerate(shingled) if len(own & sets_of[size]) >= 0.8 * len(own)}
    table_of_items = spark.createDataFrame([r[:2] for r in items], "item_id long, text string")
    found = decontamination.find_contamination(table(spark, texts), table_of_items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def sets(text):
    words = text.split()
    return {n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} for n in range(1, 6)}


def test_licenses_found_in_long_texts(spark):
    filler = "nothing of note " * 400
    texts = [f"{filler}\nLicensed under CC BY-NC 4.0.\n{filler}", "Released under the MIT License.", "the license", None, ""]
    templates = spark.createDataFrame(licenses.NOTICES, "license_id string, text string")
    found = licenses.find_licenses(table(spark, texts), templates)
    assert {(r.doc_id, r.license_id) for r in found.collect()} == {(0, "CC-BY-NC-4.0"), (1, "MIT")}
    assert licenses.find_licenses(table(spark, texts), templates.limit(0)).count() == 0
