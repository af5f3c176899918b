"""The whole corpus pipeline on made-up documents, of which each stage drops known ones."""

import os

import numpy as np
import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    """(documents, labels, benchmark items, expected doc_ids after each stage)."""
    random = np.random.default_rng(8)
    vocabulary = np.array([f"word{i}" for i in range(4000)])

    def prose(words=120):
        return list(random.choice(vocabulary, words))

    texts = {i: prose() for i in range(600)}
    toxic = set(range(0, 600, 3))
    for i in toxic:  # "grumblefish" stands for an insult
        texts[i][10:13] = ["grumblefish,", "you", "grumblefish"]
    clean = set(texts) - toxic
    texts = {i: " ".join(words) for i, words in texts.items()}
    labels = [(i, int(i in toxic)) for i in texts]

    texts |= {700: texts[1], 701: texts[1], 702: texts[2]}  # exact copies
    texts |= {710: texts[4] + " more", 711: "some " + texts[4] + " more"}  # near copies
    items = [(1, " ".join(prose(20))), (2, ""), (3, None)]
    texts |= {720: " ".join([*prose(300), items[0][1], *prose(300)]), 730: None, 731: "", 732: " ", 733: " ".join(prose(30_000))}
    after_toxicity = clean | {i for i in texts if i >= 700}
    after_exact = after_toxicity - {1, 700, 2, 730}
    after_near = after_exact - {710, 711}
    return texts, labels, items, [after_toxicity, after_exact, after_near, after_near - {720}, after_near - {720}]


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    texts, labels, items, _ = corpus
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_drops_what_it_should(spark, corpus, folder):
    texts, _, _, expected = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), kept in zip(corpus_pipeline.STAGES, expected):
        result = stage(spark, docs, folder)
        assert {r.doc_id for r in result.select("doc_id").collect()} == kept, name
        if name != "BPE encoding":
            assert result.columns == docs.columns
            docs = spark.createDataFrame(result.collect(), docs.schema)
    assert {r.doc_id: len(r.ids) > 0 for r in result.collect()} == {i: bool((texts[i] or "").strip()) for i in expected[-1]}
    assert corpus_pipeline.run(spark, folder).count() == len(expected[-1])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
