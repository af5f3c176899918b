"""Toxicity scoring with a sparse linear model.

Documents are described by hashed words, pairs of neighbouring words and
pairs of words with one word between them (skip-grams).  A logistic
regression is fitted by FTRL-proximal: every coordinate has its own learning
rate, and the L1 term keeps coordinates at exactly zero until they have
earned a weight, so the fitted model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import documents, id_bucket
from cartlens.llm.textscan import mix, small_batches, text_buffer, word_hashes
from cartlens.sources.tables import read_table

BUCKET_BITS = 20  # hash space of the features, and so the largest possible model
BIAS = 1 << BUCKET_BITS
MAX_EXAMPLES = 6_000  # labelled documents the model is fitted on
TOXIC_FROM = 0.3
HELD_OUT_BUCKETS, HELD_OUT_BUCKET = 4, 2

# Words end at white space and ASCII punctuation, so "word," is "word".
NOT_IN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0
    epochs: int = 4


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts and the number of the text each belongs to."""
    words, bounds = word_hashes(data, offsets, NOT_IN_WORDS)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found, owners = [words >> np.uint64(64 - BUCKET_BITS)], [owner]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = owner[gap:] == owner[:-gap]
        pair = mix((words[:-gap] * np.uint64(salt) + words[gap:])[same])
        found.append(pair >> np.uint64(64 - BUCKET_BITS))
        owners.append(owner[gap:][same])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def distinct_features(found: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features once, ordered by text."""
    keys = np.unique((owners << BUCKET_BITS) | found)
    return keys & ((1 << BUCKET_BITS) - 1), keys >> BUCKET_BITS


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> tuple[np.ndarray, float]:
    """Weights (dense, mostly zero) and bias from each example's distinct features.

    Every example also lists BIAS, the coordinate after the last bucket.
    """
    size = BIAS + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at) -> np.ndarray:
        own = z[at]
        step = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(np.abs(own) <= settings.l1, 0.0, (np.sign(own) * settings.l1 - own) / step)

    order = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / settings.alpha * w
    fitted = weights(slice(None))
    return fitted[:-1].astype(np.float32), float(fitted[-1])


def training_examples(labelled: DataFrame, max_examples: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct features, BIAS included, and labels of at most about ``max_examples`` documents.

    ``labelled`` has doc_id, text and label.  With more labelled documents
    than the bound, a hash of the id picks an even sample of them.
    """
    rows = labelled.where(F.col("label").isNotNull())
    share = min(1.0, max_examples / max(1, rows.select("doc_id").count()))
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, owners = distinct_features(*features(*text_buffer(batch.column(1))))
            bounds = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            found, bounds = np.insert(found, bounds[1:], BIAS), (bounds + np.arange(len(bounds))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, batch.column(2)], ["doc_id", "features", "label"])

    described = picked.select("doc_id", "text", F.col("label").cast("int").alias("label"))
    table = described.mapInArrow(describe, "doc_id long, features array<int>, label int").toArrow().sort_by("doc_id")
    lists = [chunk.slice(i, 1).flatten().to_numpy() for chunk in table["features"].chunks for i in range(len(chunk))]
    return lists, table["label"].to_numpy().astype(float)


def score_documents(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score): the probability that a document is toxic.

    Whole texts are scored.  A feature counts once however often it occurs;
    null and empty texts get the score of the bias alone.
    """
    kept = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((kept.astype(np.int32), weights[kept]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own = model.value
        dense = np.zeros(1 << BUCKET_BITS, np.float32)
        dense[at] = own
        for batch in small_batches(batches):
            found, owners = features(*text_buffer(batch.column(1)))
            weighted = dense[found] != 0
            found, owners = distinct_features(found[weighted], owners[weighted])
            total = bias + np.bincount(owners, dense[found], batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``labels`` has doc_id and toxic (0 or 1).  Documents whose id falls into
    the held-out bucket are never used for fitting.  Without usable labels
    every score is 0.5 (the model is empty).
    """
    held_out = id_bucket(F.col("doc_id"), HELD_OUT_BUCKETS) == HELD_OUT_BUCKET
    marks = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    examples, marked = training_examples(docs.select("doc_id", "text").join(marks, "doc_id"), max_examples)
    weights, bias = fit_ftrl(examples, marked)
    return score_documents(docs, weights, bias).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model fitted on the labels table."""
    return toxicity_scores(documents(spark, root), read_table(spark, root, "labels"))
