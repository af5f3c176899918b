"""Benchmark decontamination: documents that contain a test item.

Test items are short and documents long, so whole-document MinHash would see
almost no resemblance.  Items are therefore partitioned by size.  Items of one
shingle are looked up by its hash.  For every other size class documents are cut into overlapping windows of twice the class's size,
so that some window holds the whole item and resembles it.  A window sharing
any MinHash value with an item makes the pair a candidate, and the candidate
is verified by the exact share of the item's shingles found in the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import documents
from cartlens.llm.textscan import MinHasher, shingle_hashes, small_batches, text_buffer, word_hashes
from cartlens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# The least resemblance of an item to its window is 0.8 * (u/2) over 2u + 0.1u
# shingles, 0.19.  48 values miss such a pair with probability 0.81**48 = 4e-5.
# Items of 2 to 4 shingles must be there whole: 2 of 8 shingles, 0.75**48 = 1e-6.
HASHES = 48
ITEMS_AT_ONCE = 20_000  # test items searched for in one pass over the documents
SMALLEST_CLASS = 4
MIN_HASH = MinHasher(HASHES)


def block_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of consecutive blocks of ``size`` inside each text, and the text of each block."""
    counts = -(-np.diff(bounds) // size)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate(([0], np.cumsum(counts)))
    return bounds[owner] + (np.arange(len(owner)) - first[owner]) * size, owner


def equal_values(values: np.ndarray, items: np.ndarray, found: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """(text, item) for every text value in ``found`` that equals an item's; ``values`` are sorted."""
    lo = np.searchsorted(values, found)
    hit = np.flatnonzero(values[np.minimum(lo, len(values) - 1)] == found)
    lo, copies = lo[hit], np.searchsorted(values, found[hit], "right") - lo[hit]
    place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(lo, copies)
    return np.stack([np.repeat(owner[hit], copies), items[place]], 1)


class ItemIndex:
    """MinHash values and shingle sets of a bounded block of test items."""

    def __init__(self, ids: list[int], texts: pa.Array):
        words, word_bounds = word_hashes(*text_buffer(texts))
        counts = np.diff(word_bounds)
        self.ids = np.array(ids, np.int64)
        self.sets: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(ids)
        self.words = {}  # number of words in a shingle -> items compared by such shingles
        for size in sorted({min(int(c), SHINGLE_WORDS) for c in counts if c}):
            shingles, bounds = shingle_hashes(words, word_bounds, size)
            items = np.flatnonzero(np.minimum(counts, SHINGLE_WORDS) == size)
            for i in items:
                self.sets[i] = np.unique(shingles[bounds[i] : bounds[i + 1]])
            self.words[size] = items
        self.single: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.classes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for size, items in self.words.items():
            distinct = np.array([len(self.sets[i]) for i in items])
            alone, items = items[distinct == 1], items[distinct > 1]
            if len(alone):
                values = np.concatenate([self.sets[i] for i in alone])
                order = np.argsort(values)
                self.single[size] = values[order], alone[order]
            if not len(items):
                continue
            shingle_counts = counts[items] - size + 1
            classes = np.maximum(SMALLEST_CLASS, 2 ** np.ceil(np.log2(shingle_counts)).astype(int))
            for width in np.unique(classes):
                own = items[classes == width]
                sets = [self.sets[i] for i in own]
                starts = np.cumsum([0, *map(len, sets)])[:-1]
                values = MIN_HASH.minima(np.concatenate(sets), starts)
                order = np.argsort(values, axis=1)
                self.classes[size, int(width)] = (np.take_along_axis(values, order, 1), own[order])

    def candidates(self, size: int, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs that share a lone shingle or a MinHash value of a window."""
        found = []
        if size in self.single and len(shingles):
            found.append(equal_values(*self.single[size], shingles, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))))
        finer, finer_starts = None, None
        for (words, width), (values, items) in sorted(self.classes.items(), key=lambda entry: entry[0]):
            starts, owner = block_starts(bounds, width)
            if words != size or not len(starts):
                continue
            if finer is None:
                finer = MIN_HASH.minima(shingles, starts)
            else:  # widths are powers of two, so larger blocks are made of whole smaller ones
                finer = np.minimum.reduceat(finer, np.searchsorted(finer_starts, starts), axis=1)
            finer_starts = starts
            blocks = finer.copy()
            follows = owner[1:] == owner[:-1]
            blocks[:, :-1] = np.where(follows, np.minimum(finer[:, :-1], finer[:, 1:]), finer[:, :-1])
            for k in range(HASHES):
                found.append(equal_values(values[k], items[k], blocks[k], owner))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)

    def contained(self, data: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, the item's shingles, those found in the text) for every match."""
        words, word_bounds = word_hashes(data, offsets)
        for size in self.words:
            shingles, bounds = shingle_hashes(words, word_bounds, size)
            for text, item in self.candidates(size, shingles, bounds).tolist():
                own = self.sets[item]
                shared = int(np.isin(own, shingles[bounds[text] : bounds[text + 1]]).sum())
                if shared >= least * len(own):
                    yield text, item, len(own), shared


def find_contamination(docs: DataFrame, items: DataFrame, least: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared_shingles, containment) for every contained item.

    ``items`` has item_id and text.  Shingles are runs of five words without
    regard to ASCII case; an item of fewer words is looked for as one run.
    Items without words match nothing, and neither do null or empty texts.
    Items are held by every task in blocks of bounded number; with more
    items, the documents are read once per block.
    """
    spark = docs.sparkSession
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    result = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = spark.sparkContext.broadcast(ItemIndex(held["item_id"].to_pylist(), held["text"].combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                rows = np.array(list(index.value.contained(*text_buffer(batch.column(1)), least)), np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows[:, 0])),
                        pa.array(index.value.ids[rows[:, 1]]),
                        pa.array(rows[:, 2]),
                        pa.array(rows[:, 3]),
                        pa.array(rows[:, 3] / rows[:, 2]),
                    ],
                    ["doc_id", "item_id", "item_shingles", "shared_shingles", "containment"],
                )

        found = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, item_shingles long, shared_shingles long, containment double"
        )
        result = found if result is None else result.unionByName(found)
    return result


def run_find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find the items of the benchmark table in all documents."""
    return find_contamination(documents(spark, root), read_table(spark, root, "benchmark"))
