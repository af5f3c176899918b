"""Removal of long passages that occur more than once in a corpus.

A byte goes if it is covered by a string of MATCH bytes that also starts at
another place, in the same document or elsewhere.  As in a suffix array,
starting places are arranged into intervals with a common continuation, and
an interval with one member is done with.  Intervals are refined in rounds
over ever shorter runs of starting places instead of one byte at a time:

1. Every starting place belongs to an anchor, the place with the smallest
   hash in its string.  Equal strings have their anchors at the same place,
   so runs of starting places are cut alike in all copies of a passage.
2. The bytes common to all strings of a run are its core; the bytes that any
   of them covers are its whole.  A core that occurs once settles the run
   (nothing repeats), and so does a whole that occurs twice (all repeats).
3. Runs settled by neither, which lie at the ends of repeated passages, are
   cut into shorter runs.  Runs of a single place are always settled.

Rows are hashes of runs, never suffixes, so the work is a few aggregations
that shrink from round to round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import documents, stored
from cartlens.llm.textscan import BYTE_VALUES, mix, power_tables, small_batches, text_buffer

MATCH = 400  # bytes
ANCHOR = 32  # bytes hashed to choose anchors
RUN_LENGTHS = (128, 16, 1)
PIECE = 1 << 19  # starting places handled at once
RUN_SCHEMA = "doc_id long, start int, places int, ahead int, core long, whole long"


class Hashes:
    """Hashes of any substring of one piece of text."""

    def __init__(self, data: np.ndarray):
        up, self.down = power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def anchored_runs(hashes: Hashes, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, places, ahead) of the runs of starting places that share an anchor.

    ``ahead`` is the distance from the run's first place to its anchor.
    """
    width = MATCH - ANCHOR + 1
    at = np.arange(places + width - 1)
    low = np.uint64((1 << 21) - 1)  # the place breaks ties: the first of equal hashes wins
    smallest = (hashes.of(at, at + ANCHOR) & ~low) | at.astype(np.uint64)
    size = 1
    while size * 2 <= width:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    anchors = (np.minimum(smallest[:places], smallest[width - size : width - size + places]) & low).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts, np.diff(starts, append=places), anchors[starts] - starts


def cut_runs(hashes: Hashes, starts: np.ndarray, places: np.ndarray, ahead: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of at most ``length`` places, cut at fixed distances from the anchor.

    Returns (source run, start, places, ahead, core, whole).
    """
    first, last = ahead // length, (ahead - places + 1) // length
    counts = first - last + 1
    source = np.repeat(np.arange(len(starts)), counts)
    cell = first[source] - (np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts))
    near = np.minimum(ahead[source], cell * length + length - 1)
    far = np.maximum(ahead[source] - places[source] + 1, cell * length)
    begin = starts[source] + ahead[source] - near
    core_start = starts[source] + ahead[source] - cell * length
    core = hashes.of(core_start, core_start - length + 1 + MATCH) + cell.astype(np.uint64)
    whole = hashes.of(begin, begin + near - far + MATCH) + (near * MATCH + far).astype(np.uint64)
    return [source, begin, near - far + 1, near, mix(core), mix(whole)]


def run_batch(ids: pa.Array, runs: list[np.ndarray]) -> pa.RecordBatch:
    source, start, places, ahead, core, whole = runs
    columns = [ids.take(pa.array(source)), *(pa.array(c, pa.int32()) for c in (start, places, ahead))]
    columns += [pa.array(c.view(np.int64)) for c in (core, whole)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "places", "ahead", "core", "whole"])


def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of all texts, of the first length."""
    for batch in small_batches(batches):
        data, offsets = text_buffer(batch.column(1))
        made, held = [], 0
        for i in np.flatnonzero(np.diff(offsets) >= MATCH).tolist():
            text = data[offsets[i] : offsets[i + 1]]
            for lo in range(0, len(text) - MATCH + 1, PIECE):
                piece = text[lo : lo + PIECE + MATCH - 1]
                hashes = Hashes(piece)
                runs = cut_runs(hashes, *anchored_runs(hashes, len(piece) - MATCH + 1), RUN_LENGTHS[0])
                runs[0], runs[1] = np.full(len(runs[0]), i), runs[1] + lo
                made.append(runs)
                held += len(runs[0])
            if held > 100_000:
                yield run_batch(batch.column(0), [np.concatenate(c) for c in zip(*made)])
                made, held = [], 0
        if made:
            yield run_batch(batch.column(0), [np.concatenate(c) for c in zip(*made)])


def shorter_runs(length: int):
    """Cuts the unsettled runs listed with each text (doc_id, text, runs) to ``length``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_buffer(batch.column(1))
            lists = batch.column(2)
            for i in range(batch.num_rows):
                runs = lists.slice(i, 1).flatten()
                start, places, ahead = (runs.field(c).to_numpy().astype(np.int64) for c in range(3))
                text = data[offsets[i] : offsets[i + 1]]
                order = np.argsort(start)
                for group in np.split(order, np.flatnonzero(np.diff(start[order] // PIECE)) + 1):
                    lo = int(start[group[0]])
                    hashes = Hashes(text[lo : int((start + places)[group].max()) + MATCH])
                    made = cut_runs(hashes, start[group] - lo, places[group], ahead[group], length)
                    made[0], made[1] = np.full(len(made[0]), i), made[1] + lo
                    yield run_batch(batch.column(0), made)

    return cut


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the strings that start in each text's repeated runs (doc_id, text, runs)."""
    for batch in small_batches(batches):
        data, offsets = text_buffer(batch.column(1))
        out = []
        for i in range(batch.num_rows):
            runs = batch.column(2).slice(i, 1).flatten()
            start, places = (runs.field(c).to_numpy().astype(np.int64) for c in range(2))
            text = data[offsets[i] : offsets[i + 1]]
            depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + places + MATCH - 1, minlength=len(text) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            out.append((int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), text[~gone].tobytes()))
        removed, spans, kept = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_removed", "n_spans", "kept_bytes"],
        )


def settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repeated runs, unsettled runs) of one round.

    A whole that occurs again is settled, but one copy of it stays among the
    unsettled runs while others share its core, for them to be compared with.
    Lists of cores are stored before they are joined: only a join of two plain
    tables can be split where one core holds a large share of the runs.
    """
    cores = runs.groupBy("core").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    cores = stored(cores.select("core"), "repeated-text-cores")
    shared = stored(runs.join(cores, "core"), "repeated-text-shared")
    place = F.struct("doc_id", "start", "places", "ahead")
    wholes = shared.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"))
    wholes = stored(wholes, "repeated-text-wholes")
    repeated = shared.join(wholes.where("copies > 1").select("core", "whole"), ["core", "whole"]).select(
        "doc_id", "start", "places"
    )
    unsettled_cores = stored(wholes.where("copies = 1").select("core").distinct(), "repeated-text-unsettled")
    return repeated, wholes.join(unsettled_cores, "core").select("place.*")


def with_runs(texts: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """(doc_id, text, runs): texts that have runs, with all of them in a list."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    return texts.join(listed, "doc_id").select("doc_id", "text", "runs")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_removed, n_spans, kept_bytes) of the documents that lose text.

    Texts are UTF-8 bytes.  Null texts and texts shorter than MATCH bytes lose
    nothing and have no row.  doc_id must identify a document.
    """
    runs = stored(docs.select("doc_id", "text").mapInArrow(first_runs, RUN_SCHEMA), "repeated-text-runs")
    repeated, unsettled = settle(runs)
    found = [repeated]
    touched = repeated.select("doc_id").union(unsettled.select("doc_id")).distinct()
    texts = stored(docs.select("doc_id", "text").join(touched, "doc_id"), "repeated-text-texts")
    for length in RUN_LENGTHS[1:]:
        listed = with_runs(texts, unsettled, "start", "places", "ahead")
        repeated, unsettled = settle(listed.mapInArrow(shorter_runs(length), RUN_SCHEMA))
        found.append(repeated)
    every = found[0].unionByName(found[1]).unionByName(found[2])
    return with_runs(texts, every, "start", "places").mapInArrow(
        remove_spans, "doc_id long, n_removed long, n_spans long, kept_bytes binary"
    )


def removal_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, n_kept) for every document; null is empty.

    ``n_kept`` counts the bytes that are left.
    """
    removed = remove_repeated_text(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("left"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return whole.join(removed, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("left", "whole").alias("kept_sha256"),
        (F.col("n_bytes") - F.coalesce("n_removed", F.lit(0))).alias("n_kept"),
    )


def run_removal_digests(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages from all documents."""
    return removal_digests(documents(spark, root))
