"""Stretches of text that repeat with a period, found as maximal pairs.

Take a stretch of L words with smallest period q that no neighbouring word
extends.  Its words without the last q and its words without the first q are
equal, L - q words long, start q words apart, and can be extended together in
neither direction: they are a maximal pair.  Conversely a maximal pair that
starts q apart and is at least 3q long is such a stretch, start and end
included, so nothing has to be extended afterwards.

Maximal pairs come from the tree of LCP intervals of a document's sorted
suffixes, walked from the deepest interval up.  Each interval lists its
suffixes by place, and each suffix belongs to the class of its left word.
When intervals merge, only the nearest suffixes on either side can be partners:
equal texts that overlap by two thirds start a multiple of the smallest period
apart.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.textscan import small_batches, text_buffer

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


def sorted_suffixes(words: np.ndarray, least: int) -> np.ndarray:
    """Places of the suffixes that share ``least`` words or more with another one, in sorted order.

    ``words`` are numbers without gaps.  Suffixes that agree in their first
    ``known`` words form a group; sorting each group by the groups found
    ``known`` words further on doubles what is known.  A suffix that stands
    alone has its final rank and leaves the sort.  (Some suffixes that share
    a little less come along.)
    """
    n = len(words)
    sizes = np.bincount(words)
    rank = np.zeros(n + 1, np.int64)  # one more than the suffixes sorted before the group; 0: end of all words
    rank[:n] = (np.cumsum(sizes) - sizes)[words] + 1
    active = kept = np.flatnonzero(sizes[words] > 1)
    known = 1
    while len(active):
        key = rank[active] * (n + 1) + rank[np.minimum(active + known, n)]
        order = np.argsort(key)
        active, key = active[order], key[order]
        group = rank[active]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new_part = np.concatenate(([True], key[1:] != key[:-1]))
        place = np.arange(len(active))
        group_start = np.maximum.accumulate(np.where(new_group, place, 0))
        part_start = np.maximum.accumulate(np.where(new_part, place, 0))
        rank[active] = group + part_start - group_start
        active = active[~(new_part & np.append(new_part[1:], True))]
        known *= 2
        if known <= least:
            kept = active
    return kept[np.argsort(rank[kept])]


def common_words(words: list[int], suffixes: list[int], least: int) -> list[int]:
    """How many words each suffix shares with the one sorted before it; 0 for the first.

    Taken in the order of the text, a suffix shares at most one word less
    than the suffix one word earlier, so few words are compared twice.
    """
    before = dict(zip(suffixes[1:], suffixes))
    shared, length, previous = {}, 0, -2
    for place in sorted(before):
        length = length - 1 if place == previous + 1 and length > least else 0
        other, previous = before[place], place
        end = len(words) - max(place, other)
        while length < end and words[place + length] == words[other + length]:
            length += 1
        shared[place] = length
    return [shared.get(place, 0) for place in suffixes]


def find_runs(words: np.ndarray, periods: int, least_words: int) -> list[tuple[int, int, int]]:
    """(first word, words, period) of all runs, in order."""
    least = min(max(least_words - q, (periods - 1) * q) for q in range(1, least_words + 1))
    suffixes = sorted_suffixes(words, least).tolist()
    if not suffixes:
        return []
    words = words.tolist()
    runs: dict[tuple[int, int], int] = {}

    def merge(one: list[int], two: list[int], depth: int) -> list[int]:
        """Both lists of places in one, noting the maximal pairs between them."""
        large, small = (one, two) if len(one) >= len(two) else (two, one)
        for place in small:
            at = bisect(large, place)
            for other in large[max(0, at - 1) : at + 1]:
                first, period = min(place, other), abs(place - other)
                if depth < (periods - 1) * period or depth < least_words - period:
                    continue
                # Suffixes of one left-word class could be extended to the left: not maximal.
                if first == 0 or words[place - 1] != words[other - 1]:
                    run = first, depth + period
                    runs[run] = min(period, runs.get(run, period))
        for place in small:
            insort(large, place)
        return large

    intervals: list[tuple[int, list[int]]] = []  # (words shared with the interval before, its places)
    for place, shared in zip([*suffixes, -1], [*common_words(words, suffixes, least), 0]):
        while len(intervals) > 1 and intervals[-1][0] > shared:
            depth, places = intervals.pop()
            above, earlier = intervals.pop()
            intervals.append((above, merge(earlier, places, depth)))
        if shared < least:
            intervals, shared = [], 0
        intervals.append((shared, [place]))
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, of each run only its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame, periods: int = 4, least_words: int = 6) -> DataFrame:
    """(doc_id, runs, text) for every row of ``docs``.

    Words are what ASCII white space separates and are compared byte by byte.
    ``runs`` lists, by first word (from 0), every stretch of at least
    ``least_words`` words that holds its smallest period at least ``periods``
    times (3 or more) and that no neighbouring word extends.  ``text`` has
    only the first period of each run, its words joined by one space.  Whole
    texts are searched, one at a time or several short ones together, and
    nothing crosses from one to the next.  A null text and one without words
    have no runs and an empty text.  Repeated rows come back as often as they
    came in; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_buffer(batch.column(1))
            texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
            numbers: list[int] = []
            used = 0
            for words in texts:  # every document has numbers of its own
                seen: dict[bytes, int] = {}
                numbers += [seen.setdefault(word, used + len(seen)) for word in words]
                used += len(seen)
            runs = np.array(find_runs(np.array(numbers, np.int64), periods, least_words), np.int64).reshape(-1, 3)
            first_words = np.cumsum([0, *map(len, texts)])
            bounds = np.searchsorted(runs[:, 0], first_words)
            runs[:, 0] -= np.repeat(first_words[:-1], np.diff(bounds))
            collapsed = [without_repeats(words, runs[a:b].tolist()) for words, a, b in zip(texts, bounds, bounds[1:])]
            structs = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), structs)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(collapsed, pa.binary())], ["doc_id", "runs", "text"])

    found = docs.select("doc_id", "text").mapInArrow(search, f"doc_id bigint, runs array<{RUN_TYPE}>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) per row of ``docs``.

    The four numbers describe the run that holds its period most often (the
    first of equals) and are null without one.
    """
    found = periodic_runs(docs)

    def more_often(best, run):
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), more_often)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
