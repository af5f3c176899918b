"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has 64 symbols of 16 bits; two documents differ in a symbol with
a probability of one minus their Jaccard similarity.  From the wanted
similarity follows a distance in symbols that such pairs exceed once in ten
thousand times.  Signatures are split into so many chunks that any pair
within the distance has a chunk with at most one differing symbol
(pigeonhole).  Each chunk is indexed once per symbol that may differ, leaving
that symbol out, so every such pair meets under at least one key.

Pairs that meet are confirmed on their full shingle sets.  Groups are never
expanded into all their pairs: documents with equal sets stand for one, each
meeting place first links its members to one of them, then along a spanning
forest of likely pairs, and only members that are still in different groups
are compared with each other afterwards.  Where very many members meet, they
are first split by the rare shingles that a linked pair must have in common, so
texts that merely share a template are not compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.corpus import documents, stored
from cartlens.llm.textscan import MinHasher, mix, shingle_hashes, small_batches, text_buffer, word_hashes
from cartlens.operators.components import connected_components

SYMBOLS = 64
FINE_SYMBOLS = 1024  # of one byte, to sort out pairs before their sets are fetched
BLOCK = 512  # members of one key compared as a unit; keys with more are split by rare shingles
BEFORE = 8  # rarer shingles noted with each, to tell whether a pair has met under one of them
MISSED = 1e-4  # pairs at exactly the wanted similarity whose signatures are too far apart


def signature_distance(percent: int, symbols: int = SYMBOLS) -> int:
    """Differing symbols that pairs of ``percent`` similarity exceed with probability MISSED at most."""
    differ, within = 1 - percent / 100, 0.0
    for distance in range(symbols + 1):
        within += math.comb(symbols, distance) * differ**distance * (1 - differ) ** (symbols - distance)
        if 1 - within <= MISSED:
            return distance
    return symbols


def chunk_of_symbol(distance: int) -> np.ndarray:
    """Chunk number of each symbol; some chunk of any pair within ``distance`` has at most one error."""
    return np.arange(SYMBOLS) * (distance // 2 + 1) // SYMBOLS


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and their offsets."""
    shingles, bounds = shingle_hashes(*word_hashes(data, offsets), words)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def sign(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature); set_a and set_b identify the shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(SYMBOLS)
        for batch in small_batches(batches):
            shingles, bounds = shingle_sets(*text_buffer(batch.column(1)), words)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles)))
            squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles * shingles))))
            filled = np.flatnonzero(np.diff(bounds))
            symbols = np.zeros((batch.num_rows, SYMBOLS), np.uint16)
            symbols[filled] = (hasher.minima(shingles, bounds[filled]) >> np.uint64(20)).T.astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(bounds)),
                    pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                    pa.array((squares[bounds[1:]] - squares[bounds[:-1]]).view(np.int64)),
                    pa.array([row.tobytes() for row in symbols], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    )


def chunk_keys(symbols: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """For each signature and symbol, a hash of the other symbols of its chunk."""
    place = np.arange(1, SYMBOLS + 1, dtype=np.uint64) << np.uint64(16)
    values = mix(symbols.astype(np.uint64) + place)
    whole = np.add.reduceat(values, np.flatnonzero(np.diff(chunks, prepend=-1)), axis=1)[:, chunks]
    return mix(whole - values + place).view(np.int64)


def first_key(a: np.ndarray, b: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """The first key that each two signatures have in common, so that a pair is reported once."""
    differ = a != b
    errors = np.add.reduceat(differ, np.flatnonzero(np.diff(chunks, prepend=-1)), axis=1, dtype=np.int64)[:, chunks]
    symbol = ((errors == 0) | (differ & (errors == 1))).argmax(axis=1)
    return chunk_keys(a, chunks)[np.arange(len(a)), symbol]


def index_keys(signed: DataFrame, chunks: np.ndarray) -> DataFrame:
    """(key, id): the keys under which each signature is found."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, SYMBOLS)
            ids = np.repeat(batch.column(0).to_numpy(), SYMBOLS)
            own = chunk_keys(symbols, chunks).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(ids)], ["key", "id"])

    return signed.select("id", "signature").mapInArrow(keys, "key long, id long")


def rare_shingle_keys(ids: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(key, id, leads, before): shingles under which all pairs of ``ids`` with the wanted similarity meet.

    Order each set by how many of ``ids`` hold a shingle, rarest first.  Two
    sets of a and b shingles that are to be linked share o = p(a + b) / (100 + p)
    or more, so their first common shingle has at most a - o and b - o
    others before it.  As o is at least pa / 100, it lies in the first
    (100 - p) / 100 of both sets, and in the first (100 - p) / (100 + p) of one
    of them, which is said to lead.  Only pairs with a leading member need a comparison.
    ``before`` has the set's BEFORE shingles ahead of this one, filled up with the shingle itself.
    """
    held = ids.join(sets, "id").select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    counts = held.groupBy("key").agg(F.count("id").alias("holders"))
    order = Window.partitionBy("id").orderBy("holders", "key")
    rarer = F.collect_list("key").over(order.rowsBetween(-BEFORE, -1))
    filled = F.slice(F.concat(rarer, F.array_repeat("key", BEFORE)), 1, BEFORE)
    placed = held.join(counts, "key").select("*", (F.row_number().over(order) - 1).alias("ahead"), filled.alias("before"))
    return placed.where((F.col("holders") > 1) & (100 * F.col("ahead") <= (100 - percent) * F.col("size"))).select(
        "key", "id", ((100 + percent) * F.col("ahead") <= (100 - percent) * F.col("size")).alias("leads"), "before"
    )


def met_before(a: np.ndarray, b: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each two members of a rare shingle's key also share one of the shingles noted before it."""
    return ((a[:, :, None] == b[:, None, :]) & (a != keys[:, None])[:, :, None]).any(axis=(1, 2))


def comparison_units(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Members of one key that are compared with each other, in adjacent rows of one task.

    ``members`` has key, id, leads and component; ``signatures`` is attached by id
    and last, because it is large.  Leading members are compared with all
    members of their key.  Both kinds are dealt into blocks of about BLOCK, and every
    two blocks with a leading one are a unit (key, low, high), so a key
    with very many members is spread over many tasks.
    """
    leading = F.ceil(F.count_if("leads") / BLOCK).cast("int")
    others = F.ceil(F.count_if(~F.col("leads")) / BLOCK).cast("int")
    blocks = members.groupBy("key").agg(leading.alias("leading"), others.alias("others")).where("leading > 0")
    own = F.when(F.col("leads"), F.expr("pmod(xxhash64(id), leading)")).otherwise(F.expr("leading + pmod(xxhash64(id), others)"))
    last = F.when(F.col("leads"), F.col("leading") + F.col("others")).otherwise(F.col("leading")) - 1
    units = (
        members.join(blocks, "key")
        .select("*", own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select(*members.columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(signatures, "id")
    )
    return units.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "own", "id")


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of complete units, and the number of each row's unit."""
    held = None
    for batch in chain(batches, [None]):
        filled = [b for b in (held, batch) if b is not None and b.num_rows]
        if not filled:
            continue
        table = pa.Table.from_batches(filled).combine_chunks()
        unit = np.stack([table[c].to_numpy() for c in ("key", "low", "high")])
        fresh = np.flatnonzero((unit[:, 1:] != unit[:, :-1]).any(axis=0)) + 1
        done = table.num_rows if batch is None else int(fresh[-1]) if len(fresh) else 0
        held = None if batch is None else table.slice(done).combine_chunks().to_batches()[0]
        yield table.slice(0, done), np.searchsorted(fresh, np.arange(done), "right")


def pairs_apart(table: pa.Table, number: np.ndarray, component: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """(places, shift): each place and the one ``shift`` later are a pair of one unit that may be linked.

    The earlier is of the unit's low block, whose members lead, and the later of its high block.
    ``component`` is read anew for every shift, so a caller may merge components on the way.
    """
    sizes, own, low, high = (table[c].to_numpy() for c in ("n_shingles", "own", "low", "high"))
    at, shift = np.flatnonzero(own == low), 0
    while len(at):
        shift += 1
        at = at[at + shift < len(number)]
        at = at[number[at] == number[at + shift]]
        less, more = np.minimum(sizes[at], sizes[at + shift]), np.maximum(sizes[at], sizes[at + shift])
        apart = (component[at] != component[at + shift]) & (own[at + shift] == high[at])
        yield at[apart & (100 * less >= percent * more)], shift


def pair_batch(ids: np.ndarray, places: np.ndarray, shift: int) -> pa.RecordBatch:
    ends = np.sort(np.stack([ids[places], ids[places + shift]]), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["src", "dst"])


def signature_rows(column: pa.ChunkedArray, symbols: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, symbols)


def likely_forest(members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) that probably have the wanted similarity and join different components.

    A pair is left out where pairs already chosen by its task connect its
    ends, so a key gives fewer pairs than it has members.
    """
    expected = SYMBOLS * (100 - percent) // 100  # differing symbols of a pair of exactly this similarity

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_units(batches):
            ids, component = table["id"].to_numpy(), table["component"].to_numpy().copy()
            symbols = signature_rows(table["signature"], SYMBOLS, np.uint16)
            for apart, shift in pairs_apart(table, number, component, percent):
                chosen = []
                for place in apart[(symbols[apart] != symbols[apart + shift]).sum(axis=1) <= expected]:
                    if component[place] != component[place + shift]:
                        component[component == component[place + shift]] = component[place]
                        chosen.append(place)
                if chosen:
                    yield pair_batch(ids, np.array(chosen), shift)

    return comparison_units(members, signatures).mapInArrow(choose, "src long, dst long").distinct()


def close_pairs(members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """All pairs (src, dst), each once, of different components that share a key and are close in both signatures.

    A pair is left out under a key if it also meets under an earlier one.
    """
    rare = "before" in members.columns  # keys are rare shingles
    distance, fine_distance = signature_distance(percent), signature_distance(percent, FINE_SYMBOLS)
    chunks = chunk_of_symbol(distance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_units(batches):
            ids, keys, component = (table[c].to_numpy() for c in ("id", "key", "component"))
            symbols = signature_rows(table["signature"], SYMBOLS, np.uint16)
            fine = signature_rows(table["fine"], FINE_SYMBOLS, np.uint8)
            before = pc.list_flatten(table["before"]).to_numpy().reshape(-1, BEFORE) if rare else None
            for near, shift in pairs_apart(table, number, component, percent):
                near = near[(symbols[near] != symbols[near + shift]).sum(axis=1) <= distance]
                near = near[(fine[near] != fine[near + shift]).sum(axis=1) <= fine_distance]
                if before is None:
                    near = near[first_key(symbols[near], symbols[near + shift], chunks) == keys[near]]
                else:
                    near = near[~met_before(before[near], before[near + shift], keys[near])]
                if len(near):
                    yield pair_batch(ids, near, shift)

    return comparison_units(members, signatures).mapInArrow(compare, "src long, dst long").distinct()


def still_split(members: DataFrame, groups: DataFrame) -> DataFrame:
    """All members of keys whose members are in different components, with their ``component``."""
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *members.columns, F.coalesce("component", "id").alias("component")
    )
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(placed.join(split.select("key"), "key"), "near-duplicate-split")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose shingle sets have at least ``percent`` Jaccard similarity."""
    first = sets.select(F.col("id").alias("src"), F.col("shingles").alias("a"))
    second = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b"))
    sized = pairs.join(second, "dst").join(first, "src")
    shared = F.size(F.array_intersect("a", "b"))
    alike = 100 * shared >= percent * (F.size("a") + F.size("b") - shared)
    return sized.where(alike).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents are linked if their sets of ``words``-word shingles (ASCII case
    ignored) have a Jaccard similarity of ``percent`` or more; component_id
    is the smallest doc_id reachable over links.  A text with fewer words has
    its whole sequence as one shingle; a text that is null or has no words is
    linked with nothing.
    """
    signed = stored(sign(docs, words), "near-duplicate-signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")),
        "near-duplicate-classes",
    )
    keys = index_keys(classes, chunk_of_symbol(signature_distance(percent)))
    meetings = keys.groupBy("key").agg(F.min("id").alias("center"), F.count("id").alias("members")).where("members > 1")
    members = stored(keys.join(meetings.select("key", "center"), "key"), "near-duplicate-members")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(SYMBOLS + FINE_SYMBOLS)
        for batch in small_batches(batches):
            shingles, bounds = shingle_sets(*text_buffer(batch.column(1)), words)
            minima = hasher.minima(shingles, bounds[:-1])[SYMBOLS:]  # every set here has a shingle
            fine = [row.tobytes() for row in (minima >> np.uint64(20)).T.astype(np.uint8)]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(fine, pa.binary())], ["id", "shingles", "fine"])

    met = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(
        docs.select("doc_id", "text").join(met, "doc_id").mapInArrow(describe, "id long, shingles array<long>, fine binary"),
        "near-duplicate-sets",
    )
    spokes = members.where("id != center").select(F.col("center").alias("src"), F.col("id").alias("dst")).distinct()
    spokes = stored(spokes, "near-duplicate-spokes")
    links = stored(confirmed(spokes, sets, percent), "near-duplicate-links")
    groups = connected_components(links)

    short = classes.select("id", "n_shingles", "signature")
    split = still_split(members.select("key", "id", F.lit(True).alias("leads")), groups)
    crowded = split.groupBy("key").agg(F.count("id").alias("members")).where(F.col("members") > BLOCK).select("key")
    crowded = stored(crowded, "near-duplicate-crowded-keys")
    rare = rare_shingle_keys(split.join(crowded, "key").select("id").distinct(), sets, percent)
    split = stored(split.join(crowded, "key", "left_anti"), "near-duplicate-split")
    rare = still_split(rare, groups)
    forest = likely_forest(split.unionByName(rare.drop("before")), short, percent).join(spokes, ["src", "dst"], "left_anti")
    forest = stored(forest, "near-duplicate-forest")
    links = stored(links.unionByName(confirmed(forest, sets, percent)), "near-duplicate-links")
    groups = connected_components(links)

    split, rare = (still_split(part.drop("component"), groups) for part in (split, rare))
    fine, tried = short.join(sets.select("id", "fine"), "id"), spokes.unionByName(forest)
    rest = close_pairs(split, fine, percent).unionByName(close_pairs(rare, fine, percent))
    rest = stored(rest.join(tried, ["src", "dst"], "left_anti"), "near-duplicate-rest")
    late = stored(confirmed(rest, sets, percent), "near-duplicate-late-links")
    if not late.isEmpty():
        groups = connected_components(links.unionByName(late))

    labels = classes.select(*same, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    labels = labels.select(*same, F.coalesce("component", "id").alias("component"))
    return signed.join(labels, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by 85 % similarity of their three-word shingles."""
    groups = near_duplicate_groups(documents(spark, root), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
