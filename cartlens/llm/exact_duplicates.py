"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes.  Equal blocks get one
integer name; then each two neighbouring names are named together, again and
again, until every document has a single name.  Two documents have the same
name at the same level exactly if their texts are equal, whatever their
length, and no step holds more than one block or one pair of names per row.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from cartlens.llm.corpus import documents, stored

BLOCK_BYTES = 4096
NAME_RANGES = 4096  # ranges of distinct values that are sorted and numbered independently


def named(distinct: DataFrame, *key: str) -> DataFrame:
    """Give every row of ``distinct`` an integer name from its place in sorted order.

    Values are dealt into ranges by a hash, and each range is sorted and
    numbered by itself, so names depend on the values alone.
    """
    dealt = distinct.withColumn("_range", F.pmod(F.xxhash64(*key), F.lit(NAME_RANGES)))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*key)).cast("long") - 1
    return dealt.withColumn("name", place * NAME_RANGES + F.col("_range")).drop("_range")


def block_names(texts: DataFrame) -> DataFrame:
    """(doc_id, blocks, place, name) of every block; an empty text has one empty block.

    Blocks find their names by a 128-bit digest.  Should two different blocks
    share one, naming starts again with other digests.
    """
    blocks = F.greatest(F.ceil(F.octet_length("bytes") / BLOCK_BYTES), F.lit(1)).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.substring("bytes", i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES))
    )
    cut = texts.withColumn("blocks", blocks).select("doc_id", "blocks", F.posexplode(cut).alias("place", "block"))
    for seed in count():
        digest: list[Column] = [F.xxhash64(F.lit(2 * seed + i), "block").alias(f"digest_{i}") for i in (0, 1)]
        keyed = cut.select("*", *digest)
        distinct = keyed.select("digest_0", "digest_1", "block").distinct()
        contents = distinct.groupBy("digest_0", "digest_1").agg(F.count(F.lit(1)).alias("contents"))
        names = stored(named(contents, "digest_0", "digest_1"), "block-names")
        if names.where("contents > 1").isEmpty():
            return keyed.drop("block").join(names, ["digest_0", "digest_1"]).select("doc_id", "blocks", "place", "name")


def text_identities(texts: DataFrame) -> DataFrame:
    """(doc_id, level, name): equal for two documents exactly if their ``bytes`` are equal."""
    names = stored(block_names(texts), "exact-duplicate-names")
    finished = []
    for level in count():
        finished.append(names.where("blocks = 1").select("doc_id", F.lit(level).alias("level"), "name"))
        names = names.where("blocks > 1")
        if names.isEmpty():
            break
        sides = [F.max(F.when(F.col("place") % 2 == side, F.col("name"))) for side in (0, 1)]
        pairs = names.groupBy("doc_id", "blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            sides[0].alias("left"), F.coalesce(sides[1], F.lit(-1)).alias("right")
        )
        pair_names = named(pairs.select("left", "right").distinct(), "left", "right")
        names = stored(
            pairs.join(pair_names, ["left", "right"]).select(
                "doc_id", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), "place", "name"
            ),
            "exact-duplicate-names",
        )
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are compared byte by byte without any change; null counts as empty.
    Of equal texts the row with the largest doc_id stays.  doc_id identifies
    a document: exactly repeated rows count as one document and come back as
    often as they came in.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    identities = text_identities(texts).distinct()
    groups = identities.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("doc_id").alias("group_size"))
    placed = identities.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size")
    hashed = texts.select("doc_id", F.sha2("bytes", 256).alias("text_sha256"))
    return hashed.join(placed, "doc_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def run_exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents with equal texts."""
    return exact_duplicate_groups(documents(spark, root))
