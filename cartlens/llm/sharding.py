"""Weighted rendezvous sharding.

Every record key draws one score per shard from a hash of (key, shard); the
shard with the best score takes the record.  Scores do not depend on the
other shards, so a new shard takes over exactly the records it wins and no
record moves between old shards.  A shard of weight 2 gets twice the records
of a shard of weight 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from cartlens.llm.corpus import documents

SHARDS = 16
ROWS_PER_SLOT_RANGE = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard (0 .. len(weights)-1) that wins ``key``.

    The score is -ln(u) / weight for a uniform hash u; the lowest wins.  A
    null key hashes like any other value and always lands in one shard.
    """
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(records: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the records of each shard 0, 1, 2, ... without gaps.

    A shard is numbered in many ranges at once: records are spread over
    ranges by a hash of their key, each range is numbered by itself, and the
    sizes of the ranges before it are added.
    """
    ranges = max(1, math.ceil(records.count() / ROWS_PER_SLOT_RANGE))
    ranged = records.withColumn("_range", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(ranges)))
    before = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(shard, "_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(shard, "_range").orderBy(key)
    return (
        ranged.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, [shard, "_range"])
        .withColumn(slot, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_range", "_start", "_place")
    )


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``records`` as one Parquet folder per shard (``shard=N``)."""
    sharded = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    sharded.write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more.

    ``size`` is the text's UTF-8 length plus 1; a null text has no bytes
    (size 1, checksum 0).  Other columns of ``docs`` are ignored.  An empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(records, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Assign all documents to 16 shards by their id."""
    return shard_documents(documents(spark, root))
