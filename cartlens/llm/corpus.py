"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from cartlens.session import new_run_dir
from cartlens.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: one row per document (doc_id, text, lang, source, n_chars)."""
    return read_table(spark, root, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    The table cuts the lineage: a lost executor costs the tasks it ran, not
    the steps before this table.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """Stable bucket of a document: CRC-32 of the id written in decimal."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets
