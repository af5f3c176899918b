"""The corpus pipeline: from raw documents to token ids.

Each stage reads all documents that its predecessor kept, and its result is
written as Parquet in the shared work folder before the next one starts.  All
stages but the last return the columns of the documents unchanged.  A document is
its doc_id: exactly repeated rows are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.bpe import default_tokenizer, encode_documents
from cartlens.llm.corpus import documents, stored
from cartlens.llm.decontamination import find_contamination
from cartlens.llm.exact_duplicates import exact_duplicate_groups
from cartlens.llm.near_duplicates import near_duplicate_groups
from cartlens.llm.toxicity import toxicity_scores
from cartlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labels table finds toxic.

    Null and empty texts have no words and stay, unless most labelled documents are toxic.
    """
    scores = toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts: the one with the largest doc_id.

    Null and empty texts are equal, so one of them stays.
    """
    return docs.join(exact_duplicate_groups(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % similarity of five-word shingles: the smallest doc_id.

    Texts without words are linked with nothing and stay.
    """
    groups = near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table.

    Null and empty texts contain none, and items without words are in no document.
    """
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): token ids of every remaining document; none for null and empty texts."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
