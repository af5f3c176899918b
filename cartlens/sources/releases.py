"""Tables that are replaced together, or not at all.

A job that rewrites several tables writes each into a folder of its own and
publishes them last, by adding one small file that lists the folders.  Readers
follow the newest list.  A job that stops part way has added no list: readers
still see every table as the last finished job left it, and a rerun starts
afresh.  One job at a time may publish under a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RELEASE_SCHEMA = "release long, name string, schema string, parts array<struct<value: date, folder: string>>"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a value


class ReleasedTables:
    """Named tables under ``root``; a table may be split into parts, one per date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> dict[str, Row]:
        try:
            releases = self.spark.read.schema(RELEASE_SCHEMA).parquet(f"{self.root}/_releases")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        newest = releases.select(F.max("release")).scalar()
        return {row["name"]: row for row in releases.where(F.col("release") == newest).collect()}

    def read(self, name: str) -> DataFrame:
        """A table as the newest release has it."""
        table = self._current()[name]
        schema = StructType.fromJson(json.loads(table["schema"]))
        folders = [f"{self.root}/{part.folder}" for part in table.parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders).select(*schema.names)

    def publish(
        self, tables: dict[str, DataFrame], split_by: str | None = None, replaces: Callable[[date | None], bool] = lambda value: True
    ) -> None:
        """Write ``tables`` and release them together; tables not named stay as they are.

        With ``split_by``, a date column of all of them, each is written in
        parts, and earlier parts stay unless ``replaces`` is true of their date.
        """
        before = self._current()
        run = f"run=r{uuid.uuid4().hex}"
        release = {name: list(row) for name, row in before.items()}
        for name, df in tables.items():
            folder = f"{run}/table={name}"
            if split_by is None:
                df.write.parquet(f"{self.root}/{folder}")
                parts = [(None, folder)]
            else:
                df.hint("rebalance", split_by).write.partitionBy(split_by).parquet(f"{self.root}/{folder}")
                parts = [(v, f"{folder}/{split_by}={v or NO_VALUE}") for v in self._values(df.schema, folder, split_by)]
                parts += [tuple(part) for part in (before[name].parts if name in before else []) if not replaces(part.value)]
            release[name] = [0, name, df.schema.json(), parts]
        number = 1 + max((row.release for row in before.values()), default=0)
        rows = [(number, *row[1:]) for row in release.values()]
        self.spark.createDataFrame(rows, RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_releases")

    def _values(self, schema: StructType, folder: str, column: str) -> list[date | None]:
        """The dates that have a folder (a table without rows has none)."""
        written = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        return [row[0] for row in written.select(column).distinct().collect()]
