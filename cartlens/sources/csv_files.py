"""CSV files: typed positional reads, report exports and reading exports back.

Reads bind columns by position to a given schema with Spark's permissive
defaults: bad or overflowing numbers become null, short rows are padded
with nulls and extra fields are dropped.  Exports write one folder per
report with a header line, replacing earlier content; Spark's commit
protocol only marks a folder complete (``_SUCCESS``) once every part file is
in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from cartlens.schemas import FEED_SCHEMAS
from cartlens.sources.tables import BasketTables


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True, escape: str = "\\") -> DataFrame:
    """Read CSV at ``path`` bound by position to ``schema``.

    ``header=False`` reads a first line as data (its integer columns become
    null), which headerless files need.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("escape", escape)
        .csv(path)
    )


def load_csv_tables(spark: SparkSession, root: str, header: bool = True) -> BasketTables:
    """The five tables from ``<root>/<table>.csv`` (file or folder).

    The orders feed has no placement time; its table has the four feed
    columns.
    """
    read = {name: read_csv(spark, f"{root.rstrip('/')}/{name}.csv", schema, header) for name, schema in FEED_SCHEMAS.items()}
    return BasketTables(
        departments=read["departments"],
        aisles=read["aisles"],
        products=read["products"],
        orders=read["orders"],
        order_products=read["order_products"],
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into folder ``path``, replacing it.

    An empty result still writes a header-only file.  Spark's writer trims
    spaces around strings and writes null as an empty field.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def is_complete_export(spark: SparkSession, path: str) -> bool:
    """True if the folder's write finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def read_export(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every part file of an export folder back.

    Column names come from the header.  Without ``schema`` the types are
    inferred (an extra pass over the folder; fine for reports, which are
    small); with it, values are bound to the given types.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
