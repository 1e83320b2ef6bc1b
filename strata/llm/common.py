"""Reading, row addresses and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import work_root

# White space as the operators understand it: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table of a folder of tables."""
    return table(spark, tables_dir, "documents")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then read files that outlive any executor, instead of computing the rows again.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def addressed(docs: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: an address that tells any two rows apart, even exact repeats.

    The address is the hashed path of the row's file and its place there, so it stays the same
    however Spark splits the file or repeats a task. Rows that do not come straight from files
    are stored first.
    """
    def with_address(df: DataFrame) -> DataFrame:
        file = df.metadataColumn("_metadata")
        return df.withColumn(name, F.struct(F.xxhash64(file["file_path"]).alias("file"),
                                            file["row_index"].alias("row")))
    try:
        return with_address(docs)
    except AnalysisException:
        return with_address(stored(docs, "rows"))


def text_buckets(docs: DataFrame, size: int = 16 << 20) -> int:
    """How many buckets give each the share of about ``size`` bytes of text, so that their number grows with the corpus."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size


def without(docs: DataFrame, name: str, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs``, an addressed table, whose address is not in ``dropped`` (column ``name``)."""
    return docs.join(dropped.select(name), name, "left_anti").drop(name)


def fresh_name(docs: DataFrame, stem: str) -> str:
    """A column name that ``docs`` does not have."""
    taken = {c.lower() for c in docs.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem
