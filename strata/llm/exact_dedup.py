"""Exact deduplication: digests of whole texts, merged as sorted runs in a tree.

Every input partition starts one run of digests. In each round the runs of ``fan_in`` neighbours
are merged into one, keeping for every digest the best row and the number of rows seen. After
the last round one run, spread over all tasks by digest, holds the row that stays of each group.
Copies collapse before every exchange, so a text with millions of copies moves as one row a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import BLANKS, addressed, documents, fresh_name, stored, without

# Runs merged into one in each round.
FAN_IN = 8
# What makes two texts equal: the SHA-256 digest, confirmed by a second hash and the length.
SAME_TEXT = ["digest", "second_hash", "n_bytes"]


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", address: str | None = None,
                 fan_in: int = FAN_IN) -> DataFrame:
    """Group rows whose texts are equal after all white space is deleted.

    One row per input row: ``doc_id, address, digest, keep_id, group_size, kept``. Of each group the
    row with the most code points in its original text stays; then the smallest id, a null id
    last; then, among exact repeats, the first by address. A null text counts as empty, and all
    empty texts form one group. ``address`` names a column made by ``addressed``; by default
    rows get addresses here.
    """
    if address is None:
        address = fresh_name(docs, "address")
        docs = addressed(docs, address)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(address).alias("address"),
                       F.char_length(text).alias("n_points"), F.regexp_replace(text, f"{BLANKS}+", "").alias("bare"))
    digests = stored(rows.select(
        "doc_id", "address", "n_points", F.sha2("bare", 256).alias("digest"), F.xxhash64("bare").alias("second_hash"),
        F.octet_length("bare").alias("n_bytes"), F.spark_partition_id().alias("run")), "digests")

    best = F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "address")
    runs = digests.select(*SAME_TEXT, "run", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        # min over a struct is a sorting aggregate: tasks write, fetch and merge runs in digest order
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", *SAME_TEXT)
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
        n_runs = -(-n_runs // fan_in)
        if n_runs == 1:
            break
    # a left join of two exchanges: adaptive execution splits a digest that a third of all rows share
    return digests.join(runs.drop("run"), SAME_TEXT, "left").select(
        "doc_id", "address", "digest", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("address") == F.col("best.address")).alias("kept"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: one row per document, dropped ones too."""
    groups = exact_groups(documents(spark, tables_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact duplicates; all their columns stay as they are."""
    name = fresh_name(docs, "address")
    rows = addressed(docs, name)
    dropped = exact_groups(rows, address=name).where(~F.col("kept"))
    return without(rows, name, dropped.select(F.col("address").alias(name)))
