"""Load ledger: append-only lines ``(run_id, source_file, stage, status, row_count, logged_at)``.

The current state of a (file, stage) is its latest line. Reading the state is a single group-by
with ``max`` over an ordered struct, so the ledger may grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("run_id bigint, source_file string, stage string, status string, row_count bigint, "
                 "logged_at timestamp")

# Tie-break among lines of the same time and run: a failure outranks a success, which outranks a start.
STATUS_RANK = {"started": 0, "succeeded": 1, "failed": 2}


def _rank(status: F.Column) -> F.Column:
    expr = F.lit(-1)
    for name, rank in STATUS_RANK.items():
        expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr


def ledger_status(ledger: DataFrame) -> DataFrame:
    """One row per (source_file, stage): latest_status, last_run_id, last_logged_at, runs, loaded_rows.

    Identical repeated lines count once. ``loaded_rows`` is the row count of the latest succeeded
    line (NULL if none).
    """
    lines = ledger.dropDuplicates()
    latest = F.max(F.struct(F.col("logged_at").alias("t"), F.col("run_id").alias("r"),
                            _rank(F.col("status")).alias("k"), F.col("status").alias("s")))
    ok = F.max(F.when(F.col("status") == "succeeded",
                      F.struct(F.col("logged_at").alias("t"), F.col("run_id").alias("r"),
                               F.col("row_count").alias("n"))))
    out = lines.groupBy("source_file", "stage").agg(latest.alias("latest"), ok.alias("ok"),
                                                    F.countDistinct("run_id").alias("runs"))
    return out.select("source_file", "stage", F.col("latest.s").alias("latest_status"),
                      F.col("latest.r").alias("last_run_id"), F.col("latest.t").alias("last_logged_at"),
                      "runs", F.col("ok.n").alias("loaded_rows"))


def ledger_lines(df: DataFrame, run_id: int, stage: str, status: str, logged_at: F.Column,
                 rows: str | None = None) -> DataFrame:
    """Ledger lines for the files in ``df.source_file``, with row counts from column ``rows``."""
    return df.select(F.lit(run_id).cast("bigint").alias("run_id"), F.col("source_file"),
                     F.lit(stage).alias("stage"), F.lit(status).alias("status"),
                     (F.col(rows).cast("bigint") if rows else F.lit(None).cast("bigint")).alias("row_count"),
                     logged_at.cast("timestamp").alias("logged_at"))


def succeeded_files(ledger: DataFrame, stage: str) -> DataFrame:
    """Files with at least one 'succeeded' line for ``stage`` (column source_file, distinct)."""
    return (ledger.where((F.col("stage") == stage) & (F.col("status") == "succeeded"))
            .select("source_file").distinct())
