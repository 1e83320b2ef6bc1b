"""Probabilistic record linkage: which earlier record a changed copy belongs to.

Two records that share one of the blocking keys are compared field by field. Agreement counts for
more the rarer the field's values are; disagreement counts against the pair. A link is made where the
evidence outweighs how unlikely any single pair is to begin with.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How often a field agrees between a record and its changed copy, and how sure a link has to be.
AGREEMENT = 0.9
CONFIDENCE = 0.95


def link_records(copies: DataFrame, originals: DataFrame, copy_id: str, original_id: str, fields: Sequence[str],
                 blocks: Sequence[Sequence[str]]) -> DataFrame:
    """One row per copy: ``copy_id`` and the likeliest original's ``original_id``, NULL if none is likely.

    NULL equals NULL in ``fields``. Each block is a list of fields that identify a record well; a copy is
    found if it kept all fields of one block, so blocks should not all hold the same field. A block with a
    NULL finds nothing. Among equally likely originals the smallest id is taken.
    """
    sizes = originals.agg(F.count(F.lit(1)).alias("rows"), *[F.approx_count_distinct(f).alias(f"d_{f}") for f in fields]).first()
    weights = []
    for f in fields:
        chance = min(1 / max(sizes[f"d_{f}"], 1), 0.5)  # that two unrelated records agree
        agree, differ = math.log(AGREEMENT / chance), math.log((1 - AGREEMENT) / (1 - chance))
        weights.append(F.when(F.col(f"c.{f}").eqNullSafe(F.col(f"o.{f}")), F.lit(agree)).otherwise(F.lit(differ)))
    needed = math.log(CONFIDENCE / (1 - CONFIDENCE)) + math.log(max(sizes["rows"], 1))
    evidence = reduce(add, weights)
    found = []
    for block in blocks:
        same = [F.col(f"c.{f}") == F.col(f"o.{f}") for f in block]
        pairs = copies.alias("c").join(originals.alias("o"), same).select(
            F.col(f"c.{copy_id}").alias("copy"), F.col(f"o.{original_id}").alias("original"), evidence.alias("evidence"))
        found.append(pairs.where(F.col("evidence") > needed))
    best = reduce(DataFrame.unionByName, found).groupBy("copy").agg(
        F.min_by("original", F.struct(-F.col("evidence"), F.col("original"))).alias("original"))
    return copies.select(F.col(copy_id).alias("copy")).join(best, "copy", "left")
