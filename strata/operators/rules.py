"""Keep rules: named predicates that decide which rows survive a cleaning step.

A rule keeps a row only when its predicate is TRUE, so a NULL result removes the row. The same
rule objects drive the filter, the impact report and the rule-set comparison, so the three can
never disagree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import count_true, not_true, percent


@dataclass(frozen=True)
class KeepRule:
    """A named keep-if-TRUE predicate."""

    name: str
    keep: Column


def apply_rules(df: DataFrame, rules: Sequence[KeepRule]) -> DataFrame:
    """Rows for which every rule is TRUE.

    One ``where`` per rule: Catalyst merges them into a single filter and pushes the conjuncts
    that reference bare columns down to the scan.
    """
    for rule in rules:
        df = df.where(rule.keep)
    return df


def all_rules_pass(rules: Sequence[KeepRule]) -> Column:
    """TRUE when every rule is TRUE, FALSE otherwise (never NULL)."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & F.coalesce(rule.keep, F.lit(False))
    return cond


def first_failing_rule(rules: Sequence[KeepRule]) -> Column:
    """Name of the first rule, in order, that is not TRUE; NULL when all pass."""
    expr = None
    for rule in rules:
        expr = (F.when(not_true(rule.keep), F.lit(rule.name)) if expr is None
                else expr.when(not_true(rule.keep), F.lit(rule.name)))
    return expr if expr is not None else F.lit(None).cast("string")


def rule_impact(df: DataFrame, rules: Sequence[KeepRule]) -> DataFrame:
    """Per rule: rows it fails on its own, and rows for which it is the first failing rule.

    One aggregate pass over ``df``; the one-row result is unpivoted with ``inline``.
    Columns: rule, rule_order, failing_rows, first_failing_rows.
    """
    first = first_failing_rule(rules)
    aggs = []
    for i, rule in enumerate(rules):
        aggs.append(count_true(not_true(rule.keep)).alias(f"f{i}"))
        aggs.append(count_true(first == F.lit(rule.name)).alias(f"ff{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(i + 1).cast("int").alias("rule_order"),
                 F.col(f"f{i}").alias("failing_rows"), F.col(f"ff{i}").alias("first_failing_rows"))
        for i, rule in enumerate(rules)
    ])
    return one.select(F.inline(rows))


def ruleset_comparison(df: DataFrame, rulesets: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Rows removed by each named rule set (a row goes when any predicate is not TRUE).

    Columns: rule_set, removed_rows, removed_pct (of all rows, 2 decimals, NULL on empty input).
    """
    names = list(rulesets)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, name in enumerate(names):
        keep = F.lit(True)
        for pred in rulesets[name]:
            keep = keep & F.coalesce(pred, F.lit(False))
        aggs.append(count_true(~keep).alias(f"r{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("rule_set"), F.col(f"r{i}").alias("removed_rows"),
                 percent(F.col(f"r{i}"), F.col("n")).alias("removed_pct"))
        for i, name in enumerate(names)
    ])
    return one.select(F.inline(rows))
