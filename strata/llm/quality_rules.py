"""Quality rules: text statistics and a decision list learned from labelled documents.

Statistics and rules are Spark expressions, evaluated where the rows are. Learning covers the poor
documents one rule at a time: a rule grows condition by condition on one part of the labelled
rows, is pruned on the other, and the rows it matches are set aside before the next rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import BLANKS, documents, fresh_name, stored, table

BLANK_CHARS = " \t\n\x0b\x0c\r"
# Labelled documents that rules are learned from, at most: those with the smallest hashed ids.
MAX_LABELLED = 20_000
# Quantiles of each measure; cut points lie between them, so that no clean text sits on a cut.
CUTS = 24
MAX_CONDITIONS = 3
# A rule must match this many poor documents in the growing part, and be right this often.
MIN_COVER = 5
MIN_PRECISION = 0.95

MEASURES = {
    "n_words": lambda s: s["n_words"],
    "word_length": lambda s: s["word_chars"] / s["n_words"],
    "symbol_share": lambda s: s["n_symbols"] / s["word_chars"],
    "mark_share": lambda s: s["n_marks"] / s["word_chars"],
    "distinct_share": lambda s: s["n_distinct"] / s["n_words"],
    "dup_line_share": lambda s: s["n_dup_lines"] / s["n_lines"],
    "repeat_share": lambda s: s["n_repeat_words"] / s["n_words"],
}


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, pattern: str) -> Column:
    """Characters that disappear with every match of ``pattern``."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text."""
    def member(windows: Column, repeated: Column) -> Column:
        places = F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return F.array_compact(places)

    def sorted_places(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeats = let(by_hash, lambda s: F.filter(s, lambda x, i: F.coalesce(
            x["hash"] == F.get(s, i - 1)["hash"], F.lit(False)) | F.coalesce(x["hash"] == F.get(s, i + 1)["hash"], F.lit(False))))
        return F.sort_array(F.transform(repeats, lambda x: x["at"]))

    def covered(windows: Column) -> Column:
        repeated = let(F.sort_array(windows), lambda s: F.array_distinct(F.filter(s, lambda h, i: F.equal_null(h, F.get(s, i + 1)))))
        # looking up a few repeated windows is quicker than sorting all with their places; both are exact
        places = let(repeated, lambda r: F.when(F.size(r) <= 100, member(windows, r)).otherwise(sorted_places(windows)))
        # each repeated window adds the words up to the next one, three at most
        steps = let(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def text_statistics(text: Column) -> Column:
    """Counts of a text as one struct; a null text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols`` and ``n_marks``,
    characters of ``#*$%&|<>`` and of ``!?``; ``n_distinct`` words; ``n_lines`` with a word;
    ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, words in repeated windows
    of three.
    """
    def of_words(t: Column, words: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(BLANK_CHARS)) != "")
        n_words = F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words)).cast("long")
        bare = F.array_join(words, "")
        return let(lines, lambda line: let(bare, lambda b: F.struct(
            n_words.alias("n_words"), F.char_length(b).cast("long").alias("word_chars"),
            _removed(b, "[#*$%&|<>]+").alias("n_symbols"), _removed(b, "[!?]+").alias("n_marks"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            F.size(line).cast("long").alias("n_lines"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"))))

    return let(F.coalesce(text, F.lit("")), lambda t: let(
        F.split(F.btrim(t, F.lit(BLANK_CHARS)), f"{BLANKS}+"), lambda words: of_words(t, words)))


def fails_base(s: Column) -> Column:
    """Too short a text, or more than half of its words in repeated windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


@dataclass(frozen=True)
class Condition:
    """A threshold on one measure."""

    measure: str
    above: bool
    cut: float

    def holds(self, value: Column) -> Column:
        return F.coalesce(value > self.cut if self.above else value <= self.cut, F.lit(False))

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule, measure) -> Column:
    """Whether all conditions of ``rule`` hold; ``measure`` gives the column of a measure's name."""
    out = F.lit(True)
    for condition in rule:
        out &= condition.holds(measure(condition.measure))
    return out


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """Measures of labelled documents that pass the base rules: ``poor``, ``growing`` and one column each.

    Labels are ``doc_id, quality`` (0 poor, 1 good; null is no label). At most ``max_rows`` labels
    are used, those with the smallest hashed ids, so the lookup table has a fixed bound.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg((F.min("quality") == 0).alias("poor")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # stored first, so that only labelled texts are measured
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    rows = rows.select("poor", (F.xxhash64("doc_id", F.lit("part")) % 3 != 0).alias("growing"),
                       text_statistics(F.col("text")).alias("s")).where(~fails_base(F.col("s")))
    return stored(rows.select("poor", "growing", *(f(F.col("s")).cast("double").alias(m) for m, f in MEASURES.items())),
                  "labelled")


def _options(rows: DataFrame) -> list[tuple[Condition, float]]:
    """Conditions to try, each with the share of the measure's range that its cut's gap spans."""
    shares = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    found = rows.agg(*(F.percentile_approx(m, shares, 2000).alias(m) for m in MEASURES)).first()
    values = {m: sorted(set(found[m] or [])) for m in MEASURES}
    return [(Condition(m, above, a + (b - a) / part), (b - a) / (v[-1] - v[0])) for m, v in values.items()
            for a, b in zip(v, v[1:], strict=False) for part in (8, 2) for above in (True, False)]


def _grow(rows: DataFrame, options: list[tuple[Condition, float]]) -> Rule:
    """Add the condition that leaves the best mix of poor documents, until no good one is left.

    Among equals the cut in the widest gap wins, since it is the least likely to be luck.
    Each step is one aggregate over the growing part: poor and good rows at every cut.
    """
    rule: Rule = ()
    while options and len(rule) < MAX_CONDITIONS:
        match = matches(rule, F.col)
        counts = rows.where(F.col("growing") & match).select(
            "poor", F.posexplode(F.array(*(c.holds(F.col(c.measure)) for c, _ in options)))).where("col").groupBy("pos").agg(
            F.count_if("poor").alias("poor"), F.count("*").alias("all")).collect()
        good_enough = [r for r in counts if r["poor"] >= MIN_COVER]
        if not good_enough:
            break
        # precision shrunk towards a half, so that a few lucky rows do not win
        worth = {r["pos"]: ((r["poor"] + 1) / (r["all"] + 2), options[r["pos"]][1], r["poor"], -r["pos"]) for r in good_enough}
        best = max(good_enough, key=lambda r: worth[r["pos"]])
        rule += (options[best["pos"]][0],)
        if best["poor"] == best["all"]:
            break
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule | None:
    """The shortest beginning of ``rule`` that is most often right on the part it did not grow on."""
    heads = [rule[:n] for n in range(1, len(rule) + 1)]
    if not heads:
        return None
    found = rows.where(~F.col("growing")).agg(
        *(F.count_if(matches(h, F.col)).alias(f"all{i}") for i, h in enumerate(heads)),
        *(F.count_if(matches(h, F.col) & F.col("poor")).alias(f"poor{i}") for i, h in enumerate(heads))).first()
    worth = [((found[f"poor{i}"] + 1) / (found[f"all{i}"] + 2), -i) for i in range(len(heads))]
    best = max(range(len(heads)), key=worth.__getitem__)
    n_poor, n_all = found[f"poor{best}"], found[f"all{best}"]
    return heads[best] if n_poor and n_poor >= MIN_PRECISION * n_all else None


def learn_rules(rows: DataFrame) -> list[Rule]:
    """Rules that recognise poor documents, in the order learned; none if there is nothing to learn from."""
    rules: list[Rule] = []
    options = _options(rows)
    while True:
        rule = _prune(rows, _grow(rows, options))
        if rule is None:
            return rules
        rules.append(rule)
        rows = rows.where(~matches(rule, F.col))


def verdict(s: Column, rules: list[Rule]) -> Column:
    """The number of the first rule that a text's statistics match, from 1; 0 if none."""
    out = F.when(fails_base(s), F.lit(None).cast("int"))
    for number, rule in enumerate(rules, 1):
        out = out.when(matches(rule, lambda m: MEASURES[m](s)), F.lit(number))
    return out.otherwise(F.lit(0))


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every row: ``doc_id``, the counts, ``rule``, ``base_failed``, ``kept``.

    A row that fails the base rules, or that any learned rule matches, is not kept. Rows with a null or
    empty text have no words and fail. Repeated rows are rated alike; an empty table gives no rows.
    """
    rules = learn_rules(labelled_statistics(docs, labels))
    rated = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    return (rated.select("doc_id", "s.*", F.coalesce(verdict(F.col("s"), rules), F.lit(-1)).alias("rule"))
            .withColumns({"base_failed": F.col("rule") == -1, "kept": F.col("rule") == 0}))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, with rules learned from ``labels``."""
    rated = rate_quality(documents(spark, tables_dir), table(spark, tables_dir, "labels"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "rule", "n_marks", "n_distinct", "n_lines")


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base rules and the learned rules keep; all their columns stay as they are."""
    rules = learn_rules(labelled_statistics(docs, labels))
    name = fresh_name(docs, "statistics")
    return (docs.withColumn(name, text_statistics(F.col("text")))
            .where(F.coalesce(verdict(F.col(name), rules), F.lit(-1)) == 0).drop(name))
