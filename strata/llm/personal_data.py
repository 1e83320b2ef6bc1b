"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words raise their score.

Everything is Spark expressions over one row at a time: no Python workers and no shuffle. A span counts
from a score of ``ACCEPTED`` on. Patterns that are sure enough by themselves score above it; the
weaker ones, such as a number that only looks like a telephone number, need a word like "call" before them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, fresh_name

ACCEPTED = 0.5
# How many characters before a span are searched for words that speak for it.
NEARBY = 40
# Matches are counted off in blocks of this many.
BLOCK = 256


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _parts_fit(hit: Column) -> Column:
    """An address of numbers up to 255."""
    return F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255)


def _luhn(hit: Column) -> Column:
    """The check digit of card numbers: every second digit from the right counts double, minus 9 from 10 on."""
    digits = F.split(F.lpad(_digits(hit), 20, "0"), "")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _mod97(hit: Column) -> Column:
    """The checksum of bank account numbers: with the first four characters last and A to Z read as
    10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(turned, F.lit(0).cast("long"), lambda left, c: (
        left * F.when(c > "9", 100).otherwise(10) + F.conv(c, 36, 10).cast("long")) % 97)
    return rest == 1


def _phone_length(hit: Column) -> Column:
    return F.length(_digits(hit)).between(8, 15)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a text that every match contains, or empty: texts without it are not searched. ``confirm``
    decides on each match; ``words`` before it add ``bonus`` to ``score``.
    """

    name: str
    pattern: str
    score: float
    needs: str = ""
    confirm: Callable[[Column], Column] | None = None
    words: str = ""
    bonus: float = 0.0


# Possessive quantifiers and the looks behind keep each search linear: a match never starts inside a
# stretch whose beginning was already tried. \G stands for the end of the match before.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, needs=".", confirm=_parts_fit),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", 0.9, confirm=_luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.8, needs="+", confirm=_phone_length),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.9, confirm=_mod97),
    Kind("local_phone", r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[\x20(]{1,2})\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", 0.3,
         words="phone|call|tel|mobile|fax|contact", bonus=0.4),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, needs="-", words="ssn|social|security|identity", bonus=0.6),
]
FIXED = ["email", "ip", "card", "phone"]


def _matches(text: Column, kind: Kind) -> Column:
    """Every match of a pattern with the length of the text since the match before, and that text's end.

    Splitting a text at the matches gives what lies between them. The last entry has no match.
    """
    pairs = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.lower(F.right(gap, F.lit(NEARBY))).alias("before"), hit.alias("hit")))
    return F.when(F.contains(text, F.lit(kind.needs)), pairs) if kind.needs else pairs


def _taken(pairs: Column) -> Column:
    """How many characters matches take, gaps included."""
    return F.aggregate(pairs, F.lit(0), lambda total, p: total + p["gap"] + F.coalesce(F.length(p["hit"]), F.lit(0)))


def _spans(matches: str, blocks: str, kind: Kind) -> Column:
    """Accepted spans of one kind, in text order.

    A match begins after all before it: whole blocks of matches, whose lengths are known, and the few
    before it in its own block.
    """
    def place(pair: Column, i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        start = (F.aggregate(F.slice(blocks, F.lit(1), block), F.lit(0), lambda total, b: total + b)
                 + _taken(F.slice(matches, block * BLOCK + 1, i % BLOCK)) + pair["gap"])
        supported = pair["before"].rlike(rf"\b(?:{kind.words})") if kind.words else F.lit(False)
        score = F.lit(kind.score) + F.when(supported, kind.bonus).otherwise(0.0)
        sure = pair["hit"].isNotNull() & (score >= ACCEPTED)
        if kind.confirm:
            sure &= kind.confirm(pair["hit"])
        return F.when(sure, F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(pair["hit"])).alias("end"),
                                     score.alias("score")))

    return F.coalesce(F.array_compact(F.transform(matches, place)), F.array().cast(SPANS))


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def find_personal_data(docs: DataFrame, spans: str = "personal_data") -> DataFrame:
    """``docs`` with a column of spans: kind, start, end (exclusive) in characters, score.

    Spans come by kind, in the order of ``KINDS``, then by place; those of different kinds may overlap. A
    null or empty text has none. Rows are looked at one by one, so repeated rows and ids and texts of any
    length are fine, and so are empty tables. A column that already has the name is replaced.
    """
    stem = fresh_name(docs, "matches")
    matches, blocks = ([f"{stem}_{what}_{kind.name}" for kind in KINDS] for what in ("of", "sums"))
    # separate steps: Spark then keeps each list of matches instead of searching again wherever it is used
    found = docs.withColumns({m: _matches(F.coalesce("text", F.lit("")), kind) for m, kind in zip(matches, KINDS)})
    found = found.withColumns({b: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(m) - 1) / BLOCK).cast("int")), _block_length(m)) for m, b in zip(matches, blocks)})
    return found.withColumn(spans, F.concat(*[_spans(m, b, kind) for m, b, kind in zip(matches, blocks, KINDS)])).drop(*matches, *blocks)


def _block_length(matches: str) -> Callable[[Column], Column]:
    return lambda block: _taken(F.slice(matches, block * BLOCK + 1, F.lit(BLOCK)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each fixed kind it has, a digest of their places, and all spans."""
    found = find_personal_data(docs.select("doc_id", "text"), "found").select("doc_id", "found")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"].isin(FIXED))
    return found.select("doc_id", *map(count, FIXED), F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(documents(spark, tables_dir))
