"""Finding personal data: format rules, and boosted trees for what they miss.

Rules find e-mail addresses, IP addresses, card and phone numbers. Broader
generators then propose further spans, such as phone numbers without a country
code or addresses written with "at". Some of what they match is known to be
something else, such as dates, versions and numbers with a wrong check digit.
Boosted trees learn how rule spans differ from it in format and context, without
seeing the mark that the rules go by, and add the open proposals that score above
a threshold calibrated for their kind. Rule spans always stay.

Everything runs as DataFrame expressions. Defined results: null and empty texts
have no spans; overlapping spans of different rules all stay; rows repeated
whole have equal spans; nothing is added of a kind that no rule finds, as its
threshold cannot be calibrated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import Scratch, row_key

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone")
NAME = "A-Za-z0-9._%+-"
#: Possessive forms of the rules: equal matches, and no stack or retries on very long runs.
RULES = {
    "email": rf"(?:\G|(?<![{NAME}]))([{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)",
    "ip": r"(?:\G|(?<![0-9]))([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)",
    "card": r"([0-9](?:[\x20-]?[0-9])++)",
    "phone": r"(\+[0-9][\x20().0-9-]+[0-9])",
}
#: A dot, plain or in brackets, and what may stand between the groups of a card number.
DOT = r"(?:\.|\x20?[\[(](?:\.|dot)[\])]\x20?)"
GAP = r"[\x20\u00A0._/\u2013-]{0,3}"
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9])([A-Za-z0-9._-]{2,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}){1,5})",
    "ip": rf"(?<![0-9A-Za-z.])([0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}})(?![0-9A-Za-z])",
    "card": rf"(?<![0-9A-Za-z])((?:[0-9]{{4}}{GAP}){{3}}[0-9]{{4}}|3[47][0-9]{{2}}{GAP}[0-9]{{6}}{GAP}[0-9]{{5}})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.-])(\(?[0-9][\x20().0-9-]{6,30}[0-9])(?![0-9A-Za-z])",
}
#: What any match holds; texts without it are not searched further.
NEEDED = {
    RULES["email"]: "@",
    RULES["ip"]: r"[0-9]\.[0-9]++\.[0-9]",
    RULES["card"]: r"[0-9](?:[\x20-]?[0-9]){11}",
    RULES["phone"]: r"\+[0-9]",
    PROPOSALS["email"]: r"[\[(]at[\])]",
    PROPOSALS["ip"]: rf"[0-9]{DOT}[0-9]{{1,3}}{DOT}[0-9]",
    PROPOSALS["card"]: rf"[0-9]{{3}}{GAP}[0-9]{{4,6}}{GAP}[0-9]{{4}}",
    PROPOSALS["phone"]: r"[0-9][\x20().0-9-]{6}",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
YEAR, MONTH, DAY = "(?:19|20)[0-9]{2}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
#: Number-like text that is no phone number: dates with or without an hour, spans of years, versions, decimals.
NO_PHONE = (
    rf"^(?:(?:{YEAR}[.\x20-]?{MONTH}[.\x20-]?{DAY}|{DAY}[.\x20-]{MONTH}[.\x20-]{YEAR})(?:\x20[0-9]{{1,2}})?|{YEAR}\x20?-\x20?{YEAR}"
    r"|[1-9]?[0-9](?:\.[0-9]{1,3}){2,3}|(?:0|[1-9][0-9]*)\.[0-9]+)$"
)
#: Such text as any corpus may hold, so that the trees know it where the texts at hand have none.
OTHERS = ("2024-05-17", "1999-12-31 23", "17.05.2024", "03.11.1987", "2019-2023", "1998 - 2004", "10.15.7.112", "2.14.330", "3.14159265", "48.2081743", "0.57721566", "20240517")
HINTS = {"phone_hint": "tel|phone|call|mobil|fax", "mail_hint": "mail|contact|write", "card_hint": "card|visa|pay|account", "host_hint": "ip|host|server|addr"}
FEATURES = ["kind", "digits", "others", "groups", "longest", "letters", *HINTS]
CONTEXT = 30
NO_SPANS = "CAST(array() AS array<struct<start: int, end: int, value: string, before: string>>)"
PRECISION = 0.95


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches of the pattern's group, without overlaps: array of (start, end, value, before)."""
    steps = F.lit(r"\G[\s\S]*?" + pattern)
    pairs = F.arrays_zip(F.regexp_extract_all(text, steps, F.lit(0)).alias("step"), F.regexp_extract_all(text, steps, F.lit(1)).alias("value"))
    nothing = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")

    def add(state: Column, pair: Column) -> Column:
        end = state["at"] + F.length(pair["step"])
        span = F.struct((end - F.length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda s: s["spans"])
    before = lambda s: F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
    return F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["value"], before(s).alias("before")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number of at most 19 digits is right."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _plain(value: Column) -> Column:
    """The value without the marks that tell rule spans from proposals."""
    value = F.regexp_replace(value, r"^\+", "")
    return F.regexp_replace(F.regexp_replace(value, r"\x20?[\[(]at[\])]\x20?", "@"), DOT, ".")


def _known_other(kind: Column, value: Column) -> Column:
    """Whether a generator's match is known to be something else than its kind."""
    digits = _digits(value)
    return (
        F.when(kind == KINDS.index("email"), ~value.rlike("[A-Za-z]{2}$"))
        .when(kind == KINDS.index("ip"), ~_valid("ip", _plain(value)))
        .when(kind == KINDS.index("card"), ~_luhn(digits))
        .otherwise(~F.length(digits).between(8, 15) | value.rlike(NO_PHONE))
    )


def _spans(kind: str, pattern: str, wanted: Callable[[str, Column], Column]) -> Column:
    """The wanted matches in column ``text``, with the number of their kind."""
    found = F.when(F.col("text").rlike(NEEDED[pattern]), matches(F.col("text"), pattern))
    spans = F.filter(F.coalesce(found, F.expr(NO_SPANS)), lambda s: wanted(kind, s["value"]))
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"], s["value"], s["before"]))


def _measured(spans: DataFrame) -> DataFrame:
    """The spans with the columns ``FEATURES``."""
    value = _plain(F.col("value"))
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    out = spans.withColumn("digits", F.length(_digits(value))).withColumn("others", F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")))
    out = out.withColumn("groups", F.size(groups)).withColumn("longest", F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)))
    out = out.withColumn("letters", F.length(F.regexp_replace(value, "[^A-Za-z]", "")))
    for name, words in HINTS.items():
        out = out.withColumn(name, F.lower("before").rlike(words).cast("int"))
    return out


def _threshold(bins: list) -> int | None:
    """The least score in percent, from 50 up, at which ``PRECISION`` of the known spans are personal data."""
    for score in range(50, 101):
        above = [r for r in bins if r["score"] >= score]
        right = sum(r["right"] for r in above)
        if right and right >= PRECISION * sum(r["n"] for r in above):
            return score
    return None


def _select_proposals(scratch: Scratch, proposed: DataFrame, by_rule: DataFrame) -> DataFrame | None:
    """The open proposals that the trees accept, or None where there is nothing to learn from.

    All known spans count, both for the trees and for the thresholds. Those
    with equal features stand as one row with their summed weight.
    """
    proposed = proposed.withColumn("other", _known_other(F.col("kind"), F.col("value")))
    usual = scratch.spark.range(1).select(F.explode(F.array(*map(F.lit, OTHERS))).alias("value"), F.lit("").alias("before"), F.lit(KINDS.index("phone")).alias("kind"))
    others = proposed.where("other").drop("other")
    both = by_rule.withColumn("label", F.lit(1.0)).unionByName(others.withColumn("label", F.lit(0.0)))
    # One in ten numbers has a right check digit by chance: nine wrong ones stand for one that looks right.
    chance = F.when((F.col("label") == 0) & (F.col("kind") == KINDS.index("card")), 1 / 9).otherwise(1.0)
    known = both.select("value", "before", "kind", "label", chance.alias("weight"))
    known = known.unionByName(usual.withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    held_out = F.pmod(F.xxhash64("value"), F.lit(4)) == 0
    known = _measured(known.withColumn("held_out", held_out)).groupBy("held_out", "label", *FEATURES).agg(F.sum("weight").alias("weight"))
    known = scratch.store(known.coalesce(scratch.spark.sparkContext.defaultParallelism), "known-spans")
    with_features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    train, rest = with_features(known.where("NOT held_out")), with_features(known.where("held_out"))
    if train.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=1).fit(train)
    score = F.floor(vector_to_array("probability")[1] * 100)
    bins = trees.transform(rest).groupBy("kind", score.alias("score"))
    bins = bins.agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()  # at most 101 rows a kind
    least = {kind: _threshold([r for r in bins if r["kind"] == kind]) for kind in range(len(KINDS))}
    accepted = [(F.col("kind") == kind) & (score >= at) for kind, at in least.items() if at is not None]
    return trees.transform(with_features(_measured(proposed.where("NOT other")))).where(reduce(or_, accepted)) if accepted else None


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, rule_spans, all_spans) per document: arrays of (start, kind, end), kinds as numbered in ``KINDS``.

    Offsets are code points; ends are exclusive.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), row_key(docs, id_col, text_col).alias("row_key"), text.alias("text"))
    rules = [_spans(kind, RULES[kind], _valid) for kind in RULES]
    proposals = [_spans(kind, PROPOSALS[kind], lambda *_: F.lit(True)) for kind in PROPOSALS]
    found = rows.select("doc_id", "row_key", F.array_sort(F.concat(*rules)).alias("rules"), F.concat(*proposals).alias("proposals"))
    found = scratch.store(found, "spans")
    apart = lambda p: ~F.exists("rules", lambda r: (r["start"] < p["end"]) & (p["start"] < r["end"]))
    proposed = found.select("row_key", F.explode(F.filter("proposals", apart)).alias("s")).select("row_key", "s.*")
    by_rule = found.select("row_key", F.explode("rules").alias("s")).select("row_key", "s.*")
    short = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    chosen = _select_proposals(scratch, proposed, by_rule)
    if chosen is None:
        return found.select("doc_id", short("rules").alias("rule_spans"), short("rules").alias("all_spans"))
    added = scratch.store(chosen.groupBy("row_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added")), "added")
    joined = found.join(added, "row_key", "left").withColumn("rule_spans", short("rules"))
    both = F.when(F.col("added").isNull(), F.col("rule_spans")).otherwise(F.array_sort(F.concat("rule_spans", "added")))
    return joined.select("doc_id", "rule_spans", both.alias("all_spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
