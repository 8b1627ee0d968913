"""Credit applications read from CSV: strict typing, quarantine, code rebasing.

Rows arrive with every cell as a string. The first 21 cells (the label
``creditability`` and 20 features) are bound by position to double fields; a
row is good only if all 21 are present and numeric (after trimming spaces:
optional sign, digits, optional point and digits). ``application_ref`` is
carried along and never used as a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.functions.text import SIGNED_DECIMAL_RE, matches

LABEL = "creditability"
FEATURES = [
    "balance",
    "duration",
    "history",
    "purpose",
    "amount",
    "savings",
    "employment",
    "inst_percent",
    "sex_married",
    "guarantors",
    "residence_duration",
    "assets",
    "age",
    "conc_credit",
    "apartment",
    "credits",
    "occupation",
    "dependents",
    "has_phone",
    "foreign_worker",
]
TYPED = [LABEL] + FEATURES
REF = "application_ref"
ALL_COLUMNS = TYPED + [REF]

# Codes stored 1-based that the 0-based encoding shifts down by one.
ONE_BASED_CODES = [
    "balance",
    "savings",
    "employment",
    "sex_married",
    "guarantors",
    "residence_duration",
    "assets",
    "conc_credit",
    "apartment",
    "credits",
    "occupation",
    "dependents",
    "has_phone",
    "foreign_worker",
]


def classify_rows(raw: DataFrame) -> DataFrame:
    """All input rows with the 21 typed values, ``bad_column``, ``bad_value`` and ``cells``.

    ``bad_column`` is null for a good row, else the first of the 21 columns (in
    table order) whose cell is null or not numeric; ``bad_value`` is that cell.
    ``cells`` holds all original cells of a bad row, so that it can be repaired.
    Binding is by position over the first 21 columns of ``raw``.
    """
    cells = raw.columns[: len(TYPED)]
    if len(cells) < len(TYPED):
        raise ValueError(f"need {len(TYPED)} columns, got {len(raw.columns)}")
    values = F.array(*[F.col(c) for c in cells])
    number = r" *[+-]?[0-9]+(\.[0-9]+)? *"
    # One pattern finds good rows; only the others look for their first bad cell.
    good = F.array_join(values, ",", "-").rlike(f"^{number}(,{number}){{{len(cells) - 1}}}\\z")
    numeric = F.transform(values, lambda c: matches(F.trim(c, F.lit(" ")), SIGNED_DECIMAL_RE))
    bad = F.when(~good, F.array_position(numeric, False).cast("int") - 1)
    # One-row generator: filters on bad_column stay above the parse.
    parsed = raw.select("*", F.inline(F.array(F.struct(values.try_cast("array<double>").alias("_typed"), bad.alias("_bad")))))
    at = F.col("_bad")
    return parsed.select(
        *[F.get("_typed", F.lit(i)).alias(name) for i, name in enumerate(TYPED)],
        (F.col(REF) if REF in raw.columns else F.lit(None).cast("string")).alias(REF),
        F.get(F.array(*map(F.lit, TYPED)), at).alias("bad_column"),
        F.get(values, at).alias("bad_value"),
        F.when(at.isNotNull(), F.struct(*raw.columns)).alias("cells"),
    )


def open_applications(raw: DataFrame) -> DataFrame:
    """Rows whose label is missing or not numeric, classified by their features alone.

    A repeated header row is none of them: its cells are the column names.
    """
    label = raw.columns[0]
    header = F.lit(True)
    for name, cell in zip(TYPED, raw.columns):
        header = header & F.col(cell).eqNullSafe(F.lit(name))
    waiting = raw.where(~matches(F.trim(F.col(label), F.lit(" ")), SIGNED_DECIMAL_RE) & ~header)
    return classify_rows(waiting.withColumn(label, F.lit("0"))).drop(LABEL)


def good_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("bad_column").isNull()).select(*ALL_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("bad_column").isNotNull()).select(REF, "bad_column", "bad_value")


def rebase_codes(typed: DataFrame) -> DataFrame:
    """Shift the 1-based category codes to 0-based; other columns unchanged."""
    return typed.withColumns({c: F.col(c) - F.lit(1.0) for c in ONE_BASED_CODES}).select(*ALL_COLUMNS)


def feature_array(typed: DataFrame) -> DataFrame:
    """application_ref, creditability and the 20 features in table order."""
    return typed.select(REF, LABEL, F.array(*[F.col(c) for c in FEATURES]).alias("features"))
