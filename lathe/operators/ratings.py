"""Qualitative bankruptcy ratings: tokenising, ordinal encoding, value counts.

A rating line holds seven comma-separated codes: six ratings (P positive,
A average, N negative) and the outcome (NB not bankrupt, B bankrupt). One
ordinal dictionary serves both the ratings and the outcome, so the outcome
label is 1 for "not bankrupt" and 0 for "bankrupt". Codes are matched ignoring
case but not spaces; anything unknown maps to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.functions.text import split_literal, token

FEATURES = [
    "industry_risk",
    "management_risk",
    "financial_flexibility",
    "credibility",
    "competitiveness",
    "operating_risk",
]
OUTCOME = "outcome"
N_FIELDS = len(FEATURES) + 1

# Ordinal values of the rating and outcome codes; any other code maps to 0.
ORDINAL_CODES = {"P": 3.0, "A": 2.0, "N": 1.0, "NB": 1.0, "B": 0.0}


def ordinal_encode(c: Column, mapping: dict[str, float] = ORDINAL_CODES, default: float = 0.0) -> Column:
    """Map a code, ignoring case, through ``mapping``; unknown or null codes give ``default``."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, F.upper(c)), F.lit(float(default)))


def tokenize(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``tokens``: the line cut at commas, trailing empty tokens dropped."""
    return df.withColumn("tokens", split_literal(F.col(line_col), ","))


def encode(df: DataFrame, key: str = "line_no", line_col: str = "line") -> DataFrame:
    """Good lines (at least 7 fields) as six ordinal features and a 0/1 label."""
    tok = tokenize(df, line_col).where(F.size("tokens") >= N_FIELDS)
    cols = [ordinal_encode(token(F.col("tokens"), i)).alias(name) for i, name in enumerate(FEATURES)]
    label = ordinal_encode(token(F.col("tokens"), len(FEATURES))).alias("label")
    return tok.select(key, *cols, label)


def classify(df: DataFrame, key: str = "line_no", line_col: str = "line") -> tuple[DataFrame, Column]:
    """Every line with its field count and encoded values, and the good-line test."""
    tok = tokenize(df, line_col)
    cols = [ordinal_encode(token(F.col("tokens"), i)).alias(name) for i, name in enumerate(FEATURES)]
    label = ordinal_encode(token(F.col("tokens"), len(FEATURES))).alias("label")
    out = tok.select(key, line_col, F.size("tokens").alias("n_fields"), *cols, label)
    return out, F.col("n_fields") >= N_FIELDS


def rejected(df: DataFrame, key: str = "line_no", line_col: str = "line") -> DataFrame:
    """Lines with fewer than 7 fields (empty lines included)."""
    tok = tokenize(df, line_col)
    return tok.where(F.size("tokens") < N_FIELDS).select(
        key, line_col, F.size("tokens").alias("n_fields"), F.lit("field_count").alias("reason")
    )


def value_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """(field, raw value, n) over the good lines; values exactly as written."""
    names = FEATURES + [OUTCOME]
    tok = tokenize(df, line_col).where(F.size("tokens") >= N_FIELDS)
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), token(F.col("tokens"), i).alias("value")) for i, n in enumerate(names)])
    return tok.select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
