"""Column expressions for tokenising raw lines without quoting rules.

All of these stay inside Spark's JVM expressions (no Python UDFs), so they
run under whole-stage code generation.

Java regular expressions are used by Spark: ``\\z`` marks the absolute end of
the text, unlike ``$``, which also matches before a final line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict token shapes, anchored at both ends.
INTEGER_RE = r"^-?[0-9]+\z"
DECIMAL_RE = r"^[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A finite decimal number, optionally with an exponent (no NaN/Infinity).
FLOAT_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(c: Column | str, chars: str) -> Column:
    """Remove any run of the given characters from the end of the text."""
    return F.regexp_replace(_col(c), "[" + re.escape(chars) + "]+\\z", "")


def split_literal(c: Column | str, delimiter: str = ",") -> Column:
    """Cut the text at every occurrence of ``delimiter`` (a literal string).

    Trailing empty tokens are dropped, as Java's ``String.split`` does: an
    empty text gives ``['']`` and a text made only of delimiters gives ``[]``.
    Quotes have no meaning and tokens are not trimmed.
    """
    text = _col(c)
    core = F.regexp_replace(text, "(" + re.escape(delimiter) + ")+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(core == "", F.array().cast("array<string>"))
        .otherwise(F.split(core, re.escape(delimiter), -1))
    )


def token(arr: Column | str, i: int) -> Column:
    """The ``i``-th (0-based) token, or null when the array is shorter."""
    return F.get(_col(arr), i)


def matches(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; false for null."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
