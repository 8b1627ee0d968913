"""Tokenising and strict number patterns."""

from pyspark.sql import functions as F

from lathe.functions.text import FLOAT_RE, SIGNED_DECIMAL_RE, matches, split_literal, strip_trailing


def test_split_literal_drops_trailing_empty_tokens(spark):
    rows = [("a,b,,",), ("a,,b",), ("",), (",,,",), ('"q,r",s,t',), ("x\r,",), (" a , b",)]
    df = spark.createDataFrame(rows, "line string").select("line", split_literal(F.col("line"), ",").alias("t"))
    got = {r["line"]: r["t"] for r in df.collect()}
    assert got["a,b,,"] == ["a", "b"]
    assert got["a,,b"] == ["a", "", "b"]
    assert got[""] == [""]
    assert got[",,,"] == []
    assert got['"q,r",s,t'] == ['"q', 'r"', "s", "t"]  # quotes have no meaning
    assert got["x\r,"] == ["x\r"]
    assert got[" a , b"] == [" a ", " b"]


def test_split_literal_escapes_the_delimiter(spark):
    df = spark.createDataFrame([("a.b..",), ("a|b",)], "line string")
    dots = df.select(split_literal(F.col("line"), ".").alias("t")).first()["t"]
    assert dots == ["a", "b"]
    pipes = df.select(split_literal(F.col("line"), "|").alias("t")).collect()[1]["t"]
    assert pipes == ["a", "b"]


def test_strip_trailing_only_at_the_end(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\rb\r",), ("\r",)], "s string")
    got = [r[0] for r in df.select(strip_trailing(F.col("s"), "\r")).collect()]
    assert got == ["a", "a\rb", ""]


def test_number_patterns_reject_line_breaks_and_junk(spark):
    values = ["1.5", "-2", "+3.0", "1,5", "12\n", " 1", "1.", "1.234e+00", "NaN", "inf", ".5", "1e5", "-", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    dec = {r["v"]: r["ok"] for r in df.select("v", matches(F.col("v"), SIGNED_DECIMAL_RE).alias("ok")).collect()}
    assert dec == {
        "1.5": True, "-2": True, "+3.0": True, "1,5": False, "12\n": False, " 1": False, "1.": False,
        "1.234e+00": False, "NaN": False, "inf": False, ".5": False, "1e5": False, "-": False, "": False,
    }
    flt = {r["v"]: r["ok"] for r in df.select("v", matches(F.col("v"), FLOAT_RE).alias("ok")).collect()}
    assert flt["1.234e+00"] and flt["1e5"] and flt[".5"] and flt["-2"]
    assert not (flt["NaN"] or flt["inf"] or flt[" 1"] or flt["12\n"] or flt[""])


def java_split(text: str, delimiter: str) -> list[str]:
    """Plain-Python statement of the rule: cut at every delimiter, drop trailing empties."""
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_literal_agrees_with_the_rule_on_random_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lines: list[str] = []

    @settings(max_examples=300, derandomize=True)
    @given(st.text(alphabet=",ab \r\n\t\"", max_size=12))
    def collect(text):
        lines.append(text)

    collect()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", split_literal(F.col("line"), ",").alias("t")).collect()}
    assert all(got[i] == java_split(t, ",") for i, t in enumerate(lines))
