"""Text and CSV readers: exact round trips of awkward cells and lines."""

import random
import tempfile

from lathe.sources.readers import read_csv, read_csv_with_header, read_text, rename_columns

import pytest


def test_text_reader_keeps_inner_carriage_returns(spark):
    path = tempfile.mkdtemp(prefix="text-")
    # Made-up lines with awkward characters.
    lines = ["a\rb", "c\r", "", "   ", "\ufeffinstant,x", "d" * 20000]
    with open(f"{path}/part-0.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("first\n" + "\n".join(lines) + "\n")
    got = sorted(r["line"] for r in read_text(spark, path).collect())
    assert got == sorted(["first", "a\rb", "c", "", "   ", "\ufeffinstant,x", "d" * 20000])


def test_csv_round_trip_of_quotes_breaks_nulls_and_empty_text(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    rows = [(" x ", 'q"r', "line\nbreak"), (None, "", "a,b"), ("\u00c9", "E\u0301", None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    (
        df.write.option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "").mode("overwrite").csv(path)
    )
    got = sorted(read_csv(spark, path, ["c1", "c2", "c3"]).collect(), key=repr)
    assert sorted([tuple(r) for r in got], key=repr) == sorted(rows, key=repr)


def test_header_csv_keeps_repeated_header_rows_as_data(spark):
    path = tempfile.mkdtemp(prefix="csvh-")
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b\na,b\n1, 2\n")
    with open(f"{path}/part-1.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b\n3,\n")
    got = sorted(tuple(r) for r in read_csv_with_header(spark, path, ["a", "b"]).collect())
    assert got == sorted([("a", "b"), ("1", " 2"), ("3", None)])


def test_rename_requires_matching_count(spark):
    df = spark.createDataFrame([(1, 2)], "_c0 int, _c1 int")
    assert rename_columns(df, ["p", "q"]).columns == ["p", "q"]
    with pytest.raises(ValueError):
        rename_columns(df, ["p"])


@pytest.fixture
def small_splits(spark):
    """Scan tasks of a few bytes, so that a small file is split as a large one would be."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("header", [False, True])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path, small_splits, header, end):
    r = random.Random(4)
    # Made-up cells: line breaks, quotes, commas, nulls and empty text, some far longer than a split.
    cells = ["plain", " spaced ", "a,b", 'say ""hi""', "two\nlines", "x\n\n\ny", "", None, "long\n" * 60, "E\u0301", "\n"]
    rows = [tuple(r.choice(cells) for _ in range(3)) for _ in range(300)]
    text = lambda c: "" if c is None else '"' + c.replace('"', '""') + '"' if c == "" or set(c) & set(',"\n') else c
    for name, part in (("a", rows[:200]), ("b", rows[200:])):
        with open(f"{tmp_path}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write("".join(",".join(map(text, row)) + end for row in [("p", "q", "r")] * header + part))
    read = read_csv_with_header if header else read_csv
    df = read(spark, str(tmp_path), ["p", "q", "r"])
    assert df.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(rows, key=repr)


def test_split_csv_needs_the_expected_header(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text("p,other\n" + "1,2\n" * 50)
    with pytest.raises(Exception, match="header"):
        read_csv_with_header(spark, str(tmp_path), ["p", "q"]).collect()
