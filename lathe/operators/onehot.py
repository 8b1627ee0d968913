"""One-hot encoding of integer category codes into consecutive blocks.

Each categorical field gets a block as wide as its number of distinct values;
a value's position in the block is its rank in ascending text order, so the
code 10 precedes 2. No level is dropped, so every block holds exactly one 1.0.
A record is stored sparsely as the list of its hot positions ("slots"); the
dense form is built only where a job asks for it.

The block layout comes from the text-ordered dictionary (one row per field and
value, bounded by the fields' cardinality). It is brought to the driver and
compiled into literal map lookups, which keeps the encoding inside generated
code without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.operators.dictionary import collect_dictionary, distinct_values, text_order_index


@dataclass(frozen=True)
class BlockLayout:
    """Where each categorical field's block starts and how values map into it."""

    fields: tuple[str, ...]
    offsets: tuple[int, ...]
    values: tuple[dict[str, int], ...]

    @property
    def width(self) -> int:
        return self.offsets[-1] + len(self.values[-1]) if self.fields else 0

    def slot_labels(self) -> list[tuple[int, str, str]]:
        """(slot, field, value text) for every one-hot slot, in slot order."""
        out = []
        for field, offset, mapping in zip(self.fields, self.offsets, self.values):
            for value, idx in mapping.items():
                out.append((offset + idx, field, value))
        return sorted(out)


def category_dictionary(df: DataFrame, fields: list[str]) -> DataFrame:
    """(field, value, idx): each field's distinct values numbered in text order."""
    return text_order_index(distinct_values(df, fields, "field"), "field")


def block_layout(dictionary: DataFrame, fields: list[str]) -> BlockLayout:
    """Collect a (bounded) text-ordered dictionary into a block layout."""
    by_field = collect_dictionary(dictionary, "field")
    offsets, values, start = [], [], 0
    for f in fields:
        mapping = by_field.get(f, {})
        offsets.append(start)
        values.append(dict(sorted(mapping.items(), key=lambda kv: kv[1])))
        start += len(mapping)
    return BlockLayout(tuple(fields), tuple(offsets), tuple(values))


def feature_dimensions(dictionary: DataFrame, n_measures: int) -> DataFrame:
    """One row: cat_len (one-hot width), num_len and total_len."""
    return dictionary.agg(F.count(F.lit(1)).alias("cat_len")).select(
        F.col("cat_len").cast("bigint"),
        F.lit(n_measures).cast("bigint").alias("num_len"),
        (F.col("cat_len") + F.lit(n_measures)).cast("bigint").alias("total_len"),
    )


def slots_column(layout: BlockLayout) -> Column:
    """array<int> of the hot positions, one per field, in field order."""
    parts = []
    for field, offset, mapping in zip(layout.fields, layout.offsets, layout.values):
        lookup = F.create_map(*[x for v, i in mapping.items() for x in (F.lit(v), F.lit(offset + i))])
        parts.append(F.try_element_at(lookup, F.col(field).cast("string")).cast("int"))
    return F.array(*parts)


def dense_one_hot(slots: Column, width: int) -> Column:
    """array<double> of length ``width`` with 1.0 at the given slots."""
    if width == 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(F.array_contains(slots, i), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def one_hot_slots(df: DataFrame, layout: BlockLayout, keep: list[str]) -> DataFrame:
    """``keep`` columns plus width and the sorted slot list of each row."""
    return df.select(*keep, F.lit(layout.width).cast("int").alias("width"), slots_column(layout).alias("slots"))


def mixed_features(df: DataFrame, layout: BlockLayout, measures: list[str], keep: list[str], label: str) -> DataFrame:
    """``keep``, label (double) and features = one-hot blocks then raw measures."""
    dense = dense_one_hot(slots_column(layout), layout.width)
    nums = F.array(*[F.col(m).cast("double") for m in measures])
    return df.select(*keep, F.col(label).cast("double").alias("label"), F.concat(dense, nums).alias("features"))
