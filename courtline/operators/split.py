"""Seeded, repeatable train/test split of exact size.

Each row gets a 64-bit hash of the seed and its key columns. The test side is
the ceil(fraction * n) rows with the smallest (hash, keys, ties). The cut is
found without sorting or shuffling the rows: a histogram of the top 16 hash
bits (at most 65,536 counts) locates the bucket holding the cut, a histogram
of the next 16 bits inside that bucket narrows it further, and the few keys of
the final sub-bucket are ranked on the driver. Every row then compares itself
with the cut in a plain projection.

`row_identity` takes a row's own values as its key, so the same rows are
chosen however they are spread over files and partitions. Exact repeats share
a key and a side. Only at the cut are they told apart, by file and place; as
they are equal, it makes no difference to the result which of them are taken.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK16 = 0xFFFF
CONTENT, PLACE = ["_content"], ["_file", "_row"]


def row_identity(df: DataFrame) -> DataFrame:
    """Add `_content`, a hash of all values of a row, and its place: `_file` and `_row` (Parquet scans only)."""
    return df.select("*", F.xxhash64(*sorted(df.columns)).alias("_content"),
                     F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _cut(counts: dict[int, int], need: int) -> tuple[int, int]:
    """The bucket holding the `need`-th smallest row, and how many rows of it are still needed."""
    before = 0
    for bucket in sorted(counts):
        if before + counts[bucket] >= need:
            return bucket, need - before
        before += counts[bucket]
    raise ValueError("need exceeds the row count")


@dataclass
class SplitCut:
    """The last test row in (hash, keys, ties) order, with its hash buckets; `None` parts mean no test rows."""

    n: int
    n_test: int
    b1: int | None = None
    b2: int | None = None
    last: tuple | None = None


def _hashed(df: DataFrame, keys: list[str], seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.withColumn("_h", h).withColumn("_b1", F.shiftright("_h", 48)) \
        .withColumn("_b2", F.shiftright("_h", 32).bitwiseAND(F.lit(MASK16)))


def find_cut(df: DataFrame, keys: list[str], seed: int = 42, test_fraction: float = 0.2,
             ties: list[str] | None = None) -> SplitCut:
    """Locate the cut with bounded histograms and small collects.

    `ties` names two columns that tell rows of equal keys apart: a part of the
    table (its file) and the place in it. Without them, keys must be unique.
    """
    staged = _hashed(df.select(*keys, *(ties or [])), keys, seed)
    level1 = {r["_b1"]: r["count"] for r in staged.groupBy("_b1").count().collect()}
    n = sum(level1.values())
    need = math.ceil(test_fraction * n - 1e-9)
    if need <= 0:
        return SplitCut(n, 0)
    b1, need1 = _cut(level1, need)
    in_b1 = staged.filter(F.col("_b1") == b1)
    level2 = {r["_b2"]: r["count"] for r in in_b1.groupBy("_b2").count().collect()}
    b2, left = _cut(level2, need1)
    in_b2 = in_b1.filter(F.col("_b2") == b2)
    found = sorted((tuple(r) for r in in_b2.groupBy("_h", *keys).count().collect()), key=lambda r: [(v is not None, v) for v in r])
    for *last, count in found:
        if left <= count:
            break
        left -= count
    if ties:
        part, place = ties
        equal = in_b2.filter(reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(["_h", *keys], last)]))
        last_part, left = _cut({r[part]: r["count"] for r in equal.groupBy(part).count().collect()}, left)
        last += [last_part, equal.filter(F.col(part) == last_part).orderBy(place).offset(left - 1).first()[place]]
    return SplitCut(n, need, b1, b2, tuple(last))


def side_column(df: DataFrame, cut: SplitCut, keys: list[str], seed: int = 42, ties: list[str] | None = None) -> Column:
    """'test' for rows up to the cut in (hash, keys, ties) order, else 'train'; a pure row expression."""
    if cut.last is None:
        return F.lit("train")
    h, names = seeded_key(keys, seed), [*keys, *(ties or [])]
    b1, b2 = F.shiftright(h, 48), F.shiftright(h, 32).bitwiseAND(F.lit(MASK16))
    ident = F.struct(h.alias("_h"), *[F.col(k) for k in names])
    last = F.struct(F.lit(cut.last[0]).cast("bigint").alias("_h"),
                    *[F.lit(v).cast(df.schema[k].dataType).alias(k) for k, v in zip(names, cut.last[1:])])
    before = (b1 < cut.b1) | ((b1 == cut.b1) & (b2 < cut.b2))
    at = (b1 == cut.b1) & (b2 == cut.b2) & (ident <= last)
    return F.when(before | at, "test").otherwise("train")


def exact_split(df: DataFrame, keys: list[str], seed: int = 42, test_fraction: float = 0.2,
                side_col: str = "side", ties: list[str] | None = None) -> DataFrame:
    """Add `side_col` ('test' or 'train'); exactly ceil(test_fraction * n) rows are 'test'."""
    cut = find_cut(df, keys, seed, test_fraction, ties)
    return df.withColumn(side_col, side_column(df, cut, keys, seed, ties))


def seeded_key(keys: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def latest_cut(df: DataFrame, day: str, key: str, fraction: float = 0.2) -> tuple | None:
    """The earliest (day, key) of the last ceil(fraction * n) rows in that order; None without rows.

    Rows are counted per day, then per range of keys within the day of the cut,
    16 bits at a time, so no order over all rows is ever made. `key` is a unique
    64-bit integer.
    """
    def find(rows: DataFrame, part: Column, need: int) -> tuple:
        counts = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}
        for value in sorted(counts, reverse=True):
            if counts[value] >= need:
                return value, need
            need -= counts[value]

    need = math.ceil(fraction * df.count() - 1e-9)
    if need <= 0:
        return None
    last_day, need = find(df, F.col(day), need)
    rows = df.where(F.col(day) == F.lit(last_day))
    for bits in (48, 32, 16, 0):
        value, need = find(rows, F.shiftright(key, bits), need)
        rows = rows.where(F.shiftright(key, bits) == value)
    return last_day, value
