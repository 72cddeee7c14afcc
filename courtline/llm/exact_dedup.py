"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every normalised text and counts the hashes in a Bloom
filter whose cells stop at two. A text can only be repeated if all cells of
its hash say "two or more", so the second pass sends just those rows through
a shuffle; all others are known to be unique and pass straight through.

Filter size: 16 cells a row, at most `MAX_CELLS`. Beyond that more unique rows
take the shuffle, and the result stays the same.

Defined results: a null text counts as empty. Of equal texts the smallest
`doc_id` stays; of repeated rows with that same id exactly one stays. A null
id loses against any other. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import SPACE, join_groups, materialized, read_documents

MAX_CELLS = 1 << 28
SEGMENT = 1 << 20


def text_digest(text: Column) -> Column:
    """SHA-256 in lowercase hex of a text with each run of white space replaced by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ").cast("binary"), 256)


def _cells(digests: Iterable[str], cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Two cells for each digest, from separate parts of it."""
    raw = np.frombuffer(b"".join(bytes.fromhex(d[:32]) for d in digests), np.uint64).reshape(-1, 2)
    return (raw[:, 0] & np.uint64(cells - 1)).astype(np.int64), (raw[:, 1] & np.uint64(cells - 1)).astype(np.int64)


def _segments(cells: int):
    """Per task: the cells hit once and more than once, in compressed segments."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict[int, np.ndarray] = {}
        for batch in batches:
            at = np.concatenate(_cells(batch.column("text_sha256").to_pylist(), cells))
            for segment in np.unique(at // SEGMENT):
                own = np.bincount(at[at // SEGMENT == segment] % SEGMENT, minlength=min(SEGMENT, cells))
                hits[segment] = np.minimum(hits.get(segment, 0) + own, 2).astype(np.uint8)
        for segment, seen in hits.items():
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([segment], pa.int64()),
                "once": [zlib.compress(np.packbits(seen > 0).tobytes(), 1)],
                "twice": [zlib.compress(np.packbits(seen > 1).tobytes(), 1)],
            })
    return count


def _merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def bits(value: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(value), np.uint8)

    now, once, twice = None, None, None
    for batch in batches:
        for segment, a, b in zip(*(c.to_pylist() for c in batch.columns)):
            if segment != now:
                if now is not None:
                    yield _segment_row(now, twice)
                now, once, twice = segment, bits(a), bits(b)
            else:
                once, twice = once | bits(a), twice | bits(b) | (once & bits(a))
    if now is not None:
        yield _segment_row(now, twice)


def _segment_row(segment: int, twice: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int64()), "twice": [zlib.compress(twice.tobytes(), 1)]})


def repeat_filter(digests: DataFrame) -> tuple[int, np.ndarray]:
    """The Bloom filter of digests seen twice or more, as packed bits; at most `MAX_CELLS` of them."""
    rows = max(1, digests.count())
    cells = min(MAX_CELLS, max(1 << 16, 1 << (16 * rows - 1).bit_length()))
    partial = digests.select("text_sha256").mapInArrow(_segments(cells), "segment long, once binary, twice binary")
    merged = partial.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge_segments, "segment long, twice binary")
    bits = np.zeros(cells // 8, np.uint8)
    width = min(SEGMENT, cells) // 8
    for row in merged.toLocalIterator():
        bits[row.segment * width:(row.segment + 1) * width] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    return cells, bits


def maybe_repeated(spark: SparkSession, cells: int, bits: np.ndarray):
    """A column function on digests: false only for texts that occur once."""
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def test(digests: pd.Series) -> pd.Series:
        found = np.ones(len(digests), bool)
        for at in _cells(digests, cells):
            found &= (shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return pd.Series(found)

    return test


def _keepers(possible: DataFrame) -> DataFrame:
    """One row per text: the id that stays and the number of copies. Copies are counted before they move."""
    return possible.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id, keep_id, group_size, kept, text_sha256`."""
    digests = materialized(
        docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"), F.monotonically_increasing_id().alias("_row")), "digests"
    )
    test = maybe_repeated(docs.sparkSession, *repeat_filter(digests))
    tested = materialized(digests.withColumn("_possible", test("text_sha256")), "tested-digests")
    possible = tested.where("_possible").drop("_possible")
    first = possible.groupBy("text_sha256", "doc_id").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    groups = materialized(first.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.sum("_n").alias("group_size"),
        F.min_by("_first", F.coalesce("doc_id", F.lit(2**63 - 1))).alias("_first"),
    ), "copy-groups")
    repeated = join_groups(possible, groups, "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("_row") == F.col("_first")).alias("kept"), "text_sha256"
    )
    unique = tested.where("not _possible").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return unique.unionByName(repeated)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Only possibly repeated texts are compared in a shuffle."""
    digest, columns = "_text_sha256", docs.columns
    hashed = docs.withColumn(digest, text_digest(F.col("text")))
    digests = materialized(hashed.select("doc_id", F.col(digest).alias("text_sha256")), "digests")
    test = maybe_repeated(docs.sparkSession, *repeat_filter(digests))
    keepers = _keepers(digests.where(test("text_sha256"))).select(F.col("text_sha256").alias("_sha"), "keep_id")
    tested = hashed.withColumn("_possible", test(digest))
    unique = tested.where("not _possible").select(columns)
    repeated = tested.where("_possible").join(
        keepers.withColumnRenamed("keep_id", "_keep_id"), (F.col(digest) == F.col("_sha")) & F.col("doc_id").eqNullSafe(F.col("_keep_id"))
    )
    return unique.unionByName(repeated.dropDuplicates([digest]).select(columns))


def run_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_duplicates(read_documents(spark, base_dir))
