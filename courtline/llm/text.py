"""Shared pieces of the text operators: reading, folds, bounded batches, word hashes, sorted groups."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import new_work_path

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
#: `bytes.split()` splits at exactly these, and `bytes.lower()` changes only A-Z.
SPACE = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 8 << 20
CACHE_BYTES = 128 << 20
LARGE_GROUPS = 10_000


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo `folds`. A null id counts as an empty text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back, so later passes neither repeat nor change it."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join rows with the one row of `groups` for their key. Both are tables that were written.

    `size` is the number of rows of a group. Fewer than `LARGE_GROUPS` groups can
    hold more than that part of all rows; these are broadcast, so that no large
    group meets in one task. The other groups are joined by a shuffle.
    """
    large = F.col(size) * LARGE_GROUPS > rows.count()
    few = F.broadcast(groups.where(large))
    others = rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(groups.where(~large), key))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `limit` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return batch.column(column).cast(pa.binary()).fill_null(b"").to_pylist()


def text_strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return batch.column(column).fill_null("").to_pylist()


class BoundedCache(dict):
    """A dict that computes missing values by `make`.

    All caches of a Python process share `CACHE_BYTES`. When they are full, each
    keeps the half that came first: what occurs often comes early, and a cache
    that an earlier stage filled makes room for those in use.
    """

    _all: weakref.WeakValueDictionary[int, BoundedCache] = weakref.WeakValueDictionary()
    _filled = 0

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self._all[id(self)] = self

    def __missing__(self, key):
        value = self[key] = self.make(key)
        BoundedCache._filled += _entry_bytes((key, value))
        if BoundedCache._filled > CACHE_BYTES:
            BoundedCache._filled = sum(cache.halve() for cache in list(self._all.values()))
        return value

    def halve(self) -> int:
        """Drop the later half; returns the bytes of the rest."""
        first = list(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(first)
        return sum(map(_entry_bytes, first))


def _entry_bytes(entry: tuple) -> int:
    """Memory of a key, its value and their place in a dict."""
    return getsizeof(entry[0]) + getsizeof(entry[1]) + 100


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Groups of equal `key` from batches sorted by it. Holds one group and one batch at a time."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if pending and pending[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(pending)
            pending = []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            pending.append(batch.slice(start, stop - start))
            if stop < len(keys):
                yield pa.Table.from_batches(pending)
                pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _marked(labels: DataFrame, label: str, training: Column) -> DataFrame:
    return (
        labels.where(training & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("_label"))
    )


def label_share(labels: DataFrame, label: str, training: Column) -> float | None:
    """The share of label 1 among all labelled training documents, of which `labelled_sample` draws some."""
    return _marked(labels, label, training).agg(F.avg("_label")).first()[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, max_rows: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most `max_rows` labelled training documents, half of them of each label at most.

    `training` is a condition on `doc_id`. The ids are chosen by their hash from
    the narrow label table, so only the chosen texts leave the scan of the documents.
    Conflicting labels of one id are averaged and rounded; null labels are ignored.
    """
    marked = _marked(labels, label, training)
    one, other = (marked.where(F.col("_label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for x in (0, 1))
    chosen = one.union(other)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("_label").alias("_label"))
        .select("text", "_label", F.xxhash64("doc_id").alias("_order")).toArrow()
    )
    order = np.argsort(rows.column("_order").to_numpy())
    texts = rows.column("text").to_pylist()
    return [texts[i] or "" for i in order], rows.column("_label").to_numpy()[order].astype(np.float32)


def distinct_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct lower-cased words of some texts, each word's place among them, and the number of words of each text."""
    split = [t.lower().split() for t in texts]
    words = pa.array([w for own in split for w in own], pa.binary()).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64), np.array([len(w) for w in split], np.int64)
