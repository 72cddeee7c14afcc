"""Token ids of a corpus in binary files with Elias-Fano encoded document boundaries.

A file holds the documents of one range of ids in ascending order:

    ids        little-endian unsigned integers, 2 or 4 bytes each, all documents in a row
    footer     the boundaries and the document ids, each as an Elias-Fano sequence
    24 bytes   footer length, number of null document ids, bytes an id, magic number

An Elias-Fano sequence stores n ascending integers up to u in about
n * (2 + log2(u / n)) bits: the low bits of each packed side by side, the high
bits as a bit vector with one set bit for each. Positions of every 256th set
bit let a reader find the i-th boundary without reading the others.

Tasks write under fresh names and the list of written files is a table of its
own, so a repeated task leaves no trace in the result.

Defined results: null and empty texts have the end id alone. Null document ids
come first. Repeated ids follow each other, ordered by a hash of their text.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.text import materialized, read_documents, slices
from courtline.llm.word_encoder import file_tokenizer
from courtline.session import new_work_path

END_ID = 2
MAGIC = 0x31464954  # "TIF1"
_TAIL, _TAIL_SIZE = "<QQII", 24
_HEAD, _HEAD_SIZE = "<QqQ", 24
_SAMPLE = 256


class EliasFano:
    """An ascending sequence of integers in near-minimal space."""

    def __init__(self, count: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.least, self.low_bits, self.low, self.high, self.samples = count, least, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        least = int(values[0]) if count else 0
        rest = (values - least).astype(np.uint64)
        low_bits = max(0, (int(rest[-1]) // count).bit_length() - 1) if count else 0
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((rest[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        return cls(count, least, low_bits, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"), places[::_SAMPLE].astype(np.uint32))

    def values(self) -> np.ndarray:
        """All of them."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return self._joined(places - np.arange(self.count), 0, self.count)

    def _joined(self, high: np.ndarray, start: int, stop: int) -> np.ndarray:
        first = start * self.low_bits
        bits = np.unpackbits(self.low[first // 8:-(-stop * self.low_bits // 8)], bitorder="little")[first % 8:]
        bits = bits[:(stop - start) * self.low_bits].reshape(stop - start, self.low_bits).astype(np.int64)
        return self.least + (high << self.low_bits) + (bits << np.arange(self.low_bits)).sum(axis=1)

    def __getitem__(self, i: int) -> int:
        """The i-th value: from the nearest sampled set bit, at most 255 set bits ahead."""
        at = int(self.samples[i // _SAMPLE])
        stop = int(self.samples[i // _SAMPLE + 1]) + 1 if i // _SAMPLE + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[at // 8:-(-stop // 8)], bitorder="little")[at % 8:]
        place = at + int(np.flatnonzero(bits)[i % _SAMPLE])
        return int(self._joined(np.array([place - i]), i, i + 1)[0])

    def to_bytes(self) -> bytes:
        parts = [x.tobytes() for x in (self.low, self.high, self.samples)]
        return struct.pack(_HEAD, self.count, self.least, self.low_bits) + b"".join(struct.pack("<Q", len(p)) + p for p in parts)

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence that begins at `at`, and where it ends."""
        head, parts = struct.unpack_from(_HEAD, data, at), []
        at += _HEAD_SIZE
        for kind in (np.uint8, np.uint8, np.uint32):
            size = struct.unpack_from("<Q", data, at)[0]
            parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at + 8))
            at += 8 + size
        return cls(*head, *parts), at


def _write(tokenizer_file: str, folder: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = file_tokenizer(tokenizer_file, spaces=True)
        end = int(end_id).to_bytes(tokenizer.width, "little")
        path, stream, lengths, doc_ids = f"{folder}/{uuid.uuid4().hex}.ids", None, [], []
        for batch in slices(batches):
            if stream is None:
                store, name = fs.FileSystem.from_uri(path)
                stream = store.open_output_stream(name)
            for ids in tokenizer.encode(batch.column("text")).to_pylist():
                stream.write(ids + end)
                lengths.append(len(ids) // tokenizer.width + 1)
            doc_ids.append(batch.column("doc_id"))
        if stream is None:
            return
        ids = pa.chunked_array(doc_ids)
        bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        footer = EliasFano.of(bounds).to_bytes() + EliasFano.of(ids.drop_null().to_numpy()).to_bytes()
        stream.write(footer + struct.pack(_TAIL, len(footer), ids.null_count, tokenizer.width, MAGIC))
        stream.close()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [path],
            "documents": pa.array([len(lengths)], pa.int64()), "tokens": pa.array([int(bounds[-1])], pa.int64()),
        })
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every document into files under `folder`, in ascending `doc_id` order.

    Returns the list of files: `part, path, documents, tokens, first_token`.
    """
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)
    order = ["doc_id", "_text_hash"]
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text_hash"))
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("_text_hash")
    )
    files = materialized(ordered.mapInArrow(_write(tokenizer_file, folder, end_id), "part long, path string, documents long, tokens long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """Reads one token file. `ids(i)` reads the ids of its i-th document alone."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        footer, self.nulls, self.width, magic = struct.unpack(_TAIL, self.file.read_at(_TAIL_SIZE, size - _TAIL_SIZE))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        data = self.file.read_at(footer, size - _TAIL_SIZE - footer)
        self.bounds, at = EliasFano.from_bytes(data)
        self._doc_ids = EliasFano.from_bytes(data, at)[0]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.nulls + self._doc_ids.values().tolist()

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from one position of the file to another."""
        return np.frombuffer(self.file.read_at((stop - start) * self.width, start * self.width), f"<u{self.width}")

    def ids(self, i: int) -> np.ndarray:
        return self.read(self.bounds[i], self.bounds[i + 1])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch.column("path").to_pylist(), batch.column("first_token").to_pylist()):
            file = TokenFile(path)
            bounds, doc_ids, checks = file.bounds.values(), file.doc_ids(), []
            for i in range(len(doc_ids)):
                checks.append(zlib.crc32(file.read(int(bounds[i]), int(bounds[i + 1])).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "start": first + bounds[:-1], "n_tokens": np.diff(bounds), "ids_crc32": pa.array(checks, pa.int64()),
            })


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, from the files: `doc_id, start, n_tokens, ids_crc32`."""
    number = max(1, files.count())
    return files.select("path", "first_token").repartition(number, "path").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = write_token_files(read_documents(spark, base_dir), f"{folder}/byte_bpe_50k.json", new_work_path(spark, "token-files"))
    return read_token_files(files)
