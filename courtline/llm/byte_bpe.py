"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens by the vocabulary's pattern. First tier: a
minimal perfect hash over the vocabulary finds pre-tokens that are tokens
themselves. Second tier: the others are merged pair by pair, lowest rank first, with a heap over a linked
list of byte spans, in n log n steps for n bytes.

Defined results: null and empty texts have no ids. Text that looks like a
special token is ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from courtline.llm.text import BoundedCache, read_documents, slices
from courtline.llm.word_encoder import BYTE_LEVEL_PATTERN, WordEncoder, splitter

def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from n keys to n slots, by hash and displace.

    Keys are dealt into buckets. From the largest bucket on, each gets the
    first seed that sends all its keys to free slots; a bucket of one key gets
    the number of a free slot itself.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.seeds = [0] * (self.size // 2 + 1)
        self.keys: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[bytes]] = defaultdict(list)
        for key in keys:
            buckets[xxh3_64_intdigest(key) % len(self.seeds)].append(key)
        free, taken = None, set()
        for bucket, own in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(own) > 1:
                seed = 1
                while len({xxh3_64_intdigest(k, seed) % self.size for k in own} - taken) < len(own):
                    seed += 1
                for key in own:
                    slot = xxh3_64_intdigest(key, seed) % self.size
                    self.keys[slot] = key
                    taken.add(slot)
            else:
                free = free or (i for i, k in enumerate(self.keys) if k is None)
                slot = next(free)
                self.keys[slot], seed = own[0], -slot
            self.seeds[bucket] = seed

    def find(self, key: bytes) -> int:
        """The slot of a key, or -1 if it is not in the hash."""
        seed = self.seeds[xxh3_64_intdigest(key) % len(self.seeds)]
        slot = xxh3_64_intdigest(key, seed) % self.size if seed > 0 else -seed
        return slot if self.keys[slot] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE of one pre-token: joins the neighbours of lowest rank, leftmost first, until no pair is a token."""
    size = len(piece)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # by the first byte of a span
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    gone = bytearray(size + 1)
    while heap:
        _, left, end = heapq.heappop(heap)
        if gone[left]:
            continue
        right = after[left]
        if right >= size or after[right] != end:  # one of the two spans has grown since
            continue
        gone[right] = 1
        after[left] = end
        if end < size:
            before[end] = left
            stop = after[end]
            if (rank := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
        if left:
            start = before[left]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class ByteBpe(WordEncoder):
    """Encoder and decoder for one file of ranks. Ids are little-endian 32-bit integers."""

    def __init__(self, path: str, pattern: str = BYTE_LEVEL_PATTERN):
        super().__init__(self._part, spaces=True)
        self.ranks = read_ranks(path)
        self.split = splitter(pattern, spaces=True)
        self.vocabulary = PerfectHash(list(self.ranks))
        self.slot_ids = [array("I", [self.ranks[k]]).tobytes() for k in self.vocabulary.keys]
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.merged = BoundedCache(lambda piece: array("I", merge_bytes(piece, self.ranks)).tobytes())

    def _part(self, part: str) -> bytes:
        ids = []
        for piece in self.split(part):
            piece = piece.encode()
            slot = self.vocabulary.find(piece)
            ids.append(self.slot_ids[slot] if slot >= 0 else self.merged[piece])
        return b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


_CODECS: dict[str, ByteBpe] = {}


def codec(path: str) -> ByteBpe:
    """The codec of this Python process for a rank file."""
    if path not in _CODECS:
        _CODECS[path] = ByteBpe(path)
    return _CODECS[path]


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """`doc_id, ids` with the ids as little-endian 32-bit integers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_file)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bpe.encode(batch.column("text"))], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """`encoded` with the column `decoded`, the bytes of its `ids`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_file)
        for batch in slices(batches, "ids"):
            decoded = [bpe.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, decoded binary")


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """`doc_id, ids, decoded`: the ids of each text and the bytes they stand for, by one codec in each Python worker."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_file)
        for batch in slices(batches):
            ids = bpe.encode(batch.column("text"))
            decoded = pa.array(map(bpe.decode, ids.to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def run_byte_bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return round_trip(read_documents(spark, base_dir), path).selectExpr(
        "doc_id", "cast(octet_length(ids) / 4 as long) n_tokens", "sha2(ids, 256) ids_sha256", "sha2(decoded, 256) decoded_sha256"
    )
