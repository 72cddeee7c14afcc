"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces of at most the sequence length. Packing then
needs only the histogram of piece lengths, which has as many rows as the
sequence length whatever the number of documents. Lengths are placed longest
first, each into the emptiest sequences so far (shortest pack first). Equal
sequences are kept as one range with a count, so a whole bar of the histogram
moves in a few steps. Each placement covers a range of ranks among the pieces
of one length; a piece finds its sequence by its own rank.

Defined results: null and empty texts are documents of one token, the end id.
Repeated rows are packed each on their own. An empty table gives no sequences.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.text import materialized, read_documents, slices
from courtline.llm.word_encoder import file_tokenizer

SEQUENCE_LENGTH = 4096
END_ID = 2
_RANK_BITS = 44


def _cut(path: str, length: int, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = file_tokenizer(path, spaces=False)
        for batch in slices(batches):
            rows, starts, lengths, totals, pieces = [], [], [], [], []
            for row, raw in enumerate(tokenizer.encode(batch.column("text")).to_pylist()):
                ids = np.append(np.frombuffer(raw, tokenizer.kind), end_id).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    totals.append(len(ids))
                    pieces.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )
    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document: `doc_id, start, length, doc_tokens, ids` (little-endian 32-bit integers).

    Each document's ids end with `end_id`; each id lies in exactly one piece.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer_file, length, end_id), schema)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place a histogram of lengths into sequences, shortest pack first.

    Returns (length, rank, sequence, number, offset): the pieces of that
    length from that rank on go round `number` sequences from `sequence` on,
    one layer after another from `offset`, up to the next placement of the
    same length.
    """
    placements, packs, sequences = [], [], 0  # packs: (tokens used, first sequence, number of equal sequences)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if not packs or packs[0][0] + length > capacity:
                new = -(-left // (capacity // length))
                heapq.heappush(packs, (0, sequences, new))
                sequences += new
            used, first, number = heapq.heappop(packs)
            taken = min(left, number * ((capacity - used) // length))
            placements.append((length, rank, first, number, used))
            layers, more = divmod(taken, number)
            if more:
                heapq.heappush(packs, (used + (layers + 1) * length, first, more))
            if more < number:
                heapq.heappush(packs, (used + layers * length, first + more, number - more))
            rank, left = rank + taken, left - taken
    return placements


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of at most `capacity`.

    The rank of a piece among those of its length is its rank within its task
    plus the pieces of that length in earlier tasks, so no length, however
    common, meets in one task.
    """
    spark = pieces.sparkSession
    rows = materialized(
        pieces.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "token-pieces"
    )
    by_task = rows.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most `capacity` rows
    placed = np.array(sorted(pack_histogram(counts, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(placed)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, length, rank = shared.value, length.to_numpy(), rank.to_numpy()
        at = np.searchsorted((table[:, 0] << _RANK_BITS) + table[:, 1], (length << _RANK_BITS) + rank, "right") - 1
        _, from_rank, first, number, used = table[at].T
        layer, sequence = np.divmod(rank - from_rank, number)
        return pd.DataFrame({"sequence_id": first + sequence, "offset": used + layer * length})

    own = F.row_number().over(Window.partitionBy("length", "_task").orderBy("_row")) - 1
    ranked = rows.withColumn("_own", own).join(before, ["length", "_task"])
    return ranked.withColumn("_place", place("length", F.col("_own") + F.col("_before"))).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Placement of every piece with a checksum of its ids; the ids themselves do not move."""
    pieces = token_pieces(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_sequence_packing(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, base_dir), f"{folder}/word_bpe_49k.json")
