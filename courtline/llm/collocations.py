"""Mining phrases whose words belong together.

Phrases are counted in two passes over the texts. The first counts words and
pairs. A longer phrase can only be frequent if all its pairs are, so the second
pass counts phrases of three words and more where every pair is possibly
frequent. A Bloom filter of fixed size says so; it may let some rare pairs
through, which costs time but changes no count.

Each task counts with a HAT-trie: a shallow trie over word ids whose leaves are
hash containers of the rest of a phrase. A container that grows too large
bursts into a node with smaller containers. When the trie holds `MAX_PHRASES`,
its subtrees are written in sorted order, and counting starts anew. A phrase's
count covers the longer ones that begin with it, so the runs hold the sums of
subtrees. Spark merges the runs, dealt by whole phrases, since a common first
word or pair would put too much into one task.

Scores compare how often a phrase occurs with what its two parts suggest, in
integers of up to 38 digits.

Defined results: a null text has no words; a null language counts as `und`.
Repeated rows count each on their own. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import SLICE_BYTES, materialized, mix, read_documents, slices, text_bytes, word_hashes

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
MAX_PHRASES = 200_000
BURST = 4096
FILTER_BITS = 1 << 26
SEGMENT = 1 << 20

#: Ends of a piece (. , ; : ! ? and line ends) become a byte that no text has; tabs become spaces.
_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\xff" * 10 + b" ")


class _Node(dict):
    """An inner node of the trie: a container or node for each next word id."""


class PhraseTrie:
    """Counts of phrases, each given as the bytes of its 32-bit word ids."""

    def __init__(self, burst: int = BURST):
        self.root, self.burst, self.size = _Node(), burst, 0

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        for phrase, count in zip(phrases, counts):
            node, at = self.root, 4
            child = node.get(phrase[:4])
            while type(child) is _Node:
                node, at = child, at + 4
                child = node.get(phrase[at - 4:at])
            if child is None:
                child = node[phrase[at - 4:at]] = {}
            rest = phrase[at:]
            if rest in child:
                child[rest] += count
            else:
                child[rest] = count
                self.size += 1
                if len(child) > self.burst and len(rest) > 4:
                    node[phrase[at - 4:at]] = self._split(child)

    @staticmethod
    def _split(container: dict[bytes, int]) -> _Node:
        node = _Node()
        for rest, count in container.items():
            node.setdefault(rest[:4], {})[rest[4:]] = count
        return node

    def drain(self) -> tuple[bytes, list[int]]:
        """All phrases in sorted order and their counts; the trie is empty afterwards. Subtrees are freed one by one."""
        phrases, counts = [], []

        def visit(node: dict, prefix: bytes) -> None:
            for key in sorted(node):
                if type(node) is _Node:
                    visit(node[key], prefix + key)
                    node[key] = None
                else:
                    phrases.append(prefix + key)
                    counts.append(node[key])

        visit(self.root, b"")
        self.root, self.size = _Node(), 0
        return b"".join(phrases), counts


def _word_ids(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of some texts, and the texts as places among them in a row, -1 between pieces."""
    tokens = b"\xff".join(texts).lower().translate(_ENDS).replace(b"\xff", b" \xff ").split()
    coded = pa.array([b"\xff", *tokens, b"\xff"], pa.binary()).dictionary_encode()
    return coded.dictionary.to_pylist()[1:], coded.indices.to_numpy().astype(np.int64)[1:] - 1


def _windows(ids: np.ndarray, width: int, linked: np.ndarray) -> np.ndarray:
    """For each word that starts a phrase, the ids of up to `width` words from it on, then 0.

    `linked` says of each place whether a phrase may go on to the next one.
    """
    columns, open_ = [ids], np.ones(len(ids), bool)
    for ahead in range(1, width):
        open_ = open_ & np.append(linked, np.zeros(ahead, bool))[ahead - 1:][:len(ids)]
        columns.append(np.where(open_, np.append(ids, np.zeros(ahead, np.int64))[ahead:], 0))
    return np.stack(columns, 1)


def _distinct(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of 31-bit ids and how often each occurs."""
    code, first = windows[:, 0], np.arange(len(windows))
    for column in windows.T[1:]:
        _, first, code, times = np.unique(code << 32 | column, return_index=True, return_inverse=True, return_counts=True)
    return windows[first], times


def _run(language: str | None, trie: PhraseTrie, words: list[bytes], width: int, shortest: int) -> Iterator[pa.RecordBatch]:
    """A sorted run of the trie: every phrase of `shortest` to `width` words with the count of its subtree."""
    raw, counts = trie.drain()
    rows, counts = np.frombuffer(raw, ">u4").reshape(-1, width).astype(np.int64), np.array(counts, np.int64)
    known = pa.array(words, pa.binary())
    starts = np.zeros(len(rows), bool)
    starts[:1] = True
    for length in range(width + 1):
        if length:
            starts[1:] |= rows[1:, length - 1] != rows[:-1, length - 1]
        at = np.flatnonzero(starts)
        if length < shortest or not len(at):
            continue
        sums, phrases = np.add.reduceat(counts, at), rows[at, :length]
        if length:
            whole = phrases[:, -1] > 0
            sums, phrases = sums[whole], phrases[whole]
        for i in range(0, len(sums), 100_000):
            part = phrases[i:i + 100_000]
            texts = [known.take(pa.array(column - 1)) for column in part.T]
            joined = pc.binary_join_element_wise(*texts, b" ") if texts else pa.array([b""], pa.binary())
            n = len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * n, pa.string()), pa.array([length] * n, pa.int32()), joined.cast(pa.string()), pa.array(sums[i:i + n])],
                ["lang", "words", "phrase", "n"])


def _pair_hashes(language: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair from the hashes of its words."""
    return mix(mix(left ^ word_hashes([language.encode()])) + right)


def _filter_places(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64), (hashes >> np.uint64(38)).astype(np.int64) & (FILTER_BITS - 1)]


def _counter(width: int, shortest: int, max_phrases: int, shared=None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        places: dict[bytes, int] = {}

        def spill() -> Iterator[pa.RecordBatch]:
            words = list(places)
            for language, trie in tries.items():
                yield from _run(language, trie, words, width, shortest)
            tries.clear()
            places.clear()

        for batch in slices(batches, limit=SLICE_BYTES // 4):
            languages = np.array(batch.column("lang").to_pylist(), object)
            texts = text_bytes(batch)
            for language in dict.fromkeys(languages):
                words, at = _word_ids([t for t, own in zip(texts, languages == language) if own])
                linked = np.append((at[:-1] >= 0) & (at[1:] >= 0), False)
                if shared is not None:
                    hashes = word_hashes([*words, b""])
                    for place in _filter_places(_pair_hashes(language, hashes[at[:-1]], hashes[at[1:]])):
                        linked[:-1] &= (shared.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                own = np.array([places.setdefault(w, len(places) + 1) for w in words] + [0], np.int64)
                windows = _windows(own[at], width, linked)
                windows = windows[windows[:, max(shortest, 1) - 1] > 0]
                if len(windows):
                    rows, times = _distinct(windows)
                    raw = rows.astype(">u4").tobytes()
                    tries.setdefault(language, PhraseTrie()).add([raw[i:i + 4 * width] for i in range(0, len(raw), 4 * width)], times.tolist())
            if sum(t.size for t in tries.values()) > max_phrases:
                yield from spill()
        yield from spill()
    return run


def _filter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of each pair in the filter, by segment."""
    for batch in batches:
        for language in pc.unique(batch.column("lang")).to_pylist():
            pairs = batch.filter(pc.equal(batch.column("lang"), language)).column("phrase").to_pylist()
            left, right = zip(*(p.encode().split(b" ") for p in pairs))
            at = np.unique(np.concatenate(_filter_places(_pair_hashes(language, word_hashes(left), word_hashes(right)))))
            yield pa.RecordBatch.from_arrays([pa.array(at // SEGMENT), pa.array(at % SEGMENT)], ["segment", "at"])


def _fill_segment(rows: pa.Table) -> pa.Table:
    bits = np.zeros(SEGMENT, np.uint8)
    bits[rows.column("at").to_numpy()] = 1
    return pa.table([rows.column("segment").slice(0, 1), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["segment", "bits"])


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A Bloom filter of `FILTER_BITS` bits over pairs (`lang, phrase`), as packed bits."""
    places = pairs.select("lang", "phrase").mapInArrow(_filter_segments, "segment long, at long").distinct()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in places.groupBy("segment").applyInArrow(_fill_segment, "segment long, bits binary").toLocalIterator():
        bits[row.segment * SEGMENT // 8:(row.segment + 1) * SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, max_phrases: int = MAX_PHRASES) -> DataFrame:
    """`lang, words, phrase, n`: every phrase of up to `longest` words that occurs `least` times in its language.

    The phrase of no words stands for the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")

    def counted(work: Callable) -> DataFrame:
        runs = texts.mapInArrow(work, "lang string, words int, phrase string, n long")
        sums = runs.repartition("lang", "words", "phrase").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        return materialized(sums.where((F.col("n") >= least) | (F.col("words") == 0)), "phrase-counts")

    short = counted(_counter(2, 0, max_phrases))
    if longest < 3:
        return short.where(F.col("words") <= longest)
    shared = docs.sparkSession.sparkContext.broadcast(pair_filter(short.where("words = 2")))
    return short.unionByName(counted(_counter(longest, 3, max_phrases, shared)))


def _part(first: int | F.Column, length: F.Column) -> F.Column:
    """A part of the phrase, whose words are in `_w`."""
    return F.array_join(F.slice("_w", first, length), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP, inside: int = 100,
                 max_phrases: int = MAX_PHRASES) -> DataFrame:
    """The `top` phrases of each language by score: `lang, rank, phrase, a, l, r, n, score`.

    `a` is the phrase's count, `l` and `r` those of its parts at the cut with the
    lowest score, 1000 * a * n / (l * r) rounded down, and `n` the number of
    words. A phrase goes if a longer frequent one holds it in at least `inside` %
    of its occurrences.
    """
    counts = phrase_counts(docs, longest, least, max_phrases)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("words >= 2").withColumn("_w", F.split("phrase", " "))

    parts = phrases.where("words > 2").select("lang", "n", "words", "_w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("_k"))
    parts = parts.select("lang", "n", "_w", "_k", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_k") + 1)).alias("_at"))
    covered = parts.groupBy("lang", _part(F.col("_at"), F.col("_k")).alias("phrase")).agg(F.max("n").alias("_longer"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("n") * inside))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", "_w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("_k"))
    cuts = cuts.select("lang", "phrase", "a", "_k", _part(1, F.col("_k")).alias("_left"), _part(F.col("_k") + 1, F.col("words") - F.col("_k")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(17, 0)) * cast(total as decimal(17, 0)) * 1000BD) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "_k", "a", "l", "r", F.col("total").alias("n"))).alias("_c")).select("lang", "phrase", "_c.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    some = lowest.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    return collocations(read_documents(spark, base_dir))
