"""Language-model scores of whole texts by context-tree weighting over bytes.

A text is read as its lower-cased words with one space between them and an end
after the last. Each byte is written as eight binary decisions. Every context,
the last 0 to `CONTEXT` bytes of the text so far, has a Krichevsky-Trofimov
estimator for each decision. Context-tree weighting mixes the estimators of
all depths: a context counts as much as it has explained the training text
better than its longer contexts have.

All pairs of context and byte of all training documents count; they stay in a
table. Contexts that end in the same `GROUP` bytes are weighed together, those
groups side by side, and the few shorter contexts from their sums. The
`MAX_PAIRS` most frequent pairs are sent to the workers with their
probabilities, all others meet theirs in a join.

Beside it stands a base score, an add-one word model. Its vocabulary has no
bound either: the `MAX_HEAD` most frequent words are sent to the workers, all
others meet their counts in a join.

Defined results: null and empty texts have the end token alone. Repeated rows
are scored, and learned from, each on their own. Without training text every
byte has the same probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import fold, materialized, read_documents, slices, text_bytes

CONTEXT = 6
GROUP = 3
MAX_PAIRS = 2_000_000
MAX_HEAD = 150_000
#: Bytes of text whose contexts are held at once; they take some fifty times as much memory.
CONTEXT_BYTES = 2 << 20
_SPACE, _END = 0x20, 0x0A
_PLAIN = bytes(_SPACE if chr(b) in "\t\n\v\f\r" else b for b in bytes(range(256)).lower())


def byte_contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text and its end, with the `CONTEXT` bytes before it, as one integer each; and how many each text has.

    Before a text stand ends.
    """
    ends = bytes([_END])
    letters = np.frombuffer(b"".join(ends * 7 + t.translate(_PLAIN).strip() + ends for t in texts), np.uint8)
    space = letters == _SPACE
    letters = letters[~(space & np.append(space[1:], False))]
    marks = np.flatnonzero(letters == _END).reshape(-1, 8)
    own = np.ones(len(letters), bool)
    own[marks[:, :7]] = False
    windows = np.ndarray(len(letters) - 7, ">u8", letters, strides=(1,))  # each byte with the seven before it
    keys = windows[own[7:]].astype(np.uint64).view(np.int64) & (1 << 8 * (CONTEXT + 1)) - 1
    return keys, marks[:, 7] - marks[:, 6]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series."""
    shift = np.zeros_like(x)
    for _ in range(6):
        small = x < 6
        shift = np.where(small, shift + np.log(np.where(small, x, 1)), shift)
        x = np.where(small, x + 1, x)
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift


_SMALL = np.arange(4096.0)
_SMALL_HALF, _SMALL_WHOLE = _log_gamma(_SMALL + 0.5), _log_gamma(_SMALL + 1)


def _log_estimate(one: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of `total` decisions, `one` of them ones."""
    out = np.zeros(len(total))
    small = total < len(_SMALL)
    x, n = one[small].astype(np.int64), total[small].astype(np.int64)
    out[small] = _SMALL_HALF[x] + _SMALL_HALF[n - x] - _SMALL_WHOLE[n]
    x, n = one[~small], total[~small]
    out[~small] = _log_gamma(x + 0.5) + _log_gamma(n - x + 0.5) - _log_gamma(n + 1.0)
    return out - np.log(np.pi)


def _decisions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the eight decisions of a byte: its node (context and the bits decided so far) and its bit."""
    context, byte, bit = (keys >> 8)[:, None], (keys & 255)[:, None], np.arange(8)
    return context << 8 | 1 << bit | byte >> (8 - bit), byte >> (7 - bit) & 1


def _shorter(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after only the last `depth` bytes of their contexts."""
    return (nodes >> 8 & (1 << 8 * depth) - 1) << 8 | nodes & 255


class Weights:
    """The mixed estimators of some nodes with contexts of `longest` bytes, over all their contexts down to `shortest` bytes.

    `below` is the log of the weighted probability of what their longer contexts
    have seen, if there are any. `top` has the sums of the shortest contexts.
    """

    def __init__(self, nodes: np.ndarray, one: np.ndarray, total: np.ndarray, below: np.ndarray | None, longest: int, shortest: int):
        self.levels = []
        place = np.arange(len(nodes))
        for depth in range(longest, shortest - 1, -1):
            if depth < longest:
                nodes, up = np.unique(_shorter(nodes, depth), return_inverse=True)
                one, total, below = (np.bincount(up, x, len(nodes)) for x in (one, total, below))
                place = up[place]
            own = _log_estimate(one, total)
            stop = np.ones(len(own)) if below is None else 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
            below = own if below is None else np.logaddexp(own, below) - np.log(2)
            self.levels.append((((one + 0.5) / (total + 1))[place], stop[place], (total > 0)[place]))
        self.top = nodes, one, total, below

    def mixed(self, longer: bool) -> tuple[np.ndarray, np.ndarray]:
        """The probability of a one as `fixed + share * p`, where p is that of the longer contexts.

        `longer` says whether these have seen the decision. The longest context
        that has seen it gets all that is left of the weight.
        """
        size = len(self.levels[0][0])
        fixed, share, seen = np.full(size, 0.0 if longer else 0.5), np.full(size, float(longer)), np.full(size, longer)
        for one, stop, known in self.levels:
            stop = np.where(known, np.where(seen, stop, 1.0), 0.0)
            fixed, share, seen = stop * one + (1 - stop) * fixed, (1 - stop) * share, seen | known
        return fixed, share


class PairTable:
    """Values of integer keys, in a hash table with open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1), np.full(1 << self.bits, np.nan, np.float32)
        at = self._first(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            done = self.keys[at] == keys
            self.values[at[done]] = values[done]
            keys, values, at = keys[~done], values[~done], self._next(at[~done])

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return at + 1 & (1 << self.bits) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or NaN."""
        out = np.empty(len(keys), np.float32)
        for start in range(0, len(keys), 1 << 17):  # so that what is needed at once stays small
            own = keys[start:start + (1 << 17)]
            at = self._first(own)
            there = self.keys[at]
            found = self.values[at]
            left = np.flatnonzero(there != own)
            found[left] = np.nan
            left = left[there[left] >= 0]
            at = at[left]
            while len(left):
                at = self._next(at)
                there = self.keys[at]
                done = there == own[left]
                found[left[done]] = self.values[at[done]]
                more = ~done & (there >= 0)
                left, at = left[more], at[more]
            out[start:start + (1 << 17)] = found
        return out


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Counter(chain.from_iterable(t.lower().split() for t in text_bytes(batch)))
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """`word, n`: how often each lower-cased word occurs in all texts."""
    return docs.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")  # fast where keys are sorted runs
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(times[order], first)


def _count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(known: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(known), 1 << 17):
            key, number = known[start:start + (1 << 17)], times[start:start + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(key >> 1), pa.array(np.where(key & 1, number, 0)), pa.array(number)], ["key", "n", "times"])

    held, fresh = [], 0
    for batch in slices(batches, limit=CONTEXT_BYTES):
        keys, sizes = byte_contexts(text_bytes(batch))
        keys <<= 1
        keys |= np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), sizes)
        held.append(np.unique(keys, return_counts=True))
        fresh += len(held[-1][0])
        if fresh > MAX_PAIRS // 4:
            held, fresh = [_summed(*map(np.concatenate, zip(*held)))], 0
            if len(held[0][0]) > MAX_PAIRS:
                yield from counted(*held.pop())
    if held:
        yield from counted(*_summed(*map(np.concatenate, zip(*held))))


def count_contexts(docs: DataFrame, training: Column) -> DataFrame:
    """`key, n, times`: how often each pair of context and byte occurs in the training texts and in all texts. A pair can have several rows."""
    learned = F.coalesce(training, F.lit(False)).alias("learned")
    return docs.select("text", learned).mapInArrow(_count_contexts, "key long, n long, times long")


def _whole_groups(batches: Iterable[pa.RecordBatch], least: int = 1 << 17) -> Iterator[pa.Table]:
    """Tables of about `least` rows from batches sorted by `group`, no group in two of them."""
    pending, rows = [], 0
    for batch in batches:
        pending.append(batch)
        rows += batch.num_rows
        if rows < least:
            continue
        table = pa.Table.from_batches(pending)
        groups = table.column("group").to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield table.slice(0, cut)
        pending, rows = table.slice(cut).to_batches(), table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(pending)


def _weigh_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches):
        keys, n = table.column("key").to_numpy(), table.column("n").to_numpy()
        nodes, bits = _decisions(keys)
        nodes, place = np.unique(nodes.ravel(), return_inverse=True)
        one, total = (np.bincount(place, x.ravel(), len(nodes)) for x in (bits * n[:, None], np.repeat(n, 8)))
        weights = Weights(nodes, one, total, None, CONTEXT, GROUP)
        mixed = weights.mixed(False)[0]
        seen = np.any([known for _, _, known in weights.levels], axis=0)
        mixed = np.where(seen, mixed, np.nan)[place].reshape(-1, 8)
        mixed = np.where(bits == 1, mixed, 1 - mixed).astype(np.float32)
        packed = pa.Array.from_buffers(pa.binary(32), len(keys), [None, pa.py_buffer(mixed.tobytes())]).cast(pa.binary())
        none = lambda size, *types: [pa.nulls(size, t) for t in types]
        yield pa.RecordBatch.from_arrays([
            pa.array(keys), table.column("times").combine_chunks(), packed, *none(len(keys), pa.int64(), pa.float64(), pa.float64(), pa.float64()),
        ], _GROUP_COLUMNS)
        nodes, *sums = weights.top
        nodes, up = np.unique(_shorter(nodes, GROUP - 1), return_inverse=True)
        yield pa.RecordBatch.from_arrays([
            *none(len(nodes), pa.int64(), pa.int64(), pa.binary()), pa.array(nodes), *(pa.array(np.bincount(up, x, len(nodes))) for x in sums),
        ], _GROUP_COLUMNS)


_GROUP_COLUMNS = ["key", "times", "mixed", "node", "one", "total", "below"]
_GROUP_TYPES = "key long, times long, mixed binary, node long, one double, total double, below double"


def _finish(shorter):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, fixed, share, alone = shorter.value
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            longer = np.frombuffer(b"".join(batch.column("mixed").to_pylist()), np.float32).reshape(-1, 8).astype(np.float64)
            nodes, bits = _decisions(keys & (1 << 8 * GROUP) - 1)
            place = np.searchsorted(known, nodes)
            one, part, without = fixed[place], share[place], alone[place]
            mixed = np.where(bits == 1, one, 1 - part - one) + part * longer
            mixed = np.where(np.isnan(longer), np.where(bits == 1, without, 1 - without), mixed)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("times"), pa.array(np.log10(mixed).sum(axis=1))], ["key", "n", "log10"])
    return run


def weigh_contexts(pairs: DataFrame) -> DataFrame:
    """`key, n, log10`: the log10 probability of each byte after its context, and how often the pair occurs in all texts.

    `pairs` are the counts of `count_contexts`.
    """
    group = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * GROUP) - 1))
    groups = materialized(
        pairs.withColumn("group", group).repartition("group").groupBy("group", "key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))
        .sortWithinPartitions("group").mapInArrow(_weigh_groups, _GROUP_TYPES), "byte-contexts",
    )
    sums = groups.where("node is not null").groupBy("node").agg(*(F.sum(x).alias(x) for x in ("one", "total", "below"))).orderBy("node").toArrow()
    nodes, one, total, below = (c.to_numpy() for c in sums.columns)
    weights = Weights(nodes, one, total, below, GROUP - 1, 0)
    shorter = pairs.sparkSession.sparkContext.broadcast((nodes, *weights.mixed(True), weights.mixed(False)[0]))
    return materialized(groups.where("key is not null").select("key", "times", "mixed").mapInArrow(_finish(shorter), "key long, n long, log10 double"), "byte-scores")


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of the highest `n`, at most `limit`: whole counts down to the last that fits."""
    level = F.floor(F.log2("n") * 8)
    levels = sorted(((r["level"], r["rows"]) for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("rows")).collect()), reverse=True)
    least, total = None, 0
    for at, rows in levels:  # some hundred levels at most
        total += rows
        if total > limit:
            break
        least = at
    return counts.where(level >= least) if least is not None else counts.limit(0)


def _score(model, head, total: int, vocabulary: int, documents: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, (frequent, counts) = model.value, (c.combine_chunks() for c in head.value.columns)
        worth = np.log10((counts.to_numpy() + 1) / (total + vocabulary + 1))
        end_base = np.log10((documents + 1) / (total + vocabulary + 1))
        for batch in slices(batches, limit=CONTEXT_BYTES):
            texts = text_bytes(batch)
            keys, sizes = byte_contexts(texts)
            found = pairs.find(keys)
            unknown = np.flatnonzero(np.isnan(found))
            found[unknown] = 0
            scores = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.float64)
            split = [t.lower().split() for t in texts]
            lengths = np.array([len(w) for w in split], np.int64)
            words, owner = pa.array(list(chain.from_iterable(split)), pa.binary()), np.repeat(np.arange(len(split)), lengths)
            at = pc.index_in(words, frequent)
            rare = at.is_null().to_numpy(zero_copy_only=False)
            known = np.bincount(owner[~rare], minlength=len(split))
            base = np.bincount(owner[~rare], worth[at.drop_null().to_numpy()], len(split))
            none = lambda size, *types: [pa.nulls(size, t) for t in types]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row"), pa.array(lengths + 1), pa.array(known + (documents > 0)),
                pa.array(base + end_base), pa.array(scores), *none(len(lengths), pa.binary(), pa.int64(), pa.int64()),
            ], _COLUMNS)
            empty = lambda size: none(size, pa.int64(), pa.int64(), pa.float64(), pa.float64())
            words = words.filter(pa.array(rare)).dictionary_encode()
            size = max(1, len(words.dictionary))
            pairs_of, number = np.unique(owner[rare] * size + words.indices.to_numpy(), return_counts=True)
            rows, which = batch.column("row").take(pa.array(pairs_of // size)), pairs_of % size
            yield pa.RecordBatch.from_arrays([
                *none(len(rows), pa.int64()), rows, *empty(len(rows)), words.dictionary.take(pa.array(which)), *none(len(rows), pa.int64()), pa.array(number),
            ], _COLUMNS)
            rows = batch.column("row").take(pa.array(np.searchsorted(np.cumsum(sizes), unknown, "right")))
            yield pa.RecordBatch.from_arrays([
                *none(len(rows), pa.int64()), rows, *empty(len(rows)), *none(len(rows), pa.binary()), pa.array(keys[unknown]), *none(len(rows), pa.int64()),
            ], _COLUMNS)
    return run


_COLUMNS = ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "word", "key", "times"]
_TYPES = "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, word binary, key long, times long"


def score_texts(docs: DataFrame, training: Column, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Score every document by a model of those that meet `training`, a condition on `doc_id`.

    Returns `doc_id, n_tokens, n_known, train_tokens, base_score, score`.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    words = materialized(count_words(texts.where(training)), "word-counts")
    documents = texts.where(training).count()
    total, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, vocabulary = total + documents, vocabulary + (documents > 0)
    scores = weigh_contexts(count_contexts(texts, training))
    frequent = _most_frequent(scores, max_pairs).select("key", "log10").toArrow()
    model = context.broadcast(PairTable(*(c.to_numpy() for c in frequent.columns)))
    head = context.broadcast(_most_frequent(words, MAX_HEAD).select("word", "n").toArrow())
    rows = materialized(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_score(model, head, total, vocabulary, documents), _TYPES), "text-scores"
    )
    rare = rows.where("word is not null").select("row", "word", "times").join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + vocabulary + 1)))).alias("_base"),
    )
    rare_pairs = rows.where("key is not null").select("row", "key").join(scores, "key").groupBy("row").agg(F.sum("log10").alias("_score"))
    return rows.where("word is null and key is null").drop("word", "key", "times").join(rare, "row", "left").join(rare_pairs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
    )


def run_text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(read_documents(spark, base_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
