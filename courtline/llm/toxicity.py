"""Toxicity of whole texts by a bidirectional gated recurrent network.

A text is read in overlapping windows of `WINDOW` words. Each word enters as a
word vector, if it is common, beside the scaled sum of its character n-gram vectors,
so unseen forms of a known word are recognised. Two gated recurrent layers read
the window in both directions, attention pools their states, and a logistic
unit scores the window. A text scores as its worst window, so one insult in a
long text counts as much as in a short one.

The network is fitted in numpy on at most `MAX_TRAINING_ROWS` labelled texts.
Each epoch draws about `WINDOWS_AN_EPOCH` of all their windows anew. It is then
applied to every window of every text. Null texts count as empty; texts without words score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import distinct_words, fold, labelled_sample, mix, read_documents, read_labels, slices, text_bytes, word_hashes

MAX_TRAINING_ROWS = 4000
WINDOWS_AN_EPOCH = 40_000
WINDOW, STRIDE = 32, 16
UNITS, WORD_SIZE, GRAM_SIZE = 8, 6, 10
MAX_WORDS, MIN_SHARE = 8000, 0.01
GRAM_SLOTS = 1 << 18
MIN_STEPS = 800
THRESHOLD = 0.5
_BLOCK = 4096


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all character 4-grams of some words, marked at both ends, and the number of n-grams of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(b"\n%b\n\n" % w for w in words), np.uint8).astype(np.uint32)
    grams = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24 if len(letters) else letters
    starts = np.arange(sizes.sum()) + np.repeat(3 * np.arange(len(words)), sizes)
    return (mix(grams[starts].astype(np.uint64)) % np.uint64(GRAM_SLOTS)).astype(np.int64), sizes


def _summed(slots: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of each slot."""
    return np.stack([np.bincount(slots, column, size) for column in rows.T], axis=1).astype(np.float32)


def windows(lengths: np.ndarray, blank: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts of `lengths` words, padded with `blank`, and the text each belongs to."""
    number = np.where(lengths > 0, np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(lengths)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    first, stop = (np.cumsum(lengths) - lengths)[owner], np.cumsum(lengths)[owner]
    at = (first + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < stop[:, None], np.append(words, blank)[np.minimum(at, len(words))], blank), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class RecurrentScorer:
    """The network. Parameters of the two directions have names ending in 0 (forwards) and 1 (backwards)."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        inputs = WORD_SIZE + GRAM_SIZE
        self.vocabulary = np.zeros(0, np.uint64)
        self.words = (0.1 * draw.normal(size=(MAX_WORDS + 1, WORD_SIZE))).astype(np.float32)
        self.grams = (0.3 * draw.normal(size=(GRAM_SLOTS, GRAM_SIZE))).astype(np.float32)
        self.p = {"attend": normal(2 * UNITS, 1), "out": normal(2 * UNITS, 1), "bias": np.full(1, -2, np.float32)}
        for way in "01":
            self.p |= {"in" + way: normal(inputs, 3 * UNITS), "gate" + way: np.zeros(3 * UNITS, np.float32), "state" + way: normal(UNITS, 3 * UNITS)}

    def slots(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each word's vector, where all unknown words share the last one; and their n-grams."""
        hashes, known = word_hashes(words), self.vocabulary
        place = np.searchsorted(known, hashes)
        found = known[np.minimum(place, len(known) - 1)] == hashes if len(known) else np.zeros(len(words), bool)
        return np.where(found, place, MAX_WORDS), *_grams(words)

    def inputs(self, slots: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Input vectors of words: word vector and scaled sum of the n-gram vectors. A blank one follows."""
        words, grams, sizes = slots
        x = np.zeros((len(words) + 1, WORD_SIZE + GRAM_SIZE), np.float32)
        if len(words):
            x[:-1, :WORD_SIZE] = self.words[words]
            x[:-1, WORD_SIZE:] = np.add.reduceat(self.grams[grams], np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None]
        return x

    def _read(self, way: str, gates: np.ndarray, at: np.ndarray, real: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction over all steps: (steps, windows, units)."""
        state, weights = np.zeros((len(at), UNITS), np.float32), self.p["state" + way]
        states = np.empty((WINDOW, len(at), UNITS), np.float32)
        for t in range(WINDOW) if way == "0" else reversed(range(WINDOW)):
            own, mixed = gates[at[:, t]], state @ weights
            open_ = _sigmoid(own[:, :2 * UNITS] + mixed[:, :2 * UNITS])
            update, reset = open_[:, :UNITS], open_[:, UNITS:]
            new = np.tanh(own[:, 2 * UNITS:] + reset * mixed[:, 2 * UNITS:])
            share = (1 - update) * real[:, t, None]
            if keep is not None:
                keep.append((t, state, update, reset, new, mixed[:, 2 * UNITS:]))
            state = state + share * (new - state)
            states[t] = state
        return states

    def _gates(self, x: np.ndarray) -> list[np.ndarray]:
        """What each input vector adds to the gates of both directions."""
        return [x @ self.p["in" + way] + self.p["gate" + way] for way in "01"]

    def _forward(self, gates: list[np.ndarray], at: np.ndarray, keep: tuple[list, list] | None = None):
        """gates: of the input vectors, the last one blank. at: (windows, steps) places among them."""
        real = (at != len(gates[0]) - 1).astype(np.float32)
        states = np.concatenate([self._read(way, gates[int(way)], at, real, keep and keep[int(way)]) for way in "01"], axis=2)
        focus = np.exp(np.clip((states @ self.p["attend"])[:, :, 0], -20, 20)) * real.T
        focus /= focus.sum(axis=0) + 1e-9
        pooled = (focus[:, :, None] * states).sum(axis=0)
        return _sigmoid((pooled @ self.p["out"])[:, 0] + self.p["bias"]), states, focus, pooled, real

    def score(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        gates = self._gates(x)
        return np.concatenate([self._forward(gates, at[i:i + _BLOCK])[0] for i in range(0, len(at), _BLOCK)] or [np.zeros(0, np.float32)])

    def _gradients(self, x: np.ndarray, at: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the log loss: of the parameters and of the input vectors."""
        keep = ([], [])
        score, states, focus, pooled, real = self._forward(self._gates(x), at, keep)
        error = ((score - labels) / len(at))[:, None].astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(axis=0)}
        d_pooled = error @ self.p["out"].T
        d_focus = (states * d_pooled).sum(axis=2)
        d_attend = focus * (d_focus - (focus * d_focus).sum(axis=0))
        g["attend"] = np.einsum("twu,tw->u", states, d_attend)[:, None]
        d_states = focus[:, :, None] * d_pooled + d_attend[:, :, None] * self.p["attend"][:, 0]
        d_x = np.zeros_like(x)
        for way in "01":
            weights, d_inputs = self.p["state" + way], np.zeros((WINDOW, len(at), 3 * UNITS), np.float32)
            g["state" + way] = np.zeros_like(weights)
            d_state = np.zeros((len(at), UNITS), np.float32)
            for t, before, update, reset, new, mixed in reversed(keep[int(way)]):
                d_state = d_state + d_states[t, :, int(way) * UNITS:(int(way) + 1) * UNITS]
                d_share = d_state * real[:, t, None]
                d_new = d_share * (1 - update) * (1 - new * new)
                d_update = -d_share * (new - before) * update * (1 - update)
                d_reset = d_new * mixed * reset * (1 - reset)
                into = np.hstack([d_update, d_reset, d_new * reset])
                g["state" + way] += before.T @ into
                d_inputs[t] = np.hstack([d_update, d_reset, d_new])
                d_state = d_state - d_share * (1 - update) + into @ weights.T
            d_gates = _summed(at.T.ravel(), d_inputs.reshape(-1, 3 * UNITS), len(x))
            g["in" + way], g["gate" + way] = x.T @ d_gates, d_gates.sum(axis=0)
            d_x += d_gates @ self.p["in" + way].T
        return g, d_x

    def fit(self, texts: list[bytes], labels: np.ndarray) -> None:
        """Train on four fifths of the texts; the others set where a score of 0.5 lies, at the cut with the fewest errors."""
        cut = len(texts) * 4 // 5
        self.train(texts[:cut], labels[:cut])
        scores, toxic = np.clip(score_texts(self, texts[cut:]), 1e-7, 1 - 1e-7), labels[cut:] > 0.5
        if toxic.any() and not toxic.all():
            order = np.argsort(scores)
            places, toxic = np.log(scores / (1 - scores))[order], toxic[order]
            errors = np.cumsum(toxic) - np.cumsum(~toxic)
            best = int(np.argmin(errors[:-1]))
            self.p["bias"] -= np.float32((places[best] + places[best + 1]) / 2)

    def train(self, texts: list[bytes], labels: np.ndarray, epoch_windows: int = WINDOWS_AN_EPOCH, epochs: int = 5, batch: int = 256) -> None:
        """Adam on the dense parameters, Adagrad on the word and n-gram vectors.

        A window first has the label of its text. Toxic texts also have harmless
        windows: after two fifths of the epochs, a toxic text keeps its worst window and
        those taken for toxic, and windows of clean texts that are taken for
        toxic join the sampled ones.
        """
        words, places, lengths = distinct_words(texts)
        at, owner = windows(lengths, len(words), places)
        texts_with = np.bincount(np.unique(np.repeat(np.arange(len(lengths)), lengths) * max(1, len(words)) + places) % max(1, len(words)), minlength=len(words))
        common = np.argsort(-texts_with, kind="stable")[:MAX_WORDS]
        self.vocabulary = np.sort(word_hashes([words[i] for i in common if texts_with[i] >= max(3, MIN_SHARE * len(texts))]))
        draw = np.random.default_rng(1)
        toxic = labels[owner] > 0.5
        share = np.where(toxic, epoch_windows / 3 / max(1, toxic.sum()), epoch_windows * 2 / 3 / max(1, (~toxic).sum()))
        steps_an_epoch = max(1, int(np.minimum(share, 1).sum()) // batch)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        seen_words, seen_grams, step = np.full(MAX_WORDS + 1, 1e-4, np.float32), np.full(GRAM_SLOTS, 1e-4, np.float32), 0
        epochs = max(epochs, -(-MIN_STEPS // steps_an_epoch))
        for epoch in range(epochs):
            progress = epoch / epochs
            rate = 0.01 / (1 + 5 * progress)
            sampled = draw.random(len(at)) < share
            chosen = np.flatnonzero(sampled)
            if progress >= 0.4:
                now = self.score(self.inputs(self.slots(words)), at)
                worst = np.zeros(len(texts), np.float32)
                np.maximum.at(worst, owner, now)
                chosen = np.flatnonzero(np.where(toxic, now >= np.minimum(0.5, worst[owner]), sampled | (now > 0.3)))
            for picked in np.array_split(draw.permutation(chosen), max(1, len(chosen) // batch)):
                if not len(picked):
                    continue
                present, local = np.unique(at[picked], return_inverse=True)
                present = present[present < len(words)]
                now = self.slots([words[i] for i in present])
                grads, d_x = self._gradients(self.inputs(now), local.reshape(-1, WINDOW), labels[owner[picked]])
                step += 1
                for k, gradient in grads.items():
                    first, second = moments[k]
                    first += 0.1 * (gradient - first)
                    second += 0.001 * (gradient * gradient - second)
                    self.p[k] -= (rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-7)).astype(np.float32)
                word, gram, sizes = now
                d_gram = np.repeat(d_x[:-1, WORD_SIZE:] / np.sqrt(sizes)[:, None], sizes, axis=0)
                for table, seen, slot, gradient in ((self.words, seen_words, word, d_x[:-1, :WORD_SIZE]), (self.grams, seen_grams, gram, d_gram)):
                    own, local = np.unique(slot, return_inverse=True)
                    total = _summed(local, gradient, len(own))
                    seen[own] += (total * total).mean(axis=1)
                    table[own] -= 4 * rate * total / np.sqrt(seen[own])[:, None]


def score_texts(model: RecurrentScorer, texts: list[bytes]) -> np.ndarray:
    """The worst window of each text."""
    words, places, lengths = distinct_words(texts)
    at, owner = windows(lengths, len(words), places)
    scores = np.zeros(len(texts), np.float32)
    np.maximum.at(scores, owner, model.score(model.inputs(model.slots(words)), at))
    return scores.astype(np.float64)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, training: Column, max_rows: int = MAX_TRAINING_ROWS) -> RecurrentScorer:
    """Fit on labelled documents that meet `training`, a condition on `doc_id`. Without labels the network stays untrained."""
    texts, marks = labelled_sample(docs, labels, "toxic", training, max_rows)
    model = RecurrentScorer()
    if any(texts):
        model.fit([t.encode() for t in texts], marks)
    return model


def _scorer(shared):
    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in slices(batches):
            yield batch, score_texts(shared.value, text_bytes(batch))
    return scores


def score_toxicity(docs: DataFrame, model: RecurrentScorer) -> DataFrame:
    """`doc_id, score` for every document: the probability that its worst window is toxic."""
    scores = _scorer(docs.sparkSession.sparkContext.broadcast(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in scores(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic_documents(docs: DataFrame, model: RecurrentScorer, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`, with all their columns."""
    scores = _scorer(docs.sparkSession.sparkContext.broadcast(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in scores(batches):
            yield batch.filter(pa.array(own < threshold))

    return docs.mapInArrow(run, docs.schema)


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, held_out = read_documents(spark, base_dir), fold("doc_id", 5) == 0
    model = fit_toxicity_model(docs, read_labels(spark, base_dir), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
