"""Language of whole texts by a convolutional network over bytes.

A text is read in windows of `WINDOW` bytes. Filters of several widths slide
over the byte vectors of a window, the strongest response of each filter is
kept, and a softmax layer turns them into languages. A text's language is the
one with the highest mean score over all its windows, weighted by their bytes.

As a byte has only 256 values, a filter's response is a sum of table entries:
scoring looks up pairs of bytes and multiplies nothing.

The network is fitted in numpy on all windows of at most `MAX_TRAINING_ROWS`
labelled texts, drawn for each language so that rare ones are learned too.
Null texts and texts without a letter are `und` with score 0, as is
everything if no language was learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import fold, read_documents, slices

MAX_TRAINING_ROWS = 2000
WINDOW = 256
BYTE_SIZE, FILTERS, WIDTHS = 8, 16, (2, 3, 4)
UNKNOWN = "und"
_BLOCK = 128
_LETTER = regex.compile(r"\p{L}")


def windows(text: bytes) -> np.ndarray:
    """All bytes of a text in rows of `WINDOW`, the last one padded with zeros."""
    rows = np.zeros((-(-len(text) // WINDOW), WINDOW), np.uint8)
    rows.reshape(-1)[:len(text)] = np.frombuffer(text, np.uint8)
    return rows


class ByteConvolution:
    """The network. `languages` are its classes."""

    def __init__(self, languages: list[str], seed: int = 0):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.p = {"bytes": draw.normal(0, 0.5, (256, BYTE_SIZE)), "out": draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), "bias": np.zeros(len(languages))}
        for width in WIDTHS:
            self.p[f"filter{width}"] = draw.normal(0, 1 / np.sqrt(width * BYTE_SIZE), (width * BYTE_SIZE, FILTERS))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def fit(self, rows: np.ndarray, classes: np.ndarray, epochs: int = 4, batch: int = 64) -> None:
        """Adam on the cross-entropy of each window's language."""
        draw, moments, step = np.random.default_rng(1), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}, 0
        for _ in range(epochs):
            for own in np.array_split(draw.permutation(len(rows)), -(-len(rows) // batch)):
                step += 1
                for k, gradient in self._gradients(rows[own], classes[own]).items():
                    first, second = moments[k]
                    first += 0.1 * (gradient - first)
                    second += 0.001 * (gradient * gradient - second)
                    self.p[k] -= (0.005 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-7)).astype(np.float32)

    def _gradients(self, rows: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        each, vectors = np.arange(len(rows))[:, None], self.p["bytes"][rows]
        fields, places, pooled = [], [], []
        for width in WIDTHS:
            field = np.concatenate([vectors[:, i:WINDOW - width + 1 + i] for i in range(width)], axis=2)
            response = field @ self.p[f"filter{width}"]
            place = response.argmax(axis=1)
            fields.append(field)
            places.append(place)
            pooled.append(response[each, place, np.arange(FILTERS)])
        strongest = np.hstack(pooled)
        active = np.tanh(strongest)
        score = active @ self.p["out"] + self.p["bias"]
        error = np.exp(score - score.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[each[:, 0], classes] -= 1
        error /= len(rows)
        g = {"out": active.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.p["bytes"])}
        back = (error @ self.p["out"].T) * (1 - active * active)
        for n, width in enumerate(WIDTHS):
            own, place = back[:, n * FILTERS:(n + 1) * FILTERS], places[n]
            g[f"filter{width}"] = np.einsum("bfd,bf->df", fields[n][each, place], own)
            into = own[:, :, None] * self.p[f"filter{width}"].T
            for i in range(width):
                np.add.at(g["bytes"], rows[each, place + i], into[:, :, i * BYTE_SIZE:(i + 1) * BYTE_SIZE])
        return g

    def tables(self) -> dict[int, list[np.ndarray]]:
        """For each filter width: responses to pairs of bytes, and to a last single byte if the width is odd."""
        out = {}
        for width in WIDTHS:
            single = [self.p["bytes"] @ self.p[f"filter{width}"][i * BYTE_SIZE:(i + 1) * BYTE_SIZE] for i in range(width)]
            pairs = [(single[i][:, None] + single[i + 1]).reshape(1 << 16, FILTERS) for i in range(0, width - 1, 2)]
            out[width] = pairs + single[len(pairs) * 2:]
        return out

    def scores(self, tables: dict[int, list[np.ndarray]], rows: np.ndarray) -> np.ndarray:
        """Class scores of each window."""
        out = []
        for start in range(0, len(rows), _BLOCK):
            own = rows[start:start + _BLOCK].astype(np.int64)
            pair, pooled = own[:, :-1] << 8 | own[:, 1:], []
            for width in WIDTHS:
                steps = WINDOW - width + 1
                total = None
                for i, table in enumerate(tables[width]):
                    part = table[(pair if len(table) > 256 else own)[:, 2 * i:2 * i + steps]]
                    total = part if total is None else np.add(total, part, out=total)
                pooled.append(total.max(axis=1))
            out.append(np.tanh(np.hstack(pooled)) @ self.p["out"] + self.p["bias"])
        return np.concatenate(out)


def fit_language_model(docs: DataFrame, training: Column, max_rows: int = MAX_TRAINING_ROWS) -> ByteConvolution:
    """Fit on texts with a `lang` that meet `training`, a condition on `doc_id`.

    Half of the sample is shared out evenly among the languages, half by their documents.
    """
    marked = docs.where(training & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang").distinct()
    sizes = {r["lang"]: r["count"] for r in marked.groupBy("lang").count().collect()}
    total = sum(sizes.values())
    quotas = [(lang, n, max(1, int(max_rows / 2 / len(sizes) + max_rows / 2 * n / total))) for lang, n in sizes.items()]
    quota = docs.sparkSession.createDataFrame(quotas, "lang string, size long, quota long")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("size") < 2 * F.col("quota") + 50  # more than enough, but few to sort
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = marked.join(F.broadcast(quota), "lang").where(drawn).withColumn("place", place).where("place <= quota").select("doc_id").distinct()
    sample = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    languages = sorted(set(sample.column("lang").to_pylist()))
    model = ByteConvolution(languages)
    rows, classes = [], []
    for text, lang in zip(sample.column("text").to_pylist(), sample.column("lang").to_pylist()):
        if _LETTER.search(text):
            own = windows(text.encode())
            rows.append(own)
            classes += [languages.index(lang)] * len(own)
    if rows:
        model.fit(np.concatenate(rows), np.array(classes))
    return model


def predict_languages(docs: DataFrame, model: ByteConvolution) -> DataFrame:
    """`doc_id, lang_pred, score` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        tables = model.tables()
        for batch in slices(batches):
            texts = [t if t and model.languages and _LETTER.search(t) else "" for t in batch.column("text").to_pylist()]
            raw = [t.encode() for t in texts]
            sizes = np.array([len(r) for r in raw])
            number = -(-sizes // WINDOW)
            langs, best = np.full(len(raw), UNKNOWN, object), np.zeros(len(raw))
            if number.any():
                scores = model.scores(tables, np.concatenate([windows(r) for r in raw if r]))
                filled = np.flatnonzero(number)
                weights = np.full(len(scores), float(WINDOW))
                weights[np.cumsum(number[filled]) - 1] = sizes[filled] - (number[filled] - 1) * WINDOW
                mean = np.add.reduceat(scores * weights[:, None], np.cumsum(number[filled]) - number[filled]) / sizes[filled, None]
                share = np.exp(mean - mean.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                langs[filled], best[filled] = np.array(model.languages, object)[share.argmax(axis=1)], share.max(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def run_language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, held_out = read_documents(spark, base_dir), fold("doc_id", 4) == 2
    model = fit_language_model(docs, ~held_out)
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
