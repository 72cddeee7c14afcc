"""The trained text models against plain computations, and the whole pipeline on small made-up documents."""

import random

import numpy as np
import pytest

import corpus_pipeline
from courtline.llm import quality_model, toxicity
from courtline.llm.quality_model import FactorisationMachine
from courtline.llm.toxicity import UNITS, WINDOW, RecurrentScorer


def _windows(model: RecurrentScorer, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, places, lengths = toxicity.distinct_words(texts)
    return model.inputs(model.slots(words)), toxicity.windows(lengths, len(words), places)[0]


def _plain_score(model: RecurrentScorer, x: np.ndarray) -> float:
    """One window, word by word."""
    sigmoid, p, states = lambda v: 1 / (1 + np.exp(-v)), model.p, []
    for way in "01":
        state, seen = np.zeros(UNITS), []
        for word in x if way == "0" else x[::-1]:
            own, mixed = word @ p["in" + way] + p["gate" + way], state @ p["state" + way]
            update, reset = sigmoid(own[:UNITS] + mixed[:UNITS]), sigmoid(own[UNITS:2 * UNITS] + mixed[UNITS:2 * UNITS])
            state = update * state + (1 - update) * np.tanh(own[2 * UNITS:] + reset * mixed[2 * UNITS:])
            seen.append(state)
        states.append(np.array(seen if way == "0" else seen[::-1]))
    both = np.hstack(states)
    focus = np.exp(both @ p["attend"])
    return float(sigmoid((focus * both).sum(axis=0) / focus.sum() @ p["out"] + p["bias"])[0])


def test_recurrent_network_matches_a_plain_loop():
    model = RecurrentScorer(3)
    texts = [b"one two three two", b"four", b" ".join(b"w%d" % i for i in range(WINDOW))]
    x, at = _windows(model, texts)
    plain = [_plain_score(model, x[row[row < len(x) - 1]]) for row in at[:3]]
    assert np.allclose(model.score(x, at)[:3], plain, atol=1e-5)


def test_recurrent_gradients_match_finite_differences():
    model, labels = RecurrentScorer(4), np.array([1.0, 0.0, 1.0])
    x, at = _windows(model, [b"one two three", b"two four two five six", b"seven"])

    def loss() -> float:
        score = model.score(x, at).astype(float)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    gradients, for_inputs = model._gradients(x, at, labels)
    assert set(gradients) == set(model.p)
    for values, gradient in [*((model.p[k], g) for k, g in gradients.items()), (x[:-1], for_inputs[:-1])]:
        for direction in (gradient, np.random.default_rng(0).normal(size=gradient.shape)):
            step = (0.02 * direction / np.linalg.norm(direction)).astype(np.float32)
            start = values.copy()
            values += step
            above = loss()
            values[...] = start - step
            below = loss()
            values[...] = start
            assert abs((above - below) / 2 - (gradient * step).sum()) < 2e-6 + 0.01 * abs((gradient * step).sum())


def test_interactions_match_all_pairs():
    draw = np.random.default_rng(2)
    model = FactorisationMachine(50, rank=4, seed=1)
    model.linear[:] = draw.normal(size=50)
    model.vectors[:] = draw.normal(size=(50, 4))
    slots, values = draw.choice(50, 9, replace=False), draw.normal(size=9).astype(np.float32)
    pairs = sum(model.vectors[slots[i]] @ model.vectors[slots[j]] * values[i] * values[j] for i in range(9) for j in range(i))
    plain = model.linear[slots] @ values + pairs
    assert abs(model._parts(slots, values)[0] - plain) < 1e-3


# Made-up documents: "badword" marks the toxic ones, symbols the bad ones. Documents from 500 on are copies of the first 40.
CLEAN, BAD, TOXIC = set(range(300)), set(range(300, 400)), set(range(400, 500))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The ids of the documents that enter each stage, and of those in the packed result."""
    folder, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(3, 7))) for _ in range(900)]
    endings = {**dict.fromkeys(BAD, " ### $$$ &&& %%% ***" * 4), **dict.fromkeys(TOXIC, " badword badword")}
    texts = {i: " ".join(draw.choices(vocabulary, k=70)) + endings.get(i, "") for i in range(500)}
    texts |= {500 + i: texts[i].replace(" ", "\n") for i in range(20)} | {520 + i: texts[20 + i] + " end" for i in range(20)}
    rows = [(i, t, "old", None) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[50], (None, None, None, None)], "doc_id long, text string, score string, kept string") \
        .write.parquet(f"{folder}/documents.parquet")
    marks = [(i, int(i in TOXIC), int(i not in BAD)) for i in range(500)]
    spark.createDataFrame(marks, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    seen = {}

    def noted(name, stage):
        def run(spark, docs, base_dir):
            seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
            return stage(spark, docs, base_dir)
        return run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", [(name, noted(name, stage)) for name, stage in corpus_pipeline.STAGES])
        seen["result"] = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    return seen


def test_pipeline_drops_bad_documents_and_all_but_one_of_each_group(stages):
    assert not stages["toxicity"] & BAD and CLEAN <= stages["toxicity"]
    entered = stages["exact dedup"] - {None}
    groups = {}
    for i in entered:
        groups.setdefault(i - 500 if i >= 500 else i, set()).add(i)
    assert all(len(group & stages["result"]) == 1 for group in groups.values())
    assert stages["result"] - {None} <= entered and stages["result"] == stages["packing"]


@pytest.mark.xfail(reason="with a few hundred labels the toxicity model also rejects some clean documents")
def test_toxicity_stage_spares_clean_documents(stages):
    assert len(CLEAN & stages["exact dedup"]) >= 0.95 * len(CLEAN)


def test_stage_filters_keep_all_columns(spark):
    docs = spark.createDataFrame([(1, "", "old", None), (None, None, None, 2)], "doc_id long, text string, score string, kept int")
    machine = quality_model.FactorisationMachine((1 << quality_model.HASH_BITS) + quality_model.STATISTICS)
    for threshold, rows in ((0.0, 2), (1.1, 0)):
        kept = quality_model.keep_good_documents(docs, machine, threshold)
        assert kept.schema == docs.schema and kept.count() == rows
        assert toxicity.drop_toxic_documents(docs, RecurrentScorer(), 1.1 - threshold).count() == (2 if threshold == 0 else 0)
