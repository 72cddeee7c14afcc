"""Mixing sources: targets against repeated resharing, and the words taken of each source."""

import random
import re

import pytest

from courtline.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"  # the last two clash with names that the operator uses


def reshared(sizes: dict) -> dict:
    """Targets by resharing the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, full, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 1000, None: 50, "": 10, "é": 400}, {"a": 1, "b": 0, "c": 10**9}, {"a": 0}, {"x": 5}])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(reshared(sizes))


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * int(10 ** draw.uniform(0, 3))), draw.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(1, "same text\tthere ", "b")] * 40 + [(2, None, "a"), (None, "", "b"), (5, " \n", None)]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, taken = {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + size(text)
    copies = mixing.document_copies(docs).collect()
    assert len(copies) == len(rows)
    targets = reshared(sizes)
    for r in copies:
        source = r.document.source
        assert r.size == size(r.document.text) and r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.copies <= 3
        taken[source] = taken.get(source, 0) + r.size * r.copies
    assert taken == pytest.approx(targets, rel=0.005)
    again = mixing.document_copies(docs.repartition(2), keep=["doc_id"]).collect()
    assert sorted((str(r.document.doc_id), r.size, r.copies) for r in again) == sorted((str(r.document.doc_id), r.size, r.copies) for r in copies)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in copies)


def test_empty_mix(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.document_copies(none).count() == mixing.mix_documents(none).count() == 0
