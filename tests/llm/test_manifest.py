"""The dataset manifest against a plain tree built from the same rows."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from courtline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"  # the last two clash with names that the operator uses


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each node its place and run on every level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((i % 16, level[i - i % 16:i - i % 16 + 16]))
        level, at = [joined(*level[i:i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], paths


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(4)
    received = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))  # made-up damage
    found = sorted(manifest.verify_documents(docs, received).collect(), key=lambda r: (r.leaf, str(r.doc_id)))
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in names}
    trees = {s: tree([leaf(r) for r in leaves[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    expected = []
    for source, upper in zip(names, above):
        for row, path in zip(leaves[source], trees[source][1]):
            text = row[4].upper() if row[4] and row[0] is not None and row[0] % 3 == 0 else row[4]
            node = leaf((*row[:4], text))
            for place, run in path + upper:
                node = joined(*run[:place], node, *run[place + 1:])
            proof = joined(*(d for place, run in path + upper for i, d in enumerate(run) if i != place))
            expected.append((row[0], leaf(row), trees[source][0], root, proof, node, text == row[4]))
    key = lambda r: (r[1], str(r[0]), r[4])
    assert sorted((tuple(r) for r in found), key=key) == sorted(expected, key=key)


def test_manifest_matches_a_plain_tree(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), "en", i, f"text é {i}") for i in range(700)]
    rows += [(9000 + i, f"s{i}", None, None, None if i % 2 else "") for i in range(300)]  # more sources than a block holds
    rows += [(i, "large", "de", 1, f"text {i}") for i in range(5000)]
    check(spark, rows + [(None, "b", "", 0, "no id"), (7, "b", "en", 1, "same"), (7, "b", "en", 1, "same"), (7, "b", "en", 1, "other")])


def test_small_manifests(spark):
    check(spark, [(3, None, None, None, "only one")])
    check(spark, [(i, "a", "en", 1, str(i)) for i in range(17)])
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
