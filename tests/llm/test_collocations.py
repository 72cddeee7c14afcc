"""Phrase mining against counting every phrase of small made-up texts."""

import collections
import random
import re

import numpy as np
import pytest

from courtline.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"  # the last two clash with names that the operator uses


def mined(rows: list[tuple], least: int, top: int, inside: int) -> list[tuple]:
    counts, out = collections.Counter(), []
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    total = collections.Counter()
    for (lang, words), n in counts.items():
        total[lang] += n * (len(words) == 1)
    frequent = {p: n for p, n in counts.items() if len(p[1]) > 1 and n >= least}
    longer = collections.Counter()
    for (lang, words), n in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = lang, words[i:i + k]
                longer[part] = max(longer[part], n)
    found = collections.defaultdict(list)
    for (lang, words), a in frequent.items():
        if not longer[lang, words] or longer[lang, words] * 100 < a * inside:
            cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    for lang, own in found.items():
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(own)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_phrases", [10**6, 50])
def test_phrases_match_brute_force(spark, max_phrases):
    draw = random.Random(2)
    words = ["New", "york", "CITY", "é", "É", "of", "the", " x", "a\u0085b"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n", "\v"]) for _ in range(60))
    rows = [(i, text() + " one two three four five six", draw.choice(["en", "en", "fr", None])) for i in range(200)]
    rows += [(1, "new york city " * 2000, "en"), (2, None, "en"), (3, "", "de"), (4, " .,. ", None), (None, "of the", "en"), (None, "of the", "en")]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    for least, top, inside in ((30, 2000, 100), (10, 15, 60)):
        found = sorted(map(tuple, collocations.collocations(docs, least=least, top=top, inside=inside, max_phrases=max_phrases).collect()))
        assert found == mined(rows, least, top, inside) and len(found) > 10
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_trie_bursts_and_keeps_counts():
    draw = np.random.default_rng(0)
    rows = draw.integers(1, 6, (3000, 4))
    trie, expected = collocations.PhraseTrie(burst=3), collections.Counter()
    for row in rows:
        phrase = row.astype(">u4").tobytes()
        trie.add([phrase], [2])
        expected[phrase] += 2
    assert any(type(child) is type(trie.root) for child in trie.root.values()) and trie.size == len(expected)
    raw, counts = trie.drain()
    assert dict(zip([raw[i:i + 16] for i in range(0, len(raw), 16)], counts)) == expected
    assert raw == b"".join(sorted(expected)) and trie.size == 0


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
