"""The text operators on small made-up rows, against brute force, public libraries and exact round trips."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from tokenizers import Tokenizer

import courtline.llm.text as text_helpers
from courtline.llm import byte_bpe, byte_lm, exact_dedup, language_id, near_duplicates, packing, quality_model, quality_rules, token_files, toxicity
from courtline.llm.word_encoder import BYTE_LEVEL_PATTERN, FileTokenizer
from courtline.session import new_work_path
from pyspark.sql import functions as F

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, score string, kept string"  # the last two clash with names that operators use
DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 7))) for _ in range(400)]


def sentence(words: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=words))


BASE = sentence(300)
ODD = [
    None, "", " ", "a", "  two  spaces ", "line\n\nline\nline", "it's  'S\tIT'S 1234", "<|endoftext|> x", "é́ ́x 한글 가", " wide  c", "#" * 5000,
    BASE, BASE, BASE.replace(" ", "\n"), BASE + " tail", BASE.upper(), sentence(40), "x y " * 3000, sentence(9000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "old", None) for i, t in enumerate(ODD)] + [(11, BASE, "old", None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokenizers_match_the_library():
    texts = [t or "" for t in ODD]
    for name, spaces in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        own, library = FileTokenizer(f"{TOKENIZERS}/{name}", spaces), Tokenizer.from_file(f"{TOKENIZERS}/{name}")
        library.encode_special_tokens = True
        for text, ids in zip(texts, own.encode(pa.array(texts)).to_pylist()):
            assert np.frombuffer(ids, own.kind).tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]


def test_byte_bpe_round_trip(docs, none):
    path = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    known = docs.where("doc_id is not null")
    apart = byte_bpe.decode_documents(byte_bpe.encode_documents(known, path), path)
    for row in apart.collect() + byte_bpe.round_trip(known, path).collect():
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode_documents(none, path).count() == 0


def test_caches_share_one_budget(monkeypatch):
    monkeypatch.setattr(text_helpers, "CACHE_BYTES", 50_000)
    monkeypatch.setattr(text_helpers.BoundedCache, "_filled", 0)
    first, second = text_helpers.BoundedCache(str), text_helpers.BoundedCache(lambda x: x * 2)
    assert [first[i] for i in range(200)] == [str(i) for i in range(200)]
    assert [second[i] for i in range(3000)] == [2 * i for i in range(3000)]
    assert len(first) + len(second) < 400 and text_helpers.BoundedCache._filled <= 50_000


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.find, keys)) == list(range(3000))
    assert table.find(b"missing") == -1


def library_ids(file: str, text: str | None) -> np.ndarray:
    """Ids of a text by the tokenizers library, then the end id."""
    library = Tokenizer.from_file(f"{TOKENIZERS}/{file}")
    library.encode_special_tokens = True
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)


def test_packing_leaves_little_padding():
    draw = random.Random(1)
    counts = collections.Counter(min(4096, int(draw.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    placed = packing.pack_histogram(counts, 4096)
    sequences = max(first + number for _, _, first, number, _ in placed)
    assert sum(k * n for k, n in counts.items()) > 0.98 * 4096 * sequences


def test_packing_holds_every_id_once(docs, none):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    rows = packing.pack_documents(docs, path).collect()
    expected = {i: library_ids("word_bpe_49k.json", t) for i, t in [*enumerate(ODD), (None, "no id")]}
    for r in rows:
        own = expected[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].astype("<u4").tobytes())
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(int)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id] += r.length
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert all(pieces[r.doc_id] == r.doc_tokens * (2 if r.doc_id == 11 else 1) for r in rows)
    assert packing.pack_documents(none, path).count() == 0


def test_token_files(spark, docs, none):
    files = token_files.write_token_files(docs, f"{TOKENIZERS}/byte_bpe_50k.json", new_work_path(spark, "test-token-files"))
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(ODD)), 11])]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    for r in rows:
        own = library_ids("byte_bpe_50k.json", "no id" if r.doc_id is None else ODD[r.doc_id])
        assert r.n_tokens == len(own) and r.ids_crc32 == zlib.crc32(own.astype("<u4").tobytes())
    first = token_files.TokenFile(files.orderBy("part").first().path)
    assert first.ids(0)[-1] == token_files.END_ID
    empty = token_files.write_token_files(none, f"{TOKENIZERS}/byte_bpe_50k.json", new_work_path(spark, "test-token-files"))
    assert token_files.read_token_files(empty).count() == 0


def test_elias_fano():
    values = np.sort(np.random.default_rng(0).integers(-50, 10**7, 3000))
    sequence, _ = token_files.EliasFano.from_bytes(token_files.EliasFano.of(values).to_bytes())
    assert (sequence.values() == values).all()
    assert [sequence[i] for i in range(3000)] == values.tolist()


def test_exact_dedup(docs, none):
    rows = exact_dedup.exact_duplicates(docs).collect()
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = collections.defaultdict(list)
    for i, text in [*enumerate(ODD), (11, BASE), (None, "no id")]:
        groups[hashlib.sha256(normal(text).encode()).hexdigest()].append(i)
    assert len(rows) == len(ODD) + 2
    for digest, ids in groups.items():
        own = [r for r in rows if r.text_sha256 == digest]
        least = min((i for i in ids if i is not None), default=None)
        assert sorted(str(r.doc_id) for r in own) == sorted(map(str, ids))
        assert {(r.keep_id, r.group_size) for r in own} == {(least, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [least]
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_exact_duplicates(none).count() == 0


def test_near_duplicates_match_brute_force(spark, none):
    texts = [None, "", "one two", "one two"]
    for _ in range(25):
        words = sentence(150).split()
        texts.append(" ".join(words))
        for changes in (1, 3, 5):
            texts.append(" ".join(w if DRAW.random() > changes / 150 else "changed" for w in words))
    sets = [set(near_duplicates.shingles((t or "").encode()).tolist()) for t in texts]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(df).collect()}
    assert [found[i].links for i in range(len(texts))] == links
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_reach_the_recall_at_every_depth():
    missed = 0.0
    for _ in range(near_duplicates.DEPTH):  # one position, or two in a quarter of the nodes
        apart = 1 - 0.8 * (1 - missed)
        missed = 0.75 * apart + 0.25 * apart**2
    assert missed ** near_duplicates.runs_needed() + near_duplicates.missed_by_tokens() <= 0.001


def test_one_near_duplicate_of_each_class_is_kept(spark):
    first, second, third = (sentence(150) for _ in range(3))
    rows = [(1, first), (2, first + " more"), (2, second), (None, third), (None, third + " more"), (3, third + " end"), (None, None), (4, "")]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, first), (2, second), (3, third + " end"), (None, None), (4, "")} and len(kept) == 5


def test_quality_rules_count_like_brute_force(docs, none):
    for r in quality_rules.apply_rules(docs.where("doc_id is not null")).collect():
        text = ODD[r.doc_id] or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
    assert quality_rules.apply_rules(none).count() == 0


def test_rules_are_ordered_by_rejections_and_cost(spark):
    rows = spark.createDataFrame([(i, sentence(200)) for i in range(400)], "doc_id long, text string")
    slow = "length(regexp_replace(text, '(a|b|c|d|e)+(f|g)', '')) > 0"
    rules = {"slow": slow, "never": "text = ''", "fast": "doc_id >= 0", "half": "doc_id % 2 = 0"}
    order = quality_rules.cascade_order(rows, rules)
    assert order.index("fast") < order.index("slow") and order.index("fast") < order.index("never")


def test_language_model(docs, none):
    rows = byte_lm.score_texts(docs, F.lit(True)).collect()
    counts = collections.Counter(w for t in [*ODD, BASE, "no id"] for w in (t or "").encode().lower().split())
    total, vocabulary, end = sum(counts.values()) + len(rows), len(counts) + 1, len(rows)
    for r in rows:
        words = ((ODD[r.doc_id] or "") if r.doc_id is not None else "no id").encode().lower().split()
        base = sum(np.log10((c + 1) / (total + vocabulary + 1)) for c in [end, *(counts[w] for w in words)])
        assert r.base_score == pytest.approx(base) and r.n_known == r.n_tokens == len(words) + 1 and r.train_tokens == total
    assert byte_lm.score_texts(none, F.lit(True)).count() == 0


def test_context_tree_is_a_distribution(spark):
    keys, _ = byte_lm.byte_contexts([b"banana bandana", b"a banana"])
    every = [(context << 8 | byte, 0, 0) for context in {k >> 8 for k in keys.tolist()} | {12345} for byte in range(256)]
    pairs = spark.createDataFrame([(k, 1, 1) for k in keys.tolist()] + every, "key long, n long, times long")
    sums = collections.Counter()
    for r in byte_lm.weigh_contexts(pairs).collect():
        sums[r.key >> 8] += 10 ** r.log10
    assert len(sums) > 10 and list(sums.values()) == pytest.approx([1] * len(sums), abs=1e-5)


def weighted_scores(learned: list[bytes], texts: list[bytes]) -> list[float]:
    """Log10 probabilities by context-tree weighting, one node after another."""
    def decisions(text):
        text = b"\n" * 6 + b" ".join(text.lower().split()) + b"\n"
        for at in range(6, len(text)):
            bits = f"{text[at]:08b}"
            yield from ([(text[at - depth:at], bits[:i]) for depth in range(7)] + [int(bits[i])] for i in range(8))

    counts = collections.defaultdict(lambda: [0, 0])
    for *nodes, bit in (d for t in learned for d in decisions(t)):
        for node in nodes:
            counts[node][bit] += 1
    own = {k: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for k, (a, b) in counts.items()}
    split, below = collections.Counter(), {}
    for context, bits in sorted(own, key=lambda k: -len(k[0])):
        node = context, bits
        below[node] = own[node] if len(context) == 6 else np.logaddexp(own[node], split[node]) - math.log(2)
        if context:
            split[context[1:], bits] += below[node]
    out = []
    for text in texts:
        score = 0
        for *nodes, bit in decisions(text):
            p, deepest = 0.5, True
            for node in reversed([x for x in nodes if x in own]):
                stop = 1 if deepest else 1 / (1 + math.exp(min(700, split[node] - own[node])))
                p, deepest = stop * (counts[node][bit] + 0.5) / (sum(counts[node]) + 1) + (1 - stop) * p, False
            score += math.log10(p)
        out.append(score)
    return out


@pytest.mark.parametrize("max_pairs", [0, 300, 10**6])
def test_language_model_uses_all_contexts(spark, max_pairs):
    texts = [sentence(30) for _ in range(40)] + ["", " Two  words\n", "words two", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    plain = [(t or "").encode() for t in texts]
    expected = weighted_scores(plain[:30] + plain[41:], plain)
    rows = byte_lm.score_texts(docs, ~F.col("doc_id").between(30, 40), max_pairs).collect()
    assert [r.score for r in sorted(rows, key=lambda r: r.doc_id)] == pytest.approx(expected, rel=1e-5)


def test_classifiers_learn_from_few_rows(spark, none):
    # Made-up labels: texts with the word "badword" or with many symbols are the bad ones.
    rows = [(i, sentence(40) + (" badword ### $$$ &&&" if i % 2 else ""), "en" if i % 2 else "de", i % 2) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").withColumn("quality", 1 - F.col("toxic"))
    trained = F.col("doc_id") < 300
    quality = quality_model.score_quality(texts, quality_model.fit_quality_model(texts, texts, trained))
    toxic = toxicity.score_toxicity(texts, toxicity.fit_toxicity_model(texts, texts, trained))
    for scores, bad in ((quality, False), (toxic, True)):
        right = [(r.score >= 0.5) == (bool(r.doc_id % 2) == bad) for r in scores.collect() if r.doc_id >= 300]
        assert np.mean(right) > 0.95
    languages = language_id.fit_language_model(texts, trained)
    assert {r.lang_pred for r in language_id.predict_languages(texts, languages).collect()} <= {"en", "de"}
    odd = spark.createDataFrame([(1, None), (2, "123 ..."), (3, ""), (4, "½ ² ①")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.predict_languages(odd, languages).collect()} == {"und"}
    labels = texts.limit(0)
    assert quality_model.score_quality(odd, quality_model.fit_quality_model(none, labels, trained)).count() == 4
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity_model(none, labels, trained)).count() == 4


def test_language_tables_match_a_plain_convolution():
    model = language_id.ByteConvolution(["a", "b", "c"])
    rows = np.random.default_rng(0).integers(0, 256, (7, language_id.WINDOW)).astype(np.uint8)
    strongest = []
    for width in language_id.WIDTHS:
        kernel = model.p[f"filter{width}"]
        responses = [model.p["bytes"][rows[:, i:i + width]].reshape(7, -1) @ kernel for i in range(language_id.WINDOW - width + 1)]
        strongest.append(np.max(responses, axis=0))
    plain = np.tanh(np.hstack(strongest)) @ model.p["out"] + model.p["bias"]
    assert model.scores(model.tables(), rows) == pytest.approx(plain, abs=1e-5)


def test_rare_languages_are_learned(spark):
    rows = [(i, sentence(5), "fi" if i in (700, 1900) else "en") for i in range(3000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit_language_model(texts, F.lit(True), max_rows=60).languages == ["en", "fi"]


def test_quality_scores_keep_the_share_of_good_texts(spark):
    # Made-up labels that the texts do not tell apart: nine of ten are good.
    texts = spark.createDataFrame([(i, "same text", int(i % 10 > 0)) for i in range(2000)], "doc_id long, text string, quality int")
    for max_rows in (200, 4000):
        model = quality_model.fit_quality_model(texts, texts, F.lit(True), max_rows)
        assert quality_model.score_quality(texts.limit(1), model).first().score == pytest.approx(0.9, abs=0.07)


def test_contexts_are_counted_in_bounded_memory():
    # Random letters made up for the test: hardly any context occurs twice.
    letters = np.random.default_rng(0).integers(97, 123, 1 << 23, np.uint8).tobytes().decode()
    texts = [letters[i:i + (1 << 16)] for i in range(0, len(letters), 1 << 16)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "learned": [i % 2 == 0 for i in range(len(texts))]})
    learned = times = 0
    tracemalloc.start()
    for counts in byte_lm._count_contexts([batch]):
        learned += pc.sum(counts["n"]).as_py()
        times += pc.sum(counts["times"]).as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (learned, times) == ((len(letters) + len(texts)) // 2, len(letters) + len(texts))
    assert peak < 300 << 20
