"""Quality rules as a short-circuit cascade of column expressions.

A document is kept if no rule rejects it. Bad documents break one
rule or several, so the order decides the cost: on a sample, each rule's share
of rejections and its running time are measured, and the rules are applied in
the order of rejections per second. A later rule is only evaluated for
documents that all earlier ones accept. The order never changes the verdict.

Everything runs as DataFrame expressions over whole texts.

Defined results: null texts have no words. Texts of fewer than ten words, or
with more than a fifth of their words in repeated five-word windows, fail the
base test and are not kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import SPACE, materialized, read_documents

SAMPLE_ROWS = 1000
REPEATS = 20
WINDOW = 5
_WORD = r"[^\x20\x09-\x0D]"
_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

#: Rules by name. Each is true for texts to reject.
RULES: dict[str, str] = {
    "many_symbols": "n_symbols > 0.1 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "shouting": "char_length(regexp_replace(text, '[^A-Z]', '')) > 0.5 * word_chars",
    "few_letters": r"char_length(regexp_replace(text, '[^\\p{L}]', '')) < 0.5 * word_chars",
}


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def with_metrics(docs: DataFrame) -> DataFrame:
    """`doc_id, text` and `n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines`.

    The hashes of all five-word windows are sorted with their places. Equal
    neighbours are repeated windows; the words they cover are added up in
    order, each word once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    rows = docs.select("doc_id", text.alias("text")).withColumns({
        "_words": F.filter(F.split("text", SPACE), lambda w: w != ""), "_lines": lines,
    })
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
        lambda i: F.xxhash64(*(F.get("_words", i + (k - 1)) for k in range(WINDOW))),
    )
    rows = rows.withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows).otherwise(F.array().cast("array<long>")))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeated, F.array_sort(F.arrays_zip(
        F.col("_windows").alias("h"), F.sequence(F.lit(1), F.size("_windows")).alias("i")))))
    same = lambda x, j: (F.get("_sorted", j - 1)["h"] == x["h"]) | (F.get("_sorted", j + 1)["h"] == x["h"])
    rows = rows.withColumn("_places", F.array_sort(F.transform(F.filter("_sorted", lambda x, j: F.coalesce(same(x, j), F.lit(False))), lambda x: x["i"])))
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")), lambda a: a["n"],
    )
    return rows.select(
        "doc_id", "text", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", _WHITE, "")).cast("long").alias("word_chars"),
        _count(F.col("text"), _SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), F.size("_lines").alias("n_lines"),
    )


def cascade_order(sample: DataFrame, rules: dict[str, str], repeats: int = REPEATS) -> list[str]:
    """Names of the rules, those with the most rejections per second on the sample first.

    Each row is tested `repeats` times, and the time of a run without a rule is
    taken off, so that a rule's own cost counts and not the start of its job.
    """
    sample = sample.cache()
    many = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def measured(rule: str) -> tuple[int, float]:
        start = time.perf_counter()
        return many.agg(F.count(F.when(F.expr(rule), 1))).first()[0], time.perf_counter() - start

    measured("text is null")
    idle = measured("text is null")[1]
    worth = {}
    for name, rule in rules.items():
        rejected, seconds = measured(rule)
        worth[name] = (rejected + 1) / max(seconds - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=worth.get, reverse=True)


def apply_rules(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`doc_id`, the metrics, `base_failed` and `kept` for every document."""
    measured = with_metrics(docs)
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = materialized(docs.select("doc_id", "text").sample(share, seed=0), "rule-sample")
    verdict = F.lit(True)
    for name in reversed(cascade_order(with_metrics(sample), rules)):
        verdict = F.when(F.expr(rules[name]), False).otherwise(verdict)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.when(failed, False).otherwise(verdict).alias("kept"),
    )


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_rules(read_documents(spark, base_dir))
