"""Prepares a corpus for language-model training in five stages.

Bad and toxic documents go first, then exact and near copies; what is left is
packed into training sequences. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import exact_dedup, near_duplicates, packing, quality_model, toxicity
from courtline.llm.text import fold, materialized, read_documents, read_labels


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    model = quality_model.fit_quality_model(docs, read_labels(spark, base_dir), fold("doc_id", 4) != 2)
    return quality_model.keep_good_documents(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    model = toxicity.fit_toxicity_model(docs, read_labels(spark, base_dir), fold("doc_id", 5) != 0)
    return toxicity.drop_toxic_documents(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_duplicates.keep_one_per_class(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
