"""Mixing sources to target weights by systematic sampling.

A source's target is its share of all words, at most `max_repeats` times what
it holds; what a full source leaves is shared among the others by weight. Each
document of a source is expected target / size times. These expected copies
are summed up along the source, one random offset is added, and a document is
taken once for every whole number that the sum passes. So a source is spread
evenly, and no document is taken more often than the limit, rounded up.

Long documents come first along a source and short ones last, so the words
taken stay near the target however uneven the lengths are. The order is cut
into bands of length and slots of a hash, whose totals give each slot its
place: no source, however large, is ordered in one task. Of `OFFSETS` offsets
drawn for a source, the one whose words come nearest to the target is used.

Defined results: null and empty texts have no words and are taken by the same
rule, adding nothing. Sources are ordered by code point, null last and apart
from ''. Repeated rows are taken each on their own. The same documents give the
same mix in every run. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import SPACE, materialized, read_documents
from courtline.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
OFFSETS = 32
SLOTS = 64
ONE = 1 << 20  # expected copies are whole numbers of 1 / ONE, so that their sums are exact


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACE.replace("[", "[^", 1))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """`source, source_size, target` for one row per source with its `source_size`.

    Sources are filled in the order of limit / weight. One is full if its limit
    lies below its share of what the fuller ones leave.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int")))
    limit, weight = F.col("source_size") * max_repeats, F.col("_weight")
    order = Window.orderBy(limit / weight, F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    ranked = weighed.select("source", "source_size", "_weight", (left / F.sum("_weight").over(after)).alias("_level"), limit.alias("_limit"))
    level = F.max(F.when(F.col("_limit") > F.col("_level") * weight, F.col("_level"))).over(Window.partitionBy())
    full = F.coalesce(F.col("_limit") <= level * weight, F.lit(True))
    return ranked.select("source", "source_size", F.when(full, F.col("_limit")).otherwise(level * weight).cast("double").alias("target"))


def document_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0,
                    keep: list[str] | None = None) -> DataFrame:
    """`document, size, source_size, target, copies` for each row of `docs`; `document` holds its columns, or those of `keep`."""
    size = F.col("size")
    sized = docs.select(
        F.struct(*(keep or docs.columns)).alias("document"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text").alias("_hash"))
    slot = F.pmod("_hash", F.lit(SLOTS)) - F.floor(F.log2(size + 1) * 16).cast("long") * SLOTS
    rows = materialized(sized.withColumn("_slot", F.struct("source", slot.alias("at"))), "sized-documents")
    slots = materialized(rows.groupBy("_slot").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_words")), "mix-slots")
    earlier = Window.partitionBy("_slot.source").orderBy("_slot.at").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select("_slot", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_slot").orderBy(F.desc("size"), "_hash")) - 1
    ranked = materialized(rows.withColumn("_own", own).join(broadcast_if_small(before), "_slot").select(
        "document", "source", "size", (F.col("_before") + F.col("_own")).alias("_rank")), "ranked-documents")

    sizes = slots.groupBy("_slot.source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    targets = materialized(targets.withColumns({
        "_step": F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE)).otherwise(0).cast("long"),
        "_start": F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(ONE)),
    }), "mix-targets").withColumnRenamed("source", "_source")

    def copies(offset: Column) -> Column:
        return F.shiftright((F.col("_rank") + 1) * F.col("_step") + offset, 20) - F.shiftright(F.col("_rank") * F.col("_step") + offset, 20)

    offsets = [(F.col("_start") + i * ONE // OFFSETS) % ONE for i in range(OFFSETS)]
    same = F.col("source").eqNullSafe(F.col("_source"))
    taken = ranked.join(broadcast_if_small(targets), same).groupBy("source").agg(
        F.first("target").alias("_target"), *[F.sum(size * copies(o)).alias(f"_{i}") for i, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("_target")), F.lit(i).alias("offset")) for i in range(OFFSETS)]))
    chosen = taken.select(F.col("source").alias("_from"), nearest["offset"].alias("_offset"))
    drawn = targets.join(chosen, F.col("_source").eqNullSafe(F.col("_from"))).select(
        "_source", "source_size", "target", "_step", F.get(F.array(*offsets), F.col("_offset")).alias("_offset"))
    return ranked.join(broadcast_if_small(materialized(drawn, "mix-offsets")), same).select(
        "document", "size", "source_size", "target", copies(F.col("_offset")).alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of `docs`."""
    taken = document_copies(docs, weights, max_repeats, seed).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return document_copies(read_documents(spark, base_dir), keep=["doc_id"]).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
