"""One current box-score table from two sources: the flat exports and the crawled pages.

Both sources hold many of the same lines, taken at different times. The merge
keeps one row per box-score id, prefers final lines over those of a running
game, and fills what the crawl lacks from the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.calendar import parse_utc
from courtline.functions.numeric import clock_minutes, nan_to_null
from courtline.plans.box_scores import clean_lines
from courtline.sources import tables
from courtline.sources.pages import explode_records, usable_fetches

FIELDS = ["game_id", "game_date", "game_season", "player_id", "team_id", "pts", "reb", "ast", "minutes"]


def latest_records(stat_fetches: DataFrame) -> DataFrame:
    """`id`, the merged fields and `game_status` of each box-score record's latest version.

    The latest fetch wins, then the higher fetch_id, then the later place in
    the page. Narrow fields are taken out of the records before they move.
    """
    r = "record"
    rows = explode_records(usable_fetches(stat_fetches, "stats"), keep=["fetched_at", "fetch_id"]).select(
        F.col(f"{r}.id").alias("id"), F.struct("fetched_at", "fetch_id", "pos").alias("_version"),
        F.col(f"{r}.game.id").alias("game_id"), parse_utc(F.col(f"{r}.game.date")).alias("game_date"), F.col(f"{r}.game.season").alias("game_season"),
        F.col(f"{r}.player.id").alias("player_id"), F.col(f"{r}.team.id").alias("team_id"), *[nan_to_null(f"{r}.{c}").alias(c) for c in ("pts", "reb", "ast")],
        clock_minutes(f"{r}.min").alias("minutes"), F.col(f"{r}.game.status").alias("game_status"))
    best = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(F.struct(*FIELDS, "game_status"), "_version").alias("_r"))
    return best.select("id", "_r.*")


def merge_sources(exports: DataFrame, crawl: DataFrame) -> DataFrame:
    """One row per id of either side, with its `origin` and whether the sides disagree on points (`pts_changed`).

    A side counts if its game is final, or if neither side's is. Each field
    comes from the crawl, or from the exports where the crawl has no value.
    Merging the same input again gives the same table.
    """
    sides = [side.select("id", F.struct(*FIELDS, F.coalesce(F.col("game_status") == "Final", F.lit(False)).alias("final")).alias(name))
             for side, name in ((crawl, "c"), (exports, "e"))]
    both = sides[0].join(sides[1], "id", "full")
    final = {name: F.coalesce(F.col(f"{name}.final"), F.lit(False)) for name in "ce"}
    counts = {name: final[name] | ~(final["c"] | final["e"]) for name in "ce"}
    value = {name: {f: F.when(counts[name], F.col(f"{name}.{f}")) for f in FIELDS} for name in "ce"}
    origin = F.when(F.col("c").isNull(), "export").when(F.col("e").isNull(), "crawl").otherwise("both")
    return both.select(
        "id", *[F.coalesce(value["c"][f], value["e"][f]).alias(f) for f in FIELDS], origin.alias("origin"),
        F.coalesce(value["c"]["pts"] != value["e"]["pts"], F.lit(False)).alias("pts_changed"))


def run_box_score_source_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    merged = merge_sources(clean_lines(tables.box_scores(spark, base_dir)), latest_records(tables.page_fetches(spark, base_dir, "stats")))
    if out_dir:
        merged.write.mode("errorifexists").parquet(f"{out_dir}/merged_box_scores")
        merged = spark.read.parquet(f"{out_dir}/merged_box_scores")
    return merged
