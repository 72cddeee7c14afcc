"""Approximate league reports: sketches that merge across partitions in fixed memory.

Distinct players use HyperLogLog++ (`approx_count_distinct`), quantiles use
Spark's Greenwald-Khanna summaries (`percentile_approx`). Both aggregate
partially on the map side, so a season or team holding a large share of the
lines costs one small sketch per task, never a gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.sources import tables

# HyperLogLog++ relative standard deviation; well inside a 5% bound on the estimate.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the rows, well inside 1%.
QUANTILE_ACCURACY = 1000
QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_distinct_players(box: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return box.filter(F.col("team_id").isNotNull()).groupBy("team_id", "game_season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("player_id", rsd).cast("bigint").alias("approx_players"),
    )


def approx_points_quantiles(box: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    pts = box.filter(F.col("pts").isNotNull() & ~F.isnan("pts"))
    q = F.percentile_approx("pts", QUANTILES, accuracy)
    out = pts.groupBy("game_season").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return out.select("game_season", "lines", *[F.col("_q")[i].alias(name) for i, name in
                                                 enumerate(["p25", "p50", "p75", "p90"])])


def run_approx_distinct_players_per_team_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_players(tables.box_scores(spark, base_dir))


def run_approx_points_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_points_quantiles(tables.box_scores(spark, base_dir))
