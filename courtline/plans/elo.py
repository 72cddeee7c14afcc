"""Elo ratings replayed over final games in (date, id) order.

An Elo replay is sequential: each game's update depends on both teams'
ratings after all earlier games. The games are therefore replayed in chunks
of consecutive dates holding at most `chunk_games` games each (boundaries
come from a per-date count table, one small row per calendar date). Each
chunk is one bounded group replayed by one task; between chunks only the
per-team ratings, peaks and game counts travel, one row per team. Games
without a date are replayed last, in chunks by id. The game
list is checkpointed once, so chunks read it rather than re-parse the pages.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.materialize import checkpointed
from courtline.plans.games import final_games
from courtline.sources import tables

# Task code of this module travels by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING = 1500.0
K_FACTOR = 20.0
CHUNK_GAMES = 50_000
TEAM_STATE = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("rating", T.DoubleType()),
    T.StructField("peak_rating", T.DoubleType()), T.StructField("games", T.LongType()),
])


def replay(games: pd.DataFrame, state: dict[int, tuple[float, float, int]], k: float, start: float) -> pd.DataFrame:
    """Replay one chunk of games (ordered here by date, id) from `state` {team: (rating, peak, games)}."""
    games = games.sort_values(["date", "id"], kind="mergesort")
    ratings = {t: s[0] for t, s in state.items()}
    peaks = {t: s[1] for t, s in state.items()}
    counts = {t: s[2] for t, s in state.items()}
    touched = set()
    for home, visitor, result in zip(games["home_team_id"].to_numpy(), games["visitor_team_id"].to_numpy(),
                                     games["result"].to_numpy()):
        h, v = ratings.get(home, start), ratings.get(visitor, start)
        expected = 1.0 / (1.0 + 10.0 ** ((v - h) / 400.0))
        delta = k * (result - expected)
        ratings[home], ratings[visitor] = h + delta, v - delta
        for team in (home, visitor):
            counts[team] = counts.get(team, 0) + 1
            peaks[team] = max(peaks.get(team, -np.inf), ratings[team])
            touched.add(team)
    teams = sorted(touched)
    return pd.DataFrame({"team_id": np.array(teams, dtype=np.int64), "rating": [ratings[t] for t in teams],
                         "peak_rating": [peaks[t] for t in teams], "games": [counts[t] for t in teams]})


def _chunks(per_date: list[tuple], limit: int) -> list[tuple]:
    """Consecutive date ranges with at most `limit` games each (a single date may exceed it alone)."""
    out, lo, hi, n = [], None, None, 0
    for date, count in sorted(per_date, key=lambda r: r[0]):
        if lo is not None and n + count > limit:
            out.append((lo, hi))
            lo, n = None, 0
        lo = date if lo is None else lo
        hi, n = date, n + count
    if lo is not None:
        out.append((lo, hi))
    return out


def _undated_chunks(games: DataFrame, count: int, limit: int) -> list[Column]:
    """Conditions that split the `count` games without a date, in the order of their ids, into chunks of at most `limit` (one id may exceed it alone)."""
    undated, parts = F.col("date").isNull(), -(-2 * count // limit) if count > limit else 1
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted({int(x) for x in games.filter(undated).approxQuantile("id", shares, 0.2 / parts)}) if shares else []
    place = sum((F.coalesce(F.col("id") > cut, F.lit(True)).cast("int") for cut in cuts), F.lit(0))
    return [undated & (place == i) for i in range(len(cuts) + 1)] if count else []


def _replayer(state: dict[int, tuple[float, float, int]], k: float, start: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return replay(pdf, state, k, start)
    return run


def elo_ratings(finals: DataFrame, k: float = K_FACTOR, start: float = START_RATING,
                chunk_games: int = CHUNK_GAMES) -> DataFrame:
    spark = finals.sparkSession
    home, visitor = F.col("home_team_score"), F.col("visitor_team_score")
    games = checkpointed(finals.filter(F.col("home_team_id").isNotNull() & F.col("visitor_team_id").isNotNull()).select(
        "id", "date", "home_team_id", "visitor_team_id",
        F.when(home > visitor, 1.0).when(home < visitor, 0.0).otherwise(0.5).alias("result")))
    per_date = [(r["date"], r["count"]) for r in games.groupBy("date").count().collect()]
    state: dict[int, tuple[float, float, int]] = {}
    dated = [F.col("date").between(F.lit(lo), F.lit(hi)) for lo, hi in _chunks([r for r in per_date if r[0] is not None], chunk_games)]
    for chunk in dated + _undated_chunks(games, sum(n for date, n in per_date if date is None), chunk_games):
        rows = games.filter(chunk).withColumn("_chunk", F.lit(0)).groupBy("_chunk").applyInPandas(
            _replayer(dict(state), k, start), TEAM_STATE).collect()
        for r in rows:
            state[r["team_id"]] = (r["rating"], r["peak_rating"], r["games"])
    data = [(t, int(s[2]), float(s[0]), float(s[1])) for t, s in sorted(state.items())]
    return spark.createDataFrame(data, "team_id bigint, games bigint, rating double, peak_rating double")


def run_team_elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo_ratings(final_games(tables.page_fetches(spark, base_dir, "games")))
