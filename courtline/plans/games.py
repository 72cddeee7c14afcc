"""Games: the current record of every game, and the league reports built on it.

Game pages are re-crawled: a later crawl re-fetches a season with final
scores, so one game id can carry several records. `current_games` keeps,
per id, the record of the most recent fetch. The reports use its rows with
status 'Final'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.materialize import checkpointed
from courtline.operators.running import month_bucket, running_sums
from courtline.plans.ingest import flat_game_records
from courtline.sources import tables
from courtline.sources.pages import explode_records, usable_fetches

UNDATED = dt.datetime(9999, 12, 1)  # stands after every date
CURRENT_COLUMNS = [
    "id", "date", "season", "status", "home_team_id", "visitor_team_id", "home_team_score",
    "visitor_team_score", "postseason", "fetched_at", "records",
]


def game_records(game_fetches: DataFrame) -> DataFrame:
    """Every game record of every usable fetch, flat, with its fetch_id, fetched_at and place."""
    parsed = usable_fetches(game_fetches, "games")
    return flat_game_records(explode_records(parsed, keep=["crawl_id", "page", "fetch_id", "fetched_at"]))


def latest_record_per_game(records: DataFrame) -> DataFrame:
    """One row per game id: the record from the latest fetched_at, then highest fetch_id, then highest pos.

    A plain aggregation by id with `max_by`, so it combines partially on the map
    side and does not depend on the order in which records arrive. Re-applying
    it to its own output changes nothing.
    """
    fields = [c for c in records.columns if c not in ("id", "records")]
    order = F.struct("fetched_at", "fetch_id", "pos")
    weight = F.col("records") if "records" in records.columns else F.lit(1)
    picked = records.groupBy("id").agg(
        F.max_by(F.struct(*fields), order).alias("_r"),
        F.sum(weight).cast("bigint").alias("records"),
    )
    return picked.select("id", *[F.col(f"_r.{c}").alias(c) for c in fields], "records")


def current_games(game_fetches: DataFrame) -> DataFrame:
    """Current state of every game, with team names kept for lookups by name."""
    return latest_record_per_game(game_records(game_fetches))


def games_current_state(game_fetches: DataFrame) -> DataFrame:
    return current_games(game_fetches).select(*CURRENT_COLUMNS)


def upsert_current_games(current: DataFrame, merged_fetches: DataFrame, new_fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge newly landed game fetches into the current games table.

    `current` holds one row per id with fetch_id, pos, fetched_at and records;
    `merged_fetches` is the ledger of fetch_ids already merged. Fetches already
    in the ledger are skipped, so merging the same fetches twice changes
    nothing. Returns the new table and the new ledger.
    """
    fresh = new_fetches.join(merged_fetches.select("fetch_id"), "fetch_id", "left_anti")
    incoming = game_records(fresh)
    merged = latest_record_per_game(current.unionByName(incoming.withColumn("records", F.lit(1).cast("bigint")),
                                                        allowMissingColumns=True))
    ledger = merged_fetches.select("fetch_id").unionByName(fresh.select("fetch_id")).distinct()
    return merged, ledger


def run_games_current_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    state = games_current_state(tables.page_fetches(spark, base_dir, "games"))
    if out_dir:
        state.write.mode("errorifexists").parquet(f"{out_dir}/games_current")
    return state


def final_games(game_fetches: DataFrame) -> DataFrame:
    return current_games(game_fetches).filter(F.col("status") == "Final")


def team_sides(games: DataFrame) -> DataFrame:
    """Two rows per game, one per side: team_id, opponent_id, own and opponent score, is_home."""
    def side(team: str, opp: str, own: str, other: str, home: bool):
        return F.struct(
            F.col(team).alias("team_id"), F.col(opp).alias("opponent_id"),
            F.col(own).alias("score"), F.col(other).alias("opponent_score"), F.lit(home).alias("is_home"),
        )

    keep = [c for c in ["id", "date", "season", "postseason", "status"] if c in games.columns]
    sides = F.array(
        side("home_team_id", "visitor_team_id", "home_team_score", "visitor_team_score", True),
        side("visitor_team_id", "home_team_id", "visitor_team_score", "home_team_score", False),
    )
    return games.select(*keep, F.inline(sides))


# ---------------------------------------------------------------- reports

def season_standings(finals: DataFrame) -> DataFrame:
    s = team_sides(finals)
    win = F.coalesce(F.col("score") > F.col("opponent_score"), F.lit(False)).cast("int")
    loss = F.coalesce(F.col("score") < F.col("opponent_score"), F.lit(False)).cast("int")
    out = s.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(win).cast("bigint").alias("wins"),
        F.sum(loss).cast("bigint").alias("losses"),
        F.sum(F.col("is_home").cast("int")).cast("bigint").alias("home_games"),
        F.sum(F.when(F.col("is_home"), win).otherwise(0)).cast("bigint").alias("home_wins"),
        F.sum(F.col("postseason").cast("int")).cast("bigint").alias("postseason_games"),
        F.sum(F.when(F.col("postseason"), win).otherwise(0)).cast("bigint").alias("postseason_wins"),
        F.sum("score").cast("bigint").alias("points_for"),
        F.sum("opponent_score").cast("bigint").alias("points_against"),
    )
    return out.withColumn("win_pct", F.col("wins") / F.col("games"))


def head_to_head_records(finals: DataFrame) -> DataFrame:
    a = F.least("home_team_id", "visitor_team_id")
    b = F.greatest("home_team_id", "visitor_team_id")
    home_is_a = F.col("home_team_id") == a
    a_score = F.when(home_is_a, F.col("home_team_score")).otherwise(F.col("visitor_team_score"))
    b_score = F.when(home_is_a, F.col("visitor_team_score")).otherwise(F.col("home_team_score"))
    return (
        finals.filter(F.col("home_team_id").isNotNull() & F.col("visitor_team_id").isNotNull())
        .select(a.alias("team_a"), b.alias("team_b"), a_score.alias("sa"), b_score.alias("sb"), home_is_a.alias("a_home"))
        .groupBy("team_a", "team_b").agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("sa") > F.col("sb"), 1)).alias("team_a_wins"),
            F.count(F.when(F.col("sb") > F.col("sa"), 1)).alias("team_b_wins"),
            F.count(F.when(F.col("sa") == F.col("sb"), 1)).alias("ties"),
            F.sum(F.col("a_home").cast("int")).cast("bigint").alias("team_a_home_games"),
        )
    )


def home_court_advantage(finals: DataFrame) -> DataFrame:
    home_win = F.coalesce(F.col("home_team_score") > F.col("visitor_team_score"), F.lit(False)).cast("int")
    return finals.groupBy("season", "postseason").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(home_win).cast("bigint").alias("home_wins"),
        F.avg(F.col("home_team_score") - F.col("visitor_team_score")).alias("avg_margin"),
    ).select("season", "postseason", "games", "home_wins",
             (F.col("home_wins") / F.col("games")).alias("home_win_rate"), "avg_margin")


def team_longest_win_streaks(finals: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per team, home or away, across seasons, in (date, id) order.

    Gaps and islands: a win's island is (team, number of non-wins before it),
    from a skew-safe running count; islands are then plain aggregations. Games
    without a date come last, in the order of their ids.
    """
    sides = team_sides(finals).filter(F.col("team_id").isNotNull()).withColumn("_at", F.coalesce("date", F.lit(UNDATED)))
    sides = checkpointed(sides.withColumn("_win", F.coalesce(F.col("score") > F.col("opponent_score"), F.lit(False))))
    counted = running_sums(
        sides, ["team_id"], ["_at", "id"], {"_losses": (~F.col("_win")).cast("bigint")},
        bucket=month_bucket("_at"),
    )
    islands = (
        counted.filter("_win")
        .groupBy("team_id", "_losses")
        .agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("start"), F.max("date").alias("end"))
    )
    best = islands.groupBy("team_id").agg(
        F.max_by(F.struct("length", "start", "end"), F.struct(F.col("length"), (-F.unix_micros("start")).alias("earliest"))).alias("b")
    )
    games = sides.groupBy("team_id").agg(F.count(F.lit(1)).alias("games"))
    return games.join(best, "team_id", "left").select(
        "team_id", "games",
        F.coalesce(F.col("b.length"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"),
    )


def highest_scoring_games(finals: DataFrame, top: int = 20) -> DataFrame:
    """The `top` final games by combined points (ties by id). A top-k report: the limit is the feature."""
    total = (F.col("home_team_score") + F.col("visitor_team_score")).alias("total_points")
    ranked = (
        finals.filter(F.col("home_team_score").isNotNull() & F.col("visitor_team_score").isNotNull())
        .select("id", "date", "home_team_id", "visitor_team_id", total)
        .orderBy(F.col("total_points").desc(), F.col("id").asc())
        .limit(top)
    )
    w = Window.orderBy(F.col("total_points").desc(), F.col("id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "id", "date", "home_team_id",
                         "visitor_team_id", "total_points")


def team_schedule_since(current: DataFrame, since: dt.datetime, team_full_name: str) -> DataFrame:
    """Games on or after `since` where the named team is home or visitor; the name must match exactly."""
    team = F.lit(team_full_name)
    return current.filter(
        (F.col("date") >= F.lit(since))
        & ((F.col("home_team_full_name") == team) | (F.col("visitor_team_full_name") == team))
    ).select("id", "date", "home_team_full_name", "visitor_team_full_name", "home_team_score",
             "visitor_team_score", "status")


# ---------------------------------------------------------------- entries

def _finals(spark: SparkSession, base_dir: str) -> DataFrame:
    return final_games(tables.page_fetches(spark, base_dir, "games"))


def run_season_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_standings(_finals(spark, base_dir))


def run_head_to_head_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return head_to_head_records(_finals(spark, base_dir))


def run_home_court_advantage(spark: SparkSession, base_dir: str) -> DataFrame:
    return home_court_advantage(_finals(spark, base_dir))


def run_team_longest_win_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_longest_win_streaks(_finals(spark, base_dir))


def run_highest_scoring_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return highest_scoring_games(_finals(spark, base_dir))


def run_team_schedule_since(spark: SparkSession, base_dir: str,
                            since: dt.datetime = dt.datetime(2023, 1, 1),
                            team_full_name: str = "Port Aldine Herons") -> DataFrame:
    return team_schedule_since(current_games(tables.page_fetches(spark, base_dir, "games")), since, team_full_name)
