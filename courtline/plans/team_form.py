"""Team form features: running win rates, playoff-hunt flags and calendar weights per game.

`team_form_features` rebuilds the draft model's team features exactly as
defined there, including two quirks that are kept as the default:

* the visitor's running rate averages the *home*-win outcome over the
  visitor's games (so it counts visitor losses); `true_visitor_wins`
  gives the corrected rate;
* the "seasonal" rates never reset at a season and include the game being
  described; `season_prior_form` gives the per-season, prior-only version.

All running rates come from `running_sums`, which stays parallel when one
team plays far more games than the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.calendar import is_playoff_month, late_season_weight, whole_days_until
from courtline.operators.joins import broadcast_if_small
from courtline.operators.materialize import checkpointed
from courtline.operators.running import month_bucket, running_sums
from courtline.plans.games import current_games, final_games, team_sides
from courtline.sources import tables

START = dt.datetime(2020, 1, 1)
SEASON_END = dt.datetime(2025, 4, 15)
HUNT_THRESHOLD = 0.5


def games_with_home_team(current: DataFrame, teams: DataFrame, start: dt.datetime = START) -> DataFrame:
    """Current games joined to the team list on the home team, dated on or after `start`.

    The team list is a reference table of a few dozen rows; after a size
    check it is broadcast, so no game row moves for this join.
    """
    team_ids = broadcast_if_small(teams.select(F.col("id").alias("team_id")))
    games = current.filter(F.col("date") >= F.lit(start)).select(
        "id", "date", "home_team_id", "visitor_team_id", "home_team_score", "visitor_team_score")
    # One row per game, read by both running rates in several branches: parse the pages once.
    return checkpointed(games.join(team_ids, games["home_team_id"] == team_ids["team_id"], "inner"))


def _running_rate(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean of `value` over the key's games up to and including this one, in (date, id) order."""
    out = running_sums(
        df, [key], ["date", "id"],
        {f"_{name}_sum": F.col(value).cast("bigint"), f"_{name}_n": F.lit(1).cast("bigint")},
        bucket=month_bucket("date"),
    )
    return out.withColumn(name, F.col(f"_{name}_sum") / F.col(f"_{name}_n")).drop(f"_{name}_sum", f"_{name}_n")


def hunt_flag(pct: str) -> F.Column:
    return F.when(F.col(pct) >= HUNT_THRESHOLD, 1).otherwise(0)


def team_form_features(current: DataFrame, teams: DataFrame, start: dt.datetime = START,
                       season_end: dt.datetime = SEASON_END, playoff_month: int = 4,
                       clamp_weight: bool = False) -> DataFrame:
    games = games_with_home_team(current, teams, start)
    games = games.withColumn(
        "outcome", F.when(F.col("home_team_score") > F.col("visitor_team_score"), 1).otherwise(0))
    games = _running_rate(games, "home_team_id", "outcome", "home_seasonal_win_percentage")
    games = _running_rate(games, "visitor_team_id", "outcome", "visitor_seasonal_win_percentage")
    days = whole_days_until(F.col("date"), season_end)
    out = games.select(
        "id", "date", "home_team_id", "visitor_team_id", "team_id", "home_team_score", "visitor_team_score",
        F.year("date").alias("season"),
        F.col("outcome").cast("int").alias("outcome"),
        "home_seasonal_win_percentage", "visitor_seasonal_win_percentage",
        hunt_flag("home_seasonal_win_percentage").alias("home_in_playoff_hunt"),
        hunt_flag("visitor_seasonal_win_percentage").alias("visitor_in_playoff_hunt"),
        is_playoff_month(F.col("date"), playoff_month).alias("is_playoff"),
        days.alias("days_remaining"),
    )
    out = out.withColumn("late_season_weight", late_season_weight(F.col("days_remaining"), clamp=clamp_weight))
    out = out.withColumn("team_win_percentage", F.col("home_seasonal_win_percentage"))
    out = out.withColumn("in_playoff_hunt", hunt_flag("team_win_percentage"))
    return out.withColumn("late_playoff_weight", F.col("late_season_weight") * F.col("in_playoff_hunt"))


def true_visitor_wins(current: DataFrame, teams: DataFrame, start: dt.datetime = START) -> DataFrame:
    """The visitor's running rate of its own wins, as visitor, up to and including each game."""
    games = games_with_home_team(current, teams, start).withColumn(
        "visitor_outcome", F.when(F.col("visitor_team_score") > F.col("home_team_score"), 1).otherwise(0))
    games = _running_rate(games, "visitor_team_id", "visitor_outcome", "visitor_win_percentage")
    return games.select("id", "visitor_team_id", F.col("visitor_outcome").cast("int").alias("visitor_outcome"),
                        "visitor_win_percentage",
                        hunt_flag("visitor_win_percentage").alias("visitor_in_playoff_hunt"))


def season_prior_form(finals: DataFrame) -> DataFrame:
    """Per game and side: the team's games and wins earlier in the same season, never this game's result."""
    sides = checkpointed(team_sides(finals).withColumn(
        "_win", F.coalesce(F.col("score") > F.col("opponent_score"), F.lit(False)).cast("bigint")))
    prior = running_sums(
        sides, ["team_id", "season"], ["date", "id"],
        {"prior_games": F.lit(1).cast("bigint"), "prior_wins": F.col("_win")},
        bucket=month_bucket("date"), inclusive=False,
    )
    prior = prior.withColumn("prior_win_pct", F.try_divide(F.col("prior_wins"), F.col("prior_games")))

    def pick(home: bool, c: str):
        return F.max(F.when(F.col("is_home") == F.lit(home), F.col(c)))

    def side(home: bool, name: str) -> list:
        return [pick(home, "prior_games").alias(f"{name}_prior_games"),
                pick(home, "prior_wins").alias(f"{name}_prior_wins"),
                pick(home, "prior_win_pct").alias(f"{name}_prior_win_pct")]

    return prior.groupBy("id").agg(F.max("season").alias("season"), *side(True, "home"), *side(False, "visitor"))


def run_team_form_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    form = team_form_features(current_games(tables.page_fetches(spark, base_dir, "games")),
                              tables.team_list(spark, base_dir))
    if out_dir:
        form.write.mode("errorifexists").parquet(f"{out_dir}/team_form_features")
    return form


def run_team_form_true_visitor_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return true_visitor_wins(current_games(tables.page_fetches(spark, base_dir, "games")),
                             tables.team_list(spark, base_dir))


def run_team_form_season_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_prior_form(final_games(tables.page_fetches(spark, base_dir, "games")))
