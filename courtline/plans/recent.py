"""Recent-schedule and recent-form features for a game, from the games and lines before it.

Both need a row's predecessors in a team's or player's own timeline. Each
row gets its 1-based position in that timeline from a skew-safe running
count (`running_sums`); predecessors are then found with equi-joins on
(key, position), which spread evenly however many rows one key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.calendar import MICROS_PER_DAY
from courtline.operators.materialize import checkpointed
from courtline.operators.running import month_bucket, running_sums
from courtline.plans.box_scores import clean_lines
from courtline.plans.games import final_games, team_sides
from courtline.sources import tables

RECENT_GAMES = 5
FORM_MEASURES = ["pts", "reb", "ast"]


def team_rest_days(finals: DataFrame) -> DataFrame:
    """Per final game: whole days since each side's previous final game (any season), and back-to-back flags."""
    sides = team_sides(finals).filter(F.col("team_id").isNotNull() & F.col("date").isNotNull())
    numbered = checkpointed(running_sums(sides, ["team_id"], ["date", "id"], {"n": F.lit(1).cast("bigint")},
                                         bucket=month_bucket("date")))
    previous = numbered.select("team_id", (F.col("n") + 1).alias("n"), F.col("date").alias("prev_date"))
    rest = numbered.join(previous, ["team_id", "n"], "left").withColumn(
        "rest", F.floor((F.unix_micros("date") - F.unix_micros("prev_date")) / F.lit(MICROS_PER_DAY)).cast("bigint"))

    def pick(home: bool, c: str):
        return F.max(F.when(F.col("is_home") == F.lit(home), F.col(c)))

    out = rest.groupBy("id").agg(F.max("date").alias("date"), pick(True, "team_id").alias("home_team_id"),
                                 pick(False, "team_id").alias("visitor_team_id"),
                                 pick(True, "rest").alias("home_rest_days"), pick(False, "rest").alias("visitor_rest_days"))
    return out.select("id", "date", "home_team_id", "visitor_team_id", "home_rest_days", "visitor_rest_days",
                      F.coalesce(F.col("home_rest_days") == 1, F.lit(False)).alias("home_back_to_back"),
                      F.coalesce(F.col("visitor_rest_days") == 1, F.lit(False)).alias("visitor_back_to_back"))


def player_recent_form(lines: DataFrame, window: int = RECENT_GAMES) -> DataFrame:
    """Per clean line: the player's averages over their previous `window` lines in (game_date, id) order.

    Exclusive running sums give every line the totals of all its earlier
    lines; subtracting the totals carried by the line `window` places earlier
    leaves exactly the last `window` lines.
    """
    values = {"n": F.lit(1).cast("bigint")}
    for m in FORM_MEASURES:
        values[f"s_{m}"] = F.col(m)
        values[f"c_{m}"] = F.col(m).isNotNull().cast("bigint")
    base = lines.filter(F.col("game_date").isNotNull()).select("id", "game_id", "player_id", "game_date", *FORM_MEASURES)
    prior = checkpointed(running_sums(base, ["player_id"], ["game_date", "id"], values,
                                      bucket=month_bucket("game_date"), inclusive=False))
    older = prior.select("player_id", (F.col("n") + window).alias("n"),
                         *[F.col(k).alias(f"old_{k}") for k in values if k != "n"])
    joined = prior.join(older, ["player_id", "n"], "left")

    def recent(k: str):
        return F.col(k) - F.coalesce(F.col(f"old_{k}"), F.lit(0))

    avgs = [F.when(recent(f"c_{m}") > 0, recent(f"s_{m}") / recent(f"c_{m}")).alias(f"recent_{m}") for m in FORM_MEASURES]
    return joined.select("id", "game_id", "player_id", "game_date",
                         F.least(F.col("n"), F.lit(window)).cast("bigint").alias("recent_lines"), *avgs)


def run_team_rest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_rest_days(final_games(tables.page_fetches(spark, base_dir, "games")))


def run_player_recent_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_recent_form(clean_lines(tables.box_scores(spark, base_dir)))
