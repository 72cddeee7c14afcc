"""Strength of teams and players from scoring margins, corrected for whom they played with and against.

Both ratings are solutions of linear equations over all games of a season at
once. They are set up as sums over games and solved by `operators.solver`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.linked import linked_groups
from courtline.operators.materialize import written
from courtline.operators.solver import solve_by_products, solve_symmetric
from courtline.plans.box_scores import clean_lines, game_summary
from courtline.plans.games import final_games, team_sides
from courtline.sources import tables

PENALTY = 100.0
FULL_GAME = 48.0
LINES_PER_TASK = 250_000
# Off, Spark joins tables that are both dealt by season and team on further columns without dealing them again.
WHOLE_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def team_power_ratings(finals: DataFrame) -> DataFrame:
    """A rating per (season, team): its mean margin plus the mean rating of its opponents.

    Times its games, that is one equation per team over the numbers of its
    meetings with each other team. Teams linked by games form a group, in which
    the ratings sum to 0. Games without a season, a team or a score are left out.
    """
    played = finals.where("season is not null and home_team_id <> visitor_team_id and home_team_score is not null and visitor_team_score is not null")
    meetings = written(team_sides(played).groupBy("season", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("score") - F.col("opponent_score")).alias("margin")), "meetings")
    teams = written(meetings.groupBy("season", "team_id").agg(F.sum("games").alias("games"), F.sum("margin").alias("margin")), "teams")
    matrix = meetings.select("season", F.col("team_id").alias("i"), F.col("opponent_id").alias("j"), (-F.col("games")).cast("double").alias("value")) \
        .union(teams.select("season", "team_id", "team_id", F.col("games").cast("double")))
    ratings = solve_symmetric(matrix, teams.select("season", F.col("team_id").alias("i"), F.col("margin").alias("value")), "season")
    groups = linked_groups(meetings, "season", "team_id", "opponent_id").withColumnRenamed("node", "team_id")
    average = F.col("margin") / F.col("games")
    return teams.join(ratings.withColumnRenamed("i", "team_id"), ["season", "team_id"]).join(groups, ["season", "team_id"]).select(
        "season", "team_id", "group_id", "games", average.alias("avg_margin"), F.col("x").alias("rating"), (F.col("x") - average).alias("schedule_strength"))


def player_impact_ratings(lines: DataFrame, games: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """What each player of a season adds to the team's margin over a full game, and the season's home edge.

    Ridge regression of the home side's margin on the minutes of all players of
    a game, visitors counting negative. `lines` are clean lines, `games` game
    summaries. A player with no minutes at all is rated 0.

    The equations are never set up, as they would pair all players who met. Each
    step of the solver sums every game's lines and brings the sum back to them.
    Lines stay dealt by season and team, so only one sum per team and game moves.
    """
    known = games.where("home_team_id <> visitor_team_id and home_score is not null and visitor_score is not null").select(
        "game_id", "game_season", "home_team_id", "visitor_team_id", (F.col("home_score") - F.col("visitor_score")).cast("double").alias("margin"))
    sign = F.when(F.col("team_id") == F.col("home_team_id"), 1.0).when(F.col("team_id") == F.col("visitor_team_id"), -1.0)
    shares = lines.where("minutes is not null").select("game_id", "player_id", "team_id", "minutes").join(known, "game_id").withColumn("_sign", sign).where("_sign is not null")
    shares = written(shares.groupBy("game_season", "game_id", "home_team_id", "margin", "player_id").agg(
        F.min("team_id").cast("long").alias("team_id"), F.sum("minutes").alias("minutes"), F.sum(F.col("_sign") * F.col("minutes") / FULL_GAME).alias("share")), "shares")
    player = F.struct(F.col("player_id").isNull().alias("edge"), "player_id")
    edge = F.struct(F.lit(True).alias("edge"), F.lit(None).cast("long").alias("player_id"))
    entries = shares.select("game_season", "team_id", "game_id", player.alias("i"), "share", "margin").union(
        shares.select("game_season", "home_team_id", "game_id", edge, F.lit(1.0), "margin").distinct())
    right = written(entries.groupBy("game_season", "i").agg(F.sum(F.col("share") * F.col("margin")).alias("value")), "margins")
    solved = _solved(entries.drop("margin"), right, penalty, 1 + shares.count() // LINES_PER_TASK)
    players = shares.groupBy("game_season", "player_id").agg(F.count(F.lit(1)).alias("games"), F.sum("minutes").alias("minutes"))
    edges = solved.where("i.edge").select("game_season", F.col("x").alias("home_edge"))
    rated = solved.where("not i.edge").select("game_season", "i.player_id", F.col("x").alias("rating"))
    return players.join(rated, ["game_season", "player_id"]).join(edges, "game_season").select("game_season", "player_id", "games", "minutes", "rating", "home_edge")


def _solved(entries: DataFrame, right: DataFrame, penalty: float, tasks: int) -> DataFrame:
    """The ratings `game_season, i, x` for the lines `entries`.

    The lines are dealt to `tasks` tasks once and stay on the executors' disks. What
    they are joined with is dealt alike, so Spark does not move them again.
    """
    deal = lambda df: df.repartition(tasks, "game_season", "team_id")
    dealt = deal(entries).persist(StorageLevel.DISK_ONLY)
    members = written(dealt.select("game_season", "team_id", "i").distinct(), "members")

    def product(direction: DataFrame) -> DataFrame:
        ratings = deal(direction.join(members, ["game_season", "i"])).hint("shuffle_hash")
        by_team = dealt.join(ratings, ["game_season", "team_id", "i"]).groupBy("game_season", "team_id", "game_id").agg(F.sum(F.col("share") * F.col("_p")).alias("_s"))
        by_game = by_team.groupBy("game_season", "game_id").agg(F.sum("_s").alias("_s"), F.collect_list("team_id").alias("_teams"))
        sums = deal(by_game.select("game_season", "game_id", F.explode("_teams").alias("team_id"), "_s")).hint("shuffle_hash")
        return dealt.join(sums, ["game_season", "team_id", "game_id"]).groupBy("game_season", "i").agg(F.sum(F.col("share") * F.col("_s")).alias("_q"))

    spark = entries.sparkSession
    whole_keys = spark.conf.get(WHOLE_KEYS)
    try:
        spark.conf.set(WHOLE_KEYS, "false")
        return written(solve_by_products(product, right, "game_season", F.when(F.col("i.edge"), 0.0).otherwise(float(penalty))), "ratings")
    finally:
        spark.conf.set(WHOLE_KEYS, whole_keys)
        dealt.unpersist()


def run_team_power_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_power_ratings(final_games(tables.page_fetches(spark, base_dir, "games")))


def run_player_impact_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    box = tables.box_scores(spark, base_dir)
    return player_impact_ratings(clean_lines(box, []), game_summary(box))
