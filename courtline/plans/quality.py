"""Cross-source data-quality checks between game pages, player pages and box-score exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.materialize import checkpointed
from courtline.plans.box_scores import clean_lines
from courtline.plans.games import current_games
from courtline.sources import tables
from courtline.sources.pages import explode_records, usable_fetches


def score_reconciliation(finals: DataFrame, lines: DataFrame) -> DataFrame:
    """Final games whose reported scores differ from the points summed over their clean lines.

    Lines are summed per game first (one row per game), so the join with the
    final games is between two per-game tables. The games are written once, as
    both the sums and the report read them.
    """
    games = checkpointed(finals.select(F.col("id").alias("game_id"), "home_team_id", "visitor_team_id",
                                       F.col("home_team_score").alias("reported_home"),
                                       F.col("visitor_team_score").alias("reported_visitor")))
    per_team = lines.groupBy("game_id", "team_id").agg(
        F.sum("pts").alias("points"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("pts").isNull().cast("int")).alias("no_pts"))
    per_game = per_team.join(games.select("game_id", "home_team_id", "visitor_team_id"), "game_id").groupBy("game_id").agg(
        F.sum(F.when(F.col("team_id") == F.col("home_team_id"), F.col("points"))).alias("summed_home"),
        F.sum(F.when(F.col("team_id") == F.col("visitor_team_id"), F.col("points"))).alias("summed_visitor"),
        F.sum(F.when(F.col("team_id").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("lines_without_team"),
        F.sum("no_pts").cast("bigint").alias("lines_without_pts"),
    )
    # A side without any counted points sums to 0, so a game whose home lines all lack a team shows up.
    joined = games.join(per_game, "game_id").select(
        "game_id", "reported_home", F.coalesce("summed_home", F.lit(0.0)).alias("summed_home"),
        "reported_visitor", F.coalesce("summed_visitor", F.lit(0.0)).alias("summed_visitor"),
        "lines_without_team", "lines_without_pts")
    differs = ~F.col("summed_home").eqNullSafe(F.col("reported_home").cast("double")) \
        | ~F.col("summed_visitor").eqNullSafe(F.col("reported_visitor").cast("double"))
    return joined.filter(differs)


def known_ids(fetches: DataFrame, endpoint: str) -> DataFrame:
    """Distinct ids of the records in every usable fetch of an endpoint, any crawl."""
    return explode_records(usable_fetches(fetches, endpoint)).select(F.col("record.id").alias("id")) \
        .filter(F.col("id").isNotNull()).distinct()


def orphan_box_lines(box: DataFrame, game_fetches: DataFrame, player_fetches: DataFrame) -> DataFrame:
    """Box-score (id, game_id, player_id) whose game or player no landed page knows.

    The known ids are joined as distinct key tables; the join strategy is left
    to adaptive execution, which broadcasts them only when their measured size
    allows and otherwise shuffles both sides by key.
    """
    triples = box.select("id", "game_id", "player_id").distinct()
    games = known_ids(game_fetches, "games").select(F.col("id").alias("game_id"), F.lit(True).alias("_g"))
    people = known_ids(player_fetches, "players").select(F.col("id").alias("player_id"), F.lit(True).alias("_p"))
    flagged = triples.join(games, "game_id", "left").join(people, "player_id", "left").select(
        "id", "game_id", "player_id", F.col("_g").isNull().alias("missing_game"),
        F.col("_p").isNull().alias("missing_player"))
    return flagged.filter(F.col("missing_game") | F.col("missing_player"))


def games_without_lines(current: DataFrame, box: DataFrame) -> DataFrame:
    """Final games without box-score lines, and lined games without a final record."""
    finals = current.filter(F.col("status") == "Final").select(
        F.col("id").alias("game_id"), F.col("season").alias("final_season"), F.lit(True).alias("_final"))
    lined = box.groupBy("game_id").agg(F.count(F.lit(1)).alias("lines"), F.max("game_season").alias("line_season"))
    both = finals.join(lined, "game_id", "full_outer")
    kind = F.when(F.col("_final").isNotNull() & F.col("lines").isNull(), F.lit("no_lines")) \
        .when(F.col("_final").isNull() & F.col("lines").isNotNull(), F.lit("no_final_record"))
    return both.select(
        "game_id", F.coalesce("final_season", "line_season").alias("season"), kind.alias("kind"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    ).filter(F.col("kind").isNotNull())


def run_score_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    finals = current_games(tables.page_fetches(spark, base_dir, "games")).filter(F.col("status") == "Final")
    return score_reconciliation(finals, clean_lines(tables.box_scores(spark, base_dir)))


def run_orphan_box_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_box_lines(tables.box_scores(spark, base_dir), tables.page_fetches(spark, base_dir, "games"),
                            tables.page_fetches(spark, base_dir, "players"))


def run_games_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return games_without_lines(current_games(tables.page_fetches(spark, base_dir, "games")),
                               tables.box_scores(spark, base_dir))
