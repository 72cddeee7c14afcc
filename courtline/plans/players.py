"""Player and roster reports over the clean box-score lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.names import first_token, name_tokens, second_token
from courtline.plans.box_scores import clean_lines
from courtline.sources import tables


def _ratio_over_complete(num: str, den: str, extra: list[str] | None = None) -> tuple[Column, Column]:
    """Sums of `num` and `den` over lines where all of num, den (and `extra`) are present."""
    cols = [num, den, *(extra or [])]
    complete = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        complete = complete & F.col(c).isNotNull()
    return F.sum(F.when(complete, F.col(num))), F.sum(F.when(complete, F.col(den)))


def player_season_averages(lines: DataFrame) -> DataFrame:
    fgm, fga = _ratio_over_complete("fgm", "fga")
    fg3m, fg3a = _ratio_over_complete("fg3m", "fg3a")
    ftm, fta = _ratio_over_complete("ftm", "fta")
    ts_ok = F.col("pts").isNotNull() & F.col("fga").isNotNull() & F.col("fta").isNotNull()
    out = lines.groupBy("player_id", "game_season").agg(
        F.countDistinct("game_id").alias("games"),
        F.avg("pts").alias("pts_avg"), F.avg("reb").alias("reb_avg"), F.avg("ast").alias("ast_avg"),
        F.avg("minutes").alias("minutes_avg"),
        fgm.alias("_fgm"), fga.alias("_fga"), fg3m.alias("_fg3m"), fg3a.alias("_fg3a"),
        ftm.alias("_ftm"), fta.alias("_fta"),
        F.sum(F.when(ts_ok, F.col("pts"))).alias("_ts_pts"),
        F.sum(F.when(ts_ok, F.col("fga") + 0.44 * F.col("fta"))).alias("_ts_att"),
    )

    def share(n: str, d: str) -> Column:
        return F.when(F.col(d) != 0, F.col(n) / F.col(d))

    return out.select(
        "player_id", "game_season", "games", "pts_avg", "reb_avg", "ast_avg", "minutes_avg",
        share("_fgm", "_fga").alias("fg_pct"), share("_fg3m", "_fg3a").alias("fg3_pct"),
        share("_ftm", "_fta").alias("ft_pct"),
        F.when(F.col("_ts_att") != 0, F.col("_ts_pts") / (2 * F.col("_ts_att"))).alias("true_shooting"),
    )


def player_career_totals(lines: DataFrame) -> DataFrame:
    """Career totals, distinct seasons and games counted by a cascade of groupings, each combining map-side."""
    per_game = lines.groupBy("player_id", "game_season", "game_id").agg(
        F.sum("pts").alias("pts"), F.sum("reb").alias("reb"), F.sum("ast").alias("ast"),
        F.max("pts").alias("high"), F.min("game_date").alias("first"), F.max("game_date").alias("last"))
    per_season = per_game.groupBy("player_id", "game_season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("pts").alias("pts"), F.sum("reb").alias("reb"),
        F.sum("ast").alias("ast"), F.max("high").alias("high"), F.min("first").alias("first"),
        F.max("last").alias("last"))
    return per_season.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("seasons"), F.sum("games").alias("games"),
        F.sum("pts").alias("pts_total"), F.sum("reb").alias("reb_total"), F.sum("ast").alias("ast_total"),
        F.max("high").alias("career_high_pts"), F.min("first").alias("first_game_date"),
        F.max("last").alias("last_game_date"))


def top_scorers_per_season(averages: DataFrame, top: int = 10, min_games: int = 20) -> DataFrame:
    """The `top` scorers by points per game of each season among players with `min_games` games.

    A rank filter over a window: Spark applies the per-season limit before the
    shuffle, so only `top` rows per season and task move.
    """
    w = Window.partitionBy("game_season").orderBy(F.col("pts_avg").desc(), F.col("player_id").asc())
    return (
        averages.filter((F.col("games") >= min_games) & F.col("pts_avg").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("game_season", "rank", "player_id", "games", "pts_avg")
    )


def player_double_doubles(lines: DataFrame) -> DataFrame:
    at_ten = sum(F.coalesce((F.col(c) >= 10).cast("int"), F.lit(0)) for c in ["pts", "reb", "ast", "stl", "blk"])
    return lines.withColumn("_cats", at_ten).groupBy("player_id", "game_season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("_cats") >= 2).cast("int")).cast("bigint").alias("double_doubles"),
        F.sum((F.col("_cats") >= 3).cast("int")).cast("bigint").alias("triple_doubles"),
    )


def player_game_log(lines: DataFrame) -> DataFrame:
    home = F.col("team_id") == F.col("game_home_team_id")
    away = F.col("team_id") == F.col("game_visitor_team_id")
    known = F.col("team_id").isNotNull() & (home | away)

    def side(home_value: str, away_value: str) -> Column:
        return F.when(known & home, F.col(home_value)).when(known & away, F.col(away_value))

    team_score = side("game_home_team_score", "game_visitor_team_score")
    opp_score = side("game_visitor_team_score", "game_home_team_score")
    return lines.select(
        "id", "game_id", "player_id", "team_id",
        F.when(known, home).alias("is_home"),
        side("game_visitor_team_id", "game_home_team_id").alias("opponent_team_id"),
        team_score.alias("team_score"), opp_score.alias("opponent_score"),
        F.when(known, team_score > opp_score).alias("won"),
        "pts", "minutes",
    )


def team_season_rosters(lines: DataFrame) -> DataFrame:
    """Players per team and season; a roster is bounded by the sport, so it is collected as one array."""
    return lines.filter(F.col("team_id").isNotNull()).groupBy("team_id", "game_season").agg(
        F.array_sort(F.collect_set("player_id")).alias("roster"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("game_id").alias("games"),
    ).select("team_id", "game_season", F.size("roster").cast("bigint").alias("players"), "lines", "games", "roster")


def name_request_matches(requests: DataFrame, box: DataFrame) -> DataFrame:
    """Resolve each request's first two name tokens to players with exactly those first and last names.

    Lines are first counted per (first name, last name, player), which is at
    most one row per player spelling; requests are then joined to that count
    table on the two tokens.
    """
    tokens = requests.select("request_id", name_tokens("player_name").alias("_t")).select(
        "request_id", first_token(F.col("_t")).alias("first"), second_token(F.col("_t")).alias("last"))
    tokens = tokens.filter(F.col("first").isNotNull() & F.col("last").isNotNull())
    spelled = box.groupBy(
        F.col("player_first_name").alias("first"), F.col("player_last_name").alias("last"), "player_id"
    ).agg(F.count(F.lit(1)).alias("lines"))
    return tokens.join(spelled, ["first", "last"]).groupBy("request_id", "player_id").agg(
        F.sum("lines").cast("bigint").alias("lines"))


# ---------------------------------------------------------------- entries

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_lines(tables.box_scores(spark, base_dir))


def run_player_season_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_season_averages(_lines(spark, base_dir))


def run_player_career_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_career_totals(_lines(spark, base_dir))


def run_top_scorers_per_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_scorers_per_season(player_season_averages(_lines(spark, base_dir)))


def run_player_double_doubles(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_double_doubles(_lines(spark, base_dir))


def run_player_game_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_game_log(_lines(spark, base_dir))


def run_team_season_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_season_rosters(_lines(spark, base_dir))


def run_name_request_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_request_matches(tables.name_requests(spark, base_dir), tables.box_scores(spark, base_dir))
