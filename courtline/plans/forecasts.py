"""Forecasts of games and player points from what was known before each game.

Both models see only clean lines of strictly earlier dates. The last fifth of
the games or lines is held out: the models learn from the rest and are judged
on it. With `out_dir`, the parameters (scaler included), the forecasts and a
report that compares the model with a constant forecast are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.linear import LinearModel, fit_logistic, fit_ridge
from courtline.operators.materialize import written
from courtline.operators.split import latest_cut
from courtline.plans.box_scores import clean_lines, game_summary
from courtline.plans.history import prior_totals
from courtline.schemas import BOX19
from courtline.sources import tables

MEASURES = [c for c in BOX19 if c != "min"]
HOLD_OUT = 0.2
PLAYER_MEANS = ["pts", "reb", "ast", "minutes", "fga", "fta", "turnover"]


def _held_out(rows: DataFrame, key: str) -> Column:
    cut = latest_cut(rows, "game_date", key, HOLD_OUT)
    if cut is None:
        return F.lit(False)
    day, first = F.lit(cut[0]), F.lit(cut[1])
    return (F.col("game_date") > day) | ((F.col("game_date") == day) & (F.col(key) >= first))


def _earlier_means(lines: DataFrame, measures: list[str], keep: list[str] | None = None) -> DataFrame:
    """`player_id, game_date, *keep, prior_rows` and the player's means over earlier dates, for each of their dates with earlier lines."""
    keep = keep or []
    totals = prior_totals(lines.select("player_id", "game_date", *keep, *measures), measures, keep).where("prior_rows > 0")
    return totals.select("player_id", "game_date", *keep, F.col("prior_rows").cast("long").alias("prior_rows"),
                         *[F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}") / F.col(f"n_{c}")).alias(f"prior_{c}") for c in measures])


def save_linear_model(spark: SparkSession, model: LinearModel, out_dir: str) -> None:
    spark.createDataFrame(model.parameters(), "feature string, mean double, scale double, weight double").write.mode("errorifexists").parquet(f"{out_dir}/model")


def load_linear_model(spark: SparkSession, out_dir: str) -> LinearModel:
    return LinearModel.from_parameters([tuple(r) for r in spark.read.parquet(f"{out_dir}/model").collect()])


def _save(spark: SparkSession, out_dir: str | None, model: LinearModel, forecasts: DataFrame, report: list[Column]) -> DataFrame:
    if not out_dir:
        return forecasts
    save_linear_model(spark, model, out_dir)
    forecasts.write.mode("errorifexists").parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    forecasts.agg(*report).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return forecasts


# ---------------------------------------------------------------- games

def game_features(lines: DataFrame, games: DataFrame) -> DataFrame:
    """`game_id, game_date, home_win` and, for both sides, the averages of its players' earlier means.

    Games in which a side has no player with an earlier line are left out.
    `lines` are clean lines with `MEASURES`; lines of neither side are ignored.
    """
    measures = [*MEASURES, "minutes"]
    known = games.select("game_id", "game_date", "home_team_id", "visitor_team_id", "home_win")
    side = F.when(F.col("team_id") == F.col("home_team_id"), "home").when(F.col("team_id") == F.col("visitor_team_id"), "visitor")
    means = _earlier_means(lines, measures, ["game_id", "team_id"]).withColumnRenamed("game_date", "_date").join(known, "game_id") \
        .where("_date = game_date").withColumn("_side", side).where("_side is not null")
    side = {s: F.col("_side") == s for s in ("home", "visitor")}
    out = means.groupBy("game_id", "game_date", "home_win").agg(
        *[F.count(F.when(own, 1)).alias(f"_{s}") for s, own in side.items()],
        *[F.avg(F.when(own, F.col(f"prior_{c}"))).alias(f"{s}_{c}") for s, own in side.items() for c in measures])
    return out.where("_home > 0 and _visitor > 0").drop("_home", "_visitor")


def forecast_games(rows: DataFrame) -> tuple[LinearModel, DataFrame, float]:
    """The fitted model, the held-out games with `home_win_probability`, and the home-win rate of the others."""
    rows = written(rows, "game-features")
    held_out = _held_out(rows, "game_id")
    features = [c for c in rows.columns if c not in ("game_id", "game_date", "home_win")]
    learned = rows.where(~held_out)
    model = fit_logistic(learned, features, "home_win")
    rate = learned.agg(F.avg(F.col("home_win").cast("double"))).first()[0]
    probability = 1 / (1 + F.exp(-model.score()))
    return model, rows.where(held_out).select("game_id", "game_date", "home_win", probability.alias("home_win_probability")), rate


def _log_loss(probability: Column) -> Column:
    p = F.least(F.greatest(probability, F.lit(1e-12)), F.lit(1 - 1e-12))
    return -F.avg(F.log(F.when(F.col("home_win"), p).otherwise(1 - p)))


def run_game_outcome_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    box = tables.box_scores(spark, base_dir)
    model, forecasts, rate = forecast_games(game_features(written(clean_lines(box, MEASURES), "clean-lines"), game_summary(box)))
    constant, right = F.lit(0.5 if rate is None else rate), lambda p: F.avg((F.col("home_win") == (p >= 0.5)).cast("double"))
    return _save(spark, out_dir, model, forecasts, [
        F.count(F.lit(1)).alias("games"), right(F.col("home_win_probability")).alias("accuracy"), _log_loss(F.col("home_win_probability")).alias("log_loss"),
        right(constant).alias("constant_accuracy"), _log_loss(constant).alias("constant_log_loss")])


# ---------------------------------------------------------------- player points

def forecast_points(lines: DataFrame) -> tuple[LinearModel, DataFrame, float]:
    """The fitted model, the held-out lines with `predicted_pts`, and the mean points of the others.

    `lines` are clean lines with `PLAYER_MEANS`. A line takes part if it has
    points and its player an earlier line.
    """
    known = lines.where("pts is not null").select("id", "player_id", "game_date", "pts")
    rows = written(known.join(_earlier_means(lines, PLAYER_MEANS), ["player_id", "game_date"]), "point-features")
    held_out = _held_out(rows, "id")
    learned = rows.where(~held_out)
    model = fit_ridge(learned, ["prior_rows", *[f"prior_{c}" for c in PLAYER_MEANS]], "pts")
    mean = learned.agg(F.avg("pts")).first()[0]
    return model, rows.where(held_out).select(
        "id", "player_id", "game_date", F.col("prior_rows").alias("prior_lines"), F.col("prior_pts").alias("prior_pts_avg"), "pts", model.score().alias("predicted_pts")), mean


def run_player_points_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = clean_lines(tables.box_scores(spark, base_dir), [c for c in PLAYER_MEANS if c != "minutes"])
    model, forecasts, mean = forecast_points(written(lines, "clean-lines"))
    error = lambda x: F.avg((F.col("pts") - x) ** 2)
    return _save(spark, out_dir, model, forecasts, [
        F.count(F.lit(1)).alias("lines"), error(F.col("predicted_pts")).alias("mean_squared_error"), error(F.lit(mean)).alias("constant_mean_squared_error")])
