"""Player-statistic models: standardization, the exact split, the regressor and its predictions.

The regressor predicts a line's (per-file scaled) points from 19 box-score
measures, z-scored with parameters fitted over all rows; points is one of
its own features, as in the draft model it rebuilds. A fixed number of tasks
trains it together (`operators.mlp`); the prepared rows are written once to the
shared folder, so each epoch re-reads a table instead of recomputing the
cleaning, and a lost executor only re-reads its files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.names import first_token, name_tokens, second_token
from courtline.operators import mlp
from courtline.operators.joins import broadcast_if_small
from courtline.operators.materialize import written
from courtline.operators.scaling import apply_standard, fit_standard
from courtline.operators.split import CONTENT, PLACE, exact_split, find_cut, row_identity, seeded_key, side_column
from courtline.plans.box_scores import normalize_per_file
from courtline.plans.games import current_games
from courtline.plans.team_form import team_form_features
from courtline.schemas import BOX19
from courtline.sources import tables

IDENTITY = CONTENT + PLACE
TARGET = "pts"
TEAM_FEATURES = [
    "home_seasonal_win_percentage", "visitor_seasonal_win_percentage", "home_in_playoff_hunt",
    "visitor_in_playoff_hunt", "is_playoff", "late_season_weight", "late_playoff_weight",
]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("n_rows", T.LongType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("train_loss", T.DoubleType()),
    T.StructField("test_mse", T.DoubleType()), T.StructField("baseline_mse", T.DoubleType()),
])


def normalized_rows(box: DataFrame, keep: list[str] | None = None, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per-file normalized rows with their identity (content, export file name, row index) and non-null points."""
    extra = IDENTITY + (keep or [])
    return normalize_per_file(row_identity(box), keep=extra, only=only).filter(F.col(TARGET).isNotNull())


# ---------------------------------------------------------------- standardization and split

def zscore_box_features(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standardize the 19 measures; returns (rows: id, source_file, 19 measures; fitted parameters)."""
    params = fit_standard(normalized, BOX19)
    return apply_standard(normalized, params, BOX19).select("id", "source_file", *BOX19), params


def train_test_split(normalized: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    return exact_split(normalized, CONTENT, seed, test_fraction, ties=PLACE).select("id", "source_file", "side")


# ---------------------------------------------------------------- training

@dataclass
class TrainedModel:
    state: mlp.MLPState
    scaler: DataFrame | None
    features: list[str]
    losses: list[float]
    summary: DataFrame
    test_rows: DataFrame


def fit_regressor(spark: SparkSession, rows: DataFrame, features: list[str], standardize: list[str] | None = None,
                  seed: int = 42, epochs: int = 10, hidden: int = 64, batch: int = 64, lr: float = 1e-3,
                  workers: int = mlp.WORKERS, fit_scaler_on_train: bool = False) -> TrainedModel:
    """Write the rows once, z-score `standardize`, split 80/20, train, score and summarize.

    The scaler is fitted over all rows by default, as the draft model did;
    `fit_scaler_on_train` fits it on the training side only, so the test rows
    stay unseen. `rows` carries the feature columns, the target and the
    identity columns. Everything after the first write reads the written
    table, so the cleaning that produced `rows` runs once.
    """
    table = written(rows.select(*features, F.col(TARGET).cast("double").alias("target"), "id", "source_file", *IDENTITY), "prepared")
    cut = find_cut(table, CONTENT, seed, ties=PLACE)
    side = side_column(table, cut, CONTENT, seed, ties=PLACE)
    fit_rows = table.filter(side == "train") if fit_scaler_on_train else table
    scaler = fit_standard(fit_rows, standardize) if standardize else None
    if scaler is not None:
        scaler = spark.createDataFrame(scaler.collect(), scaler.schema)
    sided = table.withColumn("side", side)
    scaled = (apply_standard(sided, scaler, standardize) if standardize else sided).select(
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        "target", seeded_key(IDENTITY, seed).alias("key"), "id", "source_file", *IDENTITY, "side")
    train, test = [scaled.filter(F.col("side") == name).drop("side") for name in ("train", "test")]
    n_train, n_test = cut.n - cut.n_test, cut.n_test
    state, losses = mlp.train_rows(train, len(features), hidden, epochs, batch, lr, seed, workers)
    train_mean = train.agg(F.avg("target")).first()[0]
    scored = written(test.select("id", "source_file", *IDENTITY, "target", mlp.predict_column(state)("features").alias("prediction")), "scored")
    errors = scored.agg(
        F.avg(F.pow(F.col("target") - F.col("prediction"), 2)).alias("test_mse"),
        F.avg(F.pow(F.col("target") - F.lit(train_mean), 2)).alias("baseline_mse"),
    ).first()
    summary = spark.createDataFrame(
        [(n_train + n_test, n_train, n_test, losses[-1] if losses else None, errors["test_mse"], errors["baseline_mse"])],
        SUMMARY_SCHEMA)
    return TrainedModel(state, scaler, features, losses, summary, scored)


def player_stat_model(spark: SparkSession, box: DataFrame, seed: int = 42, epochs: int = 10,
                      include_target_feature: bool = True, fit_scaler_on_train: bool = False) -> TrainedModel:
    """The points regressor on 19 z-scored measures (target: the per-file scaled points, kept unscaled).

    Points is one of the 19 features by default; `include_target_feature=False`
    drops it, leaving 18 features that do not contain the answer.
    """
    features = BOX19 if include_target_feature else [c for c in BOX19 if c != TARGET]
    return fit_regressor(spark, normalized_rows(box), features, standardize=features, seed=seed, epochs=epochs,
                         fit_scaler_on_train=fit_scaler_on_train)


def save_model(spark: SparkSession, model: TrainedModel, out_dir: str) -> None:
    """Write the per-epoch losses, the parameters with the fitted scaler, and the scored test rows."""
    spark.createDataFrame(list(enumerate(model.losses, start=1)), "epoch int, loss double") \
        .write.mode("errorifexists").parquet(f"{out_dir}/epoch_loss")
    spark.createDataFrame(mlp.state_to_rows(model.state), "kind string, idx int, value double") \
        .write.mode("errorifexists").parquet(f"{out_dir}/model/parameters")
    if model.scaler is not None:
        model.scaler.write.mode("errorifexists").parquet(f"{out_dir}/model/scaler")
    model.test_rows.write.mode("errorifexists").parquet(f"{out_dir}/scored_test_rows")


def load_model(spark: SparkSession, out_dir: str) -> tuple[mlp.MLPState, DataFrame]:
    """The model and scaler that `run_player_stat_regression` saved under `out_dir`."""
    rows = [(r["kind"], r["idx"], r["value"]) for r in spark.read.parquet(f"{out_dir}/model/parameters").collect()]
    return mlp.state_from_rows(rows), spark.read.parquet(f"{out_dir}/model/scaler")


# ---------------------------------------------------------------- prediction by name

def requested_names(requests: DataFrame) -> DataFrame:
    """request_id and the first two words of the requested name; names of fewer words ask for nobody."""
    tokens = requests.select("request_id", name_tokens("player_name").alias("_t")).select(
        "request_id", first_token(F.col("_t")).alias("first_token"), second_token(F.col("_t")).alias("last_token"))
    return tokens.filter(F.col("first_token").isNotNull() & F.col("last_token").isNotNull())


def requested_lines(requests: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A filter for the landed lines of the players asked for, so that only these are scaled."""
    names = broadcast_if_small(requested_names(requests).select(
        F.col("first_token").alias("player_first_name"), F.col("last_token").alias("player_last_name")).distinct())
    return lambda lines: lines.join(names, ["player_first_name", "player_last_name"], "left_semi")


def line_predictions(requests: DataFrame, normalized: DataFrame, state: mlp.MLPState, scaler: DataFrame,
                     features: list[str] = BOX19) -> DataFrame:
    """Predict for every line of each requested player; `pts` is the line's own scaled points.

    One row per distinct requested name and matching line, repeated lines
    included; `requests` counts the requests for that name.
    """
    names = requested_names(requests).groupBy("first_token", "last_token").agg(F.count(F.lit(1)).alias("requests"))
    lines = normalized.withColumnsRenamed({"player_first_name": "first_token", "player_last_name": "last_token"}) \
        .withColumn("_pts", F.col(TARGET)).join(broadcast_if_small(names), ["first_token", "last_token"])
    vector = F.array(*[F.col(c).cast("double") for c in features])
    return apply_standard(lines, scaler, features).select(
        "first_token", "last_token", "requests", "id", "source_file", F.col("_pts").alias("pts"),
        mlp.predict_column(state)(vector).alias("prediction"))


def prediction_by_name(requests: DataFrame, normalized: DataFrame, state: mlp.MLPState, scaler: DataFrame,
                       features: list[str] = BOX19) -> DataFrame:
    """Predict for the first (smallest id) line of each requested player name.

    Names are deduplicated before the join, so a name requested many times is
    matched and scored once; requests then pick up their name's result.
    """
    tokens = requested_names(requests)
    names = tokens.select("first_token", "last_token").distinct()
    lines = normalized.select(F.col("player_first_name").alias("first_token"),
                              F.col("player_last_name").alias("last_token"), "id", "source_file", *IDENTITY, *features)
    per_name = lines.join(broadcast_if_small(names), ["first_token", "last_token"]).groupBy("first_token", "last_token").agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.min_by(F.struct(*features), F.struct("id", "source_file", *IDENTITY)).alias("_x"),
        F.min("id").alias("first_line_id"),
    )
    chosen = per_name.select("first_token", "last_token", "matched_rows", "first_line_id",
                             *[F.col(f"_x.{c}").alias(c) for c in features])
    scaled = apply_standard(chosen, scaler, features)
    vector = F.array(*[F.col(c).cast("double") for c in features])
    scored = scaled.withColumn("prediction", mlp.predict_column(state)(vector))
    return tokens.join(scored.select("first_token", "last_token", "matched_rows", "first_line_id", "prediction"),
                       ["first_token", "last_token"]).select(
        "request_id", "first_token", "last_token", "matched_rows", "first_line_id", "prediction")


# ---------------------------------------------------------------- team-joined model

def team_joined_rows(box: DataFrame, current: DataFrame, teams: DataFrame) -> DataFrame:
    """Normalized lines of home-side players joined to their own game's team form features.

    The draft joined every line to every home game of the player's team; here
    a line meets the features of the game it was played in, a one-to-one join
    on (game_id, team_id), so the training set grows with the lines only.
    """
    lines = normalized_rows(box, keep=["team_id"])
    form = team_form_features(current, teams).select(
        F.col("id").alias("game_id"), F.col("home_team_id").alias("team_id"),
        *[F.col(c).cast("double").alias(c) for c in TEAM_FEATURES])
    return lines.join(form, ["game_id", "team_id"])


def team_joined_model(spark: SparkSession, box: DataFrame, current: DataFrame, teams: DataFrame,
                      seed: int = 42, epochs: int = 10) -> TrainedModel:
    rows = team_joined_rows(box, current, teams)
    return fit_regressor(spark, rows, BOX19 + TEAM_FEATURES, seed=seed, epochs=epochs)


# ---------------------------------------------------------------- entries

def run_zscore_box_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    rows, params = zscore_box_features(normalize_per_file(tables.box_scores(spark, base_dir)))
    if out_dir:
        params.write.mode("errorifexists").parquet(f"{out_dir}/zscore_parameters")
    return rows


def run_train_test_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return train_test_split(normalized_rows(tables.box_scores(spark, base_dir)), seed)


def run_player_stat_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    model = player_stat_model(spark, tables.box_scores(spark, base_dir))
    if out_dir:
        save_model(spark, model, out_dir)
    return model.summary


def run_player_prediction_by_name(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    state, scaler = load_model(spark, model_dir)
    requests = tables.name_requests(spark, base_dir)
    normalized = normalized_rows(tables.box_scores(spark, base_dir), keep=["player_first_name", "player_last_name"], only=requested_lines(requests))
    return prediction_by_name(requests, normalized, state, scaler)


def run_player_line_predictions(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    state, scaler = load_model(spark, model_dir)
    requests = tables.name_requests(spark, base_dir)
    normalized = normalize_per_file(tables.box_scores(spark, base_dir), keep=["player_first_name", "player_last_name"], only=requested_lines(requests))
    return line_predictions(requests, normalized, state, scaler)


def run_team_joined_stat_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    current = current_games(tables.page_fetches(spark, base_dir, "games"))
    return team_joined_model(spark, tables.box_scores(spark, base_dir), current, tables.team_list(spark, base_dir)).summary
