"""Pre-game player averages: each player's lines from strictly earlier dates.

For every game and every player in it, each of the 25 averaged columns is
the mean of that player's earlier lines (all games, repeated rows counted,
NULL and NaN skipped). Lines on the game's own date never count, including
the player's other lines that day.

Rather than join every game to the player's whole history, lines are dealt
once by player and month. Within a month, running sums over the earlier dates
follow from a window; the sums of a player's earlier months are added to them.
So even a player with a very long record is spread over tasks, and no
intermediate table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.calendar import parse_utc
from courtline.functions.numeric import clock_minutes, lenient_number, nan_to_null
from courtline.operators.joins import broadcast_if_small
from courtline.operators.materialize import written
from courtline.operators.running import month_bucket
from courtline.schemas import AVG25
from courtline.sources import tables

DEFAULT_GAME = 1050
# Lines of a task while sums are formed. They take some 50 columns there, so tasks as large as Spark makes them would sort on disk.
LINES_PER_TASK = 100_000


def averaged_values(box: DataFrame, cols: list[str] = AVG25, clock: bool = False) -> DataFrame:
    """game_id, player_id, game_date (timestamp) and the averaged columns, NaN as NULL.

    min is read leniently, so clock text is NULL; with `clock`, '34:12' counts as 34.2.
    """
    minutes = clock_minutes if clock else lenient_number
    values = []
    for c in cols:
        v = minutes("min") if c == "min" else F.col(c).cast("double")
        values.append(nan_to_null(v).alias(c))
    return box.select("game_id", "player_id", parse_utc("game_date").alias("game_date"), *values)


def prior_totals(values: DataFrame, cols: list[str] = AVG25, keep: list[str] | None = None) -> DataFrame:
    """Per (player_id, game_date, *keep): sums and non-null counts over the player's lines on earlier dates."""
    month = ["player_id", "_month"]
    dealt = values.filter(F.col("player_id").isNotNull() & F.col("game_date").isNotNull()) \
        .select("player_id", month_bucket("game_date").alias("_month"), "game_date", *(keep or []), *cols).filter("_month is not null") \
        .repartition(1 + values.count() // LINES_PER_TASK, *month)
    sums = {"prior_rows": F.count(F.lit(1))}
    for c in cols:
        sums |= {f"s_{c}": F.sum(c), f"n_{c}": F.count(c)}
    own = [total.alias(f"_{name}") for name, total in sums.items()]
    earlier_months = Window.partitionBy("player_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    earlier_dates = Window.partitionBy(*month).orderBy(F.unix_micros("game_date")).rangeBetween(Window.unboundedPreceding, -1)
    daily = dealt.groupBy(*month, "game_date", *(keep or [])).agg(*own)
    before = daily.groupBy(*month).agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in sums]).select(
        *month, *[F.sum(f"_{n}").over(earlier_months).alias(f"_m_{n}") for n in sums])
    within = daily.select(*month, "game_date", *(keep or []), *[F.sum(f"_{n}").over(earlier_dates).alias(f"_d_{n}") for n in sums])
    return within.join(before, month).select("player_id", "game_date", *(keep or []), *[
        (F.coalesce(f"_m_{n}", F.lit(0)) + F.coalesce(f"_d_{n}", F.lit(0))).alias(n) for n in sums])


def prior_averages(values: DataFrame, cols: list[str] = AVG25) -> DataFrame:
    """One row per (game_id, player_id) with earlier history: prior_rows and avg_<col> for each column.

    Where a player's lines of one game have several dates, the first one is the game's.
    """
    totals = prior_totals(values, cols, keep=["game_id"]).filter(F.col("prior_rows") > 0)
    moved = values.groupBy("game_id", "player_id").agg(F.min("game_date").alias("_first"), F.max("game_date").alias("_last")) \
        .filter("_first < _last").select(F.col("game_id").alias("_game"), F.col("player_id").alias("_player"), "_first")
    moved = broadcast_if_small(written(moved, "moved-games"))
    later = F.col("game_id").eqNullSafe(F.col("_game")) & (F.col("player_id") == F.col("_player")) & (F.col("game_date") > F.col("_first"))
    avgs = [F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}") / F.col(f"n_{c}")).alias(f"avg_{c}") for c in cols]
    return totals.join(moved, later, "left_anti").select(
        "game_id", "player_id", F.col("prior_rows").cast("bigint").alias("prior_rows"), *avgs)


def game_prior_average_matrix(box: DataFrame) -> DataFrame:
    """Per game: its players with history (ascending), their 25-average vectors, and the home-win label.

    A game's matrix holds one vector per player of that game, so its size is
    bounded by the roster, never by the history.
    """
    values = averaged_values(box)
    averages = prior_averages(values)
    vector = F.array(*[F.col(f"avg_{c}") for c in AVG25])
    stacked = averages.groupBy("game_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("player_id"), vector.alias("v")))).alias("_m"))
    games = box.groupBy("game_id").agg(
        F.min("game_date").alias("game_date"),
        F.max("game_home_team_score").alias("_home"),
        F.max("game_visitor_team_score").alias("_visitor"),
    )
    empty_ids = F.array().cast("array<bigint>")
    empty_vectors = F.array().cast("array<array<double>>")
    return games.join(stacked, "game_id", "left").select(
        "game_id", parse_utc("game_date").alias("game_date"),
        F.coalesce(F.transform("_m", lambda e: e["player_id"]), empty_ids).alias("player_ids"),
        F.coalesce(F.transform("_m", lambda e: e["v"]), empty_vectors).alias("averages"),
        F.coalesce(F.col("_home") > F.col("_visitor"), F.lit(False)).alias("home_win"),
    )


def game_roster(box: DataFrame, game_id: int) -> DataFrame:
    """The chosen game's players and its date; an unknown id gives no rows."""
    return box.filter(F.col("game_id") == F.lit(game_id)).groupBy("player_id").agg(
        F.min(parse_utc("game_date")).alias("target_date"))


def player_history_before_game(box: DataFrame, game_id: int) -> DataFrame:
    """Every landed line of the chosen game's players dated strictly before that game (repeats kept)."""
    roster = game_roster(box, game_id)
    lines = box.select("id", "game_id", "player_id", parse_utc("game_date").alias("game_date"), "pts", "min",
                       "source_file")
    return lines.join(roster, "player_id").filter(F.col("game_date") < F.col("target_date")).select(
        "id", "game_id", "player_id", "game_date", "pts", "min", "source_file")


SINGLE_GAME_COLUMNS = ["pts", "min", "reb", "ast", "id"]


def single_game_prior_averages(box: DataFrame, game_id: int) -> DataFrame:
    """Prior averages of one game's players, computed from their history only."""
    values = averaged_values(box, SINGLE_GAME_COLUMNS)
    roster = game_roster(box, game_id)
    history = values.join(roster, "player_id").filter(F.col("game_date") < F.col("target_date"))
    out = history.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("prior_rows"), *[F.avg(c).alias(f"avg_{c}") for c in SINGLE_GAME_COLUMNS])
    return out.select(F.lit(game_id).cast("bigint").alias("game_id"), "player_id", "prior_rows",
                      "avg_pts", "avg_min", "avg_reb", "avg_ast", "avg_id")


# ---------------------------------------------------------------- entries

def run_prior_averages_all_games(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = prior_averages(averaged_values(tables.box_scores(spark, base_dir)))
    if out_dir:
        out.write.mode("errorifexists").parquet(f"{out_dir}/prior_averages")
    return out


def run_game_prior_average_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return game_prior_average_matrix(tables.box_scores(spark, base_dir))


def run_single_game_prior_averages(spark: SparkSession, base_dir: str, game_id: int = DEFAULT_GAME) -> DataFrame:
    return single_game_prior_averages(tables.box_scores(spark, base_dir), game_id)


def run_player_history_before_game(spark: SparkSession, base_dir: str, game_id: int = DEFAULT_GAME) -> DataFrame:
    return player_history_before_game(tables.box_scores(spark, base_dir), game_id)
