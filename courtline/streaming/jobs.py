"""Streaming jobs over landed page fetches.

Each `start_*` function starts a streaming query that reads fetch files from
a landing folder and keeps the latest version of every page, record or game
as its state. The matching `*_table` functions read the state of the last
committed batch and compute their table from it.

The state is in Spark's RocksDB store: on the executors' disks while a query
runs, with every commit saved under `<out_dir>/_checkpoints/<name>`. A query
stopped at any point, or one that lost an executor, resumes from there, and a
batch that is repeated counts once. Reading costs as much as there are keys,
however many batches have run. Keys never expire, since any page may be
fetched again.

* box-score pages by (crawl_id, page): the latest usable fetch of each;
* box-score records by id, with team points per game and pre-game averages;
* game records by id, with season standings;
* page coverage of every crawl of the three endpoints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.calendar import parse_utc
from courtline.functions.numeric import lenient_number, nan_to_null
from courtline.plans.games import season_standings
from courtline.plans.history import prior_averages
from courtline.plans.ingest import coverage_from_page_stats, flat_game_records, page_stats
from courtline.sources.pages import explode_records, parse_fetches

FETCH_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("crawl_id", T.LongType()),
    T.StructField("page", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
])
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
GAME_COLUMNS = ["date", "season", "status", "home_team_id", "visitor_team_id", "home_team_score", "visitor_team_score", "postseason"]


def fetch_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(grouped: DataFrame, name: str, out_dir: str, available_now: bool) -> StreamingQuery:
    """Run an aggregation for its state alone; the rows of each batch need no sink."""
    for key, value in STATE_STORE.items():
        grouped.sparkSession.conf.set(key, value)
    writer = grouped.writeStream.format("noop").outputMode("update").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _state(spark: SparkSession, name: str, out_dir: str, columns: list[str]) -> DataFrame:
    """Keys, then aggregates in the order the query states them, as of the last committed batch."""
    return spark.read.format("statestore").load(f"{out_dir}/_checkpoints/{name}").select("key.*", "value.*").toDF(*columns)


# ---------------------------------------------------------------- box-score pages by page

def start_box_score_pages(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep, per (crawl_id, page), the records of its latest usable fetch (latest fetched_at, then fetch_id)."""
    usable = parse_fetches(fetch_stream(spark, landing_dir, max_files_per_trigger), "stats").filter("usable")
    records = F.transform("data", lambda r: F.struct(
        r["id"].alias("id"), r["game"]["id"].alias("game_id"), r["player"]["id"].alias("player_id"),
        r["pts"].alias("pts"), r["min"].alias("min")))
    latest = usable.groupBy("crawl_id", "page").agg(F.max(F.struct("fetched_at", "fetch_id", records.alias("data"))))
    return _start(latest, "box_score_pages", out_dir, available_now)


def box_score_pages_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per record of the latest usable fetch of every page."""
    pages = _state(spark, "box_score_pages", out_dir, ["crawl_id", "page", "latest"]).select("crawl_id", "page", "latest.*")
    return explode_records(pages, keep=["crawl_id", "page", "fetch_id"]).select("crawl_id", "page", "pos", "fetch_id", "record.*")


# ---------------------------------------------------------------- box-score records by id

def start_box_score_records(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the latest version of every box-score record (latest fetch, then later place in it) and count its versions."""
    usable = parse_fetches(fetch_stream(spark, landing_dir, max_files_per_trigger), "stats").filter("usable")
    records = explode_records(usable, keep=["fetch_id", "fetched_at"])
    version = F.struct(
        "fetched_at", "fetch_id", "pos", F.col("record.game.id").alias("game_id"), F.col("record.player.id").alias("player_id"),
        F.col("record.team.id").alias("team_id"), parse_utc(F.col("record.game.date")).alias("game_date"),
        *[f"record.{c}" for c in ("pts", "reb", "ast", "min")])
    latest = records.groupBy(F.col("record.id").alias("id")).agg(F.max(version), F.count(F.lit(1)))
    return _start(latest, "box_score_records", out_dir, available_now)


def current_lines_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of every record, with the columns that the derived tables use."""
    return _state(spark, "box_score_records", out_dir, ["id", "latest", "versions"]) \
        .select("id", "latest.*", "versions").drop("fetched_at", "pos")


def box_score_records_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_lines_table(spark, out_dir).select(
        "id", "fetch_id", "game_id", "player_id", "team_id", "pts", "min", "versions")


def team_points(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("team_id").isNotNull()).groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("pts").alias("points"), F.countDistinct("player_id").alias("players"))


def team_points_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Points per game and team; a record that was fetched again counts with its latest values alone."""
    return team_points(current_lines_table(spark, out_dir))


def stream_prior_averages(lines: DataFrame) -> DataFrame:
    values = lines.select("game_id", "player_id", "game_date",
                          nan_to_null("pts").alias("pts"), nan_to_null("reb").alias("reb"),
                          nan_to_null("ast").alias("ast"), lenient_number("min").alias("min"))
    return prior_averages(values, ["pts", "reb", "ast", "min"]).select(
        "game_id", "player_id", "prior_rows", "avg_pts", "avg_reb", "avg_ast", "avg_min")


def prior_averages_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pre-game averages; a line that arrived late counts for every later game of its player."""
    return stream_prior_averages(current_lines_table(spark, out_dir))


# ---------------------------------------------------------------- games and standings

def start_game_records(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the current record of every game (latest fetch, then later place in it) and count its records."""
    usable = parse_fetches(fetch_stream(spark, landing_dir, max_files_per_trigger), "games").filter("usable")
    flat = flat_game_records(explode_records(usable, keep=["crawl_id", "page", "fetch_id", "fetched_at"]))
    latest = flat.groupBy("id").agg(F.max(F.struct("fetched_at", "fetch_id", "pos", *GAME_COLUMNS)), F.count(F.lit(1)))
    return _start(latest, "game_records", out_dir, available_now)


def current_games_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _state(spark, "game_records", out_dir, ["id", "latest", "records"]) \
        .select("id", *[f"latest.{c}" for c in GAME_COLUMNS], "records")


def standings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Season standings over the games whose current record is final."""
    return season_standings(current_games_table(spark, out_dir).filter(F.col("status") == "Final")).select(
        "team_id", "season", "games", "wins", "losses", "points_for", "points_against")


# ---------------------------------------------------------------- page coverage

def start_page_audit(spark: SparkSession, landing_dirs: dict[str, str], out_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-page fetch statistics of every crawl of the endpoints given ({endpoint: landing folder})."""
    cols = ["endpoint", "crawl_id", "page", "fetch_id", "fetched_at", "usable", "total_pages"]
    parts = [parse_fetches(fetch_stream(spark, path, max_files_per_trigger), endpoint)
             .withColumn("endpoint", F.lit(endpoint)).select(*cols) for endpoint, path in landing_dirs.items()]
    return _start(page_stats(reduce(DataFrame.unionByName, parts)), "page_audit", out_dir, available_now)


def page_audit_table(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = ["endpoint", "crawl_id", "page", "fetches", "failed", "present", "page_total", "page_total_from"]
    return coverage_from_page_stats(_state(spark, "page_audit", out_dir, columns))
