"""Player team history over successive roster crawls, kept as dated versions.

Each crawl lists every player with the team they are listed on. A version
is a run of consecutive crawls with the same team id (NULL equal to NULL);
a new version opens when the team changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.materialize import checkpointed
from courtline.sources import tables
from courtline.sources.pages import usable_fetches

HISTORY_COLUMNS = ["player_id", "team_id", "valid_from", "valid_to", "is_current"]


def team_observations(player_fetches: DataFrame) -> DataFrame:
    """One (player_id, crawl_time, team_id) per player and crawl.

    A crawl's time is the earliest fetched_at of its usable fetches (one small
    row per crawl; adaptive execution broadcasts it when its measured size
    allows). A player listed twice in a crawl counts by the record on the
    highest page, then the last place in it, then the latest fetch. The narrow
    records are written once, so that pages are parsed once.
    """
    usable = usable_fetches(player_fetches, "players")
    records = checkpointed(usable.select("crawl_id", "page", "fetched_at", F.posexplode_outer("data").alias("pos", "record")).select(
        "crawl_id", "page", "pos", "fetched_at", F.col("record.id").alias("player_id"), F.col("record.team.id").alias("team_id")))
    crawl_times = records.groupBy("crawl_id").agg(F.min("fetched_at").alias("crawl_time"))
    per_crawl = records.filter(F.col("player_id").isNotNull()).groupBy("player_id", "crawl_id").agg(
        F.max_by("team_id", F.struct("page", "pos", "fetched_at")).alias("team_id"))
    return per_crawl.join(crawl_times, "crawl_id").select("player_id", "crawl_time", "team_id")


def team_versions(observations: DataFrame) -> DataFrame:
    """Collapse time-ordered observations into versions; a player has one row per crawl at most."""
    by_time = Window.partitionBy("player_id").orderBy("crawl_time")
    changes = observations.withColumn("_prev", F.lag("team_id").over(by_time)).withColumn(
        "_first", F.row_number().over(by_time) == 1)
    starts = changes.filter(F.col("_first") | ~F.col("team_id").eqNullSafe(F.col("_prev")))
    return starts.select(
        "player_id", "team_id", F.col("crawl_time").alias("valid_from"),
        F.lead("crawl_time").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_team_versions(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge observations of newer crawls into an existing history table.

    A player's current version is closed when a newer crawl lists another
    team, and a new current version opens; an unchanged team leaves the
    history as it is. Observations not newer than a player's current version
    are ignored, since their place among the collapsed versions is unknown;
    rebuild with `team_versions` over all observations to insert them.
    """
    current = history.filter("is_current").select("player_id", F.col("valid_from").alias("_cur_from"))
    newer = observations.join(current, "player_id", "left").filter(
        F.col("_cur_from").isNull() | (F.col("crawl_time") > F.col("_cur_from"))).drop("_cur_from")
    as_obs = history.filter("is_current").select("player_id", F.col("valid_from").alias("crawl_time"), "team_id")
    tail = team_versions(as_obs.unionByName(newer))
    closed = history.filter(~F.col("is_current"))
    return closed.unionByName(tail.select(*HISTORY_COLUMNS))


def run_roster_team_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    versions = team_versions(team_observations(tables.page_fetches(spark, base_dir, "players")))
    if out_dir:
        versions.write.mode("errorifexists").parquet(f"{out_dir}/roster_team_history")
    return versions
