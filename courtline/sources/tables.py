"""Landed tables by name.

Every table lives as `<base_dir>/<name>.parquet`. Readers declare no
filters themselves; Catalyst pushes the jobs' filters and projections
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.session import METHOD_LIMIT

PAGE_TABLES = {"players": "player_pages", "games": "game_pages", "stats": "stat_pages"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table.

    Landed times are UTC and calendar features (season year, playoff month,
    day counts) are defined in UTC, so the session time zone is pinned to UTC.
    Box scores are wide, so the code generated for them is kept in methods that
    the JVM compiles, whichever way the session was made.
    """
    for key, value in {"spark.sql.session.timeZone": "UTC", **METHOD_LIMIT}.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def box_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "box_scores")


def team_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "team_list")


def name_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "name_requests")


def page_fetches(spark: SparkSession, base_dir: str, endpoint: str) -> DataFrame:
    """Raw fetch rows of one endpoint ('players', 'games' or 'stats')."""
    return read_table(spark, base_dir, PAGE_TABLES[endpoint])
