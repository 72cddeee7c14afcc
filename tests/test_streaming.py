"""Streaming jobs: after any number of landings with restarts, tables equal the batch jobs over all rows."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.functions.calendar import parse_utc
from courtline.plans import games, ingest
from courtline.sources import tables
from courtline.sources.pages import explode_records, usable_fetches
from courtline.streaming import jobs

from .builders import body, fetches, game


def _same(a, b):
    a, b = a.select(*sorted(a.columns)), b.select(*sorted(b.columns))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_in_slices(spark, base, table, landing, slices):
    """Land a page table in `slices` slices of fetched_at order, yielding after each slice."""
    fetch_rows = tables.read_table(spark, base, table)
    # The test tables are small; one ordered window is fine for slicing them.
    ranked = fetch_rows.withColumn("_q", F.ntile(slices).over(Window.orderBy("fetched_at", "fetch_id")))
    for r in range(1, slices + 1):
        ranked.filter(F.col("_q") == r).drop("_q").write.mode("append").parquet(landing)
        yield r


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_box_score_streams_match_batch(spark, odd, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for _ in _land_in_slices(spark, odd, "stat_pages", landing, 3):
        jobs.start_box_score_pages(spark, landing, out, max_files_per_trigger=1).awaitTermination()
        jobs.start_box_score_records(spark, landing, out, max_files_per_trigger=1).awaitTermination()
    batch = ingest.box_score_ingest(tables.page_fetches(spark, odd, "stats")).select(
        "crawl_id", "page", "pos", "id", "game_id", "player_id", "pts", "min")
    _same(jobs.box_score_pages_table(spark, out).drop("fetch_id"), batch)
    landed = explode_records(usable_fetches(tables.page_fetches(spark, odd, "stats"), "stats"), keep=["fetched_at", "fetch_id"])
    newest = Window.partitionBy("record.id").orderBy(F.desc("fetched_at"), F.desc("fetch_id"), F.desc("pos"))
    latest = landed.withColumn("_n", F.row_number().over(newest)) \
        .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("record.id"))).filter("_n = 1")
    lines = latest.select(
        "record.id", "fetch_id", F.col("record.game.id").alias("game_id"), F.col("record.player.id").alias("player_id"),
        F.col("record.team.id").alias("team_id"), "record.pts", "record.min", "versions", "record.reb", "record.ast",
        parse_utc(F.col("record.game.date")).alias("game_date"))
    _same(jobs.box_score_records_table(spark, out), lines.drop("reb", "ast", "game_date"))
    _same(jobs.team_points_table(spark, out), jobs.team_points(lines))
    _same(jobs.prior_averages_table(spark, out), jobs.stream_prior_averages(lines))


def test_game_and_audit_streams_match_batch(spark, odd, scratch):
    landings = {ep: f"{scratch}/landing/{ep}" for ep in ("players", "games", "stats")}
    out = f"{scratch}/out"
    landed = {ep: _land_in_slices(spark, odd, tables.PAGE_TABLES[ep], path, 2) for ep, path in landings.items()}
    for _ in range(2):
        for it in landed.values():
            next(it)
        jobs.start_game_records(spark, landings["games"], out, max_files_per_trigger=1).awaitTermination()
        jobs.start_page_audit(spark, landings, out, max_files_per_trigger=1).awaitTermination()
    finals = games.final_games(tables.page_fetches(spark, odd, "games"))
    want = games.season_standings(finals).select("team_id", "season", "games", "wins", "losses", "points_for",
                                                 "points_against")
    _same(jobs.standings_table(spark, out), want)
    _same(jobs.page_audit_table(spark, out), ingest.run_page_coverage_audit(spark, odd))


def test_late_older_fetch_changes_nothing(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    newer = fetches(spark, [(2, 1, 0, 100, 200, body([game(9, "2024-01-02", 1, 2, 101, 99)], 1))])
    older = fetches(spark, [(1, 1, 0, 10, 200, body([game(9, "2024-01-02", 1, 2, 0, 0, status="7:00 pm ET")], 1))])
    newer.write.mode("append").parquet(landing)
    jobs.start_game_records(spark, landing, out).awaitTermination()
    older.write.mode("append").parquet(landing)
    jobs.start_game_records(spark, landing, out).awaitTermination()
    current = jobs.current_games_table(spark, out).collect()
    assert len(current) == 1 and current[0]["status"] == "Final" and current[0]["records"] == 2
    standing = {r["team_id"]: r["wins"] for r in jobs.standings_table(spark, out).collect()}
    assert standing == {1: 1, 2: 0}


def test_batch_repeated_after_a_lost_commit_counts_once(spark, scratch):
    """The last batch's entry in the commit log is missing, as after a crash; the restart runs that batch again."""
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for fetch, score in ((1, 90), (2, 101)):
        page = body([game(9, "2024-01-02", 1, 2, score, 99)], 1)
        fetches(spark, [(fetch, 1, 0, 10 * fetch, 200, page)]).write.mode("append").parquet(landing)
        jobs.start_game_records(spark, landing, out).awaitTermination()
    commits = Path(out, "_checkpoints/game_records/commits")
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    before = jobs.current_games_table(spark, out).collect()
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink()
    jobs.start_game_records(spark, landing, out).awaitTermination()
    assert jobs.current_games_table(spark, out).collect() == before
    assert [(r["home_team_score"], r["records"]) for r in before] == [(101, 2)]


def test_streams_over_tables_without_rows(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    spark.createDataFrame([], jobs.FETCH_SCHEMA).write.parquet(landing)
    jobs.start_game_records(spark, landing, out).awaitTermination()
    assert jobs.standings_table(spark, out).count() == 0


def test_older_page_fetch_arriving_late_is_ignored(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    new_records = [{"id": 1, "pts": 12.0, "min": "30", "game": {"id": 5}, "player": {"id": 9}}]
    old_records = [{"id": 1, "pts": 3.0, "min": "8", "game": {"id": 5}, "player": {"id": 9}},
                   {"id": 2, "pts": 1.0, "min": "2", "game": {"id": 5}, "player": {"id": 8}}]
    fetches(spark, [(2, 1, 0, 100, 200, body(new_records, 1))]).write.mode("append").parquet(landing)
    jobs.start_box_score_pages(spark, landing, out).awaitTermination()
    fetches(spark, [(1, 1, 0, 10, 200, body(old_records, 1))]).write.mode("append").parquet(landing)
    jobs.start_box_score_pages(spark, landing, out).awaitTermination()
    rows = jobs.box_score_pages_table(spark, out).collect()
    assert [(r["id"], r["pts"], r["fetch_id"]) for r in rows] == [(1, 12.0, 2)]
