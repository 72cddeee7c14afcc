"""Merge steps and written outputs: games upsert, roster history versions, saved model, job tables."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.plans import box_scores, games, ingest, modeling, rosters
from courtline.sources import tables

from .builders import body, fetches, game


def test_games_upsert_is_idempotent_and_newer_wins(spark):
    first = fetches(spark, [(1, 1, 0, 0, 200, body([game(1, "2024-01-01", 1, 2, 0, 0, status="7:00 pm ET"),
                                                    game(2, "2024-01-02", 2, 1, 90, 80)], 1))])
    later = fetches(spark, [(5, 2, 0, 100, 200, body([game(1, "2024-01-01", 1, 2, 100, 95)], 1))])
    state = games.game_records(first).withColumn("records", F.lit(1).cast("bigint"))
    state = games.latest_record_per_game(state)
    ledger = first.select("fetch_id")
    merged, ledger2 = games.upsert_current_games(state, ledger, later)
    again, _ = games.upsert_current_games(merged, ledger2, later.unionByName(first))
    want = {r["id"]: (r["status"], r["records"]) for r in games.current_games(first.unionByName(later)).collect()}
    assert {r["id"]: (r["status"], r["records"]) for r in merged.collect()} == want
    assert {r["id"]: (r["status"], r["records"]) for r in again.collect()} == want == {1: ("Final", 2), 2: ("Final", 1)}


def test_roster_versions_and_merge(spark):
    def crawl(fid, cid, secs, teams):
        recs = [{"id": pid, "team": None if t is None else {"id": t}} for pid, t in teams.items()]
        return fetches(spark, [(fid, cid, 0, secs, 200, body(recs, 1))])

    c1 = crawl(1, 1, 0, {10: 1, 11: 2, 12: None})
    c2 = crawl(2, 2, 100, {10: 1, 11: 3, 12: None})
    c3 = crawl(3, 3, 200, {10: 4, 11: 3, 12: 5})
    everything = c1.unionByName(c2).unionByName(c3)
    full = rosters.team_versions(rosters.team_observations(everything))
    got = {(r["player_id"], r["team_id"], r["is_current"]) for r in full.collect()}
    assert got == {(10, 1, False), (10, 4, True), (11, 2, False), (11, 3, True), (12, None, False), (12, 5, True)}
    start = dt.datetime(2025, 1, 1)
    closed = {r["player_id"]: r["valid_to"] for r in full.filter("not is_current").collect()}
    assert closed == {10: start + dt.timedelta(seconds=200), 11: start + dt.timedelta(seconds=100),
                      12: start + dt.timedelta(seconds=200)}
    partial = rosters.team_versions(rosters.team_observations(c1.unionByName(c2)))
    merged = rosters.merge_team_versions(partial, rosters.team_observations(c3))
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_saved_model_predicts_like_trained(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    box = tables.box_scores(spark, base)
    model = modeling.player_stat_model(spark, box, epochs=2)
    modeling.save_model(spark, model, scratch)
    state, scaler = modeling.load_model(spark, scratch)
    assert spark.read.parquet(f"{scratch}/epoch_loss").count() == 2
    scored = spark.read.parquet(f"{scratch}/scored_test_rows")
    assert scored.count() == model.summary.first()["n_test"]
    normalized = modeling.normalized_rows(box, keep=["player_first_name", "player_last_name"])
    requests = box.select(F.monotonically_increasing_id().alias("request_id"),
                          F.concat_ws("  ", "player_first_name", "player_last_name", F.lit("extra")).alias("player_name")) \
        .filter(F.col("player_first_name").isNotNull() & F.col("player_last_name").isNotNull()).limit(30)
    a = {r["request_id"]: r["prediction"] for r in modeling.prediction_by_name(requests, normalized, model.state, model.scaler).collect()}
    b = {r["request_id"]: r["prediction"] for r in modeling.prediction_by_name(requests, normalized, state, scaler).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    summary = model.summary.first()
    assert summary["n_rows"] == summary["n_train"] + summary["n_test"]


def test_jobs_write_their_tables(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    n = box_scores.run_box_score_dedup(spark, base, scratch).count()
    assert spark.read.parquet(f"{scratch}/clean_lines").count() == n
    norm = box_scores.run_box_score_normalization(spark, base, scratch).count()
    csv = spark.read.option("header", True).csv(f"{scratch}/normalized_box_scores_csv")
    assert csv.count() == norm and "pts" in csv.columns
    ingest.run_box_score_ingest(spark, base, scratch)
    assert spark.read.parquet(f"{scratch}/stat_page_coverage").count() >= 1
    lines = spark.read.option("header", True).csv(f"{scratch}/box_score_lines_csv")
    assert lines.count() == spark.read.parquet(f"{scratch}/box_score_lines").count()
    ingest.run_games_ingest(spark, base, scratch)
    games_csv = spark.read.option("header", True).csv(f"{scratch}/games_csv")
    assert games_csv.columns[0] == "_c0" and games_csv.count() == spark.read.parquet(f"{scratch}/games").count()
    box_scores.run_box_score_validation(spark, base, scratch)
    total = tables.box_scores(spark, base).count()
    passing = spark.read.parquet(f"{scratch}/box_score_valid").count()
    quarantined = spark.read.parquet(f"{scratch}/box_score_quarantine").count()
    assert passing <= total and quarantined >= total - passing
