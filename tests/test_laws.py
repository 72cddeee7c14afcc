"""Jobs without an exact reference: checked against their stated laws and error bounds."""

import math

from pyspark.sql import functions as F

from courtline.plans import approx, modeling
from courtline.plans.box_scores import normalize_per_file
from courtline.schemas import BOX19
from courtline.sources import tables


def test_approx_distinct_within_five_percent(spark, data_dir):
    box = tables.box_scores(spark, f"{data_dir}/odd")
    got = approx.approx_distinct_players(box)
    exact = box.filter(F.col("team_id").isNotNull()).groupBy("team_id", "game_season").agg(
        F.countDistinct("player_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = got.join(exact, ["team_id", "game_season"]).collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert r["lines"] == r["n"]
        assert abs(r["approx_players"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_within_rank_error(spark, data_dir):
    box = tables.box_scores(spark, f"{data_dir}/odd")
    got = {r["game_season"]: r for r in approx.approx_points_quantiles(box).collect()}
    values = {}
    for r in box.select("game_season", "pts").collect():
        if r["pts"] is not None and not math.isnan(r["pts"]):
            values.setdefault(r["game_season"], []).append(r["pts"])
    assert set(got) == set(values)
    for season, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[season]["lines"] == n
        for q, name in zip([0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]):
            v = got[season][name]
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (season, name)


def test_zscore_moments(spark, data_dir):
    rows, params = modeling.zscore_box_features(normalize_per_file(tables.box_scores(spark, f"{data_dir}/odd")))
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in BOX19], *[F.stddev_pop(c).alias(f"s_{c}") for c in BOX19]).first()
    for c in BOX19:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1.0) < 1e-9 or stats[f"s_{c}"] == 0.0
    assert params.count() == 1


def test_split_job_exact_and_seeded(spark, data_dir):
    base = f"{data_dir}/odd"
    n = tables.box_scores(spark, base).count()
    a = modeling.run_train_test_split(spark, base, seed=42)
    sides = {r["side"]: r["count"] for r in a.groupBy("side").count().collect()}
    assert sides["test"] == math.ceil(0.2 * n) and sides["test"] + sides["train"] == n
    b = modeling.run_train_test_split(spark, base, seed=7)
    assert a.exceptAll(b).count() > 0
    again = modeling.run_train_test_split(spark, base, seed=42)
    assert a.exceptAll(again).count() == 0


def test_model_options(spark, data_dir):
    box = tables.box_scores(spark, f"{data_dir}/sf0.001")
    honest = modeling.player_stat_model(spark, box, epochs=3, include_target_feature=False, fit_scaler_on_train=True)
    assert honest.state.d == 18
    row = honest.summary.first()
    assert row["n_test"] == math.ceil(0.2 * row["n_rows"])
    assert row["test_mse"] < row["baseline_mse"]


def test_single_game_equals_all_games_filtered(spark, data_dir):
    from courtline.plans import history

    box = tables.box_scores(spark, f"{data_dir}/odd")
    every = history.prior_averages(history.averaged_values(box))
    cols = ["game_id", "player_id", "prior_rows", "avg_pts", "avg_min", "avg_reb", "avg_ast", "avg_id"]
    for game_id in (1003, 1050, 1099, 424242):
        one = {r["player_id"]: r for r in history.single_game_prior_averages(box, game_id).select(*cols).collect()}
        want = {r["player_id"]: r for r in every.filter(F.col("game_id") == game_id).select(*cols).collect()}
        assert one.keys() == want.keys()
        for p, r in one.items():
            for c in cols:
                a, b = r[c], want[p][c]
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (game_id, p, c)


def test_later_lines_never_change_earlier_features(spark, data_dir):
    from courtline.plans import history

    box = tables.box_scores(spark, f"{data_dir}/odd")
    cut = "2021-01-01"
    early = box.filter(F.col("game_date") < cut)
    full = history.prior_averages(history.averaged_values(box))
    part = history.prior_averages(history.averaged_values(early))
    early_games = early.select("game_id").distinct()
    want = full.join(early_games, "game_id", "left_semi")
    rounded = [F.round(c, 9).alias(c) if c.startswith("avg_") else F.col(c) for c in full.columns]
    part, want = part.select(*rounded), want.select(*rounded)
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0
