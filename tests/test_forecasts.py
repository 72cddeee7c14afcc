"""Forecasts: models against direct solutions, the exact cut, and what a forecast may depend on."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators.linear import fit_logistic, fit_ridge
from courtline.operators.split import latest_cut
from courtline.plans import box_scores, forecasts

from .builders import box_rows


def test_regressions_match_direct_solutions(spark):
    draw = np.random.default_rng(1)
    x, noise = draw.normal(3, 2, (400, 3)), draw.normal(size=400)
    y, won = x @ [1, -2, 0.5] + noise, (x[:, 0] - x[:, 1] + noise > 0).astype(float)
    table = spark.createDataFrame([(*map(float, r), float(a), float(b)) for r, a, b in zip(x, y, won)], "a double, b double, c double, y double, won double").repartition(4)
    z = np.column_stack([(x - x.mean(0)) / x.std(0), np.ones(400)])
    ridge = fit_ridge(table, ["a", "b", "c"], "y", penalty=5.0)
    expected = np.linalg.solve(z.T @ z + np.diag([5.0, 5, 5, 0]), z.T @ y)
    assert [*ridge.weights, ridge.intercept] == pytest.approx(expected, abs=1e-6)
    logistic = fit_logistic(table, ["a", "b", "c"], "won", penalty=2.0)
    weights = np.append(logistic.weights, logistic.intercept)
    slope = z.T @ (1 / (1 + np.exp(-z @ weights)) - won) + np.array([2.0, 2, 2, 0]) * weights
    assert np.abs(slope).max() < 1e-4
    missing = spark.createDataFrame([(None, None, None)], "a double, b double, c double")
    assert missing.select(ridge.score()).first()[0] == pytest.approx(ridge.intercept)


def test_latest_cut_is_exact(spark):
    draw = random.Random(0)
    rows = [(dt.datetime(2020, 1, draw.randint(1, 4)), draw.randint(-2**62, 2**62) if i % 2 else i) for i in range(203)]
    for part in (rows, rows[:1], rows[:6]):
        assert latest_cut(spark.createDataFrame(part, "d timestamp, k long"), "d", "k") == sorted(part)[-(-(-len(part) // 5)):][0]
    assert latest_cut(spark.createDataFrame([], "d timestamp, k long"), "d", "k") is None


def league(days: int) -> list[dict]:
    """Made-up lines: home teams with the better players win; player p scores about p points."""
    draw, lines = random.Random(8), []
    for g in range(days * 3):
        sides = {t: draw.sample(range(t * 10, t * 10 + 10), 6) for t in draw.sample(range(4), 2)}
        (home, a), (visitor, b) = sides.items()
        points = {p: max(0, p + draw.randint(-4, 4)) for p in a + b}
        base = {"game_id": g, "game_date": str(dt.date(2021, 1, 1) + dt.timedelta(g // 3)), "game_home_team_id": home, "game_visitor_team_id": visitor,
                "game_home_team_score": sum(points[p] for p in a), "game_visitor_team_score": sum(points[p] for p in b)}
        lines += [{**base, "id": len(lines) + i, "player_id": p, "team_id": t, "pts": float(points[p]), "min": "20:30"} for i, (t, p) in enumerate((t, p) for t, own in sides.items() for p in own)]
    return lines


def test_forecasts_learn_and_never_look_ahead(spark):
    lines = league(60)
    clean = lambda rows: box_scores.clean_lines(box_rows(spark, rows), forecasts.MEASURES)
    _, points, mean = forecasts.forecast_points(clean(lines))
    found = {r.id: r for r in points.collect()}
    first = min(found.values(), key=lambda r: (r.game_date, r.id))
    assert sum((r.pts - r.predicted_pts) ** 2 for r in found.values()) < 0.2 * sum((r.pts - mean) ** 2 for r in found.values())
    earlier = [x["pts"] for x in lines if x["player_id"] == first.player_id and x["game_date"] < str(first.game_date.date())]
    assert first.prior_lines == len(earlier) and first.prior_pts_avg == pytest.approx(np.mean(earlier))

    middle = sorted(found.values(), key=lambda r: (r.game_date, r.id))[len(found) // 2]
    changed = [{**x, "pts": 99.0} if x["id"] == middle.id else x for x in lines]
    after = {r.id: r.predicted_pts for r in forecasts.forecast_points(clean(changed))[1].collect()}
    assert all(after[i] == pytest.approx(r.predicted_pts) for i, r in found.items() if r.game_date <= middle.game_date)

    box = box_rows(spark, lines)
    _, games, rate = forecasts.forecast_games(forecasts.game_features(clean(lines), box_scores.game_summary(box)))
    games = games.toPandas()
    loss = lambda p: -np.log(np.where(games.home_win, p, 1 - p)).mean()
    assert len(games) in (35, 36) and loss(games.home_win_probability) < 0.7 * loss(rate)


def test_saved_model_and_report(spark, data_dir, scratch):
    rows = forecasts.run_player_points_forecast(spark, f"{data_dir}/sf0.01", f"{scratch}/points")
    report = spark.read.parquet(f"{scratch}/points/report").first()
    assert report.lines == rows.count() and report.mean_squared_error < report.constant_mean_squared_error
    model = forecasts.load_linear_model(spark, f"{scratch}/points")
    assert "prior_rows" in model.features and rows.where(F.col("predicted_pts").isNull()).count() == 0
    forecasts.run_game_outcome_model(spark, f"{data_dir}/odd", f"{scratch}/games")
    assert spark.read.parquet(f"{scratch}/games/report").first().games > 0
