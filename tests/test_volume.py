"""Jobs move and keep no more than they need: checked on their plans, and on small made-up rows for the results."""

import re

import pytest

from courtline.plans import box_scores, forecasts, history

from .builders import box_rows


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def box(spark, scratch):
    rows = box_rows(spark, [{"id": 10 * g + p, "game_id": g, "player_id": p, "game_date": f"2020-0{g}-01", "pts": float(g), "team_id": p, "game_home_team_id": 1,
                             "game_visitor_team_id": 2, "game_home_team_score": 9, "game_visitor_team_score": 8} for g in (1, 2, 3) for p in (1, 2)])
    rows.write.parquet(f"{scratch}/box")
    return spark.read.parquet(f"{scratch}/box")


def test_prior_averages_write_no_copy_of_the_sums(box):
    out = history.prior_averages(history.averaged_values(box))
    assert "LogicalRDD" not in plan(out)
    assert sorted((r["game_id"], r["player_id"], r["prior_rows"], r["avg_pts"]) for r in out.collect()) == [(2, 1, 1, 1.0), (2, 2, 1, 1.0), (3, 1, 2, 1.5), (3, 2, 2, 1.5)]


def test_tasks_of_the_sums_follow_the_lines(box, monkeypatch):
    monkeypatch.setattr(history, "LINES_PER_TASK", 2)
    assert re.search(r"RepartitionByExpression \[player_id#\d+L?, _month#\d+\], 4", plan(history.prior_averages(history.averaged_values(box))))


def test_a_game_with_two_dates_has_the_first(spark):
    rows = box_rows(spark, [{"id": i, "game_id": g, "player_id": 1, "game_date": d, "pts": float(i)}
                            for i, g, d in ((1, 1, "2020-01-01"), (2, 2, "2020-02-01"), (3, 2, "2020-03-01"))])
    assert [(r["game_id"], r["prior_rows"], r["avg_pts"]) for r in history.prior_averages(history.averaged_values(rows)).collect()] == [(2, 1, 1.0)]


def test_game_features_need_one_join_with_the_games(box):
    lines = box_scores.clean_lines(box, forecasts.MEASURES)
    out = forecasts.game_features(lines, box_scores.game_summary(box))
    assert plan(out).count("Join ") == 2
    assert sorted((r["game_id"], r["home_pts"], r["visitor_pts"]) for r in out.collect()) == [(2, 1.0, 1.0), (3, 1.5, 1.5)]


def test_overlap_report_groups_by_no_whole_row(spark):
    rows = box_rows(spark, [{"id": 1, "pts": float("nan")}, {"id": 1, "pts": float("nan")}, {"id": 1}, {"id": 1, "ast": 0.0}, {"id": 1, "ast": -0.0},
                            {"id": 1, "source_file": "b", "game_status": "1st Qtr"}, {"id": 2, "source_file": "b", "game_season": 2019}])
    out = box_scores.export_overlap_report(rows)
    assert max(len(keys.split(", ")) for keys in re.findall(r"Aggregate \[([^]]*)\]", plan(out))) <= 3
    assert sorted(map(tuple, out.collect())) == [("b", 2, 2, 0, 1, 1, 2019, 2020), ("file_a.csv", 5, 1, 2, 1, 0, 2020, 2020)]
