"""Ratings against dense least squares, and the groups of linked teams."""

import random

import numpy as np
import pytest

from courtline.operators import materialize, solver
from courtline.operators.linked import linked_groups
from courtline.operators.solver import solve_symmetric
from courtline.plans import box_scores, ratings
from courtline.plans.games import final_games

from .builders import body, box_rows, fetches, game


def test_solver_matches_dense_solutions(spark):
    draw = np.random.default_rng(0)
    full, flat = draw.normal(size=(9, 6)), draw.normal(size=(3, 5))  # the second system has many solutions
    systems = {"full": (full.T @ full, full.T @ draw.normal(size=9)), "flat": (flat.T @ flat, flat.T @ draw.normal(size=3)), "zero": (np.eye(2), np.zeros(2))}
    matrix = [(k, i, j, float(m[i, j])) for k, (m, _) in systems.items() for i in range(len(m)) for j in range(len(m))]
    right = [(k, i, float(v)) for k, (_, b) in systems.items() for i, v in enumerate(b)]
    found = solve_symmetric(spark.createDataFrame(matrix, "name string, i int, j int, value double"), spark.createDataFrame(right, "name string, i int, value double"), "name").collect()
    for name, (m, b) in systems.items():
        own = [r.x for r in sorted(found, key=lambda r: r.i) if r.name == name]
        assert own == pytest.approx(np.linalg.pinv(m) @ b, abs=1e-7)


def test_linked_groups(spark):
    links = [("a", i, i + 1) for i in range(40)] + [("a", 50, 52), ("b", 3, 2), ("b", 9, 8), ("b", 2, 9)]
    found = {(r.by, r.node): r.group_id for r in linked_groups(spark.createDataFrame(links, "by string, x int, y int"), "by", "x", "y").collect()}
    assert found == {("a", i): 0 for i in range(41)} | {("a", 50): 50, ("a", 52): 50} | {("b", i): 2 for i in (2, 3, 8, 9)}


def test_power_ratings_by_hand(spark):
    # 1 beats 2 by 10 and 2 beats 3 by 4; 7 and 8 only meet each other; the tie of 2022 stands alone.
    recs = [game(1, "2021-01-01", 1, 2, 110, 100), game(2, "2021-01-02", 3, 2, 96, 100), game(3, "2021-01-03", 7, 8, 90, 93), game(4, "2021-01-04", 8, 7, 95, 90),
            game(5, "2022-01-01", 1, 3, 99, 99), game(6, "2022-01-01", 4, 4, 9, 8), game(7, "2022-01-01", 4, 5, None, 8), game(8, "2022-01-01", 4, 5, 1, 0, status="Q1")]
    found = {(r.season, r.team_id): r for r in ratings.team_power_ratings(final_games(fetches(spark, [(1, 1, 0, 0, 200, body(recs, 1))]))).collect()}
    assert {k: r.rating for k, r in found.items()} == pytest.approx(
        {(2021, 1): 8.0, (2021, 2): -2.0, (2021, 3): -6.0, (2021, 7): -2.0, (2021, 8): 2.0, (2022, 1): 0.0, (2022, 3): 0.0}, abs=1e-6)
    assert {k: r.group_id for k, r in found.items()} == {(2021, 1): 1, (2021, 2): 1, (2021, 3): 1, (2021, 7): 7, (2021, 8): 7, (2022, 1): 1, (2022, 3): 1}
    assert found[2021, 2].avg_margin == -3.0 and found[2021, 2].schedule_strength == pytest.approx(1.0, abs=1e-6)


def test_power_ratings_law(spark, data_dir):
    rows = ratings.run_team_power_ratings(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(rows) and np.allclose(rows.rating, rows.avg_margin + rows.schedule_strength, atol=1e-6)
    assert rows.groupby(["season", "group_id"]).rating.sum().abs().max() < 1e-5


def test_impact_ratings_match_dense_ridge(spark):
    draw, lines, design = random.Random(4), [], []
    for g in range(30):
        margin, row = draw.randint(-20, 20), np.zeros(13)
        row[12] = 1
        for p in draw.sample(range(12), 8):
            minutes, home = draw.randint(0, 40) * (p != 11), draw.random() < 0.5
            row[p] = minutes / 48 * (1 if home else -1)
            lines.append({"id": len(lines), "game_id": g, "game_date": "2020-01-01", "player_id": p, "min": str(minutes), "team_id": 1 if home else 2,
                          "game_home_team_id": 1, "game_visitor_team_id": 2, "game_home_team_score": 100 + margin, "game_visitor_team_score": 100})
        design.append((row, margin))
    lines += [{**lines[0], "id": 900, "team_id": 5, "player_id": 77}, {**lines[0], "id": 901, "min": None, "player_id": 78}]
    box = box_rows(spark, lines)
    x, y = np.array([r for r, _ in design]), np.array([m for _, m in design])
    expected = np.linalg.solve(x.T @ x + np.diag([100.0] * 12 + [0.0]), x.T @ y)
    found = {r.player_id: r for r in ratings.player_impact_ratings(box_scores.clean_lines(box, []), box_scores.game_summary(box)).collect()}
    assert {p: r.rating for p, r in found.items()} == pytest.approx(dict(enumerate(expected[:12])), abs=1e-6)
    assert found[11].rating == pytest.approx(0, abs=1e-9) and {round(r.home_edge, 6) for r in found.values()} == {round(expected[12], 6)}


def test_impact_ratings_never_pair_players(spark, monkeypatch):
    sizes, draw = [], random.Random(5)

    def counted(df, name):
        table = materialize.written(df, name)
        sizes.append(table.count())
        return table

    for module in (ratings, solver):
        monkeypatch.setattr(module, "written", counted)
    lines = [{"id": 40 * g + k, "game_id": g, "game_date": "2020-01-01", "player_id": p, "min": "24", "team_id": 1 + k % 2, "game_home_team_id": 1,
              "game_visitor_team_id": 2, "game_home_team_score": 100 + g, "game_visitor_team_score": 100} for g in range(8) for k, p in enumerate(draw.sample(range(60), 40))]
    box = box_rows(spark, lines)
    ratings.player_impact_ratings(box_scores.clean_lines(box, []), box_scores.game_summary(box), penalty=1e6)
    assert max(sizes) <= len(lines)  # the pairs of players are ten times as many
