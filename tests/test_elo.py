"""Elo replay in bounded chunks equals a plain sequential replay."""

import datetime as dt

from courtline.oracles import reference_sql
from courtline.plans import elo, games
from courtline.sources import tables


def _brute_force(rows):
    ratings, peaks, counts = {}, {}, {}
    for _, _, home, visitor, hs, vs in sorted(rows, key=lambda r: (r[0], r[1])):
        h, v = ratings.get(home, 1500.0), ratings.get(visitor, 1500.0)
        expected = 1 / (1 + 10 ** ((v - h) / 400))
        result = 1.0 if hs > vs else 0.0 if hs < vs else 0.5
        ratings[home], ratings[visitor] = h + 20 * (result - expected), v - 20 * (result - expected)
        for t in (home, visitor):
            counts[t] = counts.get(t, 0) + 1
            peaks[t] = max(peaks.get(t, float("-inf")), ratings[t])
    return {t: (counts[t], ratings[t], peaks[t]) for t in ratings}


def test_game_without_date_comes_last(spark):
    columns = "id long, date timestamp, home_team_id long, visitor_team_id long, home_team_score long, visitor_team_score long"
    day = dt.datetime(2024, 1, 1)
    got = elo.elo_ratings(spark.createDataFrame([(1, None, 1, 2, 9, 8), (2, day, 2, 1, 9, 8)], columns)).collect()
    want = _brute_force([(day, 2, 2, 1, 9, 8), (dt.datetime.max, 1, 1, 2, 9, 8)])
    assert {r["team_id"]: (r["games"], r["rating"], r["peak_rating"]) for r in got} == want


def test_games_without_date_are_replayed_in_bounded_chunks(spark):
    rows = [(i, None, i % 5, (i + 1 + i % 3) % 5, i * 7 % 11, i * 5 % 11) for i in range(40)]
    columns = "id long, date timestamp, home_team_id long, visitor_team_id long, home_team_score long, visitor_team_score long"
    df = spark.createDataFrame(rows, columns)
    sizes = [df.filter(chunk).count() for chunk in elo._undated_chunks(df, 40, 15)]
    assert sum(sizes) == 40 and max(sizes) <= 15
    want = _brute_force([(0, *r[:1], *r[2:]) for r in rows])
    assert {r["team_id"]: (r["games"], r["rating"], r["peak_rating"]) for r in elo.elo_ratings(df, chunk_games=15).collect()} == want
