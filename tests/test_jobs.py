"""Jobs on small made-up inputs with known answers."""

import datetime as dt
import json

import pytest

from courtline.plans import box_scores, efficiency, games, history, ingest, merged, modeling, players, team_form
from courtline.plans.games import current_games
from courtline.sources import tables
from courtline.sources.pages import parse_fetches

from .builders import body, box_rows, fetches, game


@pytest.fixture()
def team_list(spark):
    return spark.createDataFrame([(i, f"T{i:02d}") for i in (1, 2, 3)], "id bigint, abbreviation string")


def test_team_form_golden(spark, team_list):
    recs = [game(1, "2019-12-31", 1, 2, 100, 90), game(2, "2020-01-01", 1, 2, 110, 100),
            game(3, "2020-01-05", 2, 1, 95, 99), game(4, "2020-11-10", 1, 2, 88, 88),
            game(5, "2024-10-15", 1, 3, 120, 101), game(6, "2025-05-15", 3, 2, 90, 104)]
    pages = fetches(spark, [(1, 1, 0, 0, 200, body(recs, 1))])
    out = {r["id"]: r for r in team_form.team_form_features(current_games(pages), team_list).collect()}
    assert sorted(out) == [2, 3, 4, 5, 6]
    expect = {2: (1, 1.0, 1.0, 0, 1931, 0.0), 3: (0, 0.0, 0.0, 0, 1927, 0.0), 4: (0, 0.5, 0.5, 1, 1617, 0.0),
              5: (1, 2 / 3, 1.0, 1, 182, 1 - 182 / 365), 6: (0, 0.0, 1 / 3, 1, -30, 1 + 30 / 365)}
    for i, (o, hp, vp, po, days, w) in expect.items():
        r = out[i]
        assert (r["outcome"], r["is_playoff"], r["days_remaining"]) == (o, po, days)
        assert r["home_seasonal_win_percentage"] == pytest.approx(hp)
        assert r["visitor_seasonal_win_percentage"] == pytest.approx(vp)
        assert r["late_season_weight"] == pytest.approx(w)
        assert r["late_playoff_weight"] == pytest.approx(w * r["in_playoff_hunt"])


def test_current_state_prefers_latest_fetch(spark):
    # Made-up fetches for the test: a scheduled record, its final record and a rate-limited response.
    old = body([game(7, "2024-01-01", 1, 2, 0, 0, status="7:30 pm ET")], 1)
    new = body([game(7, "2024-01-01", 1, 2, 101, 99)], 1)
    pages = fetches(spark, [(2, 1, 0, 50, 200, new), (1, 1, 0, 10, 200, old), (3, 1, 0, 99, 429, '{"message":"x"}')])
    rows = games.games_current_state(pages).collect()
    assert len(rows) == 1 and rows[0]["status"] == "Final" and rows[0]["records"] == 2
    standings = {r["team_id"]: r for r in games.season_standings(games.final_games(pages)).collect()}
    assert standings[1]["wins"] == 1 and standings[2]["losses"] == 1


def test_roster_team_text(spark):
    recs = [{"id": 1, "team": {"id": 3, "abbreviation": "AAA"}}, {"id": 2, "team": {}}, {"id": 3, "team": None},
            {"id": 4}, {"id": 5, "team": {"id": 9}}]
    rows = ingest.roster_ingest(fetches(spark, [(1, 1, 0, 0, 200, body(recs, 1))])).orderBy("pos").collect()
    assert [(r["team_id"], r["team"]) for r in rows] == [("3", "AAA"), ("", ""), ("", ""), ("", ""), ("9", "")]


def test_page_coverage_and_quarantine(spark):
    # Made-up fetches for the test: a truncated body, a body without data, a rate-limited and a failed response.
    good = body([{"id": 1}], 4)
    pages = fetches(spark, [(1, 5, 0, 0, 200, good), (2, 5, 1, 1, 200, '{"data":[{"id":'), (3, 5, 3, 2, 200, good),
                            (4, 5, 2, 3, 429, '{"message":"Too many requests"}'), (5, 5, 2, 4, 200, '{"meta":{}}'),
                            (6, 6, 0, 5, 503, "oops")])
    cov = {r["crawl_id"]: r for r in ingest.page_coverage(pages, "players").collect()}
    assert (cov[5]["total_pages"], cov[5]["pages_present"], cov[5]["pages_missing"], cov[5]["first_missing"]) == (4, 2, 2, 1)
    assert (cov[5]["fetches"], cov[5]["failed_fetches"]) == (5, 3)
    assert cov[6]["total_pages"] is None and cov[6]["pages_present"] == 0 and cov[6]["first_missing"] is None
    bad = {r["fetch_id"]: (r["reason"], r["refetched"]) for r in ingest.quarantined_fetches(pages, "players").collect()}
    assert bad == {2: ("unparsable", False), 4: ("status", False), 5: ("no_data", False), 6: ("status", False)}


def test_page_bodies_are_read_strictly(spark):
    # Made-up bodies for the test: valid ones with repeated keys, and text that only looks like JSON.
    bodies = {'{"data":[{"id":1}]}': None, ' {"data":[]}\n': None, '{"data":[{"id":1}]} x': "unparsable", '{"data":[{"id":1}]} {}': "unparsable",
              '{"data":[{"id":1}]}, {}': "unparsable", "{'data':[{'id':1}]}": "unparsable", '{"data":[{"id":1}],"data":[{"id":2}]}': None,
              '{"meta":{},"meta":{}}': "no_data", '{"data":[{"id":': "unparsable", "": "unparsable", "[1]": "no_data", "null": "no_data"}
    pages = fetches(spark, [(i, 1, i, 0, 200, b) for i, b in enumerate(bodies)])
    got = {r["fetch_id"]: r["reason"] for r in parse_fetches(pages, "games").collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def test_code_for_wide_tables_stays_compilable(spark, scratch):
    box_rows(spark, [{"id": 1}]).write.parquet(f"{scratch}/box_scores.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    tables.box_scores(session, scratch)
    assert int(session.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


PRIOR = [  # (id, game_id, date, player_id, min, pts)
    (1, 10, "2020-01-01", 7, "30", 10.0), (2, 10, "2020-01-01", 8, "12:30", 4.0), (3, 11, "2020-01-03", 7, "34:12", 20.0),
    (4, 13, "2020-01-05", 7, "10", 50.0), (5, 12, "2020-01-05", 9, "5", 2.0), (6, 12, "2020-01-05", 8, "20", None),
    (7, 12, "2020-01-05", 7, "40", 30.0),
]


def _prior_box(spark):
    return box_rows(spark, [{"id": i, "game_id": g, "game_date": d, "player_id": p, "min": m, "pts": pts,
                             "game_home_team_id": 1, "game_visitor_team_id": 2} for i, g, d, p, m, pts in PRIOR])


def test_prior_averages_golden(spark):
    box = _prior_box(spark)
    out = {(r["game_id"], r["player_id"]): r for r in history.prior_averages(history.averaged_values(box)).collect()}
    assert (12, 9) not in out and (10, 7) not in out
    assert out[(12, 8)]["avg_min"] is None and out[(12, 8)]["avg_pts"] == 4.0
    assert out[(12, 7)]["avg_min"] == 30.0 and out[(12, 7)]["avg_pts"] == 15.0 and out[(12, 7)]["prior_rows"] == 2
    single = {r["player_id"]: r for r in history.single_game_prior_averages(box, 12).collect()}
    assert set(single) == {7, 8} and single[7]["avg_pts"] == 15.0 and single[7]["avg_id"] == 2.0
    assert history.single_game_prior_averages(box, 999).count() == 0
    matrix = {r["game_id"]: r for r in history.game_prior_average_matrix(box).collect()}
    assert matrix[10]["player_ids"] == [] and matrix[10]["averages"] == []
    assert matrix[12]["player_ids"] == [7, 8] and len(matrix[12]["averages"][0]) == 25
    hist = history.player_history_before_game(box, 12).collect()
    assert sorted(r["id"] for r in hist) == [1, 2, 3]


def test_per_file_scaling_golden(spark):
    box = box_rows(spark, [{"id": 1, "pts": 10.0, "source_file": "a"}, {"id": 2, "pts": 20.0, "source_file": "a"},
                           {"id": 3, "pts": None, "source_file": "a"}, {"id": 4, "pts": 5.0, "source_file": "b"},
                           {"id": 5, "pts": 5.0, "source_file": "b"}])
    got = {r["id"]: r["pts"] for r in box_scores.normalize_per_file(box).collect()}
    assert got == {1: 0.5, 2: 1.0, 3: 0.0, 4: 0.0, 5: 0.0}
    glob = {r["id"]: r["pts"] for r in box_scores.normalize_global(box).collect()}
    assert glob == {1: 0.5, 2: 1.0, 3: 0.0, 4: 0.25, 5: 0.25}


def test_clean_lines_preference(spark):
    base = {"game_id": 1, "game_date": "2020-01-01", "player_id": 5, "game_home_team_id": 1, "game_visitor_team_id": 2}
    box = box_rows(spark, [
        {**base, "id": 1, "pts": 8.0, "game_status": "3rd Qtr", "source_file": "a"},
        {**base, "id": 1, "pts": 12.0, "game_status": "Final", "source_file": "b"},
        {**base, "id": 1, "pts": 11.0, "game_status": "Final", "source_file": "c"},
        {**base, "id": 2, "pts": 3.0, "game_status": "2nd Qtr", "source_file": "a", "min": "10:30"},
        {**base, "id": 2, "pts": float("nan"), "game_status": "3rd Qtr", "source_file": "a", "min": "20"},
    ])
    out = {r["id"]: r for r in box_scores.clean_lines(box).collect()}
    assert (out[1]["pts"], out[1]["source_file"], out[1]["copies"]) == (12.0, "b", 3)
    assert (out[2]["pts"], out[2]["minutes"], out[2]["copies"]) == (3.0, 20.0, 2)


def test_validation_rules(spark):
    ok = {"fgm": 3.0, "fga": 5.0, "fg3m": 1.0, "fg3a": 2.0, "ftm": 1.0, "fta": 2.0, "reb": 4.0, "oreb": 1.0,
          "dreb": 3.0, "pts": 8.0, "ast": 1.0, "blk": 0.0, "pf": 1.0, "stl": 0.0, "turnover": 1.0,
          "fg_pct": 0.6, "fg3_pct": 0.5, "ft_pct": 0.5, "game_id": 1, "player_id": 1}
    box = box_rows(spark, [{**ok, "id": 1}, {**ok, "id": 2, "fgm": 6.0}, {**ok, "id": 3, "fga": None, "fgm": 9.0},
                           {**ok, "id": 4, "ast": -1.0, "fg_pct": 1.5}])
    quarantine, passing = box_scores.validate_lines(box)
    broken = sorted((r["id"], r["rule"]) for r in quarantine.collect())
    assert broken == [(2, "made_le_attempts"), (2, "points_add_up"), (3, "points_add_up"),
                      (4, "non_negative"), (4, "pct_in_range")]
    assert sorted(r["id"] for r in passing.collect()) == [1]


def test_game_log_sides(spark):
    base = {"game_id": 1, "game_date": "2020-01-01", "player_id": 5, "game_home_team_id": 1,
            "game_visitor_team_id": 2, "game_home_team_score": 100, "game_visitor_team_score": 90}
    box = box_rows(spark, [{**base, "id": 1, "team_id": 1}, {**base, "id": 2, "team_id": 2},
                           {**base, "id": 3, "team_id": None}, {**base, "id": 4, "team_id": 7}])
    log = {r["id"]: r for r in players.player_game_log(box_scores.clean_lines(box)).collect()}
    assert (log[1]["is_home"], log[1]["opponent_team_id"], log[1]["won"]) == (True, 2, True)
    assert (log[2]["is_home"], log[2]["team_score"], log[2]["won"]) == (False, 90, False)
    assert all(log[i]["is_home"] is None and log[i]["won"] is None for i in (3, 4))


def test_streak_tie_goes_to_earliest(spark):
    recs = [game(1, "2020-01-01", 1, 2, 100, 90), game(2, "2020-01-02", 2, 1, 80, 95), game(3, "2020-01-03", 1, 2, 90, 99),
            game(4, "2020-01-04", 1, 2, 101, 99), game(5, "2020-01-05", 1, 2, 101, 99), game(6, "2020-01-06", 2, 1, 99, 99)]
    pages = fetches(spark, [(1, 1, 0, 0, 200, body(recs, 1))])
    out = {r["team_id"]: r for r in games.team_longest_win_streaks(games.final_games(pages)).collect()}
    assert out[1]["longest_streak"] == 2 and out[1]["streak_start"] == dt.datetime(2020, 1, 1)
    assert out[2]["longest_streak"] == 1 and out[2]["games"] == 6


def test_undated_games_end_streaks_in_the_order_of_ids(spark):
    undated = [{**game(i, "2020-01-01", 1, 2, own, 95), "date": None} for i, own in ((8, 99), (7, 90), (6, 99), (9, 99))]
    pages = fetches(spark, [(1, 1, 0, 0, 200, body([game(5, "2020-01-01", 1, 2, 99, 90), *undated], 1))])
    out = {r["team_id"]: r for r in games.team_longest_win_streaks(games.final_games(pages)).collect()}
    assert out[1]["longest_streak"] == 2 and out[1]["streak_start"] == dt.datetime(2020, 1, 1) and out[2]["longest_streak"] == 1


def test_crawl_that_shifted_while_paging(spark):
    # Made-up crawl: record 2 moved to the next page and record 5 was lost; page 1 was fetched twice.
    page = lambda ids, n: json.dumps({"data": [{"id": i} for i in ids], "meta": {"total_pages": 3, "total_count": n}})
    pages = [(1, 1, 0, 0, 200, page([1, 2], 6)), (2, 1, 1, 1, 200, page([2, 3], 7)), (3, 1, 1, 2, 200, page([2, 3], 7)), (4, 1, 2, 3, 200, page([4, 4, None], 7)), (5, 2, 0, 0, 200, '{"data":[]}'),
             (6, 3, 0, 0, 429, "x")]
    rows = [tuple(r) for r in ingest.crawl_record_audit({"players": fetches(spark, pages)}).orderBy("crawl_id").collect()]
    assert rows == [("players", 1, 6, 6, 4, 2, 2, 1), ("players", 2, None, 0, 0, 0, None, 0)]


def test_efficiency_by_hand(spark):
    base = {"game_id": 1, "game_date": "2020-01-01", "game_home_team_id": 1, "game_visitor_team_id": 2}
    own = {"pts": 50.0, "fgm": 20.0, "fga": 40.0, "fg3m": 4.0, "ftm": 6.0, "fta": 10.0, "oreb": 5.0, "dreb": 15.0, "turnover": 6.0}
    rows = [{**base, **own, "id": 1, "team_id": 1, "player_id": 1}, {**base, **own, "id": 2, "team_id": 1, "player_id": 2, "turnover": None},
            {**base, **own, "id": 3, "team_id": 2, "player_id": 3, "pts": 90.0}, {**base, **own, "id": 4, "team_id": 7, "player_id": 4}, {**base, **own, "id": 5, "game_id": 2, "team_id": 1}]
    lines = box_scores.clean_lines(box_rows(spark, rows), efficiency.TOTALS)
    one = {r["team_id"]: r for r in efficiency.team_season_efficiency(lines).collect()}
    assert set(one) == {1, 2} and one[1]["games"] == 1
    assert one[1]["possessions"] == pytest.approx(84.8) and one[1]["off_rating"] == pytest.approx(10000 / 84.8)
    assert one[1]["def_rating"] == pytest.approx(9000 / 45.4) and one[2]["off_rating"] == pytest.approx(9000 / 45.4)
    assert (one[1]["efg_pct"], one[1]["oreb_pct"], one[1]["ft_rate"]) == pytest.approx((44 / 80, 10 / 25, 12 / 80)) and one[2]["turnover_rate"] == pytest.approx(6 / 45.4)


def test_merge_prefers_final_lines_of_the_crawl(spark):
    # Made-up records: (id, crawl status and points, export status and points).
    cases = {1: (("Final", 10), ("Final", 9)), 2: (("3rd Qtr", 4), ("Final", 9)), 3: (("Final", None), ("Final", 9)), 4: (("3rd Qtr", 4), ("2nd Qtr", 3)), 5: (("Final", 7), None), 6: (None, ("2nd Qtr", 3))}
    records = [{"id": i, "pts": c[1], "min": "12:30", "game": {"id": 5, "status": c[0]}} for i, (c, _) in cases.items() if c] + [{"pts": 5}]
    old = [{**r, "pts": 99} for r in records]
    pages = fetches(spark, [(1, 1, 0, 5, 200, body(records, 1)), (2, 1, 0, 1, 200, body(old, 1)), (3, 2, 0, 5, 200, body([], 1))])
    exports = box_rows(spark, [{"id": i, "pts": float(e[1]), "game_status": e[0], "game_id": 4, "player_id": 3, "game_date": "2020-01-01"} for i, (_, e) in cases.items() if e])
    for again in (pages, pages.union(pages)):
        out = merged.merge_sources(box_scores.clean_lines(exports), merged.latest_records(again)).orderBy("id").collect()
        assert [(r["id"], r["pts"], r["origin"], r["pts_changed"]) for r in out] == [
            (1, 10, "both", True), (2, 9, "both", False), (3, 9, "both", False), (4, 4, "both", True), (5, 7, "crawl", False), (6, 3, "export", False)]
        assert [r["game_id"] for r in out] == [5, 4, 5, 5, 5, 4] and [r["minutes"] for r in out] == [12.5, None, 12.5, 12.5, 12.5, None]


def test_other_values_among_the_records_lose_no_page(spark):
    # Made-up bodies for the test: a number and a text stand among the records.
    pages = fetches(spark, [(1, 1, 0, 0, 200, '{"data":[{"id":1,"first_name":"A"},5,"x"],"meta":{"total_pages":2}}'), (2, 1, 1, 0, 200, '{"data":5}')])
    parsed = {r["fetch_id"]: r for r in parse_fetches(pages, "players").collect()}
    assert (parsed[1]["usable"], parsed[1]["total_pages"], parsed[2]["reason"]) == (True, 2, "no_data")
    assert [r and (r["id"], r["first_name"]) for r in parsed[1]["data"]] == [(1, "A"), None, None]


def test_team_joined_rows_hold_their_own_game(spark, scratch):
    teams = spark.createDataFrame([(i, f"T{i:02d}") for i in (1, 2)], "id bigint, abbreviation string")
    pages = fetches(spark, [(1, 1, 0, 0, 200, body([game(1, "2021-01-01", 1, 2, 99, 90), game(2, "2021-01-02", 1, 2, 80, 90)], 1))])
    lines = [{"id": i, "game_id": g, "team_id": t, "player_id": i, "pts": float(i)} for i, g, t in ((1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 1))]
    box_rows(spark, lines).write.parquet(f"{scratch}/box")
    rows = modeling.team_joined_rows(spark.read.parquet(f"{scratch}/box"), current_games(pages), teams).collect()
    assert {r["id"]: r["home_seasonal_win_percentage"] for r in rows} == {1: 1.0, 3: 0.5}  # home lines only, each with its game's rate


def test_team_schedule_exact_name(spark):
    recs = [game(1, "2023-02-01", 1, 2, 1, 2), game(2, "2022-12-31", 1, 2, 1, 2), game(3, "2023-03-01", 3, 1, 1, 2)]
    recs.append({**game(4, "2023-04-01", 2, 3, 1, 2), "home_team": {"id": 2}})
    pages = fetches(spark, [(1, 1, 0, 0, 200, body(recs, 1))])
    got = sorted(r["id"] for r in games.team_schedule_since(current_games(pages), dt.datetime(2023, 1, 1), "Team 1").collect())
    assert got == [1, 3]
    assert games.team_schedule_since(current_games(pages), dt.datetime(2023, 1, 1), "team 1").count() == 0


def test_coverage_with_one_based_pages(spark):
    good = body([{"id": 1}], 3)
    pages = fetches(spark, [(1, 5, 1, 0, 200, good), (2, 5, 3, 1, 200, good)])
    zero = ingest.page_coverage(pages, "players").first()
    one = ingest.page_coverage(pages, "players", first_page=1).first()
    assert (zero["pages_present"], zero["first_missing"]) == (1, 0)
    assert (one["pages_present"], one["first_missing"], one["pages_missing"]) == (2, 2, 1)


def test_clamped_weight(spark, team_list):
    recs = [game(1, "2025-05-15", 1, 2, 100, 90)]
    pages = fetches(spark, [(1, 1, 0, 0, 200, body(recs, 1))])
    plain = team_form.team_form_features(current_games(pages), team_list).first()["late_season_weight"]
    clamped = team_form.team_form_features(current_games(pages), team_list, clamp_weight=True).first()["late_season_weight"]
    assert plain > 1.0 and clamped == 1.0
