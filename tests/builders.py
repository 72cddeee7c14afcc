"""Small made-up inputs for the job tests: page fetches, game records and box-score rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

FETCH_DDL = "fetch_id bigint, crawl_id bigint, page bigint, fetched_at timestamp, http_status int, body string"


def body(records: list[dict], total_pages: int) -> str:
    return json.dumps({"data": records, "meta": {"total_pages": total_pages}})


def fetches(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (fetch_id, crawl_id, page, seconds after a fixed start, http_status, body)."""
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(f, c, p, start + dt.timedelta(seconds=s), st, b) for f, c, p, s, st, b in rows], FETCH_DDL)


def team(i: int | None) -> dict | None:
    return None if i is None else {"id": i, "abbreviation": f"T{i:02d}", "full_name": f"Team {i}"}


def game(i: int, date: str, home: int, visitor: int, hs: int | None, vs: int | None, status: str = "Final",
         season: int | None = None) -> dict:
    return {"id": i, "date": f"{date}T00:00:00.000Z", "home_team": team(home), "visitor_team": team(visitor),
            "home_team_score": hs, "visitor_team_score": vs, "status": status, "postseason": False,
            "season": season or int(date[:4]), "period": 4, "time": " "}


BOX_DDL = ", ".join([
    "id bigint", *[f"{m} double" for m in ["ast", "blk", "dreb", "fg3_pct", "fg3a", "fg3m", "fg_pct", "fga", "fgm",
                                           "ft_pct", "fta", "ftm"]],
    "min string", *[f"{m} double" for m in ["oreb", "pf", "pts", "reb", "stl", "turnover"]],
    "game_id bigint", "game_date string", "game_home_team_id bigint", "game_home_team_score bigint",
    "game_period bigint", "game_postseason boolean", "game_season bigint", "game_status string", "game_time string",
    "game_visitor_team_id bigint", "game_visitor_team_score bigint", "player_id bigint", "player_first_name string",
    "player_last_name string", "player_height_feet double", "player_height_inches double",
    "player_weight_pounds double", "player_position string", "player_team_id bigint", "team_id bigint",
    "team_abbreviation string", "team_full_name string", "source_file string",
])
BOX_COLUMNS = [c.split()[0] for c in BOX_DDL.split(", ")]


def box_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Box-score rows from dicts; absent columns are NULL, game_date takes a plain date."""
    out = []
    for r in rows:
        r = dict(r)
        if "game_date" in r and len(r["game_date"]) == 10:
            r["game_date"] = r["game_date"] + "T00:00:00.000Z"
        r.setdefault("source_file", "file_a.csv")
        r.setdefault("game_status", "Final")
        r.setdefault("game_season", 2020)
        out.append(tuple(r.get(c) for c in BOX_COLUMNS))
    return spark.createDataFrame(out, BOX_DDL)
