"""Declared schemas of the landed API records and the measure lists the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, B = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TEAM = _struct(
    ("id", L), ("abbreviation", S), ("city", S), ("conference", S),
    ("division", S), ("full_name", S), ("name", S),
)

PLAYER_RECORD = _struct(
    ("id", L), ("first_name", S), ("last_name", S), ("position", S),
    ("height_feet", D), ("height_inches", D), ("weight_pounds", D), ("team", TEAM),
)

GAME_RECORD = _struct(
    ("id", L), ("date", S), ("home_team", TEAM), ("home_team_score", L), ("period", L),
    ("postseason", B), ("season", L), ("status", S), ("time", S),
    ("visitor_team", TEAM), ("visitor_team_score", L),
)

# The 15 counting measures of a box-score line, then its three shooting fractions.
COUNT_MEASURES = [
    "ast", "blk", "dreb", "fg3a", "fg3m", "fga", "fgm", "fta", "ftm",
    "oreb", "pf", "pts", "reb", "stl", "turnover",
]
PCT_MEASURES = ["fg3_pct", "fg_pct", "ft_pct"]

STAT_GAME = _struct(
    ("id", L), ("date", S), ("home_team_id", L), ("home_team_score", L), ("period", L),
    ("postseason", B), ("season", L), ("status", S), ("time", S),
    ("visitor_team_id", L), ("visitor_team_score", L),
)
STAT_PLAYER = _struct(
    ("id", L), ("first_name", S), ("last_name", S), ("position", S),
    ("height_feet", D), ("height_inches", D), ("weight_pounds", D), ("team_id", L),
)
STAT_RECORD = T.StructType(
    [T.StructField("id", L, True)]
    + [T.StructField(m, D, True) for m in COUNT_MEASURES + PCT_MEASURES]
    + [
        T.StructField("min", S, True),
        T.StructField("game", STAT_GAME, True),
        T.StructField("player", STAT_PLAYER, True),
        T.StructField("team", TEAM, True),
    ]
)

RECORD_SCHEMAS = {"players": PLAYER_RECORD, "games": GAME_RECORD, "stats": STAT_RECORD}

META = _struct(
    ("total_pages", L), ("current_page", L), ("next_page", L), ("per_page", L), ("total_count", L),
)


def envelope(record: T.StructType) -> T.StructType:
    """The page envelope `{"data": [record, ...], "meta": {...}}`."""
    return _struct(("data", T.ArrayType(record, True)), ("meta", META))


# The 19 box-score measures used as model features, in their fixed order.
BOX19 = [
    "ast", "blk", "dreb", "fg3_pct", "fg3a", "fg3m", "fg_pct", "fga", "fgm",
    "ft_pct", "fta", "ftm", "min", "oreb", "pf", "pts", "reb", "stl", "turnover",
]

# The 24 measures scaled by box-score normalization: BOX19, both game scores, player size.
NORM24 = BOX19 + [
    "game_home_team_score", "game_visitor_team_score",
    "player_height_feet", "player_height_inches", "player_weight_pounds",
]

# The 25 columns averaged over a player's earlier lines, in their output order.
AVG25 = [
    "id", "ast", "blk", "dreb", "fg3_pct", "fg3a", "fg3m", "fg_pct", "fga",
    "fgm", "ft_pct", "fta", "min", "ftm", "oreb", "pf", "pts", "reb", "stl",
    "turnover", "game_visitor_team_score", "game_home_team_score",
    "player_height_feet", "player_height_inches", "player_weight_pounds",
]
