"""Team efficiency per season: points per possession and the four factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.box_scores import clean_lines
from courtline.sources import tables

TOTALS = ["pts", "fgm", "fga", "fg3m", "ftm", "fta", "oreb", "dreb", "turnover"]


def team_season_efficiency(lines: DataFrame) -> DataFrame:
    """Ratings of each team and season from clean lines with all of `TOTALS`.

    One aggregation per game sums the lines of both its sides, so a team meets
    its opponent's totals without joining the lines with themselves. A second
    one sums a team's games. Missing counts are 0; games in which one side has
    no lines are left out.
    """
    home, visitor = F.col("game_home_team_id"), F.col("game_visitor_team_id")
    side = {"h": F.col("team_id") == home, "v": F.col("team_id") == visitor}
    games = lines.where((home != visitor) & (side["h"] | side["v"])).groupBy("game_id", "game_season", home, visitor).agg(
        *[F.count(F.when(own, 1)).alias(f"{s}_lines") for s, own in side.items()],
        *[F.sum(F.when(own, F.coalesce(t, F.lit(0.0))).otherwise(0.0)).alias(f"{s}_{t}") for s, own in side.items() for t in TOTALS])
    sides = F.array(*[
        F.struct(team.alias("team_id"), *[F.col(f"{own}_{t}").alias(t) for t in TOTALS], *[F.col(f"{other}_{t}").alias(f"opp_{t}") for t in TOTALS])
        for team, own, other in ((home, "h", "v"), (visitor, "v", "h"))])
    both = games.where("h_lines > 0 and v_lines > 0").select("game_season", F.inline(sides))
    sums = both.groupBy("team_id", "game_season").agg(
        F.count(F.lit(1)).alias("games"), *[F.sum(c).alias(c) for t in TOTALS for c in (t, f"opp_{t}")])
    possessions, opponent = (F.col(f"{p}fga") + 0.44 * F.col(f"{p}fta") - F.col(f"{p}oreb") + F.col(f"{p}turnover") for p in ("", "opp_"))

    def ratio(top, below):
        return F.when(below != 0, top / below)

    return sums.select(
        "team_id", "game_season", "games", possessions.alias("possessions"),
        ratio(100 * F.col("pts"), possessions).alias("off_rating"), ratio(100 * F.col("opp_pts"), opponent).alias("def_rating"),
        ratio(F.col("fgm") + 0.5 * F.col("fg3m"), F.col("fga")).alias("efg_pct"), ratio(F.col("turnover"), possessions).alias("turnover_rate"),
        ratio(F.col("oreb"), F.col("oreb") + F.col("opp_dreb")).alias("oreb_pct"), ratio(F.col("ftm"), F.col("fga")).alias("ft_rate"))


def run_team_season_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_season_efficiency(clean_lines(tables.box_scores(spark, base_dir), TOTALS))
