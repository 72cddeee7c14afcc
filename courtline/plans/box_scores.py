"""Box-score exports: clean lines, validation, minutes, normalization, export profile, game summary.

The flat exports land with exact repeats, lines repeated across files at a
season boundary, mid-game snapshots and NaN in the measures. `clean_lines`
reduces them to one line per box-score id; the reports in `players` read
those clean lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.calendar import parse_utc
from courtline.functions.numeric import clock_minutes, fill_zero, lenient_number, nan_to_null
from courtline.operators.materialize import checkpointed
from courtline.operators.scaling import apply_min_max, fit_min_max
from courtline.schemas import COUNT_MEASURES, NORM24, PCT_MEASURES
from courtline.sources import tables
from courtline.sources.csv import read_exports, write_csv

CLEAN_MEASURES = ["pts", "reb", "ast", "stl", "blk", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]
CLEAN_KEYS = [
    "game_id", "game_date", "game_season", "player_id", "team_id", "game_status", "game_home_team_id",
    "game_visitor_team_id", "game_home_team_score", "game_visitor_team_score",
]


# ---------------------------------------------------------------- clean lines

def clean_lines(box: DataFrame, measures: list[str] = CLEAN_MEASURES) -> DataFrame:
    """One clean line per box-score id, with its keys, `measures`, minutes, file and copies.

    Candidates of an id are its rows with game_status 'Final' if it has any,
    else all its rows; of those, the rows of the smallest source_file remain,
    and where several remain each value is their largest (NaN read as NULL).
    `copies` counts every landed row of the id.

    Two aggregations, both combining on the map side: first per
    (id, is final, source_file), which folds repeats however many there are;
    then per id, picking the best group with `min_by`.
    """
    final = F.coalesce(F.col("game_status") == "Final", F.lit(False))
    rows = box.select(
        "id", "source_file", final.alias("_final"),
        *[F.col(c) for c in CLEAN_KEYS],
        *[nan_to_null(c).alias(c) for c in measures],
        clock_minutes("min").alias("minutes"),
    )
    value_cols = [*CLEAN_KEYS, *measures, "minutes"]
    groups = rows.groupBy("id", "_final", "source_file").agg(
        *[F.max(c).alias(c) for c in value_cols], F.count(F.lit(1)).alias("_n"))
    preference = F.struct((~F.col("_final")).alias("not_final"), F.col("source_file"))
    best = groups.groupBy("id").agg(
        F.min_by(F.struct(*value_cols, "source_file"), preference).alias("_b"),
        F.sum("_n").alias("copies"),
    )
    out = best.select("id", *[F.col(f"_b.{c}").alias(c) for c in value_cols + ["source_file"]], "copies")
    return out.withColumn("game_date", parse_utc("game_date")).select("id", *value_cols, "source_file", "copies")


def run_box_score_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = clean_lines(tables.box_scores(spark, base_dir))
    if out_dir:
        lines.write.mode("errorifexists").parquet(f"{out_dir}/clean_lines")
    return lines


# ---------------------------------------------------------------- validation

def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def _rule(values: list[str], broken: Column) -> Column:
    """True when every value is present (not NULL, not NaN) and the rule is broken."""
    present = _valid(values[0])
    for v in values[1:]:
        present = present & _valid(v)
    return present & broken


def rule_checks() -> dict[str, Column]:
    """The arithmetic rules of a stat line, each a 'broken' predicate."""
    c = F.col
    non_negative = c(COUNT_MEASURES[0]) < 0
    for m in COUNT_MEASURES[1:]:
        non_negative = non_negative | (c(m) < 0)
    pct_out = (c("fg_pct") < 0) | (c("fg_pct") > 1) | (c("fg3_pct") < 0) | (c("fg3_pct") > 1) \
        | (c("ft_pct") < 0) | (c("ft_pct") > 1)
    return {
        "made_le_attempts": _rule(["fgm", "fga"], c("fgm") > c("fga")),
        "threes_le_attempts": _rule(["fg3m", "fg3a"], c("fg3m") > c("fg3a")),
        "free_throws_le_attempts": _rule(["ftm", "fta"], c("ftm") > c("fta")),
        "threes_le_made": _rule(["fg3m", "fgm"], c("fg3m") > c("fgm")),
        "rebounds_add_up": _rule(["reb", "oreb", "dreb"], c("reb") != c("oreb") + c("dreb")),
        "points_add_up": _rule(["pts", "fgm", "fg3m", "ftm"], c("pts") != 2 * c("fgm") + c("fg3m") + c("ftm")),
        "non_negative": _rule(COUNT_MEASURES, non_negative),
        "pct_in_range": _rule(PCT_MEASURES, pct_out),
    }


def validate_lines(box: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (quarantine, passing).

    The quarantine has one row per landed row and broken rule
    (id, source_file, game_id, player_id, rule); passing rows break no rule.
    Both come from one map-only projection of the input.
    """
    checks = rule_checks()
    broken = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in checks.items()]), lambda r: r.isNotNull())
    flagged = box.withColumn("_broken", broken)
    quarantine = flagged.select("id", "source_file", "game_id", "player_id", F.explode("_broken").alias("rule"))
    passing = flagged.filter(F.size("_broken") == 0).drop("_broken")
    return quarantine, passing


def run_box_score_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    quarantine, passing = validate_lines(tables.box_scores(spark, base_dir))
    if out_dir:
        quarantine.write.mode("errorifexists").parquet(f"{out_dir}/box_score_quarantine")
        passing.write.mode("errorifexists").parquet(f"{out_dir}/box_score_valid")
    return quarantine


# ---------------------------------------------------------------- minutes

def minutes_parse(box: DataFrame) -> DataFrame:
    return box.select("id", "source_file", "min",
                      lenient_number("min").alias("minutes_lenient"),
                      clock_minutes("min").alias("minutes_clock"))


def run_minutes_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return minutes_parse(tables.box_scores(spark, base_dir))


# ---------------------------------------------------------------- normalization

def cleaned_measures(box: DataFrame, keep: list[str] | None = None, clock: bool = False) -> DataFrame:
    """id, source_file, game_id, player_id and the 24 measures as numbers, NaN and NULL filled with 0.

    min is read leniently: only a plain decimal number counts, clock text is 0.
    With `clock`, `min_clock` follows: the minutes with '34:12' read as 34.2.
    `keep` names further input columns to carry along unchanged.
    """
    measures = []
    for m in NORM24:
        value = lenient_number("min") if m == "min" else F.col(m).cast("double")
        measures.append(fill_zero(value).alias(m))
    if clock:
        measures.append(fill_zero(clock_minutes("min")).alias("min_clock"))
    return box.select("id", "source_file", "game_id", "player_id", *measures, *(keep or []))


def normalize_per_file(box: DataFrame, keep: list[str] | None = None, clock: bool = False,
                       only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Min-max scale the 24 measures (and `min_clock`) within each export file; every landed row is kept.

    `only` picks the landed rows to return; the bounds are always those of all rows of a file.
    """
    clean, measures = cleaned_measures(box, keep, clock), NORM24 + ["min_clock"] * clock
    bounds = checkpointed(fit_min_max(clean, measures, by=["source_file"]))
    return apply_min_max(cleaned_measures(only(box), keep, clock) if only else clean, bounds, measures, by=["source_file"])


def normalize_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read every CSV export of a folder, tag its rows with its name and normalize them per export."""
    keys = ["id", "game_id", "player_id"]
    rows = read_exports(spark, exports_dir, keys + NORM24)
    numbers = {c: F.col(c).try_cast("bigint" if c in keys else "double") for c in rows.columns if c not in ("min", "source_file")}
    return normalize_per_file(rows.withColumns(numbers), clock=True)


def normalize_global(box: DataFrame) -> DataFrame:
    """Min-max scale the 24 measures with one set of bounds over all files."""
    clean = cleaned_measures(box)
    return apply_min_max(clean, fit_min_max(clean, NORM24), NORM24)


def run_box_score_normalization(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    normalized = normalize_per_file(tables.box_scores(spark, base_dir))
    if out_dir:
        normalized.write.mode("errorifexists").parquet(f"{out_dir}/normalized_box_scores")
        write_csv(spark.read.parquet(f"{out_dir}/normalized_box_scores"), f"{out_dir}/normalized_box_scores_csv")
    return normalized


def run_csv_export_normalization(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """`base_dir` is the folder of CSV exports."""
    normalized = normalize_exports(spark, base_dir)
    if out_dir:
        normalized.write.mode("errorifexists").parquet(f"{out_dir}/normalized_exports")
        normalized = spark.read.parquet(f"{out_dir}/normalized_exports")
        write_csv(normalized, f"{out_dir}/normalized_exports_csv")
    return normalized


def run_box_score_normalization_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_global(tables.box_scores(spark, base_dir))


# ---------------------------------------------------------------- export profile

def export_overlap_report(box: DataFrame) -> DataFrame:
    """Per export file: rows, distinct ids, exact repeats, ids shared with other files, live rows, seasons."""
    # A digest of all values stands for a row, with NULLs told apart by place; NaN equals NaN and 0.0 equals -0.0, as in grouping.
    columns = sorted(box.columns)
    values = [F.when(F.isnan(c), F.lit("NaN")).when(F.col(c) == 0, F.lit("0")).otherwise(F.col(c).cast("string")) if kind in ("double", "float")
              else F.col(c).cast("string") for c, kind in ((c, dict(box.dtypes)[c]) for c in columns)]
    digest = F.unhex(F.sha2(F.to_json(F.array(*values)), 256))
    live = F.when(F.coalesce(F.col("game_status") == "Final", F.lit(False)), 0).otherwise(1)
    seasons = [F.min("first_season").alias("first_season"), F.max("last_season").alias("last_season")]
    different = box.select("id", "source_file", digest.alias("_row"), live.alias("_live"), "game_season").groupBy("id", "source_file", "_row").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_live").alias("live_rows"), F.min("game_season").alias("first_season"), F.max("game_season").alias("last_season"))
    per_id = different.groupBy("id", "source_file").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("live_rows").alias("live_rows"), *seasons)
    shared = F.count(F.lit(1)).over(Window.partitionBy("id")) > 1
    return per_id.withColumn("_shared", shared.cast("int")).filter("source_file is not null").groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"), (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
        F.sum("_shared").cast("bigint").alias("shared_ids"), F.sum("live_rows").alias("live_rows"), *seasons)


def run_export_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_overlap_report(tables.box_scores(spark, base_dir))


# ---------------------------------------------------------------- game summary

def game_summary(box: DataFrame) -> DataFrame:
    """One row per game from its landed lines; scores are the largest seen, since snapshots run lower."""
    players = F.array_sort(F.collect_set("player_id"))
    out = box.groupBy("game_id").agg(
        F.min("game_date").alias("game_date"),
        F.max("game_season").alias("game_season"),
        F.max("game_home_team_id").alias("home_team_id"),
        F.max("game_visitor_team_id").alias("visitor_team_id"),
        F.max("game_home_team_score").alias("home_score"),
        F.max("game_visitor_team_score").alias("visitor_score"),
        F.count(F.lit(1)).alias("lines"),
        players.alias("roster"),
    )
    return out.select(
        "game_id", parse_utc("game_date").alias("game_date"), "game_season", "home_team_id", "visitor_team_id",
        "home_score", "visitor_score", F.coalesce(F.col("home_score") > F.col("visitor_score"), F.lit(False)).alias("home_win"),
        "lines", F.size("roster").cast("bigint").alias("players"), "roster",
    )


def run_game_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return game_summary(tables.box_scores(spark, base_dir))
