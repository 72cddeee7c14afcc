"""Ingest of the landed page fetches: rosters, games, box scores, and page audits.

Every job parses the page bodies once, against the declared record schema
of the endpoint, and keeps only the usable fetch (status 200, a data
array) with the latest fetched_at (then highest fetch_id) of each
(crawl_id, page). Records are never deduplicated across pages: a record
that the API repeated at the top of the next page gives two rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.calendar import parse_utc
from courtline.operators.flatten import flat_columns, prefixed_struct
from courtline.operators.materialize import checkpointed
from courtline.sources import tables
from courtline.sources.csv import write_csv, write_csv_with_index
from courtline.sources.pages import explode_records, latest_usable_per_page, parse_fetches, usable_fetches

ENDPOINTS = ["players", "games", "stats"]


# ---------------------------------------------------------------- rosters

def team_text(team: str = "record.team") -> list:
    """Team id as decimal text and the team abbreviation; a NULL team, `{}` or an absent key gives ''."""
    t = F.col(team)
    return [
        F.coalesce(t.getField("id").cast("string"), F.lit("")).alias("team_id"),
        F.coalesce(t.getField("abbreviation"), F.lit("")).alias("team"),
    ]


def roster_ingest(player_fetches: DataFrame) -> DataFrame:
    """One roster row per player record of the usable, latest fetch of each page."""
    records = explode_records(latest_usable_per_page(player_fetches, "players"))
    return records.select(
        "crawl_id", "page", "pos",
        *[F.col(f"record.{c}").alias(c) for c in
          ["id", "first_name", "last_name", "position", "height_feet", "height_inches", "weight_pounds"]],
        *team_text(),
    )


def run_roster_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    roster = roster_ingest(tables.page_fetches(spark, base_dir, "players"))
    if out_dir:
        roster.write.mode("errorifexists").parquet(f"{out_dir}/roster")
    return roster


# ---------------------------------------------------------------- games

TEAM_FIELDS = ["id", "abbreviation", "full_name"]


def flat_game_records(records: DataFrame) -> DataFrame:
    """Game records as flat rows: parsed UTC date and prefixed home and visitor team fields."""
    r = "record"
    return records.select(
        *[c for c in ["crawl_id", "page", "pos", "fetch_id", "fetched_at"] if c in records.columns],
        F.col(f"{r}.id").alias("id"),
        parse_utc(F.col(f"{r}.date")).alias("date"),
        *[F.col(f"{r}.{c}").alias(c) for c in
          ["season", "status", "period", "postseason", "home_team_score", "visitor_team_score"]],
        *prefixed_struct(f"{r}.home_team", TEAM_FIELDS, "home_team"),
        *prefixed_struct(f"{r}.visitor_team", TEAM_FIELDS, "visitor_team"),
    )


def with_row_index(df: DataFrame, order: tuple[str, str, str] = ("crawl_id", "page", "pos")) -> DataFrame:
    """Add `row_index`, the 0-based rank of each row by (crawl_id, page, pos), without gaps.

    The rank is assembled from offsets rather than one global window: rows are
    counted per (crawl, page), pages get running offsets within their crawl
    (a window partitioned by crawl over one row per page), and crawls get
    offsets over the few crawl totals. Only these small count tables are
    ordered; the rows themselves get their index through a join on
    (crawl_id, page).
    """
    crawl, page, pos = order
    counts = df.groupBy(crawl, page).agg(F.count(F.lit(1)).alias("_n"))
    in_crawl = Window.partitionBy(crawl).orderBy(page).rowsBetween(Window.unboundedPreceding, -1)
    per_page = counts.withColumn("_page_off", F.coalesce(F.sum("_n").over(in_crawl), F.lit(0)))
    crawl_totals = counts.groupBy(crawl).agg(F.sum("_n").alias("_crawl_n"))
    over_crawls = Window.orderBy(crawl).rowsBetween(Window.unboundedPreceding, -1)
    crawl_off = crawl_totals.select(crawl, F.coalesce(F.sum("_crawl_n").over(over_crawls), F.lit(0)).alias("_crawl_off"))
    offsets = per_page.join(crawl_off, crawl).select(crawl, page, (F.col("_crawl_off") + F.col("_page_off")).alias("_off"))
    return df.join(offsets, [crawl, page]).withColumn("row_index", (F.col("_off") + F.col(pos)).cast("bigint")).drop("_off")


GAMES_COLUMNS = [
    "crawl_id", "page", "pos", "row_index", "id", "date", "season", "status", "period", "postseason",
    "home_team_score", "visitor_team_score", "home_team_id", "home_team_abbreviation", "home_team_full_name",
    "visitor_team_id", "visitor_team_abbreviation", "visitor_team_full_name",
]


def games_ingest(game_fetches: DataFrame) -> DataFrame:
    """One flat row per game record of the usable, latest fetch of each page, with its row index.

    The flat rows are written once, as the index is counted from them too.
    """
    records = explode_records(latest_usable_per_page(game_fetches, "games"))
    return with_row_index(checkpointed(flat_game_records(records))).select(*GAMES_COLUMNS)


def run_games_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    games = games_ingest(tables.page_fetches(spark, base_dir, "games"))
    if out_dir:
        games.write.mode("errorifexists").parquet(f"{out_dir}/games")
        write_csv_with_index(spark.read.parquet(f"{out_dir}/games"), "row_index", f"{out_dir}/games_csv")
    return games


# ---------------------------------------------------------------- box scores

def box_score_ingest(stat_fetches: DataFrame) -> DataFrame:
    """One flat row per box-score record: nested game, player and team fields become `<name>_<field>`."""
    from courtline.schemas import STAT_RECORD

    records = explode_records(latest_usable_per_page(stat_fetches, "stats"))
    return records.select("crawl_id", "page", "pos", *flat_columns(STAT_RECORD, path=F.col("record")))


def run_box_score_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    fetches = tables.page_fetches(spark, base_dir, "stats")
    lines = box_score_ingest(fetches)
    if out_dir:
        page_coverage(fetches, "stats").write.mode("errorifexists").parquet(f"{out_dir}/stat_page_coverage")
        lines.write.mode("errorifexists").parquet(f"{out_dir}/box_score_lines")
        write_csv(spark.read.parquet(f"{out_dir}/box_score_lines"), f"{out_dir}/box_score_lines_csv")
    return lines


# ---------------------------------------------------------------- page audits

def page_stats(parsed: DataFrame) -> DataFrame:
    """One row per (crawl_id, page) of parsed fetches: fetch counts, whether a usable fetch exists and
    the total_pages of its earliest usable fetch (then lowest fetch_id). Combines partially on the map side."""
    good = F.col("usable")
    return parsed.groupBy(*[c for c in ["endpoint"] if c in parsed.columns], "crawl_id", "page").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.when(good, 0).otherwise(1)).cast("bigint").alias("failed"),
        F.max(good.cast("int")).alias("present"),
        F.min_by(F.when(good, F.col("total_pages")), F.when(good, F.struct("fetched_at", "fetch_id"))).alias("page_total"),
    )


def coverage_from_page_stats(per_page: DataFrame, first_page: int = 0) -> DataFrame:
    """Roll per-page statistics up to one coverage row per (endpoint, crawl_id).

    Expected pages are first_page .. first_page + total_pages - 1 (0-based by
    default), total_pages taken from the usable fetch with the lowest page. The first missing page is the smallest of {0}
    and {p + 1 : p present} that is expected and not present, found with an
    anti join on (crawl_id, page), so no crawl is ever ordered inside one task.
    """
    crawl = ["endpoint", "crawl_id"]
    per_crawl = per_page.groupBy(*crawl).agg(
        F.min_by(F.when(F.col("present") == 1, F.col("page_total")),
                 F.when(F.col("present") == 1, F.col("page"))).alias("total_pages"),
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.sum("failed").cast("bigint").alias("failed_fetches"),
    )
    bounded = (
        per_page.filter("present = 1").select(*crawl, "page")
        .join(per_crawl.select(*crawl, "total_pages"), crawl)
        .filter((F.col("page") >= first_page) & (F.col("page") < F.col("total_pages") + first_page))
    )
    counted = bounded.groupBy(*crawl).agg(F.count(F.lit(1)).alias("pages_present"))
    starts = per_crawl.filter(F.col("total_pages").isNotNull()) \
        .select(*crawl, F.lit(first_page).cast("bigint").alias("page"), "total_pages")
    candidates = (
        bounded.select(*crawl, (F.col("page") + 1).alias("page"), "total_pages")
        .unionByName(starts)
        .filter(F.col("page") < F.col("total_pages") + first_page)
        .join(bounded.select(*crawl, "page"), [*crawl, "page"], "left_anti")
        .groupBy(*crawl).agg(F.min("page").alias("first_missing"))
    )
    present = F.coalesce("pages_present", F.lit(0)).cast("bigint")
    return (
        per_crawl.join(counted, crawl, "left").join(candidates, crawl, "left")
        .select(
            "endpoint", "crawl_id", "total_pages",
            present.alias("pages_present"),
            (F.col("total_pages") - present).cast("bigint").alias("pages_missing"),
            "first_missing", "fetches", "failed_fetches",
        )
    )


def page_coverage(fetches: DataFrame, endpoint: str, first_page: int = 0) -> DataFrame:
    """Coverage of every crawl of one endpoint.

    Bodies are parsed once and reduced to one row per page; that small table
    is checkpointed because the roll-up reads it in several branches.
    """
    parsed = parse_fetches(fetches, endpoint).withColumn("endpoint", F.lit(endpoint))
    return coverage_from_page_stats(checkpointed(page_stats(parsed)), first_page)


def page_coverage_audit(fetches_by_endpoint: dict[str, DataFrame]) -> DataFrame:
    parts = [page_coverage(df, ep) for ep, df in fetches_by_endpoint.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_page_coverage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_coverage_audit({ep: tables.page_fetches(spark, base_dir, ep) for ep in ENDPOINTS})


def quarantined_fetches(fetches: DataFrame, endpoint: str) -> DataFrame:
    """Every fetch that cannot be used, with its reason and whether a later usable fetch replaced it.

    Records are dropped right after parsing, and only fetch metadata is written and moves. The
    latest usable fetch time per page is an aggregation (combined per task
    before the shuffle), joined back to the unusable fetches.
    """
    meta = checkpointed(parse_fetches(fetches, endpoint).select("fetch_id", "crawl_id", "page", "fetched_at", "http_status", "reason", "usable"))
    last_good = meta.filter("usable").groupBy("crawl_id", "page").agg(F.max("fetched_at").alias("_last_good"))
    return (
        meta.filter(~F.col("usable"))
        .join(last_good, ["crawl_id", "page"], "left")
        .select(
            F.lit(endpoint).alias("endpoint"), "fetch_id", "crawl_id", "page", "fetched_at", "http_status", "reason",
            F.coalesce(F.col("_last_good") > F.col("fetched_at"), F.lit(False)).alias("refetched"),
        )
    )


def page_quarantine(fetches_by_endpoint: dict[str, DataFrame]) -> DataFrame:
    parts = [quarantined_fetches(df, ep) for ep, df in fetches_by_endpoint.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_page_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    bad = page_quarantine({ep: tables.page_fetches(spark, base_dir, ep) for ep in ENDPOINTS})
    if out_dir:
        bad.write.mode("errorifexists").parquet(f"{out_dir}/page_quarantine")
    return bad


def crawl_record_audit(fetches_by_endpoint: dict[str, DataFrame]) -> DataFrame:
    """Records that each crawl lost or collected twice, per (endpoint, crawl_id).

    The result set can shift while a crawl is paging: a record then stands on
    two pages, and another on none. Only ids leave the parse. Each id is reduced
    to the number of its records and its lowest page; a page overlaps if it holds
    an id whose lowest page comes before. Records of absent pages count as
    missing; `total_count` comes from the lowest page's first usable fetch.
    """
    crawl, out = ["endpoint", "crawl_id"], []
    for endpoint, fetches in fetches_by_endpoint.items():
        ids = usable_fetches(fetches, endpoint).select(
            F.lit(endpoint).alias("endpoint"), "crawl_id", "page", "fetched_at", "fetch_id", "total_count", F.transform("data", lambda r: r["id"]).alias("ids"))
        out.append(ids.groupBy(*crawl, "page").agg(
            F.max_by("ids", F.struct("fetched_at", "fetch_id")).alias("ids"), F.min_by(F.struct("total_count"), F.struct("fetched_at", "fetch_id")).alias("_total")))
    pages = checkpointed(reduce(DataFrame.unionByName, out))
    on_page = pages.select(*crawl, "page", F.explode("ids").alias("id")).where("id is not null").groupBy(*crawl, "id", "page").agg(F.count(F.lit(1)).alias("_n"))
    lowest = on_page.groupBy(*crawl, "id").agg(F.sum("_n").alias("_records"), F.min("page").alias("_lowest"), F.collect_list("page").alias("_pages"))
    counts = lowest.groupBy(*crawl).agg(F.sum("_records").alias("records"), F.count(F.lit(1)).alias("distinct_ids"))
    again = lowest.where(F.size("_pages") > 1).select(*crawl, "_lowest", F.explode("_pages").alias("page")).where("page > _lowest")
    overlaps = again.select(*crawl, "page").distinct().groupBy(*crawl).agg(F.count(F.lit(1)).alias("overlapping_pages"))
    totals = pages.groupBy(*crawl).agg(F.min_by("_total", "page")["total_count"].alias("total_count"))
    zero = {"records": 0, "distinct_ids": 0, "overlapping_pages": 0}
    return totals.join(counts, crawl, "left").join(overlaps, crawl, "left").fillna(zero).select(
        *crawl, "total_count", "records", "distinct_ids", (F.col("records") - F.col("distinct_ids")).alias("repeated_records"),
        (F.col("total_count") - F.col("distinct_ids")).alias("missing_records"), "overlapping_pages")


def run_crawl_record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl_record_audit({ep: tables.page_fetches(spark, base_dir, ep) for ep in ENDPOINTS})


# ---------------------------------------------------------------- score scaling

def games_score_scaling(games: DataFrame) -> DataFrame:
    """Min-max scale both scores of the flat games table over the whole input.

    A constant column becomes 0.0 in every row, NULL rows included; otherwise
    NULL stays NULL.
    """
    from courtline.operators.scaling import apply_min_max, fit_min_max

    scores = ["home_team_score", "visitor_team_score"]
    base = games.select("crawl_id", "page", "pos", "id", *[F.col(c).cast("double").alias(c) for c in scores])
    scaled = apply_min_max(base, fit_min_max(base, scores), scores, constant_fills_nulls=True)
    return scaled.select("crawl_id", "page", "pos", "id",
                         *[F.col(c).alias(f"{c}_scaled") for c in scores])


def run_games_score_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    fetches = tables.page_fetches(spark, base_dir, "games")
    records = explode_records(latest_usable_per_page(fetches, "games"))
    return games_score_scaling(flat_game_records(records))
