"""Landed page fetches of the paged API.

One fetch row is one HTTP response for one page of one crawl:
`fetch_id, crawl_id, page, fetched_at, http_status, body`. A fetch is
*usable* when its status is 200 and its body parses as JSON holding a
`data` array. Bodies are parsed once, in the scan stage, against the
declared record schema of the endpoint; the body text is dropped right
after so that no shuffle carries it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.schemas import META, RECORD_SCHEMAS, envelope

STRICT = {"allowSingleQuotes": "false"}
FETCH_COLS = ["fetch_id", "crawl_id", "page", "fetched_at", "http_status"]


def parse_fetches(fetches: DataFrame, endpoint: str) -> DataFrame:
    """Add `data`, `total_pages`, `total_count`, `usable` and `reason` to fetch rows, dropping `body`.

    reason is 'status' for a non-200 response, 'unparsable' for a body that is
    not valid JSON, 'no_data' for valid JSON without a data array, and NULL for
    a usable fetch. The second, schema-free parse only runs for the rows whose
    typed parse produced no data array. Bodies are parsed as the only element
    of an array, since the parser overlooks text after a complete value. The
    explode of one element keeps the optimizer from copying the parse into
    every filter and column that reads it. A data array that holds something
    other than records does not fit the schema as a whole; it is read element
    by element, and what is no record becomes a NULL one.
    """
    alone = F.concat(F.lit("["), "body", F.lit("]"))
    typed = F.from_json(alone, T.ArrayType(envelope(RECORD_SCHEMAS[endpoint])), STRICT)
    valid = F.size(F.from_json(alone, "array<string>", STRICT)) == 1
    loose = F.from_json(alone, T.ArrayType(T.StructType([T.StructField("data", T.ArrayType(T.StringType())), T.StructField("meta", META)])), STRICT)
    one_by_one = F.transform(loose, lambda page: F.struct(
        F.transform(page["data"], lambda r: F.when(r.startswith("{"), F.from_json(r, RECORD_SCHEMAS[endpoint], STRICT))).alias("data"), page["meta"].alias("meta")))
    out = fetches.select(*FETCH_COLS, "body", F.explode_outer(F.array(typed)).alias("_typed")).select(
        *FETCH_COLS, "body", F.when(F.size("_typed") == 1, F.get("_typed", F.lit(0))).alias("_typed"))
    out = out.select(*FETCH_COLS, "body", F.explode_outer(F.array(
        F.when(F.col("_typed.data").isNotNull() | (F.col("http_status") != 200), F.col("_typed")).otherwise(F.when(F.size(one_by_one) == 1, F.get(one_by_one, F.lit(0)))))).alias("_env"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(F.col("_env.data").isNotNull(), F.lit(None).cast("string"))
        .when(~F.coalesce(valid, F.lit(False)), F.lit("unparsable"))
        .otherwise(F.lit("no_data"))
    )
    return out.select(
        *FETCH_COLS,
        F.col("_env.data").alias("data"),
        F.col("_env.meta.total_pages").alias("total_pages"),
        F.col("_env.meta.total_count").alias("total_count"),
        reason.alias("reason"),
    ).withColumn("usable", F.col("reason").isNull())


def usable_fetches(fetches: DataFrame, endpoint: str) -> DataFrame:
    return parse_fetches(fetches, endpoint).filter("usable")


def latest_usable_per_page(fetches: DataFrame, endpoint: str) -> DataFrame:
    """Per (crawl_id, page), the usable fetch with the latest fetched_at, then the highest fetch_id.

    An aggregation with `max_by` rather than a ranking window: each task keeps
    only its best fetch per page before the shuffle, so a page fetched very
    many times costs one row per task, not one task for all its fetches.
    """
    usable = usable_fetches(fetches, endpoint)
    rest = [c for c in usable.columns if c not in ("crawl_id", "page")]
    best = usable.groupBy("crawl_id", "page").agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id")).alias("_w"))
    return best.select("crawl_id", "page", *[F.col(f"_w.{c}").alias(c) for c in rest])


def explode_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of each fetch's data array, with `pos`, its 0-based place in the array."""
    keep = keep or ["crawl_id", "page"]
    return parsed.select(*keep, F.posexplode("data").alias("pos", "record"))
