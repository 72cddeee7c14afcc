"""Property checks with generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.operators.running import running_sums

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(1, 25), inclusive=st.booleans())
def test_running_sums_match_a_single_window(spark, rows, width, inclusive):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], "k int, t int, id int, v int")
    got = running_sums(df, ["k"], ["t", "id"], {"s": F.col("v")}, bucket=(F.col("t") / width).cast("int"),
                       inclusive=inclusive)
    frame = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    want = df.select("id", F.coalesce(F.sum("v").over(frame), F.lit(0)).alias("s"))
    assert {r["id"]: r["s"] for r in got.collect()} == {r["id"]: r["s"] for r in want.collect()}


FETCHES = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 9), st.sampled_from(["good", "bad_json", "no_data", "429"]),
              st.integers(1, 8)),
    min_size=1, max_size=40,
)


def _coverage_by_hand(rows):
    """Expected coverage per crawl from (crawl, page, kind, total_pages, seconds, fetch_id) rows."""
    out = {}
    for crawl in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == crawl]
        usable = [r for r in mine if r[2] == "good"]
        total = min(usable, key=lambda r: (r[1], r[4], r[5]))[3] if usable else None
        present = {r[1] for r in usable if total is not None and 0 <= r[1] < total}
        missing = [p for p in range(total or 0) if p not in present]
        out[crawl] = (total, len(present), None if total is None else total - len(present),
                      missing[0] if missing else None, len(mine), len(mine) - len(usable))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=FETCHES)
def test_page_coverage_matches_a_count_by_hand(spark, spec):
    from courtline.plans.ingest import page_coverage
    from .builders import body, fetches

    # Made-up fetches: good pages, truncated bodies, bodies without data and rate-limited responses.
    texts = {"bad_json": '{"data":[{"id":', "no_data": '{"meta":{"total_pages":3}}', "429": '{"message":"Too many"}'}
    rows = []
    for i, (crawl, page, kind, total) in enumerate(spec):
        text = body([{"id": i}], total) if kind == "good" else texts[kind]
        rows.append((i, crawl, page, 1000 - i, 429 if kind == "429" else 200, text))
    got = {r["crawl_id"]: (r["total_pages"], r["pages_present"], r["pages_missing"], r["first_missing"], r["fetches"],
                           r["failed_fetches"]) for r in page_coverage(fetches(spark, rows), "stats").collect()}
    want = _coverage_by_hand([(c, p, k, t, 1000 - i, i) for i, (c, p, k, t) in enumerate(spec)])
    assert got == want
