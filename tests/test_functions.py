"""Column expressions: lenient numbers, clock minutes, name tokens, calendar features."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.functions.calendar import late_season_weight, whole_days_until
from courtline.functions.names import first_token, name_tokens, second_token
from courtline.functions.numeric import clock_minutes, lenient_number


def test_lenient_and_clock_minutes(spark):
    texts = ["34", " 7 ", "1e2", "34:12", "", "NaN", "1d", None, "0:00", "\t12\n", "-3.5", ".5", "12:60", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", lenient_number("t").alias("l"), clock_minutes("t").alias("c")).collect()
    by_text = {r["t"]: (r["l"], r["c"]) for r in got}
    assert by_text["34"] == (34.0, 34.0)
    assert by_text[" 7 "] == (7.0, 7.0)
    assert by_text["1e2"] == (100.0, 100.0)
    assert by_text["34:12"][0] is None and abs(by_text["34:12"][1] - 34.2) < 1e-12
    for t in ["", "NaN", "1d", None, "12:60", "Infinity"]:
        assert by_text[t] == (None, None), t
    assert by_text["0:00"] == (None, 0.0)
    assert by_text["\t12\n"] == (12.0, 12.0)
    assert by_text["-3.5"] == (-3.5, -3.5)
    assert by_text[".5"] == (0.5, 0.5)


def test_name_tokens(spark):
    df = spark.createDataFrame([("  Ana\t Pérez  Jr. ",), ("solo",), ("",), (None,)], "n string")
    rows = df.select(name_tokens("n").alias("t")).select(
        first_token(F.col("t")).alias("a"), second_token(F.col("t")).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in rows] == [("Ana", "Pérez"), ("solo", None), (None, None), (None, None)]


def test_days_and_weight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 4, 14, 1, 0),), (dt.datetime(2024, 10, 15),), (dt.datetime(2025, 5, 15),), (None,)], "d timestamp")
    rows = df.select(whole_days_until(F.col("d"), dt.datetime(2025, 4, 15)).alias("days")) \
        .select("days", late_season_weight(F.col("days")).alias("w")).collect()
    assert [r["days"] for r in rows] == [0, 182, -30, None]
    assert abs(rows[1]["w"] - (1 - 182 / 365)) < 1e-12
    assert abs(rows[2]["w"] - (1 + 30 / 365)) < 1e-12
    assert rows[3]["w"] is None
