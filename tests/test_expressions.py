import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from cdrlens.functions import expressions as X


def test_hmac_matches_python_for_short_block_and_long_keys(spark):
    texts = ["999000001319", "", "0612345678", "ünïcode-номер"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    for key in ["k", "x" * 64, "long-key-" * 12, "clé"]:
        got = dict(df.select("s", X.hmac_sha256_hex(F.col("s"), key).alias("h")).collect())
        for t in texts:
            want = "" if t == "" else hmac.new(key.encode(), t.encode(), hashlib.sha256).hexdigest()
            assert got[t] == want
        assert got[None] is None


def test_empty_key_is_refused():
    with pytest.raises(ValueError):
        X.hmac_sha256_hex(F.col("s"), "")


def test_price_and_code_parsing(spark):
    rows = [("1.5", "007"), ("1.50", "1.0"), ("abc", " 5"), ("1,50", "E12"), ("", ""), ("0", "1.5"), ("NA", "0501"), ("NaN", "x")]
    df = spark.createDataFrame(rows, "p string, c string")
    got = df.select(X.parse_price(F.col("p")).alias("p"), X.parse_result_code(F.col("c")).alias("c")).collect()
    assert [r.p for r in got] == [1.5, 1.5, None, None, None, 0.0, None, None]
    assert [r.c for r in got] == [7, 1, 5, None, None, None, 501, None]


def test_strict_timestamp_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("2026-07-01 10:29:59",), ("",)], "t string")
    vals = [r[0] for r in ok.select(X.strict_timestamp(F.col("t"))).collect()]
    assert vals == [dt.datetime(2026, 7, 1, 10, 29, 59), None]
    bad = spark.createDataFrame([("2024-13-40 00:00:00",)], "t string")
    with pytest.raises(Exception):
        bad.select(X.strict_timestamp(F.col("t"))).collect()
    assert bad.select(X.lenient_timestamp(F.col("t"))).collect()[0][0] is None


def test_slots_and_calendar(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 4, 10, 29, 59),), (dt.datetime(2026, 7, 4, 10, 30, 0),), (dt.datetime(2026, 7, 6, 0, 0),)],
        "ts timestamp",
    )
    rows = df.select(
        X.floor_slot(F.col("ts")).alias("s"), X.weekday_monday0(F.col("ts")).alias("w"),
        X.is_weekend(F.col("ts")).alias("we"), X.hour_of_day(F.col("ts")).alias("h"),
    ).collect()
    assert [r.s for r in rows] == [dt.datetime(2026, 7, 4, 10, 0), dt.datetime(2026, 7, 4, 10, 30), dt.datetime(2026, 7, 6)]
    assert [(r.w, r.we, r.h) for r in rows] == [(5, 1, 10), (5, 1, 10), (0, 0, 0)]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (3.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(X.rround(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.38, 2.5, 3.5, -0.12]
    got0 = [r[0] for r in df.select(X.rround(F.col("x"), 0)).collect()]
    assert got0 == [0.0, 0.0, 2.0, 4.0, -0.0]
