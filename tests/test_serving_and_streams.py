"""Protected upsert, JSON documents, and streams that equal the batch across a restart."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from cdrlens.operators import  serving

SLOT = dt.datetime(2026, 7, 8, 12, 0)
ALERT_SCHEMA = (
    "slot timestamp, period string, alert_type string, revenue_deviation_pct double, revenue_residual double, "
    "failures_in_slot long, impacted_subscribers long, retrying_subscribers long, dominant_cause string, "
    "dominant_cause_share_pct double, out_of_range int, failure_rate_actual double, failure_rate_forecast double, "
    "failure_rate_residual double, alert_status string"
)


def _alert(slot, period, atype, dev, status="active"):
    return (slot, period, atype, dev, -1.0, 3, 2, 1, "cause", 50.0, 0, None, None, None, status)


def test_upsert_keeps_status_and_omitted_rows_and_is_idempotent(spark, scratch):
    stored_rows = [
        _alert(SLOT, "validation_retrospective", None, -40.0, " Resolved "),
        _alert(SLOT + dt.timedelta(minutes=30), "test_aveugle", "ca", 35.0, "acknowledged"),
    ]
    stored = spark.createDataFrame(stored_rows, ALERT_SCHEMA).withColumn(
        "alert_id", serving.alert_id(F.col("slot"), F.col("period"), F.col("alert_type"))
    )
    batch_rows = [
        (SLOT, "validation_retrospective", None, float("nan"), -9.0, 4, None, None, "new cause", 60.0, 1, None, None, None, "active"),
        _alert(SLOT + dt.timedelta(minutes=30), "test_aveugle", "taux_echec", 10.0),
        _alert(SLOT + dt.timedelta(hours=5), "test_aveugle", "ca", 99.0),
    ]
    batch = spark.createDataFrame(batch_rows, ALERT_SCHEMA)
    table = f"{scratch}/alerts"
    merged, v1 = serving.write_upsert(spark, table, batch, seed=stored)
    rows = {r.alert_id: r for r in merged.collect()}
    assert len(rows) == 4
    kept = rows["2026-07-08T12:00:00_validation_retrospective_None"]
    assert kept.alert_status == " Resolved " and kept.revenue_deviation_pct is None and kept.dominant_cause == "new cause"
    assert rows["2026-07-08T12:30:00_test_aveugle_ca"].alert_status == "acknowledged"  # left out of the batch
    assert rows["2026-07-08T12:30:00_test_aveugle_taux_echec"].alert_status == "active"
    again, v2 = serving.write_upsert(spark, table, batch)
    assert v2 != v1
    cols = sorted(merged.columns)
    a = merged.select(cols).toPandas().sort_values("alert_id").reset_index(drop=True)
    b = again.select(cols).toPandas().sort_values("alert_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_documents_keep_nulls_and_iso_timestamps(spark):
    df = spark.createDataFrame([("a", SLOT, float("nan"), None, "é")], "alert_id string, slot timestamp, x double, y long, t string")
    doc = json.loads(serving.to_documents(df, "alert_id").first().document)
    assert doc == {"alert_id": "a", "slot": "2026-07-08T12:00:00", "x": None, "y": None, "t": "é"}


# Made-up record lines for the test, in two landing files; the second repeats
# one line of the first and brings a line that arrives late for its slot.
FILE_1 = [
    ("a.cdr", 1, "2026-07-01 10:00:00;10;0600000001;PASS_A;1.5;;success;155;s1"),
    ("a.cdr", 2, "2026-07-01 10:10:00;10;0600000002;PASS_A;;1;No balance;155;s2"),
    ("a.cdr", 3, "bad-time;10;0600000002;PASS_A;;1;No balance;155;s3"),
]
FILE_2 = [
    ("b.cdr", 1, "2026-07-01 10:00:00;10;0600000001;PASS_A;1.5;;success;155;s1"),
    ("b.cdr", 2, "2026-07-01 10:20:00;10;0600000002;PASS_A;;1;No balance;155;s4"),
    ("b.cdr", 3, "2026-07-01 11:00:00;11;0600000003;PASS_B;2;;success;155;s5"),
]


# Made-up failures over several landing files; the first holds a line dated far in the future.
DAILY_FAILURES = [
    [
        ("x_2026070110.cdr", 1, "2099-01-01 00:00:00;10;0600000009;PASS_A;;1;No balance;155;f0"),
        ("x_2026070110.cdr", 2, "2026-07-01 10:01:00;10;0600000001;PASS_A;;1;No balance;155;f1"),
    ],
    [
        ("x_2026070210.cdr", 1, "2026-07-01 10:01:00;10;0600000001;PASS_A;;1;No balance;155;f1"),
        ("x_2026070210.cdr", 2, "2026-07-01 10:02:00;10;0600000001;PASS_A;;1;No balance;155;f2"),
        ("x_2026070210.cdr", 3, "2026-07-02 10:01:00;10;0600000002;PASS_A;;2;Timeout;155;f3"),
    ],
    [("x_2026070310.cdr", 1, "2026-07-03 10:01:00;10;0600000003;PASS_A;;1;No balance;155;f4")],
    # A copy after three weeks, and an older file delivered last.
    [
        ("x_2026072410.cdr", 1, "2026-07-01 10:02:00;10;0600000001;PASS_A;;1;No balance;155;f2"),
        ("x_2026063010.cdr", 1, "2026-06-30 10:02:00;10;0600000004;PASS_A;;1;No balance;155;f5"),
    ],
]
