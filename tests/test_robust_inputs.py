"""Inputs that once changed results without a sign: junk numbers, short incidents, future-dated lines."""

from datetime import datetime

from pyspark.sql import functions as F

from cdrlens.functions import expressions as X
from cdrlens.operators import alerts, outcomes, series
from cdrlens.operators.serving import write_upsert
from cdrlens.plans.jobs import stream_slot_counts


def test_numbers_with_type_suffixes_are_junk(spark):
    texts = ["1d", "1.5f", "0x1p3", "1.50", " 5", "9007199254740993", "1.0", "007"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(X.parse_price(F.col("t")), X.parse_result_code(F.col("t"))).collect()
    assert [r[0] for r in rows[:4]] == [None, None, None, 1.5]
    assert [r[1] for r in rows] == [None, None, None, None, 5, 9007199254740993, 1, 7]


def test_an_incident_inside_one_slot_has_no_slots(spark):
    times = [("short", datetime(2026, 7, 1, 12, 10), datetime(2026, 7, 1, 12, 20))]
    assert series.incident_slots(spark.createDataFrame(times, "name string, start_ts timestamp, end_ts timestamp")).count() == 0


def test_a_future_dated_line_drops_no_later_lines(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    for name in ("offer_catalogue", "error_codes"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    # Made-up records: one file is dated 2099, the others follow day by day.
    days = ["2026-07-01", "2099-01-01", "2026-07-05", "2026-07-09"]
    arrivals = ["2026070110", "2026070111", "2026070510", "2026070910"]
    for day, hour in zip(days, arrivals, strict=True):
        line = f"{day} 10:05:00;1;221700000001;PASS;1.5;;success;155;sid=1"
        frame = spark.createDataFrame([(f"cdr_n1_{hour}.cdr", 1, line)], "source_file string, line_no long, line string")
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/cdr_lines.parquet")
    assert stream_slot_counts(spark, scratch).count() == 4


def test_an_unfinished_snapshot_does_not_block_the_next(spark, data_dir, scratch):
    batch = spark.read.parquet(f"{data_dir}/sf0.001/alert_batch.parquet")
    spark.range(1).write.parquet(f"{scratch}/t/v00001")
    merged, name = write_upsert(spark, f"{scratch}/t", batch)
    assert name == "v00002" and merged.count() == batch.count()


def test_alerts_describe_the_slot_that_deviated(spark):
    columns = "target_slot string, slot string, period string, " + ", ".join(
        f"{m}_{part} double" for m in ("revenue", "failure_rate") for part in ("actual", "forecast", "residual")
    )
    rows = [
        ("2026-07-10 11:00:00", "2026-07-10 10:30:00", "validation_retrospective", 50.0, 100.0, -50.0, 0.9, 0.1, 0.8),
        ("2026-07-10 11:30:00", "2026-07-10 11:00:00", "validation_retrospective", 99.0, 100.0, -1.0, 0.9, 0.1, 0.8),
        ("2026-07-28 11:00:00", "2026-07-28 10:30:00", "test_aveugle", 99.0, 100.0, -1.0, 0.9, 0.1, 0.8),
        ("2026-07-28 11:30:00", "2026-07-28 11:00:00", "test_aveugle", 50.0, 100.0, -50.0, 0.9, 0.1, 0.8),
    ]
    impact = spark.createDataFrame([("2026-07-10 11:00:00", 4, 2)], "slot string, impacted_subscribers long, retrying_subscribers long")
    causes = spark.createDataFrame(
        [("2026-07-10 10:30:00", 9, "other", 50.0), ("2026-07-10 11:00:00", 7, "timeout", 80.0)],
        "slot string, failures_in_slot long, dominant_cause string, dominant_cause_share_pct double",
    )
    found = {r.target_slot: r for r in alerts.target_slot_alerts(spark.createDataFrame(rows, columns), impact, causes).collect()}
    assert {slot: r.alert_type for slot, r in found.items()} == {
        "2026-07-10 11:00:00": None,
        "2026-07-28 11:00:00": "taux_echec",
        "2026-07-28 11:30:00": "ca_et_taux_echec",
    }
    first = found["2026-07-10 11:00:00"]
    assert (first.slot, first.failures_in_slot, first.impacted_subscribers, first.dominant_cause) == ("2026-07-10 10:30:00", 7, 4, "timeout")
    assert found["2026-07-28 11:00:00"].impacted_subscribers == 0


def test_failed_purchases_are_answered_across_spans_of_time(spark):
    rows = [
        ("a", "2026-07-01 05:50:00", "transaction_failed"),  # completed 30 minutes later, in the next span
        ("a", "2026-07-01 06:20:00", "transaction_success"),
        ("b", "2026-07-01 05:50:00", "transaction_failed"),  # one second too late
        ("b", "2026-07-01 06:20:01", "transaction_success"),
        ("c", "2026-07-01 09:00:00", "transaction_failed"),  # retried, and the retry given up
        ("c", "2026-07-01 09:10:00", "transaction_failed"),
        ("d", "2026-07-01 09:00:00", "transaction_failed"),  # the same second is not later
        ("d", "2026-07-01 09:00:00", "transaction_success"),
        ("", "2026-07-01 09:00:00", "transaction_failed"),
    ]
    clean = spark.createDataFrame(rows, "subscriber string, ts string, event_type string").selectExpr(
        "subscriber", "cast(ts as timestamp) ts", "event_type", "'' offer", "'full' error_description", "1.5D price"
    )
    assert [tuple(r) for r in outcomes.failed_purchase_outcomes(clean).collect()] == [("full", 5, 1, 1, 3, 20.0, 4.5)]
