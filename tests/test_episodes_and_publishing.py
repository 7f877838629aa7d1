"""Incident episodes against a slot-by-slot count, and published tables after a crash. All rows are made up."""

import datetime as dt
import random
from collections import Counter

import pytest

from cdrlens import config as C
from cdrlens.operators import episodes, serving

START = dt.datetime(2026, 7, 1)
SLOT = dt.timedelta(minutes=30)


def test_episodes_equal_a_count_by_hand(spark):
    draw = random.Random(4)
    alerts = [
        (START + k * SLOT, draw.choice([-5.5, -1.25, 3.0]), draw.choice([None, C.ALERT_REVENUE, C.ALERT_RATE, C.ALERT_BOTH]))
        for k in range(60)
        if draw.random() < 0.7
    ]
    causes = ["Timeout", "No balance", "Odd"]
    records = [
        (START + dt.timedelta(seconds=draw.randrange(40 * 1800)), draw.choice(["a", "b", "c", ""]), draw.choice([C.FAILURE, C.SUCCESS]), draw.choice(causes))
        for _ in range(400)
    ]
    incidents = [("late", START + 5 * SLOT, START + 9 * SLOT), ("early", START + 4 * SLOT, START + 9 * SLOT)]
    statuses = {"Timeout": C.STATUS_TECHNICAL, "No balance": C.STATUS_BUSINESS}
    found = episodes.incident_episodes(
        spark.createDataFrame(alerts, "target_slot timestamp, revenue_residual double, alert_type string"),
        spark.createDataFrame(records, "ts timestamp, subscriber string, event_type string, error_description string"),
        spark.createDataFrame(incidents, "name string, start_ts timestamp, end_ts timestamp"),
        spark.createDataFrame([(*item, "") for item in statuses.items()], "cause string, status string, interpretation string"),
    )
    runs = []
    for slot, residual, kind in alerts:
        if residual < 0 or kind in (C.ALERT_RATE, C.ALERT_BOTH):
            if runs and runs[-1][-1][0] + SLOT == slot:
                runs[-1].append((slot, residual))
            else:
                runs.append([(slot, residual)])
    expected = []
    for run in runs:
        first, last = run[0][0], run[-1][0]
        failed = [r for r in records if first <= r[0] < last + SLOT and r[2] == C.FAILURE]
        counts = Counter(r[3] for r in failed)
        top = min(counts, key=lambda c: (-counts[c], c)) if counts else None
        known = [name for name, a, b in sorted(incidents, key=lambda i: i[1]) if a <= last and b >= first]
        expected.append((
            first, last, len(run), round(sum(r for _, r in run), 2), len(failed), len({r[1] for r in failed}),
            top or C.NO_FAILURE_LABEL, round(100 * counts[top] / len(failed), 1) if top else 0.0,
            statuses.get(top, C.STATUS_TO_CHECK) if top else None, known[0] if known else None,
        ))
    assert [tuple(r) for r in found.orderBy("start_slot").collect()] == expected


@pytest.mark.parametrize("step", ["write_rows", "mark_finished"])
def test_a_crash_while_publishing_loses_nothing(spark, data_dir, scratch, monkeypatch, step):
    batch = spark.read.parquet(f"{data_dir}/sf0.001/alert_batch.parquet")
    seed = spark.read.parquet(f"{data_dir}/sf0.001/alert_index.parquet")
    table = f"{scratch}/alerts"
    before, _ = serving.write_upsert(spark, table, batch, seed=seed)
    statuses = {r.alert_id: r.alert_status for r in before.collect()}

    def crash(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as patch:
        patch.setattr(serving, step, crash)
        with pytest.raises(OSError):
            serving.write_upsert(spark, table, batch)
    assert {r.alert_id: r.alert_status for r in serving.read_published(spark, table).collect()} == statuses
    after, _ = serving.write_upsert(spark, table, batch)
    assert {r.alert_id: r.alert_status for r in after.collect()} == statuses
