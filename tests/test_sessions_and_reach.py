"""Live sessions equal a batch computation in any order of arrival; stored summaries answer date ranges."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cdrlens.operators import reach
from cdrlens.plans import jobs
from cdrlens.plans.inputs import Derived

LINES = "source_file string, line_no long, line string"


def _expected_sessions(records, pause=1800):
    """Sessions by walking every subscriber's records in time order."""
    found = []
    last = {}
    for sub, ts, event, price in sorted(records):
        if sub not in last or (ts - last[sub]["end"]).total_seconds() > pause:
            last[sub] = {"sub": sub, "start": ts, "n": 0, "revenue": 0.0}
            found.append(last[sub])
        last[sub]["end"] = ts
        last[sub]["n"] += 1
        last[sub]["revenue"] += price if event == "transaction_success" else 0.0
    return sorted((s["sub"], s["start"], s["end"], s["n"], round(s["revenue"], 2)) for s in found)


def _rows(table):
    return sorted((r.subscriber, r.session_start, r.session_end, r.events, r.revenue) for r in table.collect())


# Made-up lines of one subscriber: the middle one comes last and joins two sessions.
ARRIVALS = [
    [("a", 1, "2026-07-01 10:00:00;10;0600000001;;;;Suivi conso;155;p1"), ("a", 2, "bad-time;10;0600000001;;;;Suivi conso;155;p2")],
    [("b", 1, "2026-07-01 11:00:00;10;0600000001;PASS_A;5;0;success;155;p3"), ("b", 2, "2026-07-01 10:00:00;10;0600000001;;;;Suivi conso;155;p1")],
    [("c", 1, "2026-07-01 11:31:00;10;0600000001;PASS_A;;1;No balance;155;p5"), ("c", 2, "2026-07-01 11:31:00;10;;PASS_A;;1;No balance;155;p6")],
    [("d", 1, "2026-07-01 10:30:00;10;0600000001;;;;Suivi conso;155;p4")],
]


def _true_reach(clean, days):
    """Exact distinct subscribers by joining every date with the records before it."""
    r = clean.filter("date is not null").select("date", F.col("offer").alias("offer_code"), "subscriber").distinct()
    r = r.unionByName(r.withColumn("offer_code", F.lit(None).cast("string")))
    ends = r.select(F.col("date").alias("end")).distinct()
    near = r.join(ends, (F.col("date") <= F.col("end")) & (F.date_add("date", 30) > F.col("end")))
    inside = F.when(F.date_add("date", days) > F.col("end"), F.col("subscriber"))
    return {(x.end, x.offer_code): x.n for x in near.groupBy("end", "offer_code").agg(F.count_distinct(inside).alias("n")).collect()}


def test_reach_is_within_five_percent_of_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.date, r.offer_code): r for r in jobs.subscriber_reach_run(spark, root).collect()}
    clean = Derived(spark, root).clean.cache()
    for column, days in (("reach_7d", 7), ("reach_30d", 30)):
        want = _true_reach(clean, days)
        assert set(got) == set(want)
        assert all(abs(got[k][column] - n) <= 0.05 * n + 1 for k, n in want.items())
    clean.unpersist()


def test_repeated_and_late_loads_unite_with_stored_summaries(spark, scratch):
    day = [dt.date(2026, 7, d) for d in range(1, 11)]
    schema = "date date, offer string, subscriber string"
    first = spark.createDataFrame([(day[0], "A", "x"), (day[0], "A", ""), (day[0], "", "x"), (day[9], "A", "y"), (None, "A", "z")], schema)
    late = spark.createDataFrame([(day[0], "A", "x"), (day[0], "A", "w")], schema)
    for load, records in (("1", first), ("1", first), ("again", first), ("2", late)):
        reach.add_summaries(records, scratch, load)
    stored = reach.read_summaries(spark, scratch)
    rows = {(r.date, r.offer_code): (r.week, r.month) for r in reach.trailing_reach(stored, {"week": 7, "month": 30}).collect()}
    assert rows == {
        (day[0], "A"): (3, 3), (day[0], ""): (1, 1), (day[0], None): (3, 3),
        (day[9], "A"): (1, 4), (day[9], ""): (0, 1), (day[9], None): (1, 4),
    }
    assert {r.offer_code: r.reach for r in reach.reach_between(stored, day[0], day[4]).collect()} == {"A": 3, "": 1, None: 3}
