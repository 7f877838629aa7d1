"""Hand-built records: dirty lines, lookups, KPI rules and ranking edge cases."""

import datetime as dt

import pytest

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.operators import causes, cleaning, kpis, series, subscribers
from cdrlens.sources.cdr import split_cdr_lines

KEY = "test-key"

# Made-up record lines for the test: numbers, offers and messages are invented.
LINES = [
    ("f1.cdr", 1, "2026-07-01 10:00:00;10;0600000001;PASS_A;1.0;;success;155;sid=1"),
    ("f2.cdr", 1, "2026-07-01 10:00:00;10;0600000001;PASS_A;1.0;;success;155;sid=1"),  # copy in a later file
    ("f1.cdr", 2, "2026-07-01 10:05:00;10;0600000001;PASS_A;1.00;;success;155;sid=2"),
    ("f1.cdr", 3, "2026-07-01 10:29:59;10;0600000002;NA;abc;007;No balance;155;sid=3"),
    ("f1.cdr", 4, "2026-07-01 10:30:00;11;0600000002;PASS_A;;501;Gateway down;155;sid=4"),
    ("f1.cdr", 5, "2026-07-01 10:31:00;11;0600000002;PASS_A;;;Session closed"),  # cut short
    ("f1.cdr", 6, ";12;0600000003;PASS_B;2.5;;success;155;sid=6"),  # no timestamp
    ("f1.cdr", 7, "2026-07-01 11:00:00;12;;;;;Suivi conso;155;sid=7"),
    ("f1.cdr", 8, "2026-07-01 11:10:00;12;0600000004;PASS_B;0;0;Success;155;sid=8"),
    ("f1.cdr", 9, "2026-07-02 09:00:00;10;0600000004;PASS_B;;;;155;sid=9"),
]


@pytest.fixture
def tables(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    catalogue = spark.createDataFrame([("PASS_A", "Pass A  "), ("PASS_B", "PASS B")], "offer string, offer_name string")
    codes = spark.createDataFrame([(7, "Insufficient balance")], "result_code long, description string")
    return lines, catalogue, codes


def test_split_keeps_texts_and_fills_missing_fields(spark, tables):
    fields = split_cdr_lines(tables[0]).filter("line_no = 5").first()
    assert fields.msg == "Session closed" and fields.short_code == "" and fields.parameters == ""


def test_clean_records_rules(spark, tables):
    lines, catalogue, codes = tables
    clean = cleaning.clean_records(split_cdr_lines(lines), catalogue, codes, KEY)
    rows = clean.toPandas()
    assert len(rows) == 9  # one cross-file copy dropped; 1.0 and 1.00 both kept
    by_param = {r.parameters: r for r in rows.itertuples()}
    na = by_param["sid=3"]
    assert na.offer_name == "NA" and na.result_code == 7 and na.error_description == "Insufficient balance"
    assert str(na.price) == "nan" or na.price is None
    assert by_param["sid=4"].error_description == "Code non documente (501)"
    assert by_param[""].error_description == "Session closed"
    assert by_param["sid=8"].event_type == C.FAILURE  # 'Success' is not the success text
    assert by_param["sid=7"].event_type == C.CONSULTATION and by_param["sid=7"].offer_name is None
    assert by_param["sid=9"].event_type == C.UNKNOWN
    assert by_param["sid=6"].ts is None or str(by_param["sid=6"].ts) == "NaT"
    assert by_param["sid=1"].offer_name == "Pass A  "
    assert all(len(s) == 64 for s in rows.subscriber if s)


def test_audit_counts(spark, tables):
    lines = tables[0]
    audit = cleaning.ingest_audit(split_cdr_lines(lines), KEY).first()
    assert (audit.n_files, audit.n_raw_lines, audit.n_duplicates, audit.n_final_rows) == (2, 10, 1, 9)
    assert audit.n_subscribers_raw == audit.n_subscribers_hashed == 5 and audit.hashing_ok


def test_daily_kpis_null_rates_without_transactions(spark, tables):
    lines, catalogue, codes = tables
    clean = cleaning.clean_records(split_cdr_lines(lines), catalogue, codes, KEY)
    daily = {r.date: r for r in kpis.daily_kpis(clean).collect()}
    d2 = daily[dt.date(2026, 7, 2)]
    assert d2.transactions == 0 and d2.success_rate is None and d2.revenue == 0.0
    d1 = daily[dt.date(2026, 7, 1)]
    assert (d1.successes, d1.failures, d1.consultations) == (2, 4, 1)
    assert d1.revenue == 2.0 and d1.distinct_offers == 3  # PASS_A, NA, PASS_B


def test_slot_impact_boundaries_and_blocked(spark, tables):
    lines, catalogue, codes = tables
    clean = cleaning.clean_records(split_cdr_lines(lines), catalogue, codes, KEY)
    impact = {r.slot: r for r in subscribers.slot_impact(clean).collect()}
    assert impact[dt.datetime(2026, 7, 1, 10, 0)].retrying_subscribers == 0
    assert impact[dt.datetime(2026, 7, 1, 10, 30)].retrying_subscribers == 1
    blocked = subscribers.blocked_subscribers(clean).collect()
    assert len(blocked) == 1 and blocked[0].failures == 3


def test_dominant_cause_tie_breaks_by_text(spark, tables):
    lines, catalogue, codes = tables
    clean = cleaning.clean_records(split_cdr_lines(lines), catalogue, codes, KEY)
    dom = {r.slot: r for r in causes.slot_dominant_cause(clean).collect()}
    s = dom[dt.datetime(2026, 7, 1, 10, 30)]
    assert (s.failures_in_slot, s.dominant_cause, s.dominant_cause_share_pct) == (2, "Code non documente (501)", 50.0)
    assert dom[dt.datetime(2026, 7, 1, 11, 0)].dominant_cause == "Code non documente (0)"
    assert dom[dt.datetime(2026, 7, 2, 9, 0)].dominant_cause == C.NO_FAILURE_LABEL


def test_percentile_rank_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,)], "x double")
    got = sorted(r[0] for r in df.select(kpis.average_percent_rank("x")).collect())
    assert got == [0.25, 0.625, 0.625, 1.0]


def _daily(spark, offer, values):
    start = dt.date(2026, 7, 1)
    return [(start + dt.timedelta(days=i), offer, offer, a, a, 0, 1.0, r) for i, (a, r) in enumerate(values)]


def test_trend_windows_and_rules(spark):
    schema = "date date, offer_code string, offer_name string, attempts long, successes long, failures long, success_rate double, revenue double"
    rows = (
        _daily(spark, "ONE", [(5, 10.0)])
        + _daily(spark, "THREE", [(1, 1.0), (2, 2.0), (4, 4.0)])
        + _daily(spark, "NINE", [(1, 1.0)] * 4 + [(2, 2.0)] * 5)
        + _daily(spark, "TEN", [(100, 100.0)] * 5 + [(110, 110.0)] * 5)
        + _daily(spark, "ZERO", [(0, 0.0)] * 5 + [(200, 50.0)] * 5)
    )
    daily = spark.createDataFrame(rows, schema)
    trends = {r.offer_code: r for r in kpis.offer_trends(daily, None, Params(min_attempts=10, min_days=10)).collect()}
    assert trends["ONE"].volume_change_pct is None
    assert trends["THREE"].revenue_start_mean == 1.0 and trends["THREE"].revenue_end_mean == 3.0
    assert trends["NINE"].volume_change_pct == 100.0
    assert trends["TEN"].revenue_change_pct == 10.0 and trends["TEN"].revenue_trend == C.TREND_STABLE
    assert trends["ZERO"].revenue_change_pct == 0.0
    assert trends["NINE"].revenue_trend == C.TREND_NOT_ASSESSABLE


def test_reliability_bounds_are_inclusive(spark):
    schema = "date date, offer_code string, offer_name string, attempts long, successes long, failures long, success_rate double, revenue double"
    rows = _daily(spark, "A", [(100, 1.0)] * 10) + _daily(spark, "B", [(111, 1.0)] * 9) + _daily(spark, "C", [(99, 1.0)] * 9 + [(108, 1.0)])
    summary = {r.offer_code: r.reliable for r in kpis.offer_summary(spark.createDataFrame(rows, schema)).collect()}
    assert summary == {"A": True, "B": False, "C": False}


def test_series_lags_count_rows_and_split_edges(spark):
    base = dt.datetime(2026, 7, 1)
    slots = [base + dt.timedelta(minutes=30 * i) for i in range(61) if i != 30]
    rows = [(s, s.hour, 0, 0, 1, 0, 1, 1, 0, 0.0, float(i), i) for i, s in enumerate(slots)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(series.SERIES_COLUMNS, ["timestamp", "int", "int", "int", "long", "long", "long", "long", "long", "double", "double", "long"]))
    feats = series.lag_features(spark.createDataFrame(rows, schema))
    assert feats.count() == 60 - 48 - 1
    first = feats.orderBy("slot").first()
    assert first.revenue_lag_24h == 0.0 and first.revenue_mean_3h == (42 + 43 + 44 + 45 + 46 + 47) / 6
    inc = spark.createDataFrame([("x", slots[50], slots[52])], "name string, start_ts timestamp, end_ts timestamp")
    split = {r.slot: r.period for r in series.split_periods(feats, inc, Params(cutoff=slots[55])).collect()}
    assert split[slots[50]] == split[slots[52]] == C.RETROSPECTIVE
    assert split[slots[49]] == split[slots[55]] == C.CALIBRATION and split[slots[56]] == C.BLIND_TEST
