"""Stored forecasters give the same forecasts when loaded again; smoothing parameters beat a grid."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from cdrlens.config import MEASURES, Params
from cdrlens.operators import next_slot, series, smoothing
from cdrlens.plans import jobs, queries

START = dt.datetime(2026, 7, 20)


def _series(spark, lengths, bump=0.0):
    """Slot series with a daily rhythm; ``bump`` raises the revenue of the last slot."""
    rng = np.random.default_rng(1)
    rows = []
    for name, n in lengths.items():
        for i in range(n):
            slot = START + dt.timedelta(minutes=30 * i)
            revenue = 100 + 50 * math.sin(i * math.pi / 24) + float(rng.normal(0, 5)) + (bump if i == n - 1 else 0.0)
            rows.append((name, slot, slot.hour, slot.weekday(), int(slot.weekday() > 4), 20 + i % 7, 0.1 * (i % 3), revenue, i))
    schema = (
        "service_class string, slot timestamp, hour_of_day int, weekday int, is_weekend int, "
        "transactions long, failure_rate double, revenue double, position long"
    )
    return spark.createDataFrame(rows, schema)


def test_a_loaded_forecaster_repeats_its_forecasts_without_training_data(spark, scratch):
    keys, params = ("service_class",), Params(forest_trees=5, forest_depth=4)
    table = _series(spark, {"10": 300, "20": 120, "short": 48, "day": 49})
    none = spark.createDataFrame([], "name string, start_ts timestamp, end_ts timestamp")
    matrix = series.feature_matrix(series.split_periods(series.lag_features(table, keys), none, params), keys).cache()
    for folder in ("a", "b"):
        next_slot.store_forecaster(matrix, f"{scratch}/{folder}", params)
    labels = {r.target: (r.lo, r.hi) for r in matrix.filter("period = 'calibration'").groupBy("target").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).collect()}
    matrix.unpersist()
    first = next_slot.forecast_next_slot(table, f"{scratch}/a", keys).orderBy("service_class").collect()
    assert first == next_slot.forecast_next_slot(table, f"{scratch}/b", keys).orderBy("service_class").collect()
    assert [r.service_class for r in first] == ["10", "20", "day"]
    assert first[0].last_slot == START + dt.timedelta(minutes=30 * 299)
    assert all(r.target_slot - r.last_slot == dt.timedelta(minutes=30) for r in first)
    assert all(labels[m][0] - 0.01 <= r[f"{m}_forecast"] <= labels[m][1] + 0.01 for r in first for m in MEASURES)


def test_an_unseen_feature_value_is_flagged(spark, scratch):
    keys, params = (), Params(forest_trees=2, forest_depth=2)
    known = _series(spark, {"10": 200})
    none = spark.createDataFrame([], "name string, start_ts timestamp, end_ts timestamp")
    next_slot.store_forecaster(series.feature_matrix(series.split_periods(series.lag_features(known), none, params)), scratch, params)
    assert next_slot.forecast_next_slot(known, scratch, keys).first().revenue_out_of_range == 0
    # Two slots later the raised slot is the one-hour lag.
    later = _series(spark, {"10": 200}, bump=900.0).unionByName(_series(spark, {"10": 202}).filter("position >= 200"))
    row = next_slot.forecast_next_slot(later, scratch, keys).first()
    assert (row.revenue_out_of_range, row.transactions_out_of_range) == (1, 1)


def test_next_slot_forecast_covers_every_long_enough_class(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.service_class: r.last_slot for r in jobs.next_slot_forecast_run(spark, root).collect()}
    counts = queries.slot_series_by_class(spark, root).groupBy("service_class").agg(F.count("*").alias("n"), F.max("slot").alias("last"))
    assert got == {r.service_class: r["last"] for r in counts.filter("n >= 49").collect()}


def _walk(y, n_train, a, b, g):
    """Training and later error of one parameter choice, step by step."""
    level = sum(y[:48]) / 48
    trend = (sum(y[48:96]) / 48 - level) / 48
    season = [v - level for v in y[:48]]
    errors = []
    for t in range(48, len(y)):
        e = y[t] - (level + trend + season[t - 48])
        season.append(season[t - 48] + g * e)
        level, trend = level + trend + a * e, trend + b * e
        errors.append(e)
    before, after = errors[: n_train - 48], errors[n_train - 48 :]
    return [math.sqrt(sum(e * e for e in part) / len(part)) if part else None for part in (before, after)]


def test_fitted_smoothing_is_never_worse_than_a_grid(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = queries.slot_series_by_class(spark, root).toPandas().sort_values("position")
    fitted = queries.holt_winters_parameters(spark, root).collect()
    assert len(fitted) == 3 * table["service_class"].nunique()
    for r in fitted:
        rows = table[(table["service_class"] == r.service_class) & (table["position"] >= 48)]
        n_train = int((rows["slot"] <= str(Params().cutoff)).sum())
        assert r.n_train == n_train
        if n_train < 96:
            assert tuple(r)[3:] == (None,) * 5
            continue
        y = [float(v) for v in rows[r.target]]
        assert 0 <= r.beta <= r.alpha <= 1 and 0 <= r.gamma <= 1 - r.alpha
        before, after = _walk(y, n_train, r.alpha, r.beta, r.gamma)
        assert math.isclose(r.train_rmse, before, rel_tol=1e-9)
        assert r.later_rmse == after or math.isclose(r.later_rmse, after, rel_tol=1e-9)
        grid = [(a, b, g) for a in (0.1, 0.3, 0.5) for b in (0, 0.01) for g in (0.1, 0.3)]
        assert all(r.train_rmse <= _walk(y, n_train, *p)[0] + 1e-9 for p in grid)


def test_short_series_have_only_a_length(spark):
    rows = smoothing.smoothing_parameters(_series(spark, {"tiny": 3, "two_days": 143}), ("service_class",)).collect()
    assert {(r.service_class, r.n_train, r.alpha) for r in rows} == {("tiny", 0, None), ("two_days", 95, None)}
