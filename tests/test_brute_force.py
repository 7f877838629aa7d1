"""Queries without reference SQL, checked against pandas brute force or hand-built cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from cdrlens import config as C
from cdrlens.operators import explain, series, subscribers
from cdrlens.plans import jobs, queries
from cdrlens.plans.inputs import Derived

CLASSES = [
    ("Gateway timeout", "technique_ponctuelle", "incident"),
    ("Low balance", "metier_stable", "refusal"),
    ("Odd answer", "a_verifier", "check"),
]
INDEX_SCHEMA = "offer_code string, offer_name string, performance_index double, success_rate double, revenue_change_pct double"
DOMINANT_SCHEMA = "offer_code string, failures long, dominant_cause string, dominant_share double"


@pytest.fixture(scope="module")
def clean_pdf(spark, data_dir):
    return Derived(spark, f"{data_dir}/sf0.01").clean.toPandas()


def test_blocked_and_impact_summary_match_pandas(spark, data_dir, clean_pdf):
    root = f"{data_dir}/sf0.01"
    tx = clean_pdf[clean_pdf.event_type.isin([C.SUCCESS, C.FAILURE])]
    per = tx.groupby("subscriber").agg(
        successes=("event_type", lambda e: (e == C.SUCCESS).sum()),
        failures=("event_type", lambda e: (e == C.FAILURE).sum()),
        last=("ts", "max"),
    )
    blocked = per[(per.successes == 0) & (per.failures >= 3)]
    got = queries.blocked_subscribers(spark, root).toPandas().set_index("subscriber")
    assert sorted(got.index) == sorted(blocked.index)
    assert (got.failures.sort_index() == blocked.failures.sort_index()).all()
    summary = queries.impact_summary(spark, root).toPandas()
    total = summary[summary.kind == "total"].iloc[0]
    assert total.blocked_total == len(blocked) and total.max_failures == blocked.failures.max()
    fails = clean_pdf[(clean_pdf.event_type == C.FAILURE) & clean_pdf.ts.notna()].copy()
    fails["slot"] = fails.ts.dt.floor("30min")
    per_slot = fails.groupby("slot").subscriber.nunique()
    assert total.slots_affected == len(per_slot) and total.peak_impacted == per_slot.max()
    top = summary[summary.kind == "top_blocked"].sort_values("rank")
    want = blocked.reset_index().sort_values(["failures", "subscriber"], ascending=[False, True]).head(5)
    assert list(top.subscriber) == list(want.subscriber)


def test_importance_and_drivers_from_contributions(spark):
    slot = dt.datetime(2026, 7, 8, 12, 0)
    # Made-up contributions; the second slot has a tie on the lowest value.
    rows = [
        (slot, "revenue", "a", -3.0), (slot, "revenue", "b", 2.0), (slot, "revenue", "c", 0.5),
        (slot + dt.timedelta(minutes=30), "revenue", "a", 1.0), (slot + dt.timedelta(minutes=30), "revenue", "b", -1.0),
        (slot + dt.timedelta(minutes=30), "revenue", "c", -1.0),
    ]
    shap = spark.createDataFrame(
        [(s, t, f, c, 10.0, 0.0) for s, t, f, c in rows],
        "slot timestamp, target string, feature string, contribution double, base_value double, forecast double",
    )
    imp = {r.feature: (r.importance, r.rank) for r in explain.feature_importance(shap).collect()}
    assert imp == {"a": (2.0, 1), "b": (1.5, 2), "c": (0.75, 3)}
    matrix = spark.createDataFrame(
        [(slot, "revenue", 5.0), (slot + dt.timedelta(minutes=30), "revenue", 7.0)], "slot timestamp, target string, label double"
    )
    drivers = {r.slot: r for r in explain.top_drivers(shap, matrix).collect()}
    first, second = drivers[slot], drivers[slot + dt.timedelta(minutes=30)]
    assert (first.down_feature, first.down_amount, first.up_feature, first.up_amount) == ("a", -3.0, "b", 2.0)
    assert (second.down_feature, second.up_feature, second.revenue_actual) == ("b", "a", 7.0)


def test_feature_vectors_follow_feature_names(spark, data_dir):
    d = Derived(spark, f"{data_dir}/sf0.001")
    feats = d.split.toPandas().set_index("slot")
    matrix = d.matrix.toPandas()
    for target in C.MEASURES:
        names = series.feature_names(target)
        assert len(names) == (18 if target == "failure_rate" else 12)
        part = matrix[matrix.target == target]
        for _, r in part.head(20).iterrows():
            np.testing.assert_allclose(np.array(r.features, dtype=float), feats.loc[r.slot, names].to_numpy(dtype=float))
            assert r.label == feats.loc[r.slot, f"{target}_target"]


def test_serving_tables_keep_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    summary = queries.offer_summary(spark, root).toPandas()
    served = jobs.serve_offers(spark, root).toPandas()
    assert sorted(served.offer_code) == sorted(summary.offer_code)
    index = set(queries.offer_index(spark, root).toPandas().offer_code)
    assert served[~served.offer_code.isin(index)].priority.isna().all()
    docs = jobs.subscriber_impact_run(spark, root, as_of=dt.datetime(2026, 8, 1)).toPandas()
    kinds = docs.doc_type.value_counts().to_dict()
    assert kinds["creneau_30min"] == queries.slot_impact(spark, root).count()
    assert kinds["synthese_globale_bloques"] == 1
    by_day = subscribers.blocked_by_day(queries.blocked_subscribers(spark, root)).count()
    assert kinds["clients_bloques_par_jour"] == by_day
    total = docs[docs.doc_type == "synthese_globale_bloques"].iloc[0]
    assert total.datetime == pd.Timestamp(2026, 8, 1)


def test_alerts_by_class_equal_single_series_per_class(spark, data_dir):
    from pyspark.sql import functions as F

    from cdrlens.operators import alerts, causes, evaluation, series as S

    root = f"{data_dir}/sf0.01"
    by_class = queries.revenue_alerts_by_class(spark, root).toPandas()
    d = Derived(spark, root)
    compared = 0
    for cls in ("10", "99"):
        clean = d.clean.filter(F.col("service_class") == cls)
        split = S.split_periods(S.lag_features(S.slot_series(clean)), d.table("incidents"), d.params)
        dev = evaluation.forecast_deviation(evaluation.standin_forecasts(split, C.RETROSPECTIVE))
        alone = alerts.revenue_alerts(dev, subscribers.slot_impact(clean), causes.slot_dominant_cause(clean)).toPandas()
        mine = by_class[by_class.service_class == cls].drop(columns="service_class")
        compared += len(mine)
        pd.testing.assert_frame_equal(
            mine.sort_values("slot").reset_index(drop=True), alone.sort_values("slot").reset_index(drop=True), check_dtype=False
        )
    assert compared > 0
