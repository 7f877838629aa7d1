"""Offer scores on several offers, forecast alignment, model studies and published forecasts."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.operators import forecasting, series, serving
from cdrlens.plans import jobs, queries
from cdrlens.plans.inputs import Derived
from cdrlens.plans.workspace import table_path

START = dt.datetime(2026, 7, 1)
# Few and shallow trees: these tests check laws of the jobs, not forecast quality.
SMALL = Params(
    forest_trees=3, forest_depth=3, boosted_rounds=2, boosted_depth=2, holt_winters_grid=(0.3,), n_folds=2
)


@pytest.fixture(scope="module")
def offers():
    """Made-up offers with ties, so that every weight and every rank moves a score."""
    return pd.DataFrame(
        {
            "offer_code": list("ABCDEF"),
            "revenue_total": [10.0, 50.0, 50.0, 900.0, 20.0, 5.0],
            "success_rate": [0.9, 0.2, 0.5, 0.5, 0.7, 0.1],
            "attempts_total": [5000, 1000, 3000, 3000, 2000, 9000],
            "revenue_change_pct": [-5.0, 30.0, 2.0, 8.0, -40.0, 1.0],
        }
    )


def test_holt_winters_row_forecasts_the_next_slot(spark):
    count = 48 * 6
    revenue = [float((k % 48) ** 2) for k in range(count)]  # neighbours in a day differ widely
    rows = [(START + dt.timedelta(minutes=30 * k), r, k % 48, 0.5) for k, r in enumerate(revenue)]
    slots = spark.createDataFrame(rows, "slot timestamp, revenue double, transactions long, failure_rate double")
    split = series.lag_features(slots).withColumn("period", F.lit(C.BLIND_TEST))
    table = forecasting.holt_winters_table(slots, split, START + dt.timedelta(days=4), params=SMALL)
    got = table.orderBy("slot").toPandas()
    assert len(got) == count - 48 - 1
    np.testing.assert_allclose(got["revenue_actual"], revenue[49:])
    np.testing.assert_allclose(got["revenue_forecast"], revenue[49:], atol=0.02)


@pytest.fixture(scope="module")
def derived(spark, data_dir):
    return Derived(spark, f"{data_dir}/sf0.01", params=SMALL)


def test_model_comparison_scores_every_model_on_the_same_rows(spark, data_dir, derived):
    root = f"{data_dir}/sf0.01"
    got = queries.compare_models(spark, root, derived=derived).toPandas()
    assert len(got) == 9 and not got.duplicated(["target", "model"]).any()
    forecasts = derived.forest_forecasts(C.BLIND_TEST).toPandas()
    error = (forecasts["revenue_actual"] - forecasts["revenue_forecast"]).abs().mean()
    forest = got[(got["target"] == "revenue") & got["model"].str.contains("forest")]
    assert forest["mae"].item() == pytest.approx(error, rel=1e-3)
    sets = queries.compare_feature_sets(spark, root, derived=derived).toPandas()
    assert len(sets) == 6 and (sets["n"] == len(forecasts)).all()
    wide = sets.pivot(index="target", columns="variant", values="n_features")
    assert (wide["reduced"] <= wide["full"]).all() and (wide["reduced"] < wide["full"]).any()


def stored_alerts(spark):
    return serving.read_published(spark, table_path(spark, "serve_alerts"))


def test_both_periods_are_published_and_edited_statuses_survive(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    blind = jobs.blind_test_run(spark, root, SMALL)
    known = jobs.forecast_alert_run(spark, root, SMALL)
    forecasts = serving.read_published(spark, table_path(spark, "published_forecasts"))
    explained = serving.read_published(spark, table_path(spark, "published_explanations"))
    assert {r.run for r in explained.where("doc_type = 'top_drivers'").select("run").distinct().collect()} == {C.RETROSPECTIVE, C.BLIND_TEST}
    assert {r.run for r in forecasts.select("run").distinct().collect()} == {C.RETROSPECTIVE, C.BLIND_TEST}
    assert forecasts.where("run <> period").count() == 0
    keys = {(r.slot, r.period) for r in stored_alerts(spark).collect()}
    assert {(r.slot, C.BLIND_TEST) for r in blind.collect()} | {(r.slot, C.RETROSPECTIVE) for r in known.collect()} <= keys

    edited = stored_alerts(spark).where(F.col("period") == C.BLIND_TEST).orderBy("alert_id").limit(1)
    edited = edited.withColumn("alert_status", F.lit("resolved")).checkpoint()
    table = f"{table_path(spark, 'edited_alerts')}-{id(edited)}"
    serving.write_upsert(spark, table, stored_alerts(spark), seed=edited)
    again, _ = serving.write_upsert(spark, table, stored_alerts(spark))
    assert again.join(edited.select("alert_id"), "alert_id").first().alert_status == "resolved"


def test_report_run_publishes_its_text(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    text = jobs.incident_report_run(spark, root, SMALL).first().text
    served = jobs.serve_report(spark, root, dt.datetime(2026, 8, 1), SMALL).first()
    assert served.text == text and served.generated_at == dt.datetime(2026, 8, 1)
