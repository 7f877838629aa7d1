"""End-to-end jobs: written stages, refusals and replacement of serving tables."""

import pytest
from pyspark.sql import functions as F

from cdrlens.config import Params
from cdrlens.operators import alerts
from cdrlens.plans import jobs, queries
from cdrlens.plans.inputs import Derived
from cdrlens.plans.workspace import output_root


def test_offer_scoring_run_equals_index_and_writes_stages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    run = jobs.offer_scoring_run(spark, root)
    direct = queries.offer_index(spark, root)
    cols = direct.columns
    assert sorted(run.select(cols).collect()) == sorted(direct.collect())
    base = output_root(spark) + "/offer_scoring"
    runs = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base).select("path")
    written = {p.split("/run-")[1].split("/")[1] for (p,) in runs.collect()}
    assert {"clean_records", "offer_daily", "offer_summary", "offer_trends", "offer_index", "index_left_out"} <= written


def test_empty_key_fails_ingestion(spark, data_dir):
    with pytest.raises(ValueError):
        Derived(spark, f"{data_dir}/sf0.001", key="").clean


def test_unset_threshold_fails_alerts(spark, data_dir):
    d = Derived(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ValueError):
        alerts.revenue_alerts(d.standin("validation_retrospective"), d.impact, d.slot_causes, Params(revenue_alert_pct=None))


def test_clean_table_is_replaced_not_appended(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = jobs.write_clean_facts(spark, root).agg(F.sum("n_rows")).first()[0]
    second = jobs.write_clean_facts(spark, root)
    assert second.agg(F.sum("n_rows")).first()[0] == first
    assert second.filter(F.col("n_rows") != F.col("n_rows_written")).count() == 0
