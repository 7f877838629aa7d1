"""End-to-end jobs: each stage is written as a table and read back by the next.

Writing a stage cuts the lineage (an executor lost later recomputes from the
written table, not from the raw lines) and lets several downstream stages
share one computation. Every run writes under its own fresh folder from
:func:`cdrlens.plans.workspace.new_run_dir`; serving tables are replaced in
full at their fixed path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.operators import (
    alerts,
    anomalies,
    causes,
    cleaning,
    evaluation,
    explain,
    forecasting,
    kpis,
    loads,
    next_slot,
    reach,
    recommendations,
    report,
    series,
    serving,
    subscribers,
)
from cdrlens.plans.inputs import Derived
from cdrlens.plans.reporting import log_summary
from cdrlens.plans.workspace import new_run_dir, path_exists, pseudonym_key, table_path
from cdrlens.sources.cdr import split_cdr_lines
from cdrlens.sources.results import read_csv, write_csv

CLEAN_TYPES = {
    "ts": "timestamp",
    "service_class": "string",
    "subscriber": "string",
    "offer": "string",
    "price": "double",
    "result_code": "bigint",
    "msg": "string",
    "short_code": "string",
    "parameters": "string",
    "event_type": "string",
    "offer_name": "string",
    "error_description": "string",
    "date": "date",
}


def stage(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a stage as Parquet (replacing it) and return it as read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clean_table(clean: DataFrame, path: str) -> DataFrame:
    """Write the clean fact table partitioned by date, replacing any earlier version,
    and read it back whole under its declared column order and types."""
    # Rebalance on the date: adaptive execution sizes the write partitions,
    # splitting a heavy day over several tasks and merging small ones, so each
    # date folder gets a few well-sized files.
    clean.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)
    back = clean.sparkSession.read.parquet(path)
    return serving.cast_to(back, CLEAN_TYPES)


def ingest(spark: SparkSession, root: str, out_dir: str, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw lines to the clean table under ``out_dir``; returns (clean table, audit row)."""
    d = Derived(spark, root, key=key)
    clean = write_clean_table(d.clean, f"{out_dir}/clean_records")
    audit = stage(cleaning.ingest_audit(d.fields, d.key, clean), f"{out_dir}/ingest_audit")
    return clean, audit


def ingest_cdr(spark: SparkSession, root: str) -> DataFrame:
    """Build the clean fact table by day, with its audit, replacing the last one; returns it as written."""
    clean, audit = ingest(spark, root, table_path(spark, "ingest"))
    if not audit.first()["hashing_ok"]:
        raise RuntimeError("pseudonymisation merged distinct subscribers")
    return clean


def write_clean_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean table by date and compare rows written and read back per date."""
    d = Derived(spark, root)
    path = table_path(spark, "clean_records")
    written = stage(d.clean.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows_written")), new_run_dir(spark, "clean_counts"))
    back = write_clean_table(d.clean, path)
    read = back.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    return read.join(written, read["date"].eqNullSafe(written["date"]), "full").select(
        F.coalesce(read["date"], written["date"]).alias("date"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_rows_written"), F.lit(0)).cast("long").alias("n_rows_written"),
    )


def subscriber_reach_run(spark: SparkSession, root: str) -> DataFrame:
    """Store one subscriber summary per date and offer, and answer weekly and monthly reach from them alone."""
    path = new_run_dir(spark, "subscriber_reach")
    reach.add_summaries(Derived(spark, root).clean, path, "all")
    return reach.trailing_reach(reach.read_summaries(spark, path), {"reach_7d": 7, "reach_30d": 30})


LOAD_REPORT = (
    "arrival_day date, n_files long, n_lines long, n_new long, n_repeated long, n_late long, n_dates long, table_rows long"
)


def incremental_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Load record files into the clean table one arrival day at a time, adding only records that
    no earlier day brought; returns what each load read and added."""
    clean, report = incremental_ingest(spark, root, new_run_dir(spark, "incremental_ingest"))
    return report


def incremental_ingest(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean table under ``out_dir`` after all loads, and one report row per load.

    Files whose name gives no date are loaded last. Running it again on the same folder
    changes nothing.
    """
    path = f"{out_dir}/clean_records"
    d = Derived(spark, root, key=pseudonym_key(spark, lasting=path_exists(spark, path)))
    lines = d.table("cdr_lines").withColumn("arrival_day", loads.arrival_day(F.col("source_file")))
    days = lines.groupBy("arrival_day").agg(F.count_distinct("source_file").alias("n_files"), F.count("*").alias("n_lines"))
    rows, total, new = [], 0, None
    for day in days.orderBy(F.asc_nulls_last("arrival_day")).collect():
        fields = split_cdr_lines(lines.where(F.col("arrival_day").eqNullSafe(F.lit(day.arrival_day))))
        records = loads.keyed_records(fields, d.table("offer_catalogue"), d.table("error_codes"), d.key)
        new = loads.add_load(records, path, str(day.arrival_day or "undated"))
        added = new.agg(
            F.count("*").alias("n"), F.count_if(F.col("date") < day.arrival_day).alias("late"), F.count_distinct("date").alias("dates")
        ).first()
        total += added.n
        rows.append((*day, added.n, day.n_lines - added.n, added.late, added.dates, total))
    clean = loads.loaded_records(new, path).select(*cleaning.CLEAN_COLUMNS) if new is not None else d.clean
    return clean, stage(spark.createDataFrame(rows, LOAD_REPORT), f"{out_dir}/loads")


def csv_result_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily KPIs as CSV with a header and read them back under their schema."""
    daily = Derived(spark, root).daily
    path = new_run_dir(spark, "daily_kpis_csv")
    write_csv(daily, path)
    return read_csv(spark, path, daily.schema)


# ---------------------------------------------------------------- offers


def _offer_stages(spark: SparkSession, root: str, out: str, params: Params) -> dict:
    clean, _ = ingest(spark, root, out)
    incidents = Derived(spark, root).table("incidents")
    daily = stage(kpis.offer_daily(clean), f"{out}/offer_daily")
    summary = stage(kpis.offer_summary(daily, params), f"{out}/offer_summary")
    trends = stage(kpis.offer_trends(daily, kpis.incident_days(incidents), params), f"{out}/offer_trends")
    index = stage(kpis.offer_index(summary, trends), f"{out}/offer_index")
    left_out = stage(kpis.index_left_out(summary, trends, index), f"{out}/index_left_out")
    return {"clean": clean, "daily": daily, "summary": summary, "trends": trends, "index": index, "left_out": left_out}


def offer_scoring_run(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Raw lines to the offer performance index, each stage written; returns the index."""
    s = _offer_stages(spark, root, new_run_dir(spark, "offer_scoring"), params)
    log_summary("offers left out of the index", s["left_out"])
    return s["index"]


def offer_recommendation_run(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """The whole offer job: stages of the scoring run, then anomaly flags and
    prioritised recommendations, written; returns the recommendations by priority."""
    out = new_run_dir(spark, "offer_recommendation")
    s = _offer_stages(spark, root, out, params)
    classes = Derived(spark, root).table("cause_classes")
    z = stage(anomalies.standardize_offers(s["index"]), f"{out}/offer_zscores")
    flags = stage(anomalies.offer_anomalies(spark, z, params), f"{out}/offer_anomalies")
    dom = stage(causes.offer_dominant_cause(s["clean"]), f"{out}/offer_dominant_cause")
    rec = stage(recommendations.offer_recommendations(s["index"], dom, classes, flags, params), f"{out}/recommendations")
    return rec.orderBy("sort_rank", F.desc("performance_index"), "offer_code")


def serve_offers(spark: SparkSession, root: str) -> DataFrame:
    """One serving row per offer: totals, trends, index, priority, finding and anomaly flag."""
    d = Derived(spark, root, reuse_clean=True)
    rec = recommendations.offer_recommendations(
        d.index, causes.offer_dominant_cause(d.clean), d.table("cause_classes"), None, d.params
    )
    rows = (
        d.summary.join(
            d.trends.select("offer_code", "volume_change_pct", "volume_trend", "revenue_change_pct", "revenue_trend"),
            "offer_code",
            "left",
        )
        .join(d.index.select("offer_code", "performance_index"), "offer_code", "left")
        .join(rec.select("offer_code", "priority", "finding", "anomaly"), "offer_code", "left")
    )
    return serving.publish_snapshot(rows, table_path(spark, "serve_offers"), id_column="offer_code")


def serve_offer_daily(spark: SparkSession, root: str) -> DataFrame:
    """The offer-by-day table under its declared serving schema, replaced in full."""
    daily = serving.cast_to(Derived(spark, root).offer_daily, serving.OFFER_DAILY_TYPES)
    return serving.publish_snapshot(daily, table_path(spark, "serve_offer_daily"))


# ---------------------------------------------------------------- subscribers


def subscriber_impact_documents(impact: DataFrame, blocked: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per-slot impact, blocked subscribers per day and one overall summary; no subscriber ids."""
    slots = impact.select(F.col("slot").alias("datetime"), "impacted_subscribers", "retrying_subscribers")
    by_day = subscribers.blocked_by_day(blocked).select(
        F.col("date").cast("timestamp").alias("datetime"), "blocked_subscribers", "mean_failures", "max_failures"
    )
    total = blocked.agg(
        F.count(F.lit(1)).alias("blocked_total"),
        evaluation.rround(F.avg("failures"), 1).alias("mean_failures"),
        F.max("failures").alias("max_failures"),
    ).select(F.lit(str(as_of)).cast("timestamp").alias("datetime"), "*")
    docs = serving.tagged_union(
        [
            ("doc_type", "creneau_30min", slots),
            ("doc_type", "clients_bloques_par_jour", by_day),
            ("doc_type", "synthese_globale_bloques", total),
        ]
    )
    return serving.cast_to(
        docs,
        {
            "datetime": "timestamp",
            "doc_type": "string",
            "impacted_subscribers": "bigint",
            "retrying_subscribers": "bigint",
            "blocked_subscribers": "bigint",
            "blocked_total": "bigint",
            "mean_failures": "double",
            "max_failures": "bigint",
        },
    )


def subscriber_impact_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Publish the subscriber-impact documents, replacing the serving table."""
    d = Derived(spark, root, reuse_clean=True)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    docs = subscriber_impact_documents(d.impact, d.blocked, as_of)
    return serving.publish_snapshot(docs, table_path(spark, "serve_subscribers"))


# ---------------------------------------------------------------- alerts and forecasts


def alert_documents(d: Derived, found: dict[str, DataFrame]) -> DataFrame:
    """Alerts of each period, tagged, range-flagged and marked active."""
    types = {k: v for k, v in serving.ALERT_TYPES.items() if k != "alert_id"}
    out = None
    for period, rows in found.items():
        flags = d.ranges(period).select("slot", F.col("revenue_out_of_range").alias("out_of_range"))
        tagged = rows.join(flags, "slot", "left").withColumn("period", F.lit(period)).withColumn("alert_status", F.lit("active"))
        part = serving.cast_to(serving.nan_to_null(tagged), types)
        out = part if out is None else out.unionByName(part)
    return out


def publish_alerts(spark: SparkSession, docs: DataFrame) -> None:
    """Merge alerts into the one alert table of all jobs; a status that people set stays."""
    serving.write_upsert(spark, table_path(spark, "serve_alerts"), docs)


def publish_period(spark: SparkSession, table: str, period: str, rows: DataFrame) -> None:
    """Replace one evaluation period's rows, marked by ``run``, in a serving table that holds both."""
    path = table_path(spark, table)
    stored = serving.read_published(spark, path)
    rows = rows.withColumn("run", F.lit(period))
    if stored is not None:
        rows = stored.where(F.col("run") != period).unionByName(rows, allowMissingColumns=True)
    serving.publish_snapshot(rows, path)


def serve_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert documents of both periods, merged into the alert table with the protected upsert."""
    d = Derived(spark, root, reuse_clean=True)
    retro = alerts.revenue_alerts(d.standin(C.RETROSPECTIVE), d.impact, d.slot_causes, d.params)
    blind = alerts.dual_signal_alerts(d.standin(C.BLIND_TEST), d.slot_causes, d.params)
    docs = stage(alert_documents(d, {C.RETROSPECTIVE: retro, C.BLIND_TEST: blind}), new_run_dir(spark, "alert_batch"))
    publish_alerts(spark, docs)
    return docs


def alert_upsert_run(spark: SparkSession, root: str) -> DataFrame:
    """Merge the new alert batch into the stored alert table, keeping people's statuses."""
    d = Derived(spark, root)
    table_dir = new_run_dir(spark, "alert_table")
    merged, _ = serving.write_upsert(spark, table_dir, d.table("alert_batch"), seed=d.table("alert_index"))
    return merged


def export_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows as JSON documents, also written as text files."""
    docs = serving.to_documents(Derived(spark, root).table("alert_index"), "alert_id")
    path = new_run_dir(spark, "alert_documents")
    serving.write_documents(docs, path)
    return docs


def serve_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-mean forecasts of both evaluation periods with every range-check column."""
    d = Derived(spark, root)
    parts = []
    for period in (C.RETROSPECTIVE, C.BLIND_TEST):
        fc = evaluation.standin_forecasts(d.split, period).drop("revenue_lag_1h")
        parts.append(fc.join(d.ranges(period), "slot", "left"))
    rows = parts[0].unionByName(parts[1])
    cols = ["slot", "period", *forecasting.FORECAST_COLUMNS]
    cols += [f"{m}_out_of_range" for m in C.MEASURES] + [f"{m}_features_out" for m in C.MEASURES]
    return serving.publish_snapshot(rows.select(*cols), table_path(spark, "serve_forecasts"))


def explanation_documents(importance: DataFrame | None, drivers: dict[str, DataFrame]) -> DataFrame:
    """Importances per target (calibration) and per-slot top drivers per period."""
    parts = []
    if importance is not None:
        parts.append(("doc_type", "importance", importance.withColumn("period", F.lit(C.CALIBRATION))))
    for period, df in drivers.items():
        parts.append(("doc_type", "top_drivers", df.withColumn("period", F.lit(period))))
    return serving.tagged_union(parts)


def serve_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Publish forest feature importances and per-slot top drivers of both periods."""
    d = Derived(spark, root)
    shap = explain.shap_values(spark, d.forests, d.matrix, C.CALIBRATION, d.model_dir("forests"))
    importance = explain.feature_importance(shap)
    drivers = {}
    for period in (C.RETROSPECTIVE, C.BLIND_TEST):
        s = explain.shap_values(spark, {"revenue": d.forests["revenue"]}, d.matrix, period, d.model_dir("forests"))
        drivers[period] = explain.top_drivers(s, d.matrix.filter(F.col("period") == period))
    return serving.publish_snapshot(explanation_documents(importance, drivers), table_path(spark, "serve_explanations"))


def _forest_report(spark: SparkSession, root: str, period: str, params: Params) -> DataFrame:
    """The report of one period; every stage is written and read back by the next."""
    out = new_run_dir(spark, "incident_report")
    d = Derived(spark, root, params=params, reuse_clean=True)
    dev = stage(d.forest_forecasts(period), f"{out}/forecasts")
    rng = stage(d.ranges(period), f"{out}/out_of_range")
    summ = stage(alerts.incident_summary(dev, rng, d.summary, d.params), f"{out}/summary")
    shap = explain.shap_values(spark, {"revenue": d.forests["revenue"]}, d.matrix, C.CALIBRATION, d.model_dir("forests"))
    top = explain.feature_importance(shap).filter(F.col("rank") == 1)
    return stage(report.incident_report(summ, report.alert_lines(dev, rng, d.params), top), f"{out}/report")


def serve_report(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, params: Params = Params()
) -> DataFrame:
    """Publish the incident report text stamped with its generation time."""
    text = _forest_report(spark, root, C.RETROSPECTIVE, params)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    doc = text.select(F.lit(str(as_of)).cast("timestamp").alias("generated_at"), "text")
    return serving.publish_snapshot(doc, table_path(spark, "serve_report"))


def incident_report_run(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Raw lines to the incident report: forecasts, range checks, explanations,
    alerts and summary rendered as one text; every stage is written."""
    return _forest_report(spark, root, C.RETROSPECTIVE, params)


def forecast_alert_run(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Whole forecast job on the known incident: slot series, features, forests,
    range checks, explanations, revenue alerts and the report, published for
    serving. Returns the revenue alerts."""
    out = new_run_dir(spark, "forecast_alert")
    d = Derived(spark, root, params=params, reuse_clean=True)
    stage(d.slot_series, f"{out}/slot_series")
    log_summary("periods", stage(series.period_report(d.split), f"{out}/periods"))
    dev = stage(d.forest_forecasts(C.RETROSPECTIVE), f"{out}/forecasts")
    rng = stage(d.ranges(C.RETROSPECTIVE), f"{out}/out_of_range")
    shap = stage(
        explain.shap_values(spark, d.forests, d.matrix, C.CALIBRATION, d.model_dir("forests")), f"{out}/shap_calibration"
    )
    importance = explain.feature_importance(shap)
    drivers = explain.top_drivers(
        explain.shap_values(spark, {"revenue": d.forests["revenue"]}, d.matrix, C.RETROSPECTIVE, d.model_dir("forests")),
        d.matrix.filter(F.col("period") == C.RETROSPECTIVE),
    )
    impact = stage(d.impact, f"{out}/slot_impact")
    slot_causes = stage(d.slot_causes, f"{out}/slot_causes")
    retro = stage(alerts.revenue_alerts(dev, impact, slot_causes, d.params), f"{out}/revenue_alerts")
    summ = alerts.incident_summary(dev, rng, d.summary, d.params)
    top = importance.filter((F.col("target") == "revenue") & (F.col("rank") == 1))
    text = stage(report.incident_report(summ, report.alert_lines(dev, rng, d.params), top), f"{out}/report")
    publish_period(spark, "published_forecasts", C.RETROSPECTIVE, dev.join(rng, "slot", "left"))
    publish_period(spark, "published_explanations", C.RETROSPECTIVE, explanation_documents(importance, {C.RETROSPECTIVE: drivers}))
    serving.publish_snapshot(text.select(F.current_timestamp().alias("generated_at"), "text"), table_path(spark, "report_published"))
    publish_alerts(spark, alert_documents(d, {C.RETROSPECTIVE: retro}))
    return retro


def blind_test_run(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
    """Blind-test job: forests refitted on calibration forecast the period after the
    cutoff, which is range-checked, explained and alerted on both signals. Forecasts,
    explanations and alerts are published beside those of the known incident."""
    out = new_run_dir(spark, "blind_test")
    d = Derived(spark, root, params=params, reuse_clean=True)
    dev = stage(d.forest_forecasts(C.BLIND_TEST), f"{out}/forecasts")
    rng = stage(d.ranges(C.BLIND_TEST), f"{out}/out_of_range")
    drivers = explain.top_drivers(
        explain.shap_values(spark, {"revenue": d.forests["revenue"]}, d.matrix, C.BLIND_TEST, d.model_dir("forests")),
        d.matrix.filter(F.col("period") == C.BLIND_TEST),
    )
    drivers = stage(drivers, f"{out}/top_drivers")
    dual = stage(alerts.dual_signal_alerts(dev, d.slot_causes, d.params), f"{out}/dual_signal_alerts")
    log_summary("alerts per type", stage(alerts.alert_type_counts(dual), f"{out}/alert_counts"))
    publish_period(spark, "published_forecasts", C.BLIND_TEST, dev.join(rng, "slot", "left"))
    publish_period(spark, "published_explanations", C.BLIND_TEST, explanation_documents(None, {C.BLIND_TEST: drivers}))
    publish_alerts(spark, alert_documents(d, {C.BLIND_TEST: dual}))
    return dual


def next_slot_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Train and store forests over all service classes, then forecast the slot after each class's last one."""
    d = Derived(spark, root)
    keys, path = ("service_class",), new_run_dir(spark, "next_slot_forecaster")
    split = series.split_periods(series.lag_features(d.by_class, keys), d.table("incidents"), d.params)
    next_slot.store_forecaster(series.feature_matrix(split.checkpoint(), keys), path, d.params)
    return next_slot.forecast_next_slot(d.by_class, path, keys)


def model_selection_study(spark: SparkSession, root: str) -> DataFrame:
    """Holdout comparison of the three models, the feature-set comparison and the
    backtest summary, as one tagged table."""
    from cdrlens.plans import backtesting, queries

    d = Derived(spark, root)
    models = queries.compare_models(spark, root, derived=d).withColumn("study", F.lit("holdout_models"))
    feats = queries.compare_feature_sets(spark, root, derived=d).withColumn("study", F.lit("feature_sets"))
    summary = backtesting.backtest_summary(backtesting.revenue_backtest(spark, d)).withColumn(
        "study", F.lit("backtest")
    )
    return serving.tagged_union([("kind", "metrics", models), ("kind", "metrics", feats), ("kind", "backtest", summary)])



# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/sink", f"{run}/checkpoint"


def stream_cdr_events(spark: SparkSession, root: str) -> DataFrame:
    """Follow the record-line files of ``root`` and append each line, enriched and
    pseudonymised, to an event log; returns the log."""
    from cdrlens.streaming import cdr_stream

    d = Derived(spark, root)
    sink, ckpt = _stream_dirs(spark, "event_log")
    cdr_stream.start_event_log(
        spark, f"{root}/cdr_lines.parquet", d.table("offer_catalogue"), d.table("error_codes"), d.key, sink, ckpt
    )
    return spark.read.parquet(sink)


def stream_slot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live per-slot activity counts over the arriving lines, as they stand at the end."""
    from cdrlens.streaming import cdr_stream

    d = Derived(spark, root)
    sink, ckpt = _stream_dirs(spark, "slot_counts")
    cdr_stream.start_slot_counts(
        spark, f"{root}/cdr_lines.parquet", d.table("offer_catalogue"), d.table("error_codes"), d.key, sink, ckpt
    )
    return cdr_stream.slot_counts_table(spark, sink)


def stream_slot_failures(spark: SparkSession, root: str) -> DataFrame:
    """Live per-slot failure watch over the arriving lines, as it stands at the end."""
    from cdrlens.streaming import cdr_stream

    d = Derived(spark, root)
    sink, ckpt = _stream_dirs(spark, "slot_failures")
    cdr_stream.start_slot_failures(
        spark, f"{root}/cdr_lines.parquet", d.table("offer_catalogue"), d.table("error_codes"), d.key, sink, ckpt
    )
    return cdr_stream.slot_failures_table(spark, sink, d.params.retry_failures)


def stream_subscriber_sessions(spark: SparkSession, root: str) -> DataFrame:
    """What each subscriber tried in one sitting, followed live and written as a table at the end."""
    from cdrlens.streaming import cdr_stream

    d = Derived(spark, root)
    sink, ckpt = _stream_dirs(spark, "subscriber_sessions")
    cdr_stream.start_subscriber_sessions(
        spark, f"{root}/cdr_lines.parquet", d.table("offer_catalogue"), d.table("error_codes"), d.key, sink, ckpt
    )
    return stage(cdr_stream.subscriber_sessions_table(spark, sink), f"{sink}/sessions")
