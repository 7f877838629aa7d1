"""Named queries over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the input tables as ``<root>/<name>.parquet``. These functions
are thin: they wire the folder's tables to the operators with the default
parameters. Jobs that write tables live in :mod:`cdrlens.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.functions.expressions import parse_result_code, rround
from cdrlens.operators import (
    alerts,
    causes,
    cleaning,
    episodes,
    evaluation,
    explain,
    forecasting,
    kpis,
    outcomes,
    report,
    series,
    smoothing,
    subscribers,
)
from cdrlens.plans.inputs import Derived


# ---------------------------------------------------------------- ingestion


def read_cdr_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line as its nine text fields, with its file and position."""
    return Derived(spark, root).fields


def dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct nine-text records with the number of lines carrying each."""
    return cleaning.dedupe_records(Derived(spark, root).fields)


def parse_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of the distinct records; a malformed timestamp fails the job."""
    d = Derived(spark, root)
    return cleaning.parse_fields(cleaning.drop_repeated_lines(d.fields))


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    """Event type of each distinct message text, with its record count."""
    d = Derived(spark, root)
    recs = cleaning.classify_events(cleaning.drop_repeated_lines(d.fields))
    return recs.groupBy("msg").agg(F.first("event_type").alias("event_type"), F.count(F.lit(1)).alias("n_records"))


def pseudonymize_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Record count per subscriber pseudonym; no raw number appears."""
    d = Derived(spark, root)
    recs = cleaning.pseudonymize(cleaning.drop_repeated_lines(d.fields), d.key)
    return recs.groupBy("subscriber").agg(F.count(F.lit(1)).alias("n_records"))


def name_offers(spark: SparkSession, root: str) -> DataFrame:
    """Display name of each distinct offer text, with its record count."""
    d = Derived(spark, root)
    counts = cleaning.drop_repeated_lines(d.fields).groupBy("offer").agg(F.count(F.lit(1)).alias("n_records"))
    return cleaning.name_offers(counts, d.table("offer_catalogue")).select("offer", "offer_name", "n_records")


def describe_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failure description of each distinct (raw code text, message) pair among failures."""
    d = Derived(spark, root)
    recs = cleaning.classify_events(cleaning.drop_repeated_lines(d.fields))
    pairs = (
        recs.filter(F.col("event_type") == C.FAILURE)
        .groupBy(F.col("result_code").alias("result_code_text"), "msg")
        .agg(F.count(F.lit(1)).alias("n_failures"))
        .withColumn("result_code", parse_result_code(F.col("result_code_text")))
        .withColumn("event_type", F.lit(C.FAILURE))
    )
    return cleaning.describe_errors(pairs, d.table("error_codes")).select(
        "result_code_text", "msg", "result_code", "error_description", "n_failures"
    )


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files, raw lines, duplicates, final rows and the subscriber-count check."""
    d = Derived(spark, root)
    return cleaning.ingest_audit(d.fields, d.key)


def event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per event type and the ten most frequent failure descriptions."""
    return cleaning.event_profile(Derived(spark, root).clean)


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    """The clean fact table, computed without writing it."""
    return Derived(spark, root).clean


# ---------------------------------------------------------------- offers


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity, rates, revenue and offers used."""
    return Derived(spark, root).daily


def kpi_levels(spark: SparkSession, root: str) -> DataFrame:
    """Activity, rates, revenue and subscribers at every level of day, service class and offer."""
    return kpis.kpi_levels(Derived(spark, root).clean)


def offer_daily(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, successes, failures, success rate and revenue per offer and day."""
    return Derived(spark, root).offer_daily


def offer_daily_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, successes, failures, success rate and revenue per service class, offer and day."""
    return kpis.offer_daily(Derived(spark, root).clean, keys=("service_class",))


def failed_purchase_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per failure cause: purchases completed soon after, retried in vain or given up, and the revenue given up."""
    return outcomes.failed_purchase_outcomes(Derived(spark, root).clean)


def offer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period totals per offer with the reliability flag."""
    return Derived(spark, root).summary


def offer_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Top offers by revenue, attempts, success rate and failures."""
    return kpis.offer_leaderboards(Derived(spark, root).summary)


def reliability_impact(spark: SparkSession, root: str) -> DataFrame:
    """Offers with real volume that fail the reliability rule."""
    return kpis.reliability_impact(Derived(spark, root).summary)


def offer_trends(spark: SparkSession, root: str) -> DataFrame:
    """First against last observed days per offer, incident days excluded."""
    return Derived(spark, root).trends


def trend_movers(spark: SparkSession, root: str) -> DataFrame:
    """Reliable offers with rising or falling revenue."""
    return kpis.trend_movers(Derived(spark, root).trends)


def offer_index(spark: SparkSession, root: str) -> DataFrame:
    """Weighted percentile-rank performance index of reliable offers."""
    return Derived(spark, root).index


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whether daily, offer-by-day and slot totals agree."""
    d = Derived(spark, root, reuse_clean=True)
    return kpis.reconcile_totals(d.daily, d.offer_daily, d.slot_series)


def daily_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate and exact distinct subscribers per day and offer, and per day."""
    c = Derived(spark, root).clean.filter(F.col("date").isNotNull())
    return kpis.daily_reach(c)


# ---------------------------------------------------------------- subscribers


def slot_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per slot with failures: subscribers hit and subscribers retrying."""
    return Derived(spark, root).impact


def blocked_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Pseudonymous subscribers who only ever failed, at least three times."""
    return Derived(spark, root).blocked


def blocked_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Blocked subscribers by the day of their last attempt."""
    return subscribers.blocked_by_day(Derived(spark, root).blocked)


def impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Overall subscriber impact and the five most blocked subscribers."""
    d = Derived(spark, root, reuse_clean=True)
    return subscribers.impact_summary(d.blocked, d.impact)


# ---------------------------------------------------------------- causes


def slot_dominant_cause(spark: SparkSession, root: str) -> DataFrame:
    """Per active slot: failures and their dominant cause."""
    return causes.slot_dominant_cause(Derived(spark, root).clean)


def offer_dominant_cause(spark: SparkSession, root: str) -> DataFrame:
    """Per offer: failures and their dominant cause over the whole period."""
    return causes.offer_dominant_cause(Derived(spark, root).clean)


def classify_causes(spark: SparkSession, root: str) -> DataFrame:
    """Business, technical or to-check label of each failure description."""
    d = Derived(spark, root)
    return causes.classify_causes(d.clean, d.table("cause_classes")).select(
        "cause", "n_failures", "status", "is_technical", "interpretation"
    )


def cause_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per cause: volume, busiest hour and that hour's share."""
    return causes.cause_concentration(Derived(spark, root).clean)


# ---------------------------------------------------------------- series


def slot_series(spark: SparkSession, root: str) -> DataFrame:
    """The 30-minute activity series."""
    return Derived(spark, root).slot_series


def slot_series_by_class(spark: SparkSession, root: str) -> DataFrame:
    """The 30-minute series per service class."""
    return series.slot_series(Derived(spark, root).clean, keys=("service_class",))


def slot_series_gap_filled(spark: SparkSession, root: str) -> DataFrame:
    """The 30-minute series with empty slots as zero rows."""
    return series.gap_filled_series(Derived(spark, root).slot_series)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags, trailing means and targets of the three measures."""
    return Derived(spark, root).features


def lag_features_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Lag features computed within each service-class series."""
    keys = ("service_class",)
    return series.lag_features(series.slot_series(Derived(spark, root).clean, keys=keys), keys=keys)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Ordered feature vector and label per feature row and target."""
    return Derived(spark, root).matrix


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Calibration rows split in time order into train and validation."""
    return series.holdout_split(Derived(spark, root).split)


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding-window backtest folds."""
    return series.expanding_folds(Derived(spark, root).split)


def out_of_range(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Range check of the incident period's features against calibration."""
    return series.out_of_range(Derived(spark, root).matrix, period)



# ---------------------------------------------------------------- stand-in forecasts and alerts


def forecast_deviation(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Revenue deviation from the trailing-mean forecast for every slot of ``period``."""
    return Derived(spark, root).standin(period).select(
        "slot", "revenue_actual", "revenue_forecast", "revenue_residual", "revenue_deviation_pct"
    )


def revenue_alerts(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Slots of ``period`` whose revenue deviation reaches the threshold, with impact and cause."""
    d = Derived(spark, root, reuse_clean=True)
    return alerts.revenue_alerts(d.standin(period), d.impact, d.slot_causes, d.params)


def revenue_alerts_by_class(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Revenue alerts of ``period`` for every service-class series at once: each class has
    its own series, trailing-mean forecast, subscriber impact and dominant cause."""
    d = Derived(spark, root, reuse_clean=True)
    keys = ("service_class",)
    split = series.split_periods(series.lag_features(d.by_class, keys), d.table("incidents"), d.params)
    deviation = evaluation.forecast_deviation(evaluation.standin_forecasts(split, period, keys))
    impact = subscribers.slot_impact(d.clean, d.params, keys)
    slot_causes = causes.slot_dominant_cause(d.clean, keys)
    return alerts.revenue_alerts(deviation, impact, slot_causes, d.params, keys)


def regression_metrics(spark: SparkSession, root: str, period: str = C.BLIND_TEST) -> DataFrame:
    """MAE, RMSE and R squared of the trailing-mean forecasts per target."""
    return evaluation.regression_metrics(Derived(spark, root).standin(period))


def drop_detection(spark: SparkSession, root: str, period: str = C.BLIND_TEST) -> DataFrame:
    """Precision, recall and F1 of trailing-mean forecasts at flagging revenue drops."""
    d = Derived(spark, root)
    return evaluation.drop_detection(evaluation.drop_flags(d.standin(period), params=d.params))


def _holdout_pcts(d: Derived) -> DataFrame:
    hold = series.holdout_split(d.split).filter(F.col("split") == "validation").select("slot")
    return evaluation.residual_pct(d.standin(C.CALIBRATION).join(hold, "slot", "left_semi"))


def residual_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Spread of percentage revenue residuals on the calibration holdout."""
    return evaluation.residual_distribution(_holdout_pcts(Derived(spark, root)))


def residual_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of absolute percentage residuals on the calibration holdout."""
    return evaluation.residual_percentiles_approx(_holdout_pcts(Derived(spark, root)))


def incident_summary(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Headline figures of the incident period."""
    d = Derived(spark, root, reuse_clean=True)
    return alerts.incident_summary(d.standin(period), d.ranges(period), d.summary, d.params)


def incident_report(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """The incident report text over the trailing-mean forecasts."""
    d = Derived(spark, root, reuse_clean=True)
    dev = d.standin(period)
    rng = d.ranges(period)
    summ = alerts.incident_summary(dev, rng, d.summary, d.params)
    return report.incident_report(summ, report.alert_lines(dev, rng, d.params))


# ---------------------------------------------------------------- models


def forecast_forest(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Forest forecasts of the three targets for the rows of ``period``."""
    d = Derived(spark, root)
    return forecasting.forecast_with(d.forests, d.matrix, period).select("slot", *forecasting.FORECAST_COLUMNS)


def forecast_forest_by_target_slot(spark: SparkSession, root: str) -> DataFrame:
    """Forest forecasts of both evaluation periods, each under the slot it forecasts."""
    return Derived(spark, root).target_slot_forecasts


def target_slot_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on forest forecasts, with the impact and cause of the very slot that deviated."""
    d = Derived(spark, root, reuse_clean=True)
    return alerts.target_slot_alerts(d.target_slot_forecasts, d.impact, d.slot_causes, d.params)


def incident_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring alert slots joined into incidents, with their losses, cause and known name."""
    d = Derived(spark, root, reuse_clean=True)
    found = alerts.target_slot_alerts(d.target_slot_forecasts, d.impact, d.slot_causes, d.params)
    return episodes.incident_episodes(found.checkpoint(), d.clean, d.table("incidents"), d.table("cause_classes"))


def forecast_boosted(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Boosted-tree forecasts of the three targets for the rows of ``period``."""
    d = Derived(spark, root)
    models = forecasting.fit_boosted(d.matrix, d.params)
    return forecasting.forecast_with(models, d.matrix, period).select("slot", *forecasting.FORECAST_COLUMNS)


def forecast_holt_winters(spark: SparkSession, root: str, period: str = C.BLIND_TEST) -> DataFrame:
    """Holt-Winters one-step forecasts, fitted up to the cutoff, for the rows of ``period``."""
    d = Derived(spark, root)
    hw = forecasting.holt_winters_table(d.slot_series, d.split, d.params.cutoff, params=d.params)
    return hw.filter(F.col("period") == period).select("slot", *forecasting.FORECAST_COLUMNS)


def holt_winters_many_series(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters forecasts for every service-class series, each with its own best parameters."""
    d = Derived(spark, root)
    keys = ("service_class",)
    split = series.split_periods(series.lag_features(d.by_class, keys), d.table("incidents"), d.params)
    hw = forecasting.holt_winters_table(d.by_class, split, d.params.cutoff, keys=keys, params=d.params)
    return hw.select("service_class", "slot", "period", *forecasting.FORECAST_COLUMNS)


def holt_winters_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Smoothing parameters fitted to every service-class series, with their error before and after the cutoff."""
    d = Derived(spark, root)
    return smoothing.smoothing_parameters(d.by_class, ("service_class",), d.params)


def forest_many_series(spark: SparkSession, root: str) -> DataFrame:
    """Pooled forests per target over all service-class series, applied outside calibration."""
    d = Derived(spark, root)
    keys = ("service_class",)
    split = series.split_periods(series.lag_features(d.by_class, keys), d.table("incidents"), d.params)
    matrix = series.feature_matrix(split.checkpoint(), keys=keys)
    models = forecasting.fit_forests(matrix, d.params)
    long = forecasting.predict_long(models, matrix.filter(F.col("period") != C.CALIBRATION), None, keys)
    return forecasting.wide_forecasts(long, keys).select(
        "service_class", "slot", "period", *forecasting.FORECAST_COLUMNS
    )


def compare_feature_sets(
    spark: SparkSession, root: str, period: str = C.BLIND_TEST, derived: Derived | None = None
) -> DataFrame:
    """Per target, forests on the full and reduced feature sets: feature count, MAE and RMSE."""
    d = derived or Derived(spark, root)
    parts = []
    for variant in ("full", "reduced"):
        matrix = series.feature_matrix(d.split, variant=variant)
        models = forecasting.fit_forests(matrix, d.params)
        fc = forecasting.forecast_with(models, matrix, period)
        m = evaluation.regression_metrics(fc).withColumn("variant", F.lit(variant))
        n_feat = F.when(F.col("target") == C.MEASURES[0], F.lit(len(series.feature_names(C.MEASURES[0], variant))))
        for t in C.MEASURES[1:]:
            n_feat = n_feat.when(F.col("target") == t, F.lit(len(series.feature_names(t, variant))))
        parts.append(m.withColumn("n_features", n_feat.cast("int")))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "target", "variant", "n_features", "n", rround(F.col("mae"), 4).alias("mae"), rround(F.col("rmse"), 4).alias("rmse")
    )


def compare_models(spark: SparkSession, root: str, period: str = C.BLIND_TEST, derived: Derived | None = None) -> DataFrame:
    """Per target, forest, boosted trees and Holt-Winters by MAE, RMSE and R squared.

    The tree models forecast two slots ahead of their newest feature (their
    lags start one hour back), Holt-Winters one slot ahead; all are scored on
    the same target rows. ``derived`` shares tables that a job has already built.
    """
    d = derived or Derived(spark, root)
    forest = forecasting.forecast_with(d.forests, d.matrix, period).withColumn("model", F.lit("random_forest"))
    boosted = forecasting.forecast_with(forecasting.fit_boosted(d.matrix, d.params), d.matrix, period).withColumn(
        "model", F.lit("boosted_trees")
    )
    hw = (
        forecasting.holt_winters_table(d.slot_series, d.split, d.params.cutoff, params=d.params)
        .filter(F.col("period") == period)
        .withColumn("model", F.lit("holt_winters"))
    )
    allf = forest.unionByName(boosted, allowMissingColumns=True).unionByName(hw, allowMissingColumns=True)
    m = evaluation.regression_metrics(allf, by=("model",))
    return m.select(
        "target",
        "model",
        "n",
        rround(F.col("mae"), 4).alias("mae"),
        rround(F.col("rmse"), 4).alias("rmse"),
        rround(F.col("r2"), 4).alias("r2"),
    )


def shap_values(spark: SparkSession, root: str, period: str = C.CALIBRATION) -> DataFrame:
    """Tree Shapley contributions of every feature to every forest forecast of ``period``."""
    d = Derived(spark, root)
    return explain.shap_values(spark, d.forests, d.matrix, period, d.model_dir("forests"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute contribution per target and feature over calibration."""
    return explain.feature_importance(shap_values(spark, root, C.CALIBRATION))


def top_drivers(spark: SparkSession, root: str, period: str = C.RETROSPECTIVE) -> DataFrame:
    """Per slot of ``period``: the features pushing the revenue forecast down and up the most."""
    d = Derived(spark, root)
    shap = explain.shap_values(spark, {"revenue": d.forests["revenue"]}, d.matrix, period, d.model_dir("forests"))
    return explain.top_drivers(shap, d.matrix.filter(F.col("period") == period))


# ---------------------------------------------------------------- offers: anomalies and recommendations
