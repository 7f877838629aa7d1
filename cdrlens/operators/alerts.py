"""Alerts on forecast deviations, with subscriber impact and the dominant failure cause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.expressions import rround
from cdrlens.operators.evaluation import forecast_deviation


def _require_threshold(params: Params) -> float:
    if params.revenue_alert_pct is None:
        raise ValueError("the revenue alert threshold is not set")
    return float(params.revenue_alert_pct)


def _with_causes(alerts: DataFrame, slot_causes: DataFrame, keys: Sequence[str]) -> DataFrame:
    sc = slot_causes.select(*keys, "slot", "failures_in_slot", "dominant_cause", "dominant_cause_share_pct")
    j = alerts.join(sc, [*keys, "slot"], "left")
    return (
        j.withColumn("failures_in_slot", F.coalesce(F.col("failures_in_slot"), F.lit(0).cast("long")))
        .withColumn("dominant_cause", F.coalesce(F.col("dominant_cause"), F.lit(C.NO_FAILURE_LABEL)))
        .withColumn("dominant_cause_share_pct", F.coalesce(F.col("dominant_cause_share_pct"), F.lit(0.0)))
    )


def revenue_alerts(
    deviation: DataFrame,
    impact: DataFrame,
    slot_causes: DataFrame,
    params: Params = Params(),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Slots whose absolute revenue deviation reaches the threshold, with impact and cause.

    Impact and cause are taken for the row's own slot.
    """
    threshold = _require_threshold(params)
    alerts = deviation.filter(F.abs(F.col("revenue_deviation_pct")) >= threshold).select(
        *keys, "slot", "revenue_deviation_pct", "revenue_residual"
    )
    imp = impact.select(*keys, "slot", "impacted_subscribers", "retrying_subscribers")
    j = alerts.join(imp, [*keys, "slot"], "left")
    j = j.withColumn("impacted_subscribers", F.coalesce(F.col("impacted_subscribers"), F.lit(0).cast("long")))
    j = j.withColumn("retrying_subscribers", F.coalesce(F.col("retrying_subscribers"), F.lit(0).cast("long")))
    j = _with_causes(j, slot_causes, keys)
    return j.select(
        *keys,
        "slot",
        "revenue_deviation_pct",
        "revenue_residual",
        "failures_in_slot",
        "impacted_subscribers",
        "retrying_subscribers",
        "dominant_cause",
        "dominant_cause_share_pct",
    )


def dual_signal_alerts(
    deviation: DataFrame,
    slot_causes: DataFrame,
    params: Params = Params(),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Alerts on a revenue deviation, a one-sided failure-rate rise, or both."""
    threshold = _require_threshold(params)
    rev = F.abs(F.col("revenue_deviation_pct")) >= threshold
    rate = F.col("failure_rate_residual") >= params.rate_alert
    alert_type = (
        F.when(rev & rate, F.lit(C.ALERT_BOTH)).when(rev, F.lit(C.ALERT_REVENUE)).otherwise(F.lit(C.ALERT_RATE))
    )
    alerts = deviation.filter(rev | rate).withColumn("alert_type", alert_type)
    alerts = _with_causes(alerts, slot_causes, keys)
    return alerts.select(
        *keys,
        "slot",
        "alert_type",
        "revenue_deviation_pct",
        "revenue_residual",
        "failures_in_slot",
        "dominant_cause",
        "dominant_cause_share_pct",
        "failure_rate_actual",
        "failure_rate_forecast",
        "failure_rate_residual",
    )


def target_slot_alerts(
    forecasts: DataFrame, impact: DataFrame, slot_causes: DataFrame, params: Params = Params()
) -> DataFrame:
    """Alerts that describe the slot that deviated rather than the one it was forecast from.

    Revenue deviations alert in every period, failure-rate rises in the blind test only, where
    the alert also has a type. Impact and cause are those of ``target_slot``.
    """
    threshold = _require_threshold(params)
    blind = F.col("period") == C.BLIND_TEST
    revenue = F.abs(F.col("revenue_deviation_pct")) >= threshold
    rate = blind & (F.col("failure_rate_residual") >= params.rate_alert)
    kind = F.when(revenue & rate, C.ALERT_BOTH).when(revenue, C.ALERT_REVENUE).otherwise(C.ALERT_RATE)
    found = (
        forecast_deviation(forecasts)
        .filter(revenue | rate)
        .withColumn("alert_type", F.when(blind, kind))
        .withColumnsRenamed({"slot": "feature_slot", "target_slot": "slot"})
        .join(impact, "slot", "left")
        .fillna(0, ["impacted_subscribers", "retrying_subscribers"])
    )
    return _with_causes(found, slot_causes, ()).select(
        F.col("slot").alias("target_slot"),
        F.col("feature_slot").alias("slot"),
        "period",
        "alert_type",
        *[f"revenue_{part}" for part in ("actual", "forecast", "residual", "deviation_pct")],
        *[f"failure_rate_{part}" for part in ("actual", "forecast", "residual")],
        "failures_in_slot",
        "impacted_subscribers",
        "retrying_subscribers",
        "dominant_cause",
        "dominant_cause_share_pct",
    )


def alert_type_counts(alerts: DataFrame) -> DataFrame:
    """Number of alerts per type."""
    return alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("n_alerts"))


def incident_summary(
    deviation: DataFrame,
    ranges: DataFrame,
    summary: DataFrame,
    params: Params = Params(),
) -> DataFrame:
    """Headline figures of a period: alert slots and hours, residual lost in alerts,
    out-of-range slots and the top offers by revenue and by attempts."""
    threshold = _require_threshold(params)
    j = deviation.join(ranges.select("slot", "revenue_out_of_range"), "slot", "inner")
    alert = F.abs(F.col("revenue_deviation_pct")) >= threshold
    top_rev = summary.select(F.min_by("offer_code", F.struct(-F.col("revenue_total"), F.col("offer_code")))).scalar()
    top_att = summary.select(
        F.min_by("offer_code", F.struct(-F.col("attempts_total"), F.col("offer_code")))
    ).scalar()
    return j.agg(
        F.count(F.lit(1)).alias("total_slots"),
        F.count_if(alert).cast("long").alias("alert_slots"),
        (0.5 * F.count_if(alert)).cast("double").alias("hours_in_alert"),
        rround(F.coalesce(F.sum(F.when(alert, F.col("revenue_residual"))), F.lit(0.0)), 2).alias(
            "alert_residual_sum"
        ),
        F.count_if(F.col("revenue_out_of_range") == 1).cast("long").alias("out_of_range_slots"),
    ).select("*", top_rev.alias("top_offer_revenue"), top_att.alias("top_offer_attempts"))
