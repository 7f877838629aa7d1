"""The incident report: headline figures and one line per alert slot, as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens.config import Params
from cdrlens.functions.expressions import rround


def alert_lines(deviation: DataFrame, ranges: DataFrame, params: Params = Params()) -> DataFrame:
    """One formatted line per alert slot: actual, above or below, forecast, residual,
    signed deviation and an out-of-range note."""
    threshold = float(params.revenue_alert_pct) if params.revenue_alert_pct is not None else None
    if threshold is None:
        raise ValueError("the revenue alert threshold is not set")
    rows = deviation.filter(F.abs(F.col("revenue_deviation_pct")) >= threshold).join(
        ranges.select("slot", "revenue_out_of_range", "revenue_features_out"), "slot", "left"
    )
    side = F.when(F.col("revenue_residual") >= 0, F.lit("above")).otherwise(F.lit("below"))
    note = F.when(
        F.col("revenue_out_of_range") == 1,
        F.concat(F.lit(" [features outside the calibration range: "), F.col("revenue_features_out"), F.lit("]")),
    ).otherwise(F.lit(""))
    line = F.format_string(
        "%s  actual %.2f, %s the forecast %.2f by %.2f (%+.1f%%)%s",
        F.date_format("slot", "yyyy-MM-dd HH:mm"),
        rround(F.col("revenue_actual"), 2),
        side,
        rround(F.col("revenue_forecast"), 2),
        rround(F.abs(F.col("revenue_residual")), 2),
        F.col("revenue_deviation_pct"),
        note,
    )
    return rows.select("slot", line.alias("line"))


def incident_report(summary: DataFrame, lines: DataFrame, top_feature: DataFrame | None = None) -> DataFrame:
    """One row with the report ``text``.

    Alert lines are gathered in slot order; they are the alert slots of one
    period, a small filtered set.
    """
    body = lines.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("slot", "line"))), lambda s: s["line"]), "\n"
        ).alias("body"),
    )
    head = summary.select(
        F.format_string(
            "Incident report\n"
            "Slots analysed: %d; slots in alert: %d (%.1f hours).\n"
            "Revenue residual summed over alert slots: %.2f.\n"
            "Slots with revenue features outside the calibration range: %d.\n"
            "Top offer by revenue: %s; top offer by attempts: %s.",
            F.col("total_slots"),
            F.col("alert_slots"),
            F.col("hours_in_alert"),
            F.col("alert_residual_sum"),
            F.col("out_of_range_slots"),
            F.coalesce(F.col("top_offer_revenue"), F.lit("none")),
            F.coalesce(F.col("top_offer_attempts"), F.lit("none")),
        ).alias("head"),
        F.when(
            F.col("out_of_range_slots") > 0,
            F.lit("\nWarning: some slots lie outside the calibration range; their forecasts are less reliable."),
        )
        .otherwise(F.lit(""))
        .alias("warn"),
    )
    extra = F.lit("")
    if top_feature is not None:
        extra = F.concat(F.lit("\nMost influential revenue feature: "), top_feature.select("feature").scalar(), F.lit("."))
    return head.select(
        F.concat(
            F.col("head"),
            F.coalesce(extra, F.lit("")),
            F.col("warn"),
            F.lit("\nAlert slots:\n"),
            F.coalesce(body.select("body").scalar(), F.lit("")),
        ).alias("text")
    )
