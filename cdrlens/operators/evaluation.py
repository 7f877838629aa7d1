"""Forecast tables and their evaluation: errors, drop detection, residual spread.

A *forecast table* has one row per feature row (``slot``, optional series
keys) and, per measure ``m``, ``m_actual``, ``m_forecast`` and ``m_residual``.
Any model produces it; :func:`standin_forecasts` produces it from the 3-hour
trailing mean, which gives a transparent baseline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.expressions import rround

PERCENTILES = (0.50, 0.75, 0.80, 0.85, 0.90, 0.95, 0.99)


def forecast_columns(m: str, actual: Column, forecast: Column) -> list[Column]:
    """``m_actual``, ``m_forecast`` (2 places) and ``m_residual`` (2 places)."""
    f = rround(forecast, 2)
    return [
        actual.cast("double").alias(f"{m}_actual"),
        f.alias(f"{m}_forecast"),
        rround(actual - f, 2).alias(f"{m}_residual"),
    ]


def standin_forecasts(split: DataFrame, period: str | None, keys: Sequence[str] = ()) -> DataFrame:
    """Forecast each target by the trailing 3-hour mean, for the rows of ``period`` (all if None)."""
    rows = split if period is None else split.filter(F.col("period") == period)
    cols = []
    for m in C.MEASURES:
        cols += forecast_columns(m, F.col(f"{m}_target"), F.col(f"{m}_mean_3h"))
    return rows.select(*keys, "slot", "period", *cols, "revenue_lag_1h")


def forecast_deviation(forecasts: DataFrame) -> DataFrame:
    """Add ``revenue_deviation_pct``: 100 x residual / forecast (1 place) when forecast > 1, else 0."""
    pct = F.when(
        F.col("revenue_forecast") > 1,
        rround(100.0 * F.col("revenue_residual") / F.col("revenue_forecast"), 1),
    ).otherwise(F.lit(0.0))
    return forecasts.withColumn("revenue_deviation_pct", pct)


def long_forecasts(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per slot and target with ``actual`` and ``forecast``."""
    entries = [
        F.struct(
            F.lit(m).alias("target"),
            F.col(f"{m}_actual").alias("actual"),
            F.col(f"{m}_forecast").alias("forecast"),
        )
        for m in C.MEASURES
        if f"{m}_actual" in forecasts.columns
    ]
    return forecasts.select(*keys, "slot", F.inline(F.array(*entries)))


def regression_metrics(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """MAE, RMSE and R squared (1 - SSE/SST) per target (and ``by`` columns)."""
    lf = long_forecasts(forecasts, keys=[c for c in by if c in forecasts.columns])
    e = F.col("actual") - F.col("forecast")
    agg = lf.groupBy(*by, "target").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop("actual") * F.count("actual")).alias("_sst"),
    )
    return agg.select(
        *by,
        "target",
        "n",
        "mae",
        "rmse",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def drop_flags(
    forecasts: DataFrame,
    baseline: str = "revenue_lag_1h",
    params: Params = Params(),
    actual: str = "revenue_actual",
    forecast: str = "revenue_forecast",
) -> DataFrame:
    """Add ``actual_drop`` and ``predicted_drop``: change against the baseline <= the drop threshold."""
    b = F.col(baseline)

    def drop(v: Column) -> Column:
        return F.coalesce((b > 0) & ((v - b) / b <= params.drop_change), F.lit(False))

    return forecasts.withColumn("actual_drop", drop(F.col(actual))).withColumn(
        "predicted_drop", drop(F.col(forecast))
    )


def drop_detection(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 of predicted drops; null without actual drops, else 0 on a zero denominator."""
    agg = flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("actual_drop").cast("long").alias("n_actual_drops"),
        F.count_if("predicted_drop").cast("long").alias("n_predicted_drops"),
        F.count_if(F.col("actual_drop") & F.col("predicted_drop")).cast("long").alias("_both"),
    )
    none = F.col("n_actual_drops") == 0
    precision = F.coalesce(F.try_divide(F.col("_both").cast("double"), F.col("n_predicted_drops")), F.lit(0.0))
    recall = F.try_divide(F.col("_both").cast("double"), F.col("n_actual_drops"))
    agg = agg.withColumn("precision", F.when(~none, precision)).withColumn("recall", F.when(~none, recall))
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        F.lit(0.0),
    )
    return agg.withColumn("f1", F.when(~none, f1)).select(
        *by, "n_rows", "n_actual_drops", "n_predicted_drops", "precision", "recall", "f1"
    )


def residual_pct(forecasts: DataFrame) -> DataFrame:
    """Percentage revenue residual (2 places) of rows whose forecast exceeds 1."""
    return forecasts.filter(F.col("revenue_forecast") > 1).withColumn(
        "pct",
        rround(100.0 * (F.col("revenue_actual") - F.col("revenue_forecast")) / F.col("revenue_forecast"), 2),
    )


def residual_distribution(pcts: DataFrame) -> DataFrame:
    """Summary of percentage residuals and exact percentiles of their absolute value.

    Exact percentiles hold every value of the group in one buffer; they run over
    one row per slot. For many series or long histories use
    :func:`residual_percentiles_approx`.
    """
    a = F.abs(F.col("pct"))
    return pcts.agg(
        F.count("pct").alias("n"),
        F.avg("pct").alias("mean"),
        F.stddev_samp("pct").alias("std"),
        F.min("pct").alias("min"),
        F.max("pct").alias("max"),
        *[F.percentile(a, F.lit(q)).alias(f"p{int(round(q * 100))}") for q in PERCENTILES],
    )


def residual_percentiles_approx(pcts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of |pct| with bounded memory (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in PERCENTILES])
    approx = pcts.agg(
        F.percentile_approx(F.abs(F.col("pct")), qs, accuracy).alias("v"), F.count("pct").alias("n")
    )
    return approx.filter(F.col("n") > 0).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))
    )
