"""Forecast models: MLlib forests and boosted trees per target, and additive
Holt-Winters smoothing run per series as a grouped pandas job.

Models are fitted on the calibration rows of the feature matrix (one row per
slot and series), which stays small next to the records, so fits are cheap
Spark jobs. The three targets' fits are independent and are submitted
concurrently from driver threads, letting Spark overlap their stages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.shipping import ship_package
from cdrlens.operators.evaluation import forecast_columns

FEATURES = "_fv"
ROWS_PER_PARTITION = 20_000


def few_partitions(rows: DataFrame) -> DataFrame:
    """The same rows in no more partitions than their number calls for.

    In every pass of a tree fit each partition ships a histogram of every growing node, however
    few rows it holds, so a small table spread over many partitions costs far more than its rows.
    """
    return rows.coalesce(max(1, math.ceil(rows.count() / ROWS_PER_PARTITION)))


def _training(matrix: DataFrame, target: str, period: str = C.CALIBRATION) -> DataFrame:
    rows = matrix.filter((F.col("target") == target) & (F.col("period") == period))
    return few_partitions(rows.select(array_to_vector("features").alias(FEATURES), "label"))


def forest_estimator(params: Params = Params()) -> RandomForestRegressor:
    """Regression forest: every feature considered at each split, bootstrap rows."""
    return RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol="label",
        numTrees=params.forest_trees,
        featureSubsetStrategy="all",
        maxDepth=params.forest_depth,
        maxBins=params.forest_bins,
        seed=params.seed,
        # Keep each row's node id between passes instead of shipping the
        # growing forest to the tasks on every pass.
        cacheNodeIds=True,
    )


def boosted_estimator(params: Params = Params()) -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss."""
    return GBTRegressor(
        featuresCol=FEATURES,
        labelCol="label",
        maxIter=params.boosted_rounds,
        maxDepth=params.boosted_depth,
        stepSize=params.boosted_step,
        lossType="squared",
        maxBins=params.forest_bins,
        seed=params.seed,
        cacheNodeIds=True,
    )


def fit_per_target(
    matrix: DataFrame,
    make_estimator: Callable[[], object],
    targets: Sequence[str] = C.MEASURES,
    period: str = C.CALIBRATION,
) -> dict:
    """Fit one model per target on the rows of ``period``; fits run concurrently."""

    def fit(target: str):
        return target, make_estimator().fit(_training(matrix, target, period))

    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        return dict(pool.map(fit, targets))


def fit_forests(matrix: DataFrame, params: Params = Params(), targets: Sequence[str] = C.MEASURES) -> dict:
    return fit_per_target(matrix, lambda: forest_estimator(params), targets)


def fit_boosted(matrix: DataFrame, params: Params = Params(), targets: Sequence[str] = C.MEASURES) -> dict:
    return fit_per_target(matrix, lambda: boosted_estimator(params), targets)


def predict_long(models: dict, matrix: DataFrame, period: str | None, keys: Sequence[str] = ()) -> DataFrame:
    """Raw predictions: one row per feature row and target with ``label`` and ``prediction``."""
    out = None
    for target, model in models.items():
        rows = matrix.filter(F.col("target") == target)
        if period is not None:
            rows = rows.filter(F.col("period") == period)
        rows = rows.withColumn(FEATURES, array_to_vector("features"))
        pred = model.transform(rows).select(*keys, "slot", "period", "target", "label", "prediction")
        out = pred if out is None else out.unionByName(pred)
    return out


def wide_forecasts(long: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot long predictions to one row per slot with actual, forecast and residual per target."""
    aggs = []
    for m in C.MEASURES:
        mine = F.col("target") == m
        aggs += [
            F.max(F.when(mine, F.col("label"))).alias(f"_{m}_a"),
            F.max(F.when(mine, F.col("prediction"))).alias(f"_{m}_p"),
        ]
    wide = long.groupBy(*keys, "slot", "period").agg(*aggs)
    cols = []
    for m in C.MEASURES:
        cols += forecast_columns(m, F.col(f"_{m}_a"), F.col(f"_{m}_p"))
    return wide.select(*keys, "slot", "period", *cols)


FORECAST_COLUMNS = [f"{m}_{k}" for m in C.MEASURES for k in ("actual", "forecast", "residual")]


def forecast_with(models: dict, matrix: DataFrame, period: str | None, keys: Sequence[str] = ()) -> DataFrame:
    return wide_forecasts(predict_long(models, matrix, period, keys), keys)


# ---------------------------------------------------------------- Holt-Winters

HW_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("slot", T.TimestampType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("gamma", T.DoubleType()),
        T.StructField("train_sse", T.DoubleType()),
    ]
)


def holt_winters_walk(
    y: np.ndarray, n_train: int, season: int, grid: Sequence[float]
) -> tuple[np.ndarray, tuple[float, float, float], float]:
    """Additive trend and season smoothing with a grid search on one series.

    The state starts from the first season (trend = change of the mean
    between the first two seasons, level = the trend line at the season's
    end, season = deviations from the trend line). Every (alpha, beta, gamma) of the grid runs at once as a vector;
    the one with the least one-step squared error over the training part wins.
    Returns one-step-ahead forecasts for every position (NaN before the first
    full season), walking through the test part by absorbing each actual
    without refitting, and the chosen parameters with their training error.
    """
    n = len(y)
    g = np.array(grid, dtype=float)
    a, b, c = (x.ravel() for x in np.meshgrid(g, g, g, indexing="ij"))
    k = len(a)
    fc = np.full((k, n), np.nan)
    if n < 2 * season or n_train <= season:
        return np.full(n, np.nan), (np.nan, np.nan, np.nan), np.nan
    first = y[:season].mean()
    slope = (y[season : 2 * season].mean() - first) / season
    # Level and trend at the end of the first season; seasonal terms are the
    # first season's deviations from its own trend line.
    level = np.full(k, first + slope * (season - 1) / 2)
    trend = np.full(k, slope)
    seas = np.tile(y[:season] - (first + (np.arange(season) - (season - 1) / 2) * slope), (k, 1))
    for t in range(season, n):
        s_idx = t % season
        f = level + trend + seas[:, s_idx]
        fc[:, t] = f
        prev_level = level
        level = a * (y[t] - seas[:, s_idx]) + (1 - a) * (level + trend)
        trend = b * (level - prev_level) + (1 - b) * trend
        seas[:, s_idx] = c * (y[t] - level) + (1 - c) * seas[:, s_idx]
    err = fc[:, season:n_train] - y[season:n_train]
    sse = np.nansum(err * err, axis=1)
    best = int(np.argmin(sse))
    return fc[best], (float(a[best]), float(b[best]), float(c[best])), float(sse[best])


def holt_winters_forecasts(
    series: DataFrame,
    cutoff,
    keys: Sequence[str] = (),
    measures: Sequence[str] = C.MEASURES,
    params: Params = Params(),
) -> DataFrame:
    """One-step-ahead Holt-Winters forecasts of every measure of every series.

    Rows are slots of the series, in order. Slots up to ``cutoff`` train the
    grid search; later slots are walked with the chosen parameters. The work
    is grouped by (series, measure): each group is one time series, bounded by
    its number of slots.
    """
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    long = series.select(
        key.alias("series"),
        "slot",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
            )
        ),
    )
    ship_package()
    season, grid = params.season, tuple(params.holt_winters_grid)
    cut = pd.Timestamp(cutoff)

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("slot")
        y = pdf["value"].to_numpy(dtype=float)
        slots = pd.to_datetime(pdf["slot"])
        if getattr(slots.dt, "tz", None) is not None:
            slots = slots.dt.tz_convert(None)
        n_train = int((slots <= cut).sum())
        fc, (al, be, ga), sse = holt_winters_walk(y, n_train, season, grid)
        return pd.DataFrame(
            {
                "series": pdf["series"].to_numpy(),
                "measure": pdf["measure"].to_numpy(),
                "slot": pdf["slot"].to_numpy(),
                "actual": y,
                "forecast": fc,
                "alpha": al,
                "beta": be,
                "gamma": ga,
                "train_sse": sse,
            }
        )

    return long.groupBy("series", "measure").applyInPandas(walk, HW_SCHEMA)


def holt_winters_table(
    series: DataFrame,
    split: DataFrame,
    cutoff,
    keys: Sequence[str] = (),
    params: Params = Params(),
) -> DataFrame:
    """Holt-Winters forecasts in forecast-table form, aligned with the feature rows.

    The feature row at slot ``t`` targets the next row of its series, so it
    takes the forecast made for that next row after absorbing ``t``.
    """
    hw = holt_winters_forecasts(series, cutoff, keys, params=params)
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    nxt = Window.partitionBy("series", "measure").orderBy("slot")
    hw = hw.withColumn("next_forecast", F.lead("forecast").over(nxt)).withColumn(
        "next_actual", F.lead("actual").over(nxt)
    )
    aggs = []
    for m in C.MEASURES:
        mine = F.col("measure") == m
        aggs += [
            F.max(F.when(mine, F.col("next_actual"))).alias(f"_{m}_a"),
            F.max(F.when(mine, F.col("next_forecast"))).alias(f"_{m}_p"),
        ]
    wide = hw.groupBy("series", "slot").agg(*aggs)
    rows = split.select(*keys, key.alias("series"), "slot", "period")
    j = rows.join(wide, ["series", "slot"], "inner")
    cols = []
    for m in C.MEASURES:
        cols += forecast_columns(m, F.col(f"_{m}_a"), F.nanvl(F.col(f"_{m}_p"), F.lit(None)))
    return j.select(*keys, "slot", "period", *cols)


__all__ = [
    "array_to_vector",
    "FEATURES",
    "FORECAST_COLUMNS",
    "few_partitions",
    "forest_estimator",
    "boosted_estimator",
    "fit_per_target",
    "fit_forests",
    "fit_boosted",
    "predict_long",
    "wide_forecasts",
    "forecast_with",
    "holt_winters_walk",
    "holt_winters_forecasts",
    "holt_winters_table",
]
