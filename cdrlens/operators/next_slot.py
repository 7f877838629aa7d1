"""Forecasts of the slot that has not happened yet, by forests trained once, stored and loaded again.

A stored forecaster is a folder with one forest per target and the range that every feature had in
training, so it can be applied to newer series without its training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.expressions import rround
from cdrlens.operators import forecasting, series as slots

NEXT_SLOT = "next_slot"


def store_forecaster(matrix: DataFrame, path: str, params: Params = Params()) -> None:
    """Train one forest per target on the calibration rows of ``matrix`` and store them under ``path``."""
    for target, model in forecasting.fit_forests(matrix, params).items():
        model.write().overwrite().save(f"{path}/{target}")
    slots.feature_ranges(matrix).write.mode("overwrite").parquet(f"{path}/ranges")


def forecast_next_slot(series: DataFrame, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per series with a full day before its last slot: what the forecaster under ``path`` expects next.

    ``m_out_of_range`` is 1 where a feature of the forecast lies outside what the forest was trained on.
    """
    latest = slots.latest_features(series, keys).withColumn("period", F.lit(NEXT_SLOT))
    matrix = slots.feature_matrix(latest, keys)
    forests = {m: RandomForestRegressionModel.load(f"{path}/{m}") for m in C.MEASURES}
    long = forecasting.predict_long(forests, matrix, None, keys)
    mine = {m: F.when(F.col("target") == m, F.col("prediction")) for m in C.MEASURES}
    wide = long.groupBy(*keys, "slot").agg(*[rround(F.max(p), 2).alias(f"{m}_forecast") for m, p in mine.items()])
    flags = slots.outside_ranges(matrix, series.sparkSession.read.parquet(f"{path}/ranges"), keys)
    return wide.join(flags, [*keys, "slot"]).select(
        *keys,
        F.col("slot").alias("last_slot"),
        (F.col("slot") + F.expr(f"INTERVAL {slots.SLOT_SECONDS} SECONDS")).alias("target_slot"),
        *[f"{m}_forecast" for m in C.MEASURES],
        *[f"{m}_out_of_range" for m in C.MEASURES],
    )
