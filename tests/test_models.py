"""Property tests of the fitted models and their explanations."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cdrlens.config import Params
from cdrlens.operators import explain, forecasting, series


def _brute_force_shap(nodes: pd.DataFrame, x: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values by enumerating coalitions of the path-dependent expectation."""
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}

    def expect(nid, coalition):
        n = by_id[nid]
        if n.left < 0:
            return n.prediction
        if n.feature in coalition:
            child = n.left if x[n.feature] <= n.threshold else n.right
            return expect(int(child), coalition)
        l, r = by_id[int(n.left)], by_id[int(n.right)]
        return (l.cover * expect(int(n.left), coalition) + r.cover * expect(int(n.right), coalition)) / n.cover

    phi = np.zeros(n_features)
    players = list(range(n_features))
    for i in players:
        others = [p for p in players if p != i]
        for k in range(len(others) + 1):
            w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
            for s in itertools.combinations(others, k):
                phi[i] += w * (expect(0, set(s) | {i}) - expect(0, set(s)))
    return phi


def test_tree_shap_matches_brute_force_and_adds_up(spark, scratch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = 3 * x[:, 0] + np.where(x[:, 1] > 0, 2.0, -1.0) * x[:, 2] + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    model = RandomForestRegressor(
        featuresCol="fv", labelCol="label", numTrees=3, maxDepth=4, featureSubsetStrategy="all", seed=7
    ).fit(df.select(array_to_vector("features").alias("fv"), "label"))
    trees, base = explain.forest_paths(spark, model, f"{scratch}/forest")
    nodes = spark.read.parquet(f"{scratch}/forest/data").select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("prediction"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).toPandas()
    sample = x[:5]
    fast = explain.tree_shap(trees, sample, 4)
    for r, row in enumerate(sample):
        brute = np.mean([_brute_force_shap(g, row, 4) for _, g in nodes.groupby("tree")], axis=0)
        np.testing.assert_allclose(fast[r], brute, rtol=1e-9, atol=1e-9)
    preds = model.transform(
        spark.createDataFrame([(list(map(float, a)),) for a in sample], "features array<double>").select(array_to_vector("features").alias("fv"))
    ).select("prediction").toPandas()["prediction"].to_numpy()
    np.testing.assert_allclose(base + fast.sum(axis=1), preds, rtol=1e-6)


def test_fully_grown_trees_add_up_to_the_models_own_forecasts(spark, scratch):
    rng = np.random.default_rng(4)
    n = len(series.feature_names("revenue"))
    rows = [
        (dt.datetime(2026, 7, 1) + dt.timedelta(minutes=30 * i), "revenue", "calibration", rng.normal(size=n).tolist(), float(rng.normal()))
        for i in range(300)
    ]
    matrix = spark.createDataFrame(rows, "slot timestamp, target string, period string, features array<double>, label double")
    models = forecasting.fit_forests(matrix, Params(forest_trees=3, forest_depth=30), ["revenue"])
    assert max(t.depth for t in models["revenue"].trees) > 8
    shap = explain.shap_values(spark, models, matrix, "calibration", scratch)
    sums = shap.groupBy("slot").agg((F.sum("contribution") + F.first("base_value")).alias("sum"), F.first("forecast").alias("forecast")).toPandas()
    assert len(sums) == 300
    np.testing.assert_allclose(sums["sum"], sums["forecast"], rtol=1e-6, atol=1e-9)


def test_unused_feature_gets_zero(spark, scratch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    y = 2 * x[:, 0]
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    model = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=2, maxDepth=3, featureSubsetStrategy="all", seed=3).fit(
        df.select(array_to_vector("features").alias("fv"), "label")
    )
    trees, _ = explain.forest_paths(spark, model, f"{scratch}/forest")
    used = {int(f) for t in trees for f in t.feature[1:]}
    phi = explain.tree_shap(trees, x[:20], 3)
    for f in range(3):
        if f not in used:
            assert np.all(phi[:, f] == 0)


def test_holt_winters_continues_a_seasonal_line():
    season = 48
    t = np.arange(season * 10)
    y = 100 + 0.5 * t + 20 * np.sin(2 * np.pi * t / season)
    n_train = season * 8
    fc, params, _ = forecasting.holt_winters_walk(y, n_train, season, (0.1, 0.3, 0.5, 0.7, 0.9))
    err = np.abs(fc[n_train:] - y[n_train:])
    assert np.nanmax(err) < 5.0 and np.nanmean(err) < np.mean(np.abs(y[n_train:] - y[:n_train].mean()))


def test_forest_forecasts_stay_in_label_range_and_ignore_other_periods(spark):
    rng = np.random.default_rng(9)
    base = dt.datetime(2026, 7, 1)
    rows = []
    for i in range(240):
        f = list(map(float, rng.normal(size=12)))
        period = "calibration" if i < 200 else "test_aveugle"
        rows.append((base + dt.timedelta(minutes=30 * i), "revenue", period, f, float(10 + 5 * f[0])))
    schema = "slot timestamp, target string, period string, features array<double>, label double"
    matrix = spark.createDataFrame(rows, schema)
    p = Params(forest_trees=10)
    fc = forecasting.forecast_with(forecasting.fit_forests(matrix, p, targets=("revenue",)), matrix, "test_aveugle").toPandas()
    lo, hi = min(r[4] for r in rows[:200]), max(r[4] for r in rows[:200])
    assert fc.revenue_forecast.between(lo - 0.01, hi + 0.01).all()
    changed = matrix.withColumn("label", F.when(F.col("period") == "test_aveugle", F.lit(1e6)).otherwise(F.col("label")))
    fc2 = forecasting.forecast_with(forecasting.fit_forests(changed, p, targets=("revenue",)), changed, "test_aveugle").toPandas()
    np.testing.assert_allclose(fc.sort_values("slot").revenue_forecast.to_numpy(), fc2.sort_values("slot").revenue_forecast.to_numpy())


def test_boosted_trees_beat_the_mean_and_ignore_other_periods(spark):
    rng = np.random.default_rng(11)
    base = dt.datetime(2026, 7, 1)
    rows = []
    for i in range(240):
        f = list(map(float, rng.normal(size=12)))
        period = "calibration" if i < 200 else "test_aveugle"
        rows.append((base + dt.timedelta(minutes=30 * i), "revenue", period, f, float(10 + 5 * f[0] - 3 * f[1])))
    matrix = spark.createDataFrame(rows, "slot timestamp, target string, period string, features array<double>, label double")
    p = Params(boosted_rounds=15)
    models = forecasting.fit_boosted(matrix, p, targets=("revenue",))
    cal = forecasting.forecast_with(models, matrix, "calibration").toPandas()
    labels = np.array([r[4] for r in rows[:200]])
    assert np.mean(np.abs(cal.revenue_actual - cal.revenue_forecast)) < np.mean(np.abs(labels - labels.mean()))
    changed = matrix.withColumn("label", F.when(F.col("period") == "test_aveugle", F.lit(-1e6)).otherwise(F.col("label")))
    a = forecasting.forecast_with(models, matrix, "test_aveugle").toPandas().sort_values("slot")
    b = forecasting.forecast_with(forecasting.fit_boosted(changed, p, targets=("revenue",)), changed, "test_aveugle")
    np.testing.assert_allclose(a.revenue_forecast.to_numpy(), b.toPandas().sort_values("slot").revenue_forecast.to_numpy())


def _scalar_holt_winters(y, n_train, season, a, b, c):
    """One parameter set, step by step, with the same start as the vectorised walk."""
    first = y[:season].mean()
    slope = (y[season : 2 * season].mean() - first) / season
    level, trend = first + slope * (season - 1) / 2, slope
    seas = list(y[:season] - (first + (np.arange(season) - (season - 1) / 2) * slope))
    sse = 0.0
    for t in range(season, len(y)):
        f = level + trend + seas[t % season]
        if t < n_train:
            sse += (f - y[t]) ** 2
        prev = level
        level = a * (y[t] - seas[t % season]) + (1 - a) * (level + trend)
        trend = b * (level - prev) + (1 - b) * trend
        seas[t % season] = c * (y[t] - level) + (1 - c) * seas[t % season]
    return sse


def test_holt_winters_takes_the_least_squared_error_parameters():
    rng = np.random.default_rng(4)
    season, grid = 12, (0.2, 0.5, 0.8)
    t = np.arange(season * 8)
    y = 50 + 0.3 * t + 8 * np.sin(2 * np.pi * t / season) + rng.normal(scale=2.0, size=len(t))
    _, chosen, sse = forecasting.holt_winters_walk(y, season * 6, season, grid)
    errors = {(a, b, c): _scalar_holt_winters(y, season * 6, season, a, b, c) for a in grid for b in grid for c in grid}
    best = min(errors, key=errors.get)
    assert chosen == best and abs(sse - errors[best]) < 1e-6 * max(1.0, errors[best])


def test_fits_read_few_partitions(spark):
    class Rows:
        """Stands in for an estimator and hands back the rows it is fitted on."""

        def fit(self, rows):
            return rows

    def fitted(n):
        matrix = spark.range(0, n, 1, 50).select(
            F.lit("revenue").alias("target"), F.lit("calibration").alias("period"),
            F.array(F.col("id").cast("double")).alias("features"), F.col("id").cast("double").alias("label"),
        )
        return forecasting.fit_per_target(matrix, Rows, ["revenue"])["revenue"]

    few, many = fitted(500), fitted(50_000)
    assert few.rdd.getNumPartitions() == 1 and few.count() == 500
    assert many.rdd.getNumPartitions() == 3 and many.agg(F.sum("label")).first()[0] == sum(range(50_000))
