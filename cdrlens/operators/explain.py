"""Exact path-dependent tree Shapley values for MLlib forests (Lundberg et al., 2018).

A fitted forest is read back from its saved node table, turned into one set
of node arrays per tree, and broadcast. Rows are then scored in Arrow batches by
``mapInPandas``, all rows of a batch at once. Work grows with trees x nodes x half
the features that one path is split on, so fully grown trees can be explained.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlens.functions.expressions import rround
from cdrlens.functions.shipping import ship_package
from cdrlens.operators.forecasting import FEATURES
from cdrlens.operators.series import feature_names


@dataclass
class TreePaths:
    """Nodes of one tree, level by level; all but the root tell of the split that leads to them.

    A node's ``lo``, ``hi`` and ``share`` take in every split on its feature along the path. The
    root stands for "no split yet": every row follows it, with all of the training cover.
    """

    levels: np.ndarray  # [levels + 1] where each level starts; its left children come first, then their right siblings
    parent: np.ndarray  # [N]
    before: np.ndarray  # [N] the last node above that was split off on the same feature, else the root
    feature: np.ndarray  # [N]
    lo: np.ndarray  # [N] the row agrees with the path on this feature when lo < x <= hi
    hi: np.ndarray  # [N]
    share: np.ndarray  # [N] share of training cover that does
    value: np.ndarray  # [N] leaf predictions (0 at inner nodes)
    players: int  # the most features that one path is split on
    expected: float  # cover-weighted mean prediction of the tree


def _tree_paths(nodes: pd.DataFrame, n_features: int) -> TreePaths:
    """One tree from its node rows (id, prediction, cover, left, right, feature, threshold), ids counting from 0."""
    by_id = nodes.sort_values("id")
    left, right, feature = (by_id[c].to_numpy(dtype=np.int64) for c in ("left", "right", "feature"))
    threshold, cover, prediction = (by_id[c].to_numpy(dtype=float) for c in ("threshold", "cover", "prediction"))
    ids = np.zeros(1, dtype=np.int64)
    # What each path of the current level says of every feature.
    lo, hi = np.full((1, n_features), -np.inf), np.full((1, n_features), np.inf)
    share, last = np.ones((1, n_features)), np.zeros((1, n_features), dtype=np.int64)
    root = np.zeros(1, dtype=np.int64)
    found = [(root, root, root, lo[:, 0], hi[:, 0], share[:, 0], np.where(left[ids] < 0, prediction[ids], 0.0))]
    levels, players = [0, 1], 0
    while (left[ids] >= 0).any():
        inner = np.flatnonzero(left[ids] >= 0)
        above, n = ids[inner], len(inner)
        both = np.concatenate([inner, inner])
        ids = np.concatenate([left[above], right[above]])
        lo, hi, share, last = lo[both], hi[both], share[both], last[both]
        at = (np.arange(2 * n), np.tile(feature[above], 2))
        goes_left = np.arange(2 * n) < n
        cut = np.tile(threshold[above], 2)
        hi[at] = np.where(goes_left, np.minimum(hi[at], cut), hi[at])
        lo[at] = np.where(goes_left, lo[at], np.maximum(lo[at], cut))
        share[at] *= cover[ids] / np.tile(cover[above], 2)
        before = last[at]
        last[at] = levels[-1] + at[0]
        value = np.where(left[ids] < 0, prediction[ids], 0.0)
        found.append((levels[-2] + both, before, at[1], lo[at], hi[at], share[at], value))
        levels.append(levels[-1] + 2 * n)
        players = max(players, int((last > 0).sum(axis=1).max()))
    leaf = left < 0
    expected = float(prediction[leaf] @ cover[leaf] / cover[0])
    return TreePaths(np.array(levels), *map(np.concatenate, zip(*found)), players, expected)


def tree_shap(trees: Sequence[TreePaths], x: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values ``[rows, features]`` of the mean of ``trees`` at rows ``x``.

    Let every feature be known with probability p. A leaf of value v then gives
    ``v prod_j q_j(p)`` with ``q_j = p o_j + (1 - p) z_j``, where z_j is the cover share
    of its path on feature j and o_j = 1 when the row follows it. Feature i's Shapley value is
    the integral over p of ``v (o_i - z_i) prod_{j != i} q_j``, a polynomial that a few
    Gauss-Legendre points integrate exactly. Leaves are summed up the tree, so every node is
    visited twice, whatever the depth.
    """
    phi = np.zeros((n_features, x.shape[0]))
    for t in trees:
        points, weights = np.polynomial.legendre.leggauss(max(1, (t.players + 1) // 2))
        p, weights = (points + 1) / 2, weights / 2
        values = x.T[t.feature]
        follows = (values > t.lo[:, None]) & (values <= t.hi[:, None])
        # 2 when the row follows the path on the node's feature, 1 when it did before the last split on it, 0 else.
        state = follows.astype(np.int64) + follows[t.before]
        state += 3 * np.arange(len(state))[:, None]
        unknown = t.share[:, None] * (1 - p)  # [N, P]
        known = unknown + p
        gain = weights * (1 - t.share[:, None]) / known
        loss = -weights / (1 - p)
        # How each node changes its feature's factor q_j, and what it changes in that feature's value.
        factors = np.stack([unknown / unknown[t.before], unknown / known[t.before], known / known[t.before]], axis=1)
        changes = np.stack([np.zeros_like(gain), loss - gain[t.before], gain - gain[t.before]], axis=1)
        below = factors.reshape(-1, len(p)).take(state, axis=0)  # [N, R, P]
        for start, end in zip(t.levels[1:-1], t.levels[2:]):
            below[start:end] *= below[t.parent[start:end]]
        # From products along each path to sums over the leaves under each node.
        below *= t.value[:, None, None]
        for start, end in zip(t.levels[-2:0:-1], t.levels[:1:-1]):
            middle = (start + end) // 2
            below[t.parent[start:middle]] += below[start:middle] + below[middle:end]
        contributions = np.einsum("nrp,nrp->nr", below, changes.reshape(-1, len(p)).take(state, axis=0))
        nodes = np.arange(len(t.feature))
        member = np.zeros((n_features, len(nodes)))
        member[t.feature, nodes] = 1.0
        phi += member @ contributions
    return phi.T / len(trees)


def forest_paths(spark: SparkSession, model, path: str) -> tuple[list[TreePaths], float]:
    """Save ``model`` under ``path`` and rebuild its trees' leaf paths.

    Returns the paths and the forest's expected prediction over its training
    data (the base value of the explanation).
    """
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    )
    # The fitted model already lives on the driver; its node table is bounded
    # by trees x twice the training rows.
    pdf = nodes.toPandas()
    trees = [_tree_paths(g, model.numFeatures) for _, g in pdf.groupby("tree", sort=True)]
    base = float(np.mean([t.expected for t in trees]))
    return trees, base


SHAP_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.TimestampType()),
        T.StructField("target", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("contribution", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()),
        T.StructField("forecast", T.DoubleType()),
    ]
)


def shap_values(
    spark: SparkSession,
    models: dict,
    matrix: DataFrame,
    period: str,
    model_dir: str,
    batch_rows: int = 64,
) -> DataFrame:
    """Per slot, target and feature: contribution, base value and the model's own unrounded forecast."""
    ship_package()
    def load(item):
        target, model = item
        trees, base = forest_paths(spark, model, f"{model_dir}/{target}")
        # Broadcast plain arrays: broadcast values are unpickled by reference,
        # and the workers need not have this package installed.
        return target, ([asdict(t) for t in trees], base, feature_names(target))

    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        explained = dict(pool.map(load, models.items()))
    shared = spark.sparkContext.broadcast(explained)
    wanted = matrix.filter(F.col("period") == period).withColumn(FEATURES, array_to_vector("features"))
    forecasts = [model.transform(wanted.filter(F.col("target") == target)) for target, model in models.items()]
    rows = reduce(DataFrame.unionByName, [f.select("slot", "target", "features", "prediction") for f in forecasts])
    # Rows are few (one per slot and target) but each costs trees x nodes:
    # spread them over every core.
    rows = rows.repartition(spark.sparkContext.defaultParallelism, "slot", "target")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = {k: ([TreePaths(**t) for t in trees], base, names) for k, (trees, base, names) in shared.value.items()}
        for pdf in batches:
            for target, part in pdf.groupby("target", sort=False):
                trees, base, names = forest[target]
                for start in range(0, len(part), batch_rows):
                    chunk = part.iloc[start : start + batch_rows]
                    x = np.vstack(chunk["features"].to_numpy()).astype(float)
                    phi = tree_shap(trees, x, len(names))
                    n = len(chunk)
                    yield pd.DataFrame(
                        {
                            "slot": np.repeat(chunk["slot"].to_numpy(), len(names)),
                            "target": target,
                            "feature": np.tile(np.array(names, dtype=object), n),
                            "contribution": phi.reshape(-1),
                            "base_value": base,
                            "forecast": np.repeat(chunk["prediction"].to_numpy(), len(names)),
                        }
                    )

    return rows.mapInPandas(score, SHAP_SCHEMA)


def feature_importance(shap: DataFrame) -> DataFrame:
    """Mean absolute contribution per target and feature, ranked within the target."""
    imp = shap.groupBy("target", "feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    w = Window.partitionBy("target").orderBy(F.desc("importance"), F.asc("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def top_drivers(shap: DataFrame, matrix: DataFrame, target: str = "revenue") -> DataFrame:
    """Per slot: the features with the lowest and highest contribution, with amounts (1 place)."""
    s = shap.filter(F.col("target") == target)
    per_slot = s.groupBy("slot").agg(
        F.min_by("feature", F.struct("contribution", "feature")).alias("down_feature"),
        F.min("contribution").alias("_down"),
        F.min_by("feature", F.struct(-F.col("contribution"), F.col("feature"))).alias("up_feature"),
        F.max("contribution").alias("_up"),
    )
    actual = matrix.filter(F.col("target") == target).select("slot", F.col("label").alias("revenue_actual"))
    return per_slot.join(actual, "slot", "inner").select(
        "slot",
        "revenue_actual",
        "down_feature",
        rround(F.col("_down"), 1).alias("down_amount"),
        "up_feature",
        rround(F.col("_up"), 1).alias("up_amount"),
    )
