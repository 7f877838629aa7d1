"""Seasonal smoothing parameters fitted to each series, with the error they leave.

The model keeps a level, a trend and one value per slot of the day. Each series' three parameters
are found by a search over their whole allowed range: a coarse grid, then steps around the best
points found, halved until they no longer matter. All candidates of a step are walked through the
series at once. Series are independent groups, bounded by their number of slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.shipping import ship_package

# Starting points: every combination of these.
START_ALPHAS = (0.02, 0.1, 0.3, 0.5, 0.8)
START_BETAS = (0.0, 0.01)
START_GAMMAS = (0.0, 0.1, 0.3)
STARTS_FOLLOWED = 3
SMALLEST_STEP = 1e-3

FITTED = "target string, n_train long, alpha double, beta double, gamma double, train_rmse double, later_rmse double"


def smoothing_errors(y: np.ndarray, candidates: np.ndarray, season: int) -> np.ndarray:
    """One-step errors ``[candidates, len(y) - season]`` of (alpha, beta, gamma) rows, from the second season on."""
    alpha, beta, gamma = candidates.T
    level = np.full(len(alpha), y[:season].mean())
    trend = np.full(len(alpha), (y[season : 2 * season].mean() - y[:season].mean()) / season)
    seasonal = np.repeat((y[:season] - y[:season].mean())[:, None], len(alpha), axis=1)
    errors = np.empty((len(y) - season, len(alpha)))
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(season, len(y)):
            slot = t % season
            expected = level + trend
            error = y[t] - (expected + seasonal[slot])
            level = expected + alpha * error
            trend = trend + beta * error
            seasonal[slot] += gamma * error
            errors[t - season] = error
    return errors.T


def _rmse(errors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return np.nan_to_num(np.sqrt(np.mean(errors**2, axis=-1)), nan=np.inf, posinf=np.inf)


def fit_smoothing(y: np.ndarray, season: int) -> tuple[float, float, float]:
    """(alpha, beta, gamma) of least squared error, with beta <= alpha and gamma <= 1 - alpha, all from 0 to 1."""
    grid = product(START_ALPHAS, START_BETAS, START_GAMMAS)
    tried = np.array([(a, b, g) for a, b, g in grid if b <= a and g <= 1 - a])
    scores = _rmse(smoothing_errors(y, tried, season))
    order = np.argsort(scores, kind="stable")[:STARTS_FOLLOWED]
    best, best_scores = tried[order], scores[order]
    directions = np.array([d for d in product((-1, 0, 1), repeat=3) if any(d)])
    # A trend adapts far more slowly than a level, so its steps are smaller.
    steps = np.full(len(best), 0.1)
    while (steps > SMALLEST_STEP).any():
        moves = best[:, None] + steps[:, None, None] * directions * (1.0, 0.1, 1.0)
        alpha = moves[..., 0].clip(0, 1)
        beta = np.minimum(moves[..., 1].clip(0, None), alpha)
        gamma = np.minimum(moves[..., 2].clip(0, None), 1 - alpha)
        moves = np.stack([alpha, beta, gamma], axis=-1)
        scores = _rmse(smoothing_errors(y, moves.reshape(-1, 3), season)).reshape(len(best), -1)
        for i, pick in enumerate(scores.argmin(axis=1)):
            if scores[i, pick] < best_scores[i]:
                best[i], best_scores[i] = moves[i, pick], scores[i, pick]
            else:
                steps[i] /= 2
    return tuple(float(p) for p in best[best_scores.argmin()])


def smoothing_parameters(series: DataFrame, keys: Sequence[str] = (), params: Params = Params()) -> DataFrame:
    """Per series and target: parameters fitted up to the cutoff, and their error before and after it.

    The first day of each series is left out. With fewer than two days to train on, only
    ``n_train`` is given.
    """
    season = params.season
    value = F.inline(F.array(*[F.struct(F.lit(m).alias("target"), F.col(m).cast("double").alias("value")) for m in C.MEASURES]))
    training = F.col("slot") <= F.lit(str(params.cutoff)).cast("timestamp")
    long = series.select(*keys, "position", training.alias("training"), value)
    names = [*keys, "target"]
    ship_package()

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["position"] >= season].sort_values("position")
        n_train = int(rows["training"].sum())
        found = [None] * 5
        if n_train >= 2 * season:
            y = rows["value"].to_numpy(dtype=float)
            chosen = fit_smoothing(y[:n_train], season)
            errors = smoothing_errors(y, np.array([chosen]), season)[0]
            before, after = errors[: n_train - season], errors[n_train - season :]
            found = [*chosen, float(_rmse(before)), float(_rmse(after)) if len(after) else None]
        return pd.DataFrame([[*key, n_train, *found]])

    schema = T.StructType([*[series.schema[k] for k in keys], *T.StructType.fromDDL(FITTED).fields])
    return long.groupBy(*names).applyInPandas(fit, schema)
