"""The 30-minute activity series, its forecasting features and period splits.

All operators take optional ``keys`` (for example ``("service_class",)``) so
that many series run at once: windows are partitioned by the keys and ordered
by slot. Without keys there is one series, and its windows run in one
partition; that is acceptable only because they run after aggregation (one
row per slot, 17,520 a year), never over raw records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.expressions import (
    SLOT_SECONDS,
    floor_slot,
    hour_of_day,
    is_weekend,
    rround,
    safe_ratio,
    weekday_monday0,
)
from cdrlens.operators.joins import broadcast_checked
from cdrlens.operators.kpis import money_sum

SERIES_COLUMNS = (
    "slot",
    "hour_of_day",
    "weekday",
    "is_weekend",
    "events",
    "consultations",
    "transactions",
    "successes",
    "failures",
    "failure_rate",
    "revenue",
    "position",
)

FEATURE_SUFFIXES = ("lag_1h", "lag_2h", "lag_24h", "mean_3h", "mean_6h")
CALENDAR_FEATURES = ("hour_of_day", "weekday", "is_weekend")
# Feature set per target: the other measures enter in full or reduced form.
FULL_TARGETS = ("failure_rate",)


def _w(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("slot")


def _calendar(slot: Column) -> list[Column]:
    return [
        hour_of_day(slot).alias("hour_of_day"),
        weekday_monday0(slot).alias("weekday"),
        is_weekend(slot).alias("is_weekend"),
    ]


def slot_series(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty 30-minute slot (per key): counts, failure rate, revenue."""
    ev = F.col("event_type")
    agg = (
        clean.filter(F.col("ts").isNotNull())
        .groupBy(*keys, floor_slot(F.col("ts")).alias("slot"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(ev == C.CONSULTATION).cast("long").alias("consultations"),
            F.count_if(ev == C.SUCCESS).cast("long").alias("successes"),
            F.count_if(ev == C.FAILURE).cast("long").alias("failures"),
            money_sum(F.when(ev == C.SUCCESS, F.col("price"))).alias("revenue"),
        )
    )
    return _finish_series(agg, keys)


def _finish_series(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    tx = F.col("successes") + F.col("failures")
    return agg.select(
        *keys,
        "slot",
        *_calendar(F.col("slot")),
        "events",
        "consultations",
        tx.alias("transactions"),
        "successes",
        "failures",
        F.coalesce(rround(safe_ratio(F.col("failures"), tx), 4), F.lit(0.0)).alias("failure_rate"),
        "revenue",
        (F.row_number().over(_w(keys)) - 1).cast("long").alias("position"),
    )


def gap_filled_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-activity row for every empty slot between each series' first and last slot."""
    bounds = series.groupBy(*keys).agg(F.min("slot").alias("_lo"), F.max("slot").alias("_hi"))
    grid = bounds.select(
        *keys,
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"))).alias("slot"),
    )
    counts = ("events", "consultations", "successes", "failures")
    filled = grid.join(series.select(*keys, "slot", *counts, "revenue"), [*keys, "slot"], "left")
    filled = filled.select(
        *keys,
        "slot",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return _finish_series(filled, keys)


def _with_lags(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = _w(keys)
    cols = []
    for m in C.MEASURES:
        v = F.col(m).cast("double")
        cols += [
            F.lag(v, 2).over(w).alias(f"{m}_lag_1h"),
            F.lag(v, 4).over(w).alias(f"{m}_lag_2h"),
            F.lag(v, 48).over(w).alias(f"{m}_lag_24h"),
        ]
        for rows, name in ((6, "mean_3h"), (12, "mean_6h")):
            frame = w.rowsBetween(-rows, -1)
            cols.append(
                F.when(F.count(v).over(frame) == rows, F.avg(v).over(frame)).alias(f"{m}_{name}")
            )
        cols.append(F.lead(v, 1).over(w).alias(f"{m}_target"))
    return series.select(*series.columns, *cols)


def _all_measures(suffix: str, known: bool = True) -> Column:
    found = [F.col(f"{m}_{suffix}").isNotNull() if known else F.col(f"{m}_{suffix}").isNull() for m in C.MEASURES]
    return found[0] & found[1] & found[2]


def lag_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Row-offset lags, trailing means and next-row targets of the three measures.

    Offsets count rows, not time. Means exclude the current row and are null
    until the frame is full. Rows without a 24 h lag or a target are dropped.
    """
    return _with_lags(series, keys).filter(_all_measures("lag_24h") & _all_measures("target"))


def latest_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The features of each series' last row, whose target is still unknown (null); series without a 24 h lag have none."""
    return _with_lags(series, keys).filter(_all_measures("lag_24h") & _all_measures("target", known=False))


def next_slots(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``target_slot`` of every slot: the next row of its series, which its forecast describes."""
    return series.select(*keys, "slot", F.lead("slot").over(_w(keys)).alias("target_slot"))


def incident_slots(incidents: DataFrame) -> DataFrame:
    """Every slot start lying inside an incident interval, both ends inclusive."""
    s = F.unix_seconds(F.col("start_ts"))
    first = F.timestamp_seconds(F.ceil(s / F.lit(SLOT_SECONDS)) * F.lit(SLOT_SECONDS))
    last = floor_slot(F.col("end_ts"))
    return (
        incidents.filter(first <= last)
        .select(
            F.explode(
                F.sequence(first, last, F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"))
            ).alias("slot")
        )
        .distinct()
    )


def split_periods(features: DataFrame, incidents: DataFrame, params: Params = Params()) -> DataFrame:
    """Add ``period``: incident slots are retrospective validation, then calibration up to
    the cutoff (inclusive) and blind test after it.

    Incident intervals are expanded to their slots and joined on the slot key,
    which avoids a range join.
    """
    inc = broadcast_checked(incident_slots(incidents).withColumn("_incident", F.lit(True)))
    j = features.join(inc, "slot", "left")
    period = (
        F.when(F.col("_incident"), F.lit(C.RETROSPECTIVE))
        .when(F.col("slot") <= F.lit(str(params.cutoff)).cast("timestamp"), F.lit(C.CALIBRATION))
        .otherwise(F.lit(C.BLIND_TEST))
    )
    return j.withColumn("period", period).drop("_incident")


def period_report(split: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows and time span of each period."""
    return split.groupBy(*keys, "period").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )


def feature_names(target: str, variant: str | None = None) -> list[str]:
    """Ordered feature names of a target's feature vector.

    ``variant`` 'full' takes all five features of the other measures, 'reduced'
    only their 1 h lag and 3 h mean; by default failure rate uses the full set
    and the other targets the reduced one.
    """
    names = [f"{target}_{s}" for s in FEATURE_SUFFIXES]
    full = target in FULL_TARGETS if variant is None else variant == "full"
    for other in C.MEASURES:
        if other == target:
            continue
        names += [f"{other}_{s}" for s in (FEATURE_SUFFIXES if full else ("lag_1h", "mean_3h"))]
    return names + list(CALENDAR_FEATURES)


def feature_matrix(split: DataFrame, keys: Sequence[str] = (), variant: str | None = None) -> DataFrame:
    """One row per feature row and target: ordered feature vector and label."""
    entries = [
        F.struct(
            F.lit(m).alias("target"),
            F.array(*[F.col(n).cast("double") for n in feature_names(m, variant)]).alias("features"),
            F.col(f"{m}_target").cast("double").alias("label"),
        )
        for m in C.MEASURES
    ]
    return split.select(*keys, "slot", "period", F.inline(F.array(*entries))).select(
        *keys, "slot", "target", "period", "features", "label"
    )


def holdout_split(split: DataFrame, keys: Sequence[str] = (), train_share: float = 0.8) -> DataFrame:
    """Calibration rows in time order: the first ``floor(0.8 n)`` train, the rest validate."""
    cal = split.filter(F.col("period") == C.CALIBRATION)
    w = _w(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return cal.select(
        *keys,
        "slot",
        F.when(F.row_number().over(w) <= F.floor(n * F.lit(train_share)), F.lit("train"))
        .otherwise(F.lit("validation"))
        .alias("split"),
    )


def expanding_folds(split: DataFrame, keys: Sequence[str] = (), params: Params = Params()) -> DataFrame:
    """Expanding-window folds over calibration and blind-test rows.

    With ``n`` rows and ``m = n // (k + 1)``, fold ``i`` tests positions
    ``[n - (k + 1 - i) m, n - (k - i) m)`` and trains on everything before.
    """
    k = params.n_folds
    rows = split.filter(F.col("period").isin(C.CALIBRATION, C.BLIND_TEST))
    w = _w(keys)
    rows = rows.select(
        *keys,
        "slot",
        (F.row_number().over(w) - 1).alias("_p"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
    )
    rows = rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    m = F.floor(F.col("_n") / (k + 1))
    test_lo = F.col("_n") - (k + 1 - F.col("fold")) * m
    test_hi = F.col("_n") - (k - F.col("fold")) * m
    role = F.when(F.col("_p") < test_lo, F.lit("train")).when(F.col("_p") < test_hi, F.lit("test"))
    return rows.select(*keys, F.col("fold").cast("int").alias("fold"), "slot", role.alias("role")).filter(
        F.col("role").isNotNull()
    )


def _names_array(target: Column) -> Column:
    expr = None
    for m in C.MEASURES:
        arr = F.array(*[F.lit(n) for n in feature_names(m)])
        expr = F.when(target == m, arr) if expr is None else expr.when(target == m, arr)
    return expr


def feature_ranges(matrix: DataFrame) -> DataFrame:
    """Smallest and largest calibration value of every feature: one small row per target, pooled over series keys."""
    cal = matrix.filter(F.col("period") == C.CALIBRATION).select(
        "target", F.posexplode("features").alias("pos", "value")
    )
    bounds = cal.groupBy("target", "pos").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return bounds.groupBy("target").agg(
        F.array_sort(F.collect_list(F.struct("pos", "lo", "hi"))).alias("_bounds")
    )


def out_of_range(matrix: DataFrame, period: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per row of ``period``: a 0/1 flag per target and the names of features outside
    their calibration range, in feature order."""
    return outside_ranges(matrix.filter(F.col("period") == period), feature_ranges(matrix), keys)


def outside_ranges(rows: DataFrame, ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """:func:`out_of_range` for feature rows of any origin and stored ``ranges``."""
    rows = rows.join(broadcast_checked(ranges), "target", "left")
    rows = rows.withColumn("_names", _names_array(F.col("target")))
    outside = F.filter(
        F.transform(
            F.col("_bounds"),
            lambda b: F.when(
                (F.col("features")[b["pos"]] < b["lo"]) | (F.col("features")[b["pos"]] > b["hi"]),
                F.col("_names")[b["pos"]],
            ),
        ),
        lambda x: x.isNotNull(),
    )
    rows = rows.select(*keys, "slot", "target", F.coalesce(outside, F.array().cast("array<string>")).alias("_out"))
    aggs = []
    for m in C.MEASURES:
        mine = F.col("target") == m
        aggs += [
            F.max(F.when(mine, (F.size("_out") > 0).cast("int"))).alias(f"{m}_out_of_range"),
            F.max(F.when(mine, F.array_join("_out", ", "))).alias(f"{m}_features_out"),
        ]
    return rows.groupBy(*keys, "slot").agg(*aggs).select(
        *keys,
        "slot",
        "revenue_out_of_range",
        "revenue_features_out",
        "transactions_out_of_range",
        "transactions_features_out",
        "failure_rate_out_of_range",
        "failure_rate_features_out",
    )
