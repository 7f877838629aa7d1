"""Subscriber impact: who was hit by failures per slot, and who stayed blocked.

Subscribers are pseudonyms by the time they reach these operators. Every
aggregate here is algebraic (counts, minima, maxima), so Spark combines it map-side
and even a subscriber or slot holding a third of all rows never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.expressions import day_of, floor_slot, rround


def slot_impact(clean: DataFrame, params: Params = Params(), keys: Sequence[str] = ()) -> DataFrame:
    """Per slot (and series key) with failures: distinct subscribers hit and those who failed again."""
    per_sub = (
        clean.filter((F.col("event_type") == C.FAILURE) & F.col("ts").isNotNull())
        .groupBy(*keys, floor_slot(F.col("ts")).alias("slot"), "subscriber")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_sub.groupBy(*keys, "slot").agg(
        F.count(F.lit(1)).alias("impacted_subscribers"),
        F.count_if(F.col("n") >= params.retry_failures).cast("long").alias("retrying_subscribers"),
    )


def blocked_subscribers(clean: DataFrame, params: Params = Params()) -> DataFrame:
    """Subscribers with no success and at least ``blocked_failures`` failures."""
    per_sub = (
        clean.filter(F.col("event_type").isin(C.SUCCESS, C.FAILURE))
        .groupBy("subscriber")
        .agg(
            F.count_if(F.col("event_type") == C.SUCCESS).cast("long").alias("successes"),
            F.count_if(F.col("event_type") == C.FAILURE).cast("long").alias("failures"),
            F.min("ts").alias("first_attempt"),
            F.max("ts").alias("last_attempt"),
        )
    )
    return per_sub.filter((F.col("successes") == 0) & (F.col("failures") >= params.blocked_failures))


def blocked_by_day(blocked: DataFrame) -> DataFrame:
    """Blocked subscribers by the day of their last attempt."""
    return (
        blocked.filter(F.col("last_attempt").isNotNull())
        .groupBy(day_of(F.col("last_attempt")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("blocked_subscribers"),
            rround(F.avg("failures"), 1).alias("mean_failures"),
            F.max("failures").alias("max_failures"),
        )
    )


def impact_summary(blocked: DataFrame, impact: DataFrame, top: int = 5) -> DataFrame:
    """One 'total' row of overall figures, then the ``top`` most blocked subscribers."""
    totals = blocked.agg(
        F.count(F.lit(1)).alias("blocked_total"),
        rround(F.avg("failures"), 1).alias("mean_failures"),
        F.max("failures").alias("max_failures"),
    )
    total_row = totals.select(
        F.lit("total").alias("kind"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("subscriber"),
        F.lit(None).cast("long").alias("failures"),
        "blocked_total",
        "mean_failures",
        "max_failures",
        impact.select(F.count(F.lit(1))).scalar().alias("slots_affected"),
        impact.select(F.max("impacted_subscribers")).scalar().alias("peak_impacted"),
    )
    order = [F.desc("failures"), F.asc("subscriber")]
    top_rows = blocked.orderBy(*order).limit(top)
    top_rows = top_rows.select(
        F.lit("top_blocked").alias("kind"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "subscriber",
        "failures",
        F.lit(None).cast("long").alias("blocked_total"),
        F.lit(None).cast("double").alias("mean_failures"),
        F.lit(None).cast("long").alias("max_failures"),
        F.lit(None).cast("long").alias("slots_affected"),
        F.lit(None).cast("long").alias("peak_impacted"),
    )
    return total_row.unionByName(top_rows)
