"""Failure causes: dominant cause per slot and per offer, classes and concentration.

The dominant cause of a group is found in two algebraic aggregations: counts
per (group, cause), then ``min_by`` over those counts ordered by
(-count, cause). No group is ever collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.functions.expressions import floor_hour, floor_slot, rround
from cdrlens.operators.joins import broadcast_checked


def _top_cause(count: Column, cause: Column) -> Column:
    """Cause with the largest count, ties by text ascending; ignores zero counts."""
    return F.min_by(cause, F.when(count > 0, F.struct(-count, cause)))


def _top_count(count: Column, cause: Column) -> Column:
    return F.min_by(count, F.when(count > 0, F.struct(-count, cause)))


def slot_dominant_cause(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per active slot (and series key): failures in it, the most frequent failure
    description and its share."""
    failed = (F.col("event_type") == C.FAILURE).cast("long")
    per_cause = (
        clean.filter(F.col("ts").isNotNull())
        .groupBy(*keys, floor_slot(F.col("ts")).alias("slot"), F.col("error_description").alias("cause"))
        .agg(F.sum(failed).alias("n"))
    )
    per_slot = per_cause.groupBy(*keys, "slot").agg(
        F.sum("n").alias("failures_in_slot"),
        _top_cause(F.col("n"), F.col("cause")).alias("_cause"),
        _top_count(F.col("n"), F.col("cause")).alias("_n"),
    )
    return per_slot.select(
        *keys,
        "slot",
        "failures_in_slot",
        F.coalesce(F.col("_cause"), F.lit(C.NO_FAILURE_LABEL)).alias("dominant_cause"),
        F.coalesce(rround(100.0 * F.col("_n") / F.col("failures_in_slot"), 1), F.lit(0.0)).alias(
            "dominant_cause_share_pct"
        ),
    )


def offer_dominant_cause(clean: DataFrame) -> DataFrame:
    """Per non-empty offer with a transaction: failures, dominant cause and its unrounded share."""
    failed = (F.col("event_type") == C.FAILURE).cast("long")
    per_cause = (
        clean.filter(F.col("event_type").isin(C.SUCCESS, C.FAILURE) & (F.col("offer") != ""))
        .groupBy(F.col("offer").alias("offer_code"), F.col("error_description").alias("cause"))
        .agg(F.sum(failed).alias("n"))
    )
    per_offer = per_cause.groupBy("offer_code").agg(
        F.sum("n").alias("failures"),
        _top_cause(F.col("n"), F.col("cause")).alias("dominant_cause"),
        _top_count(F.col("n"), F.col("cause")).alias("_n"),
    )
    return per_offer.select(
        "offer_code",
        "failures",
        "dominant_cause",
        F.coalesce(F.col("_n") / F.col("failures"), F.lit(0.0)).alias("dominant_share"),
    )


def classify_causes(clean: DataFrame, cause_classes: DataFrame) -> DataFrame:
    """Label each failure description as business refusal, technical incident or to check."""
    counts = (
        clean.filter(F.col("error_description").isNotNull())
        .groupBy(F.col("error_description").alias("cause"))
        .agg(F.count(F.lit(1)).alias("n_failures"))
    )
    return classify(counts, cause_classes)


def classify(causes: DataFrame, cause_classes: DataFrame, column: str = "cause") -> DataFrame:
    """Add status, is_technical and interpretation to rows keyed by a cause text."""
    classes = broadcast_checked(
        cause_classes.select(
            F.col("cause").alias("_cls_cause"),
            F.col("status").alias("_cls_status"),
            F.col("interpretation").alias("_cls_text"),
        )
    )
    j = causes.join(classes, causes[column] == classes["_cls_cause"], "left")
    status = F.coalesce(F.col("_cls_status"), F.lit(C.STATUS_TO_CHECK))
    return (
        j.withColumn("status", status)
        .withColumn("is_technical", status == C.STATUS_TECHNICAL)
        .withColumn("interpretation", F.coalesce(F.col("_cls_text"), F.lit(C.UNLISTED_CAUSE_INTERPRETATION)))
        .drop("_cls_cause", "_cls_status", "_cls_text")
    )


def cause_concentration(clean: DataFrame) -> DataFrame:
    """Per failure cause: volume, busiest clock hour and that hour's share of the volume."""
    per_hour = (
        clean.filter((F.col("event_type") == C.FAILURE) & F.col("ts").isNotNull())
        .groupBy(F.col("error_description").alias("cause"), floor_hour(F.col("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = F.struct(-F.col("n"), F.col("hour"))
    per_cause = per_hour.groupBy("cause").agg(
        F.sum("n").alias("volume"),
        F.min_by("hour", order).alias("peak_hour"),
        F.min_by("n", order).alias("_n"),
    )
    return per_cause.select(
        "cause", "volume", "peak_hour", rround(100.0 * F.col("_n") / F.col("volume"), 1).alias("peak_share_pct")
    )
