"""Incidents found in the data: neighbouring alert slots joined into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.functions.expressions import SLOT_SECONDS, floor_slot, rround
from cdrlens.operators import causes


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Alert slots with the first slot of their episode, ``start_slot``.

    Only lost revenue and rising failure rates make an incident. There is one row per alert slot,
    at most 17,520 a year, so one task can number them.
    """
    worse = (F.col("revenue_residual") < 0) | F.col("alert_type").isin(C.ALERT_RATE, C.ALERT_BOTH)
    slot = F.unix_seconds("target_slot")
    number = F.row_number().over(Window.orderBy("target_slot"))
    run = Window.partitionBy("run")
    # In a run of neighbouring slots, time and number grow alike.
    numbered = alerts.filter(worse).withColumn("run", slot - number * SLOT_SECONDS)
    return numbered.select(F.min("target_slot").over(run).alias("start_slot"), "target_slot", "revenue_residual")


def incident_episodes(alerts: DataFrame, clean: DataFrame, incidents: DataFrame, cause_classes: DataFrame) -> DataFrame:
    """One row per episode: length, revenue lost, failures, subscribers hit, main cause and known incident.

    Failures are first counted per slot, subscriber and cause, so an episode with most of all
    records is no single task's work.
    """
    slots = alert_episodes(alerts)
    episodes = slots.groupBy("start_slot").agg(
        F.max("target_slot").alias("end_slot"),
        F.count("*").alias("n_slots"),
        rround(F.sum("revenue_residual"), 2).alias("revenue_residual_sum"),
    )
    failed = clean.filter((F.col("event_type") == C.FAILURE) & F.col("ts").isNotNull())
    counts = failed.groupBy(floor_slot(F.col("ts")).alias("target_slot"), "subscriber", F.col("error_description").alias("cause"))
    inside = counts.agg(F.count("*").alias("n")).join(slots.select("start_slot", "target_slot"), "target_slot")
    subscribers = inside.select("start_slot", "subscriber").distinct().groupBy("start_slot").agg(F.count("*").alias("impacted_subscribers"))
    order = F.struct(-F.col("n"), F.col("cause"))
    top = (
        inside.groupBy("start_slot", "cause")
        .agg(F.sum("n").alias("n"))
        .groupBy("start_slot")
        .agg(F.sum("n").alias("failures"), F.min_by("cause", order).alias("cause"), F.max("n").alias("most"))
    )
    top = causes.classify(top, cause_classes)
    known = episodes.join(incidents, (incidents["start_ts"] <= episodes["end_slot"]) & (incidents["end_ts"] >= episodes["start_slot"]))
    known = known.groupBy("start_slot").agg(F.min_by("name", F.struct("start_ts", "name")).alias("known_incident"))
    found = episodes.join(top, "start_slot", "left").join(subscribers, "start_slot", "left").join(known, "start_slot", "left")
    return found.select(
        "start_slot",
        "end_slot",
        "n_slots",
        "revenue_residual_sum",
        F.coalesce("failures", F.lit(0)).alias("failures"),
        F.coalesce("impacted_subscribers", F.lit(0)).alias("impacted_subscribers"),
        F.coalesce("cause", F.lit(C.NO_FAILURE_LABEL)).alias("dominant_cause"),
        F.coalesce(rround(100.0 * F.col("most") / F.col("failures"), 1), F.lit(0.0)).alias("dominant_cause_share_pct"),
        F.col("status").alias("cause_status"),
        "known_incident",
    )
