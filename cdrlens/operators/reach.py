"""Distinct subscribers over any range of dates, from small stored summaries.

Every date and offer gets one HyperLogLog summary of its subscribers. Summaries unite without
counting anyone twice, so a range is answered without its records. A load writes summaries of its own
dates only; a load that is repeated, or late records of an old date, unite with what is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a summary.
LOG_REGISTERS = 14
SUMMARY_SCHEMA = "offer_code string, subscribers binary, load string, date date"


def add_summaries(clean: DataFrame, path: str, load: str) -> None:
    """Store the summaries of the clean records of one load, replacing an earlier run of it."""
    # Hashed because a summary takes no notice of empty texts.
    summary = F.hll_sketch_agg(F.xxhash64("subscriber"), F.lit(LOG_REGISTERS)).alias("subscribers")
    dated = clean.filter(F.col("date").isNotNull())
    summaries = dated.groupBy("date", F.col("offer").alias("offer_code")).agg(summary)
    summaries.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{path}/load={load}")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Stored summaries of all loads, and for each date one of all offers (``offer_code`` null)."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path).select("date", "offer_code", "subscribers")
    whole = stored.groupBy("date").agg(F.hll_union_agg("subscribers").alias("subscribers"))
    return stored.unionByName(whole.withColumn("offer_code", F.lit(None).cast("string")))


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct subscribers per offer, and over all offers, from ``first`` to ``last``, both included."""
    inside = summaries.filter(F.col("date").between(F.lit(first), F.lit(last)))
    return inside.groupBy("offer_code").agg(F.hll_sketch_estimate(F.hll_union_agg("subscribers")).alias("reach"))


def trailing_reach(summaries: DataFrame, spans: Mapping[str, int]) -> DataFrame:
    """Distinct subscribers of the last days before every date with records, that date included.

    ``spans`` maps a column name to its number of days. An offer has a row for each such date at
    which its longest span holds a record.
    """
    longest = max(spans.values())
    later = F.explode(F.sequence("date", F.date_add("date", longest - 1))).alias("date")
    asked = summaries.select("offer_code", later).distinct().join(summaries.select("date").distinct(), "date", "left_semi")
    # Only the dates asked for are multiplied; each summary is shuffled once.
    rows = summaries.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    by_day = Window.partitionBy("offer_code").orderBy(F.unix_date("date"))
    united = {
        name: F.hll_union_agg("subscribers").over(by_day.rangeBetween(1 - days, 0)) for name, days in spans.items()
    }
    reach = [F.coalesce(F.hll_sketch_estimate(u), F.lit(0)).cast("long").alias(name) for name, u in united.items()]
    return rows.select("date", "offer_code", "asked", *reach).filter("asked").drop("asked")
