"""What became of failed purchases: completed soon after, retried in vain, or given up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.functions.expressions import rround, safe_ratio
from cdrlens.operators.kpis import money_sum, transactions_only

SPAN_SECONDS = 6 * 3600


def failed_purchase_outcomes(clean: DataFrame, retry_seconds: int = 1800) -> DataFrame:
    """Per failure cause: failures, how many were recovered, retried or abandoned, and the revenue given up.

    A failure is recovered if the same subscriber buys the same offer later, within
    ``retry_seconds``; else retried if there is another attempt in that time. Records without a
    time or subscriber are left out.

    Every subscriber's records are dealt by spans of time, so that a very active one is shared
    between tasks. The first records of a span also go to the span before, whose last failures
    they may answer.
    """
    seconds = F.unix_seconds("ts")
    span = F.floor(seconds / SPAN_SECONDS)
    answered = F.floor((seconds - retry_seconds) / SPAN_SECONDS)
    dealt = (
        transactions_only(clean)
        .filter(F.col("ts").isNotNull() & (F.col("subscriber") != ""))
        .select("subscriber", "offer", "event_type", "error_description", "price", seconds.alias("at"), span.alias("own"), F.explode(F.sequence(answered, span)).alias("span"))
    )
    # Latest first: the frame holds all later records, and its minimum is the next one.
    later = Window.partitionBy("subscriber", "offer", "span").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    soon = F.col("at") + retry_seconds
    bought = F.coalesce(F.min(F.when(F.col("event_type") == C.SUCCESS, F.col("at"))).over(later) <= soon, F.lit(False))
    tried = F.coalesce(F.min("at").over(later) <= soon, F.lit(False))
    failures = dealt.select("*", bought.alias("bought"), tried.alias("tried")).filter((F.col("span") == F.col("own")) & (F.col("event_type") == C.FAILURE))
    abandoned = ~F.col("tried")
    counts = failures.groupBy(F.col("error_description").alias("cause")).agg(
        F.count("*").alias("failures"),
        F.count_if("bought").alias("recovered"),
        F.count_if(F.col("tried") & ~F.col("bought")).alias("retried"),
        F.count_if(abandoned).alias("abandoned"),
        money_sum(F.when(abandoned, F.col("price"))).alias("abandoned_revenue"),
    )
    share = rround(100.0 * safe_ratio(F.col("recovered"), F.col("failures")), 1)
    return counts.select("cause", "failures", "recovered", "retried", "abandoned", share.alias("recovered_pct"), "abandoned_revenue")
