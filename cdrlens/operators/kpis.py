"""Business indicators: daily KPIs, offers by day, offer ranking, trends and index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrlens import config as C
from cdrlens.config import Params
from cdrlens.functions.expressions import day_of, rround, safe_ratio
from cdrlens.operators.joins import broadcast_checked

MONEY = "decimal(30,4)"


def _is(event: str) -> Column:
    return F.col("event_type") == event


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def money_sum(values: Column) -> Column:
    """Exact sum of money amounts as a double rounded to 2 places; 0.0 when none.

    Summing as a decimal makes totals independent of partitioning and row order.
    """
    return rround(F.coalesce(F.sum(values.cast(MONEY)), F.lit(0)).cast("double"), 2)


def success_revenue() -> Column:
    return money_sum(F.when(_is(C.SUCCESS), F.col("price")))


def transactions_only(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("event_type").isin(C.SUCCESS, C.FAILURE))


def daily_kpis(clean: DataFrame) -> DataFrame:
    """Per day: activity counts, success and failure rates, revenue and offers used."""
    tx = _is(C.SUCCESS) | _is(C.FAILURE)
    agg = (
        clean.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(_is(C.CONSULTATION)).alias("consultations"),
            _count_if(_is(C.SUCCESS)).alias("successes"),
            _count_if(_is(C.FAILURE)).alias("failures"),
            _count_if(_is(C.UNKNOWN)).alias("unknowns"),
            success_revenue().alias("revenue"),
            F.countDistinct(F.when(tx, F.col("offer"))).alias("distinct_offers"),
        )
    )
    transactions = F.col("successes") + F.col("failures")
    return agg.select(
        "date",
        "events",
        "consultations",
        transactions.alias("transactions"),
        "successes",
        "failures",
        "unknowns",
        rround(safe_ratio(F.col("successes"), transactions), 4).alias("success_rate"),
        rround(safe_ratio(F.col("failures"), transactions), 4).alias("failure_rate"),
        "revenue",
        "distinct_offers",
    )


def kpi_levels(clean: DataFrame) -> DataFrame:
    """Activity, rates, revenue and distinct subscribers for every choice of day, service class and offer.

    A column outside a row's level is null, which stands for all its values. Records are counted
    once per day, class, offer and subscriber, and all eight levels are added up from these counts.
    """
    levels = ["date", "service_class", "offer"]
    kinds = {"consultations": C.CONSULTATION, "successes": C.SUCCESS, "failures": C.FAILURE, "unknowns": C.UNKNOWN}
    fine = (
        clean.filter(F.col("date").isNotNull())
        .groupBy(*levels, "subscriber")
        .agg(
            F.count("*").alias("events"),
            *[_count_if(_is(event)).alias(name) for name, event in kinds.items()],
            F.sum(F.when(_is(C.SUCCESS), F.col("price").cast(MONEY))).alias("revenue"),
        )
    )
    rows = fine.cube(*levels).agg(
        *[F.sum(name).alias(name) for name in ("events", *kinds)],
        money_sum(F.col("revenue")).alias("revenue"),
        F.count_distinct("subscriber").alias("subscribers"),
    )
    transactions = F.col("successes") + F.col("failures")
    return rows.select(
        "date",
        "service_class",
        F.col("offer").alias("offer_code"),
        "events",
        "consultations",
        transactions.alias("transactions"),
        "successes",
        "failures",
        "unknowns",
        rround(safe_ratio(F.col("successes"), transactions), 4).alias("success_rate"),
        rround(safe_ratio(F.col("failures"), transactions), 4).alias("failure_rate"),
        "revenue",
        "subscribers",
    )


def offer_daily(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attempts (failures included), successes, failures, rate and revenue per day and offer
    (and per value of ``keys``)."""
    agg = (
        transactions_only(clean)
        .filter(F.col("date").isNotNull())
        .groupBy("date", *keys, F.col("offer").alias("offer_code"))
        .agg(
            F.max("offer_name").alias("offer_name"),
            F.count(F.lit(1)).alias("attempts"),
            _count_if(_is(C.SUCCESS)).alias("successes"),
            _count_if(_is(C.FAILURE)).alias("failures"),
            success_revenue().alias("revenue"),
        )
    )
    return agg.select(
        "date",
        *keys,
        "offer_code",
        "offer_name",
        "attempts",
        "successes",
        "failures",
        rround(safe_ratio(F.col("successes"), F.col("attempts")), 4).alias("success_rate"),
        "revenue",
    )


def offer_summary(daily: DataFrame, params: Params = Params()) -> DataFrame:
    """Whole-period totals per offer with success rate and the reliability flag."""
    agg = (
        daily.filter(F.col("offer_code") != "")
        .groupBy("offer_code")
        .agg(
            F.max("offer_name").alias("offer_name"),
            money_sum(F.col("revenue")).alias("revenue_total"),
            F.sum("attempts").alias("attempts_total"),
            F.sum("successes").alias("successes_total"),
            F.sum("failures").alias("failures_total"),
            F.countDistinct("date").alias("days_present"),
        )
    )
    return agg.select(
        "offer_code",
        "offer_name",
        "revenue_total",
        "attempts_total",
        "successes_total",
        "failures_total",
        "days_present",
        rround(safe_ratio(F.col("successes_total"), F.col("attempts_total")), 4).alias("success_rate"),
        ((F.col("attempts_total") >= params.min_attempts) & (F.col("days_present") >= params.min_days)).alias(
            "reliable"
        ),
    )


def _board(summary: DataFrame, board: str, value: str, k: int) -> DataFrame:
    order = [F.desc(value), F.asc("offer_code")]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.lit(board).alias("board"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "offer_code",
        "offer_name",
        F.col(value).cast("double").alias("value"),
    )


def offer_leaderboards(summary: DataFrame) -> DataFrame:
    """Top offers by revenue, attempts, success rate (reliable only) and failures."""
    boards = [
        _board(summary, "revenue", "revenue_total", 5),
        _board(summary, "attempts", "attempts_total", 5),
        _board(summary, "attempts_top10", "attempts_total", 10),
        _board(summary.filter(F.col("reliable")), "success_rate", "success_rate", 5),
        _board(summary, "failures", "failures_total", 5),
    ]
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


def reliability_impact(summary: DataFrame, min_volume: int = 100) -> DataFrame:
    """Offers with real volume that still fail the reliability rule, with overall counts."""
    n_offers = summary.select(F.count(F.lit(1))).scalar()
    n_reliable = summary.select(F.count_if(F.col("reliable")).cast("long")).scalar()
    return summary.filter((F.col("attempts_total") >= min_volume) & ~F.col("reliable")).select(
        "offer_code",
        "attempts_total",
        "days_present",
        n_offers.alias("n_offers"),
        n_reliable.alias("n_reliable"),
    )


def incident_days(incidents: DataFrame) -> DataFrame:
    """Every calendar date touched by an incident interval, both ends included."""
    return incidents.select(
        F.explode(F.sequence(day_of(F.col("start_ts")), day_of(F.col("end_ts")))).alias("date")
    ).distinct()


def _change(start: Column, end: Column, n: Column) -> Column:
    return (
        F.when(n <= 1, F.lit(None).cast("double"))
        .when(start == 0, F.lit(0.0))
        .otherwise((end - start) / start)
    )


def _trend(change: Column, reliable: Column, threshold: float) -> Column:
    return (
        F.when(~reliable, F.lit(C.TREND_NOT_ASSESSABLE))
        .when(change > threshold, F.lit(C.TREND_UP))
        .when(change < -threshold, F.lit(C.TREND_DOWN))
        .otherwise(F.lit(C.TREND_STABLE))
    )


def offer_trends(daily: DataFrame, excluded_days: DataFrame | None, params: Params = Params()) -> DataFrame:
    """Compare each offer's first and last observed days, incident days excluded.

    Windows are partitioned by offer over its daily rows, so each window holds
    at most one row per calendar day.
    """
    rows = daily.filter(F.col("offer_code") != "")
    if excluded_days is not None:
        rows = rows.join(broadcast_checked(excluded_days.select("date")), "date", "left_anti")
    k = params.trend_days
    by_offer = Window.partitionBy("offer_code")
    rows = rows.withColumn("_rn", F.row_number().over(by_offer.orderBy("date"))).withColumn(
        "_n", F.count(F.lit(1)).over(by_offer)
    )
    n = F.col("_n")
    rn = F.col("_rn")
    head = F.when(n >= 2 * k, F.lit(k)).otherwise(F.floor(n / 2))
    in_start = rn <= head
    in_end = F.when(n >= 2 * k, rn > n - k).otherwise(rn > head)
    agg = rows.groupBy("offer_code").agg(
        F.max("offer_name").alias("offer_name"),
        F.count(F.lit(1)).alias("days_present"),
        F.sum("attempts").alias("volume_total"),
        F.avg(F.when(in_start, F.col("attempts"))).alias("_vs"),
        F.avg(F.when(in_end, F.col("attempts"))).alias("_ve"),
        F.avg(F.when(in_start, F.col("revenue"))).alias("_rs"),
        F.avg(F.when(in_end, F.col("revenue"))).alias("_re"),
    )
    reliable = (F.col("days_present") >= params.min_days) & (F.col("volume_total") >= params.min_attempts)
    agg = agg.withColumn("reliable", reliable)
    vol = _change(F.col("_vs"), F.col("_ve"), F.col("days_present"))
    rev = _change(F.col("_rs"), F.col("_re"), F.col("days_present"))
    return agg.select(
        "offer_code",
        "offer_name",
        "days_present",
        "volume_total",
        "reliable",
        rround(vol * 100, 1).alias("volume_change_pct"),
        _trend(vol, F.col("reliable"), params.trend_threshold).alias("volume_trend"),
        rround(rev * 100, 1).alias("revenue_change_pct"),
        _trend(rev, F.col("reliable"), params.trend_threshold).alias("revenue_trend"),
        rround(F.col("_rs"), 1).alias("revenue_start_mean"),
        rround(F.col("_re"), 1).alias("revenue_end_mean"),
    )


def trend_movers(trends: DataFrame) -> DataFrame:
    """Offers with rising or falling revenue, and the count of offers not assessable."""
    n_na = trends.select(F.count_if(F.col("revenue_trend") == C.TREND_NOT_ASSESSABLE).cast("long")).scalar()
    return trends.filter(F.col("revenue_trend").isin(C.TREND_UP, C.TREND_DOWN)).select(
        "offer_code", "revenue_trend", "revenue_change_pct", n_na.alias("n_non_evaluable")
    )


def average_percent_rank(col: str) -> Column:
    """Ascending rank with ties averaged, divided by the row count (1, 2, 2, 5 -> .25, .625, .625, 1)."""
    whole = Window.partitionBy()
    ties = Window.partitionBy(col)
    first = F.rank().over(whole.orderBy(col))
    return (first + (F.count(F.lit(1)).over(ties) - 1) / 2.0) / F.count(F.lit(1)).over(whole)


def offer_index(summary: DataFrame, trends: DataFrame) -> DataFrame:
    """Weighted percentile-rank score of offers reliable in both summary and trend.

    The rank windows are global, which is acceptable because they run over one
    row per scored offer, never over records.
    """
    t = trends.select(
        "offer_code", "revenue_change_pct", F.col("reliable").alias("reliable_trend")
    )
    kept = summary.join(t, "offer_code", "inner").filter(F.col("reliable") & F.col("reliable_trend"))
    kept = (
        kept.withColumn("rank_revenue", average_percent_rank("revenue_total"))
        .withColumn("rank_success", average_percent_rank("success_rate"))
        .withColumn("rank_volume", average_percent_rank("attempts_total"))
        .withColumn("rank_trend", average_percent_rank("revenue_change_pct"))
    )
    score = 100 * (
        0.35 * F.col("rank_revenue")
        + 0.30 * F.col("rank_success")
        + 0.20 * F.col("rank_volume")
        + 0.15 * F.col("rank_trend")
    )
    return kept.select(
        "offer_code",
        "offer_name",
        "revenue_total",
        "attempts_total",
        "successes_total",
        "failures_total",
        "days_present",
        "success_rate",
        "reliable",
        "revenue_change_pct",
        "reliable_trend",
        "rank_revenue",
        "rank_success",
        "rank_volume",
        "rank_trend",
        score.alias("performance_index"),
    )


def index_left_out(summary: DataFrame, trends: DataFrame, index: DataFrame) -> DataFrame:
    """Counts of offers the index leaves out, by reason."""
    t = trends.select("offer_code", F.col("reliable").alias("reliable_trend"))
    j = summary.select("offer_code", "reliable").join(t, "offer_code", "full")
    r = F.coalesce(F.col("reliable"), F.lit(False))
    rt = F.coalesce(F.col("reliable_trend"), F.lit(False))
    return j.agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(r & rt).cast("long").alias("n_indexed"),
        F.count_if(r & ~rt).cast("long").alias("n_reliable_summary_only"),
        F.count_if(~r & rt).cast("long").alias("n_reliable_trend_only"),
        F.count_if(~r & ~rt).cast("long").alias("n_too_little_activity"),
    )


def reconcile_totals(daily: DataFrame, offers: DataFrame, slots: DataFrame) -> DataFrame:
    """Totals of the daily, offer-by-day and slot tables, and whether they agree."""

    def totals(df: DataFrame, source: str, with_other: bool) -> DataFrame:
        other = (
            [F.sum("consultations").alias("consultations"), F.sum("unknowns").alias("unknowns")]
            if with_other
            else [F.lit(None).cast("long").alias("consultations"), F.lit(None).cast("long").alias("unknowns")]
        )
        return df.agg(
            F.lit(source).alias("source"),
            F.sum("successes").cast("long").alias("successes"),
            F.sum("failures").cast("long").alias("failures"),
            *other,
            money_sum(F.col("revenue")).alias("revenue"),
            F.count(F.lit(1)).alias("_rows"),
        )

    daily_slots = slots.withColumn("unknowns", F.col("events") - F.col("consultations") - F.col("transactions"))
    parts = totals(daily, "daily", True).unionByName(totals(offers, "offer_daily", False)).unionByName(
        totals(daily_slots, "slots", True)
    )
    ref = parts.filter(F.col("source") == "daily")
    ref_s = ref.select("successes").scalar()
    ref_f = ref.select("failures").scalar()
    ref_r = ref.select("revenue").scalar()
    ok = (
        (F.col("successes") == ref_s)
        & (F.col("failures") == ref_f)
        & (F.abs(F.col("revenue") - ref_r) <= 0.01 * F.greatest(F.col("_rows"), F.lit(1)) + 1e-6)
    )
    return parts.select("source", "successes", "failures", "consultations", "unknowns", "revenue", ok.alias("matches"))


def daily_reach(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate (HyperLogLog++) and exact distinct subscribers per day and offer,
    plus one row per day over all offers (``offer_code`` null).

    Repeated (day, offer, subscriber) triples are collapsed first, map-side, so
    a subscriber or offer with a third of all records sends one row per task;
    both levels are then counted from those triples.
    """
    triples = clean.select("date", F.col("offer").alias("offer_code"), "subscriber").distinct()
    per_offer = triples.groupBy("date", "offer_code").agg(
        F.approx_count_distinct("subscriber", rsd).alias("subscribers_approx"),
        F.count(F.lit(1)).alias("subscribers_exact"),
    )
    per_day = (
        triples.select("date", "subscriber")
        .distinct()
        .groupBy("date")
        .agg(
            F.approx_count_distinct("subscriber", rsd).alias("subscribers_approx"),
            F.count(F.lit(1)).alias("subscribers_exact"),
        )
        .select("date", F.lit(None).cast("string").alias("offer_code"), "subscribers_approx", "subscribers_exact")
    )
    return per_offer.unionByName(per_day)
