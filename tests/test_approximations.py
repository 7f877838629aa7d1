"""Approximate queries: exact columns against SQL, approximations within their bound."""

from pyspark.sql import functions as F

from cdrlens.plans import queries
from cdrlens.sql import _read
from oracle_compare import duckdb_rows, mismatches

EXACT_REACH = """
SELECT date, offer AS offer_code, count(DISTINCT subscriber) AS subscribers_exact
FROM clean WHERE date IS NOT NULL GROUP BY date, offer
UNION ALL
SELECT date, NULL AS offer_code, count(DISTINCT subscriber) FROM clean WHERE date IS NOT NULL GROUP BY date
"""


def test_daily_reach_is_exact_and_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = queries.daily_reach_approx(spark, root)
    off = got.filter(F.abs(F.col("subscribers_approx") - F.col("subscribers_exact")) > 0.05 * F.col("subscribers_exact") + 1)
    assert off.count() == 0
    want = duckdb_rows(_read("clean_records_prelude.sql") + EXACT_REACH, root)
    assert mismatches(got.drop("subscribers_approx").toPandas(), want) == []


def test_residual_percentiles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = queries.residual_distribution(spark, root).first()
    approx = {r.q: r.value for r in queries.residual_percentiles_approx(spark, root).collect()}
    pcts = sorted(
        abs(r.pct)
        for r in queries._holdout_pcts(queries.Derived(spark, root)).select("pct").collect()
    )
    n = len(pcts)
    assert n == exact.n and set(approx) == {0.5, 0.75, 0.8, 0.85, 0.9, 0.95, 0.99}
    for q, v in approx.items():
        ranks = [i + 1 for i, x in enumerate(pcts) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
