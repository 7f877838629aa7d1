"""Results do not depend on partitioning, and totals agree across tables."""

import pandas as pd
import pytest

from cdrlens.plans import queries


@pytest.mark.parametrize("name", ["daily_kpis", "offer_summary", "slot_series", "offer_index", "slot_dominant_cause", "blocked_subscribers"])
def test_results_ignore_partitioning(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    frames = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = getattr(queries, name)(spark, root).toPandas()
            frames.append(df.sort_values(list(df.columns[:2])).reset_index(drop=True))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    pd.testing.assert_frame_equal(frames[0], frames[1])


def test_totals_reconcile(spark, data_dir):
    rows = queries.reconcile_totals(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 3 and all(r.matches for r in rows)
