"""Loads day by day give the same clean table as one run over everything. All records are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdrlens.operators import cleaning
from cdrlens.plans import jobs, queries

GOOD = "2026-07-01 10:00:00;10;0600000001;PASS_A;1.5;;success;155;a"


def rows_of(table):
    return sorted(map(str, table.select(*cleaning.CLEAN_COLUMNS).collect()))


def test_incremental_loads_equal_one_ingestion(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    clean, report = jobs.incremental_ingest(spark, folder, scratch)
    expected = rows_of(queries.clean_records(spark, folder))
    assert rows_of(clean) == expected
    found = report.orderBy(F.asc_nulls_last("arrival_day")).collect()
    held, total = set(), 0
    lines = spark.read.parquet(f"{folder}/cdr_lines.parquet").collect()
    for load in found:
        mark = f"_{load.arrival_day:%Y%m%d}"
        own = [r for r in lines if mark in r.source_file]
        new = {tuple((r.line.split(";") + [""] * 9)[:9]) for r in own} - held
        held |= new
        total += len(new)
        late = sum(bool(line[0]) and dt.date.fromisoformat(line[0][:10]) < load.arrival_day for line in new)
        dates = len({line[0][:10] for line in new if line[0]})
        assert tuple(load)[1:] == (len({r.source_file for r in own}), len(own), len(new), len(own) - len(new), late, dates, total)
    again, second = jobs.incremental_ingest(spark, folder, scratch)
    assert rows_of(again) == expected and sorted(second.collect()) == sorted(found)


@pytest.mark.parametrize("query", ["event_profile", "classify_causes", "offer_dominant_cause", "daily_kpis"])
def test_a_corrupt_timestamp_fails_every_query(spark, data_dir, scratch, query):
    for name in ("offer_catalogue", "error_codes", "cause_classes"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    lines = [("a.cdr", 1, GOOD), ("a.cdr", 2, GOOD.replace("10:00", "10h00"))]
    spark.createDataFrame(lines, "source_file string, line_no long, line string").write.parquet(f"{scratch}/cdr_lines.parquet")
    with pytest.raises(Exception, match="unparseable record timestamp"):
        getattr(queries, query)(spark, scratch).collect()
