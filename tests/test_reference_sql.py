"""Every query with reference SQL returns the same rows as the SQL run in DuckDB."""

import pytest

from cdrlens.plans import jobs, queries
from cdrlens.sql import available, reference_sql
from oracle_compare import duckdb_rows, mismatches


def _query(name):
    return getattr(queries, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = _query(name)(spark, root).toPandas()
    want = duckdb_rows(reference_sql(name), root)
    assert mismatches(got, want) == []
