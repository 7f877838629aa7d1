"""Queries on a cluster whose session sets no key for pseudonyms."""

import pytest

from cdrlens.plans import queries, workspace


class TablesReached(Exception):
    pass


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")
    return spark


def test_key_of_a_cluster_is_random_and_stays(cluster):
    key = workspace.pseudonym_key(cluster)
    assert key == workspace.pseudonym_key(cluster.newSession())
    assert key != workspace.DEMO_KEY and len(key) == 64
    with pytest.raises(RuntimeError, match="existing table"):
        workspace.pseudonym_key(cluster, lasting=True)
