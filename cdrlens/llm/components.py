"""Connected components of a link table, and tables kept in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlens.storage import shared_dir


# With it, Spark removes a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _new_path(table: DataFrame) -> str:
    return f"{shared_dir(table.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def _written(table: DataFrame, path: str) -> DataFrame:
    spark = table.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)


def keep(table: DataFrame) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, which cuts its lineage."""
    return _written(table, _new_path(table))


@contextmanager
def kept_for_now(table: DataFrame) -> Iterator[DataFrame]:
    """Like ``keep``, but the files go when the ``with`` block ends; keep what is derived from them inside it."""
    path = _new_path(table)
    try:
        yield _written(table, path)
    finally:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``upward`` moves the larger neighbours, else the smaller ones and the node itself.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if upward else links
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(smallest, "a")
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any way, for linked nodes.

    ``links`` has the columns ``a`` and ``b`` of one type. Alternates two star steps until the
    links are stars, so the number of rounds grows with the logarithm of the longest way.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = keep(_star(_star(links, upward=True), upward=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
