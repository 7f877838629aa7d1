"""Shards of near-equal bytes whose documents resemble each other in their metadata.

The documents are points over numeric metadata. All parts are split in two together, level by
level: each at the weighted median of the dimension in which it is widest, until parts reach
the target size. Medians come from sums over histogram bins that are refined around the
middle, so only a few thousand sums per part leave the cluster's tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrlens.llm.components import keep

BINS = 2048
SCALE_BITS = 30
# A split may miss the exact middle by this share of the part's bytes.
TOLERANCE = 1e-5
SLOT_ROWS = 20_000


def _keys(points: DataFrame, dimensions: Sequence[str]) -> dict[str, Column]:
    """Each dimension as a long: its value on a common scale, then bits of the id's hash.

    The low bits part documents that agree in the dimension, so that any number of copies
    can be split.
    """
    row = points.agg(*[f(F.col(d).cast("double")).alias(f"{d}{n}") for d in dimensions for n, f in enumerate((F.min, F.max))]).first()
    low_bits = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    keys = {}
    for d in dimensions:
        low, high = row[f"{d}0"] or 0.0, row[f"{d}1"] or 0.0
        scaled = (F.coalesce(F.col(d).cast("double"), F.lit(low)) - low) * (((1 << SCALE_BITS) - 1) / ((high - low) or 1.0))
        keys[d] = scaled.cast("long") * F.lit(1 << 32) + low_bits
    return keys


def _medians(points: DataFrame, ranges: dict[int, tuple[int, int]], weights: dict[int, int]) -> dict[int, int]:
    """Per part the key below which half of its weight lies; ``points`` has part, key, weight."""
    cuts, below = {}, dict.fromkeys(ranges, 0)
    while ranges:
        part, key = F.col("part"), F.col("key")
        low = F.coalesce(*[F.when(part == p, F.lit(a)) for p, (a, _) in ranges.items()])
        high = F.coalesce(*[F.when(part == p, F.lit(b)) for p, (_, b) in ranges.items()])
        width = F.coalesce(*[F.when(part == p, F.lit(-(-(b - a + 1) // BINS))) for p, (a, b) in ranges.items()])
        sums = points.where((key >= low) & (key <= high)).groupBy("part", F.floor((key - low) / width).alias("bin")).agg(F.sum("weight").alias("weight"))
        bins: dict[int, list] = {p: [] for p in ranges}
        for row in sums.collect():
            bins[row.part].append((row.bin, row.weight))
        following = {}
        for p, (a, b) in ranges.items():
            step = -(-(b - a + 1) // BINS)
            for number, size in sorted(bins[p]):
                if 2 * (below[p] + size) >= weights[p]:
                    start = a + number * step
                    if step == 1 or size <= TOLERANCE * weights[p]:
                        # The bin goes to the side that leaves the halves closer.
                        middle = 2 * below[p] + size >= weights[p]
                        cuts[p] = start if middle else start + step
                    else:
                        following[p] = (start, start + step - 1)
                    break
                below[p] += size
        ranges = following
    return cuts


def kd_parts(points: DataFrame, dimensions: Sequence[str], target_bytes: int) -> DataFrame:
    """Add ``part``, numbered from 0, to rows of ``doc_id, size`` and numeric metadata.

    All parts are halved until the mean part has at most ``target_bytes``; null metadata
    counts as the smallest value. An empty table has no parts.
    """
    total = points.agg(F.sum("size")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, total / max(1, target_bytes))) - 1e-9))
    keys = {f"_key_{d}": key for d, key in _keys(points, dimensions).items()}
    placed = points.select("*", F.lit(0).alias("part"), *[key.alias(name) for name, key in keys.items()])
    for _ in range(levels if total else 0):
        placed = keep(placed)
        ends = [f(k).alias(f"{k}{n}") for k in keys for n, f in enumerate((F.min, F.max))]
        extents = placed.groupBy("part").agg(F.sum("size").alias("weight"), *ends).collect()
        widest = {row.part: max(keys, key=lambda k, row=row: row[f"{k}1"] - row[f"{k}0"]) for row in extents}
        ranges = {row.part: (row[f"{widest[row.part]}0"], row[f"{widest[row.part]}1"]) for row in extents}
        chosen = F.coalesce(*[F.when(F.col("part") == p, F.col(k)) for p, k in widest.items()])
        weighed = placed.select("part", F.col("size").alias("weight"), chosen.alias("key"))
        cuts = _medians(weighed, ranges, {row.part: row.weight for row in extents})
        cut = F.coalesce(*[F.when(F.col("part") == p, F.lit(c)) for p, c in cuts.items()])
        placed = placed.withColumn("part", F.col("part") * 2 + (chosen >= cut).cast("int"))
    return placed.drop(*keys)


def with_slots(placed: DataFrame, rows: int) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each part, without sorting a whole part in one task."""
    pieces = max(1, rows // SLOT_ROWS)
    dealt = placed.withColumn("_piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces)))
    sizes = dealt.groupBy("part", "_piece").count()
    before = Window.partitionBy("part").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("part", "_piece").orderBy("doc_id"))
    return (
        dealt.withColumn("_number", number)
        .join(starts, ["part", "_piece"])
        .withColumn("slot", (F.col("_start") + F.col("_number") - 1).cast("long"))
        .drop("_piece", "_start", "_number")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    A document's size is its text's UTF-8 bytes plus one. The dimensions are the size, the id,
    and the language and source as checksums of their names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    points = keep(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.crc32(F.col("lang").cast("binary")).alias("language"),
            F.crc32(F.col("source").cast("binary")).alias("origin"),
        )
    )
    rows, total = points.agg(F.count("*"), F.sum("size")).first()
    placed = kd_parts(points, ["size", "doc_id", "language", "origin"], -(-(total or 0) // shards))
    return with_slots(placed, rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("part").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
