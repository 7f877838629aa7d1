"""Removal of lines that many documents repeat, such as licences, menus and footers.

Two Bloom filters find the lines worth a closer look: one holds the hashes seen once, the
other those seen again. Only lines that the second filter knows are shuffled, to be counted
exactly. The filters have a fixed size; on a corpus that fills them more lines are checked
exactly, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.components import keep
from cdrlens.llm.text_arrays import RunHasher, blank_table, lower_table, runs, slices, text_bytes

FILTER_BITS = 27
SEGMENT_BITS = 21
HASHES = 2


class LongLines:
    """The lines of a batch slice whose key is long enough, found for all texts at once."""

    def __init__(self, min_chars: int) -> None:
        self._min_chars = min_chars
        self._hash = RunHasher()
        self._lower = lower_table()
        self._blank = blank_table()

    def __call__(self, texts: pa.Array):
        """Lower-cased bytes, then per line: key start, key end, hash, text number, line start."""
        data, offsets = text_bytes(texts)
        data = self._lower[data]
        starts, ends, owner = runs(data != 10, offsets)
        marked = np.flatnonzero(~self._blank[data])
        first, last = np.searchsorted(marked, starts), np.searchsorted(marked, ends)
        full = last > first
        key_starts, key_ends = marked[first[full]], marked[last[full] - 1] + 1
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = chars[key_ends] - chars[key_starts] >= self._min_chars
        key_starts, key_ends = key_starts[long], key_ends[long]
        hashes = self._hash(data, key_starts, key_ends)
        return data, offsets, key_starts, key_ends, hashes, owner[full][long], starts[full][long]


def _positions(hashes: np.ndarray) -> np.ndarray:
    """One row of filter positions per hash function."""
    shifts = np.arange(HASHES, dtype=np.uint64)[:, None] * np.uint64(64 // HASHES)
    return (hashes[None, :] >> shifts) & np.uint64((1 << FILTER_BITS) - 1)


def _seen_bits(min_chars: int):
    """Per task: the filter positions its documents set once and more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = LongLines(min_chars)
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for part in slices(batch, "text"):
                *_, hashes, owner, _ = lines(part.column("text"))
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                fresh = np.ones(len(hashes), bool)
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                found.append(_positions(hashes[fresh]).ravel())
        positions, counts = np.unique(np.concatenate(found), return_counts=True)
        segments = (positions >> np.uint64(SEGMENT_BITS)).astype(np.int64)
        inside = (positions & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32)
        for segment in np.unique(segments):
            here = segments == segment
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([segment], pa.int32()),
                    "seen": pa.array([inside[here].tobytes()], pa.binary()),
                    "again": pa.array([inside[here & (counts > 1)].tobytes()], pa.binary()),
                }
            )

    return run


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the tasks' positions into the two filters, a segment at a time and row by row."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, seen, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if segment not in once:
                once[segment] = np.zeros(1 << SEGMENT_BITS, bool)
                twice[segment] = np.zeros(1 << SEGMENT_BITS, bool)
            at = np.frombuffer(seen, np.uint32)
            twice[segment][at[once[segment][at]]] = True
            twice[segment][np.frombuffer(again, np.uint32)] = True
            once[segment][at] = True
    for segment, bits in twice.items():
        yield pa.RecordBatch.from_pydict(
            {"segment": pa.array([segment], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())}
        )


def repeated_line_filter(docs: DataFrame, min_chars: int) -> np.ndarray:
    """Packed Bloom filter of the line hashes that more than one document holds."""
    segments = 1 << (FILTER_BITS - SEGMENT_BITS)
    rows = (
        docs.select("text")
        .mapInArrow(_seen_bits(min_chars), "segment int, seen binary, again binary")
        .repartition(segments, "segment")
        .mapInArrow(_merge_segments, "segment int, bits binary")
        .collect()
    )
    size = 1 << (SEGMENT_BITS - 3)
    bits = np.zeros(segments * size, np.uint8)
    for row in rows:
        bits[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def _suspects(min_chars: int, repeated):
    """Digest and line number of every line that the filter of repeated hashes knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = LongLines(min_chars)
        bits = repeated.value
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets, starts, ends, hashes, owner, line_starts = lines(part.column("text"))
                at = _positions(hashes)
                known = np.flatnonzero((bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).all(axis=0))
                breaks = np.flatnonzero(data == 10)
                number = np.searchsorted(breaks, line_starts[known]) - np.searchsorted(breaks, offsets[owner[known]])
                content = data.tobytes()
                digests = [
                    hashlib.blake2b(content[a:b], digest_size=16).digest()
                    for a, b in zip(starts[known].tolist(), ends[known].tolist(), strict=True)
                ]
                rows = pa.array(owner[known])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(rows), part.column("row").take(rows), pa.array(digests, pa.binary()), pa.array(number, pa.int32())],
                    ["doc", "row", "line", "number"],
                )

    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the largest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; its columns are returned with the shortened text,
    after ``lines_before`` and ``lines_dropped``. A count is left out if ``docs`` has a column of its name. Lines are compared without blanks at their
    ends and without regard to the case of A-Z; keys under ``min_chars`` code points always
    stay. A null text counts as one empty line. Rows with one id count as one document; rows
    without an id neither count nor lose lines.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, min_chars))
    keyed = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("row"), "text").where("doc is not null")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    suspects = keyed.mapInArrow(_suspects(min_chars, repeated), f"doc {doc_type}, row long, line binary, number int")
    # Once written, the common lines have a known size. Spark broadcasts them if they are few, so a
    # line that a third of all documents hold is not gathered in one task.
    common = keep(
        suspects.groupBy("line")
        .agg(F.count_distinct("doc").alias("holders"), F.max("doc").alias("keeper"))
        .where(F.col("holders") >= min_docs)
        .select("line", "keeper")
    )
    drops = (
        suspects.join(common, "line")
        .where("doc <> keeper")
        .groupBy("doc", "row")
        .agg(F.collect_set("number").alias("numbers"))
    )
    text, dropped = F.coalesce(docs["text"], F.lit("")), drops["numbers"]
    joined = docs.join(drops, (docs["doc_id"] == drops["doc"]) & (F.xxhash64(docs["text"]) == drops["row"]), "left")
    kept = F.array_join(
        F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(dropped, at)), "\n"
    )
    counts = {
        "lines_before": F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1,
        "lines_dropped": F.coalesce(F.size(dropped), F.lit(0)),
    }
    return joined.select(
        *[count.cast("long").alias(name) for name, count in counts.items() if name not in docs.columns],
        *[
            F.when(dropped.isNull(), docs["text"]).otherwise(kept).alias("text") if name == "text" else docs[name]
            for name in docs.columns
        ],
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """What line removal does to every document: lines before, lines dropped, digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id",
        F.col("lines_before").alias("n_lines"),
        F.col("lines_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
