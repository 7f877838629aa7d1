"""Fingerprints of texts that stay alike when a text is edited.

All byte triplets of a text are hashed into buckets. The fingerprint holds each bucket's
quartile among the text's buckets, and the text's length on a logarithmic scale. The difference
of two fingerprints adds up over buckets and is bounded, so it gives a likeness from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from cdrlens.llm.text_arrays import mix, slices, text_bytes

BUCKETS = 256
LENGTH_BASE = 1.2
# Difference of two quartiles, by how far they are apart; and the most that lengths add.
STEP_COST = np.array([0, 1, 2, 6])
LENGTH_COST = 64


def digest(texts: pa.Array) -> np.ndarray:
    """A row of bytes per text: the length code, then four quartile codes a byte."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.zeros((len(lengths), BUCKETS), np.int64)
    if len(data) > 2:
        triplet = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
        bucket = _BUCKET[triplet]
        usable = np.maximum(lengths - 2, 0)
        owner = np.repeat(np.arange(len(lengths)), usable)
        at = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.cumsum(usable) + usable, usable)
        counts = np.bincount(owner * BUCKETS + bucket[at], minlength=counts.size).reshape(counts.shape)
    ranked = np.sort(counts, axis=1)
    codes = sum((counts > ranked[:, [q * BUCKETS // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
    packed = codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    length = np.minimum(255, np.log(np.maximum(lengths, 1)) / np.log(LENGTH_BASE) + (lengths > 0)).astype(np.uint8)
    return np.concatenate([length[:, None], packed], axis=1)


_BUCKET = (mix(np.arange(1 << 24, dtype=np.uint64)) >> np.uint64(56)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness from 0 to 1 of fingerprints, row by row; 1 for equal ones."""
    apart = np.zeros(len(a), np.int64)
    for shift in (0, 2, 4, 6):
        apart += STEP_COST[np.abs((a[:, 1:] >> shift & 3).astype(int) - (b[:, 1:] >> shift & 3))].sum(axis=1)
    length = np.minimum(LENGTH_COST, np.abs(a[:, 0].astype(int) - b[:, 0]) * 4)
    return 1 - (apart + length) / (STEP_COST[-1] * BUCKETS + LENGTH_COST)


def to_hex(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def from_hex(column: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), np.uint8).reshape(len(column), -1)


def add_fingerprints(table: DataFrame, columns: Sequence[str], suffix: str = "_fingerprint") -> DataFrame:
    """Replace text columns by their fingerprints in hex, named with ``suffix``.

    Null texts have the fingerprint of an empty text.
    """
    fields = [f"`{f.name}{suffix if f.name in columns else ''}` {'string' if f.name in columns else f.dataType.simpleString()}" for f in table.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0]):
                arrays = [to_hex(digest(part.column(n))) if n in columns else part.column(n) for n in part.schema.names]
                yield pa.RecordBatch.from_arrays(arrays, [n + suffix if n in columns else n for n in part.schema.names])

    return table.mapInArrow(run, ", ".join(fields))


def add_likeness(table: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a likeness column for each named pair of fingerprint columns."""
    schema = StructType([*table.schema.fields, *[StructField(name, DoubleType()) for name in pairs]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [pa.array(likeness(from_hex(batch.column(a)), from_hex(batch.column(b)))) for a, b in pairs.values()]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *pairs])

    return table.mapInArrow(run, schema)
