"""Vectorised text handling on Arrow string columns, shared by the operators.

A slice of a column becomes one byte buffer with text offsets; runs of bytes (words, lines)
are found and hashed for all its texts at once, without a Python loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BLANKS = b" \t\n\v\f\r"

_GOLDEN = 0x9E3779B97F4A7C15
_STEP = 0x5851F42D4C957F2D
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_GOLDEN))


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def blank_table(blanks: bytes = BLANKS) -> np.ndarray:
    """Byte table marking the given blanks."""
    table = np.zeros(256, dtype=bool)
    table[list(blanks)] = True
    return table


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of at most ``most`` text bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each text; null is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if texts.null_count or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]] if content else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the runs of marked bytes; no run crosses two texts."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(inside)]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``rows`` of a flat array of lists, one after the other, and their lengths."""
    counts = np.diff(offsets)[rows]
    shift = np.repeat(offsets[rows] - np.cumsum(counts) + counts, counts)
    return values[np.arange(len(shift)) + shift], counts


class RunHasher:
    """64-bit hashes of byte ranges; equal bytes hash alike wherever they stand."""

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            for name, step in (("_powers", _STEP), ("_inverses", _STEP_INVERSE)):
                factors = np.full(size, step, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, texts: np.ndarray, count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``length``-word shingles per text, sorted by text, then hash.

    ``words`` are word hashes in text order, ``texts`` their text numbers below ``count``. A text
    with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    totals = np.bincount(texts, minlength=count)
    firsts = np.cumsum(totals) - totals
    values = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        values = values * np.uint64(_STEP) + words[k : k + len(values)]
    whole = texts[: len(values)] == texts[length - 1 :] if len(values) else np.zeros(0, bool)
    owners = [texts[: len(values)][whole]]
    found = [mix(values[whole])]
    for size in range(1, length):
        short = np.flatnonzero(totals == size)
        value = np.zeros(len(short), np.uint64)
        for k in range(size):
            value = value * np.uint64(_STEP) + words[firsts[short] + k]
        owners.append(short)
        found.append(mix(value + np.uint64(size)))
    owner, value = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[fresh], value[fresh]
