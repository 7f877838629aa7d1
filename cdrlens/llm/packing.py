"""Token sequences of equal length for training, packed by attention cost.

A document costs training time in proportion to its tokens and, through attention, to their
square. Documents are dealt, longest first, to the sequence with the lowest cost so far among
those with room. Each task packs its own documents in units of a few million tokens, so nothing
is shuffled and a lost task is packed again by itself.

A unit gets exactly the sequences that its tokens fill: as many full ones as fit, and for the
rest some shorter ones whose lengths are powers of two. No sequence needs padding. Documents are
cut only if longer than a sequence, or if no sequence has room for them whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.text_arrays import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# The published pattern that parts texts into words for this vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

UNIT_TOKENS = 4_000_000
HIDDEN_SIZE = 4096


class TextEncoder:
    """Token ids of texts, as the ``tokenizers`` library gives them for ``definition``.

    ``ranks`` is the same vocabulary for ``tiktoken``, which is about five times as fast but
    refuses some texts, such as a million blanks in a row; those go to the other library.
    """

    def __init__(self, definition: str, ranks: bytes) -> None:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._fast = tiktoken.Encoding(
            "packing", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
        )
        self._definition = definition
        self._whole = None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if self._whole is None:
                from tokenizers import Tokenizer

                self._whole = Tokenizer.from_str(self._definition)
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)


def sequence_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths that add up to ``tokens``: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(lengths: np.ndarray, capacity: int, hidden_size: int = HIDDEN_SIZE) -> np.ndarray:
    """Pieces ``(document, start, length, sequence, offset)`` that fill sequences without gaps.

    Rows are in document order, then by start. A piece of n tokens adds ``6 * hidden_size * n +
    n * n`` to its sequence's cost, the ratio of dense layers to attention in a transformer.
    """
    room = np.array(sequence_lengths(int(lengths.sum()), capacity), np.int64)
    taken = np.zeros(len(room), np.int64)
    pieces: list[tuple[int, int, int, int, int]] = []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(capacity)]
    sequence = 0
    for document, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            pieces.append((document, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if length > start:
            waiting[length - start].append((document, start))

    # Open sequences by the room they have left, each heap by cost; ``lowest`` holds the heaps' heads.
    by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    lowest = np.full(capacity + 1, np.inf)
    for number in range(sequence, len(room)):
        by_room[room[number]].append((0, number))
        lowest[room[number]] = 0

    for length in range(capacity - 1, 0, -1):
        for document, start in waiting[length]:
            left = length + int(np.argmin(lowest[length:]))
            size = length
            if lowest[left] == np.inf:  # no room for the whole piece: fill the largest gap
                left = size = int(np.flatnonzero(lowest < np.inf)[-1])
                waiting[length - size].append((document, start + size))
            cost, number = heappop(by_room[left])
            lowest[left] = by_room[left][0][0] if by_room[left] else np.inf
            pieces.append((document, start, size, number, int(taken[number])))
            taken[number] += size
            if left > size:
                heappush(by_room[left - size], (cost + 6 * hidden_size * size + size * size, number))
                lowest[left - size] = by_room[left - size][0][0]
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def _pack_batches(files, capacity: int, end_id: int, unit_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(*files.value)
        sequence = TaskContext.get().partitionId() << 40
        ids: list[np.ndarray] = []
        owners: list[pa.Array] = []
        tokens = 0

        def unit() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(x) for x in ids], np.int64)
            document, start, length, number, offset = pack(lengths, capacity).T
            # Pieces are in the order of the ids, so their bytes are ranges of one buffer.
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            flat = np.concatenate(ids).astype("<u4")
            content = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            columns = [
                pa.concat_arrays(owners).take(pa.array(document)),
                *(pa.array(x) for x in (start, length)),
                content.cast(pa.binary()),
                *(pa.array(x) for x in (lengths[document], number + sequence, offset)),
            ]
            sequence += int(number.max()) + 1
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in slices(batch, "text"):
                owners.append(part.column("doc_id"))
                for text in part.column("text").to_pylist():
                    ids.append(np.append(encode(text or ""), np.uint32(end_id)))
                    tokens += len(ids[-1])
                if tokens >= unit_tokens:
                    yield unit()
                    ids, owners, tokens = [], [], 0
        if ids:
            yield unit()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    capacity: int = 1024,
    end_id: int = 0,
    unit_tokens: int = UNIT_TOKENS,
) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``capacity`` tokens.

    One row per piece of each row of ``doc_id, text``: ``start`` (tokens of the document before
    it), ``length``, ``ids`` (its token ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there). Every document ends with
    ``end_id``; a null or empty text is that id alone. Rows that repeat are packed each time, and
    other columns are ignored. An empty table gives no rows. ``tokenizer_dir`` is read where the
    job is submitted.
    """
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as definition:
        with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as ranks:
            files = docs.sparkSession.sparkContext.broadcast((definition.read(), ranks.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(_pack_batches(files, capacity, end_id, unit_tokens), columns)


def whole_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id``, ``ids`` and ``n_documents`` of every packed sequence, for a training loader."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"),
        F.count_distinct("doc_id").alias("n_documents"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
