"""SentencePiece encoding and decoding of whole text columns by suffix-array matching.

A batch is cut into chunks that no vocabulary piece crosses (words with their leading blank),
and each different chunk is encoded once. The concatenated chunks are indexed by a suffix
array; a binary search per piece gives the range of all its occurrences. Every occurrence is
an edge from its start to its end. The edges are sorted by position and relaxed: an edge is
taken if its piece can follow the piece that ends where it starts. For byte-pair models this
is exact, since the pieces of a text are the only sequence in which every neighbouring pair
withstands all merges across its border.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cdrlens.llm.text_arrays import RunHasher, gather, slices, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 1_500_000
BLANK = "▁"
NEVER = np.iinfo(np.int64).max
# Length of a UTF-8 character by its first byte.
CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [192, 32, 16, 16])


def merge_sequence(symbols: list[str], order: dict[str, int]) -> list[tuple[str, str]]:
    """The byte-pair merges of a short string: the best-ranked neighbours join, leftmost first."""
    done = []
    while True:
        ranks = [order.get(a + b, NEVER) for a, b in zip(symbols, symbols[1:], strict=False)]
        if not ranks or (best := min(ranks)) == NEVER:
            return [*done, *((s, "") for s in symbols)]
        at = ranks.index(best)
        done.append((symbols[at], symbols[at + 1]))
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]


@dataclass
class PieceTables:
    """A byte-pair SentencePiece model as arrays over piece ids."""

    texts: list[bytes]
    matched: np.ndarray  # ids of the pieces that texts are searched for
    rank: np.ndarray  # merge priority, smaller first; -1 for single characters
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray  # sorted left * size + right of all possible merges
    pair_rank: np.ndarray
    first_byte: int
    blank: int
    blank_runs: dict[int, int]  # length of a run of blanks -> piece id
    crossed: np.ndarray  # bytes that occur in pieces of several characters

    @classmethod
    @lru_cache(maxsize=4)
    def load(cls, path: str) -> PieceTables:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        runs_of_blanks = {len(pieces[i]): i for i in plain if not pieces[i].strip(BLANK)}
        if any(BLANK in pieces[i].lstrip(BLANK) for i in plain):
            raise ValueError("pieces that go on after a blank are not supported")
        words = [i for i in plain if pieces[i].strip(BLANK) or pieces[i] == BLANK]
        if model.encode("") or not all(model.is_byte(model.piece_to_id(f"<0x{b:02X}>")) for b in range(256)):
            raise ValueError("the model needs a piece for every byte")
        ids = {pieces[i]: i for i in words}
        order = {pieces[i]: int(-model.get_score(i)) for i in words if len(pieces[i]) > 1}
        rank = np.full(size, -1, np.int64)
        left, right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        matched, pairs = [], {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in ids and piece[cut:] in ids:
                    pairs[ids[piece[:cut]] * size + ids[piece[cut:]]] = order[piece]
            if len(piece) > 1:
                merges = merge_sequence(list(piece), order)
                if merges[-1] != (piece, ""):
                    continue  # its own text is encoded otherwise, so it never occurs
                left[i], right[i] = ids[merges[-2][0]], ids[merges[-2][1]]
                rank[i] = order[piece]
            matched.append(i)
        keys = np.array(sorted(pairs), np.int64)
        crossed = np.zeros(256, bool)
        for piece in ids:
            if len(piece) > 1:
                crossed[list(piece.replace(BLANK, " ").encode())] = True
        texts = [p.replace(BLANK, " ").encode() for p in pieces]
        for i in range(size):
            if model.is_byte(i):
                texts[i] = bytes([int(pieces[i][3:5], 16)])
            elif model.is_control(i):
                texts[i] = b""
        return cls(
            texts, np.array(matched), rank, left, right, keys,
            np.array([pairs[k] for k in keys.tolist()], np.int64), model.piece_to_id("<0x00>"), ids[BLANK], runs_of_blanks, crossed,
        )

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * len(self.texts) + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_rank[at], NEVER)

    def can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether encoding the joined texts of two pieces gives the same two pieces.

        Goes back through the merges that made both pieces, latest first: at no time may the
        neighbours at the border have had a better merge than the one that came next.
        """
        keys, back = np.unique(a * len(self.texts) + b, return_inverse=True)
        a, b = keys // len(self.texts), keys % len(self.texts)
        good = self.merge_rank(a, b) == NEVER
        live = np.flatnonzero(good)
        a, b = a[live], b[live]
        while len(live):
            ra, rb = self.rank[a], self.rank[b]
            undo = ra > rb
            next_merge = np.maximum(ra, rb)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
            open_ = next_merge >= 0
            live, a, b, undo, next_merge = live[open_], a[open_], b[open_], undo[open_], next_merge[open_]
            crossing = self.merge_rank(a, b)
            broken = np.where(undo, crossing < next_merge, crossing <= next_merge)
            good[live[broken]] = False
            live, a, b = live[~broken], a[~broken], b[~broken]
        return good[back]


class PieceMatcher:
    """Finds all occurrences of all pieces in a byte text."""

    STEP = 8

    def __init__(self, tables: PieceTables) -> None:
        self._ids = tables.matched
        texts = [tables.texts[i] for i in self._ids]
        self.lengths = np.array([len(t) for t in texts])
        self._rounds = -(-int(self.lengths.max()) // self.STEP)
        width = self._rounds * self.STEP
        # Per round the next eight bytes of each piece: smallest and largest continuation.
        self._low, self._high = (
            np.frombuffer(b"".join(t.ljust(width, fill) for t in texts), ">u8").reshape(len(texts), -1).astype(np.uint64)
            for fill in (b"\x00", b"\xff")
        )

    def __call__(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start position and piece number of every occurrence."""
        padded = np.concatenate([text, np.zeros(self.STEP, np.uint8)]).astype(np.uint64)
        window = np.zeros(len(text), np.uint64)
        for k in range(self.STEP):
            window = (window << np.uint64(8)) | padded[k : k + len(text)]
        suffixes = np.argsort(window)
        ordered = window[suffixes]
        distinct = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        blocks = ordered[distinct]
        block = np.zeros(len(text) + self._rounds * self.STEP, np.int64)
        block[suffixes] = np.cumsum(distinct) - 1
        prefix = block[: len(text)]
        alive = np.arange(len(self._ids))
        above = np.zeros(len(alive), np.int64)
        starts, pieces = [], []
        keys = prefix[suffixes]
        for k in range(self._rounds):
            low = np.searchsorted(blocks, self._low[alive, k])
            high = np.searchsorted(blocks, self._high[alive, k], side="right")
            if k:
                low, high = low + (above << 32), high + (above << 32)
            first, last = np.searchsorted(keys, low), np.searchsorted(keys, high)
            ends_here = self.lengths[alive] <= (k + 1) * self.STEP
            found = np.flatnonzero(ends_here & (last > first))
            counts = (last - first)[found]
            at = np.arange(counts.sum()) + np.repeat(first[found] - np.cumsum(counts) + counts, counts)
            starts.append(suffixes[at])
            pieces.append(np.repeat(alive[found], counts))
            going_on = ~ends_here & (last > first)
            alive = alive[going_on]
            if not len(alive):
                break
            # Sort the suffixes that may go on by their next eight bytes as well.
            ranks = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]])) - 1
            above = ranks[first[going_on]]
            spans = np.zeros(len(keys) + 1, np.int64)
            np.add.at(spans, first[going_on], 1)
            np.add.at(spans, last[going_on], -1)
            kept = np.cumsum(spans[:-1]) > 0
            suffixes, ranks = suffixes[kept], ranks[kept]
            keys = (ranks << 32) + block[suffixes + (k + 1) * self.STEP]
            order = np.argsort(keys)
            suffixes, keys = suffixes[order], keys[order]
        return np.concatenate(starts), np.concatenate(pieces)


class PieceEncoder:
    """Encodes text columns with the tables of one model."""

    def __init__(self, tables: PieceTables) -> None:
        self._tables = tables
        self._match = PieceMatcher(tables)
        self._hash = RunHasher()
        self._blank_merges = {" " * n: 0 for n in tables.blank_runs if n > 1}

    def _blanks(self, count: int) -> list[int]:
        """Pieces of a run of blanks: all its merges rank last and alike, so the leftmost comes first."""
        longest = max(self._tables.blank_runs)
        whole = max(0, count // longest - 2)
        merges = merge_sequence([" "] * (count - whole * longest), self._blank_merges)
        return [longest] * whole + [len(s) for s, other in merges if not other]

    def _relax(self, text: np.ndarray, origin: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Piece id at each position where a piece starts, -1 elsewhere, -2 for unknown characters."""
        tables, lengths = self._tables, self._match.lengths
        at, piece = self._match(text)
        known = (text & 0xC0) == 0x80
        known[at[lengths[piece] == CHARACTER_BYTES[text[at]]]] = True
        other = np.flatnonzero(~known)
        start = np.concatenate([at, other])
        end = np.concatenate([at + lengths[piece], other + CHARACTER_BYTES[text[other]]])
        own = np.concatenate([tables.matched[piece], np.full(len(other), -2)])
        number = np.zeros(len(text), np.int32)
        number[origin] = 1
        chunk = (np.cumsum(number, dtype=np.int32) - 1)[start]
        # Positions between chunks, and blanks ahead of a word's own, belong to no lattice.
        inside = (chunk >= 0) & (end <= ends[chunk])
        start, end, own = start[inside], end[inside], own[inside]
        reach = end - origin[chunk[inside]]
        small = np.uint16 if len(reach) and reach.max() < 1 << 16 else np.int64
        order = np.argsort(reach.astype(small), kind="stable")
        start, end, own, reach = start[order], end[order], own[order], reach[order]
        last = np.full(len(text) + 1, -1, np.int64)
        came = np.zeros(len(text) + 1, np.int64)
        last[origin] = -3
        steps = np.flatnonzero(np.diff(reach, prepend=-1))
        for a, b in zip(steps.tolist(), [*steps[1:].tolist(), len(reach)], strict=True):
            before, new = last[start[a:b]], own[a:b]
            good = before != -1
            check = np.flatnonzero((before >= 0) & (new >= 0))
            good[check] = tables.can_follow(before[check], new[check])
            last[end[a:b][good]] = new[good]
            came[end[a:b][good]] = start[a:b][good]
        taken = np.full(len(text), -1, np.int64)
        here, stop = ends, origin
        while len(here):
            previous = came[here]
            taken[previous] = last[here]
            going_on = previous > stop
            here, stop = previous[going_on], stop[going_on]
        return taken

    def _encode_chunks(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks one after the other, with the offsets of each chunk."""
        tables = self._tables
        solid = np.append(np.flatnonzero(text != 32), len(text))
        word = np.minimum(solid[np.searchsorted(solid, starts)], ends)
        origin = np.where(text[starts] == 32, word - 1, starts)
        taken = self._relax(text, origin, ends)
        for chunk in np.flatnonzero(origin > starts).tolist():
            at, stop = int(starts[chunk]), int(origin[chunk])
            if taken[stop] == tables.blank:
                taken[stop] = -1
                stop += 1
            for length in self._blanks(stop - at):
                taken[at] = tables.blank_runs[length]
                at += length
        at = np.flatnonzero(taken != -1)
        ids = taken[at]
        sizes = np.where(ids == -2, CHARACTER_BYTES[text[at]], 1)
        place = np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids = np.repeat(ids, sizes)
        ids = np.where(ids == -2, tables.first_byte + text[place], ids)
        return ids, np.append(np.searchsorted(place, starts), len(ids))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), BLANK, " ")
        filled = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, offsets = text_bytes(filled)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        single = ~self._tables.crossed[data]
        cut = single.copy()
        cut[1:] |= single[:-1] | ((data[1:] == 32) & (data[:-1] != 32))
        cut &= (data & 0xC0) != 0x80
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, first, chunk = np.unique(self._hash(data, starts, ends), return_index=True, return_inverse=True)
        lengths = (ends - starts)[first]
        # One byte apart, so that no two chunks share a position.
        text, _ = gather(np.append(data, 0), np.stack([starts[first], ends[first] + 1], 1).ravel(), 2 * np.arange(len(first)))
        begins = np.cumsum(lengths + 1) - lengths - 1
        text[begins + lengths] = 0
        ids, bounds = self._encode_chunks(text, begins, begins + lengths)
        ids, counts = gather(ids, bounds, chunk)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        return ids, np.bincount(owner, counts, len(texts)).astype(np.int64)


class PieceDecoder:
    """Turns id lists back into texts."""

    def __init__(self, tables: PieceTables) -> None:
        self._offsets = np.cumsum([0, *map(len, tables.texts)])
        self._data = np.frombuffer(b"".join(tables.texts), np.uint8)

    def __call__(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        data, sizes = gather(self._data, self._offsets, ids)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        content = data.tobytes()
        texts = [content[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return pa.array([(t[1:] if t[:1] == b" " else t).decode("utf-8", "replace") for t in texts], pa.string())


def _encode_batches(tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = PieceEncoder(tables.value)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                ids, counts = encode(part.column("text"))
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    return run


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``doc_id, text``; null and empty texts have none.

    ``model_path`` is read where the job is submitted; tasks receive its tables.
    """
    tables = docs.sparkSession.sparkContext.broadcast(PieceTables.load(model_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encode_batches(tables), f"doc_id {kind}, token_ids array<int>")


def decode_texts(tokens: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``doc_id, token_ids``; broken UTF-8 becomes U+FFFD."""
    tables = tokens.sparkSession.sparkContext.broadcast(PieceTables.load(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = PieceDecoder(tables.value)
        for batch in batches:
            lists = pc.fill_null(batch.column("token_ids"), [])
            ids = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), decode(ids, counts)], ["doc_id", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_with_digest(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens`` and ``decoded_sha256``, the digest of the text the ids decode to.

    Encodes and decodes in one pass, so that each task holds one copy of the model's tables.
    """
    tables = docs.sparkSession.sparkContext.broadcast(PieceTables.load(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = PieceDecoder(tables.value)
        for batch in _encode_batches(tables)(batches):
            lists = batch.column("token_ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in decode(ids, counts).to_pylist()]
            columns = [batch.column("doc_id"), lists, pa.array(counts), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, token_ids array<int>, n_tokens long, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def tokenize_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, their number, and a digest of the text decoded from them."""
    return encode_with_digest(spark.read.parquet(f"{folder}/documents.parquet"), model_path or default_model())
