"""Packed sequences hold every token once, without padding or gaps."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cdrlens.llm import packing

CAPACITY = 1024


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


def check_pieces(pieces, lengths, capacity):
    """Each document's tokens lie in exactly one piece, and each sequence is filled from 0 on."""
    reached, sequences = {}, {}
    for document, start, length, sequence, offset in sorted(pieces):
        assert start == reached.get(document, 0)
        reached[document] = start + length
        sequences.setdefault(sequence, []).append((offset, length))
    assert reached == lengths
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_any_lengths_fill_their_sequences(seed):
    draw = np.random.default_rng(seed)
    lengths = draw.choice([1, 2, 3, 60, 600, 1023, 1024, 1025, 5000], size=draw.integers(1, 200))
    sequences = check_pieces(packing.pack(lengths, CAPACITY).tolist(), dict(enumerate(lengths.tolist())), CAPACITY)
    assert sum(sum(n for _, n in s) < CAPACITY for s in sequences.values()) <= 10


def test_costs_are_balanced():
    lengths = np.array([512] * 8 + [64] * 64)
    places = packing.pack(lengths, CAPACITY)
    cost = np.bincount(places[:, 3], weights=places[:, 2] ** 2)
    assert len(cost) == 8 and cost.max() == cost.min()


def test_few_documents_are_cut():
    places = packing.pack(np.random.default_rng(5).integers(20, 400, size=2000), CAPACITY)
    assert len(places) - 2000 < len(np.unique(places[:, 3]))


def test_pieces_of_odd_documents(spark, tokenizer):
    texts = ["", None, "one two three", "one two three", "it's <|endoftext|> É　x\n\n  y", " " * 300_000 + "x", "word " * 5000, "a" * 20_000]
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, sequence_id string")
    found = packing.pack_documents(docs.repartition(3), os.environ["TOKENIZER_DIR"], unit_tokens=2000)
    pieces = found.collect()
    ids = {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in enumerate(texts)}
    check_pieces([(p.doc_id, p.start, p.length, p.sequence_id, p.offset) for p in pieces], {k: len(x) for k, x in ids.items()}, CAPACITY)
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.doc_id][p.start : p.start + p.length]
        assert p.doc_tokens == len(ids[p.doc_id])
    whole = {r.sequence_id: r for r in packing.whole_sequences(found).collect()}
    for p in pieces:
        assert whole[p.sequence_id].ids[4 * p.offset : 4 * (p.offset + p.length)] == p.ids
    assert packing.pack_documents(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_every_document_of_a_folder(spark, data_dir, tokenizer):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = packing.packed_documents(spark, folder).collect()
    ids = {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in texts.items()}
    check_pieces([(p.doc_id, p.start, p.length, p.sequence_id, p.offset) for p in pieces], {k: len(x) for k, x in ids.items()}, CAPACITY)
    assert all(p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4").tobytes()) for p in pieces)
