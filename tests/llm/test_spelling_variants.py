"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from cdrlens.llm import spelling_variants as spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words, min_letters, min_count, ratio):
    n = {w: k for w, k in Counter(words).items() if w is not None and len(w) >= min_letters and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def made_up_words(seed, letters="abé", count=4000):
    """Short alphabets make many near words; some words are frequent and some very long."""
    draw = random.Random(seed)
    stems = ["".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(60)] + ["ab" * 400]
    words = []
    for _ in range(count):
        word = list(stems[min(int(draw.expovariate(0.1)), len(stems) - 1)])
        while draw.random() < 0.3:
            at = draw.randrange(len(word))
            word[at : at + draw.randint(0, 1)] = draw.choice(letters) * draw.randint(0, 1)
        words.append("".join(word))
    return [*words, None, "x"]


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_a_full_comparison(spark, seed):
    words = made_up_words(seed)
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), 5, 2, 3)
    assert {r.word: tuple(r)[1:] for r in found.collect()} == expected(words, 5, 2, 3)


def test_blocks_in_parts_find_the_same(spark, monkeypatch):
    words = Counter(w for w in made_up_words(3) if w)
    table = spark.createDataFrame(list(words.items()), "word string, n long").where("length(word) > 3")
    whole = sorted(spelling.near_word_counts(table).collect())
    monkeypatch.setattr(spelling, "PART_WORDS", 7)
    assert sorted(spelling.near_word_counts(table).collect()) == whole


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Aé-ÉB x1y"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(spelling.document_words(docs).collect()) == [(1, "aé"), (1, "x"), (1, "y"), (1, "Éb")]
    assert spelling.spelling_variants(docs.limit(0).select(docs.text.alias("word"))).count() == 0


def test_words_of_a_folder(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    words = []
    for row in docs.collect():
        words += re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
    found = spelling.spelling_variants(spelling.document_words(docs)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(words, 7, 2, 10)
