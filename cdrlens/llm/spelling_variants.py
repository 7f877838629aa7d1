"""Spelling variants: rare words one letter away from a far more frequent word.

One edit changes the letter counts of a word by a squared distance of at most two, so products of
letter-count matrices find all candidates of a block of words at once; only these are compared
letter by letter. Comparing all words of neighbouring lengths would take quadratic time. But one
edit also leaves either the first or the second half of the shorter word as it is, so words are
compared only with those that share such a half.

A block that many words share is cut into parts, and every two parts are one task's work. Tasks
return what they found for each word, not the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlens.llm.components import keep

LETTERS = r"[A-Za-zÀ-ÿ]+"
COUNTED = 32
WORDS_PER_BLOCK = 4096
PART_WORDS = 2048
PRODUCT_CELLS = 4_000_000

FOUND = "word string, n_near long, form_n long, form string"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in ``doc_id, text``; a null text has none."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row of zero-padded code points.

    Accented letters share a few columns with others, which can only make distances smaller.
    """
    counts = np.zeros((len(codes), COUNTED), np.float32)
    for column in codes.T:
        rows = np.flatnonzero(column)
        counts[rows, column[rows] % COUNTED] += 1
    return counts


def one_edit(short: np.ndarray, long: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of words: whether one letter was put in or replaced, and how many first letters agree.

    ``short`` words have ``size`` letters, ``long`` ones as many or one more, zero-padded.
    """
    extra = (long[:, size] != 0).astype(np.int64)
    same = short[:, :size] == long[:, :size]
    ahead = np.where(same.all(axis=1), size, np.argmin(same, axis=1))
    ends = np.take_along_axis(long, np.arange(size)[None, :] + extra[:, None], axis=1)
    same = (short[:, :size] == ends)[:, ::-1]
    behind = np.where(same.all(axis=1), size, np.argmin(same, axis=1))
    return np.where(extra == 1, ahead + behind >= size, ahead + behind == size - 1), ahead


def near_words(words: list[str], n: np.ndarray, part: np.ndarray | None, size: int, first_half: bool) -> pa.Table:
    """What a block's words find in each other: near words, and the most frequent of them.

    The block holds words of ``size`` letters and of one more, dealt by their first or second half.
    Pairs whose first half agrees count in the block of that half, all others in the other one. If
    ``part`` is given, only pairs of words from different parts count.
    """
    codes = np.array(words, dtype=f"U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    counts = letter_counts(codes)
    squares = (counts**2).sum(axis=1)
    short = np.flatnonzero(codes[:, size] == 0)
    found_a, found_b = [], []
    step = max(1, PRODUCT_CELLS // len(words))
    for start in range(0, len(short), step):
        rows = short[start : start + step]
        distances = squares[rows][:, None] + squares[None, :] - 2 * counts[rows] @ counts.T
        a, b = np.nonzero(distances < 2.5)
        a = rows[a]
        # Two words of one length meet twice here; a longer word meets a shorter one once.
        once = (codes[b, size] != 0) | (a < b)
        if part is not None:
            once &= part[a] != part[b]
        a, b = a[once], b[once]
        for cut in range(0, len(a), max(1, PRODUCT_CELLS // size)):
            x, y = a[cut : cut + max(1, PRODUCT_CELLS // size)], b[cut : cut + max(1, PRODUCT_CELLS // size)]
            good, ahead = one_edit(codes[x], codes[y], size)
            good &= (ahead >= size // 2) == first_half
            found_a.append(x[good])
            found_b.append(y[good])
    a = np.concatenate([*found_a, *found_b]) if found_a else np.zeros(0, np.int64)
    b = np.concatenate([*found_b, *found_a]) if found_a else np.zeros(0, np.int64)
    # The most frequent near word first, then the first in code-point order.
    place = np.empty(len(words), np.int64)
    place[np.lexsort((np.array(words), -n))] = np.arange(len(words))
    order = np.lexsort((place[b], a))
    a, b = a[order], b[order]
    word, first, near = np.unique(a, return_index=True, return_counts=True)
    texts = pa.array(words, pa.string())
    best = b[first]
    return pa.table({"word": texts.take(pa.array(word)), "n_near": near, "form_n": n[best], "form": texts.take(pa.array(best))})


def _search_block(table: pa.Table) -> pa.Table:
    size, first_half, i, j = (table[name][0].as_py() for name in ("size", "first_half", "i", "j"))
    part = table["part"].to_numpy() if i != j else None
    return near_words(table["word"].to_pylist(), table["n"].to_numpy(), part, size, first_half)


def _blocks(words: DataFrame) -> DataFrame:
    """Words in the blocks of their halves, as the shorter and as the longer word of a pair.

    Every length has as many blocks; each gets the words of two lengths, a few hundred as a rule.
    """
    blocks = F.lit(1 + words.count() // WORDS_PER_BLOCK)
    length = F.length("word")
    placed = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    second = F.substring("word", length - F.col("size") + half + 1, F.col("size") - half)
    halves = F.array(
        F.struct(F.lit(True).alias("first_half"), F.substring("word", F.lit(1), half).alias("text")),
        F.struct(F.lit(False).alias("first_half"), second.alias("text")),
    )
    return placed.withColumn("half", F.explode(halves)).select(
        "word", "n", "size", "half.first_half", F.pmod(F.xxhash64("half.text"), blocks).alias("block")
    )


def near_word_counts(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` of the words of ``word, n`` with a word one edit away.

    ``form`` is the most frequent such word, the first in code-point order of several, and
    ``form_n`` its count. ``word`` must be unique and not empty.
    """
    placed = _blocks(words)
    key = ["size", "first_half", "block"]
    # A block needs two words, and not only longer ones.
    sizes = (
        placed.groupBy(*key)
        .agg(F.count("*").alias("held"), F.min(F.length("word")).alias("shortest"))
        .where((F.col("held") > 1) & (F.col("shortest") == F.col("size")))
        .select(*key, F.ceil(F.col("held") / PART_WORDS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = (
        placed.join(sizes, key)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .select(*key, "i", "j", "part", "word", "n")
    )
    # The rows are small and the work on them is not, so they keep all partitions of a shuffle.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, *key, "i", "j")
    found = dealt.groupBy(*key, "i", "j").applyInArrow(_search_block, FOUND)
    best = F.min_by(F.struct("form_n", "form"), F.struct(-F.col("form_n"), F.col("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every distinct word of ``word`` (one row per occurrence) with the form it is a variant of.

    Words of at least ``min_letters`` code points and ``min_count`` occurrences are compared. Two
    are near if one letter put in, left out or replaced turns one into the other. ``form`` is the
    near word with most occurrences, if they are at least ``ratio`` times the word's own, else
    null; ``form_n`` is its count. ``root`` follows forms to the last one, or is the word itself.
    ``n`` counts occurrences and ``n_near`` near words. Null words are left out, other columns are
    ignored, and an empty table gives no rows.
    """
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    counted = keep(counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    near = near_word_counts(counted)
    frequent = F.col("form_n") >= ratio * F.col("n")
    rows = keep(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form")).alias("form"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        )
    )
    return rows.join(last_forms(rows.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the way along ``word, form``; each round doubles the steps taken."""
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = keep(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        ways = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return ways
