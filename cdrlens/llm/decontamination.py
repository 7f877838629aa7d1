"""Removal of benchmark passages from training documents, with SQL functions only.

Benchmark texts are cut into windows of ten words. A bitmap of hashes of every third word travels
with the query, so the scan of a document tests each of its own windows in place. Only windows
the bitmap knows are compared word by word, in a join with the benchmark's windows, which is a
broadcast join as long as they are few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters and digits after lower-casing A-Z; every character beyond ASCII is part of a word.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same words before lower-casing, each with what follows it up to the next word.
WORD_AND_REST = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
WINDOW = 10
BITMAP_BITS = 20
MAX_BROADCAST_WINDOWS = 500_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside other lambdas."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Lower-cased words of a text; null has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))


def _sample_bit(hashes: Column, start: Column, length: int) -> Column:
    """Bitmap position of a window, from every third of its word hashes."""
    return F.pmod(F.xxhash64(*[F.get(hashes, start + k) for k in range(0, length, 3)]), F.lit(1 << BITMAP_BITS))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each different window with its length, hash bit and the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where("size(w) > 0")
    length = F.least(F.size("w"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    cut = items.select("item", "w", length.alias("length"), F.explode(starts).alias("at"))
    window = F.slice("w", F.col("at"), F.col("length"))
    sampled = F.coalesce(*[F.when(F.col("length") == n, _sample_bit(F.transform(window, lambda word: F.xxhash64(word)), F.lit(0), n)) for n in range(1, WINDOW + 1)])
    return (
        cut.select("item", "length", F.array_join(window, " ").alias("window"), sampled.alias("bit"))
        .groupBy("window", "length", "bit")
        .agg(F.collect_set("item").alias("items"))
    )


def _window_test(windows: DataFrame) -> tuple[Callable[[Column], Column], list[int]]:
    """A test of bits against the windows' bitmap, and the window lengths in use."""
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    parts = (
        windows.groupBy(F.floor(F.col("bit") / 32).alias("part"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 32).cast("int"))).alias("bits"))
        .collect()
    )
    bitmap = [0] * (1 << (BITMAP_BITS - 5))
    for row in parts:
        bitmap[row.part] = row.bits
    # One constant of a fixed size, whatever the size of the benchmark.
    table = F.split(F.lit(",".join(map(str, bitmap))), ",").cast("array<long>")

    def known(bit: Column) -> Column:
        return _let(bit, lambda b: F.getbit(F.get(table, F.shiftright(b, 5).cast("int")), (b % 32).cast("int")) == 1)

    return known, lengths


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: ``n_words``, the ``hit`` word positions (from 0) and the ``items`` found.

    ``row`` tells rows with the same id apart. An item of fewer than ten words is one window;
    null and empty texts have no words on either side.
    """
    windows = benchmark_windows(benchmark).persist()
    known, lengths = _window_test(windows)

    def search(found: Column, hashes: Column, length: int) -> Column:
        """Start and text of the windows of one length that the bitmap knows."""
        starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(1), F.size(hashes) - length + 1))
        suspected = F.filter(starts, lambda at: known(_sample_bit(hashes, at - 1, length)))
        cut = F.transform(suspected, lambda at: F.struct(at.alias("at"), F.array_join(F.slice(found, at, F.lit(length)), " ").alias("window")))
        return F.coalesce(cut, F.array().cast("array<struct<at:int,window:string>>"))

    def scan(found: Column) -> Column:
        hits = _let(
            F.transform(found, lambda word: F.xxhash64(word)),
            lambda hashes: F.flatten(F.array(*[search(found, hashes, length) for length in lengths or [WINDOW]])),
        )
        return F.struct(F.size(found).cast("long").alias("n_words"), hits.alias("at"))

    scanned = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _let(words(F.col("text")), scan).alias("m"))
    suspects = scanned.select("doc_id", "row", "m.n_words", F.explode_outer("m.at").alias("s"))
    few = windows.count() <= MAX_BROADCAST_WINDOWS
    exact = windows.select("window", "length", "items")
    verified = suspects.select("doc_id", "row", "n_words", "s.at", "s.window").join(F.broadcast(exact) if few else exact, "window", "left")
    spans = F.when(F.col("items").isNotNull(), F.sequence(F.col("at") - 1, F.col("at") + F.col("length") - 2))
    return verified.groupBy("doc_id", "row", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_list(spans))).alias("hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id has no text with a benchmark window; a null id always stays."""
    hit = benchmark_hits(docs, benchmark).where(F.size("hit") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words of benchmark windows cut out, each with what follows it up to the next word.

    Ids must be unique for this; texts without a hit are returned as they are.
    """
    hits = benchmark_hits(docs, benchmark).where(F.size("hit") > 0).select(F.col("doc_id").alias("_doc"), F.col("hit").alias("_hit"))
    parts = F.regexp_extract_all("text", F.lit(WORD_AND_REST), F.lit(0))
    kept = F.filter(parts, lambda part, at: ~F.array_contains("_hit", at))
    opening = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    clean = F.when(F.col("_hit").isNull(), F.col("text")).otherwise(F.concat(opening, F.array_join(kept, "")))
    return docs.join(hits, docs["doc_id"] == hits["_doc"], "left").select(
        *[clean.alias("text") if name == "text" else docs[name] for name in docs.columns]
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items it repeats."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmark_hits(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
