"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are hashed into groups, and the number of a document's shingles in each group makes
it a point. A tree of boxes over the points finds pairs that can be similar: two documents
share at most the sum, over the groups, of the smaller count. Surviving pairs are compared
shingle by shingle.

The points are first dealt into cells so that many tasks can share the work. Two similar
documents differ in few shingles; with more groups than that, at least one group holds the same
shingles in both, and its content names a cell that both are in. Each cell's members are first
compared with one of them by their points. What the two share in all their cells often proves them
similar; if not, their shingles are compared. Only cells that still hold unconnected documents are
searched further: small ones for pairs of near points, since one long document may lie in hundreds
of them and its shingles should travel once for each pair; large ones with the tree and the
shingles at hand, which keeps the number of pairs down. Equal shingle sets count as one document
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.components import connected_components, keep, kept_for_now
from cdrlens.llm.text_arrays import (
    RunHasher,
    blank_table,
    gather,
    lower_table,
    mix,
    runs,
    shingles,
    slices,
    text_bytes,
)

COUNT_GROUPS = 64
LEAF = 32
SMALL_CELL = 64
BLOCK = 4096
BLOCK_SHINGLES = 8_000_000
PAIR_SHINGLES = 2_000_000
# The low bits of a cell key: its size band, and how many shingles name it.
BAND_BITS = 7
HELD_BITS = 12


def size_bands() -> np.ndarray:
    """Largest set size of each band; a band's sizes differ by a quarter at most."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 5 // 4))
    return np.array(tops)


class ShingleSets:
    """Distinct shingle hashes of all texts of a batch slice."""

    def __init__(self, words: int) -> None:
        self._words = words
        self._hash = RunHasher()
        self._lower = lower_table()
        self._blank = blank_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text numbers, shingles, and the set sizes."""
        data, offsets = text_bytes(texts)
        data = self._lower[data]
        starts, ends, owner = runs(~self._blank[data], offsets)
        owner, values = shingles(self._hash(data, starts, ends), owner, len(texts), self._words)
        return owner, values, np.bincount(owner, minlength=len(texts))


def set_names(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """One 64-bit name per shingle set, the same for equal sets."""
    sums = np.zeros(count, np.uint64)
    np.add.at(sums, owner, mix(values + np.uint64(1)))
    return mix(sums).view(np.int64)


def set_points(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """How many shingles each set has in each group, one row per set."""
    place = owner * COUNT_GROUPS + (values % np.uint64(COUNT_GROUPS)).astype(np.int64)
    return np.bincount(place, minlength=count * COUNT_GROUPS).astype(np.uint32).reshape(count, COUNT_GROUPS)


def near_points(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed minima of two sets' counts reach the overlap that similarity needs, for each row."""
    total = left.sum(axis=1, dtype=np.int64) + right.sum(axis=1, dtype=np.int64)
    return (100 + percent) * np.minimum(left, right).sum(axis=1, dtype=np.int64) >= percent * total


def cells(owner: np.ndarray, values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and cell keys; texts of ``percent`` or more similarity share a cell.

    A key is a hash of a group's shingles, with the size band and their number in its low bits.
    """
    tops = size_bands()
    upper = np.searchsorted(tops, sizes)
    lower = np.searchsorted(tops, -(-sizes * percent // 100))
    texts, keys = [], []
    for step in range(int((upper - lower).max(initial=0)) + 1):
        band = lower + step
        used = (band <= upper) & (sizes > 0)
        differ = tops[band] * (100 - percent) // percent
        groups = np.where(used, differ + differ // 7 + 1, 0)
        ends = np.cumsum(groups)
        mine = used[owner]
        text, value = owner[mine], values[mine]
        slot = (ends - groups)[text] + (value >> np.uint64(20)).astype(np.int64) % groups[text]
        counts = np.bincount(slot, minlength=int(ends[-1]) if len(ends) else 0)
        sums = np.zeros(len(counts), np.uint64)
        np.add.at(sums, slot, mix(value))
        holder = np.repeat(np.arange(len(sizes)), groups)
        number = np.arange(len(counts)) - (ends - groups)[holder]
        # Empty groups only help texts with too few others to be sure of a common one.
        filled = np.bincount(holder[counts > 0], minlength=len(sizes))
        kept = (counts > 0) | (filled <= differ)[holder]
        label = (band[holder].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64)
        texts.append(holder[kept])
        known = band[holder] << HELD_BITS | np.minimum(counts, (1 << HELD_BITS) - 1)
        name = mix(sums + mix(label)) >> np.uint64(BAND_BITS + HELD_BITS) << np.uint64(BAND_BITS + HELD_BITS)
        keys.append((name | known.astype(np.uint64))[kept])
    return np.concatenate(texts), np.concatenate(keys).view(np.int64)


def _name_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(words)
        for batch in batches:
            for part in slices(batch, "text"):
                owner, values, sizes = sets(part.column("text"))
                names = pa.array(set_names(owner, values, part.num_rows), mask=sizes == 0)
                points = pa.array([row.tobytes() for row in set_points(owner, values, part.num_rows)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), names, points], ["doc_id", "size", "name", "point"])

    return run


def _cell_batches(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(words)
        for batch in batches:
            for part in slices(batch, "text"):
                owner, values, sizes = sets(part.column("text"))
                text, keys = cells(owner, values, sizes, percent)
                names = set_names(owner, values, part.num_rows)[text]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names)], ["cell", "name"])

    return run


def _shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell and name: the members of cells with two names or more, with the first one."""
    held = (None, None, False)  # last cell, its first name, whether that one was written
    last = None
    for batch in batches:
        cell = batch.column("cell").to_numpy(zero_copy_only=False)
        name = batch.column("name").to_numpy(zero_copy_only=False)
        if not len(cell):
            continue
        fresh = np.concatenate([[(cell[0], name[0]) != last], (cell[1:] != cell[:-1]) | (name[1:] != name[:-1])])
        last = (cell[-1], name[-1])
        cell, name = cell[fresh], name[fresh]
        if not len(cell):
            continue
        goes_on = cell[0] == held[0]
        opens = np.concatenate([[not goes_on], cell[1:] != cell[:-1]])
        number = np.cumsum(opens) - (0 if goes_on else 1)
        firsts = np.concatenate([[held[1]] if goes_on else [], name[opens]]).astype(np.int64)
        lead = firsts[number]
        follows = ~opens
        shared = np.zeros(len(firsts), bool)
        shared[number[follows]] = True
        rows = follows | (opens & shared[number])
        out_cell, out_lead, out_name = cell[rows], lead[rows], name[rows]
        if goes_on and shared[0] and not held[2]:
            out_cell, out_lead, out_name = (np.append(x, y) for x, y in ((out_cell, held[0]), (out_lead, held[1]), (out_name, held[1])))
        written = bool(shared[-1]) or (goes_on and len(firsts) == 1 and held[2])
        held = (cell[-1], lead[-1], written)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (out_cell, out_lead, out_name)], ["cell", "lead", "name"]
        )


def _set_batches(words: int, kind: type):
    """The shingles of each set, as numbers of the given kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(words)
        for batch in batches:
            for part in slices(batch, "text"):
                owner, values, sizes = sets(part.column("text"))
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                found = pa.array([values[a:b].astype(kind).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("name"), found], ["name", "shingles"])

    return run


def _judge_pairs(percent: int):
    """Drop pairs whose points are too far apart; mark those that share enough in their cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint32).reshape(-1, COUNT_GROUPS)
                for side in ("left", "right")
            )
            near = near_points(left, right, percent)
            total = left.sum(axis=1, dtype=np.int64) + right.sum(axis=1, dtype=np.int64)
            sure = (100 + percent) * batch.column("common").to_numpy() >= percent * total
            found = [batch.column("a"), batch.column("b"), pa.array(sure)]
            yield pa.RecordBatch.from_arrays(found, ["a", "b", "sure"]).filter(pa.array(near))

    return run


def _compare(percent: int):
    """The pairs whose shingle sets are similar enough."""

    def similar(a: list[bytes], b: list[bytes]) -> np.ndarray:
        size_a, size_b = (np.array([len(x) // 8 for x in side]) for side in (a, b))
        pair = np.concatenate([np.repeat(np.arange(len(a)), size_a), np.repeat(np.arange(len(b)), size_b)])
        order = np.lexsort((np.frombuffer(b"".join([*a, *b]), np.uint64), pair))
        value, pair = np.frombuffer(b"".join([*a, *b]), np.uint64)[order], pair[order]
        same = (value[1:] == value[:-1]) & (pair[1:] == pair[:-1])
        common = np.bincount(pair[1:][same], minlength=len(a))
        return 100 * common >= percent * (size_a + size_b - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left").to_pylist(), batch.column("right").to_pylist()
            ends = np.cumsum([len(x) + len(y) for x, y in zip(left, right, strict=True)]) // (8 * PAIR_SHINGLES)
            good = [similar(left[p[0] : p[-1] + 1], right[p[0] : p[-1] + 1]) for p in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends)) + 1) if len(p)]
            if good:
                rows = pa.array(np.flatnonzero(np.concatenate(good)))
                yield pa.RecordBatch.from_arrays([batch.column("a").take(rows), batch.column("b").take(rows)], ["a", "b"])

    return run


def box_tree_pairs(values: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs that connect sets of different ``groups``, judged by 32-bit shingles.

    ``values`` holds the sets one after the other. Their points are packed into boxes by size
    and first coordinates; a pair of boxes is opened only if the summed minima of their largest
    counts reach the overlap that similarity needs, and so for pairs of points. Cut shingles
    can only make an overlap larger, so no similar pair is lost. A found pair makes one group of
    two, which are not compared again; pairs so close to the limit that the cut may have
    decided are returned without that.
    """
    groups = groups.copy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    points = np.bincount(owner * COUNT_GROUPS + values % COUNT_GROUPS, minlength=len(sizes) * COUNT_GROUPS)
    points = points.astype(np.int32).reshape(len(sizes), -1)
    distinct, number = np.unique(values, return_inverse=True)
    present = np.zeros(len(distinct), bool)
    order = np.lexsort((points[:, 1], points[:, 0], sizes))
    leaves = np.array_split(order, -(-len(order) // LEAF))
    highest = np.stack([points[leaf].max(axis=0) for leaf in leaves])
    smallest = np.array([sizes[leaf].min() for leaf in leaves])
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, leaf in enumerate(leaves):
        bound = np.minimum(highest[k], highest[k:]).sum(axis=1)
        near = np.flatnonzero((100 + percent) * bound >= percent * (smallest[k] + smallest[k:])) + k
        others = np.concatenate([leaves[i] for i in near]) if len(near) else near
        for row in leaf:
            rest = others[groups[others] != groups[row]]
            needed = percent * (sizes[row] + sizes[rest])
            rest = rest[(100 + percent) * np.minimum(points[row], points[rest]).sum(axis=1) >= needed]
            if len(rest):
                own = number[ends[row] : ends[row + 1]]
                present[own] = True
                theirs, counts = gather(number, ends, rest)
                overlap = np.add.reduceat(present[theirs].astype(np.int64), np.cumsum(counts) - counts)
                present[own] = False
                needed = percent * (sizes[row] + sizes[rest])
                doubt = 1 + (sizes[row] * sizes[rest] >> 29)
                sure = (100 + percent) * (overlap - doubt) >= needed
                joined, first = np.unique(groups[rest[sure]], return_index=True)
                rest = np.concatenate([rest[sure][first], rest[~sure & ((100 + percent) * overlap >= needed)]])
                groups[np.isin(groups, joined)] = groups[row]
            found_a.append(np.full(len(rest), row))
            found_b.append(rest)
    return np.concatenate(found_a), np.concatenate(found_b)


def _search_cells(percent: int):
    def search(table):
        names, sets = table["name"].to_numpy(), table["shingles"].to_pylist()
        sizes = np.array([len(one) // 4 for one in sets])
        values = np.frombuffer(b"".join(sets), np.uint32).astype(np.int64)
        a, b = box_tree_pairs(values, sizes, table["root"].to_numpy(), percent)
        pairs = np.unique(np.stack([np.minimum(names[a], names[b]), np.maximum(names[a], names[b])], 1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return search


def _search_small_cells(percent: int):
    """The pairs of a small cell with near points that are not connected yet."""

    def search(table):
        names, roots = table["name"].to_numpy(), table["root"].to_numpy()
        points = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint32).reshape(-1, COUNT_GROUPS)
        a, b = np.nonzero((roots[:, None] != roots[None, :]) & (names[:, None] < names[None, :]))
        near = near_points(points[a], points[b], percent)
        return pa.table({"a": names[a[near]], "b": names[b[near]]})

    return search


class Corpus:
    """The distinct shingle sets of a table of documents, and ways to compare them."""

    def __init__(self, docs: DataFrame, words: int, percent: int) -> None:
        self._docs, self._words, self._percent = docs, words, percent
        self.named = keep(docs.mapInArrow(_name_batches(words), "doc_id long, size long, name long, point binary"))
        same = self.named.where("name is not null").groupBy("name")
        self.unique = keep(same.agg(F.min("doc_id").alias("first"), F.first("point").alias("point")))

    def members(self) -> DataFrame:
        """``cell, lead, name`` of every cell with two sets or more; ``lead`` is one of them."""
        placed = self._docs.select("text").mapInArrow(_cell_batches(self._words, self._percent), "cell long, name long")
        placed = placed.repartition("cell").sortWithinPartitions("cell", "name")
        return placed.mapInArrow(_shared_cells, "cell long, lead long, name long")

    def shingles(self, names: DataFrame, kind: type = np.uint64) -> DataFrame:
        """``name, shingles`` of the given sets, as numbers of ``kind``. The ids are written first, so Spark knows their size
        and broadcasts them if they are few; then no text is shuffled."""
        wanted = keep(names.distinct().join(self.unique, "name").select("name", F.col("first").alias("doc_id")))
        return self._docs.join(wanted, "doc_id").select("name", "text").mapInArrow(_set_batches(self._words, kind), "name long, shingles binary")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of a kept table whose shingle sets are similar enough."""
        with kept_for_now(self.shingles(pairs.select(F.explode(F.array("a", "b")).alias("name")))) as sets:
            right = sets.select(F.col("name").alias("b"), F.col("shingles").alias("right"))
            left = sets.select(F.col("name").alias("a"), F.col("shingles").alias("left"))
            both = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
            return keep(both.mapInArrow(_compare(self._percent), "a long, b long"))

    def lead_links(self, members: DataFrame) -> DataFrame:
        """Links between each cell's lead and its other members."""
        held, band = F.col("cell").bitwiseAND((1 << HELD_BITS) - 1), F.shiftright("cell", HELD_BITS).bitwiseAND((1 << BAND_BITS) - 1)
        shared = members.where("lead <> name").groupBy(F.col("lead").alias("a"), F.col("name").alias("b"), band.alias("band"))
        pairs = shared.agg(F.sum(held).alias("common")).groupBy("a", "b").agg(F.max("common").alias("common"))
        right = self.unique.select(F.col("name").alias("b"), F.col("point").alias("right"))
        left = self.unique.select(F.col("name").alias("a"), F.col("point").alias("left"))
        pointed = pairs.join(right, "b").join(left, "a").select("a", "b", "common", "left", "right")
        judged = keep(pointed.mapInArrow(_judge_pairs(self._percent), "a long, b long, sure boolean"))
        return judged.where("sure").select("a", "b").union(self.verified(judged.where("not sure").select("a", "b")))

    def open_links(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Links among the cell members that ``roots`` does not connect yet."""
        placed = members.join(roots, members["name"] == roots["node"], "left").select("cell", "name", F.coalesce("root", "name").alias("root"))
        mixed = placed.groupBy("cell").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("name")).alias("who")
        )
        # Cells with the same members are searched once; large ones in pairs of blocks.
        mixed = mixed.where("low <> high").groupBy("who", "low", "high", "n").agg(F.min("cell").alias("cell"))
        mixed = keep(mixed)
        small = placed.join(mixed.where(F.col("n") <= SMALL_CELL).select("cell"), "cell").join(self.unique.select("name", "point"), "name")
        near = small.groupBy("cell").applyInArrow(_search_small_cells(self._percent), "a long, b long")

        tops = F.array(*[F.lit(int(top)) for top in size_bands()])
        band = F.shiftright("cell", HELD_BITS).bitwiseAND((1 << BAND_BITS) - 1).cast("int")
        blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("n") * F.get(tops, band) / BLOCK_SHINGLES))
        large = mixed.where(F.col("n") > SMALL_CELL).select("cell", F.least(blocks, "n").cast("int").alias("blocks"))
        dealt = keep(
            placed.join(large, "cell")
            .withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "name", "root")
        )
        with kept_for_now(self.shingles(dealt.select("name"), np.uint32)) as sets:
            found = dealt.join(sets, "name").groupBy("cell", "i", "j").applyInArrow(_search_cells(self._percent), "a long, b long")
            pairs = keep(near.union(found).distinct())
        return self.verified(pairs)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``doc_id, text``.

    Documents are linked if their sets of distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest id reachable
    over links. Words are parted by ASCII blanks, A-Z is lower-cased; a text with fewer words is
    one shingle. Null and blank texts have no shingles and no links. Ids must be unique.
    """
    corpus = Corpus(docs.select(F.col("doc_id").cast("long"), "text"), words, percent)
    with kept_for_now(corpus.members()) as members:
        links = corpus.lead_links(members)
        more = corpus.open_links(members, connected_components(links))
    roots = connected_components(links.union(more))
    placed = corpus.unique.join(roots, corpus.unique["name"] == roots["node"], "left").select("name", "first", F.coalesce("root", "name").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("smallest"))
    component = placed.join(smallest, "root").select("name", "smallest")
    return corpus.named.join(component, "name", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on three-word shingles at nine tenths similarity."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
