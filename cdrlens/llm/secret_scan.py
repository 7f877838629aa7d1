"""Secrets in texts: fixed rules, and a small convolutional network for what rules miss.

Rules find assigned passwords and tokens, cloud access keys and long hexadecimal strings. Every
other long string is a candidate, words included: the network reads its characters with those
around it, a very long one in overlapping parts. It learns from the rules' own findings against the remaining candidates,
half of them with the surroundings of ordinary strings, so that it also knows a secret without
its label. A sample gives the weights to start from; groups of all examples then refine them side by side.
Its scores are calibrated on a quarter of all examples, never learned from, and the threshold is the
highest one that still finds the wanted share of the findings among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.components import kept_for_now
from cdrlens.llm.text_arrays import mix, runs, slices, text_bytes

KINDS = ("assign", "access", "hex", "model")
KEYWORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN_BYTES = np.zeros(256, bool)
TOKEN_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
MIN_CANDIDATE = 12
BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
STEP = INSIDE // 2


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every rule's findings; matches whose value is short are dropped."""
    found = []
    folded = text.lower()
    if any(word in folded for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


@dataclass(frozen=True)
class NetworkSettings:
    """``sample`` bounds the examples of each label that give the first weights.

    All examples then refine these, in groups of about ``group``, one pass at ``refining_rate``.
    """

    sample: int = 3000
    group: int = 20_000
    refining_rate: float = 0.001
    filters: int = 16
    span: int = 5
    passes: int = 12
    rate: float = 0.01
    recall: float = 0.95


def character_classes() -> np.ndarray:
    """One input channel per kind of character, as a table over bytes."""
    table = np.zeros((256, 10), np.float32)
    groups = [range(48, 58), range(97, 103), range(103, 123), range(65, 71), range(71, 91), b"+/=_-", b"\"'", b":=", b" \n\t"]
    for channel, group in enumerate(groups):
        table[list(group), channel] = 1
    table[table.sum(axis=1) == 0, 9] = 1
    table[0] = 0
    return table


class CharacterNetwork:
    """Convolution over characters, the strongest response of each filter, one output."""

    def __init__(self, settings: NetworkSettings) -> None:
        draw = np.random.default_rng(7)
        self._table = character_classes()
        self._span = settings.span
        channels = self._table.shape[1] + 1
        self.weights = [
            draw.normal(0, 0.3, (settings.span * channels, settings.filters)).astype(np.float32),
            np.zeros(settings.filters, np.float32),
            draw.normal(0, 0.3, settings.filters).astype(np.float32),
            np.zeros(1, np.float32),
        ]

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        """Neighbouring characters side by side; one more channel marks the candidate itself."""
        inside = np.zeros((*windows.shape, 1), np.float32)
        inside[:, BEFORE : BEFORE + INSIDE] = (windows[:, BEFORE : BEFORE + INSIDE, None] > 0)
        x = np.concatenate([self._table[windows], inside], axis=2)
        steps = windows.shape[1] - self._span + 1
        return np.concatenate([x[:, k : k + steps] for k in range(self._span)], axis=2)

    def forward(self, windows: np.ndarray):
        columns = self._columns(windows)
        response = np.maximum(columns @ self.weights[0] + self.weights[1], 0)
        peak = response.argmax(axis=1)
        top = np.take_along_axis(response, peak[:, None], axis=1)[:, 0]
        return columns, peak, top, top @ self.weights[2] + self.weights[3]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.forward(windows[k : k + 1024])[3] for k in range(0, len(windows), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, settings: NetworkSettings, importance: tuple[float, float] = (1, 1)) -> None:
        """``importance`` weighs the examples of label 0 and 1."""
        weight = np.where(labels == 1, importance[1], importance[0]).astype(np.float32)
        draw = np.random.default_rng(11)
        means, squares, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(settings.passes):
            for rows in np.array_split(draw.permutation(len(labels)), -(-len(labels) // 64)):
                columns, peak, top, logit = self.forward(windows[rows])
                error = (1 / (1 + np.exp(-logit)) - labels[rows]) * weight[rows] / len(rows)
                back = error[:, None] * self.weights[2] * (top > 0)
                seen = columns[np.arange(len(rows))[:, None], peak]
                slopes = [np.einsum("nfc,nf->cf", seen, back), back.sum(axis=0), top.T @ error, error.sum(keepdims=True)]
                step += 1
                for k, slope in enumerate(slopes):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                    self.weights[k] -= settings.rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)


def windows_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes before, in and after each string of up to ``INSIDE`` bytes in fixed places."""
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(WIDTH, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + INSIDE)[starts]
    rows[:, BEFORE:][np.arange(INSIDE) >= (ends - starts)[:, None]] = 0
    return np.concatenate([rows, np.lib.stride_tricks.sliding_window_view(padded, AFTER)[BEFORE + ends]], axis=1)


def parts_of(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String number, start and end of overlapping parts that together cover each string."""
    counts = 1 + np.maximum(0, -((INSIDE - ends + starts) // STEP))
    holder = np.repeat(np.arange(len(starts)), counts)
    number = np.arange(len(holder)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.minimum(starts[holder] + number * STEP, np.maximum(starts, ends - INSIDE)[holder])
    return holder, begin, np.minimum(begin + INSIDE, ends[holder])


def scan_slice(texts: pa.Array):
    """Rule findings per text; text number and code point span of every candidate, and whether a
    rule covers it; candidate number and window of every part, and whether a rule's finding lies in it."""
    data, offsets = text_bytes(texts)
    starts, ends, owner = runs(TOKEN_BYTES[data], offsets)
    chosen = ends - starts >= MIN_CANDIDATE
    starts, ends, owner = starts[chosen], ends[chosen], owner[chosen]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    first, last = chars[starts] - chars[offsets[owner]], chars[ends] - chars[offsets[owner]]
    rules = [rule_spans(text or "") for text in texts.to_pylist()]
    spans = np.array([(s, e) for found in rules for s, _, e in found], np.int64).reshape(-1, 2)
    spans += np.repeat(chars[offsets[:-1]], [len(found) for found in rules])[:, None]
    reach = np.concatenate([[-1], np.maximum.accumulate(spans[:, 1])])

    def meets_rule(begin: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
        """Whether a finding shares ``least`` characters with each range."""
        return reach[np.searchsorted(spans[:, 0], end - least, side="right")] >= begin + least

    covered = meets_rule(chars[starts], chars[ends], 1)
    holder, begin, end = parts_of(starts, ends)
    inside = meets_rule(chars[begin], chars[end], MIN_CANDIDATE)
    return rules, owner, first, last, covered, holder, windows_at(data, begin, end), inside


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with a rule's finding, and those of candidates that no rule touches."""
    for batch in batches:
        for part in slices(batch, "text"):
            *_, covered, holder, windows, inside = scan_slice(part.column("text"))
            used = inside | ~covered[holder]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.tobytes() for w in windows[used]], pa.binary()), pa.array(inside[used].astype(np.int32))], ["window", "label"]
            )


def _windows_and_labels(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The examples of a group, half of them with the surroundings of ordinary strings."""
    group = group.sort_values(["window", "label"])
    windows = np.frombuffer(b"".join(group["window"]), np.uint8).reshape(len(group), WIDTH).copy()
    labels = group["label"].to_numpy().astype(np.float32)
    bare = mix(np.arange(len(labels))) % np.uint64(2) == 0
    plain = windows[labels == 0]
    if len(plain):
        around = plain[(mix(np.arange(len(labels)) + 2_000_003) % np.uint64(len(plain))).astype(np.int64)]
        windows[bare, :BEFORE] = around[bare, :BEFORE]
        windows[bare, BEFORE + INSIDE :] = around[bare, BEFORE + INSIDE :]
    return windows, labels


def _trained(groups: GroupedData, network: CharacterNetwork, settings: NetworkSettings, importance: tuple[float, float] = (1, 1)) -> CharacterNetwork:
    """The network after every group went on training it by itself: the mean of their weights."""

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        own = CharacterNetwork(settings)
        own.weights = [w.copy() for w in network.weights]
        own.fit(*_windows_and_labels(group), settings, importance)
        flat = np.concatenate([w.ravel() for w in own.weights])
        return pd.DataFrame({"place": np.arange(len(flat)), "weight": flat})

    means = groups.applyInPandas(learn, "place int, weight double").groupBy("place").agg(F.avg("weight").alias("weight"))
    flat = np.array([r.weight for r in sorted(means.collect())], np.float32)
    parts = np.split(flat, np.cumsum([w.size for w in network.weights])[:-1])
    trained = CharacterNetwork(settings)
    trained.weights = [part.reshape(w.shape) for part, w in zip(parts, network.weights, strict=True)]
    return trained


def _calibrated(judged: DataFrame, recall: float) -> tuple[float, float, float]:
    """Slope and offset that turn ``logit`` into a probability, and the threshold for the wanted recall."""
    rows = judged.select(array_to_vector(F.array("logit")).alias("features"), "label", "importance")
    line = LogisticRegression(weightCol="importance", regParam=0.01).fit(rows)
    slope, offset = max(0.05, float(line.coefficients[0])), float(line.intercept)
    # Rounded down to hundredths, the logits of any number of findings have few distinct values.
    least = judged.where("label = 1").select(F.expr(f"percentile_disc({1 - recall:.6f}) WITHIN GROUP (ORDER BY floor(logit * 100) / 100)")).first()[0]
    return slope, offset, float(_score(least, slope, offset))


def _score(logit, slope: float, offset: float):
    return 1 / (1 + np.exp(-np.clip(slope * logit + offset, -30, 30)))


def fit_network(docs: DataFrame, settings: NetworkSettings) -> tuple[list[np.ndarray], float, float, float] | None:
    """Weights, calibration slope and offset, and threshold; nothing if a label has too few examples."""
    aside = F.pmod(F.xxhash64("window", F.lit("aside")), F.lit(4)) == 0
    found = docs.select("text").mapInArrow(_examples, "window binary, label int").distinct()
    with kept_for_now(found.withColumn("aside", aside)) as examples:
        counts = {(r.aside, r.label): r["count"] for r in examples.groupBy("aside", "label").count().collect()}
        if len(counts) < 4:
            return None
        # Both labels weigh the same in all, however rare findings are.
        importance = tuple(sum(counts.values()) / 2 / (counts[False, k] + counts[True, k]) for k in (0, 1))
        part = F.pmod(F.xxhash64("window", F.lit("part")), F.lit(1 + sum(counts.values()) // settings.group))
        learned = examples.where("not aside")
        first = [learned.where(F.col("label") == k).orderBy(F.xxhash64("window"), "window").limit(settings.sample) for k in (0, 1)]
        network = _trained(first[0].union(first[1]).groupBy(), CharacterNetwork(settings), settings)
        refining = replace(settings, passes=1, rate=settings.refining_rate)
        network = _trained(learned.groupBy(part.alias("part")), network, refining, importance)

        def judge(group: pd.DataFrame) -> pd.DataFrame:
            windows, labels = _windows_and_labels(group)
            return pd.DataFrame({"logit": network.logits(windows), "label": labels, "importance": np.where(labels == 1, importance[1], importance[0])})

        judged = examples.where("aside").groupBy(part.alias("part")).applyInPandas(judge, "logit double, label double, importance double")
        with kept_for_now(judged) as judged:
            return network.weights, *_calibrated(judged, settings.recall)


def find_secrets(docs: DataFrame, settings: NetworkSettings | None = None) -> DataFrame:
    """``doc_id`` and ``found``, the list of ``kind, start, end`` of each row of ``doc_id, text``.

    Positions count code points, the end is exclusive. Findings of the network do not overlap
    those of the rules. Null and empty texts have none; without any finding by rule there is
    nothing to learn from, and only rules apply.
    """
    settings = settings or NetworkSettings()
    model = docs.sparkSession.sparkContext.broadcast(fit_network(docs, settings))
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = CharacterNetwork(settings)
        if model.value:
            network.weights, slope, offset, threshold = model.value
        for batch in batches:
            for part in slices(batch, "text"):
                spans, owner, first, last, covered, holder, windows, _ = scan_slice(part.column("text"))
                if model.value and len(owner):
                    # A long candidate counts as its most suspicious part.
                    logit = np.maximum.reduceat(network.logits(windows), np.searchsorted(holder, np.arange(len(owner))))
                    score = _score(logit, slope, offset)
                    for k in np.flatnonzero((score >= threshold) & ~covered).tolist():
                        spans[owner[k]].append((int(first[k]), 3, int(last[k])))
                found = [[dict(zip(("start", "kind", "end"), s, strict=True)) for s in sorted(each)] for each in spans]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, found array<struct<start:int,kind:int,end:int>>")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by rule, a digest of the rules' spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter("found", _of_kind(k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    rules = F.filter("found", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(joined(rules), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def _of_kind(number: int):
    return lambda span: span["kind"] == number
