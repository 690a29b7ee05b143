"""Quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features stand for a Gaussian kernel over the statistics, which makes the regression
linear.  Its normal equations are sums over documents: every partition adds up its own, and only
matrices of a fixed size meet.  Two halves of the labelled rows are summed apart, so each half is also
scored by the fit to the other; isotonic regression on these scores turns any score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrow_text import FOLD, slices, span_hashes, text_buffers, words
from starmart.llm.storage import read_table, stored

#: Shares of a text's bytes counted by class.
BYTE_CLASSES = {
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digits": range(ord("0"), ord("9") + 1),
    "breaks": (0x0A,),
    "spaces": (0x09, 0x0B, 0x0C, 0x0D, 0x20),
    "sentence marks": b".,;:?'\"()-",
    "exclamations": b"!",
    "symbols": b"#*$%&|<>=_~^+/\\@{}[]`",
    "beyond ASCII": range(0x80, 0x100),
}
STATISTICS = len(BYTE_CLASSES) + 6

FEATURES = 160
#: Width of the kernel in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1e-2
#: Scores are counted in this many bins before calibration.
BINS = 2000
FOLDS = 3
HELD_OUT = 1


def fold_of(doc_id: Column) -> Column:
    """Remainder that divides the documents into folds; rows of fold ``HELD_OUT`` are never fitted."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def text_statistics(batch: pa.RecordBatch) -> np.ndarray:
    """Statistics of every text of a batch: what it is made of, and how much it repeats itself."""
    data, offsets = text_buffers(batch.column("text"))
    size = np.diff(offsets).astype(float)
    table = np.zeros(256, np.uint8)
    for i, values in enumerate(BYTE_CLASSES.values(), 1):
        table[list(values)] = i
    classes, columns = table[data], []
    for i in range(1, len(BYTE_CLASSES) + 1):
        columns.append(np.diff(np.concatenate([[0], np.cumsum(classes == i, dtype=np.int64)])[offsets]) / np.maximum(size, 1))
    starts, ends, first = words(data, offsets)
    n = np.diff(first)
    hashes, text = span_hashes(FOLD[data], starts, ends), np.repeat(np.arange(len(n)), n)
    of_text = lambda where: np.bincount(text[where], minlength=len(n)) / np.maximum(n, 1)
    again = np.zeros(len(hashes), np.bool_)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    ordered = np.sort(text.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    places = np.flatnonzero(new)
    runs = np.diff(np.append(places, len(ordered)))
    most = np.zeros(len(n))
    np.maximum.at(most, (ordered[places] >> np.uint64(40)).astype(np.int64), runs)
    distinct = np.bincount((ordered[places] >> np.uint64(40)).astype(np.int64), minlength=len(n))
    columns += [np.log1p(n), np.log1p(size) - np.log1p(n), of_text(again), distinct / np.maximum(n, 1) ** 0.8, most / np.maximum(n, 1), (n < 10).astype(float)]
    return np.stack(columns, axis=1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, "text")):
        flat = text_statistics(batch).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, STATISTICS, dtype=np.int32)), pa.array(flat))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])


@dataclass(frozen=True)
class QualityModel:
    """Everything needed to score statistics; its size doesn't depend on the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        angles = (statistics - self.mean) / self.scale @ self.directions + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones((len(angles), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability that a document with these statistics has label 1."""
        return np.interp(self.features(statistics) @ self.weights, self.levels, self.probabilities)


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-decreasing rates nearest to ``positives / counts``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for n, p in zip(counts, positives, strict=True):
        pools.append([n, p, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([p / n for n, p, _ in pools], [k for *_, k in pools])


def _solve(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(gram + RIDGE * np.eye(len(gram)), target)


def fit_quality(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """Fit to all rows of ``labelled``: ``statistics``, ``half`` (0 or 1) and ``label`` (0 or 1).

    Without any row every document scores 0.5.
    """
    moments = labelled.agg(*[f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    moments = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    random = np.random.default_rng(seed)
    directions, phases = random.normal(0, 1 / WIDTH, (STATISTICS, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)
    model = QualityModel(moments[0], np.where(moments[1] > 1e-9, moments[1], 1), directions, phases, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
        for rows in frames:
            x, y = model.features(np.stack(rows["statistics"])) if len(rows) else np.zeros((0, FEATURES + 1)), rows["label"].to_numpy(float)
            for half in (0, 1):
                mine = x[rows["half"].to_numpy() == half]
                sums[half] += mine.T @ np.column_stack([mine, y[rows["half"].to_numpy() == half]])
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    parts = labelled.select("statistics", "half", "label").mapInPandas(equations, "sums binary")
    add = lambda a, b: a + b
    total = parts.rdd.map(lambda r: np.frombuffer(r.sums)).treeAggregate(np.zeros(2 * (FEATURES + 1) * (FEATURES + 2)), add, add, depth=3)
    halves = total.reshape(2, FEATURES + 1, FEATURES + 2)
    if not halves[:, -1, -2].sum():
        return model
    other = [_solve(h[:, :-1], h[:, -1]) for h in halves[::-1]]

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            x, half = model.features(np.stack(rows["statistics"])), rows["half"].to_numpy()
            raw = np.where(half == 0, x @ other[0], x @ other[1])
            yield pd.DataFrame({"bin": (np.clip(raw + 0.5, 0, 1.9999) / 2 * BINS).astype(np.int32), "label": rows["label"].to_numpy(np.int64)})

    binned = labelled.select("statistics", "half", "label").mapInPandas(counts, "bin int, label long").groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
    rows = np.array(sorted(tuple(r) for r in binned.collect()), float)  # at most BINS rows
    rates = isotonic(rows[:, 1] + 1e-3, rows[:, 2] + 5e-4)
    levels = (rows[:, 0] + 0.5) / BINS * 2 - 0.5
    both = halves.sum(axis=0)
    # The scores themselves break the ties that pooling leaves.
    return QualityModel(model.mean, model.scale, directions, phases, _solve(both[:, :-1], both[:, -1]), levels, 0.98 * rates + 0.02 * np.clip(levels, 0, 1))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of good quality for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` holds ``doc_id`` and ``quality`` (0, 1 or NULL); rows of the held-out fold are never
    fitted.  Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of
    0.5).  NULL and empty texts are scored by their statistics like any other.  Without usable labels
    every score is 0.5.  Repeated rows are scored and fitted as often as they occur.  Other columns
    are ignored.
    """
    measured = stored(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, statistics array<double>"), "text-statistics")
    fold = fold_of(F.col("doc_id"))
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    labelled = measured.join(known, "doc_id").where(fold != HELD_OUT).select("statistics", (fold == 0).cast("int").alias("half"), "label")
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(labelled))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "held_out": rows["held_out"], "score": shared.value.score(np.stack(rows["statistics"])) if len(rows) else []})

    scored = measured.select("doc_id", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"), "statistics").mapInPandas(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every stored document, learned from the stored labels."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
