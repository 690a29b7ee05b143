"""Mixing sources to target weights: how many words of each document a training mix takes.

Each document gets a random key from its id.  Within a source, documents are ordered by key, word
counts are summed along that order, and the source is cut exactly where its budget ends.  A budget
above the source's size repeats the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import read_table, stored

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Size of the mix in sizes of the corpus.
TOTAL = 1.5
#: How often the mix may hold a source.
MAX_EPOCHS = 2
#: A source is summed in 2**RANGE_BITS ranges of random keys, so no task holds a whole source.
RANGE_BITS = 12


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source, given ``source`` and ``source_size``.

    Sources share ``total`` times all words by weight.  No target exceeds ``max_epochs`` times its
    source; what is above goes to the other sources by weight.  So every target is the smaller of
    its limit and its weight times one common level.  With the sources in the order in which they
    reach their limits, that level is the largest of "words left for the rest / weight of the rest".
    The windows see one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(whole) * total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onwards)).withColumn("level", F.max("level").over(whole))
    return rows.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Words that the mix takes from every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words to take from
    the source) and ``taken`` (words to take from the document: from 0 to ``max_epochs`` times its
    size; the document at the cut is taken in part).  The words taken from a source add up to its
    target, rounded.  NULL is a source like any other, named last; NULL and empty texts have size
    0.  The same rows and ``seed`` give the same mix.  Other columns are ignored.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), key.alias("key"), F.shiftrightunsigned(key, 64 - RANGE_BITS).alias("range"))
    sized = stored(sized, "document-sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, total, max_epochs)
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier(Window.partitionBy("source").orderBy("range"))), F.lit(0)).alias("range_start"))
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", "source_size", "target")
    inside = F.coalesce(F.sum("size").over(earlier(Window.partitionBy("source", "range").orderBy("key", "doc_id", "size"))), F.lit(0))
    placed = sized.withColumn("inside", inside).alias("d").join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted training mix takes from every stored document."""
    return mix_sources(read_table(spark, folder, "documents"))
