"""Ranked search for the words of given items, counted straight from the texts.

All words that items ask for form one Aho-Corasick automaton.  Each word is guarded by a separator at
both ends, so that only whole words match, and a scan of a text yields the numbers of the words it
holds.  The automaton maps these to items; no index of the documents is needed.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrow_text import FOLD, slices, text_buffers
from starmart.llm.storage import read_table, stored

TOP = 10
#: Text of the items searched for at once; more items are searched in further blocks.
ITEM_CHARACTERS = 4 << 20
#: Scores that a task holds at once.
SCORES = 1 << 21

#: Byte values as they are compared: A-Z lower-cased, and everything that isn't part of a word as a space.
WORD_BYTES = FOLD.copy()
WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def plain_texts(column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each text as words between single bytes of space, and its number of words."""
    data, offsets = text_buffers(column)
    data = WORD_BYTES[data]
    begins = data != 0x20
    begins[1:] &= data[:-1] == 0x20
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = data[edges] != 0x20
    counts = np.append(0, np.cumsum(begins))[offsets]
    whole = data.tobytes()
    return [f" {whole[a:b].decode()} " for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.diff(counts)


def _counts(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """Length of each text, and how often it holds each of the ``terms`` it has."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    for batch in (s for b in batches for s in slices(b, "text")):
        texts, lengths = plain_texts(batch.column("text"))
        held = [Counter(map(itemgetter(1), automaton.iter(text))) for text in texts]
        ends = pa.array(np.cumsum([0, *map(len, held)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array([x for h in held for x in pick(h)], pa.int32())) for pick in (Counter.keys, Counter.values)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(lengths), *lists], ["doc_id", "length", "terms", "times"])


def _holders(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """Number of texts that hold each term, summed up for a task."""
    total = np.zeros(n_terms, np.int64)
    for batch in batches:
        total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "holders"])


def _best(batches: Iterator[pa.RecordBatch], weights: np.ndarray, items: list[np.ndarray], documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best texts of a task for each item."""
    n_items = 1 + max(int(i.max()) for i in items)
    rows_at_once = max(1, SCORES // n_items)
    fan, flat = np.array([len(i) for i in items]), np.concatenate(items)
    first = np.cumsum(fan) - fan
    best: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
    for batch in (b.slice(at, rows_at_once) for b in batches for at in range(0, b.num_rows, rows_at_once)):
        terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        held = np.diff(batch.column("terms").offsets.to_numpy())
        length = batch.column("length").to_numpy()
        norm = 100 - 90 + 90 * length * documents // max(words, 1)
        gain = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, held)))
        # Each term of a text counts for all items that ask for it.
        n = fan[terms]
        at = np.arange(n.sum()) + np.repeat(first[terms] - np.cumsum(n) + n, n)
        place = np.repeat(np.repeat(np.arange(batch.num_rows), held), n) * n_items + flat[at]
        scores = np.zeros(batch.num_rows * n_items, np.int64)
        np.add.at(scores, place, np.repeat(gain, n))
        scores = scores.reshape(-1, n_items)
        ids = batch.column("doc_id").to_numpy()
        for item in range(n_items):
            found = np.flatnonzero(scores[:, item] > (best[item][-1][0] - 1 if len(best[item]) == k else 0))
            if len(found):
                best[item] = heapq.nsmallest(k, [*((-s, d) for s, d in best[item]), *zip((-scores[found, item]).tolist(), ids[found].tolist(), strict=True)])
                best[item] = [(-s, d) for s, d in best[item]]
    rows = [(item, d, s) for item, found in enumerate(best) for s, d in found]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item", "doc_id", "score"])


def _item_terms(items: DataFrame) -> DataFrame:
    """Each word of each item once."""
    upper, lower = "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123)))
    words = F.split(F.translate("text", upper, lower), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return items.select("item_id", F.explode(words).alias("term")).where("item_id IS NOT NULL AND term <> ''").distinct()


def _search(texts: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The best texts of each task for one block of items, whose words fit into one automaton."""
    spark = texts.sparkSession
    words_of = wanted.groupBy("term").agg(F.collect_list("item_id").alias("items")).orderBy("term").collect()  # bounded by ITEM_CHARACTERS
    item_ids = sorted({i for r in words_of for i in r["items"]})
    number = {item: n for n, item in enumerate(item_ids)}
    terms, items = [r.term for r in words_of], [np.array([number[i] for i in r["items"]]) for r in words_of]
    if not terms:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    shared = spark.sparkContext.broadcast(terms)
    counts = stored(texts.mapInArrow(lambda b: _counts(b, shared.value), "doc_id long, length long, terms array<int>, times array<int>"), "term-counts")
    totals = counts.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
    n_terms, weights = len(terms), np.zeros(len(terms), np.int64)
    for r in counts.mapInArrow(lambda b: _holders(b, n_terms), "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).collect():
        weights[r.term] = math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * r.holders + 1)))
    about = spark.sparkContext.broadcast((weights, items))
    best = counts.where("doc_id IS NOT NULL").mapInArrow(lambda b: _best(b, *about.value, totals.documents, totals.words, k), "item long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(item_ids)), "item long, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP, item_characters: int = ITEM_CHARACTERS) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that fit each of the ``items`` (``item_id``, ``text``) best.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII, compared with A-Z
    lower-cased.  A document scores the summed weights of the item's words it holds; rare words weigh
    more, and further occurrences count less, the more so in short texts.  All arithmetic but the
    logarithm is on whole numbers.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for
    scores above 0 alone; of equal scores the smaller ``doc_id`` comes first.

    NULL texts and texts without words count for nothing, and neither do items without words or
    without an id.  Rows without a ``doc_id`` count in the statistics but are not ranked.  Rows that share
    a ``doc_id`` are ranked one by one; items that share an ``item_id`` are one.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    wanted = stored(_item_terms(items.select(F.col("item_id").cast("long"), "text")), "item-words")
    characters = wanted.agg(F.sum(F.length("term") + 2)).first()[0] or 0
    blocks = characters // item_characters + 1
    found = [_search(texts, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents that hold most of each benchmark item's words."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
