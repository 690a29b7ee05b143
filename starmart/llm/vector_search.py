"""Exact top-k search by inner product with a bit-sliced index.

Each vector component becomes a whole number.  The index holds, for blocks of rows, one bitmap for
each bit of each component.  A query multiplies and adds these slices with bitmap arithmetic, which
gives the bits of all scores of a block at once.  The best rows are then selected from the most
significant slice downward, and rows that tie at the boundary are taken in order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import read_table, stored

SCALE = 64
TOP = 20
#: Every such row is a query.
QUERY_STEP = 20
BLOCK_ROWS = 1 << 14
QUERY_ROWS = 256


def build_slices(values: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Bitmaps [component, bit, word of 64 rows], the least value, and the number of bits."""
    low = int(values.min())
    shifted = (values - low).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[: len(values)] = shifted
    planes = (padded.T[:, None, :] >> np.arange(bits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    packed = np.ascontiguousarray(np.packbits(planes.astype(np.uint8), axis=2, bitorder="little"))
    return packed.view("<u8"), low, bits


def add_slices(slices: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Bits of the sums of |q| times x, or of |q| times its complement where q is negative.

    Bitmaps of equal weight are added three at a time into one of that weight and a carry.
    """
    size = np.abs(queries).astype(np.uint64)
    weight: list[list[np.ndarray]] = [[] for _ in range(int(size.max()).bit_length() + slices.shape[1])]
    for d in range(queries.shape[1]):
        flip = np.where(queries[:, d] < 0, ~np.uint64(0), np.uint64(0))[:, None]
        for a in range(int(size[:, d].max()).bit_length()):
            has = (np.uint64(0) - (size[:, d] >> np.uint64(a) & np.uint64(1)))[:, None]
            for b in range(slices.shape[1]):
                level, carry = a + b, (slices[d, b] ^ flip) & has
                while True:
                    if level == len(weight):
                        weight.append([])
                    weight[level].append(carry)
                    if len(weight[level]) < 3:
                        break
                    x, y, z = weight[level]
                    odd = x ^ y
                    weight[level] = [odd ^ z]
                    level, carry = level + 1, (x & y) | (odd & z)
    sums = []
    for level, parts in enumerate(weight):
        while len(parts) > 1:
            x, y, *more = parts
            if level + 1 == len(weight):
                weight.append([])
            weight[level + 1].append(x & y)
            parts = [x ^ y, *more]
        sums.append(parts[0] if parts else None)
    while sums and sums[-1] is None:
        sums.pop()
    zero = np.zeros((len(queries), slices.shape[2]), np.uint64)
    return [zero if s is None else s for s in sums]


def select_top(sums: list[np.ndarray], rows: int, k: int, queries: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and row of the ``k`` largest sums of each query; of equal ones the first rows."""
    valid = np.zeros(-(-rows // 64) * 64, np.uint8)
    valid[:rows] = 1
    open_rows = np.repeat(np.packbits(valid, bitorder="little").view("<u8")[None, :], queries, axis=0)
    sure = np.zeros_like(open_rows)
    count = lambda x: np.bitwise_count(x).sum(axis=1, dtype=np.int64)
    for bit in reversed(sums):
        ones = open_rows & bit
        many = (count(sure) + count(ones) > k)[:, None]
        sure = np.where(many, sure, sure | ones)
        open_rows = np.where(many, ones, open_rows & ~bit)
    unpack = lambda x: np.unpackbits(x.view(np.uint8), axis=1, bitorder="little")
    left = k - count(sure)
    ties = unpack(open_rows)
    ties &= np.cumsum(ties, axis=1) <= left[:, None]
    return np.nonzero(unpack(sure) | ties)


def _index_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The index of one block, whose vectors all have the same length."""
    rows = rows.sort_values("vec_id")
    slices, low, bits = build_slices(np.stack(rows["vector"]))
    return pd.DataFrame({"width": rows["width"].iloc[:1].to_numpy(), "block": rows["block"].iloc[:1].to_numpy(), "ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "slices": [slices.tobytes()], "low": [low], "bits": [bits]})


def _query_group(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"width": rows["width"].iloc[:1].to_numpy(), "queries": rows["queries"].iloc[:1].to_numpy(), "query_ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "vectors": [np.stack(rows["vector"]).astype("<i8").tobytes()]})


def _search(pairs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best rows of one block for one group of queries."""
    found = []
    for pair in pairs.itertuples():
        ids, query_ids = np.frombuffer(pair.ids, "<i8"), np.frombuffer(pair.query_ids, "<i8")
        queries = np.frombuffer(pair.vectors, "<i8").reshape(len(query_ids), -1)
        slices = np.frombuffer(pair.slices, "<u8").reshape(queries.shape[1], pair.bits, -1)
        sums = add_slices(slices, queries)
        query, row = select_top(sums, len(ids), k + 1, len(queries))  # one more, as a query may find itself
        kind = np.int64 if len(sums) < 62 else object  # Python's integers for sums that may not fit
        total, queries = np.zeros(len(query), kind), queries.astype(kind)
        for i, bit in enumerate(sums):
            total += (bit[query, row // 64] >> (row % 64).astype(np.uint64) & np.uint64(1)).astype(kind) << i
        # What the complements and the shift by the least value have added.
        extra = np.minimum(queries, 0).sum(axis=1) * (2**pair.bits - 1) + pair.low * queries.sum(axis=1)
        score = np.clip(total + extra[query], -(1 << 63), (1 << 63) - 1).astype(np.int64)
        found.append(pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": score}))
    found = pd.concat(found)
    return found[found["query_id"] != found["vec_id"]]


def quantised(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; NULL if one is NULL or not finite."""
    doubles = vector.cast("array<double>")
    odd = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest scores for each query.

    Queries are the rows where ``is_query`` holds; a query's own row is no match, and neither are
    vectors of another length.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, fewer than ``k`` rows only if there are
    fewer candidates.  Equal scores are ranked by ``vec_id``.  Rows take no part whose vector is NULL
    or empty, or holds a NULL or non-finite component, and neither do rows without an id.  Components
    times ``scale`` and scores are 64-bit integers, the largest and the smallest of which stand for all
    beyond them.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("vector"), is_query.alias("is_query")).where("vec_id IS NOT NULL AND size(vector) > 0")
    rows = stored(rows, "whole-number-vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    rows = rows.withColumn("width", F.size("vector"))
    blocks, groups = -(-n // block_rows) or 1, -(-n_queries // query_rows) or 1
    hashed = F.xxhash64("vec_id")
    index = rows.select("vec_id", "vector", "width", F.pmod(hashed, F.lit(blocks)).alias("block"))
    index = index.groupBy("width", "block").applyInPandas(_index_block, "width int, block long, ids binary, slices binary, low long, bits int")
    queries = rows.where("is_query").select("vec_id", "vector", "width", F.pmod(F.xxhash64(hashed), F.lit(groups)).alias("queries"))
    queries = queries.groupBy("width", "queries").applyInPandas(_query_group, "width int, queries long, query_ids binary, vectors binary")
    # The query set meets every block of its width once: pairs of blocks, not of rows.
    pairs = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))).join(index, ["width", "block"])
    # The index is small for the work it makes, so Spark would put it into few tasks.
    tasks = min(blocks * groups, 4 * vectors.sparkSession.sparkContext.defaultParallelism)
    found = pairs.repartition(tasks, "width", "block", "queries").groupBy("width", "block", "queries").applyInPandas(lambda p: _search(p, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every twentieth stored embedding among all of them."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
