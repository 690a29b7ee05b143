"""Clustering around centroids with dictionaries of subvectors.

Vectors of whole numbers are kept in blocks.  In a block, every run of neighbouring dimensions has a
dictionary of the distinct subvectors found there, and a vector is a row of codes.  A round works out
the distances of these subvectors from the centroids once, and a vector's distance is the sum of those
that its codes name.  Nothing is rounded, so the dictionaries never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import read_table, stored
from starmart.llm.vector_search import quantised

SCALE = 256
DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = "2"
#: Neighbouring dimensions that share a dictionary.
SUBVECTOR = 2
#: Vectors in a block; more of them repeat more subvectors.
BLOCK_ROWS = 1 << 16

BLOCK_SCHEMA = "ids binary, codes binary, entries binary, sizes array<int>"


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``rows``."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, n = [], 0
    if n:
        yield pa.Table.from_batches(waiting)


def _encoded(batches: Iterator[pa.RecordBatch], subvector: int, block_rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: ids, codes by run of dimensions, and the runs' dictionaries one after another."""
    for rows in _gathered(batches, block_rows):
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        codes, entries = [], []
        for at in range(0, vectors.shape[1], subvector):
            part = np.ascontiguousarray(vectors[:, at : at + subvector])
            _, first, code = np.unique(part.view(f"V{part.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
            codes.append(code.astype("<i4"))
            entries.append(part[first])
        row = {"ids": rows.column("vec_id").to_numpy().astype("<i8").tobytes(), "codes": np.stack(codes).tobytes(), "entries": b"".join(e.astype("<i8").tobytes() for e in entries), "sizes": [len(e) for e in entries]}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("ids", pa.binary()), ("codes", pa.binary()), ("entries", pa.binary()), ("sizes", pa.list_(pa.int32()))]))


class Block:
    """One block of encoded vectors."""

    def __init__(self, row: dict, dimensions: int, subvector: int):
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.codes = np.frombuffer(row["codes"], "<i4").reshape(len(row["sizes"]), -1)
        flat, self.entries, at = np.frombuffer(row["entries"], "<i8"), [], 0
        for first, size in zip(range(0, dimensions, subvector), row["sizes"], strict=True):
            width = min(subvector, dimensions - first)
            self.entries.append(flat[at : at + size * width].reshape(size, width))
            at += size * width

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, of equally near ones the first, and its squared distance.

        Where sums of squares may exceed 64 bits, Python's own integers take over.
        """
        peak = max(abs(int(f(x))) for x in (*self.entries, centroids) for f in (np.min, np.max))
        kind = np.int64 if 4 * peak * peak * centroids.shape[1] < 1 << 63 else object
        total, at = np.zeros((len(self.ids), len(centroids)), kind), 0
        for entries, code in zip(self.entries, self.codes, strict=True):
            gap = entries.astype(kind)[:, None, :] - centroids[None, :, at : at + entries.shape[1]].astype(kind)
            total += (gap * gap).sum(axis=2)[code]
            at += entries.shape[1]
        best = total.argmin(axis=1)
        return best, total[np.arange(len(best)), best]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Sums of the vectors of each cluster, from how often it holds each subvector."""
        parts = []
        for entries, code in zip(self.entries, self.codes, strict=True):
            held = np.bincount(cluster * len(entries) + code, minlength=clusters * len(entries)).reshape(clusters, -1)
            peak = max(abs(int(entries.min())), abs(int(entries.max())))
            parts.append(held @ entries if peak * len(code) < 1 << 62 else held.astype(object) @ entries.astype(object))
        return np.concatenate(parts, axis=1)


def _members(batches: Iterator[pd.DataFrame], centroids: np.ndarray, subvector: int) -> Iterator[pd.DataFrame]:
    """Vectors and the sum of each component for each cluster and block."""
    for row in (r for b in batches for r in b.to_dict("records")):
        block = Block(row, centroids.shape[1], subvector)
        cluster, _ = block.nearest(centroids)
        size, sums = np.bincount(cluster, minlength=len(centroids)), block.sums(cluster, len(centroids))
        some = np.flatnonzero(size)
        yield pd.DataFrame({"cluster": some, "size": size[some], "sums": [[str(x) for x in sums[c]] for c in some]})


def _assigned(batches: Iterator[pd.DataFrame], centroids: np.ndarray, subvector: int) -> Iterator[pd.DataFrame]:
    for row in (r for b in batches for r in b.to_dict("records")):
        block = Block(row, centroids.shape[1], subvector)
        cluster, distance = block.nearest(centroids)
        fits = [int(d) if d < 1 << 63 else None for d in distance] if distance.dtype == object else distance
        yield pd.DataFrame({"vec_id": block.ids, "cluster": cluster.astype(np.int32), "distance": pd.array(fits, "Int64")})


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: str = SEED,
    subvector: int = SUBVECTOR, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Clusters of ``vectors`` (``vec_id``, ``embedding``) after ``rounds`` rounds of moving the centroids.

    Components count times ``scale``, rounded down.  The first centroids are the vectors whose ids,
    after ``seed`` and a colon, have the least SHA-256.  A centroid moves to the mean of its vectors,
    rounded down; one without vectors stays.  Returns ``vec_id``, ``cluster`` (from 0), ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (its sums over the cluster and over all vectors) and
    ``centroid_sha256``, a digest of the final centroid.  Of equally near centroids the first is taken.

    Rows take no part without an id, with another number of components, or with a component that is
    NULL or not finite.  Repeated rows count as often as they occur; fewer rows than ``clusters`` give
    fewer clusters, and an empty table none.  Components are held as 64-bit integers, the largest of
    which stands for all beyond it; distances and sums beyond 64 bits are NULL.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), quantised(F.col("embedding"), scale).alias("vector")).where(f"vec_id IS NOT NULL AND size(vector) = {dimensions}")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order, "vector").limit(clusters).collect()  # as many rows as centroids
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], schema)
    blocks = stored(rows.mapInArrow(lambda b: _encoded(b, subvector, block_rows), BLOCK_SCHEMA), "vector-blocks")
    for _ in range(rounds):
        parts = blocks.mapInPandas(lambda b, c=centroids: _members(b, c, subvector), "cluster int, size long, sums array<string>")
        moved = parts.select("cluster", "size", F.posexplode("sums").alias("dimension", "part")).groupBy("cluster", "dimension")
        means = moved.agg(F.sum("size").alias("size"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        for r in means.collect():  # one row for each component of each centroid
            centroids[r.cluster, r.dimension] = int(r.total) // r.size
    found = stored(blocks.mapInPandas(lambda b: _assigned(b, centroids, subvector), "vec_id long, cluster int, distance long"), "assigned-vectors")
    total = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")))
    inertia = found.groupBy("cluster").agg(total.alias("inertia")).collect()
    whole = None if any(r.inertia is None for r in inertia) else sum(int(r.inertia) for r in inertia)
    fits = lambda x: int(x) if x is not None and x < 1 << 63 else None
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame([(r.cluster, fits(r.inertia), fits(whole), digests[r.cluster]) for r in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All stored embeddings around forty centroids."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
