"""Best-fit decreasing packing of tokenized documents into sequences of a fixed length.

Best-fit decreasing takes the longest piece first and puts it into the fullest sequence that still has
room.  Pieces of one length are alike, so the whole packing follows from how many pieces there are of
each length.  The plan is worked out from these counts, at most one for each length, and each piece
then finds its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrow_text import slices
from starmart.llm.storage import read_table, stored
from starmart.llm.tokenizing import ENCODE_BYTES, encode_column, load_tokenizer

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "part int, rank long, doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Runs of sequences by room left, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _update(self, room: int) -> None:
        node = room + self.size
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Register ``count`` sequences from number ``first`` with ``room`` tokens left each."""
        if room and count:
            self.runs[room].append((first, count))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._update(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.size
        while not self.used[node]:
            while node & 1:  # a right child: what follows lies to the right of its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.size


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    A row (length, first rank, pieces in a sequence, first sequence, offset) holds from its first rank
    up to that of the next row of the same length.
    """
    plan, bins, opened = [], OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                new = -(-left // (capacity // length))
                bins.add(capacity, opened, new)
                room, opened = capacity, opened + new
            first, run = bins.take(room)
            fit = min(room // length, left)
            filled = min(run, left // fit)
            plan.append((length, rank, fit, first, capacity - room))
            bins.add(room, first + filled, run - filled)
            bins.add(room - fit * length, first, filled)
            rank, left = rank + fit * filled, left - fit * filled
    return np.array(plan, np.int64).reshape(-1, 5)


def cut_documents(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of at most ``capacity`` ids, ranked by length within the task."""
    tokenizer, part = load_tokenizer(tokenizer_path), TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for batch in (s for b in batches for s in slices(b, "text", ENCODE_BYTES)):
        ids, starts = encode_column(tokenizer, batch.column("text"))
        ids = np.insert(ids, starts[1:], end_id).astype("<u4")
        starts = starts + np.arange(len(starts))
        pieces = -(-np.diff(starts) // capacity)
        row = np.repeat(np.arange(batch.num_rows), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = starts[row] + piece * capacity
        end = np.minimum(begin + capacity, starts[row + 1])
        length = end - begin
        order = np.argsort(length, kind="stable")
        same = np.arange(len(order)) - np.searchsorted(length[order], length[order])
        rank = np.empty(len(order), np.int64)
        rank[order] = same + seen[length[order]]
        seen += np.bincount(length, minlength=capacity + 1)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin, end, strict=True)]
        columns = {
            "part": pa.array(np.full(len(row), part, np.int32)), "rank": pa.array(rank), "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(row)),
            "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * capacity), "length": pa.array(length), "ids_crc32": pa.array(sums, pa.int64()),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_pydict(columns)


def _place(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = plan[:, 0] << 48 | plan[:, 1]
    order = np.argsort(keys)
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        _, first_rank, fit, first, offset = plan[order[np.searchsorted(keys[order], length << 48 | rank, side="right") - 1]].T
        after = rank - first_rank
        places = {"sequence_id": pa.array(first + after // fit), "offset": pa.array(offset + after % fit * length)}
        kept = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in ("part", "rank")}
        yield pa.RecordBatch.from_pydict(kept | places)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``), tokenized and closed by ``end_id``.

    Only documents longer than ``capacity`` are cut.  Returns a row for each piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, ``ids_crc32``, with
    ``with_ids`` also ``ids``, then ``sequence_id`` and ``offset``, its place in the sequence.
    Sequences have no gaps.  NULL and empty texts are the end id alone.  Repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    schema = PIECE_SCHEMA + ", ids array<int>" * with_ids
    pieces = stored(docs.select("doc_id", "text").mapInArrow(lambda b: cut_documents(b, tokenizer_path, end_id, capacity, with_ids), schema), "pieces")
    tallies = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tallies = tallies.select("length", "part", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    # One count for each length from 1 to the capacity, whatever the number of documents.
    plan = plan_packing({r.length: r.n for r in tallies.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(plan)
    ranked = pieces.join(tallies.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    columns = ["part", "rank", "doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    placed = schema.replace("part int, rank long, ", "") + ", sequence_id long, offset long"
    return ranked.select(*columns).mapInArrow(lambda b: _place(b, shared.value), placed)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all stored documents into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
