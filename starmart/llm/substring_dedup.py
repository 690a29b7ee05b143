"""Removal of long passages that repeat, found through anchors at the places of a difference cover.

Two equal passages may start anywhere, but among any ``PERIOD`` consecutive places of both there is
one that lies on the cover in each of them.  So only word runs at cover places are hashed and compared
(4 of 13), and each run must just be short enough for a passage to hold it wherever it starts.
Passages around runs that occur twice are then compared as a whole.

Documents are dealt into groups once, and every step reads that one shuffle.  A group asks about its
distinct hashes in ranges of the hash values; the answer to a range is a bit for each hash.  So a hash
that fills the corpus is one entry for each group, and no text, link or document list is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrow_text import mix, slices, span_hashes, text_buffers, words
from starmart.llm.storage import read_table

#: Words in a passage.
PASSAGE = 20
#: Differences of these places take every value modulo the period.
PERIOD = 13
COVER = (0, 1, 3, 9)
#: Text in a group of documents, and hashes compared at once.
GROUP_BYTES = 4 << 20
RANGE_HASHES = 1 << 20

_BASES = np.array([0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def run_hashes(hashes: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """Hash of the ``size`` words from each place on; runs over the end mean nothing.

    Hashes of runs of 1, 2, 4, ... words are put together, so the work grows with the logarithm of the size.
    """
    def joined(left: np.ndarray, right: np.ndarray, at: int) -> np.ndarray:
        both = left * np.uint64(pow(int(base), at, 1 << 64))
        both[: max(len(both) - at, 0)] += right[at:]
        return both

    whole, done, piece, length = np.zeros_like(hashes), 0, hashes, 1
    while size:
        if size & 1:
            # What is done is moved up by the words that follow it.
            whole = whole * np.uint64(pow(int(base), length, 1 << 64))
            whole[: max(len(whole) - done, 0)] += piece[done:]
            done += length
        size >>= 1
        if size:
            piece, length = joined(piece, piece, length), 2 * length
    return mix(whole)


class Group:
    """The words of a group of documents, in ascending order of ``doc_id``."""

    def __init__(self, rows: pa.Table, passage: int):
        self.rows = rows.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in self.slices():
            data, offsets = text_buffers(batch.column("text"))
            starts, ends, first = words(data, offsets)
            hashes.append(span_hashes(data, starts, ends))
            counts.append(np.diff(first))
        self.counts = np.concatenate(counts)
        self.hashes, self.passage = np.concatenate(hashes), passage
        self.place = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.place
        self.doc = np.repeat(self.rows.column("doc_id").to_numpy(), self.counts)

    def slices(self) -> Iterator[pa.RecordBatch]:
        return (s for b in self.rows.to_batches() for s in slices(b, "text"))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places on the cover, and the hashes of the runs there."""
        size = self.passage - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= size))
        return at, run_hashes(self.hashes, size, _BASES[0])[at]

    def passages(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and double hashes of passages that hold one of the ``repeated`` runs, sorted by hash and place."""
        runs = np.zeros(len(self.hashes) + PERIOD + 1, np.int64)
        runs[repeated + 1] = 1
        runs = np.cumsum(runs)
        at = np.flatnonzero((runs[PERIOD:-1] > runs[: -PERIOD - 1]) & (self.left >= self.passage))
        key, more = (run_hashes(self.hashes, self.passage, b)[at] for b in _BASES)
        more = more.astype(np.uint32)
        order = np.lexsort((at, more, key))
        return at[order], key[order], more[order]

    def kept(self, removed: np.ndarray) -> pa.Table:
        """The documents without the ``removed`` words, the others joined by one space."""
        texts, first = [], 0
        for batch in self.slices():
            data, offsets = text_buffers(batch.column("text"))
            starts, ends, bounds = words(data, offsets)
            keep = ~removed[first : first + len(starts)]
            first += len(starts)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[keep]
            last = np.append(doc[1:] != doc[:-1], True)[: len(doc)]  # no space after a text's last word
            size = ends[keep] - starts[keep] + ~last
            stops = np.cumsum(size)
            source = np.arange(size.sum()) + np.repeat(starts[keep] - stops + size, size)
            joined = np.append(data, np.uint8(0x20))[source]
            joined[stops[~last] - 1] = 0x20
            cuts = np.append(0, stops)[np.searchsorted(doc, np.arange(batch.num_rows + 1))]
            texts.append(pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(cuts.astype("<i8").tobytes()), pa.py_buffer(joined.tobytes())]).cast(pa.string()))
        sums = np.append(0, np.cumsum(removed))
        ends = np.cumsum(self.counts)
        columns = [self.rows.column("doc_id"), pa.chunked_array(texts, pa.string()), pa.array(self.counts), pa.array(sums[ends] - sums[ends - self.counts])]
        return pa.table(dict(zip(("doc_id", "text", "n_words", "n_removed"), columns, strict=True)))


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), np.bool_)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _asked(group: int, ranges: int, **columns: np.ndarray) -> pa.Table:
    """One row for each range of the sorted ``key`` values, with the columns' parts as bytes."""
    place = (columns["key"] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    some, first = np.unique(place, return_index=True)
    parts = {name: pa.array([x.tobytes() for x in np.split(c, first[1:])][: len(some)], pa.binary()) for name, c in columns.items()}
    return pa.table({"range": pa.array(some.astype(np.int64)), "group": pa.array(np.full(len(some), group)), **parts})


def _answers(asked: pa.Table, marked: np.ndarray, sizes: list[int]) -> pa.Table:
    """A bit for each hash asked about, for the groups that have one set."""
    bits = np.split(marked, np.cumsum(sizes)[:-1])
    rows = [(g, r, np.packbits(b).tobytes()) for g, r, b in zip(asked.column("group").to_pylist(), asked.column("range").to_pylist(), bits, strict=True) if b.any()]
    return pa.table({"group": pa.array([r[0] for r in rows], pa.int64()), "range": pa.array([r[1] for r in rows], pa.int64()), "bits": pa.array([r[2] for r in rows], pa.binary())})


def _marked(answers: pa.Table, keys: np.ndarray, ranges: int) -> np.ndarray:
    """The answers in the order of the sorted ``keys`` that were asked about."""
    marked = np.zeros(len(keys), np.bool_)
    place = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    for part, bits in zip(answers.column("range").to_pylist(), answers.column("bits").to_pylist(), strict=True):
        first, end = np.searchsorted(place, [np.uint64(part), np.uint64(part + 1)])
        marked[first:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - first).astype(np.bool_)
    return marked


def _column(asked: pa.Table, name: str, kind: str) -> tuple[np.ndarray, list[int]]:
    parts = [np.frombuffer(x, kind) for x in asked.column(name).to_pylist()]
    return np.concatenate(parts), [len(p) for p in parts]


def _shared_runs(asked: pa.Table) -> pa.Table:
    """Marks the hashes that more than one group holds."""
    key, sizes = _column(asked, "key", "<u8")
    order = np.argsort(key, kind="stable")
    new = _new(key[order])
    marked = np.zeros(len(key), np.bool_)
    marked[order] = ~(new & np.append(new[1:], True))
    return _answers(asked, marked, sizes)


def _earlier_passages(asked: pa.Table) -> pa.Table:
    """Marks the passages that a smaller ``doc_id`` of another group holds."""
    (key, sizes), (more, _), (doc, _) = (_column(asked, *c) for c in (("key", "<u8"), ("more", "<u4"), ("doc", "<i8")))
    order = np.lexsort((doc, more, key))
    marked = np.zeros(len(key), np.bool_)
    marked[order] = ~_new(key[order], more[order])
    return _answers(asked, marked, sizes)


def _repeated_runs(group: Group, answers: pa.Table, ranges: int) -> np.ndarray:
    """Places of anchor runs that occur twice or more, in this group or in another one."""
    at, hashes = group.anchors()
    keys, run, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return at[((times > 1) | _marked(answers, keys, ranges))[run]]


def drop_repeated_passages(docs: DataFrame, passage: int = PASSAGE, group_bytes: int = GROUP_BYTES, range_hashes: int = RANGE_HASHES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the words of passages that occur earlier.

    A passage is any run of ``passage`` words (at least 13), which ASCII white space separates.  All
    words of a passage go if the same words also start earlier: in a smaller ``doc_id``, or further up
    in the same document.  Passages are compared in the texts as they are, not in what is left of them.
    Returns ``doc_id``, ``text`` (the remaining words joined by one space), ``n_words`` (before) and
    ``n_removed``.  NULL and empty texts have no words and give an empty text.  Rows without a
    ``doc_id`` keep all their words and take none from others.  Rows that share a ``doc_id`` are one document's
    parts in the order of their texts.  Other columns are ignored.
    """
    if passage < PERIOD:
        raise ValueError(f"a passage has at least {PERIOD} words")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // group_bytes + 1
    # About two bytes of text are left for each anchor's hash, should all words have one letter.
    ranges = size // 6 * len(COVER) // PERIOD // range_hashes + 1
    dealt = named.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    asking, answering = "range long, group long, key binary", "group long, range long, bits binary"

    def ask_runs(rows: pa.Table) -> pa.Table:
        return _asked(rows.column("group")[0].as_py(), ranges, key=np.unique(Group(rows, passage).anchors()[1]))

    def ask_passages(rows: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(rows, passage)
        at, key, more = group.passages(_repeated_runs(group, answers, ranges))
        first = _new(key, more) if len(key) else np.zeros(0, np.bool_)
        return _asked(rows.column("group")[0].as_py(), ranges, key=key[first], more=more[first], doc=group.doc[at[first]])

    def drop(rows: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(rows, passage)
        of_runs, of_passages = (answers.filter(pc.equal(answers.column("about"), about)) for about in ("runs", "passages"))
        at, key, more = group.passages(_repeated_runs(group, of_runs, ranges))
        covered = np.zeros(len(group.hashes) + 1, np.int64)
        if len(at):
            first = _new(key, more)
            earlier = _marked(of_passages, key[first], ranges)[np.cumsum(first) - 1]
            repeated = at[~first | earlier]
            np.add.at(covered, repeated, 1)
            np.add.at(covered, repeated + passage, -1)
        return group.kept(np.cumsum(covered[:-1]) > 0)

    runs = dealt.groupBy("group").applyInArrow(ask_runs, asking).groupBy("range").applyInArrow(_shared_runs, answering)
    passages = dealt.groupBy("group").cogroup(runs.groupBy("group")).applyInArrow(ask_passages, asking + ", more binary, doc binary")
    earlier = passages.groupBy("range").applyInArrow(_earlier_passages, answering)
    answers = runs.withColumn("about", F.lit("runs")).union(earlier.withColumn("about", F.lit("passages")))
    left = dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(drop, "doc_id long, text string, n_words long, n_removed long")
    plain = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    nameless = texts.where("doc_id IS NULL").select("doc_id", F.array_join(plain, " ").alias("text"), F.size(plain).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"))
    return left.union(nameless)


def document_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every stored document and a digest of what is left of its text."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
