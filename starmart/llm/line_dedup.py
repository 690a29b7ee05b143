"""Removal of lines that repeat across documents, with two Bloom filters in front of the exact check.

One filter holds the keys of lines seen once, the other those seen twice or more.  Only lines that the
second filter knows can repeat, so only their hashes are shuffled to confirm the repetition and to
choose the document that keeps the line.  A full filter costs shuffled hashes, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrow_text import FOLD, WHITE_SPACE, slices, span_hashes, text_buffers
from starmart.llm.storage import read_table

MIN_CHARACTERS = 10
#: Bits of each filter: 16 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 27
#: The filters are built in segments of this many bits, each by a task of its own.
SEGMENT_BITS = 1 << 22
#: Partial segments meet in this many groups first, which bounds the last step at any number of tasks.
FIRST_GROUPS = 64


def line_keys(batch: pa.RecordBatch, min_characters: int) -> tuple[np.ndarray, ...]:
    """Row, line number and two hashes of every line long enough to count.

    The key of a line is the line without ASCII white space at its ends, with A-Z lower-cased.
    """
    data, offsets = text_buffers(batch.column("text"))
    breaks = np.flatnonzero(data == 0x0A)
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets[1:], breaks, side="right")])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, row))
    row, starts = row[order], starts[order]
    line = np.arange(len(row)) - np.searchsorted(row, row)
    last = np.append(row[1:] != row[:-1], True)
    ends = np.where(last, offsets[row + 1], np.append(starts[1:], 0) - 1)
    solid = np.flatnonzero(~WHITE_SPACE[data])
    first, stop = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = np.flatnonzero(stop > first)
    starts, ends = solid[first[some]], solid[stop[some] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = characters[ends] - characters[starts] >= min_characters
    some, starts, ends = some[long], starts[long], ends[long]
    folded = FOLD[data]
    return row[some], line[some], span_hashes(folded, starts, ends, 0), span_hashes(folded, starts, ends, 1)


def _places(hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    """The two bits of each key."""
    return np.stack([hashes % np.uint64(filter_bits), (hashes >> np.uint64(32)) % np.uint64(filter_bits)])


def _segments(once: np.ndarray, twice: np.ndarray, group: int) -> pa.RecordBatch:
    """Rows (segment, group, bits seen, bits seen again) from sorted places."""
    segments = np.unique(once // SEGMENT_BITS)
    cut = lambda x: [y.astype("<u4").tobytes() for y in np.split(x % SEGMENT_BITS, np.searchsorted(x, segments[1:] * SEGMENT_BITS))]
    n = len(segments)
    return pa.RecordBatch.from_pydict({"segment": pa.array(segments.astype(np.int32)), "part": pa.array(np.full(n, group, np.int32)), "seen": pa.array(cut(once) if n else [], pa.binary()), "again": pa.array(cut(twice) if n else [], pa.binary())})


def _first_bits(batches: Iterator[pa.RecordBatch], min_characters: int, filter_bits: int) -> Iterator[pa.RecordBatch]:
    group = TaskContext.get().partitionId() % FIRST_GROUPS
    for batch in (s for b in batches for s in slices(b, "text")):
        places = _places(line_keys(batch, min_characters)[2], filter_bits)
        once, counts = np.unique(places.astype(np.int64), return_counts=True)
        yield _segments(once, once[counts > 1], group)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for all partial rows of a segment: bits in two rows were seen again."""
    seen, again = np.zeros(SEGMENT_BITS, np.bool_), np.zeros(SEGMENT_BITS, np.bool_)
    for now, twice in zip(rows["seen"], rows["again"], strict=True):
        now = np.frombuffer(now, "<u4")
        again[now] |= seen[now]
        again[np.frombuffer(twice, "<u4")] = True
        seen[now] = True
    bits = lambda x: np.flatnonzero(x).astype("<u4").tobytes()
    return pd.DataFrame({"segment": rows["segment"].iloc[:1], "part": 0, "seen": [bits(seen)], "again": [bits(again)]})


def repeat_filter(docs: DataFrame, min_characters: int = MIN_CHARACTERS, filter_bits: int = FILTER_BITS) -> np.ndarray:
    """Packed bits of the second filter: keys that two lines may share.  Its size is fixed."""
    schema = "segment int, part int, seen binary, again binary"
    parts = docs.select("text").mapInArrow(lambda b: _first_bits(b, min_characters, filter_bits), schema)
    merged = parts.groupBy("segment", "part").applyInPandas(_merge, schema).groupBy("segment").applyInPandas(_merge, schema)
    bits = np.zeros(-(-filter_bits // SEGMENT_BITS) * SEGMENT_BITS // 8, np.uint8)
    for row in merged.select("segment", "again").toLocalIterator():
        segment = np.zeros(SEGMENT_BITS, np.bool_)
        segment[np.frombuffer(row["again"], "<u4")] = True
        start = row["segment"] * SEGMENT_BITS // 8
        bits[start : start + SEGMENT_BITS // 8] = np.packbits(segment)
    return bits


def _suspects(batches: Iterator[pa.RecordBatch], bits: np.ndarray, min_characters: int, filter_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, "text")):
        row, line, key, more = line_keys(batch, min_characters)
        places = _places(key, filter_bits)
        known = np.all(bits[places // np.uint64(8)] >> (np.uint64(7) - places % np.uint64(8)).astype(np.uint8) & 1, axis=0)
        columns = [batch.column("doc_id").cast(pa.int64()).take(pa.array(row[known])), pa.array(line[known].astype(np.int32)), pa.array(key[known].view(np.int64)), pa.array(more[known].view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "key", "more"])


def repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id`` and the array ``dropped`` of ascending line numbers that an earlier document holds too."""
    keyed = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    bits = docs.sparkSession.sparkContext.broadcast(repeat_filter(keyed, min_characters, filter_bits))
    suspects = keyed.mapInArrow(lambda b: _suspects(b, bits.value, min_characters, filter_bits), "doc_id long, line int, key long, more long")
    # Grouped by a struct, the owners are shuffled anew for the join, and Spark can split a line that fills the corpus.
    owners = suspects.groupBy(F.struct("key", "more").alias("of")).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    owners = owners.where("owner < last").select("of.key", "of.more", "owner")
    return suspects.join(owners, ["key", "more"]).where("doc_id > owner").groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("dropped"))


#: The lines between dropped ones, joined again; the array of all lines is bound once and only cut.
REMAINING = """get(transform(array(split(text, '\\n')), lines -> array_join(flatten(
    transform(array_append(dropped_lines, size(lines)), (next, i) ->
        slice(lines, coalesce(get(dropped_lines, i - 1), -1) + 2, next - coalesce(get(dropped_lines, i - 1), -1) - 1))), '\\n')), 0)"""


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with each repeated line left only in the smallest ``doc_id`` that holds it.

    Lines end at line feeds and are compared without ASCII white space at their ends and without
    regard to the case of A-Z.  Keys shorter than ``min_characters`` code points and lines repeated in
    one document alone stay.  ``text`` becomes the remaining lines, and the counts ``n_lines`` (before)
    and ``n_dropped`` are put in place of columns of these names; all other columns stay.  A NULL text
    is one empty line.  Rows with a NULL ``doc_id`` stay as they are and own no line.  Rows that
    share a ``doc_id`` count as one document and lose the same line numbers.
    """
    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "text")]
    drops = repeated_lines(docs, min_characters, filter_bits).select(F.col("doc_id").alias("dropped_from"), F.col("dropped").alias("dropped_lines"))
    lines = docs.select(*kept_columns, F.coalesce("text", F.lit("")).alias("text")).join(drops, F.col("doc_id") == F.col("dropped_from"), "left")
    n_lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long")
    text = F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.expr(REMAINING))
    return lines.select(*kept_columns, text.alias("text"), n_lines.alias("n_lines"), F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every stored document and a digest of what is left of its text."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
