"""Token counts that follow edits without encoding the whole text again.

A text is cut into segments at places where its token ids don't depend on what lies on the other side.
A segment tree holds their token counts and is stored beside the text.  After an edit only the touched
segments are encoded again, with a neighbour where the edit has changed the boundary between them, and
the sums above are updated.  The changed texts and trees can be stored in turn, for the next edits.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.arrow_text import slices, text_buffers
from starmart.llm.storage import read_table, stored
from starmart.llm.tokenizing import ENCODE_BYTES, encode_column, load_tokenizer, space_cuts

#: Least bytes of a segment.
SEGMENT_BYTES = 512

#: Bytes from start to end of a text, and what takes their place.
Edit = tuple[int, int, bytes]

_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PHONE = re.compile(rb"(?<![0-9A-Za-z])\+?[0-9][0-9() ./-]{7,17}[0-9](?![0-9A-Za-z])")


def mask_contacts(text: bytes) -> list[Edit]:
    """Edits that replace mail addresses and telephone numbers."""
    found = [(m.start(), m.end(), b"[email]") for m in _EMAIL.finditer(text)] if b"@" in text else []
    mails = [e[:2] for e in found]
    phones = [(m.start(), m.end(), b"[phone]") for m in _PHONE.finditer(text)]
    return sorted(found + [p for p in phones if not any(p[0] < b and a < p[1] for a, b in mails)])


class TokenTree:
    """Starts of a text's segments, their token counts and the sums over them.

    ``sums`` holds the nodes level by level: the total at 1, the halves of node ``i`` at ``2 * i`` and
    ``2 * i + 1``, and the segments' own counts in the second half of the list.
    """

    def __init__(self, starts: list[int], sums: list[int]):
        self.starts = starts
        self.sums = sums

    @classmethod
    def build(cls, starts: list[int], counts: list[int]) -> TokenTree:
        leaves = 1 << max(0, len(counts) - 1).bit_length()
        sums = [0] * leaves + counts + [0] * (leaves - len(counts))
        for node in range(leaves - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(starts, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def set(self, segment: int, count: int) -> None:
        """Change one count and the sums that hold it."""
        node = segment + len(self.sums) // 2
        change = count - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2

    def replace(self, length: int, regions: list[tuple[int, int, int, int]]) -> None:
        """Put new bytes in place of some regions of a text that had ``length`` bytes.

        A region is given by its first and last segment, its new length and its new token count.  It
        becomes one segment; the others that it had stay in the tree without text.
        """
        lengths = np.diff([*self.starts, length])
        for first, last, size, count in regions:
            lengths[first : last + 1] = 0
            lengths[first] = size
            self.set(first, count)
            for segment in range(first + 1, last + 1):
                self.set(segment, 0)
        self.starts = (np.cumsum(lengths) - lengths).tolist()


def edited_text(text: bytes, edits: list[Edit]) -> bytes:
    parts, at = [], 0
    for a, b, new in edits:
        parts += [text[at:a], new]
        at = b
    return b"".join([*parts, text[at:]])


def edited_regions(text: bytes, starts: list[int], edits: list[Edit]) -> list[tuple[int, int, bytes]]:
    """First and last segment and new bytes of all regions that edits have touched.

    A region grows by the next segment on a side where the text can no longer be cut.
    """
    places = [*starts, len(text)]
    segment = lambda place: max(0, min(bisect_right(starts, place) - 1, len(starts) - 1))
    regions = [[segment(a), segment(max(a, b - 1)), [(a, b, new)]] for a, b, new in edits]
    done: list[tuple[int, int, bytes, list[Edit]]] = []
    while regions:
        first, last, own = regions.pop(0)
        while regions and places[regions[0][0]] <= places[last + 1]:  # what touches is one region
            last, own = max(last, regions[0][1]), own + regions.pop(0)[2]
        if done and places[done[-1][1] + 1] >= places[first]:
            before = done.pop()
            first, last, own = before[0], max(before[1], last), before[3] + own
        start, end = places[first], places[last + 1]
        region = edited_text(text[start:end], [(a - start, b - start, new) for a, b, new in own])
        cut = lambda left, right: bool(left) and bool(right) and bool(space_cuts(np.frombuffer(left[-4:] + right[:1], np.uint8))[-1])
        if first and not cut(text[max(0, start - 4) : start], region):
            regions.insert(0, [first - 1, last, own])
        elif last + 1 < len(starts) and not cut(region, text[end : end + 1]):
            regions.insert(0, [first, last + 1, own])
        else:
            done.append((first, last, region, own))
    return [r[:3] for r in done]


def segment_counts(tokenizer_path: str, column: pa.Array) -> list[TokenTree]:
    """The tree of every text of a column."""
    data, offsets = text_buffers(column)
    cuts = np.flatnonzero(space_cuts(data))
    text = np.searchsorted(offsets, cuts, side="right") - 1
    block = (cuts - offsets[text]) // SEGMENT_BYTES
    new = np.append(True, (text[1:] != text[:-1]) | (block[1:] != block[:-1]))[: len(cuts)] & (block > 0)
    starts = np.union1d(offsets[:-1], cuts[new])
    starts = starts[starts < len(data)]
    bounds = np.append(starts, len(data)).astype(np.int64)
    segments = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
    counts = np.diff(encode_column(load_tokenizer(tokenizer_path), segments)[1])
    first = np.searchsorted(starts, offsets)
    return [TokenTree.build((starts[a:b] - at).tolist() or [0], counts[a:b].tolist() or [0]) for a, b, at in zip(first[:-1], first[1:], offsets[:-1], strict=True)]


#: A text with its segment tree, as stored.
TREES = "doc_id long, text string, starts array<int>, sums array<int>"


def _lists(values: list[list[int]]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int32()))


def _plant(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, "text", ENCODE_BYTES)):
        trees = segment_counts(tokenizer_path, batch.column("text"))
        columns = [batch.column("doc_id").cast(pa.int64()), batch.column("text"), _lists([t.starts for t in trees]), _lists([t.sums for t in trees])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "starts", "sums"])


def token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with the segment tree of its token counts, as ``TREES``.

    Write the result to storage and hand what is stored to ``edit_texts``, as often as texts change.
    NULL and empty texts have a tree without tokens.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _plant(batches, tokenizer_path), TREES)


def _edit(batches: Iterator[pa.RecordBatch], tokenizer_path: str, find_edits: Callable[[bytes], list[Edit]]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, "text", ENCODE_BYTES)):
        trees = [TokenTree(*t) for t in zip(batch.column("starts").to_pylist(), batch.column("sums").to_pylist(), strict=True)]
        before, texts, edits, regions = [t.total for t in trees], batch.column("text").to_pylist(), [], []
        data, offsets = text_buffers(batch.column("text"))
        for row, tree in enumerate(trees):
            text = data[offsets[row] : offsets[row + 1]].tobytes()
            own = find_edits(text)
            edits.append(len(own))
            if own:
                regions.append((row, edited_regions(text, tree.starts, own)))
                texts[row] = edited_text(text, own).decode()
        new = pa.array([region for _, found in regions for *_, region in found], pa.binary()).cast(pa.string())
        counts = iter(np.diff(encode_column(load_tokenizer(tokenizer_path), new)[1]).tolist())
        again = [0] * len(trees)
        for row, found in regions:
            trees[row].replace(int(offsets[row + 1] - offsets[row]), [(first, last, len(region), next(counts)) for first, last, region in found])
            again[row] = sum(len(region) for *_, region in found)
        numbers = {"n_edits": edits, "tokens_before": before, "n_tokens": [t.total for t in trees], "encoded_again": again, "n_bytes": np.diff(offsets)}
        columns = {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "starts": _lists([t.starts for t in trees]), "sums": _lists([t.sums for t in trees])}
        yield pa.RecordBatch.from_pydict(columns | {name: pa.array(values, pa.int64()) for name, values in numbers.items()})


def edit_texts(trees: DataFrame, tokenizer_path: str, find_edits: Callable[[bytes], list[Edit]] = mask_contacts) -> DataFrame:
    """Texts, trees and token counts after the edits of every row of ``trees`` (see ``token_trees``).

    ``find_edits`` gives the edits of a text in UTF-8 bytes, in order and without overlaps.  Only the
    regions that they touch are encoded; texts without edits are passed on as they are.  Returns the
    new ``TREES``, and ``n_edits``, ``tokens_before``, ``n_tokens`` (after the edits, as if the whole new
    text had been encoded), ``encoded_again`` (bytes encoded for the edits) and ``n_bytes`` (of the old
    text).  Repeated rows are edited each.
    """
    schema = f"{TREES}, n_edits long, tokens_before long, n_tokens long, encoded_again long, n_bytes long"
    names = ("doc_id", "text", "starts", "sums")
    return trees.select(*names).mapInArrow(lambda batches: _edit(batches, tokenizer_path, find_edits), schema)


def count_after_edits(docs: DataFrame, tokenizer_path: str, find_edits: Callable[[bytes], list[Edit]] = mask_contacts) -> DataFrame:
    """Token counts of every row of ``docs`` before and after its edits, as ``edit_texts`` returns them.

    The trees are stored first, so the edits read them instead of encoding the texts.
    """
    trees = stored(token_trees(docs, tokenizer_path), "token-trees")
    return edit_texts(trees, tokenizer_path, find_edits).drop("text", "starts", "sums")


def masked_document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of all stored documents once contact details are masked."""
    return count_after_edits(read_table(spark, folder, "documents"), tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
