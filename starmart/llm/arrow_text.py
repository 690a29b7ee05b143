"""Text columns of Arrow batches as byte arrays: slicing, ASCII words and word hashes.

The helpers work on whole batches with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is one slice of its own.
SLICE_BYTES = 4 << 20

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = np.zeros(256, np.bool_)
WHITE_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

#: Byte values with A-Z folded to a-z and everything else unchanged.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the start of every text; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts hold about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = [mix(np.arange(1 + 256 * i, 257 + 256 * i, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for i in range(2)]
_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    powers = np.ones(_BLOCK, np.uint64)
    powers[1:] = np.uint64(base)
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_UP_BLOCK, _DOWN_BLOCK = pow(_BASE, _BLOCK, 1 << 64), pow(_BASE, -_BLOCK, 1 << 64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``; spans ascend and don't overlap.

    A span's hash is the polynomial of its bytes in an odd base modulo 2**64, read off one running
    sum over all bytes and shifted back by the inverse power of its start.  Seeds 0 and 1 give
    independent hashes.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = _BYTE_VALUES[seed][data]
    up = 1
    for at in range(0, len(terms), _BLOCK):
        part = terms[at : at + _BLOCK]
        part *= _UP[: len(part)]
        part *= np.uint64(up)
        up = up * _UP_BLOCK % (1 << 64)
    np.cumsum(terms, out=terms)
    sums = terms[ends - 1] - np.where(starts > 0, terms[np.maximum(starts, 1) - 1], np.uint64(0))
    blocks = np.ones(len(data) // _BLOCK + 1, np.uint64)
    blocks[1:] = np.uint64(_DOWN_BLOCK)
    shift = _DOWN[starts % _BLOCK] * np.multiply.accumulate(blocks)[starts // _BLOCK]
    return mix(sums * shift + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs without ASCII white space, and each text's first word index.

    The last array has one more entry than there are texts, as Arrow offsets have.
    """
    solid = np.zeros(len(data) + 1, np.bool_)
    np.logical_not(WHITE_SPACE[data], out=solid[:-1])
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = solid[edges]  # a word never runs from one text into the next
    starts = np.flatnonzero(begins)
    stops = solid[:-1] & ~solid[1:]
    before = edges[edges > 0] - 1
    stops[before] = solid[before]
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)
