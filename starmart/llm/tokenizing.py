"""Whole texts to token ids with the ``tokenizers`` library, encoding each distinct piece once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.arrow_text import WHITE_SPACE, text_buffers

#: Distinct pieces handed to the tokenizer at once, which bounds the memory of its results.
ENCODE_ROWS = 20_000
#: Text bytes cut into pieces at once.
ENCODE_BYTES = 12 << 20
#: Pieces in one input of a tokenizer that gives white space no ids.
JOINED_ROWS = 200
#: Encoded pieces that a Python worker remembers (about 30 MB).
KNOWN_PIECES = 1_000_000

_LETTER = np.zeros(256, np.bool_)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_MARK = np.zeros(256, np.bool_)
_MARK[[i for i in range(0x21, 0x7F) if not chr(i).isalnum()]] = True


class PieceEncoder:
    """A tokenizer with the pieces it has encoded lately, which recur from batch to batch."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        drops_space = not self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.encode_some = encode_joined if drops_space else encode_apart
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [re.compile(re.escape(t.content.encode())) for t in added]
        # Such tokens are looked for in the normalized text, so their places in the text aren't known.
        self.whole_texts = self.tokenizer.normalizer is not None and any(t.normalized for t in added)
        self.pieces = pa.array([], pa.large_string())
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def places(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """Where ``counts`` holds each of the distinct ``pieces``, once the new ones are encoded."""
        found = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(pc.is_null(found))
        parts = [self.encode_some(self.tokenizer, new.slice(at, ENCODE_ROWS).to_pylist()) for at in range(0, len(new), ENCODE_ROWS)]
        places = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.pieces) + np.arange(len(new))
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.counts = np.concatenate([self.counts, *[p[0] for p in parts]])
        self.ids = np.concatenate([self.ids, *[p[1] for p in parts]])
        return places

    def trim(self) -> None:
        """Forget everything once it is more than ``KNOWN_PIECES``, which bounds the memory."""
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces, self.counts, self.ids = self.pieces[:0], self.counts[:0], self.ids[:0]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> PieceEncoder:
    """The tokenizer stored at ``path``, loaded once per Python worker."""
    return PieceEncoder(path)


def space_cuts(data: np.ndarray) -> np.ndarray:
    """True where ASCII white space follows a character that isn't white space.

    The split patterns of the supported tokenizers never match across such a place, so cutting a text
    there doesn't change its token ids.  After bytes that may end Unicode's own white space (U+0085,
    U+00A0, U+1680, U+2000 to U+3000) no cut is made.
    """
    space = WHITE_SPACE[data]
    cut = np.zeros(len(data), np.bool_)
    cut[1:] = space[1:] & ~space[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return cut


def piece_starts(data: np.ndarray, offsets: np.ndarray, encoder: PieceEncoder) -> np.ndarray:
    """Starts of pieces that can be encoded on their own, in every text.

    Besides ``space_cuts``, a text can be cut between an ASCII letter and an ASCII punctuation mark.
    No cut is made inside or beside a token that was added to the tokenizer, such as ``<|endoftext|>``:
    it is recognised only as a whole, and may depend on the characters next to it.
    """
    cut = space_cuts(data)
    cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    for token in encoder.added:
        found = token.search(data)
        while found:
            cut[found.start() : found.end() + 1] = False
            found = token.search(data, found.start() + 1)
    if encoder.whole_texts:
        cut[:] = False
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def encode_apart(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each text, and all their ids in turn."""
    found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return counts, np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))


def encode_joined(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode_apart``, for a tokenizer that gives white space no ids.

    Lines of many texts are one input, which saves the cost of an input for each short text.
    """
    groups = [texts[i : i + JOINED_ROWS] for i in range(0, len(texts), JOINED_ROWS)]
    counts, ids = [], []
    for group, found in zip(groups, tokenizer.encode_batch(["\n".join(g) for g in groups], add_special_tokens=False), strict=True):
        ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)) + 1)
        places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        counts.append(np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(group)))
        ids.append(np.array(found.ids, np.int32))
    return np.concatenate(counts), np.concatenate(ids)


def encode_column(encoder: PieceEncoder, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text of a string column, and the place where each text's ids start.

    Special tokens are not added.  NULL and empty texts have no ids.  The second array has one
    more entry than there are texts.
    """
    data, offsets = text_buffers(column)
    starts = piece_starts(data, offsets, encoder)
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    which = encoder.places(pieces.dictionary)[pieces.indices.to_numpy()]
    counts = encoder.counts[which]
    first = (np.cumsum(encoder.counts) - encoder.counts)[which]
    ends = np.concatenate([[0], np.cumsum(counts)])
    ids = encoder.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], counts)]
    encoder.trim()
    return ids, ends[np.searchsorted(starts, offsets)]
