"""Words of whole text columns as numpy arrays, a few million characters at a time.

The operators of this package look at texts as sequences of words.  Inside a
task, an Arrow batch of texts is cut into blocks of rows, and each block is split
and hashed with array operations on its UTF-8 bytes.  No text is shortened: a text
longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def byte_class(*separator_ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values belong to words, given the ranges that separate them."""
    inside = np.ones(256, bool)
    for low, high in separator_ranges:
        inside[low:high + 1] = False
    return inside


#: Words are separated by the space and the ASCII control characters from tab to return.
SPACED_WORDS = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII digits, lower-case ASCII letters and non-ASCII characters.
PLAIN_WORDS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:size]


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  base: int) -> np.ndarray:
    """A hash of each range of ``codes`` that does not depend on where the range lies."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(base, len(codes)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * _power_table(inverse, len(codes) + 1)[starts])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash of each run of hashed items, given where the runs start and end."""
    return _range_hashes(hashes, starts, ends, _WORD_BASES[0])


@dataclass
class Words:
    """The words of a block of texts.

    ``first[i]`` to ``first[i + 1]`` number the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``, the block's (possibly lower-cased) bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_hashes(self, seed: int = 0) -> np.ndarray:
        """One hash of each text's whole word sequence."""
        codes = mix(self.hashes + np.uint64(_BYTE_BASE)) if seed else self.hashes
        return _range_hashes(codes, self.first[:-1], self.first[1:], _WORD_BASES[seed])

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        return word_windows(self.hashes, self.first, size, seed)


def word_windows(hashes: np.ndarray, first: np.ndarray, size: int, seed: int = 0
                 ) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words; ``seed`` 0 and 1 hash independently."""
    limit = np.repeat(first[1:], np.diff(first)) - size
    starts = np.flatnonzero(np.arange(len(hashes)) <= limit)
    codes = mix(hashes + np.uint64(_BYTE_BASE)) if seed else hashes
    return starts, _range_hashes(codes, starts, starts + size, _WORD_BASES[seed])


def split_words(texts: pa.Array, inside: np.ndarray = SPACED_WORDS, lower: bool = False) -> Words:
    """Split every text of an Arrow string array; a null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    if size:
        data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    else:
        data = np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    word = np.zeros(size + 2, bool)
    word[1:-1] = inside[data]
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return Words(data, starts, ends, np.searchsorted(starts, offsets),
                 _range_hashes(_BYTE_CODES[data], starts, ends, _BYTE_BASE | 1))


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``max_bytes``, or a single longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(block, block[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop
