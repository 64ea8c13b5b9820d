"""Hashes of all words of many texts at once, straight from Arrow's buffers.

Words are runs of bytes of the UTF-8 text, so a text is never decoded and no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a longer text is taken alone.
SLICE_BYTES = 4 << 20

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)

#: Runs of ASCII letters, ASCII digits and everything outside ASCII.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in _BYTES])
#: Runs of ASCII letters and everything outside ASCII.
ALPHABETIC = np.array([b > 127 or chr(b).isalpha() for b in _BYTES])
#: Runs of anything but ASCII white space.
UNSPACED = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))

#: Each byte with A-Z lower-cased.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in runs of whole texts that hold at most about ``most`` bytes each."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the n + 1 offsets between texts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins and ends of all words in ``data``, and the n + 1 word numbers at which texts begin."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first, last = offsets[:-1], offsets[1:] - 1
    first, last = first[first < len(data)], last[last >= 0]
    begins[first], ends[last] = inside[first], inside[last]  # a word ends with its text
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64),
                                            np.full(_BLOCK, base, np.uint64)]))
                 for base in (_BASE, inverse))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, without collisions."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes, A-Z lower-cased; spans don't overlap."""
    powers, inverses = _powers()
    out = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        start = begins[at]
        end = max(at + 1, int(np.searchsorted(ends, start + _BLOCK, side="right")))
        if ends[end - 1] - start > _BLOCK:  # one word of more than a block
            value = 0
            for i in range(start, ends[at], _BLOCK):
                part = LOWER[data[i:min(i + _BLOCK, ends[at])]].astype(np.uint64) + np.uint64(1)
                value += int((part * powers[:len(part)]).sum()) * pow(_BASE, int(i - start), 1 << 64)
            out[at] = value % (1 << 64)
        else:
            part = LOWER[data[start:ends[end - 1]]].astype(np.uint64) + np.uint64(1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * powers[:len(part)], out=sums[1:])
            b = begins[at:end] - start
            out[at:end] = (sums[ends[at:end] - start] - sums[b]) * inverses[b]
        at = end
    return mixed(out)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the n + 1 word numbers at which texts begin."""
    data, offsets = text_bytes(texts)
    begins, ends, bounds = word_spans(data, offsets, word_bytes)
    return hash_spans(data, begins, ends), bounds


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + words[i:i + count]
    return mixed(out)
