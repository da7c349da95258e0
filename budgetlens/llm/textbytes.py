"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts becomes one byte buffer. Words are runs of bytes outside a separator set; each
gets a 64-bit hash from running sums of byte values times powers of an odd number, so the cost
is a few passes over the buffer, whatever the words are. Windows of words are hashed alike.
Different words or windows share a hash with a chance of about 2**-56, which the operators that
compare hashes accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Different words whose tokens a process remembers before it forgets them all.
CACHED_WORDS = 400_000
_LONG_BYTES = 256
_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1

ASCII_SPACE = bytes([32, *range(9, 14)])
NOT_LETTER_OR_DIGIT = bytes(b for b in range(128) if not chr(b).isalnum())


class Words(NamedTuple):
    """Words of a slice of texts; ``offsets[i]:offsets[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``most`` bytes each; a longer text stands alone."""
    sizes = np.nan_to_num(pc.binary_length(batch.column(column))
                          .to_numpy(zero_copy_only=False).astype("float64"))
    part = ((np.cumsum(sizes) - 1).clip(0) // most).astype("int64")
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for ``2**bits`` positions."""
    def of(base: int) -> np.ndarray:
        out = np.ones(1, dtype="uint64")
        for _ in range(bits):
            out = np.concatenate([out, out * np.uint64(base)])
            base = base * base & _MASK
        return out
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _tables(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    values = mixed(np.arange(1, 257, dtype="uint64") * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return inside, values


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts end to end, and where each begins; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = "int64" if pa.types.is_large_string(texts.type) else "int32"
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=wide)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype("int64")
    raw = np.frombuffer(data, dtype="uint8") if data is not None else np.empty(0, "uint8")
    return raw[at[0]:at[-1]], at - at[0]


def words_of(texts: pa.Array, separators: bytes = ASCII_SPACE, fold_case: bool = False) -> Words:
    """Splits every text at runs of ``separators``; ``fold_case`` hashes A-Z like a-z."""
    data, at = text_buffer(texts)
    inside, values = _tables(separators, fold_case)
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = at[1:] > at[:-1]
    first[at[:-1][filled]] = word[at[:-1][filled]]
    last[at[1:][filled] - 1] = word[at[1:][filled] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype="uint64")
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, at))


def word_sums(words: Words) -> np.ndarray:
    """Running sums from which :func:`span_hashes` hashes any stretch of words."""
    up, _ = _powers(max(20, int(len(words.hashes)).bit_length()))
    sums = np.zeros(len(words.hashes) + 1, dtype="uint64")
    np.cumsum(words.hashes * up[:len(words.hashes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words ``begin`` to ``end`` (exclusive); equal word sequences hash alike."""
    _, down = _powers(max(20, int(len(sums) - 1).bit_length()))
    return mixed((sums[end] - sums[begin]) * down[begin])


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Places where ``length`` consecutive entries of one text begin."""
    total = int(offsets[-1])
    limit = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(length, total + length) <= limit)


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``length`` consecutive words of one text, and the index of each
    window's first word."""
    at = window_starts(words.offsets, length)
    return span_hashes(word_sums(words), at, at + length), at


def sliding(operation: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``operation`` (minimum or maximum) over every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = operation(values[:-step], values[step:])
        span += step
    return values


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key of each different string among byte spans of ``data``, a span that holds it, and the
    number of each span's string.

    Keys are 64-bit hashes. Long spans get a cryptographic one, as texts exist that are made to
    collide in running sums.
    """
    up, down = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype="uint64")
    np.cumsum(_tables(b"", False)[1][data] * up[:len(data)], out=sums[1:])
    keys = mixed((sums[ends] - sums[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts > _LONG_BYTES).tolist():
        keys[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest())
    return np.unique(keys, return_index=True, return_inverse=True)


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The strings of byte spans of ``data``."""
    offsets = np.append(0, np.cumsum(ends - starts))
    data = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.Array.from_buffers(pa.large_string(), len(starts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)]).to_pylist()
