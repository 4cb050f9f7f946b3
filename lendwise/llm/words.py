"""Hashes of words and word windows for whole Arrow columns of text.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit and depend on the words alone, so equal word sequences in
different documents, batches or runs have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Texts are hashed in blocks of about this many bytes, so temporary arrays stay small.
BLOCK_BYTES = 2 << 20

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values(lower: bool, letters_only: bool) -> np.ndarray:
    """One random value per byte, 0 for separators; ``lower`` folds A-Z into a-z."""
    values = mix(np.arange(1, 257, dtype=_U))
    if lower:
        values[65:91] = values[97:123]
    if letters_only:
        plain = [b for b in range(128) if not chr(b).isalnum()]
        values[plain] = 0
    values[list(SEPARATORS)] = 0
    return values


_TABLES = {(low, only): _byte_values(low, only) for low in (False, True) for only in (False, True)}


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTables:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=_U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, BLOCK_BYTES * 2)
            self.up, self.down = _powers(n, _STEP), _powers(n, pow(_STEP, -1, 1 << 64))
        return self.up, self.down


_POWERS = _PowerTables()


@dataclass
class WordBlock:
    """Words of consecutive texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``first + i``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    #: Bytes of each word, if asked for.
    sizes: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words, and which of them lie within one text."""
        n = max(len(self.hashes) - size + 1, 0)
        counts = np.diff(self.bounds)
        left = np.repeat(self.bounds[1:], counts)[:n] - np.arange(n)
        return window_hashes(self.hashes, size), left >= size


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbours, built from runs of half the length."""
    if len(words) < size:
        return np.empty(0, dtype=_U)
    if size == 1:
        return words
    half = size // 2
    a = window_hashes(words, half)
    b = a[half:] if size == 2 * half else window_hashes(words, size - half)[half:]
    n = len(words) - size + 1
    return mix(a[:n] * _U(0xD6E8FEB86659FD93) + b[:n] + _U(size))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return starts, np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)


def word_blocks(texts: pa.Array, lower: bool = False, letters_only: bool = False, sized: bool = False) -> Iterator[WordBlock]:
    """Hash every word of every text, a block of whole texts at a time.

    ``lower`` treats A-Z as a-z; ``letters_only`` also treats ASCII punctuation as blank; ``sized`` gives
    the length of each word too.
    """
    if not len(texts):
        return
    starts, data = text_buffers(texts)
    table = _TABLES[lower, letters_only]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, side="right")) - 1)
        offsets = starts[first : last + 1] - starts[first]
        values = table[data[starts[first] : starts[last]]]
        inside = values != 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cuts = offsets[:-1][np.diff(offsets) > 0]
        opens[cuts] = inside[cuts]
        at = np.flatnonzero(opens)
        lengths = np.empty(0, dtype=np.int64)
        if sized:
            closes = inside.copy()
            closes[:-1] &= ~inside[1:] | opens[1:]
            lengths = np.flatnonzero(closes) + 1 - at
        if len(at):
            up, down = _POWERS.get(len(values))
            values *= up[: len(values)]
            hashes = mix(np.add.reduceat(values, at) * down[at])
        else:
            hashes = np.empty(0, dtype=_U)
        yield WordBlock(first, np.searchsorted(at, offsets), hashes, lengths)
        first = last
