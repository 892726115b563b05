"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Tasks receive texts in Arrow batches.  ``blocks`` cuts a batch into runs of
whole texts of about a megabyte, so memory stays bounded however many rows a
batch holds, and ``Words`` finds and hashes the words of one such run without
a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: Bytes hashed with one table of powers.
SPAN = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Byte classes of a word character.
NOT_SPACE = ~_WHITE_SPACE
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER: dict[int, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n + 1 of each."""
    if n > SPAN:
        return _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
    if not _POWER:
        _POWER[0], _POWER[1] = _powers(_BASE, SPAN + 1), _powers(_INVERSE, SPAN + 1)
    return _POWER[0], _POWER[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _EXACT) -> np.ndarray:
    """64-bit hash of each byte span; spans are ascending and do not overlap.

    A polynomial hash read off running sums.  Sums start anew every ``SPAN``
    bytes at a span's start, so a very long text needs no larger tables.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + SPAN, side="right")))
        n = int(ends[last - 1] - base)
        power, inverse = _power_tables(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[base : base + n]] * power[:n], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs ``(low, high, bytes, offsets)`` of whole texts, each run of about ``limit`` bytes.

    A null is an empty text.  A text longer than the limit is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        own = offsets[low : high + 1]
        yield low, high, data[own[0] : own[-1]], own - own[0]
        low = high


class Words:
    """The words of one run of texts.

    ``starts`` and ``ends`` are byte positions, ``counts`` the words of each
    text, ``first`` the index of each text's first word (one more at the end).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, characters: np.ndarray = NOT_SPACE):
        inside = characters[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(offsets))
        heads, tails = offsets[filled], offsets[filled + 1] - 1
        opens[heads], closes[tails] = inside[heads], inside[tails]
        self.data = data
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """The index of the text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash per word; ``fold_case`` treats A-Z as a-z."""
        return hash_spans(self.data, self.starts, self.ends, _FOLDED if fold_case else _EXACT)


def fold(columns: list[np.ndarray]) -> np.ndarray:
    """Rabin-Karp hash of the word sequence that each row of the columns holds."""
    out = columns[0].copy()
    for column in columns[1:]:
        out *= _SHINGLE_BASE
        out += column
    return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by the index of the first one."""
    n = max(0, len(hashes) - size + 1)
    return fold([hashes[k : k + n] for k in range(size)])


def window_starts(words: Words, size: int) -> np.ndarray:
    """Whether a window of ``size`` words that starts at each word ends in the same text."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
    return room >= size


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``start .. start + length``."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if len(lengths) else np.zeros(0, int)
    return np.arange(total) + shift
