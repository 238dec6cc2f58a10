"""Vectorised words of whole texts, straight from Arrow's buffers.

A text is cut into words by a table of the byte values that may stand in a
word; since UTF-8 uses only bytes from 0x80 up for other characters, bytes are
enough.  Every word gets a 64-bit hash; sequences of words get hashes of their
words' hashes.  All work is done on arrays, a few megabytes of text at a time,
so memory stays bounded whatever a batch or a single text holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]

# Words separated by ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# Words of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_factors = [np.empty(0, np.uint64)]


def _position_factors(n: int) -> np.ndarray:
    """An odd factor for each position in a word.

    They follow no rule that a word's letters could follow too, as the powers of
    one number do: long words of a few repeated letters would get equal hashes.
    """
    if len(_factors[0]) < n:
        _factors[0] = mix(np.arange(1, max(n, HASH_BYTES) + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    return _factors[0]


class Texts:
    """Words of consecutive texts: byte spans, owners and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED,
                 fold_case: bool = True):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        inside = letters[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges], after[edges - 1] = False, False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, offsets)  # first word of each text, and the end
        self.counts = np.diff(self.bounds)
        self._codes = _FOLDED if fold_case else _CODES
        self._hashes: np.ndarray | None = None

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), self.counts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; spans are in order and don't overlap."""
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_BYTES, "right")))
            lo, hi = int(starts[i]), int(ends[j - 1])
            a, b = starts[i:j] - lo, ends[i:j] - lo
            place = np.arange(hi - lo) - np.repeat(a, np.diff(a, append=hi - lo))
            sums = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(self._codes[self.data[lo:hi]] * _position_factors(hi - lo)[place], out=sums[1:])
            out[i:j] = mix(sums[b] - sums[a] + (b - a).astype(np.uint64))
            i = j
        return out

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self.span_hashes(self.starts, self.ends)
        return self._hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words that lies within one text."""
        h, n = self.hashes, len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        owners = self.owners
        first = np.flatnonzero(owners[:n] == owners[size - 1:])
        return first, sequence_hash([h[first + k] for k in range(size)])


def sequence_hash(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of word hashes, read from the first column to the last."""
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        out = mix(out * np.uint64(_BASE) + column)
    return out


def sliced(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of slices of at most ``most`` bytes, or of one longer text.

    A null text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
