"""Whole columns of text as flat byte arrays, cut into words and hashed with numpy.

Texts reach Python in Arrow batches, whose strings already lie end to end
in one buffer.  Working on that buffer keeps per-word Python objects out
of the hot path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
TERM_BYTES = np.zeros(256, dtype=bool)  # ASCII letters and digits, and every byte of other characters
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    A null text counts as empty; a text longer than ``limit`` is a run of
    its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if n == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class SpanHasher:
    """64-bit hashes of any spans of a byte array in constant time each.

    A prefix sum of byte codes times powers of an odd base gives a span's
    polynomial; multiplying by the inverse power removes its position.
    """

    def __init__(self) -> None:
        self._grow(CHUNK_BYTES + 1)

    def _grow(self, n: int) -> None:
        self.up = powers(_BASE, n)
        self.down = powers(pow(_BASE, -1, 1 << 64), n)

    def sums(self, data: np.ndarray) -> np.ndarray:
        n = len(data)
        if n > len(self.up):
            self._grow(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[:n], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start])


class WordHasher(SpanHasher):
    """Words (runs without ASCII white space) of a byte array and their hashes."""

    def words(
        self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, row, hash) of every word; ``inside`` marks the bytes of words where white space alone doesn't part them."""
        n = len(data)
        if n == 0:
            none = np.zeros(0, np.int64)
            return none, none, none, np.zeros(0, np.uint64)
        inside = ~_WHITE[data] if inside is None else inside
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        row_starts = offsets[:-1][np.diff(offsets) > 0]
        begins[row_starts] = inside[row_starts]
        ends = inside
        ends[:-1] &= ~inside[1:] | begins[1:]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = self.spans(self.sums(data), start, end)
        row = np.searchsorted(offsets, start, side="right") - 1
        return start, end, row, hashes
