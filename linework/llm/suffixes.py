"""Sorting the suffixes of a large byte array by induction, in whole batches.

Only the suffixes that start a rising run after a falling one are sorted
by comparison.  All others follow from them: the suffix one place to the
left of a sorted one belongs after those that its first byte has
received already.  A queue per first byte therefore works as a priority
queue.  Queues hold arrays, not single entries, and write them to disk
when they outgrow their share of memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

DEPTH = 56  # suffixes are ordered by this many bytes at least
_SYMBOLS = 7  # nine-bit symbols in one 64-bit key
MEMORY_ENTRIES = 1 << 24


class SymbolQueues:
    """First-in, first-out queues of positions, one for each first symbol."""

    def __init__(self, symbols: int, memory_entries: int = MEMORY_ENTRIES) -> None:
        self.held: list[list[np.ndarray]] = [[] for _ in range(symbols)]
        self.on_disk: list[list[tuple[int, int]]] = [[] for _ in range(symbols)]
        self.limit, self.n, self.file = memory_entries, 0, None

    def push(self, positions: np.ndarray, symbols: np.ndarray) -> None:
        """Appends every position to its symbol's queue, keeping the given order."""
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for s, part in zip(symbols[np.append(0, cuts)], np.split(positions, cuts), strict=True):
            self.held[s].append(part)
        self.n += len(positions)
        if self.n > self.limit:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile()  # noname: it is gone when the task ends, however it ends
        self.file.seek(0, 2)
        for s, parts in enumerate(self.held):
            if parts:
                part = np.concatenate(parts)
                self.on_disk[s].append((self.file.tell(), len(part)))
                part.tofile(self.file)
                self.held[s] = []
        self.file.flush()
        self.n = 0

    def pop(self, symbol: int) -> Iterator[np.ndarray]:
        """Empties one queue, oldest entries first."""
        for at, n in self.on_disk[symbol]:
            self.file.seek(at)
            yield np.fromfile(self.file, np.int64, n)
        parts, self.held[symbol], self.on_disk[symbol] = self.held[symbol], [], []
        self.n -= sum(map(len, parts))
        yield from parts


def symbol_keys(x: np.ndarray) -> np.ndarray:
    """At each place, the next seven symbols as one number that sorts like them."""
    padded = np.append(x, np.zeros(_SYMBOLS + DEPTH, x.dtype)).astype(np.uint64)
    keys = np.zeros(len(x) + DEPTH, np.uint64)
    for k in range(_SYMBOLS):
        keys = (keys << np.uint64(9)) | padded[k : k + len(keys)]
    return keys


def sort_suffixes(x: np.ndarray, keys: np.ndarray, memory_entries: int = MEMORY_ENTRIES) -> np.ndarray:
    """All positions of ``x`` but the last, in the order of their suffixes' first ``DEPTH`` symbols.

    ``x`` holds symbols below 512 and ends with a single 0, its smallest one.
    """
    ends = np.append(np.flatnonzero(x[1:] != x[:-1]), len(x) - 1)
    heads = x[ends].astype(np.int64)
    rises = np.append(heads[:-1] < heads[1:], True)
    rising = np.repeat(rises, np.diff(ends, prepend=-1))
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds = seeds[np.lexsort([keys[seeds + k] for k in range(DEPTH - _SYMBOLS, -1, -_SYMBOLS)])]
    symbols = int(x.max(initial=0)) + 1
    starts = np.searchsorted(x[seeds], np.arange(symbols + 1))

    falling_order: list[np.ndarray] = []
    queues = SymbolQueues(symbols, memory_entries)

    def send(positions: np.ndarray, symbol: int, kind: bool) -> np.ndarray:
        """Queues the left neighbours of one kind; those with the same first symbol come back."""
        left = positions[positions > 0] - 1
        left = left[rising[left] == kind]
        same = x[left] == symbol
        if not same.all():
            queues.push(left[~same], x[left[~same]])
        return left[same]

    def drain(symbol: int, kind: bool) -> np.ndarray:
        done = []
        for part in queues.pop(symbol):
            done.append(part)
        wave = np.concatenate(done) if done else np.zeros(0, np.int64)
        done = [wave]
        while len(wave):
            wave = send(wave, symbol, kind)
            done.append(wave)
        return np.concatenate(done)

    for s in range(symbols):
        falling_order.append(drain(s, False))
        send(seeds[starts[s] : starts[s + 1]], s, False)
    result: list[np.ndarray] = []
    for s in reversed(range(symbols)):
        result.append(drain(s, True)[::-1])
        result.append(falling_order[s])
        send(falling_order[s][::-1], s, True)
    return np.concatenate(result[::-1])


def repeated_windows(x: np.ndarray, keys: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """For each neighbour pair in ``order``, whether their first ``width`` symbols agree."""
    a, b = order[:-1], order[1:]
    same = np.ones(len(a), bool)
    for k in [*range(0, width - _SYMBOLS, _SYMBOLS), width - _SYMBOLS]:
        at = np.flatnonzero(same)
        same[at] = keys[a[at] + k] == keys[b[at] + k]
    return same
