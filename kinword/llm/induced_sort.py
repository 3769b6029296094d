"""Suffix order and common prefixes of a byte text by induced sorting.

Only the suffixes that start a rising stretch behind a falling one are sorted by
comparing bytes. All others are induced: whoever stands before a suffix that has
its place takes the next place among the suffixes with its own first byte. One
scan upwards places the falling suffixes, one scan downwards the rising ones.

The places waiting to be scanned form a priority queue with one first-in
first-out lane per byte value. An entry carries the suffix and the length of
the prefix that it has in common with the entry before it. Lanes that outgrow
the memory they are given go on in a temporary file. The text itself and what is
known of each place stay in memory, so the text must fit there several times.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

#: Bytes of queue entries that stay in memory.
QUEUE_BYTES = 128 << 20
#: Entries that are scanned at a time.
STEP = 1 << 20


class Lanes:
    """A priority queue of (suffix, common prefix), ordered by first byte."""

    def __init__(self, memory: int = QUEUE_BYTES) -> None:
        self._lanes: list[list] = [[] for _ in range(256)]
        self._left = memory
        self._file = None

    def put(self, lane: int, suffixes: np.ndarray, common: np.ndarray) -> None:
        size = suffixes.nbytes + common.nbytes
        if size <= self._left:
            self._left -= size
            self._lanes[lane].append((suffixes, common))
            return
        if self._file is None:
            self._file = tempfile.TemporaryFile()
        at = self._file.seek(0, 2)
        suffixes.tofile(self._file)
        common.tofile(self._file)
        self._lanes[lane].append((at, len(suffixes)))

    def take(self, lane: int, backwards: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Entries of a lane, also those put there meanwhile, in large pieces."""
        waiting = self._lanes[lane]
        while waiting:
            pieces, size = [], 0
            while waiting and size < STEP:
                piece = self._load(waiting.pop() if backwards else waiting.pop(0))
                pieces.append(piece)
                size += len(piece[0])
            pieces = pieces[::-1] if backwards else pieces
            yield np.concatenate([p for p, _ in pieces]), np.concatenate([c for _, c in pieces])

    def _load(self, piece: tuple) -> tuple[np.ndarray, np.ndarray]:
        if isinstance(piece[0], np.ndarray):
            self._left += piece[0].nbytes + piece[1].nbytes
            return piece
        at, count = piece
        self._file.seek(at)
        return np.fromfile(self._file, np.int64, count), np.fromfile(self._file, np.int16, count)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of ``values[low:high]`` for every range; none is empty."""
    padded = np.append(values, np.int16(0))
    return np.minimum.reduceat(padded, np.stack([low, high], 1).reshape(-1))[::2]


class _Inducer:
    """Puts the suffixes before the scanned ones into their lanes."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, lanes: Lanes, depth: int) -> None:
        self.text, self.wanted, self.lanes, self.depth = text, wanted, lanes, depth
        #: Smallest common prefix scanned since the last entry of each lane.
        self.since = np.full(256, -1, np.int16)

    def scan(self, suffixes: np.ndarray, common: np.ndarray) -> None:
        before = suffixes - 1
        at = np.flatnonzero((suffixes > 0) & self.wanted[before])
        least = common.min()
        if not len(at):
            np.minimum(self.since, least, out=self.since)
            return
        first_byte = self.text[before[at]]
        order = np.argsort(first_byte, kind="stable")
        at, first_byte = at[order], first_byte[order]
        begins = np.flatnonzero(np.concatenate([[True], first_byte[1:] != first_byte[:-1]]))
        low = np.empty_like(at)
        low[1:] = at[:-1] + 1
        low[begins] = 0
        shared = _range_minimum(common, low, at + 1)
        lanes = first_byte[begins]
        shared[begins] = np.minimum(shared[begins], self.since[lanes])
        shared = np.minimum(shared + 1, self.depth).astype(np.int16)
        np.minimum(self.since, least, out=self.since)
        ends = np.append(begins[1:], len(at))
        for lane, a, b in zip(lanes.tolist(), begins.tolist(), ends.tolist()):
            rest = common[at[b - 1] + 1 :]
            self.since[lane] = rest.min() if len(rest) else self.depth
            self.lanes.put(lane, before[at[a:b]], shared[a:b])


def _leading_run(text: np.ndarray, run_end: np.ndarray, suffix: int, depth: int) -> int:
    return min(int(run_end[suffix]) - suffix, depth)


def _sorted_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes with one first byte in order of their first ``depth`` bytes, and
    the common prefix of each with the one before it."""
    words = -(-depth // 8)
    view = np.lib.stride_tricks.sliding_window_view(text, 8 * words)[seeds]
    blocks = np.ascontiguousarray(view).view(">u8").astype(np.uint64)
    order = np.lexsort(blocks.T[::-1])
    common = np.zeros(len(seeds), np.int16)
    view = view[order]
    differ = view[1:] != view[:-1]
    common[1:] = np.where(differ.any(1), differ.argmax(1), depth)
    return seeds[order], np.minimum(common, depth).astype(np.int16)


def sorted_suffixes(body: np.ndarray, depth: int, memory: int = QUEUE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of ``body`` (bytes below 255) in falling order, in pieces.

    Each comes with the length of the prefix it has in common with the suffix
    given before it, up to ``depth``. Suffixes that agree that far may come in any
    order.
    """
    n = len(body) + 1
    text = np.zeros(n + depth + 8, np.uint8)
    text[: n - 1] = body
    text[: n - 1] += 1
    change = np.flatnonzero(text[1:n] != text[: n - 1]) + 1
    run_end = np.repeat(np.append(change, n), np.diff(np.concatenate([[0], change, [n]])))
    rising = text[np.minimum(run_end, n)] > text[:n]
    rising[n - 1] = True
    falling = ~rising
    seeds = np.flatnonzero(rising[1:] & falling[:-1]) + 1
    seed_byte = text[seeds]
    seeds = seeds[np.argsort(seed_byte, kind="stable")]
    seed_cuts = np.searchsorted(np.sort(seed_byte), np.arange(257))

    up, placed, down = Lanes(memory), Lanes(memory), Lanes(memory)
    try:
        inducer = _Inducer(text, falling, up, depth)
        for byte in range(256):
            last = None
            for suffixes, common in up.take(byte):
                common[0] = common[0] if last is not None else 0
                inducer.scan(suffixes, common)
                placed.put(byte, suffixes, common)
                last = suffixes[-1]
            mine = seeds[seed_cuts[byte] : seed_cuts[byte + 1]]
            if len(mine):
                mine, common = _sorted_seeds(text, mine, depth)
                if last is not None:
                    common[0] = min(_leading_run(text, run_end, last, depth), _leading_run(text, run_end, mine[0], depth))
                inducer.scan(mine, common)
        inducer = _Inducer(text, rising, down, depth)
        for byte in range(255, -1, -1):
            last = None
            for suffixes, common in down.take(byte):
                common[0] = common[0] if last is not None else 0
                inducer.scan(suffixes, common)
                yield suffixes, common
                last = suffixes[-1]
            after = None
            for suffixes, common in placed.take(byte, backwards=True):
                # Turned round, each entry's common prefix is the next one's.
                suffixes, turned = suffixes[::-1], common[::-1]
                if after is not None:
                    first = after
                elif last is not None:
                    first = min(_leading_run(text, run_end, last, depth), _leading_run(text, run_end, suffixes[0], depth))
                else:
                    first = 0
                after = turned[-1]
                common = np.concatenate([[first], turned[:-1]]).astype(np.int16)
                inducer.scan(suffixes, common)
                yield suffixes, common
    finally:
        for lanes in (up, placed, down):
            lanes.close()
