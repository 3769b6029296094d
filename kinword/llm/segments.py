"""Cutting token sequences so that equal windows always fall into equal groups.

A *window* is a run of ``k`` tokens. To find the windows that repeat anywhere in
a collection without sending every window over the network, each is assigned
to its *anchor*: the gram of a few tokens with the smallest hash inside it. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a
*segment*, the stretch of text whose windows have one anchor in common, stands for
dozens of windows. Two windows can only be equal if their segments carry the same
anchor hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches from their hashes."""
    out = left >> np.uint64(31)
    out ^= left
    out *= _MULTIPLIER
    out += right
    return out


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """``out[i] = min(values[i : i + width])``."""
    out, size = values, 1
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


@dataclass
class Segments:
    """One entry per segment; ``start`` counts from the first token of all."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def find_segments(codes: np.ndarray, ends: np.ndarray, k: int, gram: int) -> Segments:
    """Segments of several sequences laid end to end.

    ``codes`` are 64-bit hashes of the tokens, ``ends`` the positions behind the
    last token of every sequence, ``gram`` a power of two below ``k``.
    ``content`` hashes all tokens of a segment.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < k:
        return Segments(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams, size, block = None, 1, codes
    while 2 * size <= k:
        if size == gram:
            grams = block
        block = _joined(block[:-size], block[size:])
        size *= 2
    if grams is None:
        grams = block
    order = (grams * _MULTIPLIER) & _HIGH
    order |= np.arange(len(order), dtype=np.uint64)
    at = (_window_minimum(order, k - gram + 1)[: len(codes) - k + 1] & _LOW).astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(len(at) + 1, np.int8)
    long = ends - starts >= k
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - k + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    new[starts[long]] = True
    first = np.flatnonzero(new)
    row = np.searchsorted(ends, first, "right")
    last = np.minimum(np.append(first[1:], len(at)), ends[row] - k + 1)
    windows = last - first
    length = windows + k - 1
    content = length.astype(np.uint64)
    # Four blocks, each over half as long as a window, cover a segment.
    for part in range(4):
        content = _joined(content, block[first + (length - size) * part // 3])
    return Segments(row, first, windows, grams[at[first]], content)
