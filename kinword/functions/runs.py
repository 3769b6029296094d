"""Reading sorted partitions group by group without one Python call per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never cut a run of rows with equal ``keys`` (integer columns),
    each with the positions where its runs begin, and its length at the end."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(len(batch), bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        new[0] = last is None or last != tuple(c[0] for c in columns)
        last = tuple(c[-1] for c in columns)
        starts = np.flatnonzero(new)
        if len(starts):
            if held or starts[0]:
                yield _cut([*held, batch.slice(0, starts[0])], keys)
            if starts[0] != starts[-1]:
                yield _cut([batch.slice(starts[0], starts[-1] - starts[0])], keys)
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if held:
        yield _cut(held, keys)


def _cut(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    new = np.ones(len(table) + 1, bool)
    new[1:-1] = False
    for key in keys:
        column = table[key].to_numpy()
        new[1:-1] |= column[1:] != column[:-1]
    return table, np.flatnonzero(new)
