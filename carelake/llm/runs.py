"""Groups of rows in a sorted stream of Arrow batches, without a call for each group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of consecutive rows that cut no group apart, with (start, end) of larger groups.

    The first ``keys`` columns, integers, name a row's group; groups of one row are not
    listed. Memory holds a batch and the group that it ends in.
    """
    held: pa.Table | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
        if held is None or not held.num_rows:
            continue
        names = np.stack([held.column(i).to_numpy() for i in range(keys)])
        cuts = np.flatnonzero(np.any(names[:, 1:] != names[:, :-1], axis=0)) + 1
        end = held.num_rows if batch is None else int(cuts[-1]) if len(cuts) else 0
        if end:
            edges = np.concatenate([[0], cuts[cuts < end], [end]])
            large = np.flatnonzero(np.diff(edges) > 1)
            yield held.slice(0, end), list(zip(edges[large].tolist(), edges[large + 1].tolist()))
            held = held.slice(end)
