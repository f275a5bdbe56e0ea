"""Replay de-duplication for a stream keyed by one column.

Spark's streaming ``dropDuplicates`` sends every copy of a key to the one task
that owns it in the state store.  A key re-sent many times in a micro-batch (a
reconnect storm replaying the same offsets) would then pile into that one task.
``drop_replays`` first keeps only the first row per key inside each Arrow batch
of the read tasks, without a shuffle, so a batch of thousands of copies sends
one row to the keyed exchange; the state store then passes each key once across
all micro-batches and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def first_rows_per_key(key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Filter for ``mapInArrow``: the first row of each key value in every batch.

    All nulls count as one key, as in ``dropDuplicates``.  Nothing is remembered
    from one batch to the next, so memory does not grow with the input.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pc.dictionary_encode(batch.column(key), null_encoding="encode").indices
            _, first = np.unique(codes.to_numpy(zero_copy_only=False), return_index=True)
            yield batch.take(pa.array(np.sort(first)))

    return collapse


def drop_replays(stream: DataFrame, key: str) -> DataFrame:
    """Each key value once across the whole stream, whatever order copies arrive in."""
    collapsed = stream.mapInArrow(first_rows_per_key(key), stream.schema)
    return collapsed.dropDuplicates([key])
