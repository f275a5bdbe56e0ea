"""Packing tokenized documents into fixed windows by the sum-of-squares rule.

A document's full windows are cut off first.  What is left goes, in reading order,
into the open window whose fill level keeps the sum of squared level counts
smallest; an array counts the open windows at each level.  At the end of a task
the few open windows are poured together and cut anew, and the last partial
window is split into power-of-two lengths, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sentiloom.llm.arrow_batches import text_slices, texts_of
from sentiloom.llm.tokenization import text_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
#: Sequences sent to Spark at a time, some 2 MB of ids; finished ones wait in the worker's memory until then.
_ROWS = 256

# A piece: (doc_id, start, ids, doc_tokens).
Piece = tuple


class WindowPacker:
    """Fills windows of ``size`` ids; finished sequences collect in ``done``."""

    def __init__(self, size: int):
        self.size = size
        # levels[h]: open windows holding h ids.  A full window leaves the sum, which counts as -1/2 below.
        self.levels = np.zeros(size + 1)
        self.levels[size] = -0.5
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.done: list[list[Piece]] = []

    def best_level(self, length: int) -> int:
        """Level of the open window to use, 0 for a new one."""
        here, there = self.levels[1 : self.size - length + 1], self.levels[length + 1 :]
        change = np.where(here > 0, there - here + 1, np.inf)
        best = int(np.argmin(change)) if len(change) else 0
        new = self.levels[length] + 0.5
        return best + 1 if len(change) and change[best] <= new else 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.size:
            self.done.append([(doc_id, start, ids[start : start + self.size], total)])
            start += self.size
        length = total - start
        if not length:
            return
        level = self.best_level(length)
        window = []
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append((doc_id, start, ids[start:], total))
        if level + length == self.size:
            self.done.append(window)
        else:
            self.open[level + length].append(window)
            self.levels[level + length] += 1

    def finish(self) -> None:
        """Pour the open windows together, fullest first, and cut them into full ones and powers of two."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        left = sum(len(p[2]) for p in pieces)
        room, window = 0, []
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    window = []
                    self.done.append(window)
                part, ids = ids[:room], ids[room:]
                window.append((doc_id, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)


def _rows(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for number, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_id, start, ids, total in sequence:
            rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
            offset += len(ids)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    Every document's ids, closed by ``end_id``, lie in exactly one piece each; a null
    or empty text is its end id alone.  Repeated rows are packed each for itself, an
    empty table gives no rows, and columns other than ``doc_id`` and ``text`` are not read.
    Tasks pack their own part of the table, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer_path), WindowPacker(window)
        next_id = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_batch(texts_of(batch))):
                packer.add(doc_id, np.append(ids, np.uint32(end_id)))
            while len(packer.done) >= _ROWS:
                yield _rows(packer.done[:_ROWS], next_id)
                packer.done, next_id = packer.done[_ROWS:], next_id + _ROWS
        packer.finish()
        while packer.done:
            yield _rows(packer.done[:_ROWS], next_id)
            packer.done, next_id = packer.done[_ROWS:], next_id + _ROWS

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
