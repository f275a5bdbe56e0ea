"""BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that stand side by side in no token of the vocabulary can
never be merged, so every place where they meet is a certain cut.  The fragments
between cuts are encoded independently and their ids concatenated.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentiloom.llm.arrow_batches import text_slices, texts_of
from sentiloom.llm.tokenization import WORD_PIECES, TextEncoder

_ARROW = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


class BoundaryEncoder(TextEncoder):
    """Encodes the fragments between forced boundaries of a file with marked word ends."""

    def __init__(self, path: str):
        super().__init__(path)
        if not self.word_end:
            raise ValueError("a tokenizer file with an end-of-word suffix is needed")
        self.inner_pairs = {pair for raw in self.token_bytes.values() for pair in zip(raw, raw[1:])}
        names = self.library.get_vocab(with_added_tokens=True)
        self.names = [""] * (max(names.values()) + 1)
        for token, number in names.items():
            self.names[number] = token

    def fragments(self, marked: bytes) -> list[bytes]:
        cuts = [i for i, pair in enumerate(zip(marked, marked[1:]), 1) if pair not in self.inner_pairs]
        return [marked[a:b] for a, b in zip([0, *cuts], [*cuts, len(marked)])]

    def encode_piece(self, piece: str) -> list[int]:
        marked = "\0".join([*WORD_PIECES.findall(piece), ""]).encode("utf-8")
        if not marked:
            return []
        encode = self.core._core_bpe.encode_single_piece
        return [i for fragment in self.fragments(marked) for i in encode(fragment)]

    def decode(self, ids: np.ndarray) -> str:
        """The token strings joined by spaces, as the library does for a file without a decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def boundary_encoder(path: str) -> BoundaryEncoder:
    """One encoder per file and Python worker."""
    return BoundaryEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for each row of ``docs``.

    A null or empty text has no ids and decodes to the empty text.  Repeated rows give
    repeated results and columns other than ``doc_id`` and ``text`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = boundary_encoder(tokenizer_path)
        for batch in text_slices(batches):
            ids = encoder.encode_batch(texts_of(batch))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    pa.array([encoder.decode(x) for x in ids], pa.string()),
                ],
                schema=_ARROW,
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
