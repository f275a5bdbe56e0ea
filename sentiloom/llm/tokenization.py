"""Fast text encoding with the ids of a ``tokenizers`` JSON file.

The merge table of the file is handed to tiktoken's merge loop, which is several
times faster than the library itself.  Texts on which the two could differ
(scripts outside Latin, control characters, special tokens spelled out in the
text, runs of a thousand characters without a break) go through the library.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from sentiloom.llm.span_hash import hash_spans

# The split rule of byte-level BPE files.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same idea for files that drop white space and mark word ends; ²³¹¼½¾ are numbers, not letters.
WORD_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+")
# Everything but plain ASCII, Latin letters and general punctuation.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e\xa1-ſ‐-‧‰-⁞€]")
LONG_RUN = 1000
#: Distinct pieces whose ids a worker remembers.
REMEMBERED = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def longest_run(data: bytes) -> int:
    """Bytes in the longest run that is all white space or all anything else."""
    blank = np.frombuffer(data, np.uint8) <= 32
    edges = np.flatnonzero(np.diff(blank))
    return int(np.diff(np.concatenate([[-1], edges, [len(blank) - 1]])).max()) if len(blank) else 0


class TextEncoder:
    """Encodes texts to the ids that the library gives without adding special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.word_end = spec["model"]["end_of_word_suffix"]
        byte_of = byte_alphabet()
        self.token_bytes: dict[int, bytes] = {}
        for token, number in spec["model"]["vocab"].items():
            # A word end becomes a zero byte; texts that hold one go through the library.
            ends = bool(self.word_end) and token.endswith(self.word_end)
            raw = bytes(byte_of[c] for c in (token[: -len(self.word_end)] if ends else token))
            self.token_bytes[number] = raw + b"\0" * ends
        self.core = tiktoken.Encoding(
            "file",
            pat_str=r"[^\x00]+\x00" if self.word_end else BYTE_PIECES,
            mergeable_ranks={raw: number for number, raw in self.token_bytes.items()},
            special_tokens={},
        )
        self._forget()

    def plain(self, text: str) -> bool:
        """Whether the fast path gives the library's ids for ``text``."""
        return not (
            UNUSUAL.search(text)
            or ("<|" in text and any(s in text for s in self.special))
            or longest_run(text.encode("utf-8")) > LONG_RUN
        )

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a plain text without white space, but for one leading space in byte-level files."""
        if self.word_end:
            piece = "\0".join([*WORD_PIECES.findall(piece), ""])
        return self.core._core_bpe.encode_ordinary(piece)

    def piece_starts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Where the texts in ``data`` can be cut without changing any id.

        A space goes with the word after it.  Of a longer run of white space, only
        the last character touches the next word.
        """
        blank = data <= 32
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = blank[1:] != blank[:-1]
        edge[text_starts] = True
        word = np.flatnonzero(edge[:-1] & ~blank)
        first = np.zeros(len(data) + 1, bool)
        first[text_starts] = True
        after_blank = word[~first[word]]
        edge[after_blank - 1] = True
        edge[after_blank[data[after_blank - 1] == 32]] = False
        return np.flatnonzero(edge[:-1])

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """``encode`` of each text; repeated words are looked up, not encoded again."""
        plain = [i for i, t in enumerate(texts) if t and self.plain(t)]
        out = [None] * len(texts)
        for i in set(range(len(texts))).difference(plain):
            out[i] = self.encode(texts[i])
        if not plain:
            return out
        raw = [(texts[i].lower() if self.word_end else texts[i]).encode("utf-8") for i in plain]
        data = np.frombuffer(b"".join(raw), np.uint8)
        text_ends = np.cumsum([len(r) for r in raw])
        starts = self.piece_starts(data, np.concatenate([[0], text_ends[:-1]]))
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        at = self._remember(distinct, data, starts[first], ends[first])[which]
        sizes = self.sizes[at]
        stops = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.offsets[at] - (stops - sizes), sizes) + np.arange(stops[-1])]
        cuts = np.concatenate([[0], stops])[np.searchsorted(starts, text_ends)]
        for i, part in zip(plain, np.split(ids, cuts[:-1])):
            out[i] = part
        return out

    def _remember(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions of the pieces' ids in ``offsets`` and ``sizes``; encodes the pieces not met before."""
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            text = data.tobytes()
            lists = [self.encode_piece(text[s:e].decode("utf-8")) for s, e in zip(starts[new].tolist(), ends[new].tolist())]
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            offsets = len(self.pool) + np.cumsum(sizes) - sizes
            flat = np.fromiter(itertools.chain.from_iterable(lists), np.uint32, int(sizes.sum()))
            self.pool = np.concatenate([self.pool, flat])
            known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(known, kind="stable")
            self.known = known[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.offsets = np.concatenate([self.offsets, offsets])[order]
            at = np.searchsorted(self.known, hashes)
        return at

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.pool = np.zeros(0, np.uint32)
        self.sizes = self.offsets = np.zeros(0, np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text, straight from the library."""
        return np.asarray(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@functools.lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
