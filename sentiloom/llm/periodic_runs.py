"""Runs of repeated word sequences: stretches that say the same few words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are identical) that holds the
period four times or more, is at least six words long, and that no neighbouring word continues.

Seen as a pair of places, a run is a factor that begins at ``s`` and again at ``s + q``, differs in the word
before both places and in the word after: a maximal pair.  All factors that occur twice are the intervals of
the suffix array whose members share a longest common prefix (LCP).  They form a tree, which is walked from the
longest factors up.  Each interval keeps its places as a list with their left word.  Where two intervals meet,
places from different ones differ in the word after the factor; those with different left words too are maximal
pairs.  One whose distance is at most a third of the factor is a run as it stands; nothing has to be extended.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentiloom.llm.arrow_batches import text_slices, texts_of

#: A run holds its period this many times or more.
LEAST_EXPONENT = 4
#: Words of the shortest run.
LEAST_WORDS = 6
#: The shortest factor that a run can repeat: its words but for one period.
_LEAST_FACTOR = min(max(LEAST_WORDS - q, (LEAST_EXPONENT - 1) * q) for q in range(1, LEAST_WORDS))

RUN_FIELDS = "start:bigint,length:bigint,period:bigint"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` (numbers from 0) in order, and which of them surely share nothing with the one before.

    Groups of suffixes with equal beginnings are parted by ranks of beginnings half as long, until each is alone.
    """
    n = len(words)
    bits = int(words.max()).bit_length() + 1
    known = max(1, 63 // bits)
    padded = np.concatenate([words + 1, np.zeros(known, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = (key << bits) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    first = np.ones(n, bool)
    first[1:] = key[order[1:]] != key[order[:-1]]
    apart = first.copy() if known <= _LEAST_FACTOR else np.zeros(n, bool)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slots = np.arange(n)
    heads = np.maximum.accumulate(np.where(first, slots, 0))
    rank[order] = heads
    while True:
        # Slots whose group has more than one member.
        open_slots = slots[~(first & np.append(first[1:], True))]
        if not len(open_slots):
            return order, apart
        at = order[open_slots]
        group, then = rank[at], rank[np.minimum(at + known, n)] + 1
        sort = np.lexsort((then, group))
        at, group, then = at[sort], group[sort], then[sort]
        order[open_slots] = at
        fresh = np.ones(len(at), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (then[1:] != then[:-1])
        first[open_slots] = fresh
        rank[at] = open_slots[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        known *= 2


def _common(words: np.ndarray, a: int, b: int, done: int) -> int:
    """How many words the suffixes at ``a`` and ``b`` (``a`` < ``b``) share, the first ``done`` of which are known to be equal."""
    step = 32
    while b + done < len(words):
        end = min(step, len(words) - b - done)
        differ = np.flatnonzero(words[a + done : a + done + end] != words[b + done : b + done + end])
        if len(differ):
            return done + int(differ[0])
        done += end
        step *= 2
    return done


def common_prefixes(words: np.ndarray, order: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """For each suffix in ``order`` how many words it shares with the one before, 0 where ``apart`` rules out a long prefix.

    A suffix whose left word equals that of the one before it shares one word less than the suffix that begins
    there, so only the others are compared.
    """
    shared = np.zeros(len(order), np.int64)
    slots = np.flatnonzero(~apart)
    slots = slots[slots > 0]
    if not len(slots):
        return shared
    slots = slots[np.argsort(order[slots])]
    at, before = order[slots], order[slots - 1]
    compared = np.flatnonzero((at == 0) | (before == 0) | (words[at - 1] != words[before - 1]))
    low, high = np.minimum(at[compared], before[compared]), np.maximum(at[compared], before[compared])
    length, going = np.zeros(len(compared), np.int64), np.arange(len(compared))
    padded = np.append(words, -1)
    for k in range(16):
        equal = padded[low[going] + k] == padded[np.minimum(high[going] + k, len(words))]
        going = going[equal]
        length[going] = k + 1
    for i in going.tolist():
        length[i] = _common(words, int(low[i]), int(high[i]), 16)
    # Where the shared part ends is the same for a suffix and those derived from it.
    ends = at[compared] + length
    owner = np.searchsorted(compared, np.arange(len(at)), "right") - 1
    shared[slots] = np.maximum(ends[owner] - at, 0)
    return shared


def _joined(words: list[int], one: list, other: list, length: int, found: dict) -> list:
    """The interval that holds the places of two others; maximal pairs between them go to ``found``.

    An interval is ``[places in order, the left word of all of them or None]``.
    """
    if len(one[0]) < len(other[0]):
        one, other = other, one
    places, left = one
    if left is None or left != other[1]:
        # The smaller list looks for its neighbours in the larger.  Only the nearest can be one smallest period away.
        for place in other[0]:
            k = bisect_left(places, place)
            for near in places[max(k - 1, 0) : k + 1]:
                period = abs(place - near)
                if period * (LEAST_EXPONENT - 1) <= length and length + period >= LEAST_WORDS:
                    start = min(place, near)
                    if words[place - 1] != words[near - 1]:
                        span = start, start + length + period
                        found[span] = min(period, found.get(span, period))
        left = None
    if len(other[0]) * 8 < len(places):
        for place in other[0]:
            insort(places, place)
    else:
        places += other[0]
        places.sort()
    return [places, left]


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of numbers, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    order, apart = suffix_order(words)
    shared = common_prefixes(words, order, apart)
    linked = shared >= _LEAST_FACTOR
    slots = np.flatnonzero(linked | np.append(linked[1:], False))
    # The first word has no left word: a number that no word has stands before it, at the list's end.
    numbers = [*words.tolist(), -1] if len(slots) else []
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[list] = []
    last: list | None = None
    for place, length in zip(order[slots].tolist(), np.where(linked, shared, 0)[slots].tolist()):
        while open_intervals and open_intervals[-1][0] >= length:
            depth, interval = open_intervals.pop()
            last = _joined(numbers, interval, last, depth, found)
        if length:
            open_intervals.append([length, last])
        last = [[place], numbers[place - 1]]
    while open_intervals:
        depth, interval = open_intervals.pop()
        last = _joined(numbers, interval, last, depth, found)
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of several texts as numbers, in one row; no two texts share a number."""
    numbers: list[int] = []
    base = 0
    for words in texts:
        seen: dict[bytes, int] = {}
        numbers += [seen.setdefault(w, base + len(seen)) for w in words]
        base += len(seen)
    return np.array(numbers, np.int64)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, without those that a run repeats."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = list(compress(words, kept.tolist()))
    return b" ".join(words).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs`` (doc_id, text).

    Words are what ASCII white space parts.  ``runs`` lists ``(start, length, period)`` in words, by start, then period;
    ``collapsed`` is the text without what runs repeat, its words joined by one space.  A text that is null, empty or
    white space has no words, no runs and the empty collapsed text.  Repeated rows give repeated results, an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t.encode().split() for t in texts_of(batch)]
            ends = np.cumsum([len(words) for words in texts])
            runs: list[list] = [[] for _ in texts]
            # All texts are searched as one sequence; as they share no numbers, no run crosses from one to the next.
            for start, length, period in runs_of(_numbered(texts)):
                owner = int(np.searchsorted(ends, start, "right"))
                runs[owner].append((start - int(ends[owner]) + len(texts[owner]), length, period))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], _RUNS),
                    pa.array([_collapsed(words, found) for words, found in zip(texts, runs)], pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = f"doc_id long, n_words long, runs array<struct<{RUN_FIELDS}>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
