"""Repeating stretches against a search over all periods, on made-up words."""

import random
import re
import time

import numpy as np
import pytest

from sentiloom.llm.jobs import word_runs
from sentiloom.llm.periodic_runs import find_runs, runs_of


def all_runs(words):
    """Every stretch that keeps a period, tried period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    draw = random.Random(1)
    for _ in range(600):
        letters, words = draw.choice([1, 2, 2, 3, 5]), []
        while len(words) < draw.randint(0, 80):
            words += [draw.randrange(letters) for _ in range(draw.randint(1, 9))] * draw.randint(1, 8)
            words += [draw.randrange(letters) for _ in range(draw.randint(0, 3))]
        assert runs_of(np.array(words, np.int64)) == all_runs(words)


@pytest.mark.parametrize("words", [[0] * 100_000, [0, 1] * 50_000, [*range(500)] * 200])
def test_long_texts_that_repeat_throughout_are_fast(words):
    began = time.time()
    assert runs_of(np.array(words, np.int64)) == [(0, len(words), len(set(words)))]
    assert time.time() - began < 20


def test_tables_with_odd_rows(spark):
    texts = [None, "", " \t\n", "one", "a b " * 5, "x " + "a  b\tc\n" * 4 + "a y", "a b " * 6, "no no no no no no yes"]
    texts += [texts[4], "again " * 3000 + "end"]
    rows = [(i if i else None, t, "extra", i) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(2)
    found = {r.doc_id or 0: r for r in find_runs(docs).collect()}
    assert find_runs(docs).count() == 2 * len(texts) and find_runs(docs.limit(0)).count() == 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs and found[i].n_words == len(words)
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert found[5].collapsed == "x a b c y"
    summary = {r.doc_id: r for r in word_runs(docs).collect()}
    assert (summary[5].n_runs, summary[5].start, summary[5].length, summary[5].period, summary[5].exponent_milli) == (1, 1, 13, 3, 4333)
    assert (summary[3].n_runs, summary[3].start, summary[3].exponent_milli) == (0, None, None)
