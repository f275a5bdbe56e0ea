"""Licence notices against a search word by word, on made-up texts."""

import random
import re

from sentiloom.llm.license_scan import NOTICES, PHRASES, scan


def places(text, notice):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    key = notice.key_words.split()
    return [i for i in range(len(words)) if words[i : i + len(key)] == key]


def test_notices_hold_their_key_phrases():
    for notice in NOTICES:
        assert places(notice.words, notice) == [notice.key_start]


def test_phrases_equal_a_search_word_by_word(spark):
    draw = random.Random(2)
    parts = "cc by general public license all rights reserved of été 4.0 -- CC-BY General\tPublic All,rights".split(" ")
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "...", "All rights reserved.", "overall rights reserved", "all rights reserved " * 4000, texts[0]]
    rows = [(i or None, t, "extra", i) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, n_words int").repartition(2)
    found = scan(docs).collect()
    assert len(found) == len(rows) and scan(docs.limit(0)).count() == 0
    for r in found:
        text = texts[r.doc_id or 0]
        assert r.n_words == len(re.findall(r"[^\W_]+", text or ""))
        for number, notice in enumerate(PHRASES):
            assert [f.place for f in r.found if f.notice == number] == places(text, notice)


def test_notices_need_their_wording(spark):
    texts = {
        "Released under the MIT License.": {"mit"},
        "Licensed under the Apache License, Version 2.0.": {"apache"},
        "Apache licence and license mit": set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "This work is licensed under the GNU General Public License v3": {"gpl"},
        "GNU Lesser General Public License": {"gpl", "lgpl"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of it": {"mit"},
        "Any person can reach the public domain free of charge": set(),
    }
    rows = scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert [{f.label for f in r.found} for r in sorted(rows)] == list(texts.values())
    assert all(0 < f.share <= 1 for r in rows for f in r.found)
