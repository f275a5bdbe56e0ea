"""Licence notices in texts, found by where their rare words stand.

Every notice is indexed under those of its words that the fewest documents hold, with their positions in it.  A word
of a text that is in the index tells where a notice would begin, were the word part of it.  Where two or more words
agree on a notice and its beginning, the notice's key phrase must stand at its place, word for word.

All of it is column expressions: a text is read once and never leaves its row, whatever it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Words that announce a licence.  ``key`` is the part of ``words`` that a text must hold unchanged."""

    label: str
    words: str
    key: str = ""

    @property
    def key_words(self) -> str:
        return self.key or self.words

    @property
    def key_start(self) -> int:
        return len(self.words[: f" {self.words} ".index(f" {self.key_words} ")].split())


#: Phrases that are notices by themselves.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

#: Wording of common licences and of the lines that refer to them.
NOTICES = (
    *PHRASES,
    Notice("agpl", "gnu affero general public license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("bsd", "released under the bsd license", "bsd license"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("isc", "distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "free of charge to any person"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("public-domain", "free and unencumbered software released into the public domain", "released into the public domain"),
)

#: Words under which each notice is indexed.
INDEXED_WORDS = 3
#: Words that must agree on a notice and where it begins.
AGREEING_WORDS = 2

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str = "text") -> Column:
    """A text's words in lower case: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BETWEEN_WORDS), "")


def document_counts(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, int]:
    """How many documents hold each word that occurs in a notice; as many numbers as the notices have words."""
    known = F.lit(sorted({w for notice in notices for w in notice.words.split()}))
    held = docs.select(F.explode(F.array_intersect(known, words_of())).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def rarest_words(notice: Notice, counts: dict[str, int]) -> list[tuple[str, int]]:
    """The words, with their positions, under which a notice is indexed.  Words of its key phrase go first, as they must be there."""
    words, start = notice.words.split(), notice.key_start
    in_key = range(start, start + len(notice.key_words.split()))
    places = sorted(range(len(words)), key=lambda i: (i not in in_key, counts.get(words[i], 0), words[i], i))
    return [(words[i], i) for i in places[:INDEXED_WORDS]]


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` for each row of ``docs`` (doc_id, text).

    ``found`` lists every notice in the text, by notice, then place: its ``notice`` number in ``notices``, ``label``, the ``place`` of its key
    phrase in words from 0, and ``share``, the part of its indexed words that stand where they should.  A text that is null or
    has no words has none.  Repeated rows give repeated results, an empty table gives none.
    """
    counts = document_counts(docs, notices)
    postings: dict[str, list[tuple[int, int, int]]] = {}
    for number, notice in enumerate(notices):
        indexed = rarest_words(notice, counts)
        for word, position in indexed:
            postings.setdefault(word, []).append((number, position, len(indexed)))
    index_words = F.lit(list(postings))
    entries = F.array(*[
        F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(p).alias("position"), F.lit(size).alias("size")) for n, p, size in listed])
        for listed in postings.values()
    ])
    keys = F.array(*[
        F.struct(
            F.lit(n.label).alias("label"),
            F.lit(n.key_words).alias("words"),
            F.lit(n.key_start).alias("start"),
            F.lit(len(n.key_words.split())).alias("length"),
        )
        for n in notices
    ])

    def votes(i: Column) -> Column:
        listed = F.get(entries, (F.array_position(index_words, F.get("words", i)) - 1).cast("int"))
        return F.transform(listed, lambda e: F.struct(e["notice"].alias("notice"), (i - e["position"]).alias("begin"), e["size"].alias("size")))

    def agreeing(vote: Column, k: Column) -> Column:
        """For the first of several equal votes, the notice they speak for."""
        equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(INDEXED_WORDS - 1)), lambda j: F.get("votes", k + j) == vote))
        key = F.get(keys, vote["notice"])
        first = (k == 0) | (F.get("votes", k - 1) != vote)
        place = vote["begin"] + key["start"]
        notice = F.struct(
            vote["notice"].alias("notice"),
            key["label"].alias("label"),
            place.alias("place"),
            (equal / vote["size"]).alias("share"),
        )
        stands = F.when(place >= 0, F.array_join(F.slice("words", place + 1, key["length"]), " ") == key["words"])
        return F.when(first & (equal >= AGREEING_WORDS) & stands, notice)

    read = docs.select("doc_id", words_of().alias("words"))
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(list(postings)), i)))
    read = read.select("doc_id", "words", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
    read = read.withColumn("votes", F.sort_array(F.flatten(F.transform("hits", votes))))
    return read.select("doc_id", "n_words", F.array_compact(F.transform("votes", agreeing)).alias("found"))
