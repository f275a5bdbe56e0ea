"""What the jobs report on small made-up tables, against plain Python, and what they make of empty ones."""

import collections
import hashlib
import random
import re
import zlib

import pytest

from sentiloom.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
KINDS = {"en": "the and thing with other from that this", "de": "der und nicht schön ich aber auch das"}
# Made-up credentials.
SECRETS = ["password = 'abcd1234'", "Token:short", "api_key=ABCDEF.123=", "AKIA" + "X" * 14, "AKIA12", "0123456789abcdef" * 3, "token=secret=abcdefgh"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(6)
    texts = [(" ".join(draw.choices([*KINDS[k].split(), *SECRETS], weights=[9] * 8 + [1] * 7, k=40)), k) for k in KINDS for _ in range(90)]
    texts += [(None, None), ("", None), (" \n", "en"), (texts[0][0].replace(" ", "  "), "en"), texts[1], ("日本語 AKIA", None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, lang, "made up", len(t or "")) for i, (t, lang) in enumerate(texts)]
    pages = [(1, "u", "<article>One &amp; two<p>é</article>"), (2, None, None), (3, "u", "")]
    for name, made, schema in (
        ("documents", rows, SCHEMA),
        ("pages", pages, "page_id long, url string, html string"),
        ("embeddings", [(1, [1.0, 2.0], 0), (2, None, 1)], "vec_id long, embedding array<float>, label int"),
    ):
        table = spark.createDataFrame(made, schema)
        table.repartition(2).write.parquet(f"{folder}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder, [t or "" for t, _ in texts]


def test_secret_digests(spark, tables):
    patterns = {
        "assign": r"(?i:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 8, "access": 16, "hex": 32}
    found = {r.doc_id: r for r in jobs.secret_spans(spark, f"{tables[0]}/full").collect()}
    for i, text in enumerate(tables[1]):
        spans = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[1]) >= least[kind]]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        count = collections.Counter(kind for _, _, kind, _ in spans)
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(count[k] for k in patterns)


def test_shards(spark, tables):
    rows = jobs.shard_places(spark, f"{tables[0]}/full").collect()
    slots = collections.defaultdict(list)
    for r in rows:
        data = tables[1][r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(tables[1]) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts(spark, tables):
    found = {r.doc_id: r for r in jobs.exact_duplicates(spark, f"{tables[0]}/full").collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t) for t in tables[1]]
    for i, text in enumerate(plain):
        same = [(-len(tables[1][j]), j) for j, other in enumerate(plain) if other == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(same)[1], len(same), min(same)[1] == i)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_languages_of_texts_not_learned_from(spark, tables):
    found = {r.doc_id: r for r in jobs.document_languages(spark, f"{tables[0]}/full").collect()}
    for i, text in enumerate(tables[1]):
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= found[i].score <= 1
        if i < 180:
            assert found[i].lang_pred == ("en" if i < 90 else "de")
        elif not any(map(str.isalpha, text)):
            assert (found[i].lang_pred, found[i].accepted) == ("und", False)


def test_page_lengths(spark, tables):
    rows = sorted(tuple(r) for r in jobs.page_texts(spark, f"{tables[0]}/full").collect())
    assert rows == [(1, "u", "One & two é", 11), (2, None, "", 0), (3, "u", "", 0)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.embedding_near_duplicates,
        jobs.ngram_near_duplicates,
        jobs.page_texts,
        jobs.packed_sequences,
        jobs.shard_places,
        jobs.secret_spans,
        jobs.exact_duplicates,
        jobs.bpe_round_trip,
        jobs.token_records,
        jobs.document_languages,
        jobs.whitened_embeddings,
        jobs.license_notices,
    ],
)
def test_empty_tables_give_no_rows(spark, tables, job):
    assert job(spark, f"{tables[0]}/empty").count() == 0
