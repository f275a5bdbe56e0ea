"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import base64
import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sentiloom.llm import bpe, embedding_dedup, exact_dedup, html_text, language, ngram_join, packing, records, secret_scan
from sentiloom.llm import joins, sharding
from sentiloom.llm.joins import row_name
from sentiloom.llm.small_world import SmallWorld
from sentiloom.llm.tokenization import tokenizer_file

WORDS = "the of und der les une casa gato running über été a I 12 x_y".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    out = [" ".join(draw.choices(WORDS, k=draw.randint(1, 90))) for _ in range(60)]
    out += [None, "", " \t", "one two", "ONE  two", "日本語", "a<|endoftext|>b", "x" * 3000]
    for base in out[:12]:
        words = base.split()
        words[len(words) // 2] = "changed"
        out += [base, base + " \n", " ".join(words)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_pieces_hold_every_id_once_and_sequences_are_full(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library, found, filled = Tokenizer.from_file(path), collections.defaultdict(list), collections.Counter()
    for r in packing.pack(docs, path, window=256).collect():
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4")))
        filled[r.sequence_id] += r.length
    for i, text in enumerate(texts):
        ids = np.concatenate([part for _, part in sorted(found[i], key=lambda p: p[0])]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert all(n & (n - 1) == 0 and n <= 256 for n in filled.values())


def test_bpe_equals_the_library(docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_and_decode(docs, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_records_round_trip(spark, docs, texts, scratch, monkeypatch):
    monkeypatch.setattr(records, "FILE_TEXT_BYTES", 2000)
    path = tokenizer_file("word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    records.write_records(docs, f"{scratch}/r", path)
    found = {r.doc_id: r for r in records.read_chosen(spark, f"{scratch}/r", records.read_index(spark, f"{scratch}/r")).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].start == start
        start += len(ids)
    damaged = bytearray(records.frame(1, np.arange(5), 2))
    damaged[20] ^= 1
    with pytest.raises(ValueError):
        records.read_frame(memoryview(damaged), 0)


def test_exact_groups(docs, texts):
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    found = {r.doc_id: r for r in exact_dedup.verdicts(docs).collect()}
    for members in groups.values():
        for _, i in members:
            assert (found[i].keep_id, found[i].group_size) == (min(members)[1], len(members))
    assert exact_dedup.keep_first(docs).count() == len(groups)


@pytest.mark.parametrize("most", [joins.BROADCAST_ROWS, 0])
def test_ngram_groups_equal_all_pairs(docs, texts, monkeypatch, most):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 4)
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_only_one_array_of_a_pair_moves(spark):
    sets = {k: np.arange(k, k + 20, dtype=np.uint64) for k in (1, 2, 9)}
    arrays = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in sets.items()], "key long, shingles binary")
    linked = ngram_join._confirmed(spark.createDataFrame([(1, 2), (2, 9), (1, 9)], "a long, b long"), arrays)
    assert linked.collect() == [(1, 2)]
    # The few pairs go to the arrays of their first sets, which then go on to those of the second.
    plan = linked._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(a#\d+L = a#\d+L\), leftHint=\(strategy=broadcast\)", plan)


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", 60)
    draw = np.random.default_rng(2)
    x = draw.normal(size=(150, 16))
    x[100:] = x[0] + draw.normal(size=(50, 16)) * 0.15
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(links.tolist())) | {200: 0, 201: 0, 202: 0}


def test_links_between_closed_groups_are_found():
    """Groups of near vectors whose links all stay inside, most of them without a member among the first rows."""
    draw = np.random.default_rng(4)
    groups = np.repeat(draw.normal(size=(40, 64)), 40, axis=0)
    groups /= np.linalg.norm(groups, axis=1, keepdims=True)
    x = groups + draw.normal(size=groups.shape) * 0.035
    # The first rows are of other directions.
    x = np.concatenate([draw.normal(size=(1100, 64)), x])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = SmallWorld(x)
    _, links = embedding_dedup.linked_rows(graph, x, graph, x, True)
    assert links.tolist() == ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()


def test_shards_grow_into_the_new_one_only(docs):
    rows = sharding.place(docs, shards=10).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 10)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_secrets_need_structure():
    # Made-up credentials: the token says {"alg":"HS256"} and {"a":1}.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.c2ln"
    assert secret_scan.find_secrets(f"see {token} and ey12.ey34.x") == [("signed_token", 4, 4 + len(token))]
    assert secret_scan.find_secrets('password = "abcd1234" token: short') == [("assign", 0, 20)]
    assert secret_scan.is_private_key(bytes.fromhex("300b020101040601020304050 6".replace(" ", "")))
    assert not secret_scan.is_private_key(b"\x30\x05\x02\x01")


def test_keys_end_where_their_structure_says():
    # Made-up keys: right structure, all bytes of the secret the same.
    der = bytes.fromhex("302e020100300506032b657004220420") + b"\xab" * 32
    ssh = b"openssh-key-v1\0" + b"\0\0\0\4none" * 2 + b"\0" * 4 + b"\0\0\0\1" + b"\0\0\0\x33" + b"k" * 51 + b"\0\0\0\x40" + b"s" * 64
    for kind, data in (("private_key", der), ("private_key", bytes.fromhex("3030") + der[2:] + b"\5\0"), ("ssh_key", ssh)):
        line = base64.b64encode(data).decode().rstrip("=")
        for key in (line, f"{line[:40]}\n{line[40:]}", f"{line[:40]}\\n{line[40:]}", f"{line[:40]}\r\n  {line[40:]}"):
            for before, after in (("", ""), ("key: ", "\nNext words"), ("-----BEGIN PRIVATE KEY-----\\n", "\\n-----END")):
                assert secret_scan.find_secrets(before + key + after) == [(kind, len(before), len(before + key))]
    for key in (der.hex().upper(), der.hex().upper()[:60] + "\n" + der.hex().upper()[60:]):
        assert secret_scan.find_secrets(f"key {key}\nAdd") == [("private_key", 4, 4 + len(key))]
    assert ("private_key", 0, 96) in secret_scan.find_secrets(der.hex())


def test_main_text_of_pages():
    page = "<nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>One\n two<p>End</article><footer>(c)</footer>"
    assert html_text.main_text(page) == "T & U One two End"
    assert html_text.main_text("") == ""


def test_unmarked_pages_keep_short_lines():
    long, items = "word " * 40, [f"short item {i:04d}" for i in range(10)]
    listed = "".join(f"<li>{i}</li>" for i in items)
    links = "<p><a href=x>elsewhere</a></p>" * 4
    closing = "closing words " * 7
    page = f"<div><p>{long}</p><ul>{listed}</ul><p>{long * 9}</p><div>The end</div>{links}<p>{closing}</p></div>"
    assert html_text.main_text(page).split() == f"{long} {' '.join(items)} {long * 9} The end {closing}".split()


@pytest.mark.parametrize(
    "menu",
    [
        "<table>" + "<tr><td>cell<td>cell" * 50 + "</table>",
        "<dl>" + "<dt>term<dd>meaning" * 50 + "</dl>",
        "<ul>" + "<li><p>item" * 100 + "</ul>",
        "<div>" * 100,
    ],
)
def test_furniture_ends_whatever_it_holds(menu):
    for name in ("nav", "aside", "footer"):
        page = f"<{name}>{menu}</{name}></b></section><article><p>Text</article>"
        assert html_text.main_text(page) == "Text"
    # A labelled cell or item ends where the next one begins.
    for opened, item in (("<table><tr>", "td"), ("<dl>", "dt"), ("<ul>", "li")):
        assert html_text.main_text(f"{opened}<{item} class=ad>Buy<{item}>Text") == "Text"


def test_languages_are_told_apart():
    draw = random.Random(1)
    kinds = {"en": "the and thing with other", "de": "der und nicht schön ich"}
    made = [(" ".join(draw.choices(w.split(), k=20)), lang) for lang, w in kinds.items() for _ in range(60)]
    model = language.fit([language.features(t) for t, _ in made], [lang for _, lang in made])
    best = model.scores(["the other thing", "ich und der", ""]).argmax(axis=1)
    assert [model.languages[i] for i in best[:2]] == ["en", "de"]


def test_texts_in_no_known_language_are_rejected():
    draw = random.Random(3)
    kinds = {"en": "the and thing with other from that", "de": "der und nicht schön ich aber auch", "fr": "les une été dans pour avec mais"}
    made = [(" ".join(draw.choices(w.split(), k=20)), lang) for lang, w in kinds.items() for _ in range(100)]
    made += [(language.shuffled(t), None) for t, _ in made[::3]]
    model = language.fit([language.features(t) for t, _ in made], [lang for _, lang in made])
    fresh = [" ".join(draw.choices(w.split(), k=20)) for w in kinds.values() for _ in range(30)]
    # Made-up junk, and a language that was not learned.
    strange = [language.shuffled(t) for t in fresh] + ["kissa istuu ikkunalla ja katsoo lintuja puussa"]
    assert language._judged(model, fresh)[2].all()
    assert not language._judged(model, strange)[2].any()


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.verdicts(none).count() == sharding.place(none).count() == 0
    assert ngram_join.near_duplicate_groups(none).count() == 0


def test_stages_keep_odd_tables_whole(spark, scratch):
    """Null ids, repeated rows and extra columns named like the stages' own pass through every stage."""
    draw = random.Random(8)
    kinds = {"en": "the and thing with other from that this", "de": "der und nicht schön ich aber auch das"}
    texts = [(" ".join(draw.choices(w.split(), k=30)), lang) for lang, w in kinds.items() for _ in range(40)]
    # A made-up password.
    texts += [(texts[0][0] + " password=abcd1234", "en")] + texts[:5] * 3 + [(None, None), ("", "en"), ("12 34", None)]
    rows = [(i if i % 7 else None, t, lang, "x", i, i / 2, i, "k", True) for i, (t, lang) in enumerate(texts)]
    extra = "row string, _row int, score double, n long, key string, accepted boolean"
    made = spark.createDataFrame(rows + rows[3:6], f"doc_id long, text string, lang string, {extra}")
    made.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs, counts = spark.read.parquet(f"{scratch}/documents.parquet"), [len(rows) + 3]
    for step, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        for table in (docs.limit(0), docs):
            kept = stage(spark, table, scratch)
            assert kept.columns == docs.columns
            assert table is docs or kept.count() == 0
        kept.write.parquet(f"{scratch}/{step}")
        docs = spark.read.parquet(f"{scratch}/{step}")
        counts.append(docs.count())
    # Three texts have no letters; of 81 others one is a near copy of the first, by its password alone.
    assert counts == [102, 99, 81, 80, 80]
    assert docs.where("text like '%abcd1234%'").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).select("doc_id").distinct().count() > 1


def test_rows_keep_their_names_when_splits_change(spark, scratch):
    spark.range(5000).selectExpr("id as doc_id", "repeat(cast(id as string), 9) as text").repartition(2).write.parquet(f"{scratch}/t")
    names, before = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        table = spark.read.parquet(f"{scratch}/t")
        names.append({r.doc_id: tuple(r.row) for r in table.select("doc_id", row_name(table).alias("row")).collect()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert names[0] == names[1] and len(set(names[0].values())) == 5000


def test_packing_hands_over_sequences_while_it_reads(monkeypatch):
    class Table:
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    class Task:
        @staticmethod
        def get():
            return Task

        @staticmethod
        def partitionId():
            return 0

    monkeypatch.setattr(packing, "TaskContext", Task)
    read = []

    def batches():
        for i in range(600):
            read.append(i)
            yield pa.record_batch({"doc_id": pa.array([i]), "text": pa.array(["word " * 70])})

    found = packing.pack(Table(), tokenizer_file("byte_bpe_50k.json"), window=64)(batches())
    first = next(found)
    assert len(read) < 300
    total = first.num_rows + sum(b.num_rows for b in found)
    assert len(read) == 600 and total >= 600
