"""Reports on the feed and the archive of scored lines, against plain Python on made-up tweets."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from sentiloom.llm import joins
from sentiloom.operators import corpus, feed, models
from sentiloom.sources.tables import TWEET_STREAM, read_table

NOON = dt.datetime(2027, 2, 1, 12)
TEXTS = ["love #Fun! #fun", "# fun", "#a#b love", "hate #über_1 x#a", "", "##été ok", "love #Fun! #fun", "#İx"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, i % 2, "love great" if i % 2 else "hate awful") for i in range(100)]
    train = spark.createDataFrame(rows, "id long, label int, features_raw string")
    return models.fit_models(train, models.DEFAULT_SPECS[1:2])[2]


def test_hashtags_count_once_a_line(spark, model):
    # Each line is sent twice.
    rows = [(i, None if i == 2 else NOON, t) for i, t in enumerate(TEXTS)] * 2
    found = feed.hashtag_sentiment(spark.createDataFrame(rows, TWEET_STREAM).repartition(3), model).collect()
    lines = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for tag in re.findall(r"#(\w+)", text):
            lines[tag.lower()].add(i)
    assert {r.hashtag: r.n_lines for r in found} == {tag: len(ids) for tag, ids in lines.items()}
    positive = {r.hashtag: r.n_positive for r in found}
    assert (positive["fun"], positive["a"], positive["über_1"]) == (2, 1, 0)
    assert all(r.positive_share == r.n_positive / r.n_lines for r in found)


def test_trending_words_over_missing_days(spark):
    # Made-up lines, each sent twice; nothing was posted on the third day.
    texts = {0: ["a b", "a  a", "", None], 1: ["a b", "b", "B c", " "], 3: ["c", "b"], 4: ["c c", "d", None]}
    lines = [(NOON + dt.timedelta(days=d), t) for d, ts in texts.items() for t in ts] + [(None, "a b")]
    schema = "line_id long, posted_at timestamp, features_raw string"
    rows = [(i, *line) for i, line in enumerate(lines)]
    found = feed.trending_words(spark.createDataFrame(rows * 2, schema).repartition(3))
    uses = {d: Counter(w for t in ts for w in set((t or "").lower().rstrip().split(" ")) - {""}) for d, ts in texts.items()}
    want = {}
    for d in (1, 4):
        n, m = len(texts[d]), len(texts[d - 1])
        for word, count in uses[d].items():
            before = uses[d - 1][word]
            if count / n > before / m:
                r = (count + before) / (n + m)
                score = (count / n - before / m) / (r * (1 - r) * (1 / n + 1 / m)) ** 0.5
                want[(NOON + dt.timedelta(days=d)).date(), word] = (count, before, pytest.approx(score, abs=1e-6))
    assert {(r.day, r.word): (r.n_lines, r.n_lines_before, r.score) for r in found.collect()} == want
    # The words of a text are taken once, for its own day and the next.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1


def test_merged_sources_agree_on_a_label(spark):
    first = [(1, 1, "a"), (1, 1, "a"), (2, 0, "a"), (3, 1, "a"), (4, 1, "b"), (5, 0, "b"), (6, 0, None), (7, 0, "")]
    second = [(1, 1, "a"), (9, 0, "A")]
    frames = [spark.createDataFrame(rows, "id long, label int, features_raw string") for rows in (first, second)]
    found = {r.features_raw: (r.id, r.label, r.n_records, r.n_positive) for r in corpus.agreed_labels(frames).collect()}
    assert found == {"a": (1, 1, 3, 2), "b": (4, None, 2, 1), "": (7, 0, 1, 0), "A": (9, 0, 1, 0)}
    assert Counter(map(type, found)) == {str: 4}


@pytest.mark.parametrize("most", [joins.BROADCAST_ROWS, 0])
def test_conflicting_labels(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
    rows = [(1, 1, "a"), (1, 0, "a"), (2, 0, "a"), (2, 0, "a"), (3, 1, "A"), (4, 0, "a "), (5, 1, ""), (6, 0, "")]
    rows += [(7, 1, None), (8, 0, None), (9, 1, "b"), (9, None, "b"), (9, 2, "b"), (10, 0, "c"), (11, 0, "c")]
    labelled = spark.createDataFrame(rows, "id long, label int, features_raw string").repartition(3)
    found = corpus.conflicting_label_texts(labelled)
    assert sorted(found.collect()) == [("", 2, 1, 1, 2), ("a", 4, 1, 3, 2)]
    # Texts with one label are left out before whole texts are gathered.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")
