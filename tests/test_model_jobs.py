"""Model jobs on the small tables, held to the laws that tie their results together."""

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiloom.functions import terms
from sentiloom.operators import corpus, models
from sentiloom.operators.features import row_term_counts
from sentiloom.plans import streaming_jobs, training
from sentiloom.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return training.ensure_models(spark, small_dir)[0]


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    return corpus.test_rows(read_table(spark, small_dir, "tweet_corpus"))


@pytest.fixture(scope="module")
def feed_scores(spark, small_dir, fitted):
    """``(line_id, posted_at, {model_id: prediction})`` of every feed line, scored as a table."""
    wide = streaming_jobs.scoring.predictions_wide(read_table(spark, small_dir, "tweet_stream"), fitted)
    return [(r.line_id, r.posted_at, {m: r[f"prediction_{m}"] for m in fitted}) for r in wide.collect()]


def test_term_weights_add_up_to_the_margin(spark, small_dir, fitted, holdout):
    weights = {(r.model_id, r.term): r.idf * r.weight for r in training.tfidf_term_weights(spark, small_dir).collect()}
    counts = defaultdict(Counter)
    for r in row_term_counts(holdout).collect():
        counts[r.id][r.term] += r.tf
    for model_id in (1, 2):
        start = fitted[model_id].stages[-1].intercept
        for r in models.score_rows(fitted[model_id], holdout, ["id"], {"m": models.margin()}).collect():
            total = start + sum(n * weights.get((model_id, t), 0.0) for t, n in counts[r.id].items())
            assert r.m == pytest.approx(total, abs=1e-6)


def test_misclassified_rows_are_the_wrong_predictions(spark, small_dir, fitted, holdout):
    scores = training.holdout_scores(fitted, holdout).where("model_id = 2 and label <> prediction")
    expected = sorted((r.id, "fp" if r.label == 0 else "fn") for r in scores.collect())
    found = training.misclassified_holdout_rows(spark, small_dir, 2).collect()
    assert sorted((r.id, r.kind) for r in found) == expected


@pytest.fixture(scope="module")
def repeatable(spark, small_dir, tmp_path_factory):
    """Models whose word vectors were trained in one task, which gives the same vectors every time."""
    return training.ensure_models(spark, small_dir, str(tmp_path_factory.mktemp("models")), embedding_tasks=1)[0]


@pytest.mark.parametrize(
    "model_id, fit",
    [
        (1, training.fit_tfidf_svm),
        (2, training.fit_tfidf_logreg),
        (3, partial(training.fit_w2v_logreg, embedding_tasks=1)),
        (4, partial(training.fit_w2v_svm, embedding_tasks=1)),
    ],
)
def test_one_model_fits_like_all_together(spark, small_dir, repeatable, holdout, model_id, fit):
    score = models.probability() if model_id in (2, 3) else models.margin()
    together = models.score_rows(repeatable[model_id], holdout, ["id"], {"score": score}).collect()
    alone = {r.id: r.score for r in fit(spark, small_dir).collect()}
    assert alone == {r.id: pytest.approx(r.score, abs=1e-4) for r in together}


def test_all_rows_train_the_final_models(spark, small_dir, scratch):
    rows = {r.model_id: r for r in training.train_all_models(spark, small_dir, scratch).collect()}
    usable = corpus.usable_rows(read_table(spark, small_dir, "tweet_corpus"))
    saved = streaming_jobs.model_store.load_models(spark, scratch, [1, 2, 3, 4])
    assert {r.n_train for r in rows.values()} == {usable.count()}
    assert rows[1].vocabulary_size == len(saved[1].stages[1].vocabulary)
    assert rows[3].vocabulary_size == saved[3].stages[1].getVectors().count()


def test_stream_results_equal_batch_scores(spark, small_dir, feed_scores):
    one = streaming_jobs.score_stream_one_model(spark, small_dir, 3).collect()
    assert Counter((r.line_id, r.prediction) for r in one) == Counter((i, p[3]) for i, _, p in feed_scores)

    hours = defaultdict(lambda: [0, 0])
    for _, at, predictions in feed_scores:
        for m, p in predictions.items():
            if at is not None:
                hours[at.replace(minute=0, second=0, microsecond=0), m][0] += 1
                hours[at.replace(minute=0, second=0, microsecond=0), m][1] += p == 1.0
    by_hour = streaming_jobs.stream_window_sentiment(spark, small_dir).collect()
    assert {(r.window_start, r.model_id): [r.n_lines, r.n_positive] for r in by_hour} == hours

    positive = Counter(m for _, _, predictions in feed_scores for m, p in predictions.items() if p == 1.0)
    for r in streaming_jobs.stream_positive_share(spark, small_dir).collect():
        assert (r.n_lines, r.n_positive) == (len(feed_scores), positive[r.model_id])

    agreed = Counter(sum(p == 1.0 for p in predictions.values()) for _, _, predictions in feed_scores)
    found = {r.n_positive_models: r.n_lines for r in streaming_jobs.stream_model_agreement(spark, small_dir).collect()}
    assert found == {k: agreed[k] for k in range(5)}


def test_scoring_job_takes_any_stream_of_lines(spark, small_dir, scratch, fitted):
    spark.createDataFrame([("love it",), ("awful day",)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    lines = streaming_jobs.line_stream(spark, f"{scratch}/lines")
    found = streaming_jobs.run_scoring_job(spark, small_dir, out_dir=f"{scratch}/out", lines=lines).collect()
    assert Counter((r.model_id, r.features_raw) for r in found) == Counter((m, t) for m in fitted for t in ("love it", "awful day"))
    assert {r.line_id for r in found} == {None}


def test_word_and_document_vectors_of_one_fit_belong_together(spark, small_dir):
    assert [models.embedding_tasks_for(n) for n in (0, 1, 100_000, 100_001, 10**12)] == [1, 1, 1, 2, 256]
    fitted = training.fit_embeddings(spark, small_dir, embedding_tasks=3)
    words = {r.word: np.array(r.vector) for r in training.word_embeddings(spark, small_dir, fitted=fitted).collect()}
    corpus = spark.read.parquet(f"{small_dir}/tweet_corpus.parquet")
    texts = {r.id: r.terms for r in corpus.select("id", terms("features_raw").alias("terms")).collect()}
    for r in training.document_embeddings(spark, small_dir, fitted=fitted).collect():
        known = [words[t] for t in texts[r.id] or [] if t in words]
        want = np.sum(known, axis=0) / len(texts[r.id]) if known else np.zeros(100)
        assert np.allclose(r.vector, want, atol=1e-6)
