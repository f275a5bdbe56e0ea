"""Held-out quality of the trained models and the shape of the learned vectors,
on the sf0.01 tables."""

import os

import numpy as np
import pytest

from sentiloom.plans import training

POSITIVE = ["love", "great", "happy", "awesome", "good", "best", "fun", "amazing", "wonderful", "nice"]
NEGATIVE = ["hate", "awful", "sad", "bad", "worst", "terrible", "sick", "bored", "angry", "tired"]


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_hold_out_quality(spark, mid_dir):
    report = {r.model_id: r for r in training.train_and_compare_models(spark, mid_dir).collect()}
    assert sorted(report) == [1, 2, 3, 4]
    for r in report.values():
        assert r.tp + r.fp + r.tn + r.fn == r.n_test
        assert r.auc > 0.5
    assert report[2].auc > 0.75
    assert report[1].auc > 0.65


def test_words_sharing_contexts_lie_closer(spark, mid_dir):
    vecs = {r.word: np.array(r.vector) for r in training.word_embeddings(spark, mid_dir).collect()}
    assert all(len(v) == 100 and np.isfinite(v).all() for v in vecs.values())

    def cos(a, b):
        return float(vecs[a] @ vecs[b] / np.linalg.norm(vecs[a]) / np.linalg.norm(vecs[b]))

    pos = [w for w in POSITIVE if w in vecs]
    neg = [w for w in NEGATIVE if w in vecs]
    same = [cos(a, b) for group in (pos, neg) for i, a in enumerate(group) for b in group[i + 1 :]]
    cross = [cos(a, b) for a in pos for b in neg]
    assert np.mean(same) > np.mean(cross)


def test_document_vectors_average_word_vectors(spark, mid_dir):
    from sentiloom.operators.models import terms_stage

    docs = training.document_embeddings(spark, mid_dir)
    vecs = {r.word: np.array(r.vector) for r in training.word_embeddings(spark, mid_dir).collect()}
    from pyspark.sql import functions as F

    terms = terms_stage().transform(spark.read.parquet(f"{mid_dir}/tweet_corpus.parquet")).select("id", "_terms")
    # Ids that come back with an edited text are left out, so each id has one term list.
    single = terms.groupBy("id").agg(F.count_distinct("_terms").alias("k")).where("k = 1").select("id")
    sample = docs.join(single, "id").orderBy("id").limit(50).join(terms.dropDuplicates(["id"]), "id")
    for r in sample.collect():
        terms = r["_terms"]
        want = np.zeros(100)
        if terms:
            want = sum((vecs[t] for t in terms if t in vecs), np.zeros(100)) / len(terms)
        assert np.allclose(np.array(r.vector), want, atol=1e-5)
