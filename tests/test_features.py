import pytest

from sentiloom.operators import features


def test_tfidf_on_the_fixture(spark):
    rows = spark.createDataFrame([(1, "good good day"), (2, "bad day"), (3, "day")], "id long, features_raw string")
    vocab = {r.term: (r.n, r.df, r.idx) for r in features.vocabulary(rows).collect()}
    assert vocab == {"day": (3, 3, 0), "good": (2, 1, 1), "bad": (1, 1, 2)}
    idf = {r.term: r.idf for r in features.idf_table(rows, features.vocabulary(rows)).collect()}
    assert idf["day"] == 0.0
    assert idf["good"] == pytest.approx(0.693147, abs=1e-6)
    weights = {(r.id, r.term): (r.tf, r.weight) for r in features.tfidf_weights(
        rows, features.idf_table(rows, features.vocabulary(rows))).collect()}
    assert weights[(1, "good")] == (2, pytest.approx(1.386294, abs=1e-6))
    assert weights[(2, "bad")] == (1, pytest.approx(0.693147, abs=1e-6))
    assert weights[(3, "day")] == (1, 0.0)


def test_vocabulary_cut_breaks_ties_by_term(spark):
    rows = spark.createDataFrame([(1, "b a c d"), (2, "b")], "id long, features_raw string")
    # "a" is a stop word; b has 2 occurrences; c and d tie at 1.
    vocab = [r.term for r in features.vocabulary(rows, size=2).orderBy("idx").collect()]
    assert vocab == ["b", "c"]


def test_unseen_terms(spark):
    train = spark.createDataFrame([(1, "alpha beta")], "id long, features_raw string")
    test = spark.createDataFrame([(2, "beta gamma gamma"), (3, "gamma")], "id long, features_raw string")
    got = {(r.term, r.n_rows, r.n) for r in features.unseen_terms(test, train).collect()}
    assert got == {("gamma", 2, 3)}
