import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from sentiloom.operators import models
from sentiloom.sources import model_store
from sentiloom.streaming.scoring import predictions_long

POS = "love great happy sunny"
NEG = "hate awful gloomy rainy"


@pytest.fixture(scope="module")
def separable(spark):
    rows = [(i, 1 if i % 2 else 0, POS if i % 2 else NEG) for i in range(200)]
    return spark.createDataFrame(rows, "id long, label int, features_raw string").coalesce(1)


@pytest.fixture(scope="module")
def fitted(separable):
    return models.fit_models(separable, models.DEFAULT_SPECS)


def test_all_four_models_learn_a_separable_corpus(fitted, separable):
    for model_id, model in fitted.items():
        scored = models.score_rows(model, separable, ["label"])
        wrong = scored.where(F.col("label").cast("double") != F.col("prediction")).count()
        assert wrong == 0, model_id


def test_text_without_terms_scores_the_intercept(spark, fitted):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("the a of",)], "features_raw string")
    for model_id in (1, 2):
        model = fitted[model_id]
        margins = [r.m for r in models.score_rows(model, df, [], {"m": models.margin()}).collect()]
        assert margins == [pytest.approx(model.stages[-1].intercept)] * 4


def test_reloaded_models_predict_the_same(spark, fitted, separable, scratch):
    names = {s.model_id: s.model_name for s in models.DEFAULT_SPECS}
    model_store.save_models(spark, scratch, fitted, names)
    loaded = model_store.load_models(spark, scratch, [1, 2, 3, 4])
    for model_id in fitted:
        a = models.score_rows(fitted[model_id], separable, ["id"], {"m": models.margin()})
        b = models.score_rows(loaded[model_id], separable, ["id"], {"m": models.margin()})
        diff = a.join(b.withColumnRenamed("m", "m2").withColumnRenamed("prediction", "p2"), "id")
        assert diff.where((F.col("prediction") != F.col("p2")) | (F.abs(F.col("m") - F.col("m2")) > 1e-9)).count() == 0


def test_a_half_written_save_is_not_loaded(spark, fitted, scratch):
    # A model folder that was never catalogued does not count as saved.
    fitted[1].write().save(f"{scratch}/model1/000000000000000-deadbeef")
    with pytest.raises(model_store.ModelsMissing):
        model_store.load_models(spark, scratch, [1])


def test_all_models_score_the_same_lines(spark, fitted):
    df = spark.createDataFrame([(1, "love it"), (2, "awful day"), (3, "")], "line_id long, features_raw string")
    long = predictions_long(df, fitted, ["line_id"])
    assert long.count() == 12
    assert {r.model_id for r in long.collect()} == {1, 2, 3, 4}


def test_naive_bayes_matches_its_closed_form(spark):
    train = spark.createDataFrame(
        [(1, 1, "good good fun"), (2, 1, "fun day"), (3, 0, "bad day"), (4, 0, "bad bad rain")],
        "id long, label int, features_raw string",
    )
    test = spark.createDataFrame([(9, 1, "good rain fun")], "id long, label int, features_raw string")
    model = models.fit_with_estimator(train, "tfidf", NaiveBayes(smoothing=1.0, modelType="multinomial"))
    raw = models.vector_to_array(F.col(models.RAW_COL))
    got = models.score_rows(model, test, [], {"s": raw[1] - raw[0]}).first().s

    docs = {1: ["good", "good", "fun"], 2: ["fun", "day"], 3: ["bad", "day"], 4: ["bad", "bad", "rain"]}
    labels = {1: 1, 2: 1, 3: 0, 4: 0}
    vocab = sorted({t for d in docs.values() for t in d})
    df = {t: sum(t in d for d in docs.values()) for t in vocab}
    idf = {t: math.log((len(docs) + 1) / (df[t] + 1)) for t in vocab}

    def weights(terms):
        return {t: terms.count(t) * idf[t] for t in set(terms) if t in idf}

    theta = {}
    for c in (0, 1):
        sums = {t: 0.0 for t in vocab}
        for i, d in docs.items():
            if labels[i] == c:
                for t, w in weights(d).items():
                    sums[t] += w
        total = sum(sums.values())
        theta[c] = {t: math.log((sums[t] + 1) / (total + len(vocab))) for t in vocab}
    prior = {c: math.log((sum(1 for v in labels.values() if v == c) + 1) / (len(labels) + 2)) for c in (0, 1)}
    log_odds = sum(w * (theta[1][t] - theta[0][t]) for t, w in weights(["good", "rain", "fun"]).items())
    want = prior[1] - prior[0] + log_odds
    assert got == pytest.approx(want)


def test_predict_keeps_every_input_column(spark, fitted, scratch):
    from sentiloom.plans import training

    names = {s.model_id: s.model_name for s in models.DEFAULT_SPECS}
    model_store.save_models(spark, scratch, fitted, names)
    df = spark.createDataFrame([(7, 1.0, "love it")], "line_id long, label double, features_raw string")
    out = training.predict(spark, df, 2, scratch)
    assert out.columns == ["line_id", "label", "features_raw", "prediction"]
    assert out.first().prediction == 1.0
    with pytest.raises(ValueError):
        training.predict(spark, df, 5, scratch)


def test_saved_vocabulary_breaks_ties_by_term(spark):
    df = spark.createDataFrame([(1, "zeta beta beta"), (2, "gamma alpha")], "id long, features_raw string")
    with_terms = models.terms_stage().transform(df)
    counts, _ = models.fit_on_terms(with_terms, "tfidf", 1, vocab_size=2)
    assert set(counts.vocabulary) == {"beta", "alpha"}


def test_training_quarantines_invalid_labels(spark, separable, scratch):
    from sentiloom.plans import training
    from sentiloom.sources import versioned

    odd = spark.createDataFrame([(900, 7, "x"), (901, None, "y")], separable.schema)
    training.train_all(spark, separable.union(odd), list(models.DEFAULT_SPECS[:1]), scratch)
    rows = spark.read.parquet(versioned.latest(spark, f"{scratch}/quarantine")).collect()
    assert [(r.id, r.label, r.reason) for r in rows] == [(900, 7, "invalid_label")]


def test_features_leave_memory_to_the_classifiers(separable, monkeypatch):
    levels = []

    class Watched:
        def __init__(self, classifier):
            self.classifier = classifier

        def fit(self, features):
            levels.append(features.storageLevel)
            return self.classifier.fit(features)

    make = models.classifier_for
    monkeypatch.setattr(models, "classifier_for", lambda spec: Watched(make(spec)))
    models.fit_models(separable, models.DEFAULT_SPECS[:2])
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)] * 2


def test_many_texts_in_one_file_part_are_dealt_to_several_tasks(separable, monkeypatch):
    assert models.dealt_for_training(separable).rdd.getNumPartitions() == 1
    monkeypatch.setattr(models, "TEXTS_PER_TRAINING_TASK", 10)
    dealt = models.dealt_for_training(separable)
    assert dealt.rdd.getNumPartitions() == 20
    assert sorted(dealt.collect()) == sorted(separable.collect())


def test_vocabulary_is_counted_from_the_terms_alone(spark):
    with_terms = spark.createDataFrame([(["b", "a", "b"],), (["c", "a"],), ([],)], f"{models.TERMS_COL} array<string>")
    counts, _ = models.fit_on_terms(with_terms, "tfidf", vocab_size=2)
    assert sorted(counts.vocabulary) == ["a", "b"]


def test_one_training_task_does_not_read_a_quarter_of_a_million_texts(spark):
    texts = spark.range(250_000).coalesce(1)
    assert models.dealt_for_training(texts).rdd.getNumPartitions() >= 3


def test_classifiers_of_one_featurizer_do_not_hold_their_copies_together(separable, monkeypatch):
    running, seen = [], []

    class Watched:
        def __init__(self, classifier):
            self.classifier = classifier

        def fit(self, features):
            running.append(self)
            seen.append(len(running))
            try:
                return self.classifier.fit(features)
            finally:
                running.remove(self)

    make = models.classifier_for
    monkeypatch.setattr(models, "classifier_for", lambda spec: Watched(make(spec)))
    assert list(models.fit_models(separable, models.DEFAULT_SPECS[:2])) == [1, 2]
    assert seen == [1, 1]


def test_embedding_tasks_leave_no_core_idle_for_a_last_few():
    tasks = [models.embedding_tasks_for(n, at_once=8) for n in (50_000, 700_000, 870_000, 1_500_000, 1_700_000)]
    assert tasks == [1, 7, 8, 8, 16]
    assert models.embedding_tasks_for(10**12, at_once=12) == 252
    assert models.embedding_tasks_for(10**12, at_once=1_000) == 256


def test_vocabulary_sizes_come_from_the_models_without_another_count(spark, small_dir, scratch, monkeypatch):
    from sentiloom.operators import corpus
    from sentiloom.plans import training

    usable = corpus.usable_rows(training.read_table(spark, small_dir, "tweet_corpus"))
    counts = corpus.term_occurrences(usable, keep=()).groupBy("term").count().collect()
    monkeypatch.delattr(corpus, "term_occurrences")
    found = {r.model_id: r.vocabulary_size for r in training.train_all_models(spark, small_dir, scratch).collect()}
    often = sum(r["count"] >= models.EMBEDDING_MIN_COUNT for r in counts)
    assert found == {1: len(counts), 2: len(counts), 3: often, 4: often}
