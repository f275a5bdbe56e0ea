"""Training jobs: train and compare, train on everything, train-if-absent, and the
per-model fits used for error analysis and explanation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions.text import PROJECT_TERMS, TermRule
from sentiloom.operators import corpus, metrics, models
from sentiloom.session import work_dir
from sentiloom.sources import model_store, versioned
from sentiloom.sources.tables import read_table
from sentiloom.streaming.scoring import predictions_long

MODEL_NAMES = {s.model_id: s.model_name for s in models.DEFAULT_SPECS}


def default_models_dir(spark: SparkSession, tables_dir: str, kind: str = "holdout") -> str:
    """Model folder for a set of tables, under the session's checkpoint folder."""
    return work_dir(spark, f"models/{kind}", tables_dir)


def model_specs(spark: SparkSession, tables_dir: str) -> list[models.ModelSpec]:
    return models.specs_from_table(read_table(spark, tables_dir, "model_specs"))


def check_model_id(model_id: int) -> int:
    if model_id not in MODEL_NAMES:
        raise ValueError(f"model number must be one of {sorted(MODEL_NAMES)}, got {model_id!r}")
    return model_id


def holdout_scores(fitted: dict[int, PipelineModel], test: DataFrame) -> DataFrame:
    """(model_id, id, label, prediction, raw_score) for every model on the hold-out rows,
    scoring all models in one pass over the rows; without ``id`` where they have none."""
    return predictions_long(test, fitted, [c for c in ("id", "label") if c in test.columns], with_margin=True)


def compare_models(
    spark: SparkSession,
    labelled: DataFrame,
    specs: list[models.ModelSpec],
    models_dir: str,
    embedding_tasks: int | None = None,
    rule: TermRule = PROJECT_TERMS,
    split_on: str | Column = "id",
    vocabulary_size: bool = False,
) -> DataFrame:
    """Split, fit each spec on the training side, save, and report hold-out quality.

    ``labelled`` holds (id, label, features_raw) rows.  Rows without a label are
    skipped; those with a label other than 0 or 1 go to ``<models_dir>/quarantine``.
    ``split_on`` decides which side a row is on; rows equal in it stay together, and
    rows split on something else need no ``id``.  With ``vocabulary_size`` the report also
    says how many terms each model knows.
    """
    split = corpus.with_split(corpus.usable_rows(labelled), split_on)
    columns = [c for c in ("id", "label", "features_raw") if c in labelled.columns]
    train = split.where(~F.col("is_test")).select(*columns)
    test = split.where(F.col("is_test")).select(*columns)
    fitted = models.fit_models(train, specs, embedding_tasks, rule=rule)
    names = {s.model_id: s.model_name for s in specs}
    version = model_store.save_models(spark, models_dir, fitted, names)
    publish_quarantine(labelled, models_dir, version)

    scores = holdout_scores(fitted, test).persist(StorageLevel.MEMORY_AND_DISK)
    quality = metrics.quality_report(scores)
    sizes = split.select(
        F.struct(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    ).scalar()
    known = [(s.model_id, s.model_name, models.vocabulary_size(fitted[s.model_id]) if vocabulary_size else None) for s in specs]
    spec_df = spark.createDataFrame(known, "model_id int, model_name string, vocabulary_size long")
    spec_df = spec_df.select(
        "model_id",
        "model_name",
        sizes["n_train"].alias("n_train"),
        sizes["n_test"].alias("n_test"),
        *(["vocabulary_size"] if vocabulary_size else []),
    )
    report = metrics.report_per_model(spec_df, quality.drop("n"), counts=())
    try:
        report_path = versioned.publish(report.write, "parquet", f"{models_dir}/reports", version)
    finally:
        scores.unpersist()
    return spark.read.parquet(report_path)


def publish_quarantine(labelled: DataFrame, models_dir: str, version: str) -> None:
    """Keep the rows whose label is neither null, 0 nor 1 beside the models, as one version."""
    invalid = corpus.quarantine_bad_labels(labelled).where(F.col("reason") == "invalid_label")
    versioned.publish(invalid.write, "parquet", f"{models_dir}/quarantine", version)


def train_and_compare_models(
    spark: SparkSession,
    tables_dir: str,
    models_dir: str | None = None,
    embedding_tasks: int | None = None,
) -> DataFrame:
    models_dir = models_dir or default_models_dir(spark, tables_dir)
    corpus_df = read_table(spark, tables_dir, "tweet_corpus")
    return compare_models(spark, corpus_df, model_specs(spark, tables_dir), models_dir, embedding_tasks)


def train_all(
    spark: SparkSession,
    labelled: DataFrame,
    specs: list[models.ModelSpec],
    models_dir: str,
    embedding_tasks: int | None = None,
) -> dict[int, PipelineModel]:
    """Fit every spec on all usable rows of ``labelled`` (id, label, features_raw) and save them.

    Rows with a label other than null, 0 and 1 go to ``<models_dir>/quarantine``.
    """
    usable = corpus.usable_rows(labelled).select("id", "label", "features_raw")
    fitted = models.fit_models(usable, specs, embedding_tasks)
    version = model_store.save_models(spark, models_dir, fitted, {s.model_id: s.model_name for s in specs})
    publish_quarantine(labelled, models_dir, version)
    return fitted


def train_all_models(
    spark: SparkSession,
    tables_dir: str,
    models_dir: str | None = None,
    embedding_tasks: int | None = None,
) -> DataFrame:
    """Fit every catalogue model on all usable corpus rows and save them."""
    models_dir = models_dir or default_models_dir(spark, tables_dir, "all_rows")
    specs = model_specs(spark, tables_dir)
    corpus_df = read_table(spark, tables_dir, "tweet_corpus")
    fitted = train_all(spark, corpus_df, specs, models_dir, embedding_tasks)
    n_train = corpus.usable_rows(corpus_df).select(F.count(F.lit(1))).scalar()
    # The models know their terms, so the texts are not cut and counted again.
    sizes = [(s.model_id, s.model_name, models.vocabulary_size(fitted[s.model_id])) for s in specs]
    report = spark.createDataFrame(sizes, "model_id int, model_name string, vocabulary_size long")
    return report.select("model_id", "model_name", n_train.alias("n_train"), "vocabulary_size")


def ensure_models(
    spark: SparkSession,
    tables_dir: str,
    models_dir: str | None = None,
    embedding_tasks: int | None = None,
) -> tuple[dict, bool]:
    """Load the catalogue's models, training and saving all of them if any fails."""
    models_dir = models_dir or default_models_dir(spark, tables_dir)
    ids = [s.model_id for s in model_specs(spark, tables_dir)]
    try:
        return model_store.load_models(spark, models_dir, ids, from_storage=True), False
    except model_store.ModelsMissing:
        train_and_compare_models(spark, tables_dir, models_dir, embedding_tasks).collect()
        return model_store.load_models(spark, models_dir, ids), True


def ensure_models_trained(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    _, trained = ensure_models(spark, tables_dir, models_dir)
    return read_table(spark, tables_dir, "model_specs").select(
        "model_id", "model_name", F.lit(trained).alias("trained")
    )


def fit_one_model(
    spark: SparkSession, tables_dir: str, model_id: int, embedding_tasks: int | None = None
) -> DataFrame:
    """Fit one catalogue model on the training rows and score the hold-out rows:
    (id, label, score, prediction); the score is the margin for an SVM and the
    probability of label 1 for logistic regression."""
    check_model_id(model_id)
    spec = next(s for s in model_specs(spark, tables_dir) if s.model_id == model_id)
    split = corpus.with_split(corpus.usable_rows(read_table(spark, tables_dir, "tweet_corpus")))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = models.fit_models(train, [spec], embedding_tasks)[model_id]
    score = models.probability() if spec.classifier == "logistic_regression" else models.margin()
    return models.score_rows(model, test, ["id", "label"], {"score": score}).select(
        "id", "label", "score", "prediction"
    )


def swap_in_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF features with multinomial naive Bayes (add-one smoothing) instead;
    the score is the log-odds of label 1."""
    split = corpus.with_split(corpus.usable_rows(read_table(spark, tables_dir, "tweet_corpus")))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = models.fit_with_estimator(train, "tfidf", NaiveBayes(smoothing=1.0, modelType="multinomial"))
    raw = models.vector_to_array(F.col(models.RAW_COL))
    return models.score_rows(model, test, ["id", "label"], {"score": raw[1] - raw[0]}).select(
        "id", "label", "score", "prediction"
    )


def misclassified_holdout_rows(spark: SparkSession, tables_dir: str, model_id: int = 2) -> DataFrame:
    """Hold-out rows the saved model ``model_id`` gets wrong, with the text."""
    check_model_id(model_id)
    fitted, _ = ensure_models(spark, tables_dir)
    test = corpus.test_rows(read_table(spark, tables_dir, "tweet_corpus"))
    scored = models.score_rows(fitted[model_id], test, ["id", "label", "features_raw"])
    wrong = scored.where(F.col("label").cast("double") != F.col("prediction"))
    kind = F.when(F.col("label") == 0, F.lit("fp")).otherwise(F.lit("fn"))
    return wrong.select("id", "label", "features_raw", "prediction", kind.alias("kind"))


def tfidf_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per TF-IDF model and vocabulary term: idf, coefficient and intercept.

    The fitted vocabulary, IDF vector and coefficients are model state that
    already lives on the driver (at most the vocabulary size per model); they
    are handed to Spark once as an Arrow-backed table.
    """
    import pandas as pd

    fitted, _ = ensure_models(spark, tables_dir)
    frames = []
    for model_id, model in sorted(fitted.items()):
        stages = model.stages
        if len(stages) != 4:
            continue
        _, cv, idf, clf = stages
        vocab = cv.vocabulary
        frames.append(
            pd.DataFrame(
                {
                    "model_id": model_id,
                    "term": vocab,
                    "idf": idf.idf.toArray(),
                    "weight": clf.coefficients.toArray(),
                    "intercept": float(clf.intercept),
                }
            )
        )
    pdf = pd.concat(frames, ignore_index=True)
    pdf["model_id"] = pdf["model_id"].astype("int32")
    return spark.createDataFrame(pdf, "model_id int, term string, idf double, weight double, intercept double")


def fit_embeddings(spark: SparkSession, tables_dir: str, embedding_tasks: int | None = None) -> PipelineModel:
    """Skip-gram vectors learned from the whole corpus, as a model that embeds texts."""
    rows = read_table(spark, tables_dir, "tweet_corpus").select("id", models.TEXT_COL)
    return PipelineModel(stages=models.fit_featurizer(rows, "word2vec", embedding_tasks))


def word_embeddings(
    spark: SparkSession, tables_dir: str, embedding_tasks: int | None = None, fitted: PipelineModel | None = None
) -> DataFrame:
    """Skip-gram vectors for every term seen at least 5 times in the corpus.

    Pass one ``fitted`` model of :func:`fit_embeddings` here and to :func:`document_embeddings` where the corpus is
    large enough for several training tasks, whose vectors differ from one fit to the next.
    """
    fitted = fitted or fit_embeddings(spark, tables_dir, embedding_tasks)
    return fitted.stages[-1].getVectors().select("word", models.vector_to_array("vector").alias("vector"))


def document_embeddings(
    spark: SparkSession, tables_dir: str, embedding_tasks: int | None = None, fitted: PipelineModel | None = None
) -> DataFrame:
    """Each corpus row's mean word vector (unknown terms count in the divisor), by ``fitted`` or a new fit."""
    fitted = fitted or fit_embeddings(spark, tables_dir, embedding_tasks)
    embedded = fitted.transform(read_table(spark, tables_dir, "tweet_corpus"))
    return embedded.select("id", models.vector_to_array(models.FEATURES_COL).alias("vector"))


def fit_tfidf_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model 1 fitted on the training rows, scored on the hold-out rows."""
    return fit_one_model(spark, tables_dir, 1)


def fit_tfidf_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model 2 fitted on the training rows, scored on the hold-out rows."""
    return fit_one_model(spark, tables_dir, 2)


def fit_w2v_logreg(
    spark: SparkSession, tables_dir: str, embedding_tasks: int | None = None
) -> DataFrame:
    """Model 3 fitted on the training rows, scored on the hold-out rows."""
    return fit_one_model(spark, tables_dir, 3, embedding_tasks)


def fit_w2v_svm(
    spark: SparkSession, tables_dir: str, embedding_tasks: int | None = None
) -> DataFrame:
    """Model 4 fitted on the training rows, scored on the hold-out rows."""
    return fit_one_model(spark, tables_dir, 4, embedding_tasks)


def predict(spark: SparkSession, df: DataFrame, model_id: int, models_dir: str) -> DataFrame:
    """Score any table or stream holding ``features_raw`` with saved model ``model_id``:
    every input column (a label column included, if any) plus ``prediction``."""
    check_model_id(model_id)
    model = model_store.load_model(spark, models_dir, model_id)
    return models.score_rows(model, df, df.columns)


def predict_saved_model(
    spark: SparkSession, tables_dir: str, model_id: int = 2, models_dir: str | None = None
) -> DataFrame:
    """Batch-score the feed table with one saved model: input columns plus prediction."""
    check_model_id(model_id)
    models_dir = models_dir or default_models_dir(spark, tables_dir)
    ensure_models(spark, tables_dir, models_dir)
    return predict(spark, read_table(spark, tables_dir, "tweet_stream"), model_id, models_dir)
