"""Text classifier recipes, fitting, persistence and scoring.

A model is a stock ``PipelineModel`` of

1. a ``SQLTransformer`` turning ``features_raw`` into classifier terms (the
   same Spark SQL expression as :func:`sentiloom.functions.terms`, so null or
   empty text has no terms and is scored from the intercept alone);
2. a featurizer: ``CountVectorizer`` + ``IDF`` (TF-IDF) or ``Word2Vec``;
3. a classifier: ``LinearSVC`` or ``LogisticRegression``, or any MLlib
   classifier passed in.

Saved models therefore load and run on batch and streaming DataFrames with
plain PySpark.  Each featurizer is fitted once on the training rows and shared
by the two classifiers that use it; training features are persisted while the
classifiers iterate over them and released afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, SQLTransformer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.text import PROJECT_TERMS, TermRule, terms_sql
from sentiloom.operators.features import VOCAB_SIZE, most_frequent_terms

TEXT_COL = "features_raw"
TERMS_COL = "_terms"
COUNTS_COL = "_term_counts"
FEATURES_COL = "_features"
RAW_COL = "_raw_prediction"
PROB_COL = "_probability"
PREDICTION_COL = "prediction"
INTERMEDIATE_COLS = (TERMS_COL, COUNTS_COL, FEATURES_COL, RAW_COL, PROB_COL)

EMBEDDING_SIZE = 100
EMBEDDING_WINDOW = 5
EMBEDDING_MIN_COUNT = 5
EMBEDDING_STEP = 0.025
EMBEDDING_SEED = 12345
SENTENCE_CHUNK = 1000
# Word2Vec trains about one task per so many texts, and at most so many tasks, as each sends back the vectors it changed.
# A task with only some hundred texts learns too little.
TEXTS_PER_EMBEDDING_TASK = 100_000
MAX_EMBEDDING_TASKS = 256
# Each classifier reads its features twice, then iterates over a copy of its own; memory is left to those copies.
FEATURES_LEVEL = StorageLevel.DISK_ONLY
# Texts whose features one task reads in each iteration, some 80 MB of word vectors.
TEXTS_PER_TRAINING_TASK = 100_000
# Term weights take less space, but each task sends back a gradient as long as the vocabulary, so fewer tasks share them.
TFIDF_PARTS_PER_TASK = 5


@dataclass(frozen=True)
class ModelSpec:
    """One row of the model catalogue."""

    model_id: int
    model_name: str
    featurizer: str  # "tfidf" or "word2vec"
    classifier: str  # "linear_svm" or "logistic_regression"
    max_iter: int
    reg_param: float
    elastic_net_param: float | None = None


# The four models of the project, as its catalogue lists them.
DEFAULT_SPECS = (
    ModelSpec(1, "tfidf_svm", "tfidf", "linear_svm", 10, 0.1, None),
    ModelSpec(2, "tfidf_logreg", "tfidf", "logistic_regression", 100, 0.02, 0.3),
    ModelSpec(3, "w2v_logreg", "word2vec", "logistic_regression", 100, 0.02, 0.3),
    ModelSpec(4, "w2v_svm", "word2vec", "linear_svm", 10, 0.1, None),
)


def specs_from_table(df: DataFrame) -> list[ModelSpec]:
    """Read the model catalogue (a handful of rows) into specs."""
    rows = df.orderBy("model_id").collect()
    return [
        ModelSpec(
            int(r.model_id),
            r.model_name,
            r.featurizer,
            r.classifier,
            int(r.max_iter),
            float(r.reg_param),
            None if r.elastic_net_param is None else float(r.elastic_net_param),
        )
        for r in rows
    ]


def with_placeholder_label(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add a null double ``label`` for scoring, keeping an existing one."""
    if label_col in df.columns:
        return df
    return df.withColumn(label_col, F.lit(None).cast("double"))


def terms_stage(text_col: str = TEXT_COL, rule: TermRule = PROJECT_TERMS) -> SQLTransformer:
    """The term rule as a model stage, so that a saved model brings its own."""
    return SQLTransformer(statement=f"SELECT *, {terms_sql(text_col, rule)} AS {TERMS_COL} FROM __THIS__")


def tfidf_estimators(vocab_size: int = VOCAB_SIZE) -> list[Estimator]:
    return [
        CountVectorizer(inputCol=TERMS_COL, outputCol=COUNTS_COL, vocabSize=vocab_size, minDF=1.0),
        IDF(inputCol=COUNTS_COL, outputCol=FEATURES_COL, minDocFreq=0),
    ]


def embedding_tasks_for(n_texts: int, at_once: int = 1) -> int:
    """Word2Vec training tasks for a corpus of ``n_texts`` on a cluster that runs ``at_once`` tasks together.

    One task gives the same vectors in every run.  Several tasks of one executor train its copy of the vectors
    together, so they learn as well but differ from run to run.  More tasks than run together come in whole rounds: a
    few left over would take as long as a full round, with most cores idle.
    """
    tasks = min(max(1, -(-n_texts // TEXTS_PER_EMBEDDING_TASK)), MAX_EMBEDDING_TASKS)
    return tasks if tasks < at_once else tasks - tasks % at_once


def embedding_estimator(num_partitions: int = 1, min_count: int = EMBEDDING_MIN_COUNT) -> Word2Vec:
    return Word2Vec(
        inputCol=TERMS_COL,
        outputCol=FEATURES_COL,
        vectorSize=EMBEDDING_SIZE,
        windowSize=EMBEDDING_WINDOW,
        minCount=min_count,
        stepSize=EMBEDDING_STEP,
        maxIter=1,
        seed=EMBEDDING_SEED,
        numPartitions=num_partitions,
        maxSentenceLength=SENTENCE_CHUNK,
    )


def classifier_for(spec: ModelSpec) -> Estimator:
    common = dict(featuresCol=FEATURES_COL, labelCol="label", predictionCol=PREDICTION_COL, rawPredictionCol=RAW_COL)
    if spec.classifier == "linear_svm":
        return LinearSVC(maxIter=spec.max_iter, regParam=spec.reg_param, standardization=True, **common)
    if spec.classifier == "logistic_regression":
        return LogisticRegression(
            maxIter=spec.max_iter,
            regParam=spec.reg_param,
            elasticNetParam=spec.elastic_net_param or 0.0,
            standardization=True,
            probabilityCol=PROB_COL,
            **common,
        )
    raise ValueError(f"unknown classifier {spec.classifier!r}")


def training_frame(rows: DataFrame) -> DataFrame:
    """Usable labelled rows as (label double, features_raw), with their ``id`` if they have one."""
    return rows.select(F.col("label").cast("double").alias("label"), TEXT_COL, *[c for c in rows.columns if c == "id"])


def dealt_for_training(rows: DataFrame) -> DataFrame:
    """``rows`` in parts of at most about ``TEXTS_PER_TRAINING_TASK``; fewer rows than that stay as they are.

    A file's parts follow its bytes, and features take many times the space of a compressed text.
    """
    tasks = -(-rows.count() // TEXTS_PER_TRAINING_TASK)
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    # Whole rounds of tasks, so that cores do not wait for a last few.
    return rows.repartition(-(-tasks // at_once) * at_once) if tasks > 1 else rows


def fit_featurizer(train: DataFrame, featurizer: str, embedding_tasks: int | None = None) -> list[Transformer]:
    """Fit the term stage and one featurizer on training rows; returns fitted stages."""
    stage = terms_stage()
    return [stage, *fit_on_terms(stage.transform(train), featurizer, embedding_tasks)]


def vocabulary_size(model: PipelineModel) -> int:
    """Terms that a fitted model knows."""
    featurizer = model.stages[1]
    return len(featurizer.vocabulary) if isinstance(featurizer, CountVectorizerModel) else featurizer.getVectors().count()


def fit_on_terms(
    with_terms: DataFrame,
    featurizer: str,
    embedding_tasks: int | None = None,
    vocab_size: int = VOCAB_SIZE,
) -> list[Transformer]:
    if featurizer == "tfidf":
        counter, idf = tfidf_estimators(vocab_size)
        # The vocabulary is ranked as a table, ties by term; the counter then reads one row per term in it.
        occurrences = with_terms.select(F.explode(TERMS_COL).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        vocab = most_frequent_terms(occurrences, vocab_size)
        counts = counter.fit(vocab.select(F.array("term").alias(TERMS_COL)))
        return [counts, idf.fit(counts.transform(with_terms))]
    if featurizer == "word2vec":
        # Sorted, so that the vectors do not depend on how the rows were stored.
        at_once = with_terms.sparkSession.sparkContext.defaultParallelism
        tasks = embedding_tasks or embedding_tasks_for(with_terms.count(), at_once)
        order = F.xxhash64(*[c for c in ("id", TEXT_COL) if c in with_terms.columns])
        rows = with_terms.repartition(tasks, order).sortWithinPartitions(order)
        return [embedding_estimator(tasks).fit(rows)]
    raise ValueError(f"unknown featurizer {featurizer!r}")


def fit_models(
    train: DataFrame,
    specs: Iterable[ModelSpec],
    embedding_tasks: int | None = None,
    concurrent: bool = True,
    rule: TermRule = PROJECT_TERMS,
) -> dict[int, PipelineModel]:
    """Fit every spec on ``train`` (usable training rows), sharing featurizers.

    The training text is tokenized once and kept while the models fit; each
    featurizer is fitted once and its features are kept while the classifiers
    that use it iterate, one after the other.  The featurizers, each with its
    classifiers, run as concurrent Spark jobs.
    """
    specs = list(specs)
    stage = terms_stage(rule=rule)
    with_terms = stage.transform(dealt_for_training(training_frame(train))).persist(StorageLevel.MEMORY_AND_DISK)

    def fit_group(featurizer: str) -> dict[int, PipelineModel]:
        stages = [stage, *fit_on_terms(with_terms, featurizer, embedding_tasks)]
        features = PipelineModel(stages=stages[1:]).transform(with_terms).select("label", FEATURES_COL)
        if featurizer == "tfidf":
            at_once = with_terms.sparkSession.sparkContext.defaultParallelism
            features = features.coalesce(max(at_once, with_terms.rdd.getNumPartitions() // TFIDF_PARTS_PER_TASK))
        features = features.persist(FEATURES_LEVEL)
        try:
            # One after the other, as each keeps a copy of all features while it iterates.
            return {
                s.model_id: PipelineModel(stages=[*stages, classifier_for(s).fit(features)])
                for s in specs
                if s.featurizer == featurizer
            }
        finally:
            features.unpersist()

    try:
        featurizers = sorted({s.featurizer for s in specs})
        with ThreadPoolExecutor(max_workers=max(1, len(featurizers)) if concurrent else 1) as pool:
            fitted = {m: model for group in pool.map(fit_group, featurizers) for m, model in group.items()}
        return {s.model_id: fitted[s.model_id] for s in specs}
    finally:
        with_terms.unpersist()


def fit_with_estimator(train: DataFrame, featurizer: str, estimator: Estimator) -> PipelineModel:
    """Swap in any MLlib classifier behind a featurizer fitted on ``train``.

    The estimator must read ``_features`` and ``label``; its output columns
    are set to the usual names when it has them.
    """
    frame = training_frame(train)
    stages = fit_featurizer(frame, featurizer)
    for param, value in (
        ("featuresCol", FEATURES_COL),
        ("labelCol", "label"),
        ("predictionCol", PREDICTION_COL),
        ("rawPredictionCol", RAW_COL),
        ("probabilityCol", PROB_COL),
    ):
        if estimator.hasParam(param):
            estimator.set(estimator.getParam(param), value)
    features = PipelineModel(stages=stages).transform(frame).select("label", FEATURES_COL)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clf = estimator.fit(features)
    finally:
        features.unpersist()
    return PipelineModel(stages=[*stages, clf])


def margin() -> Column:
    """The classifier's raw margin for class 1."""
    return vector_to_array(F.col(RAW_COL))[1]


def margins_of(features: DataFrame, classifiers: Mapping[tuple[int, float], Transformer]) -> DataFrame:
    """``(model_id, reg_param, label, raw_score)`` of every row of ``features`` for every classifier, in one pass.

    ``features`` has ``label`` and the features that all the classifiers were fitted on.
    """
    current = features.select("label", FEATURES_COL)
    scores = []
    for i, ((model_id, reg_param), classifier) in enumerate(sorted(classifiers.items())):
        current = classifier.transform(current).withColumn(f"_margin_{i}", margin()).drop(RAW_COL, PROB_COL, PREDICTION_COL)
        key = F.lit(model_id).cast("int").alias("model_id"), F.lit(reg_param).cast("double").alias("reg_param")
        scores.append(F.struct(*key, F.col(f"_margin_{i}").alias("raw_score")))
    each = current.select("label", F.explode(F.array(*scores)).alias("_s"))
    return each.select("_s.model_id", "_s.reg_param", "label", "_s.raw_score")


def probability() -> Column:
    """The classifier's probability of class 1 (logistic regression)."""
    return vector_to_array(F.col(PROB_COL))[1]


def score_rows(
    model: PipelineModel, df: DataFrame, keep: Iterable[str], extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Apply ``model`` and keep only ``keep`` + ``prediction`` (+ ``extra``)."""
    scored = model.transform(df)
    cols = [F.col(c) for c in keep] + [F.col(PREDICTION_COL)]
    cols += [expr.alias(name) for name, expr in (extra or {}).items()]
    return scored.select(*cols)
