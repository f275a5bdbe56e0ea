"""TF-IDF tables of the corpus in long form, fitted on all rows or on the
training side of the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import corpus, features
from sentiloom.plans.corpus_jobs import BUCKET_SQL, TERMS_DUCKDB
from sentiloom.sources.tables import read_table

# Vocabulary of a row set in DuckDB: terms by occurrences, ties by term, first 262,144.
_VOCAB_SQL = """
r AS (SELECT row_number() OVER () AS rid, id, {terms} AS terms FROM {rows}),
o AS (SELECT rid, id, unnest(terms) AS term FROM r),
s AS (SELECT term, count(*)::BIGINT AS n, count(DISTINCT rid)::BIGINT AS df FROM o GROUP BY term),
v AS (SELECT term, n, df, (row_number() OVER (ORDER BY n DESC, term) - 1)::INTEGER AS idx FROM s
      QUALIFY idx < 262144),
tf AS (SELECT rid, id, term, count(*)::BIGINT AS tf FROM o GROUP BY rid, id, term),
nr AS (SELECT count(*)::DOUBLE AS nrows FROM r)
"""

_ALL_ROWS = _VOCAB_SQL.format(terms=TERMS_DUCKDB, rows="tweet_corpus")

TERM_VOCABULARY_SQL = f"WITH {_ALL_ROWS} SELECT term, n, df, idx FROM v"
TERM_COUNTS_SQL = f"WITH {_ALL_ROWS} SELECT tf.id, tf.term, tf.tf FROM tf JOIN v USING (term)"
IDF_WEIGHTS_SQL = f"WITH {_ALL_ROWS} SELECT term, df, ln((nrows + 1) / (df + 1)) AS idf FROM v, nr"
TFIDF_WEIGHTS_SQL = f"""
WITH {_ALL_ROWS}
SELECT tf.id, tf.term, tf.tf, tf.tf * ln((nrows + 1) / (v.df + 1)) AS weight FROM tf JOIN v USING (term), nr
"""

_TRAIN_ROWS = (
    f"(SELECT * FROM tweet_corpus WHERE label IN (0, 1) AND {BUCKET_SQL} < 90)"
)
_TEST_ROWS = (
    f"(SELECT * FROM tweet_corpus WHERE label IN (0, 1) AND {BUCKET_SQL} >= 90)"
)

HOLDOUT_TFIDF_FEATURES_SQL = f"""
WITH {_VOCAB_SQL.format(terms=TERMS_DUCKDB, rows=_TRAIN_ROWS)},
tr AS (SELECT row_number() OVER () AS rid, id, {TERMS_DUCKDB} AS terms FROM {_TEST_ROWS}),
tro AS (SELECT rid, id, unnest(terms) AS term FROM tr),
ttf AS (SELECT rid, id, term, count(*)::BIGINT AS tf FROM tro GROUP BY rid, id, term)
SELECT ttf.id, ttf.term, ttf.tf, ttf.tf * ln((nrows + 1) / (v.df + 1)) AS weight FROM ttf JOIN v USING (term), nr
"""

HOLDOUT_UNSEEN_TERMS_SQL = f"""
WITH tr AS (SELECT row_number() OVER () AS rid, {TERMS_DUCKDB} AS terms FROM {_TEST_ROWS}),
tro AS (SELECT rid, unnest(terms) AS term FROM tr),
seen AS (SELECT DISTINCT unnest({TERMS_DUCKDB}) AS term FROM {_TRAIN_ROWS})
SELECT term, count(DISTINCT rid)::BIGINT AS n_rows, count(*)::BIGINT AS n FROM tro
WHERE term NOT IN (SELECT term FROM seen) GROUP BY term
"""


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_corpus")


def term_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.vocabulary(_corpus(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _corpus(spark, tables_dir)
    return features.term_counts(rows, features.vocabulary(rows))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _corpus(spark, tables_dir)
    return features.idf_table(rows, features.vocabulary(rows))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _corpus(spark, tables_dir)
    return features.tfidf_weights(rows, features.idf_table(rows, features.vocabulary(rows)))


def holdout_tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows weighted with vocabulary and IDF fitted on training rows only."""
    split = corpus.with_split(corpus.usable_rows(_corpus(spark, tables_dir)))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    fitted = features.fitted_tfidf(train)
    return features.tfidf_weights(test, fitted)


def holdout_unseen_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = corpus.with_split(corpus.usable_rows(_corpus(spark, tables_dir)))
    return features.unseen_terms(split.where(F.col("is_test")), split.where(~F.col("is_test")))
