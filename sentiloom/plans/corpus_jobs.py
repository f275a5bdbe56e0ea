"""Corpus checks: quarantine, label balance, split and duplicate-text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiloom.operators import corpus
from sentiloom.operators.models import with_placeholder_label
from sentiloom.sources.tables import read_table

# The hold-out bucket in DuckDB: the first 8 hex digits of md5('12345:<id>') mod 100.
BUCKET_SQL = "(('0x' || substr(md5('12345:' || id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER"

QUARANTINE_BAD_LABELS_SQL = """
SELECT id, label, features_raw,
       CASE WHEN label IS NULL THEN 'missing_label' ELSE 'invalid_label' END AS reason
FROM tweet_corpus WHERE label IS NULL OR label NOT IN (0, 1)
"""

LABEL_BALANCE_SQL = """
SELECT label, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM tweet_corpus) AS share
FROM tweet_corpus GROUP BY label
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT id, label, features_raw, {BUCKET_SQL} AS bucket, {BUCKET_SQL} >= 90 AS is_test
FROM tweet_corpus WHERE label IN (0, 1)
"""

CONFLICTING_LABEL_TEXTS_SQL = """
SELECT features_raw, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_positive,
       count(*) FILTER (WHERE label = 0)::BIGINT AS n_negative,
       count(DISTINCT id)::BIGINT AS n_ids
FROM tweet_corpus WHERE label IN (0, 1) AND features_raw IS NOT NULL
GROUP BY features_raw HAVING n_positive > 0 AND n_negative > 0
"""

TEXTS_ACROSS_SPLIT_SQL = f"""
SELECT features_raw,
       count(*) FILTER (WHERE {BUCKET_SQL} < 90)::BIGINT AS n_train_rows,
       count(*) FILTER (WHERE {BUCKET_SQL} >= 90)::BIGINT AS n_test_rows
FROM tweet_corpus WHERE label IN (0, 1) AND features_raw IS NOT NULL
GROUP BY features_raw HAVING n_train_rows > 0 AND n_test_rows > 0
"""

TERMS_DUCKDB = (
    "list_filter(regexp_extract_all(lower(replace(coalesce(features_raw, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'), "
    "lambda t: NOT list_contains(['quot','a','and','for','in','of','on','the','with','s','t'], t))"
)

TOP_TERMS_PER_LABEL_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, label, {TERMS_DUCKDB} AS terms
           FROM tweet_corpus WHERE label IN (0, 1)),
o AS (SELECT rid, label, unnest(terms) AS term FROM r),
c AS (SELECT label, term, count(*)::BIGINT AS n, count(DISTINCT rid)::BIGINT AS n_rows FROM o GROUP BY label, term)
SELECT label, rank, term, n, n_rows FROM (
  SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, term))::INTEGER AS rank, term, n, n_rows FROM c
) WHERE rank <= 25
"""


def quarantine_bad_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.quarantine_bad_labels(read_table(spark, tables_dir, "tweet_corpus"))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.label_balance(read_table(spark, tables_dir, "tweet_corpus"))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.holdout_split(read_table(spark, tables_dir, "tweet_corpus"))


def conflicting_label_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.conflicting_label_texts(read_table(spark, tables_dir, "tweet_corpus"))


def texts_across_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.texts_across_split(read_table(spark, tables_dir, "tweet_corpus"))


def top_terms_per_label(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    return corpus.top_terms_per_label(read_table(spark, tables_dir, "tweet_corpus"), k)


def unlabeled_for_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_placeholder_label(read_table(spark, tables_dir, "tweet_stream"))


UNLABELED_FOR_SCORING_SQL = """
SELECT line_id, posted_at, features_raw, NULL::DOUBLE AS label FROM tweet_stream
"""
