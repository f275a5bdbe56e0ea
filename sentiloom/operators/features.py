"""TF-IDF features in long form: vocabulary, term counts, IDF and weights.

Rows of the output are keyed by term, never by vector position alone, so the
tables can be compared and joined across runs.

* The vocabulary is the ``VOCAB_SIZE`` terms with most occurrences, ties by
  term in code point order; ``idx`` is the 0-based position in that order.
  It is ranked with :func:`global_rank`, so no task holds every distinct term.
* The vocabulary has at most ``VOCAB_SIZE`` rows (about 10 MB), which is the
  proven bound that lets it be broadcast onto term counts.
* Term counts are taken inside each row (no shuffle); repeated rows of the
  input give repeated output rows, as a row carries no unique key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions.text import PROJECT_TERMS, TermRule, terms
from sentiloom.operators.corpus import term_occurrences
from sentiloom.operators.ranking import global_rank

VOCAB_SIZE = 262_144


def term_statistics(df: DataFrame, text_col: str = "features_raw", rule: TermRule = PROJECT_TERMS) -> DataFrame:
    """(term, n, df): total occurrences and rows containing the term."""
    return row_term_counts(df, text_col, (), rule).groupBy("term").agg(
        F.sum("tf").alias("n"), F.count(F.lit(1)).alias("df")
    )


def vocabulary(
    df: DataFrame, size: int = VOCAB_SIZE, text_col: str = "features_raw", rule: TermRule = PROJECT_TERMS
) -> DataFrame:
    """(term, n, df, idx) for the ``size`` most frequent terms."""
    return most_frequent_terms(term_statistics(df, text_col, rule), size).select("term", "n", "df", "idx")


def most_frequent_terms(stats: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` rows of ``stats`` (one per ``term``) with the largest ``n``, ties by term, with their position ``idx``.

    Only candidates are ranked: terms whose count reaches the cut, the largest
    count c such that at least ``size`` terms occur c times or more.  The cut
    comes from a histogram of count values (one row per distinct count, far
    fewer than the terms), so the long tail of rare terms never enters the sort.
    """
    # Kept only until the candidates are ranked, which materialises them.
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_count = stats.groupBy("n").agg(F.count(F.lit(1)).alias("_terms"))
        # The histogram is small: it has one row per distinct count value.
        at_least = F.sum("_terms").over(Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0))
        cut = per_count.select("n", at_least.alias("_at_least")).where(F.col("_at_least") >= size).agg(F.max("n"))
        candidates = stats.where(F.col("n") >= F.coalesce(cut.scalar(), F.lit(0)))
        ranked = global_rank(candidates, [F.desc("n"), F.asc("term")], rank_col="_rank", limit=size)
    finally:
        stats.unpersist()
    return ranked.withColumn("idx", (F.col("_rank") - 1).cast("int")).drop("_rank")


def row_term_counts(
    df: DataFrame,
    text_col: str = "features_raw",
    keep: tuple[str, ...] = ("id",),
    rule: TermRule = PROJECT_TERMS,
) -> DataFrame:
    """One row per input row and distinct term in it, with ``tf``; no shuffle."""
    # In a sorted list equal terms form runs, and a run's length is the term's count.
    # The outer explode keeps the optimizer from copying the sort into a filter, where it would run once per term.
    ordered = df.select(*keep, F.array_sort(terms(text_col, rule)).alias("_terms"))
    new_run = F.filter("_terms", lambda t, i: (i == 0) | (t != F.get("_terms", i - 1)))
    starts = F.filter(
        F.transform("_terms", lambda t, i: F.when((i == 0) | (t != F.get("_terms", i - 1)), i)), lambda i: i.isNotNull()
    )
    runs = ordered.select(*keep, F.size("_terms").alias("_size"), new_run.alias("_names"), starts.alias("_starts"))
    counted = runs.select(*keep, "_size", "_starts", F.posexplode_outer("_names").alias("_run", "term")).where(F.col("term").isNotNull())
    end = F.coalesce(F.get("_starts", F.col("_run") + 1), F.col("_size"))
    return counted.select(*keep, "term", (end - F.get("_starts", F.col("_run"))).cast("long").alias("tf"))


def idf_table(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, df, idf) with idf = ln((N + 1) / (df + 1)); N counts every row of ``df``."""
    n_rows = df.select(F.count(F.lit(1))).scalar()
    idf = F.log((n_rows + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return vocab.select("term", "df", idf.alias("idf"))


def term_counts(df: DataFrame, vocab: DataFrame, text_col: str = "features_raw") -> DataFrame:
    """(id, term, tf) for vocabulary terms only."""
    return row_term_counts(df, text_col).join(F.broadcast(vocab.select("term")), "term").select("id", "term", "tf")


def tfidf_weights(df: DataFrame, idf: DataFrame, text_col: str = "features_raw") -> DataFrame:
    """(id, term, tf, weight) with weight = tf x idf, unnormalised."""
    return (
        row_term_counts(df, text_col)
        .join(F.broadcast(idf.select("term", "idf")), "term")
        .select("id", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight"))
    )


def fitted_tfidf(fit_rows: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """Vocabulary and IDF fitted on ``fit_rows``: (term, n, df, idx, idf)."""
    vocab = vocabulary(fit_rows, size)
    idf = idf_table(fit_rows, vocab)
    return vocab.join(idf.select("term", "idf"), "term")


def unseen_terms(test: DataFrame, train: DataFrame) -> DataFrame:
    """Terms of ``test`` rows that no ``train`` row contains: (term, n_rows, n)."""
    test_terms = term_occurrences(test, keep=()).groupBy("term").agg(
        F.count_if("first_in_row").alias("n_rows"), F.count(F.lit(1)).alias("n")
    )
    train_terms = term_occurrences(train, keep=()).select("term").distinct()
    return test_terms.join(train_terms, "term", "left_anti")
