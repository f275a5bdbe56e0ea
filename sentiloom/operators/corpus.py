"""Shaping the labelled corpus: usable rows, quarantine, split and label checks.

A usable row has label 0 or 1.  Null labels are skipped and other labels are
quarantined; the text may be anything, null included (it then has no terms).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions.split import SPLIT_SEED, holdout_bucket
from sentiloom.functions.text import regex_tokens, terms
from sentiloom.llm.joins import broadcast_if_small
from sentiloom.session import cut_lineage

USABLE_LABELS = (0, 1)


def usable_rows(df: DataFrame, label_col: str = "label") -> DataFrame:
    return df.where(F.col(label_col).isin(*USABLE_LABELS))


def quarantine_bad_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows training must not use, with ``missing_label`` or ``invalid_label``."""
    reason = F.when(F.col(label_col).isNull(), F.lit("missing_label")).otherwise(F.lit("invalid_label"))
    return df.where(~F.col(label_col).isin(*USABLE_LABELS) | F.col(label_col).isNull()).withColumn("reason", reason)


def label_balance(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per label value (null is a value) and their share of all rows.

    The grouped counts are few (one per label value), so the total is taken
    over them with an unpartitioned window instead of a second scan.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label_col, "n", (F.col("n") / total).alias("share"))


def with_split(df: DataFrame, id_col: str = "id", seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` (0-99) and ``is_test`` (bucket >= 90) to each row."""
    return df.withColumn("bucket", holdout_bucket(id_col, seed)).withColumn("is_test", F.col("bucket") >= 90)


def holdout_split(df: DataFrame) -> DataFrame:
    return with_split(usable_rows(df)).select("id", "label", "features_raw", "bucket", "is_test")


def train_rows(df: DataFrame) -> DataFrame:
    return with_split(usable_rows(df)).where(~F.col("is_test")).drop("bucket", "is_test")


def test_rows(df: DataFrame) -> DataFrame:
    return with_split(usable_rows(df)).where(F.col("is_test")).drop("bucket", "is_test")


def token_lists(df: DataFrame, text_col: str = "features_raw") -> DataFrame:
    return df.select("id", regex_tokens(text_col).alias("tokens"))


def term_lists(df: DataFrame, text_col: str = "features_raw") -> DataFrame:
    return df.select("id", terms(text_col).alias("terms"))


def term_occurrences(df: DataFrame, text_col: str = "features_raw", keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per term occurrence, flagged ``first_in_row`` on the term's first
    occurrence in its row, so one pass yields both occurrence and row counts."""
    occ = df.select(*keep, terms(text_col).alias("_terms")).select(
        *keep, "_terms", F.posexplode("_terms").alias("_pos", "term")
    )
    first = F.array_position("_terms", F.col("term")) == F.col("_pos") + 1
    return occ.select(*keep, "term", first.alias("first_in_row"))


def conflicting_label_texts(df: DataFrame) -> DataFrame:
    """Exact texts found with both labels among usable rows.

    Most texts have one label.  They are sorted out by their hashes, which are shorter to shuffle; texts that
    share a hash only pass on to the exact count together.
    """
    usable = usable_rows(df).where(F.col("features_raw").isNotNull()).withColumn("text_hash", F.xxhash64("features_raw"))
    labels = usable.groupBy("text_hash").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = cut_lineage(labels.where("low < high").select("text_hash"))
    by_text = usable.join(broadcast_if_small(mixed), "text_hash", "left_semi").groupBy("features_raw").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.count_distinct("id").alias("n_ids"),
    )
    return by_text.where((F.col("n_positive") > 0) & (F.col("n_negative") > 0))


def agreed_labels(sources: Sequence[DataFrame]) -> DataFrame:
    """One row per text of all ``sources`` (id, label 0 or 1, features_raw): smallest id, label and number of records.

    The label is the one that more of the text's records have, null if they are evenly split.  Records that are equal in
    all columns count once, also across sources; records without a text are left out.
    """
    records = reduce(DataFrame.unionByName, sources).where(F.col("features_raw").isNotNull()).distinct()
    by_text = records.groupBy("features_raw").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("label") == 1).alias("n_positive")
    )
    lead = 2 * F.col("n_positive") - F.col("n_records")
    label = F.when(lead > 0, 1).when(lead < 0, 0).cast("int")
    return by_text.select("id", label.alias("label"), "features_raw", "n_records", "n_positive")


def texts_across_split(df: DataFrame) -> DataFrame:
    """Exact texts that occur in both training and hold-out rows."""
    split = with_split(usable_rows(df)).where(F.col("features_raw").isNotNull())
    by_text = split.groupBy("features_raw").agg(
        F.count_if(~F.col("is_test")).alias("n_train_rows"),
        F.count_if(F.col("is_test")).alias("n_test_rows"),
    )
    return by_text.where((F.col("n_train_rows") > 0) & (F.col("n_test_rows") > 0))


def top_terms_per_label(df: DataFrame, k: int = 25) -> DataFrame:
    """Per label, the first ``k`` terms by occurrences then term, with row counts.

    The rank filter lets Spark cut each task's candidates to ``k`` per label
    before the shuffle (window group limit), so no task sees a whole label.
    """
    per_term = term_occurrences(usable_rows(df), keep=("label",)).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("first_in_row").alias("n_rows")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), F.asc("term")))
    return (
        per_term.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("label", "rank", "term", "n", "n_rows")
    )
