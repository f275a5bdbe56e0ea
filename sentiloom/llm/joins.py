"""Joins with a table that is often, but not surely, small, and rows named so that a later read finds them again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that every executor can hold, some 50 MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count finds it within the bound, else as it is, for a shuffled join.

    ``df`` holds short columns only and is materialised, so that counting it is cheap.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


#: Type of what :func:`row_name` returns.
ROW_NAME = "struct<file:bigint,place:bigint>"


def row_name(docs: DataFrame) -> Column:
    """A name for each row of ``docs`` that is the same on every read.

    Rows of Parquet files are named by file and place in it.  A number in reading order would not do: it
    changes with the splits, and those with the executors at hand.  ``docs`` may select and filter such a table; store joined or
    exploded rows first.  Tables from elsewhere are numbered in reading order, which must not change.
    """
    try:
        docs.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("place"))
    return F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").cast("long").alias("place")
    )


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows named in the column ``row`` of ``dropped``; columns unchanged."""
    name = "_row"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    named = docs.withColumn(name, row_name(docs))
    return named.join(dropped.select(F.col("row").alias(name)), name, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
