"""Hourly windows of posting time over the feed, for streams and tables alike.

Windows are consecutive, non-overlapping hours in UTC, ``[window_start,
window_end)``.  Lines without a posting time are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = "1 hour"


def _flat(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *[
            c for c in counts.columns if c not in ("w", *keys)
        ]
    )


def hourly_line_counts(feed: DataFrame) -> DataFrame:
    """Lines per hour; with no watermark every late line still counts (state is kept)."""
    timed = feed.where(F.col("posted_at").isNotNull())
    return _flat(timed.groupBy(F.window("posted_at", HOUR).alias("w")).agg(F.count(F.lit(1)).alias("n_lines")))


def hourly_counts_with_watermark(feed: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Lines per hour, each hour closed once the watermark (latest posting time
    seen minus ``lateness``) passes its end; later lines for it are dropped, and
    in append mode each closed hour is emitted once and its state freed."""
    timed = feed.where(F.col("posted_at").isNotNull()).withWatermark("posted_at", lateness)
    return _flat(timed.groupBy(F.window("posted_at", HOUR).alias("w")).agg(F.count(F.lit(1)).alias("n_lines")))


def hourly_positive_counts(scored: DataFrame, model_ids: Sequence[int]) -> DataFrame:
    """Lines per hour and, per model, those predicted 1 (``n_positive_<id>``), from lines with ``prediction_<id>``."""
    timed = scored.where(F.col("posted_at").isNotNull())
    positives = [F.count_if(F.col(f"prediction_{m}") == 1.0).alias(f"n_positive_{m}") for m in model_ids]
    return _flat(timed.groupBy(F.window("posted_at", HOUR).alias("w")).agg(F.count(F.lit(1)).alias("n_lines"), *positives))
