"""What the live feed talks about: hashtags, trending words and texts worth labelling.

A line sent twice has the same ``line_id`` both times and counts once.  Lines are counted per text first, so a viral
text costs one row, and distinct ids are counted in two steps, so its lines are spread over many tasks.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions.text import hashtags, space_words, terms
from sentiloom.operators import models


def lines_per_text(feed: DataFrame, *by: Column) -> DataFrame:
    """``features_raw``, any columns of ``by`` and ``n``, the distinct lines with them."""
    return feed.groupBy(*by, "features_raw").agg(F.count_distinct("line_id").alias("n"))


def hashtag_sentiment(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Per hashtag the lines that use it, those that ``model`` calls positive and their share."""
    tagged = lines_per_text(feed.where(F.size(hashtags("features_raw")) > 0))
    scored = models.score_rows(model, tagged, ["features_raw", "n"])
    positive = F.when(F.col(models.PREDICTION_COL) == 1.0, F.col("n")).otherwise(0)
    each = scored.select(F.explode(hashtags("features_raw")).alias("hashtag"), "n", positive.alias("p"))
    counts = each.groupBy("hashtag").agg(F.sum("n").alias("n_lines"), F.sum("p").alias("n_positive"))
    return counts.withColumn("positive_share", F.col("n_positive") / F.col("n_lines"))


def trending_words(feed: DataFrame, k: int = 20) -> DataFrame:
    """Per UTC day the ``k`` words whose share of lines rose most clearly against the day before.

    The score is the difference of the two shares in standard errors.  Days without lines on the day before have no rows.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("posted_at") / 86_400_000_000).cast("int"))
    texts = lines_per_text(feed.where(F.col("posted_at").isNotNull()), day.alias("day"))
    used = F.array_remove(F.array_distinct(space_words("features_raw")), "")
    counts = texts.select("day", "n", F.explode(used).alias("word")).groupBy("day", "word").agg(F.sum("n").alias("n_lines"))

    def day_before(column: str, *by: str) -> Column:
        # A window, as a join on shifted days would read and count the feed once more.
        return F.sum(column).over(Window.partitionBy(*by).orderBy(F.unix_date("day")).rangeBetween(-1, -1))

    # One row per day, so few that one task takes them all.
    sizes = texts.groupBy("day").agg(F.sum("n").alias("size"))
    days = sizes.withColumn("size_before", day_before("size")).where(F.col("size_before").isNotNull())
    earlier = F.coalesce(day_before("n_lines", "word"), F.lit(0))
    both = counts.withColumn("n_lines_before", earlier).join(F.broadcast(days), "day")
    n, m = F.col("size"), F.col("size_before")
    p, q = F.col("n_lines") / n, F.col("n_lines_before") / m
    r = (F.col("n_lines") + F.col("n_lines_before")) / (n + m)
    risen = both.where(p > q).withColumn("score", F.round((p - q) / F.sqrt(r * (1 - r) * (1 / n + 1 / m)), 6))
    # The filter on the rank lets every task pass on its best k words of a day only.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "word"))
    ranked = risen.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "word", "n_lines", "n_lines_before", "score")


def least_certain_texts(feed: DataFrame, known: DataFrame, model: PipelineModel, k: int = 1000) -> DataFrame:
    """The ``k`` feed texts with terms that ``model``, a logistic regression, is least sure of and ``known`` does not have."""
    candidates = lines_per_text(feed.where(F.size(terms("features_raw")) > 0))
    candidates = candidates.join(known.select("features_raw"), "features_raw", "left_anti")
    scored = models.score_rows(model, candidates, ["features_raw", "n"], {"probability": models.probability()})
    order = [F.abs(F.col("probability") - 0.5), F.desc("n"), F.col("features_raw")]
    # Only the k rows that are left are numbered in one task.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    best = scored.orderBy(*order).limit(k)
    return best.select(rank.alias("rank"), "features_raw", F.col("n").alias("n_lines"), "probability")
