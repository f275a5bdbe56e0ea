"""Binary classification quality as tables: outcomes, confusion cells, ratios, AUC.

Label 1 is the positive class.  Rows with a null label are left out of every
metric.  All counts for all models come from one aggregation pass; the exact
AUC needs one more pass over the distinct scores.  Undefined ratios are null
(``try_divide``), never NaN and never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.operators.ranking import running_totals

def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def prediction_outcomes(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Tag rows 'tp', 'fn', 'fp', 'tn' and correct true/false; null labels match nothing."""
    lab, pred = F.col(label), F.col(prediction)
    outcome = (
        F.when(lab.isNull(), F.lit(None).cast("string"))
        .when((lab == 1) & (pred == 1), "tp")
        .when((lab == 1) & (pred == 0), "fn")
        .when((lab == 0) & (pred == 1), "fp")
        .when((lab == 0) & (pred == 0), "tn")
    )
    return df.withColumn("outcome", outcome).withColumn("correct", lab.cast("double") == pred)


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str] = ("model_id",), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Per group: n (labelled rows), tp, fp, tn, fn, n_correct, n_wrong, n_unlabelled."""
    lab, pred = F.col(label), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count_if(lab.isNotNull()).alias("n"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if(lab.cast("double") == pred).alias("n_correct"),
        F.count_if(lab.cast("double") != pred).alias("n_wrong"),
        F.count_if(lab.isNull()).alias("n_unlabelled"),
    )


RATIOS = ("accuracy", "error_rate", "precision", "recall", "f1", "auc_hard")


def ratio_columns(names: Sequence[str] = RATIOS) -> list[Column]:
    """Ratios of the confusion cells, by name: accuracy, error_rate, precision,
    recall, f1 and auc_hard (the mean of recall and specificity)."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    cells = tp + fp + tn + fn
    recall = _ratio(tp, tp + fn)
    specificity = _ratio(tn, tn + fp)
    exprs = {
        "accuracy": _ratio(tp + tn, cells),
        "error_rate": _ratio(fp + fn, cells),
        "precision": _ratio(tp, tp + fp),
        "recall": recall,
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "auc_hard": (recall + specificity) / 2,
    }
    return [exprs[name].alias(name) for name in names]


def confusion_shares(df: DataFrame, group_cols: Sequence[str] = ("model_id",)) -> DataFrame:
    counts = confusion_counts(df, group_cols)
    cells = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return counts.select(
        *group_cols,
        "tp",
        "fp",
        "tn",
        "fn",
        *[_ratio(F.col(c), cells).alias(f"{c}_share") for c in ("tp", "fp", "tn", "fn")],
    )


def score_histogram(
    df: DataFrame, group_cols: Sequence[str] = ("model_id",), label: str = "label", score: str = "raw_score"
) -> DataFrame:
    """Per group and distinct score: label-1 and label-0 row counts.

    Repeated scores collapse inside each task before the shuffle.
    """
    lab = F.col(label)
    return (
        df.where(lab.isNotNull())
        .groupBy(*group_cols, F.col(score).alias("score"))
        .agg(F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg"))
    )


def auc_exact(
    df: DataFrame, group_cols: Sequence[str] = ("model_id",), label: str = "label", score: str = "raw_score"
) -> DataFrame:
    """Per group: n_pos, n_neg and auc, the share of (positive, negative) pairs
    ordered correctly by score, ties counting one half; null if a class is absent."""
    hist = running_totals(score_histogram(df, group_cols, label, score), group_cols, "score", ["pos", "neg"])
    agg = hist.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_wins"),
    )
    auc = _ratio(F.col("_wins"), F.col("n_pos") * F.col("n_neg"))
    return agg.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def auc_binned(
    df: DataFrame,
    group_cols: Sequence[str] = ("model_id",),
    label: str = "label",
    score: str = "raw_score",
    n_bins: int = 1000,
) -> DataFrame:
    """AUC from at most ``n_bins`` score bins per group, each bin one threshold.

    Bins are score quantiles, so each holds about the same number of rows; pairs
    inside one bin count one half.
    """
    hist = score_histogram(df, group_cols, label, score)
    fractions = [i / n_bins for i in range(1, n_bins)]
    bounds = df.where(F.col(label).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(score, fractions, 10000).alias("_bounds")
    )
    binned = (
        hist.join(F.broadcast(bounds), list(group_cols))
        .withColumn("_bin", F.size(F.filter("_bounds", lambda b: b < F.col("score"))))
        .groupBy(*group_cols, "_bin")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    # At most n_bins rows per group remain.
    with_below = running_totals(binned, group_cols, "_bin", ["pos", "neg"])
    agg = with_below.groupBy(*group_cols).agg(
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_wins"),
    )
    return agg.select(*group_cols, _ratio(F.col("_wins"), F.col("_p") * F.col("_n")).alias("auc_binned"))


def roc_curve(
    df: DataFrame, group_cols: Sequence[str] = ("model_id",), label: str = "label", score: str = "raw_score"
) -> DataFrame:
    """Per group and distinct score t: tp and fp with score >= t, tpr and fpr."""
    hist = running_totals(score_histogram(df, group_cols, label, score), group_cols, "score", ["pos", "neg"])
    totals = hist.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = hist.join(F.broadcast(totals), list(group_cols))
    tp = (F.col("_P") - F.col("pos_below")).cast("long")
    fp = (F.col("_N") - F.col("neg_below")).cast("long")
    return pts.select(
        *group_cols,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        _ratio(tp, F.col("_P")).alias("tpr"),
        _ratio(fp, F.col("_N")).alias("fpr"),
    )


def best_thresholds(
    df: DataFrame,
    group_cols: Sequence[str] = ("model_id",),
    label: str = "label",
    prediction: str = "prediction",
    score: str = "raw_score",
) -> DataFrame:
    """Per group the score from which on to call rows positive so that F1 is best, with precision,
    recall and F1 there and the F1 of the predictions as they stand (``f1_current``).

    Every distinct score is tried; of equally good ones the highest is taken.  Groups without
    positive rows have nulls.
    """
    points = roc_curve(df, group_cols, label, score)
    positives = confusion_counts(df, group_cols, label, prediction).withColumn("_p", F.col("tp") + F.col("fn"))
    current = F.when(F.col("_p") > 0, _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))
    current = positives.select(*group_cols, "_p", current.alias("f1_current"))
    tp, fp = F.col("tp"), F.col("fp")
    tried = points.join(F.broadcast(current.select(*group_cols, "_p")), list(group_cols)).where(F.col("_p") > 0)
    best = tried.groupBy(*group_cols).agg(
        F.max(
            F.struct(
                _ratio(2 * tp, tp + fp + F.col("_p")).alias("f1"),
                F.col("threshold"),
                _ratio(tp, tp + fp).alias("precision"),
                _ratio(tp, F.col("_p")).alias("recall"),
            )
        ).alias("_best")
    )
    return current.join(best, list(group_cols), "left").select(
        *group_cols, *[F.col(f"_best.{c}").alias(c) for c in ("threshold", "precision", "recall", "f1")], "f1_current"
    )


def quality_report(
    df: DataFrame,
    group_cols: Sequence[str] = ("model_id",),
    label: str = "label",
    prediction: str = "prediction",
    score: str = "raw_score",
) -> DataFrame:
    """Per group: n, cells, accuracy, precision, recall, f1, auc_hard and score auc."""
    counts = confusion_counts(df, group_cols, label, prediction)
    aucs = auc_exact(df, group_cols, label, score).select(*group_cols, "auc")
    return counts.join(aucs, list(group_cols), "left").select(
        *group_cols,
        "n",
        "tp",
        "fp",
        "tn",
        "fn",
        *ratio_columns(REPORT_RATIOS),
        "auc",
    )



REPORT_RATIOS = ("accuracy", "precision", "recall", "f1", "auc_hard")


def report_per_model(models_df: DataFrame, quality: DataFrame, counts: Sequence[str] = ("n",)) -> DataFrame:
    """One row per model of ``models_df`` (model_id, model_name, ...) with the
    quality columns; a model without scored rows gets zero counts and null ratios."""
    cells = [*counts, "tp", "fp", "tn", "fn"]
    return models_df.join(quality, "model_id", "left").select(
        "model_id",
        "model_name",
        *[c for c in models_df.columns if c not in ("model_id", "model_name")],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cells],
        *REPORT_RATIOS,
        "auc",
    )
