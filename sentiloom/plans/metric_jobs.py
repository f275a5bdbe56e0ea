"""Quality reports over exported hold-out predictions (model_id, id, label,
prediction, raw_score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import metrics
from sentiloom.sources.tables import read_table

# Confusion cells per model in DuckDB; every labelled row counts, repeats included.
CELLS_SQL = """
SELECT model_id,
  count(*) FILTER (WHERE label IS NOT NULL)::BIGINT AS n,
  count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
  count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
  count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
  count(*) FILTER (WHERE label IS NULL)::BIGINT AS n_unlabelled
FROM holdout_predictions GROUP BY model_id
"""

# Exact AUC per model: each positive row wins against lower-scored negatives, ties half.
AUC_SQL = """
WITH h AS (
  SELECT model_id, raw_score AS s,
         count(*) FILTER (WHERE label = 1)::DOUBLE AS pos, count(*) FILTER (WHERE label = 0)::DOUBLE AS neg
  FROM holdout_predictions WHERE label IS NOT NULL GROUP BY model_id, raw_score
), c AS (
  SELECT model_id, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM h
)
SELECT model_id, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       sum(pos * (below + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS auc
FROM c GROUP BY model_id
"""

PREDICTION_OUTCOMES_SQL = """
SELECT model_id, id, label, prediction,
  CASE WHEN label = 1 AND prediction = 1 THEN 'tp' WHEN label = 1 AND prediction = 0 THEN 'fn'
       WHEN label = 0 AND prediction = 1 THEN 'fp' WHEN label = 0 AND prediction = 0 THEN 'tn' END AS outcome,
  CASE WHEN label IS NULL THEN NULL ELSE label::DOUBLE = prediction END AS correct
FROM holdout_predictions
"""

CORRECT_WRONG_COUNTS_SQL = f"""
SELECT model_id, n, (tp + tn)::BIGINT AS n_correct, (fp + fn)::BIGINT AS n_wrong, n_unlabelled FROM ({CELLS_SQL})
"""

ACCURACY_ERROR_RATE_SQL = f"""
SELECT model_id, (tp + tn)::DOUBLE / nullif(n, 0) AS accuracy, (fp + fn)::DOUBLE / nullif(n, 0) AS error_rate
FROM ({CELLS_SQL})
"""

CONFUSION_MATRIX_SQL = f"""
SELECT model_id, tp, fp, tn, fn, tp::DOUBLE / nullif(n, 0) AS tp_share, fp::DOUBLE / nullif(n, 0) AS fp_share,
       tn::DOUBLE / nullif(n, 0) AS tn_share, fn::DOUBLE / nullif(n, 0) AS fn_share
FROM ({CELLS_SQL})
"""

PRECISION_PER_MODEL_SQL = f"SELECT model_id, tp::DOUBLE / nullif(tp + fp, 0) AS precision FROM ({CELLS_SQL})"
RECALL_PER_MODEL_SQL = f"SELECT model_id, tp::DOUBLE / nullif(tp + fn, 0) AS recall FROM ({CELLS_SQL})"
F1_PER_MODEL_SQL = f"SELECT model_id, 2.0::DOUBLE * tp / nullif(2 * tp + fp + fn, 0) AS f1 FROM ({CELLS_SQL})"
AUC_HARD_SQL = f"""
SELECT model_id, (tp::DOUBLE / nullif(tp + fn, 0) + tn::DOUBLE / nullif(tn + fp, 0)) / 2 AS auc_hard FROM ({CELLS_SQL})
"""
AUC_FROM_SCORES_SQL = AUC_SQL

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CELLS_SQL}), a AS ({AUC_SQL})
SELECT m.model_id, m.model_name, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.tp, 0)::BIGINT AS tp,
  coalesce(c.fp, 0)::BIGINT AS fp, coalesce(c.tn, 0)::BIGINT AS tn, coalesce(c.fn, 0)::BIGINT AS fn,
  (c.tp + c.tn)::DOUBLE / nullif(c.n, 0) AS accuracy,
  c.tp::DOUBLE / nullif(c.tp + c.fp, 0) AS precision,
  c.tp::DOUBLE / nullif(c.tp + c.fn, 0) AS recall,
  2.0::DOUBLE * c.tp / nullif(2 * c.tp + c.fp + c.fn, 0) AS f1,
  (c.tp::DOUBLE / nullif(c.tp + c.fn, 0) + c.tn::DOUBLE / nullif(c.tn + c.fp, 0)) / 2 AS auc_hard,
  a.auc
FROM model_specs m LEFT JOIN c USING (model_id) LEFT JOIN a USING (model_id)
"""

ROC_CURVE_POINTS_SQL = """
WITH h AS (
  SELECT model_id, raw_score AS s,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM holdout_predictions WHERE label IS NOT NULL GROUP BY model_id, raw_score
), c AS (
  SELECT model_id, s,
    sum(pos) OVER (PARTITION BY model_id ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY model_id ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY model_id) AS p, sum(neg) OVER (PARTITION BY model_id) AS n
  FROM h
)
SELECT model_id, s AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       tp::DOUBLE / nullif(p, 0) AS tpr, fp::DOUBLE / nullif(n, 0) AS fpr
FROM c
"""

HOLDOUT_MODEL_DISAGREEMENT_SQL = """
WITH d AS (SELECT DISTINCT model_id, id, prediction FROM holdout_predictions),
p AS (SELECT x.model_id AS model_a, y.model_id AS model_b, count(*)::BIGINT AS n_ids,
             count(*) FILTER (WHERE x.prediction <> y.prediction)::BIGINT AS n_disagree
      FROM d x JOIN d y ON x.id = y.id AND x.model_id < y.model_id GROUP BY 1, 2),
m AS (SELECT DISTINCT model_id FROM holdout_predictions)
SELECT a.model_id AS model_a, b.model_id AS model_b, coalesce(p.n_ids, 0)::BIGINT AS n_ids,
       coalesce(p.n_disagree, 0)::BIGINT AS n_disagree, p.n_disagree::DOUBLE / nullif(p.n_ids, 0) AS disagree_share
FROM m a JOIN m b ON a.model_id < b.model_id
LEFT JOIN p ON p.model_a = a.model_id AND p.model_b = b.model_id
"""


# F1 at every score that a model gave, and the best of them.
DECISION_THRESHOLDS_SQL = f"""
WITH p AS ({ROC_CURVE_POINTS_SQL}), c AS ({CELLS_SQL}),
f AS (SELECT model_id, threshold, p.tp::DOUBLE / (p.tp + p.fp) AS precision, p.tpr AS recall,
             2.0::DOUBLE * p.tp / (p.tp + p.fp + c.tp + c.fn) AS f1
      FROM p JOIN c USING (model_id) WHERE c.tp + c.fn > 0),
b AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold DESC) AS place FROM f)
SELECT c.model_id, b.threshold, b.precision, b.recall, b.f1,
       CASE WHEN c.tp + c.fn > 0 THEN 2.0::DOUBLE * c.tp / (2 * c.tp + c.fp + c.fn) END AS f1_current
FROM c LEFT JOIN b ON b.model_id = c.model_id AND place = 1
"""


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_predictions")


def prediction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.prediction_outcomes(_predictions(spark, tables_dir)).select(
        "model_id", "id", "label", "prediction", "outcome", "correct"
    )


def correct_wrong_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_counts(_predictions(spark, tables_dir)).select(
        "model_id", "n", "n_correct", "n_wrong", "n_unlabelled"
    )


def _ratios(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> DataFrame:
    counts = metrics.confusion_counts(_predictions(spark, tables_dir))
    return counts.select("model_id", *metrics.ratio_columns(names))


def accuracy_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratios(spark, tables_dir, ("accuracy", "error_rate"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_shares(_predictions(spark, tables_dir))


def precision_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratios(spark, tables_dir, ("precision",))


def recall_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratios(spark, tables_dir, ("recall",))


def f1_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratios(spark, tables_dir, ("f1",))


def auc_hard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratios(spark, tables_dir, ("auc_hard",))


def auc_from_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.auc_exact(_predictions(spark, tables_dir))


def auc_binned_approx(spark: SparkSession, tables_dir: str, n_bins: int = 1000) -> DataFrame:
    return metrics.auc_binned(_predictions(spark, tables_dir), n_bins=n_bins)


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_curve(_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalogue model; a model without predictions has zero counts."""
    report = metrics.quality_report(_predictions(spark, tables_dir))
    specs = read_table(spark, tables_dir, "model_specs").select("model_id", "model_name")
    return metrics.report_per_model(specs, report)


def holdout_model_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of models with predictions: ids both scored and ids where they differ.

    Copies collapse map-side into one prediction per id and model; the pairs of an
    id are as many as its models allow.
    """
    preds = _predictions(spark, tables_dir)
    per_model = preds.groupBy("id", "model_id").agg(F.max("prediction").alias("prediction"))
    scored = F.sort_array(F.collect_list(F.struct("model_id", "prediction"))).alias("scored")
    first = per_model.groupBy("id").agg(scored).select("scored", F.posexplode("scored").alias("at", "a"))
    later = F.slice("scored", F.col("at") + 2, F.size("scored"))
    counts = (
        first.select("a", F.explode(later).alias("b"))
        .groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b"))
        .agg(F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("a.prediction") != F.col("b.prediction")).alias("n_disagree"))
    )
    # One row per model; pairs without a common id count zero.
    models = preds.select("model_id").distinct()
    pairs = models.toDF("model_a").join(models.toDF("model_b"), F.col("model_a") < F.col("model_b"))
    out = pairs.join(counts, ["model_a", "model_b"], "left").fillna(0, ["n_ids", "n_disagree"])
    return out.select(
        "model_a",
        "model_b",
        "n_ids",
        "n_disagree",
        F.try_divide(F.col("n_disagree").cast("double"), F.col("n_ids").cast("double")).alias("disagree_share"),
    )


def decision_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model the score cut-off with the best F1, for models that call too few tweets positive."""
    return metrics.best_thresholds(_predictions(spark, tables_dir))
