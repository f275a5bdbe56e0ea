"""Scoring the feed with saved models.

All models score one read of the stream: each model is applied in turn to the
same rows (its intermediate columns dropped before the next), and the per-model
predictions are then turned into one row per model with ``model_id``.  So every
model sees exactly the same lines and the same ``scored_at``, and the source is
read once per micro-batch.  Scoring is stateless: no shuffle, one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.operators.models import (
    COUNTS_COL,
    FEATURES_COL,
    INTERMEDIATE_COLS,
    PREDICTION_COL,
    PROB_COL,
    RAW_COL,
    margin,
)


def predictions_wide(
    df: DataFrame, models: Mapping[int, PipelineModel], with_margin: bool = False
) -> DataFrame:
    """Add ``prediction_<id>`` (and ``raw_score_<id>``, the margin) for every
    model; no intermediate column stays.

    Work shared between models is done once per row: the term stage when every
    model starts with the same one, and any featurizer stages that are the same
    fitted stages (models fitted together share them, and keep sharing them
    after a save and load).  Other models are applied whole.
    """
    items = sorted(models.items())
    first = [m.stages[0] for _, m in items]
    share_terms = all(isinstance(s, SQLTransformer) for s in first) and len(
        {s.getStatement() for s in first}
    ) == 1
    current = first[0].transform(df) if share_terms and items else df
    feature_cols: dict[tuple[str, ...], str] = {}
    extra: list[str] = []
    for model_id, model in items:
        stages = model.stages[1:] if share_terms else model.stages
        clf = stages[-1]
        if share_terms and stages and clf.hasParam("featuresCol"):
            key = tuple(st.uid for st in stages[:-1])
            if key not in feature_cols:
                name = f"_features_{len(feature_cols)}"
                featurized = PipelineModel(stages=list(stages[:-1])).transform(current)
                current = featurized.withColumnRenamed(FEATURES_COL, name).drop(COUNTS_COL)
                feature_cols[key] = name
                extra.append(name)
            current = clf.copy().setFeaturesCol(feature_cols[key]).transform(current)
        else:
            current = PipelineModel(stages=list(stages)).transform(current)
        current = current.withColumnRenamed(PREDICTION_COL, f"prediction_{model_id}")
        if with_margin:
            current = current.withColumn(f"raw_score_{model_id}", margin())
        current = current.drop(RAW_COL, PROB_COL, FEATURES_COL, COUNTS_COL)
    return current.drop(*INTERMEDIATE_COLS, *extra)


def predictions_long(
    df: DataFrame, models: Mapping[int, PipelineModel], keep: Sequence[str], with_margin: bool = False
) -> DataFrame:
    """One row per input row and model: ``model_id``, ``keep`` columns,
    ``prediction`` (and ``raw_score``)."""
    wide = predictions_wide(df, models, with_margin)
    fields = [PREDICTION_COL] + (["raw_score"] if with_margin else [])
    per_model = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).cast("int").alias("model_id"), *[F.col(f"{c}_{m}").alias(c) for c in fields])
                for m in sorted(models)
            ]
        )
    )
    return wide.select(*keep, per_model.alias("_p")).select("_p.model_id", *keep, *[f"_p.{c}" for c in fields])


def scored_feed(stream: DataFrame, models: Mapping[int, PipelineModel]) -> DataFrame:
    """(model_id, line_id, features_raw, prediction, scored_at) for every line and model."""
    scored = predictions_long(stream, models, ["line_id", "features_raw"])
    return scored.withColumn("scored_at", F.current_timestamp())


def free_name(name: str, taken: Sequence[str]) -> str:
    """``name``, with underscores behind it until no column in ``taken`` has it."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def scored_rows(
    rows: DataFrame, text_col: str, models: Mapping[int, PipelineModel]
) -> tuple[DataFrame, tuple[str, str, str]]:
    """Every row of any table or stream once per model, its columns unchanged, with model id, prediction and time.

    Also returns the names of these three columns: ``model_id``, ``prediction`` and ``scored_at``, or those with
    underscores behind them where the rows have such columns themselves.
    """
    added = tuple(free_name(c, rows.columns) for c in ("model_id", PREDICTION_COL, "scored_at"))
    # The rows travel as one value, so no name in them can meet a model's own columns.
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"), F.col(f"`{text_col}`").alias("features_raw"))
    scored = predictions_long(packed, models, ["_row"])
    values = F.col("model_id"), F.col(PREDICTION_COL), F.current_timestamp()
    return scored.select(*[F.col(f"_row.`{c}`") for c in rows.columns], *[v.alias(n) for v, n in zip(values, added)]), added


def scored_feed_one(stream: DataFrame, model: PipelineModel) -> DataFrame:
    """(line_id, features_raw, prediction, scored_at) with one model; a label column, if any, is kept."""
    keep = ["line_id", "features_raw"] + (["label"] if "label" in stream.columns else [])
    out = model.transform(stream).select(*keep, PREDICTION_COL)
    return out.withColumn("scored_at", F.current_timestamp())
