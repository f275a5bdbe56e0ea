"""Saved models: versioned folders plus a catalogue table.

``<models_dir>/model<id>/<version>/`` holds one saved ``PipelineModel``.  A save
never deletes: each run writes a fresh version folder and, once every model of
the run is fully written, appends one row per model to the Parquet catalogue
``<models_dir>/catalog``.  The newest catalogued version of a model replaces
the older ones for every reader, and a folder that was never catalogued (a run
that died half-way) is never read.  Everything goes through Spark's readers
and writers, so it works on any storage the cluster reads.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

_loaded: dict[str, PipelineModel] = {}


class ModelsMissing(LookupError):
    """A requested model has no loadable saved version."""


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def model_path(models_dir: str, model_id: int, version: str) -> str:
    return f"{models_dir}/model{model_id}/{version}"


def save_models(
    spark: SparkSession, models_dir: str, models: Mapping[int, PipelineModel], names: Mapping[int, str]
) -> str:
    """Write every model to a fresh version folder, then catalogue them together."""
    version = new_version()
    rows = [(m, names[m], version, model_path(models_dir, m, version)) for m in sorted(models)]
    # Each save is a handful of small jobs; the models are written side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(rows))) as pool:
        list(pool.map(lambda r: models[r[0]].write().save(r[3]), rows))
    catalog = spark.createDataFrame(rows, "model_id int, model_name string, version string, path string")
    catalog.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(f"{models_dir}/catalog")
    return version


def catalog(spark: SparkSession, models_dir: str) -> DataFrame:
    """Every catalogued save; empty when nothing was saved yet."""
    try:
        return spark.read.schema(CATALOG_SCHEMA).parquet(f"{models_dir}/catalog")
    except AnalysisException:
        return spark.createDataFrame([], CATALOG_SCHEMA)


def latest_paths(spark: SparkSession, models_dir: str, model_ids: Iterable[int]) -> dict[int, str]:
    """Newest catalogued folder per requested model id (the catalogue is small)."""
    ids = list(model_ids)
    newest = (
        catalog(spark, models_dir)
        .where(F.col("model_id").isin(ids))
        .groupBy("model_id")
        .agg(F.max_by("path", "version").alias("path"))
        .collect()
    )
    return {int(r.model_id): r.path for r in newest}


def load_model(spark: SparkSession, models_dir: str, model_id: int) -> PipelineModel:
    return load_models(spark, models_dir, [model_id])[model_id]


def load_models(
    spark: SparkSession, models_dir: str, model_ids: Iterable[int], from_storage: bool = False
) -> dict[int, PipelineModel]:
    """Load the newest saved version of each model; raise :class:`ModelsMissing` otherwise.

    With ``from_storage`` models that this process has loaded before are read again.
    """
    ids = list(model_ids)
    paths = latest_paths(spark, models_dir, ids)
    missing = [m for m in ids if m not in paths]
    if missing:
        raise ModelsMissing(f"models {missing} have no saved version under {models_dir}")

    def load(model_id: int) -> None:
        path = paths[model_id]
        if from_storage or path not in _loaded:
            try:
                _loaded[path] = PipelineModel.load(path)
            except Exception as err:  # any read failure means the save is not usable
                raise ModelsMissing(f"model {model_id} at {path} does not load: {err}") from err

    # Each load reads several small files through Spark; the models load side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(ids))) as pool:
        list(pool.map(load, ids))
    return {m: _loaded[paths[m]] for m in ids}
