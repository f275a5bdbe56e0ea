"""Declared schemas of the project's tables and their batch and stream readers.

Tables are Parquet files named ``<table>.parquet`` inside a folder.  Schemas
are declared, never inferred, so a reader does not scan data to plan and a
stream starts with a fixed schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TWEET_CORPUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("features_raw", T.StringType()),
    ]
)

CORPUS_CSV_LINES = T.StructType(
    [
        T.StructField("line_key", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CONVERSATIONS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

TWEET_STREAM = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("features_raw", T.StringType()),
    ]
)

HOLDOUT_PREDICTIONS = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("raw_score", T.DoubleType()),
    ]
)

MODEL_SPECS = T.StructType(
    [
        T.StructField("model_id", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("featurizer", T.StringType()),
        T.StructField("classifier", T.StringType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("elastic_net_param", T.DoubleType()),
    ]
)

SCHEMAS = {
    "tweet_corpus": TWEET_CORPUS,
    "corpus_csv_lines": CORPUS_CSV_LINES,
    "quoted_csv_lines": CORPUS_CSV_LINES,
    "conversations": CONVERSATIONS,
    "tweet_stream": TWEET_STREAM,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "model_specs": MODEL_SPECS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str = "tweet_stream",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a table's Parquet files with its declared schema.

    ``<name>.parquet`` may be a folder of part files or one file.  With
    ``file_glob`` the files that match it in ``folder`` itself are read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    # Fails where the table does not exist.
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return reader.parquet(table_path(folder, name))
    # The file source reads folders, so a single file is picked out of its own.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
