"""Publishing a table by versions instead of overwriting it in place.

``publish`` writes a DataFrame to a fresh folder ``<root>/data/version=<v>-<n>/``
and, only once that write has committed, appends a one-row marker
``(version, path)`` to ``<root>/commits``.  ``latest`` returns the folder of the
newest version that has a marker, so a reader never sees a half-written
version, and a new version replaces the old ones for every reader without
anything being deleted or overwritten.  Publishing a version again (a retried
micro-batch) writes another folder with the same content under the same number.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

MARKER_SCHEMA = "v string, path string"


def new_version(tag: int | None = None) -> str:
    """Sortable version label: milliseconds since the epoch, or a given number."""
    return f"{int(time.time() * 1000) if tag is None else tag:015d}"


def publish(writer: DataFrameWriter, fmt: str, root: str, version: str | None = None) -> str:
    """Write with ``writer`` (options already set) as a new version; return its folder."""
    root = root.rstrip("/")
    version = version or new_version()
    path = f"{root}/data/version={version}-{uuid.uuid4().hex[:12]}"
    writer.format(fmt).mode("errorifexists").save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(version, path)], MARKER_SCHEMA).write.mode("append").parquet(f"{root}/commits")
    return path


def latest(spark: SparkSession, root: str, at_most: int | None = None) -> str | None:
    """Folder of the newest completely written version under ``root`` (at most
    version number ``at_most``, when given), if any."""
    found = latest_version(spark, root, at_most)
    return None if found is None else found[1]


def latest_version(spark: SparkSession, root: str, at_most: int | None = None) -> tuple[str, str] | None:
    """(version, folder) of the newest completely written version, if any."""
    try:
        commits = spark.read.schema(MARKER_SCHEMA).parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException:
        return None
    if at_most is not None:
        commits = commits.where(F.col("v") <= new_version(at_most))
    row = commits.agg(F.max("v").alias("v"), F.max_by("path", "v").alias("path")).first()
    if row is None or row.v is None:
        return None
    return row.v, row.path

