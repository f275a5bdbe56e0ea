"""Line-stream sources: one row per text line, column ``features_raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "text",
    host: str | None = None,
    port: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of text files arriving in ``path`` (default), or of a TCP socket.

    The file source records in the checkpoint which files it has read, so it
    replays after a stop; the socket source is read on the driver and cannot
    replay, so it suits only trials.
    """
    if fmt == "socket":
        if host is None or port is None:
            raise ValueError("a socket stream needs host and port")
        reader = spark.readStream.format("socket").option("host", host).option("port", str(port))
        return reader.load().toDF("features_raw")
    if path is None:
        raise ValueError("a file stream needs a folder")
    reader = spark.readStream.format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).toDF("features_raw")
