"""Streaming jobs over the live feed (``tweet_stream``).

Each job reads the feed as a stream with its declared schema, keeps its own
checkpoint and output under ``out_dir`` and returns its final result read back
from the sink.  Run again on the same ``out_dir``, a job resumes from its
checkpoint and processes only what is new; without one, a run takes a fresh
folder under the session's checkpoint folder.  ``available_now=True`` (the default
here) processes everything available and stops; pass ``False`` to keep a job
running on a processing-time trigger.  ``max_files_per_trigger`` bounds a micro-batch, so
that a long backlog is worked off in steps and a failure repeats one step only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions.text import terms
from sentiloom.operators import corpus, features, words
from sentiloom.plans import training
from sentiloom.plans.corpus_jobs import BUCKET_SQL, TERMS_DUCKDB
from sentiloom.plans.text_jobs import WORD_FREQUENCIES_SQL
from sentiloom.session import fresh_run_dir
from sentiloom.sources import model_store, versioned
from sentiloom.sources.csv_io import WRITE_OPTIONS, csv_reader, csv_writer
from sentiloom.sources.tables import TWEET_STREAM, read_table, read_table_stream
from sentiloom.streaming import dedup, running, scoring, windows
from sentiloom.streaming.runner import folders_side_by_side, run_to_end, start, state_on_disk
from sentiloom.streaming.sources import line_stream

# Final results of the streams equal batch results over the whole feed table
# (DuckDB SQL over the tables as views).
STREAM_LINES_TO_CSV_SQL = "SELECT line_id, posted_at, features_raw FROM tweet_stream"
STREAM_RUNNING_WORD_COUNT_SQL = WORD_FREQUENCIES_SQL.format(table="tweet_stream")
STREAM_RUNNING_TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM ({STREAM_RUNNING_WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 20
"""
STREAM_WINDOW_LINE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, posted_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, posted_at) + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS n_lines
FROM tweet_stream WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""
STREAM_DEDUP_REPLAYS_SQL = "SELECT DISTINCT line_id, posted_at, features_raw FROM tweet_stream"
STREAM_UNKNOWN_TERM_SHARE_SQL = f"""
WITH tr AS (SELECT {TERMS_DUCKDB} AS terms FROM tweet_corpus WHERE label IN (0, 1) AND {BUCKET_SQL} < 90),
s AS (SELECT unnest(terms) AS term, count(*) AS n FROM tr GROUP BY term),
v AS (SELECT term FROM s ORDER BY n DESC, term LIMIT 262144),
f AS (SELECT unnest({TERMS_DUCKDB}) AS term FROM tweet_stream),
u AS (SELECT term, term NOT IN (SELECT term FROM v) AS unknown FROM f)
SELECT count(*)::BIGINT AS n_terms, count(*) FILTER (WHERE unknown)::BIGINT AS n_unknown,
       (count(*) FILTER (WHERE unknown))::DOUBLE / nullif(count(*), 0) AS unknown_share,
       count(DISTINCT term) FILTER (WHERE unknown)::BIGINT AS n_distinct_unknown
FROM u
"""

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("features_raw", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("model_id", T.IntegerType()),
    ]
)


def _dirs(spark: SparkSession, name: str, tables_dir: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or fresh_run_dir(spark, f"streams/{name}", tables_dir)
    return f"{base}/output", f"{base}/checkpoint"


def _feed(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, tables_dir, "tweet_stream", max_files_per_trigger=max_files)


def _run_changes(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool,
    key_cols: list[str],
    schema: T.StructType,
    then=None,
) -> None:
    changes = running.append_changes(root, key_cols, schema, then)
    writer = stream.writeStream.outputMode("update").foreachBatch(changes)
    with state_on_disk(stream.sparkSession):
        query = start(writer, checkpoint, available_now, "30 seconds")
    run_to_end(query)


def _csv_stream(scored: DataFrame, out: str, checkpoint: str, available_now: bool, partition_by=None):
    writer = scored.writeStream.format("csv").options(**WRITE_OPTIONS).option("header", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with folders_side_by_side(scored.sparkSession):
        return start(writer, checkpoint, available_now, path=out)


def score_stream_all_models(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every feed line with the four saved models into CSV, one folder per model_id."""
    models, _ = training.ensure_models(spark, tables_dir, models_dir)
    out_dir = out_dir or fresh_run_dir(spark, "streams/score_all", tables_dir)
    return score_lines(_feed(spark, tables_dir, max_files_per_trigger), models, out_dir, available_now)


def score_lines(
    lines: DataFrame, models: Mapping[int, PipelineModel], out_dir: str, available_now: bool = True
) -> DataFrame:
    """Score any stream with a ``features_raw`` column into CSV under ``out_dir``, one folder per model_id.

    ``line_id`` is null where the stream has none.
    """
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.lit(None).cast("long"))
    out = f"{out_dir}/output"
    scored = scoring.scored_feed(lines, models)
    run_to_end(_csv_stream(scored, out, f"{out_dir}/checkpoint", available_now, "model_id"))
    return read_scored(lines.sparkSession, out)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """Scored rows read back; ``model_id`` comes from the ``model_id=<n>`` folders."""
    data_schema = T.StructType([f for f in SCORED_SCHEMA.fields if f.name != "model_id"])
    return csv_reader(spark, data_schema).csv(out).select(
        F.col("model_id").cast("int"), "line_id", "features_raw", "prediction", "scored_at"
    )


def score_stream_one_model(
    spark: SparkSession,
    tables_dir: str,
    model_id: int = 2,
    out_dir: str | None = None,
    models_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every feed line with one saved model into CSV with its own checkpoint."""
    training.check_model_id(model_id)
    models, _ = training.ensure_models(spark, tables_dir, models_dir)
    out, ckpt = _dirs(spark, f"score_model{model_id}", tables_dir, out_dir)
    scored = scoring.scored_feed_one(_feed(spark, tables_dir, max_files_per_trigger), models[model_id])
    run_to_end(_csv_stream(scored, out, ckpt, available_now))
    schema = T.StructType([f for f in SCORED_SCHEMA.fields if f.name != "model_id"])
    return csv_reader(spark, schema).csv(out)


WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def stream_running_word_count(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word counts of the feed since the start, most frequent first."""
    out, ckpt = _dirs(spark, "word_count", tables_dir, out_dir)
    counts = words.word_counts(_feed(spark, tables_dir, max_files_per_trigger))
    _run_changes(counts, out, ckpt, available_now, ["word"], WORD_COUNT_SCHEMA)
    return running_word_counts(spark, out)


def running_word_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    counts = running.current(spark, updates_dir, ["word"], WORD_COUNT_SCHEMA)
    return counts.orderBy(F.desc("n"), F.asc("word"))


def word_count_snapshots(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    available_now: bool = True,
    view_name: str = "feed_word_counts",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word counts exported as one CSV file per snapshot (every 30 s of
    processing time when running continuously); each complete snapshot replaces
    the previous one for readers and is registered as the view ``view_name``."""
    base = out_dir or fresh_run_dir(spark, "streams/word_snapshots", tables_dir)
    updates, snapshots, ckpt = f"{base}/changes", f"{base}/snapshots", f"{base}/checkpoint"

    def snapshot(batch_id: int) -> None:
        full = running.current(spark, updates, ["word"], WORD_COUNT_SCHEMA, upto_batch=batch_id)
        # One CSV file is the snapshot format; the count before it stays parallel.
        single_file = csv_writer(full.repartition(1), header=True)
        versioned.publish(single_file, "csv", snapshots, versioned.new_version(batch_id))
        latest_snapshot(spark, snapshots).createOrReplaceTempView(view_name)

    counts = words.word_counts(_feed(spark, tables_dir, max_files_per_trigger))
    _run_changes(counts, updates, ckpt, available_now, ["word"], WORD_COUNT_SCHEMA, snapshot)
    snap = latest_snapshot(spark, snapshots)
    snap.createOrReplaceTempView(view_name)
    return snap


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    path = versioned.latest(spark, snapshots)
    if path is None:
        return spark.createDataFrame([], WORD_COUNT_SCHEMA)
    return csv_reader(spark, WORD_COUNT_SCHEMA, header=True).csv(path)


def stream_running_top_words(
    spark: SparkSession,
    tables_dir: str,
    k: int = 20,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The k most frequent feed words, republished after each micro-batch.

    Counts only grow, so a word outside the previous top k whose count did not
    change cannot enter it: each batch ranks the previous top k together with
    the batch's changed counts, never the whole vocabulary.
    """
    base = out_dir or fresh_run_dir(spark, "streams/top_words", tables_dir)
    tops, ckpt = f"{base}/top", f"{base}/checkpoint"
    schema = T.StructType([T.StructField("rank", T.IntegerType()), *WORD_COUNT_SCHEMA.fields])

    def publish_top(batch: DataFrame, batch_id: int) -> None:
        prev_path = versioned.latest(spark, tops)
        prev = (
            spark.read.schema(schema).parquet(prev_path).select("word", "n")
            if prev_path
            else spark.createDataFrame([], WORD_COUNT_SCHEMA)
        )
        # The larger count of a word is its latest, so the batch is read once.
        pool = batch.select("word", "n").unionByName(prev).groupBy("word").agg(F.max("n").alias("n"))
        top = words.rank_top(pool, k)
        versioned.publish(top.write, "parquet", tops, versioned.new_version(batch_id))

    counts = words.word_counts(_feed(spark, tables_dir, max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(publish_top)
    with state_on_disk(spark):
        query = start(writer, ckpt, available_now, "30 seconds")
    run_to_end(query)
    path = versioned.latest(spark, tops)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def stream_lines_to_csv(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every feed line to checkpointed CSV files that read back exactly."""
    out, ckpt = _dirs(spark, "lines_csv", tables_dir, out_dir)
    run_to_end(_csv_stream(_feed(spark, tables_dir, max_files_per_trigger), out, ckpt, available_now))
    return csv_reader(spark, TWEET_STREAM).csv(out)


WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
    ]
)


def stream_window_line_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed lines per hour of posting time, late lines included (state is kept)."""
    out, ckpt = _dirs(spark, "window_counts", tables_dir, out_dir)
    counts = windows.hourly_line_counts(_feed(spark, tables_dir, max_files_per_trigger))
    _run_changes(counts, out, ckpt, available_now, ["window_start"], WINDOW_COUNT_SCHEMA)
    return running.current(spark, out, ["window_start"], WINDOW_COUNT_SCHEMA)


def stream_window_counts_with_watermark(
    spark: SparkSession,
    tables_dir: str,
    lateness: str = "1 hour",
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly line counts closed once the watermark (latest posting time seen minus
    ``lateness``) passes the hour's end; lines later than that are dropped and
    each closed hour is appended once, so state stays bounded."""
    out, ckpt = _dirs(spark, "window_counts_watermark", tables_dir, out_dir)
    counts = windows.hourly_counts_with_watermark(_feed(spark, tables_dir, max_files_per_trigger), lateness)
    writer = counts.writeStream.outputMode("append").format("parquet")
    run_to_end(start(writer, ckpt, available_now, path=out))
    return spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(out)


def stream_window_sentiment(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per hour of posting time and model: lines, lines scored positive, share."""
    models, _ = training.ensure_models(spark, tables_dir, models_dir)
    out, ckpt = _dirs(spark, "window_sentiment", tables_dir, out_dir)
    feed = _feed(spark, tables_dir, max_files_per_trigger).where(F.col("posted_at").isNotNull())
    # One row per hour holds the counts of all models, so each line is counted once.
    counts = windows.hourly_positive_counts(scoring.predictions_wide(feed, models), sorted(models))
    positives = {m: f"n_positive_{m}" for m in sorted(models)}
    schema = T.StructType([*WINDOW_COUNT_SCHEMA.fields, *[T.StructField(c, T.LongType()) for c in positives.values()]])
    _run_changes(counts, out, ckpt, available_now, ["window_start"], schema)
    cur = running.current(spark, out, ["window_start"], schema)
    per_model = F.explode(F.create_map(*[c for m, name in positives.items() for c in (F.lit(m), F.col(name))]))
    return cur.select("window_start", "window_end", "n_lines", per_model.alias("model_id", "n_positive")).select(
        "window_start",
        "window_end",
        "model_id",
        "n_lines",
        "n_positive",
        (F.col("n_positive") / F.col("n_lines")).alias("positive_share"),
    )


def stream_positive_share(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per model: feed lines so far, lines scored positive, and their share."""
    models, _ = training.ensure_models(spark, tables_dir, models_dir)
    out, ckpt = _dirs(spark, "positive_share", tables_dir, out_dir)
    scored = scoring.predictions_long(_feed(spark, tables_dir, max_files_per_trigger), models, [])
    counts = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("prediction") == 1.0).alias("n_positive")
    )
    schema = T.StructType(
        [
            T.StructField("model_id", T.IntegerType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_positive", T.LongType()),
        ]
    )
    _run_changes(counts, out, ckpt, available_now, ["model_id"], schema)
    cur = running.current(spark, out, ["model_id"], schema)
    return cur.withColumn("positive_share", F.col("n_positive") / F.col("n_lines"))


def stream_model_agreement(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed lines by how many of the models call them positive (0 to all)."""
    models, _ = training.ensure_models(spark, tables_dir, models_dir)
    out, ckpt = _dirs(spark, "model_agreement", tables_dir, out_dir)
    wide = scoring.predictions_wide(_feed(spark, tables_dir, max_files_per_trigger), models)
    k = sum((F.col(f"prediction_{m}") == 1.0).cast("int") for m in sorted(models))
    counts = wide.groupBy(k.alias("n_positive_models")).agg(F.count(F.lit(1)).alias("n_lines"))
    schema = T.StructType(
        [T.StructField("n_positive_models", T.IntegerType()), T.StructField("n_lines", T.LongType())]
    )
    _run_changes(counts, out, ckpt, available_now, ["n_positive_models"], schema)
    cur = running.current(spark, out, ["n_positive_models"], schema)
    all_k = spark.range(0, len(models) + 1).select(F.col("id").cast("int").alias("n_positive_models"))
    return all_k.join(cur, "n_positive_models", "left").select(
        "n_positive_models", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")
    )


def stream_dedup_replays(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass each line offset once: lines re-sent after a reconnect are dropped.

    Seen line ids live in the query's checkpointed state, so a restart never
    passes a line twice.  Copies are first collapsed inside each batch of rows that a
    read task handles, so a line re-sent many times reaches its state task once per such batch.
    """
    out, ckpt = _dirs(spark, "dedup", tables_dir, out_dir)
    deduped = dedup.drop_replays(_feed(spark, tables_dir, max_files_per_trigger), "line_id")
    writer = deduped.writeStream.outputMode("append").format("parquet")
    with state_on_disk(spark):
        query = start(writer, ckpt, available_now, path=out)
    run_to_end(query)
    return spark.read.schema(TWEET_STREAM).parquet(out)


def stream_unknown_term_share(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """How much of the feed's term use the TF-IDF vocabulary never saw in training.

    The vocabulary is at most ``features.VOCAB_SIZE`` terms, the bound that lets
    it be broadcast to every task of the stream.  State holds one row per
    distinct unknown term plus one for all known terms together.
    """
    out, ckpt = _dirs(spark, "unknown_terms", tables_dir, out_dir)
    vocab = features.vocabulary(corpus.train_rows(read_table(spark, tables_dir, "tweet_corpus")))
    known = vocab.select("term", F.lit(True).alias("known"))
    occ = _feed(spark, tables_dir, max_files_per_trigger).select(F.explode(terms("features_raw")).alias("term"))
    tagged = occ.join(F.broadcast(known), "term", "left")
    counts = tagged.groupBy(F.when(F.col("known").isNull(), F.col("term")).alias("unknown_term")).agg(
        F.count(F.lit(1)).alias("n")
    )
    schema = T.StructType([T.StructField("unknown_term", T.StringType()), T.StructField("n", T.LongType())])
    _run_changes(counts, out, ckpt, available_now, ["unknown_term"], schema)
    cur = running.current(spark, out, ["unknown_term"], schema)
    unknown = F.col("unknown_term").isNotNull()
    totals = cur.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_terms"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("long").alias("n_unknown"),
        F.count_if(unknown).alias("n_distinct_unknown"),
    )
    return totals.select(
        "n_terms",
        "n_unknown",
        F.try_divide(F.col("n_unknown").cast("double"), F.col("n_terms").cast("double")).alias("unknown_share"),
        "n_distinct_unknown",
    )


def score_text_files(
    spark: SparkSession,
    input_dir: str,
    models_dir: str,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score lines of text files arriving in ``input_dir`` with the saved models.

    The file source records which files it has read in the checkpoint, so each
    file is read once and files added after a stop are read on restart.
    """
    models = model_store.load_models(spark, models_dir, sorted(training.MODEL_NAMES))
    lines = line_stream(spark, input_dir, max_files_per_trigger=max_files_per_trigger)
    scored = scoring.predictions_long(lines, models, ["features_raw"])
    writer = scored.writeStream.outputMode("append").format("parquet")
    run_to_end(start(writer, f"{out_dir}/checkpoint", available_now, path=f"{out_dir}/output"))
    scored_schema = "model_id int, features_raw string, prediction double"
    return spark.read.schema(scored_schema).parquet(f"{out_dir}/output").select("features_raw", "model_id", "prediction")


def score_any_stream(
    rows: DataFrame, text_col: str, models: Mapping[int, PipelineModel], out_dir: str, available_now: bool = True
) -> DataFrame:
    """Score any stream with a text column into checkpointed CSV under ``out_dir``, one folder per model.

    Returns the rows read back: the stream's own columns and types, then model, prediction and time
    (see :func:`scoring.scored_rows` for their names).  Lists, maps and structs are written as JSON, binary values as Base64.
    """
    scored, (model_col, *_) = scoring.scored_rows(rows, text_col, models)
    written, read, schema = [], [], T.StructType()
    for field in scored.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            as_text, as_value = F.to_json(column, {"ignoreNullFields": "false"}), F.from_json(column, field.dataType)
        elif isinstance(field.dataType, T.BinaryType):
            as_text, as_value = F.base64(column), F.unbase64(column)
        else:
            as_text = as_value = column
        written.append(as_text.alias(field.name))
        read.append(as_value.alias(field.name))
        if field.name != model_col:
            schema.add(field.name, field.dataType if as_text is column else T.StringType())
    run_to_end(_csv_stream(scored.select(*written), f"{out_dir}/output", f"{out_dir}/checkpoint", available_now, model_col))
    found = csv_reader(rows.sparkSession, schema).csv(f"{out_dir}/output")
    # The model comes from the folders' names; without rows there are none.
    model = F.col(model_col) if model_col in found.columns else F.lit(None)
    return found.withColumn(model_col, model.cast("int")).select(*read)


def score_own_stream(
    spark: SparkSession,
    tables_dir: str,
    stream: DataFrame | None = None,
    text_col: str = "text",
    out_dir: str | None = None,
    models_dir: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Score a stream of the caller's own with the four saved models; by default the turns of the conversations."""
    models, _ = training.ensure_models(spark, tables_dir, models_dir)
    if stream is None:
        stream = read_table_stream(spark, tables_dir, "conversations")
    out_dir = out_dir or fresh_run_dir(spark, "streams/score_own", tables_dir)
    return score_any_stream(stream, text_col, models, out_dir, available_now)


def run_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    models_dir: str | None = None,
    out_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Make sure the four models exist (training, evaluating and saving them if
    any is missing), then score the feed with all four until the query stops.

    ``lines``, any stream with a ``features_raw`` column, takes the place of the feed table.
    """
    models, _ = training.ensure_models(spark, tables_dir, models_dir)
    if lines is None:
        lines = _feed(spark, tables_dir, max_files_per_trigger)
    out_dir = out_dir or fresh_run_dir(spark, "streams/scoring_job", tables_dir)
    return score_lines(lines, models, out_dir, available_now)
