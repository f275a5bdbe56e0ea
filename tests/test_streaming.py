import os

from pyspark.sql import functions as F
from sentiloom.sources.tables import TWEET_STREAM
from sentiloom.plans import streaming_jobs
from sentiloom.streaming import runner
from sentiloom.streaming.runner import run_to_end, start


def _write_feed(spark, folder, name, rows):
    spark.createDataFrame(rows, TWEET_STREAM).coalesce(1).write.parquet(os.path.join(folder, name))


def _feed(spark, folder):
    return spark.readStream.schema(TWEET_STREAM).option("recursiveFileLookup", "true").parquet(folder)


def test_lines_to_csv_restart_loses_and_repeats_nothing(spark, scratch, small_dir):
    first = streaming_jobs.stream_lines_to_csv(spark, small_dir, out_dir=scratch)
    n = first.count()
    again = streaming_jobs.stream_lines_to_csv(spark, small_dir, out_dir=scratch)
    table = spark.read.schema(TWEET_STREAM).parquet(f"{small_dir}/tweet_stream.parquet")
    assert again.count() == n == table.count()
    assert again.exceptAll(table).count() == 0 and table.exceptAll(again).count() == 0


def test_dedup_passes_each_line_once(spark, scratch, small_dir):
    out = streaming_jobs.stream_dedup_replays(spark, small_dir, out_dir=scratch)
    table = spark.read.schema(TWEET_STREAM).parquet(f"{small_dir}/tweet_stream.parquet")
    assert out.count() == table.select("line_id").distinct().count()
    assert out.groupBy("line_id").count().where(F.col("count") > 1).count() == 0


def test_scoring_restart_changes_nothing_but_adds_nothing(spark, scratch, small_dir):
    models_dir = f"{scratch}/models"
    first = streaming_jobs.score_stream_all_models(spark, small_dir, out_dir=f"{scratch}/out", models_dir=models_dir)
    rows = first.drop("scored_at").collect()
    again = streaming_jobs.score_stream_all_models(spark, small_dir, out_dir=f"{scratch}/out", models_dir=models_dir)
    assert sorted(map(tuple, again.drop("scored_at").collect())) == sorted(map(tuple, rows))
    n = spark.read.parquet(f"{small_dir}/tweet_stream.parquet").count()
    assert len(rows) == 4 * n
    # Equal texts get equal predictions within a model; one stamp per micro-batch.
    per_text = first.groupBy("model_id", "features_raw").agg(F.countDistinct("prediction").alias("k"))
    assert per_text.where("k > 1").count() == 0
    assert first.select("scored_at").distinct().count() == 1


def test_watermark_closes_hours_and_drops_late_lines(spark, scratch):
    import datetime as dt

    from pyspark.sql import types as T

    from sentiloom.streaming.windows import hourly_counts_with_watermark

    inbox = f"{scratch}/feed"
    os.makedirs(inbox)

    def at(hour, minute=0):
        return dt.datetime(2027, 2, 1, hour, minute)

    # Batch 1 reaches 10:30; with one hour of lateness the watermark becomes 09:30.
    _write_feed(spark, inbox, "1", [(1, at(8, 10), "a"), (2, at(9, 5), "b"), (3, at(10, 30), "c")])
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("n_lines", T.LongType())])

    def run():
        feed = spark.readStream.schema(TWEET_STREAM).option("maxFilesPerTrigger", "1").option(
            "recursiveFileLookup", "true"
        ).parquet(inbox)
        writer = hourly_counts_with_watermark(feed, "1 hour").writeStream.outputMode("append").format("parquet")
        run_to_end(start(writer, f"{scratch}/ckpt", path=f"{scratch}/out"))
        return {r.window_start.hour: r.n_lines for r in spark.read.schema(schema).parquet(f"{scratch}/out").collect()}

    assert run() == {8: 1}
    # 08:20 is behind the watermark and dropped; 09:40 still counts; 12:00 moves the watermark to 11:00.
    _write_feed(spark, inbox, "2", [(4, at(8, 20), "late"), (5, at(9, 40), "ok"), (6, at(12, 0), "d")])
    assert run() == {8: 1, 9: 2, 10: 1}


def test_scoring_job_second_start_trains_nothing_and_resumes(spark, scratch, small_dir):
    from sentiloom.plans import training

    models_dir, out_dir = f"{scratch}/models", f"{scratch}/job"
    first = streaming_jobs.run_scoring_job(spark, small_dir, models_dir=models_dir, out_dir=out_dir)
    n = first.count()
    trained = {r.trained for r in training.ensure_models_trained(spark, small_dir, models_dir).collect()}
    assert trained == {False}
    again = streaming_jobs.run_scoring_job(spark, small_dir, models_dir=models_dir, out_dir=out_dir)
    assert again.count() == n == 4 * spark.read.parquet(f"{small_dir}/tweet_stream.parquet").count()
    from sentiloom.sources import versioned

    report = spark.read.parquet(versioned.latest(spark, f"{models_dir}/reports"))
    assert sorted(r.model_id for r in report.collect()) == [1, 2, 3, 4]


def test_replay_filter_keeps_first_row_per_key_of_each_batch():
    import pyarrow as pa

    from sentiloom.streaming.dedup import first_rows_per_key

    # Made-up replay storm: key 7 re-sent in every batch, nulls in two batches.
    batches = [
        pa.record_batch({"line_id": pa.array([7, 7, 1, None, 7], pa.int64()), "text": list("abcde")}),
        pa.record_batch({"line_id": pa.array([7, 2, None, 1, 2], pa.int64()), "text": list("fghij")}),
        pa.record_batch({"line_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())}),
        pa.record_batch({"line_id": pa.array([3, 7, 3], pa.int64()), "text": list("klm")}),
    ]
    kept = pa.Table.from_batches(list(first_rows_per_key("line_id")(iter(batches))))
    # Brute force: walk each batch in order and keep a key the first time it is seen there.
    expected = []
    for b in batches:
        seen = set()
        for k, t in zip(b.column("line_id").to_pylist(), b.column("text").to_pylist()):
            if k not in seen:
                seen.add(k)
                expected.append((k, t))
    assert list(zip(kept.column("line_id").to_pylist(), kept.column("text").to_pylist())) == expected


def test_dedup_hot_key_and_restart(spark, scratch):
    import datetime as dt

    from sentiloom.streaming.dedup import drop_replays

    t = dt.datetime(2027, 2, 1, 0, 0)
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(inbox)
    # Made-up feed: line 1 replayed 500 times across several files, one null id.
    hot = [(1, t, "hot line")] * 500
    _write_feed(spark, inbox, "1", hot + [(2, t, "two"), (None, t, "no id")])
    spark.createDataFrame(hot + [(3, t, "three")], TWEET_STREAM).repartition(4).write.parquet(f"{inbox}/2")

    def run():
        writer = drop_replays(_feed(spark, inbox), "line_id").writeStream.format("parquet")
        run_to_end(start(writer.outputMode("append"), ckpt, True, path=out))
        return sorted((r.line_id or 0, r.features_raw) for r in spark.read.schema(TWEET_STREAM).parquet(out).collect())

    assert run() == [(0, "no id"), (1, "hot line"), (2, "two"), (3, "three")]
    _write_feed(spark, inbox, "3", [(1, t, "hot line"), (2, t, "two"), (4, t, "four"), (None, t, "no id")])
    assert run() == [(0, "no id"), (1, "hot line"), (2, "two"), (3, "three"), (4, "four")]


def test_output_by_folder_is_written_without_a_sort(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(streaming_jobs, "start", lambda *_, **__: seen.append(spark.conf.get(runner.OPEN_FILES_CONF)))
    before = spark.conf.get(runner.OPEN_FILES_CONF, None)
    lines = spark.readStream.format("rate").load()
    streaming_jobs._csv_stream(lines, f"{tmp_path}/out", f"{tmp_path}/checkpoint", True, "value")
    assert int(seen[0]) >= 4
    assert spark.conf.get(runner.OPEN_FILES_CONF, None) == before
