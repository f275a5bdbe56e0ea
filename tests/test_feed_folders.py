"""A feed stored as a folder of part files, and long texts in the term tables."""

from pyspark.sql import functions as F

from sentiloom.operators.features import row_term_counts
from sentiloom.plans import streaming_jobs
from sentiloom.sources.tables import read_table


def test_feed_in_part_files_is_read_whole(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "tweet_stream")
    feed.repartition(3).write.parquet(f"{scratch}/tweet_stream.parquet")
    assert streaming_jobs.stream_lines_to_csv(spark, scratch).count() == feed.count()
    # One file a micro-batch, so the counts run over three.
    counts = streaming_jobs.stream_running_word_count(spark, scratch, f"{scratch}/out", max_files_per_trigger=1)
    assert spark.read.parquet(f"{scratch}/out/output/changes").select("batch").distinct().count() >= 3
    expected = streaming_jobs.stream_running_word_count(spark, small_dir)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))


def test_row_of_many_distinct_terms(spark):
    # Made-up terms, each of them twice but the first.
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(19999)), lambda i: F.concat(F.lit("w"), i)))
    again = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(19999)), lambda i: F.concat(F.lit("w"), i)))
    df = spark.range(1).select("id", F.concat_ws(" ", text, again).alias("features_raw"))
    found = {r.term: r.tf for r in row_term_counts(df).collect()}
    assert len(found) == 20000 and found.pop("w0") == 1 and set(found.values()) == {2}
