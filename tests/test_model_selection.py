"""Jobs that look for better models, on the small tables and on made-up rows."""

import pytest
from pyspark.sql import functions as F

from sentiloom.functions.text import UNICODE_TERMS, TermRule, terms
from sentiloom.operators import  models
from sentiloom.plans import  streaming_jobs, training
from sentiloom.sources import model_store
from sentiloom.sources.tables import read_table

QUALITY = ["model_id", "n_train", "n_test", "accuracy", "f1", "auc"]


def rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_own_terms_are_saved_with_the_model(spark, scratch):
    rows = spark.createDataFrame([(i, i % 2, "Größe ÄH!" if i % 2 else "плохо &amp; ÄH") for i in range(100)], "id long, label int, features_raw string")
    assert [r.t for r in rows.limit(2).select(terms("features_raw", UNICODE_TERMS).alias("t")).collect()] == [["плохо", "äh"], ["größe", "äh"]]
    rule = TermRule(UNICODE_TERMS.token_pattern, ("ÄH", "amp", "it's"))
    fitted = models.fit_models(rows, models.DEFAULT_SPECS[:1], rule=rule)
    model_store.save_models(spark, scratch, fitted, {1: "own"})
    loaded = model_store.load_models(spark, scratch, [1], from_storage=True)[1]
    assert set(loaded.stages[1].vocabulary) == {"größe", "плохо"} and models.vocabulary_size(loaded) == 2
    scored = models.score_rows(loaded, rows, ["label"]).where("label <> prediction")
    assert scored.count() == 0


def test_any_stream_is_scored_and_resumes(spark, small_dir, scratch):
    """Columns named like those that scoring adds or uses, nested values, odd texts."""
    fitted, _ = training.ensure_models(spark, small_dir)
    schema = "prediction string, `Model_ID` int, features_raw string, _terms array<string>, body string, raw binary"
    # Made-up turns.
    rows = [("p", 1, ' "x"\r\n', ["a", None], "love it", b"\0\1"), (None, None, "", None, None, None), ("", 2, "n", [], ' ", \n', b"")]
    found = None
    for n in (1, 2):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{n}")
        stream = spark.readStream.schema(spark.createDataFrame(rows, schema).schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        for _ in range(2):
            found = streaming_jobs.score_any_stream(stream, "body", fitted, f"{scratch}/out")
            assert found.count() == 12 * n
    assert found.columns == [*stream.columns, "model_id_", "prediction_", "scored_at"]
    same = [tuple(r)[:6] for r in found.collect()]
    assert all(sum(s == r for s in same) == 8 for r in rows)
    texts = spark.createDataFrame(rows, schema).select(F.col("body").alias("features_raw"))
    want = {(r.model_id, r.features_raw, r.prediction) for r in streaming_jobs.scoring.predictions_long(texts, fitted, ["features_raw"]).collect()}
    assert {(r.model_id_, r.body, r.prediction_) for r in found.collect()} == want
