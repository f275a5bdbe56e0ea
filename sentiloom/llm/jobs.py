"""Jobs over the text, page and vector tables of a corpus folder: one function per operator.

Each takes the session and the folder with the tables, applies its operator to the whole table
and reduces texts, ids and spans to counts and digests, so results can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    html_text,
    language,
    license_scan,
    ngram_join,
    packing,
    periodic_runs,
    records,
    secret_scan,
    sharding,
    whitening,
)
from sentiloom.llm.tokenization import tokenizer_file
from sentiloom.session import fresh_run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: links by cosine, its group and whether it stays."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def ngram_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of shingles and its group of near duplicates."""
    groups = ngram_join.near_duplicate_groups(_documents(spark, tables_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its main text."""
    pages = html_text.extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence and a checksum of its ids."""
    pieces = packing.pack(_documents(spark, tables_dir), tokenizer_file(BYTE_TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shard of 40, its slot there, and its shard of 41."""
    placed = sharding.place(_documents(spark, tables_dir), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts and spans of the secrets in it."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))
    return secret_scan.scan(_documents(spark, tables_dir)).select(
        "doc_id",
        *[count(kind) for kind in secret_scan.PATTERN_KINDS],
        F.sha2(_joined(plain), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the one that stays of all with the same text."""
    return exact_dedup.verdicts(_documents(spark, tables_dir)).drop("row")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: digests of its token ids and of the text decoded from them."""
    encoded = bpe.encode_and_decode(_documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER))
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token sequences as binary records, then describe each document as read back from them."""
    folder = fresh_run_dir(spark, "token-records")
    records.write_records(_documents(spark, tables_dir), folder, tokenizer_file(WORD_TOKENIZER))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    read = records.read_records(spark, folder).select("file", "byte", "doc_id", n_tokens, F.crc32("ids").alias("ids_crc32"))
    starts = records.read_index(spark, folder).select("file", "byte", "start")
    return read.join(starts, ["file", "byte"]).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, by a model that learned from two thirds of the documents."""
    docs = _documents(spark, tables_dir)
    learned = language.for_learning()
    model = language.learn(docs.where(learned))
    return language.predict(docs, model).select("doc_id", (~learned).alias("held_out"), "lang_pred", "score", "accepted")


def word_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many stretches repeat themselves, the longest of them, and the text without the repeats."""
    found = periodic_runs.find_runs(docs).withColumn(
        "longest", F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("place"), (-r["period"]).alias("step"))))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.step")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.place")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector and component: its coordinate among the four directions of most variance, scaled to variance one."""
    return whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where the plain licence phrases stand, and which licences it names."""
    phrases = F.filter("found", lambda f: f["notice"] < len(license_scan.PHRASES))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    scanned = license_scan.scan(_documents(spark, tables_dir)).withColumn("phrases", phrases)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").cast("long").alias("first_word"),
        F.array_max("phrases.place").cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"),
    )
