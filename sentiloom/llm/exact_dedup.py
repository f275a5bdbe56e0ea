"""Exact de-duplication of new documents against an immutable snapshot.

The snapshot keeps one entry per distinct text and a static binary-fuse filter per
bucket of entries.  New documents are first grouped among themselves.  Each distinct
new text is then screened by the filter of its bucket: a miss is certainly new and
needs no lookup, a hit is looked up in the snapshot's exact entries and counts only if
byte length and SHA-256 of the text agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.llm import binary_fuse
from sentiloom.llm.joins import row_name, without_rows
from sentiloom.session import cut_lineage

#: White space that does not count when texts are compared.
IGNORED = " \t\n\x0b\f\r"
#: Entries in one bucket, and so in one filter.
BUCKET_ENTRIES = 200_000

_IDENTITY = ["digest", "n_bytes", "sha"]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: ``row`` (its name), ``doc_id``, length, and the digests of the text without white space."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, IGNORED, "")
    return docs.select(
        row_name(docs).alias("row"),
        "doc_id",
        F.length(text).alias("chars"),
        F.xxhash64(bare).alias("digest"),
        F.octet_length(bare).alias("n_bytes"),
        F.unhex(F.sha2(bare, 256)).alias("sha"),
    )


def _best() -> Column:
    """What sorts first among equal texts: most characters, then smallest doc_id, null last."""
    return F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")


def distinct_texts(prints: DataFrame) -> DataFrame:
    """One entry per distinct text: the row that stays and the number of rows."""
    return prints.groupBy(*_IDENTITY).agg(F.min(_best()).alias("best"), F.count(F.lit(1)).alias("n"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.col("digest"), F.lit(buckets)).alias("bucket")


def snapshot_filters(entries: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per bucket of snapshot entries."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["digest"].to_numpy().view(np.uint64))
        seed, table = binary_fuse.build(keys)
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "held": [len(keys)], "seed": [seed], "slots": [table]})

    return (
        entries.select("digest", _bucket(buckets))
        .groupBy("bucket")
        .applyInPandas(build, "bucket long, held long, seed long, slots binary")
    )


def screen(entries: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The new entries with ``maybe_known``: false means certainly not in the snapshot."""

    def check(rows: pd.DataFrame, filter_row: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(rows), bool)
        for f in filter_row.itertuples():
            known = binary_fuse.contains(rows["digest"].to_numpy().view(np.uint64), f.held, f.seed, f.slots)
        return rows[["digest", "n_bytes", "sha"]].assign(maybe_known=known)

    keys = entries.select(*_IDENTITY, _bucket(buckets))
    screened = keys.groupBy("bucket").cogroup(filters.groupBy("bucket"))
    return screened.applyInPandas(check, "digest long, n_bytes int, sha binary, maybe_known boolean")


def merge_delivery(snapshot: DataFrame, new: DataFrame) -> DataFrame:
    """Entries of the snapshot and the new delivery together (see :func:`distinct_texts`)."""
    buckets = max(snapshot.count(), new.count()) // BUCKET_ENTRIES + 1
    screened = screen(new, snapshot_filters(snapshot, buckets), buckets)
    hits = new.join(screened.where("maybe_known").select(*_IDENTITY), _IDENTITY)
    confirmed = hits.join(snapshot.select(*_IDENTITY), _IDENTITY, "left_semi")
    merged = (
        snapshot.unionByName(confirmed)
        .groupBy(*_IDENTITY)
        .agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    )
    return merged.unionByName(new.join(confirmed.select(*_IDENTITY), _IDENTITY, "left_anti"))


def verdicts(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: the row that stays of its equal texts, and whether it is this one.

    The table is taken as two deliveries, the first of which forms the snapshot.  Texts are equal when
    the same without white space; null counts as empty.  Of equal texts the longest stays,
    then the one with the smallest ``doc_id``; of rows equal in both, any one.  ``row`` names the rows
    (see :func:`joins.row_name`).  An empty table gives no rows; other columns are not read.
    """
    prints = cut_lineage(fingerprints(docs))
    first_delivery = F.pmod(F.xxhash64("doc_id", "row"), F.lit(2)) == 0
    snapshot = cut_lineage(distinct_texts(prints.where(first_delivery)))
    new = cut_lineage(distinct_texts(prints.where(~first_delivery)))
    entries = merge_delivery(snapshot, new)
    return prints.join(entries, _IDENTITY).select(
        "row",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`verdicts` drops, columns unchanged."""
    return without_rows(docs, verdicts(docs).where(~F.col("kept")))
