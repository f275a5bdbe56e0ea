"""Shard placement by a hierarchical weighted hash tree, in DataFrame functions only.

Shards hang in racks and racks in regions.  A document descends from the root: at each
level every child draws ``-ln(u) / weight`` from a hash of the document's key and the
child's place, and the smallest draw wins.  Each child so gets its share by weight, and
a child whose weight grows only takes documents, from its siblings.

The regions are laid out once for a planned number of shards.  Every shard added later
opens a region of its own, so no existing subtree changes its weight and documents
move into the new shard alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.session import cut_lineage

#: Parts of a shard whose rows are numbered apart, so that no task orders a whole shard.
SLOT_BLOCKS = 1024


def shard_tree(shards: int, planned: int, racks: int = 2, per_rack: int = 4) -> list[list[list[int]]]:
    """Regions of racks of shard numbers; shards from ``planned`` on have a region each."""

    def cut(items: list, size: int) -> list[list]:
        return [items[i : i + size] for i in range(0, len(items), size)]

    laid_out = cut(cut(list(range(min(shards, planned))), per_rack), racks)
    return laid_out + [[[shard]] for shard in range(planned, shards)]


def _draw(key: Column, path: list[Column], weights: Column) -> Column:
    """Position of the child with the smallest weighted draw."""

    def score(weight: Column, child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(len(path)), *path, child), 11)
        draw = -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / weight
        return F.struct(draw.alias("draw"), child.alias("child"))

    return F.array_min(F.transform(weights, score))["child"]


def with_shard(docs: DataFrame, key: str, tree: list[list[list[int]]], name: str) -> DataFrame:
    """Add the shard that the tree gives each row's ``key``."""
    region_weights = F.lit([float(sum(map(len, region))) for region in tree])
    rack_weights = F.lit([[float(len(rack)) for rack in region] for region in tree])
    shard_weights = F.lit([[[1.0] * len(rack) for rack in region] for region in tree])
    region, rack = F.col("_region"), F.col("_rack")
    return (
        docs.withColumn("_region", _draw(F.col(key), [], region_weights))
        .withColumn("_rack", _draw(F.col(key), [region], rack_weights[region]))
        .withColumn("_leaf", _draw(F.col(key), [region, rack], shard_weights[region][rack]))
        .withColumn(name, F.lit(tree)[region][rack][F.col("_leaf")])
        .drop("_region", "_rack", "_leaf")
    )


def place(docs: DataFrame, shards: int = 40, planned: int | None = None) -> DataFrame:
    """Shard and slot of every document, and its shard after one more is added.

    ``size`` is the text's UTF-8 bytes plus 16 for the row itself; a null text has none.
    Slots number the rows of a shard from 0 without gaps.  The key is ``doc_id``; rows
    without one are spread by their text's checksum.  Repeated rows share a shard and get
    slots of their own.  An empty table gives no rows; other columns are not read.
    """
    planned = planned or shards
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    rows = rows.withColumn("_key", F.coalesce("doc_id", -1 - F.col("text_crc32")))
    rows = with_shard(rows, "_key", shard_tree(shards, planned), "shard")
    rows = with_shard(rows, "_key", shard_tree(shards + 1, planned), "grown_shard")
    # Equal ids need not share a block: the checksum parts repeated ids with different texts.
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_key", "text_crc32"), F.lit(SLOT_BLOCKS)))
    rows = cut_lineage(rows)
    inside = Window.partitionBy("shard", "_block").orderBy("_key", "text_crc32", "size")
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("n"))
    firsts = blocks.select("shard", "_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
    # At most SLOT_BLOCKS rows per shard.
    return (
        rows.withColumn("_at", F.row_number().over(inside) - 1)
        .join(F.broadcast(firsts), ["shard", "_block"])
        .withColumn("slot", F.col("_first") + F.col("_at"))
        .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
    )
