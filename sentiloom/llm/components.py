"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.session import cut_lineage

#: Up to so many links, one task is faster than the shuffles that deal them to many.
FEW_LINKS = 100_000


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31))).alias("h")).first()
    return row["n"], row["h"] or 0


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node that has a link.

    Each round hangs a node's larger neighbours, then its smaller ones, on the smallest
    node around it, until every component is a star.  Rounds grow with the logarithm of the
    longest path.  Only minima per node are gathered, so a node may have any number of links.
    More than ``FEW_LINKS`` links are spread over many tasks.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = cut_lineage(edges)
    before = _state(edges)

    def gathered(df: DataFrame) -> DataFrame:
        # Rows in one part are grouped and joined without a shuffle.  Rounds never add links.
        return df.coalesce(1) if few else df

    few = before[0] <= FEW_LINKS
    while before[0]:
        edges = gathered(edges)
        both = gathered(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a")
        edges = large.select(F.col("far").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a")
        hung = small.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(gathered(least.select("a", F.col("m").alias("b")).union(hung)).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return gathered(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots))
