"""Near-duplicate vectors by cosine, through one small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard's graph is queried with the vectors of every
shard: a task holds one graph and lets several shards pass, one after another, without their graphs.  The beam is widened until an audit finds enough planted neighbours again, and what no beam is
sure to find is compared outright.  Links are confirmed in double precision, counted and joined to
groups inside the task, so that a group of copies costs one row per member and shard, however many
pairs it has.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.arrow_batches import sorted_groups
from sentiloom.llm.components import connected_components
from sentiloom.llm.joins import broadcast_if_small
from sentiloom.llm.small_world import WIDEST, Nodes, SmallWorld
from sentiloom.session import cut_lineage

COSINE = 0.9
#: Vectors in one shard.
SHARD_ROWS = 16384
#: Shards that ask one copy of a graph.  More of them save shuffled graphs, fewer make more tasks.
ASKING_SHARDS = 8


def _usable() -> F.Column:
    """Whether a vector has a direction: not null or empty, every component finite, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _units(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    x = x.astype(np.float64)
    # Scaled first, so that squares neither vanish nor overflow.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _shards(vectors: DataFrame) -> DataFrame:
    """One row per shard: its number, how many there are, and packed, what it asks with and the graph it is asked by.

    Vectors stay as they were stored, which takes less room than unit vectors.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["size", "shard"]):
            rows = group.column("row").to_numpy()
            x = group.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            x = x.reshape(len(rows), -1)
            graph = SmallWorld(_units(x)).without_vectors()
            graph.leader = graph.leader.astype(np.int32)
            names = [group.column(c)[0].as_py() for c in ("size", "shard", "shards")]
            packed = [pickle.dumps(v, protocol=5) for v in ((rows, x, graph.leader, graph.all_nodes), (rows, x, graph))]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*names, *packed)], names=["size", "shard", "shards", "asks", "graph"])

    sized = vectors.withColumn("size", F.size("embedding").cast("long"))
    shards = sized.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    # One row per vector length, as a rule one in all.
    dealt = sized.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("row"), F.col("shards")))
    ordered = dealt.repartition("size", "shard").sortWithinPartitions("size", "shard", F.xxhash64("row"))
    packed = ordered.select("size", "shard", "shards", "row", "embedding")
    return packed.mapInArrow(pack, "size long, shard long, shards long, asks binary, graph binary")


def _meetings(shards: DataFrame) -> DataFrame:
    """Every pair of shards once: each graph, followed by the shards up to its own that ask it.

    ``asking`` is -1 for the graph.  Rows of one graph and group of asking shards are neighbours in one partition.
    """
    group = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("shard") / ASKING_SHARDS))).alias("group")
    graphs = shards.select("size", F.col("shard").alias("asked"), group, F.lit(-1).cast("long").alias("asking"), F.col("graph").alias("packed"))
    asked = F.explode(F.sequence("shard", F.col("shards") - 1)).alias("asked")
    group = F.floor(F.col("shard") / ASKING_SHARDS).alias("group")
    asking = shards.select("size", asked, group, F.col("shard").alias("asking"), F.col("asks").alias("packed"))
    both = graphs.unionByName(asking)
    return both.repartition("size", "asked", "group").sortWithinPartitions("size", "asked", "group", "asking")


class _Groups:
    """Groups of linked rows, and each row's number of links."""

    def __init__(self, count: int):
        self.root, self.links = np.arange(count), np.zeros(count, np.int64)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.root[max(i, j)] = min(i, j)


def linked_rows(
    asked: SmallWorld | Nodes, queries: np.ndarray, graph: SmallWorld, index: np.ndarray, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Group root and number of links of each row of ``queries`` and, after them, of ``index``.

    Each side comes with its graph, that of ``queries`` without its links.  With ``same`` the two are one shard, whose rows are counted once.
    """
    shift = 0 if same else len(queries)
    groups = _Groups(shift + len(index))
    members, asked_members = _members(graph), _members(asked)
    spread, asked_spread = _spread(graph, index), _spread(asked, queries)

    # Members may link where their nodes are further apart by as much as they stray from them.
    asked_nodes = asked.all_nodes
    reach = np.arccos(COSINE) + asked_spread[asked_nodes]

    def compare(p: int, found: np.ndarray) -> None:
        for q in found:
            if not same or p <= q:
                _compare(groups, queries, index, asked_members[p], members[q], shift, same and p == q)

    def compare_outright(waiting: np.ndarray, nodes: np.ndarray) -> None:
        for start in range(0, len(waiting), 1024):
            some = waiting[start : start + 1024]
            near = asked.vectors[asked_nodes[some]] @ graph.vectors[nodes].T
            bound = np.cos(np.minimum(reach[some, None] + spread[nodes], np.pi))
            for k in np.flatnonzero((near >= bound - 1e-5).any(axis=1)):
                compare(asked_nodes[some[k]], nodes[near[k] >= bound[k] - 1e-5])

    # Nodes that hold several rows reach further than others, and those apart may not be found by links.
    outright = spread > 0
    outright[graph.apart] = True
    waiting = np.arange(len(asked_nodes))
    compare_outright(waiting, np.flatnonzero(outright))

    width = graph.audited_width(COSINE)
    while len(waiting) and width <= WIDEST:
        ids, cosines = graph.search(asked.vectors[asked_nodes[waiting]], width)
        in_reach = cosines >= np.cos(reach[waiting])[:, None] - 1e-5
        # A beam filled with nodes in reach may have left some out.
        full = in_reach[:, -1] & (width < len(graph.nodes))
        in_reach &= (ids >= 0) & ~outright[ids]
        for k in np.flatnonzero(in_reach.any(axis=1) & ~full):
            compare(asked_nodes[waiting[k]], ids[k][in_reach[k]])
        waiting, width = waiting[full], 2 * width
    compare_outright(waiting, graph.nodes[~outright[graph.nodes]])
    roots = np.array([groups.find(i) for i in range(len(groups.root))])
    return roots, groups.links


def _members(graph: SmallWorld | Nodes) -> dict[int, np.ndarray]:
    order = np.argsort(graph.leader, kind="stable")
    nodes, first = np.unique(graph.leader[order], return_index=True)
    return dict(zip(nodes.tolist(), np.split(order, first[1:])))


def _spread(graph: SmallWorld | Nodes, vectors: np.ndarray) -> np.ndarray:
    """Per node, the angle to the furthest row folded into it."""
    angle = np.arccos(np.clip(np.einsum("ij,ij->i", vectors, vectors[graph.leader]), -1, 1))
    angle[graph.leader == np.arange(len(vectors))] = 0
    spread = np.zeros(len(vectors))
    np.maximum.at(spread, graph.leader, angle)
    return spread


def _compare(groups: _Groups, queries, index, a: np.ndarray, b: np.ndarray, shift: int, own: bool) -> None:
    """Count and join the links between two nodes' members, some rows at a time."""
    for start in range(0, len(a), 1024):
        part = a[start : start + 1024]
        linked = queries[part] @ index[b].T >= COSINE
        if own:
            linked &= part[:, None] != b[None, :]
        if not linked.any():
            continue
        groups.links[part] += linked.sum(axis=1)
        if not own:
            groups.links[b + shift] += linked.sum(axis=0)
        # A column's first linked row joins it, and each row joins its first linked column.
        for i in np.flatnonzero(linked.any(axis=1)):
            groups.join(int(part[i]), int(b[linked[i].argmax()]) + shift)
        for j in np.flatnonzero(linked.any(axis=0)):
            groups.join(int(part[linked[:, j].argmax()]), int(b[j]) + shift)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors link from a cosine of ``COSINE``; those that are null, zero or hold null or non-finite
    components, and vectors of different lengths, never do.  ``component_id`` is the smallest ``vec_id`` reachable by
    links; one row per group is kept, also among rows that share an id.  Columns other than ``vec_id``
    and ``embedding`` are not read.
    """
    rows = cut_lineage(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding"))
    shards = cut_lineage(_shards(rows.where(_usable()).select("row", "embedding")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, asking = (batch.column(c)[i].as_py() for c in ("asked", "asking"))
                rows, x, *rest = pickle.loads(batch.column("packed")[i].as_buffer())
                x = _units(x)
                if asking < 0:
                    index_rows, index, graph = rows, x, rest[0].with_vectors(x)
                    continue
                same = asking == asked
                asks = graph if same else Nodes(x.astype(np.float32), *rest)
                roots, links = linked_rows(asks, x, graph, index, same)
                numbers = rows if same else np.concatenate([rows, index_rows])
                found = np.flatnonzero(links)
                columns = [numbers[found], numbers[roots[found]], links[found]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "root", "links"])

    # A shard that no vector was dealt to has no graph and is not asked.
    dealt = shards.select("size", F.col("shard").alias("asked"))
    work = _meetings(shards).join(F.broadcast(dealt), ["size", "asked"], "left_semi")
    found = cut_lineage(work.mapInArrow(run, "row long, root long, links long"))

    groups = connected_components(found, "row", "root")
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    joined = (
        rows.select("row", "vec_id")
        .join(counts, "row", "left")
        .join(groups.withColumnRenamed("node", "row"), "row", "left")
        .withColumn("component", F.coalesce("component", "row"))
    )
    # Rows without links are groups of their own and stay out of the join.
    several = joined.where("n_links > 0").groupBy("component")
    first = several.agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "row")).alias("first"))
    return joined.join(broadcast_if_small(cut_lineage(first)), "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("first").isNull(), F.col("vec_id")).otherwise(F.col("first.vec_id")).alias("component_id"),
        (F.col("first").isNull() | (F.col("row") == F.col("first.row"))).alias("kept"),
    )
