"""Similarity join of documents on their word n-grams, complete above a Jaccard threshold.

Two sets can be similar enough only if they share one of their rarest shingles, so each
document puts its rarest shingles forward and every shingle put forward by several documents forms a tile.
Inside a tile only sizes of one band are compared, first by hashed bitmaps: the bits in
which two bitmaps differ bound the overlap from above.  Pairs within the bound are settled by an exact
intersection of the sorted shingle arrays.

Groups of copies are never expanded into pairs.  Documents with the same set are one
text from the start.  Of the others each tile first names a spanning forest of its likeliest
links; once those are checked, only pairs that lie in different groups are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.llm.arrow_batches import sorted_groups, text_slices, texts_of
from sentiloom.llm.components import connected_components
from sentiloom.llm.joins import ROW_NAME, broadcast_if_small, row_name, without_rows
from sentiloom.llm.span_hash import FOLDED_VALUES, hash_spans, mix
from sentiloom.session import cut_lineage

WORDS = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Counters of the shingle frequency table, which every task holds (four bytes each).
COUNTERS = 1 << 21
_PART = 1 << 17
#: Members of one tile block; larger tiles are compared block by block, in separate groups.
TILE_ROWS = 2048
#: Shortest bitmap, so that the bound is tight where bits cost little.
LEAST_BITS = 1 << 10
#: Longest bitmap; documents of more shingles have a looser bound.
MOST_BITS = 1 << 16

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs without ASCII white space, A-Z in lower case.  A text of fewer than ``WORDS``
    words is one shingle, one without words has none.
    """
    raw = [t.encode("utf-8") + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[data]])))
    starts, ends = edges[::2], edges[1::2]
    words = hash_spans(data, starts, ends, FOLDED_VALUES)
    last = np.searchsorted(starts, np.cumsum([len(r) for r in raw]))
    rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip([0, *last[:-1]], last):
        if b - a >= WORDS:
            sets.append(np.unique(rolled[a : b - WORDS + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                short = mix(short * _STEP + word)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set; about one in 10**19 pairs of different sets shares it."""
    total = np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(), len(shingles)], np.uint64)
    return int(hash_spans(total.view(np.uint8), np.array([0]), np.array([24])).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> bytes:
    """Parities of the shingles hashed to each bit, of which there are at least one per shingle up to ``MOST_BITS``."""
    if not len(shingles):
        return b""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (len(shingles) - 1).bit_length()))
    parity = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").tobytes()


def _profiles(docs: DataFrame) -> DataFrame:
    """Per row: its name, doc_id, set size, the set's key and its bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([bitmap(s) for s in sets], pa.binary()),
                ],
                names=["row", "doc_id", "n", "key", "bits"],
            )

    return docs.mapInArrow(run, f"row {ROW_NAME}, doc_id long, n long, key long, bits binary")


def _frequencies(docs: DataFrame) -> Broadcast:
    """How many documents hold the shingles of each counter, over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in text_slices(batches):
            shingles = np.concatenate(shingle_sets(texts_of(batch)))
            total += np.bincount(_counter(shingles), minlength=COUNTERS).astype(np.uint32)
        if total.any():
            # As narrow as the largest count allows.
            parts = total.astype(np.min_scalar_type(total.max())).reshape(-1, _PART)
            columns = [pa.array(range(len(parts))), pa.array([p.tobytes() for p in parts])]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, f"u{len(counts) // _PART}").astype(np.uint64)
        if sums:
            capped = [np.minimum(s, (1 << 32) - 1).astype(np.uint32).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys()), pa.array(capped)], names=["part", "counts"])

    parts = docs.mapInArrow(count, "part long, counts binary").repartition(COUNTERS // _PART, "part")
    rows = parts.mapInArrow(add, "part long, counts binary").collect()
    table = np.zeros(COUNTERS, np.uint32)
    for r in rows:
        table[r.part * _PART : (r.part + 1) * _PART] = np.frombuffer(r.counts, np.uint32)
    return docs.sparkSession.sparkContext.broadcast(table)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1)


def rarest(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """So many of the set's rarest shingles that every set similar enough puts one of them forward too."""
    least_overlap = -(-PERCENT * len(shingles) // 100)
    # Equal counts keep the order of the hashes, the same for every document.
    order = np.argsort(frequencies[_counter(shingles)], kind="stable")
    return shingles[order[: len(shingles) - least_overlap + 1]]


def _tiles(docs: DataFrame, frequencies: Broadcast) -> DataFrame:
    """``tile`` and ``key`` for every tile of two or more different sets."""

    def put_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            # Copies in one batch put their shingles forward once.
            sets = {set_key(s): s for s in shingle_sets(texts_of(batch)) if len(s)}
            forward = {key: rarest(s, frequencies.value) for key, s in sets.items()}
            if forward:
                keys = np.repeat(np.array(list(forward), np.int64), [len(s) for s in forward.values()])
                shingles = np.concatenate(list(forward.values())).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(keys)], names=["shingle", "key"])

    same = Window.partitionBy("shingle")
    members = docs.mapInArrow(put_forward, "shingle long, key long").select(
        "key",
        F.min("key").over(same).alias("low"),
        F.max("key").over(same).alias("high"),
        F.sum(F.shiftright(F.xxhash64("key"), 24)).over(same).alias("total"),
    )
    # Copies share many rare shingles; tiles with the same members are one tile.
    tile = F.xxhash64("low", "high", "total").alias("tile")
    return members.where(F.col("low") < F.col("high")).select(tile, "key").distinct()


def _blocks(tiles: DataFrame) -> DataFrame:
    """Tiles cut into pairs of blocks: ``part`` names the pair, ``side`` the block in it (0 for both)."""
    sizes = tiles.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("blocks"))
    # Few tiles have several blocks, so the members of a large one need not meet in one task to learn their number.
    several = broadcast_if_small(cut_lineage(sizes.where("blocks > 1")))
    placed = tiles.join(several, "tile", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    paired = placed.select("tile", "key", "block", other)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(low == high, 0).when(F.col("block") == low, 1).otherwise(2)
    return paired.select(F.xxhash64("tile", low, high).alias("part"), "key", side.alias("side"))


def _folded(bits: list[bytes]) -> np.ndarray:
    """Bitmaps of one block as rows of 64-bit words, folded to the shortest."""
    width = min(map(len, bits))
    rows = [np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8), axis=0) for b in bits]
    return np.stack(rows)


def possible_pairs(n: np.ndarray, bits: list[bytes], side: np.ndarray, label: np.ndarray) -> Iterator[tuple]:
    """Index arrays ``i < j`` and differing bits of pairs that may be similar enough, some rows at a time.

    Rows ascend in ``n``.  Pairs of one label, or of one side where there are two, are left out.
    """
    ratio = PERCENT / 100
    # The most by which two sets may differ is this share of their sizes' sum.
    share = (1 - ratio) / (1 + ratio)
    step = 128
    for start in range(0, len(n), step):
        stop = min(start + step, len(n))
        band = int(np.searchsorted(n, n[stop - 1] / ratio + 1, "right"))
        words = _folded(bits[start:band])
        differ = np.zeros((stop - start, band - start), np.int64)
        for w in range(words.shape[1]):
            differ += np.bitwise_count(words[: stop - start, None, w] ^ words[None, :, w])
        most = share * (n[start:stop, None] + n[None, start:band]) + 1e-6
        fit = (differ <= most) & (n[start:stop, None] >= ratio * n[None, start:band] - 1e-6)
        fit &= np.arange(start, stop)[:, None] < np.arange(start, band)[None, :]
        fit &= label[start:stop, None] != label[None, start:band]
        fit &= (side[start:stop, None] != side[None, start:band]) | (side[start:stop, None] == 0)
        i, j = np.nonzero(fit)
        if len(i):
            yield i + start, j + start, differ[i, j] / (n[i + start] + n[j + start])


def likeliest_forest(count: int, i: np.ndarray, j: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Positions of the pairs that span every group of connected rows with the least distances."""
    root = np.arange(count)
    kept = []
    while len(i):
        a, b = root[i], root[j]
        apart = np.flatnonzero(a != b)
        if not len(apart):
            break
        # Every group takes its nearest pair to another group; ties go to the first pair.
        order = apart[np.lexsort((apart, distance[apart]))]
        groups = np.concatenate([a[order], b[order]])
        rank = np.concatenate([np.arange(len(order))] * 2)
        by_rank = np.argsort(rank, kind="stable")
        _, first = np.unique(groups[by_rank], return_index=True)
        chosen = np.unique(order[rank[by_rank][first]])
        kept.append(chosen)
        while True:
            low = np.minimum(root[i[chosen]], root[j[chosen]])
            new = root.copy()
            np.minimum.at(new, root[i[chosen]], low)
            np.minimum.at(new, root[j[chosen]], low)
            new = new[new[root]]
            if np.array_equal(new, root):
                break
            root = new
    return np.unique(np.concatenate(kept)) if kept else np.zeros(0, np.int64)


def _candidates(blocks: DataFrame, forest: bool) -> DataFrame:
    """Distinct pairs ``a < b`` of set keys that the bitmaps leave possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, ["part"]):
            if len(rows) < 2:
                continue
            keys, n, side, label = (rows.column(c).to_numpy() for c in ("key", "n", "side", "label"))
            found = possible_pairs(n, rows.column("bits").to_pylist(), side, label)
            if forest:
                held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
                for part in found:
                    held = [np.concatenate(x) for x in zip(held, part)]
                    if len(held[0]) > 8 * len(rows):
                        keep = likeliest_forest(len(rows), *held)
                        held = [x[keep] for x in held]
                keep = likeliest_forest(len(rows), *held)
                found = [[x[keep] for x in held]]
            for i, j, _ in found:
                pair = np.minimum(keys[i], keys[j]), np.maximum(keys[i], keys[j])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in pair], names=["a", "b"])

    ordered = blocks.repartition("part").sortWithinPartitions("part", "n", "key")
    return ordered.select("part", "key", "side", "n", "bits", "label").mapInArrow(run, "a long, b long").distinct()


def _arrays(docs: DataFrame, profiles: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and the sorted shingle array of the sets in ``keys``, from one document each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            arrays = [s.tobytes() for s in shingle_sets(texts_of(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(arrays)], names=["key", "shingles"])

    rows = cut_lineage(profiles.groupBy("key").agg(F.min("row").alias("row")).join(keys, "key"))
    return docs.join(broadcast_if_small(rows), "row").select("key", "text").mapInArrow(run, "key long, shingles binary")


def _confirmed(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """The pairs whose exact intersection is large enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    # Pairs are short and arrays long: where pairs are few, an array moves only to meet the other one of its pair.
    pairs = broadcast_if_small(cut_lineage(pairs))
    x = arrays.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    y = arrays.select(F.col("key").alias("b"), F.col("shingles").alias("y")).join(pairs.select("b"), "b", "left_semi")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable by links) and ``group`` for each row.

    A null text, like one without words, has no shingles and links with nothing.  Repeated rows
    link with each other.  A row without ``doc_id`` names a group only if no member has one.  ``row``
    names the rows (see :func:`joins.row_name`).  Other columns are not read.
    """
    docs = docs.select(row_name(docs).alias("row"), "doc_id", "text")
    profiles = cut_lineage(_profiles(docs))
    signatures = profiles.where("n > 0").select("key", "n", "bits").dropDuplicates(["key"])
    tiles = _blocks(cut_lineage(_tiles(docs, _frequencies(docs))))
    tiles = cut_lineage(tiles.join(signatures, "key"))

    likely = cut_lineage(_candidates(tiles.withColumn("label", F.col("key")), forest=True))
    # A set with any possible partner is in the forest, so these are all the arrays ever needed.
    keys = likely.select(F.col("a").alias("key")).union(likely.select("b")).distinct()
    arrays = cut_lineage(_arrays(docs, profiles, keys))
    links = cut_lineage(_confirmed(likely, arrays))
    groups = connected_components(links)

    # Pairs inside one group need no look.  Tiles whose possible sets are all in one group drop out.
    label = F.coalesce("component", "key").alias("label")
    labels = cut_lineage(keys.join(groups.withColumnRenamed("node", "key"), "key", "left").select("key", label))
    labelled = tiles.join(broadcast_if_small(labels), "key")
    several = labelled.groupBy("part").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    # Known before the tiles are dealt out, so that only bitmaps still to be compared are.
    several = broadcast_if_small(cut_lineage(several.select("part")))
    rest = _candidates(labelled.join(several, "part"), forest=False).join(likely, ["a", "b"], "left_anti")
    links = links.union(_confirmed(rest, arrays))
    groups = connected_components(links).withColumnRenamed("node", "key")

    firsts = profiles.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    named = firsts.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_key = named.join(names, "component").select("key", F.col("component").alias("group"), "component_id")
    return profiles.join(by_key, "key", "left").select(
        "row",
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "group",
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest doc_id; columns unchanged.

    Rows without words stay.
    """
    grouped = near_duplicate_groups(docs).where(F.col("group").isNotNull())
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    stays = grouped.groupBy("group").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    dropped = grouped.join(stays, "group").where(F.col("row") != F.col("first.row"))
    return without_rows(docs, dropped)
