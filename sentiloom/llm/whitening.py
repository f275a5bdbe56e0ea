"""Whitening of embeddings: the directions in which they vary most, each scaled to variance one.

Entries are first rounded down to 1/256, so sums are exact and equal vectors count once whatever their source.
Three passes over the distinct vectors give their sums, their covariance and, at the end, the covariance of what
was whitened, which shows how far from uncorrelated it is.  Tasks add up their own share of each; what reaches Spark's
driver is as large as the vectors are long, squared, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.contour_eigen import largest_eigenpairs
from sentiloom.session import fresh_run_dir

#: Steps per unit that entries are rounded down to.
STEPS = 256
COMPONENTS = 4
_ROWS = 4096


def rounded(embedding: str = "embedding") -> Column:
    """A vector's entries in whole steps; null if it is null, empty or holds a null, infinite or undefined entry."""
    entries = F.col(embedding).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * STEPS)))


@dataclass
class Whitening:
    """What a fit gives: ``n`` distinct vectors with their ``sums``, and the components by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float | None = None

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` projected on the components and scaled; undefined where a component has no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled = (x - self.sums / self.n) @ self.vectors.T / np.sqrt(self.variances)
        return np.where(self.variances > 0, scaled, np.nan)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum over dimensions of ``(n * x - sums) ** 2``; None where a long cannot hold it."""
        reach = self.n * float(np.abs(x).max(initial=0)) + float(np.abs(self.sums).max(initial=0))
        if reach**2 * x.shape[1] < 2**62:
            return ((self.n * x - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in exact]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in parts of bounded size, each with its column ``x`` as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _added_up(vectors: DataFrame, products, size: int) -> np.ndarray:
    """The sum over all rows of the matrices that ``products`` makes of blocks of rows, ``size`` rows each.

    Every task adds up its own; row by row, the tasks' sums then meet.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in _blocks(batches):
            total = total + products(x)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], names=["i", "part"])

    def whole(parts: pa.Table) -> pa.Table:
        total = sum(part.to_numpy() for part in map(pa.array, parts["part"].to_pylist()))
        return pa.table({"i": parts["i"][:1], "part": pa.array([total])})

    schema = "i int, part array<double>"
    rows = vectors.select("x").mapInArrow(partial, schema).groupBy("i").applyInArrow(whole, schema).collect()
    return np.array([r.part for r in sorted(rows)])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of the column ``x``, as :func:`rounded` gives them; None if there are none."""
    spark = vectors.sparkSession
    path = fresh_run_dir(spark, "whitening")
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for _, x in _blocks(batches):
            n, total = n + len(x), total + x.sum(axis=0)
        if n:
            # The number of rows goes along as the last entry.
            values = [*total.tolist(), n]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.int64())], names=["i", "part"])

    totals = distinct.mapInArrow(sums, "i int, part long").groupBy("i").agg(F.sum("part").alias("part")).orderBy("i").collect()
    if not totals:
        return None
    n, total = totals[-1].part, np.array([r.part for r in totals[:-1]], np.int64)
    mean = total / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _added_up(distinct, scatter, len(total)) / n
    variances, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
    # A component that only rounding errors give a variance has none.
    variances = np.where(variances > 1e-14 * np.trace(covariance), variances, 0.0)
    model = Whitening(n, total, variances, directions, float(np.trace(covariance)))
    defined = variances > 0
    if defined.any():

        def products(x: np.ndarray) -> np.ndarray:
            y = model.apply(x)[:, defined]
            return np.vstack([y.T @ y, y.sum(axis=0)])

        found = _added_up(distinct, products, int(defined.sum()) + 1) / n
        model.identity_error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(int(defined.sum()))).max())
    return model


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the whitened coordinate and how the fit was.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Columns: ``vec_id``; ``component`` from 1, by falling variance; ``n``, the distinct
    vectors of the fit; ``deviation``, the exact squared distance from their sum after scaling by ``n``; ``whitened``; ``explained``,
    the component's share of all variance; ``identity_error``, by how much the whitened covariance misses the identity at most.

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so are those whose length is not the
    most frequent one.  Repeated rows give repeated results.  Where a component has no variance, ``whitened`` is null.  An empty
    table gives no rows.
    """
    vectors = embeddings.select("vec_id", rounded().alias("x")).where(F.col("x").isNotNull())
    length = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if length is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("x") == length["length"])
    model = fit(vectors, components)
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.variances)
        explained = model.variances / model.total_variance if model.total_variance else np.zeros(k)
        for part, x in _blocks(batches):
            rows, size = np.repeat(np.arange(len(x)), k), len(x) * k
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vec_id").cast(pa.int64()).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                    pa.array(np.full(size, model.n), pa.int64()),
                    pa.array(model.deviations(x), pa.int64()).take(pa.array(rows)),
                    pa.array(model.apply(x).ravel(), pa.float64(), from_pandas=True),
                    pa.array(np.tile(explained, len(x)), pa.float64()),
                    pa.array([model.identity_error] * size, pa.float64()),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(run, schema)
