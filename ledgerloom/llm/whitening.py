"""Whitening: vectors turned and scaled so that their leading components are uncorrelated, with variance one.

Components are rounded to integers, so the scatter of the distinct vectors is
an exact integer matrix, whatever the order of summation.  Its eigenvalues are
the roots of its characteristic polynomial (see ``characteristic``), whose
residues modulo each prime are separate tasks.  Every vector is then projected
on the eigenvectors.  Spark sums and projects the vectors; only the scatter, of
one number per pair of dimensions, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.characteristic import coefficient_bound, combine, eigenvectors, largest_roots, polynomials, primes_below
from ledgerloom.sources.scratch import Scratch

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
PRIMES_PER_TASK = 16

# Products of two components of up to this size, summed over a batch, fit 64-bit integers.
LARGEST = 1 << 22


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of products of dimensions ``a <= b``; dimension 0 is a one, so its sums are the count and the sums."""
    total = None
    for batch in batches:
        if len(batch):
            ones = np.ones((len(batch), 1), np.int64)
            whole = np.hstack([ones, _matrix(batch.column("whole")) - OFFSET])
            sums = (whole.T @ whole).astype(object)
            total = sums if total is None else total + sums
    if total is not None:
        a, b = np.triu_indices(len(total))
        digits = [str(value) for value in total[a, b]]
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "total": pa.array(digits)})


def _scatter(distinct: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and scatter of the vectors: ``count`` squared times their covariance."""
    sums = distinct.mapInArrow(_moments, "a long, b long, total string")
    sums = sums.groupBy("a", "b").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    products = np.zeros((width + 1, width + 1), object)
    for a, b, total in sums.collect():
        products[a, b] = products[b, a] = int(total)
    count, offsets = products[0, 0], products[0, 1:]
    return count, offsets + count * OFFSET, count * products[1:, 1:] - np.outer(offsets, offsets)


def _polynomial(spark: SparkSession, matrix: np.ndarray, trace: int) -> list[int]:
    """Characteristic polynomial of ``matrix``, each task working modulo some of the primes."""
    primes = primes_below(1 << 31, 2 * coefficient_bound(trace, len(matrix)))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.column("prime").to_pylist()
            for start in range(0, len(some), PRIMES_PER_TASK):
                part = some[start : start + PRIMES_PER_TASK]
                rows = polynomials(matrix, part).tolist()
                yield pa.RecordBatch.from_pydict({"prime": part, "residues": pa.array(rows, pa.list_(pa.int64()))})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    table = spark.createDataFrame([(prime,) for prime in primes], "prime long").repartition(tasks)
    found = table.mapInArrow(residues, "prime long, residues array<long>").collect()
    return combine(np.array([row["residues"] for row in found]), [row["prime"] for row in found])


def _project(vectors: np.ndarray, count: int, sums: np.ndarray, values: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Integers ``count * x - sums``, and the whitened components of ``x``."""
    centred = vectors.astype(object) * count - sums if count * LARGEST >= 1 << 60 else vectors * count - sums.astype(np.int64)
    # The eigenvalues are those of the scatter, count squared times the covariance, which takes the count out again.
    return centred, centred.astype(float) @ axes / np.sqrt(values)


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The leading whitened components of every vector.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components are rounded down
    to whole ``1 / scale``; each distinct vector counts once in the statistics.
    Returns for each row and component, numbered from 1 by falling variance:
    ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean times ``n`` squared, exact; NULL beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest error of the whitened covariance, over all).

    There are at most as many components as directions in which the vectors
    differ, so none for less than two distinct ones.  Repeated rows each
    return theirs.  Left out are vectors that are NULL, hold a NULL, NaN,
    infinite or huge component (its scaled size over 2**22), or don't have as many
    components as the vector with the smallest ``vec_id``.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    kept = vectors.where(usable & (F.size("embedding") > 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    if first is None:
        return spark.createDataFrame([], schema)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + OFFSET).alias("whole")
    kept = kept.where(F.size("embedding") == first[0]).select(F.col("vec_id").cast("long"), whole)

    distinct = scratch.save(kept.select("whole").distinct(), "distinct")
    count, sums, scatter = _scatter(distinct, first[0])
    trace = int(np.trace(scatter))
    if not trace:
        return spark.createDataFrame([], schema)
    roots = largest_roots(_polynomial(spark, scatter, trace), components, trace)
    values, axes = eigenvectors(scatter, roots)
    values, axes = values[:components], axes[:, :components]

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            _, whitened = _project(_matrix(batch.column("whole")), count, sums, values, axes)
            total += whitened.T @ whitened
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"a": a.ravel(), "b": b.ravel(), "total": total.ravel()})

    products = distinct.mapInArrow(covariance, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    identity_error = max(abs(total / count - (a == b)) for a, b, total in products.collect())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(values)
        for batch in batches:
            centred, whitened = _project(_matrix(batch.column("whole")), count, sums, values, axes)
            most = int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1]
            squares = centred if most < 1 << 63 else centred.astype(object)
            deviation = [value if value < 1 << 63 else None for value in (squares**2).sum(axis=1).tolist()]
            at = pa.array(np.repeat(np.arange(len(batch)), width))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(at),
                "component": np.tile(np.arange(1, width + 1, dtype=np.int32), len(batch)),
                "n": np.full(len(at), count, np.int64),
                "deviation": pa.array(deviation, pa.int64()).take(at),
                "whitened": whitened.ravel(),
                "explained": np.tile(values / trace, len(batch)),
                "identity_error": np.full(len(at), identity_error),
            })

    return kept.mapInArrow(rows, schema)
