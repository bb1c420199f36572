"""Whitening of embedding vectors by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it. A block of directions is sent
through the data again and again, as centred X'X Q: every pass is one job whose result is as small as the block.
The passes follow the Chebyshev recurrence, a polynomial that stays small on the unwanted part of the spectrum
and grows fast above it. QR makes the directions orthonormal again, and the Rayleigh-Ritz step turns them to
the best eigenvectors they span. This repeats until the residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, read_corpus
from churnscope.llm.vector_blocks import finite_vectors, matrices, packed, total

# A component keeps 1/1024 of a unit and is moved above zero.
STEPS = 1024
SHIFT = 100_000
# Larger components would not leave room for exact sums.
LARGEST = 1 << 40
# The directions' growth in one filter stays below this, so that the strongest one does not drown the others.
MOST_GROWTH = 1e8


@dataclass
class Spectrum:
    """Leading eigenvectors (columns) and eigenvalues of the covariance of ``n`` vectors with component sums ``sums``."""

    n: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    directions: np.ndarray
    identity_error: float = 0.0

    @property
    def projection(self) -> np.ndarray:
        return self.directions / np.sqrt(self.values)


def leading_eigenvectors(
    covariance: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, spare: int, tolerance: float, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``covariance(Q)`` multiplies a block of directions. The block has ``spare`` directions more than wanted and
    grows while the residuals do not shrink, at most to ``dims``, where the Rayleigh-Ritz step alone is exact.
    """
    rng = np.random.default_rng(seed)
    q = np.linalg.qr(rng.standard_normal((dims, min(dims, wanted + spare))))[0]
    best, stuck = math.inf, 0
    while True:
        product = covariance(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        top = max(values[0], 0.0)
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max()
        if residual <= tolerance * top or q.shape[1] == dims:
            return values[:wanted], q[:, :wanted]
        stuck = 0 if residual < best / 2 else stuck + 1
        best = min(best, residual)
        if stuck == 5:
            more = rng.standard_normal((dims, min(dims, 2 * q.shape[1]) - q.shape[1]))
            q, best, stuck = np.linalg.qr(np.hstack([q, more]))[0], math.inf, 0
            continue
        # The unwanted part of the spectrum lies between 0 and the smallest value of the block.
        middle = max(values[-1], 1e-3 * top) / 2
        degree = min(12, max(2, int(math.acosh(MOST_GROWTH) / math.acosh(max(top / middle - 1, 1 + 1e-9)))))
        first = scale = middle / (top - middle)
        before, q = q, (product - middle * q) * (scale / middle)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, q = q, (covariance(q) - middle * q) * (2 * following / middle) - before * (scale * following)
            scale = following
        q = np.linalg.qr(q / np.linalg.norm(q, axis=0))[0]


def fit(finite: DataFrame, wanted: int = 8, spare: int = 24, tolerance: float = 1e-13) -> Spectrum | None:
    """The leading eigenvectors of all vectors' covariance; None without vectors.

    Eigenvalues that vanish against the largest one are left out, as there is no scale to whiten them by.
    """
    blocks = packed(finite, STEPS, LARGEST).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = total(blocks, lambda x: np.append((x + SHIFT).sum(0), len(x)))
        if counted is None or len(counted) == 1:
            return None
        n, sums = int(counted[-1]), counted[:-1]
        mean = sums / n - SHIFT
        variance = float(total(blocks, lambda x: np.square(x - mean).sum())) / n

        def covariance(q: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ q)

            return total(blocks, part) / n

        values, directions = leading_eigenvectors(covariance, len(sums), min(wanted, len(sums)), spare, tolerance)
        kept = values > 1e-12 * max(values[0], 1e-300)
        found = Spectrum(n, sums, variance, values[kept], directions[:, kept])
        if kept.any():
            projection = found.projection

            def spread(x: np.ndarray) -> np.ndarray:
                white = (x - mean) @ projection
                return white.T @ white

            found.identity_error = float(np.abs(total(blocks, spread) / n - np.eye(kept.sum())).max())
        return found
    finally:
        blocks.unpersist()


def usual_length(finite: DataFrame) -> int:
    """The number of components that most vectors have; the larger one on a tie."""
    row = finite.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", wanted: int = 8) -> tuple[DataFrame, Spectrum | None]:
    """``id_col, deviation, whitened`` of every vector, and the spectrum behind them.

    ``whitened`` holds up to ``wanted`` coordinates of unit variance that are not correlated. ``deviation`` is the
    exact squared distance from the mean, times the square of the number of vectors.
    Vectors that are null, or hold null or non-finite components, are left out, and so are vectors of an unusual
    length. Repeated rows count as often as they occur. A table without vectors gives no rows. All vectors equal
    give empty ``whitened`` lists.
    """
    finite = finite_vectors(vectors, id_col, vector_col)
    finite = finite.where(F.size("vector") == usual_length(finite))
    spectrum = fit(finite, wanted)
    schema = "id long, high long, middle long, low long, whitened array<double>"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = spectrum.sums / spectrum.n - SHIFT, spectrum.projection
        for ids, x in matrices(batches, STEPS, LARGEST):
            off = spectrum.n * (x + SHIFT) - spectrum.sums
            high, low = off >> 24, off & 0xFFFFFF  # their products add up in a long
            white = pd.Series(list((x - mean) @ projection))
            parts = {"high": np.square(high).sum(1), "middle": (high * low).sum(1), "low": np.square(low).sum(1)}
            yield pa.RecordBatch.from_pydict({"id": ids, **parts, "whitened": pa.array(white, pa.list_(pa.float64()))})

    if spectrum is None:
        rows = finite.sparkSession.createDataFrame([], schema)
    else:
        rows = finite.mapInArrow(project, schema)
    exact = F.expr("CAST(high AS DECIMAL(38, 0)) * 281474976710656 + CAST(middle AS DECIMAL(38, 0)) * 33554432 + low")
    return rows.select(c("id").alias(id_col), exact.cast("decimal(38,0)").alias("deviation"), "whitened"), spectrum


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vector and component of the whitened embeddings, strongest component first.

    ``deviation`` is null where it outgrows a long, which takes some millions of vectors.
    """
    rows, spectrum = whitened(read_corpus(spark, data_dir, "embeddings"))
    explained = (spectrum.values / spectrum.variance).tolist() if spectrum and len(spectrum.values) else [0.0]
    shares = F.array(*map(F.lit, explained))
    return rows.select("vec_id", c("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (c("at") + 1).alias("component"),
        F.lit(spectrum.n if spectrum else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, c("at")).alias("explained"),
        F.lit(spectrum.identity_error if spectrum else 0.0).alias("identity_error"),
    )
