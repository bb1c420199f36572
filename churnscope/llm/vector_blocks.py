"""Vectors packed in blocks, for operators that pass over all of them many times.

A block is one row that holds some megabytes of vectors as a matrix of whole numbers. A pass then costs one
matrix product per block, and only small sums leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.shared import c

BLOCK_BYTES = 1 << 22
BLOCKS = "ids binary, vectors binary"


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id long, vector array<double>``, without vectors that are null or hold a null, NaN or infinite component."""
    entries = vectors.select(c(id_col).cast("long").alias("id"), c(vector_col).cast("array<double>").alias("vector"))
    return entries.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def matrices(batches: Iterator[pa.RecordBatch], steps: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of some megabytes of rows at a time; each component becomes ``floor(steps * component)``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        scaled = np.floor(steps * batch.column("vector").flatten().to_numpy(zero_copy_only=False)).reshape(len(ids), -1)
        if scaled.size and np.abs(scaled).max() > limit:
            raise ValueError(f"a vector component times {steps} lies beyond {limit}, too far for exact sums")
        rows = max(1, BLOCK_BYTES // (8 * max(1, scaled.shape[1])))
        for start in range(0, len(ids), rows):
            yield ids[start : start + rows], scaled[start : start + rows].astype(np.int64)


def packed(finite: DataFrame, steps: int, limit: int) -> DataFrame:
    """Blocks of the vectors, which must all have the same number of components."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in matrices(batches, steps, limit):
            yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "vectors": [x.tobytes()]})

    return finite.mapInArrow(pack, BLOCKS)


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.int64).reshape(len(ids), -1)


def total(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], adders: int = 8) -> np.ndarray | None:
    """The sum over all blocks of ``of_block(vectors)``, an array of fixed shape; None if there is no block.

    Every task adds up its own blocks and ``adders`` tasks add up those sums, so the result that reaches the
    driver has the same size for any number of vectors.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            for ids, vectors in zip(batch["ids"], batch["vectors"]):
                part = of_block(unpacked(ids, vectors)[1])
                found = part if found is None else found + part
        if found is not None:
            yield pd.DataFrame({"kind": [found.dtype.str], "shape": [list(found.shape)], "sum": [found.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = None
        for batch in batches:
            rows = batch if rows is None else pd.concat([rows, batch])
            rows = pd.DataFrame({"kind": rows["kind"][:1], "shape": rows["shape"][:1], "sum": [sum(map(_array, rows.itertuples())).tobytes()]})
        if rows is not None:
            yield rows

    schema = "kind string, shape array<long>, sum binary"
    sums = blocks.mapInPandas(parts, schema).repartition(adders).mapInPandas(add, schema).collect()
    return sum(map(_array, sums)) if sums else None


def _array(row) -> np.ndarray:
    return np.frombuffer(row.sum, row.kind).reshape([int(n) for n in row.shape])
