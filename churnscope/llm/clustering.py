"""Clustering of vectors around centroids, skipping distances by norm-of-sum bounds.

Every vector remembers its squared distance to each centroid together with the round in which it was measured.
As the positions of all centroids in all rounds are kept, a remembered distance stays useful: it can be off by at
most the length of the centroid's total way since that round. That length is shorter than the sum of the steps of
the rounds between, which grows even when a centroid moves to and fro. Only centroids whose bound does not rule
them out are measured again, exactly. The result is that of comparing every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, read_corpus
from churnscope.llm.vector_blocks import finite_vectors, packed, unpacked

# A component counts in steps of 1/64.
STEPS = 64
# Keeps squared distances of up to some thousand components in a long.
LARGEST = 1 << 24
# Bounds are rounded, so a centroid is only skipped when it is farther by more than this share.
SLACK = 1e-9

STATE = "ids binary, vectors binary, cluster binary, squared binary, measured binary"


def starting_centroids(finite: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors with the ``k`` smallest SHA-256 hashes of ``seed:id``, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), c("id").cast("string")), 256)
    first = finite.orderBy(order, "vector").limit(k).collect()
    return np.array([np.floor(STEPS * np.array(r.vector)) for r in first], np.int64)


def assign(x: np.ndarray, cluster: np.ndarray, squared: np.ndarray, measured: np.ndarray, history: np.ndarray) -> None:
    """Bring ``cluster`` up to date for the last round of ``history`` (rounds x centroids x components).

    ``squared`` and ``measured`` hold each vector's squared distances and the rounds they are from; both are
    updated where a distance is measured again. The distance to a vector's own centroid is always current.
    """
    now = len(history) - 1
    moved = np.sqrt(np.square(history[now] - history).sum(2).astype(np.float64))  # since each round, by centroid
    rows = np.arange(len(x))

    def measure(at: np.ndarray, j: np.ndarray) -> None:
        squared[at, j] = np.square(x[at] - history[now][j]).sum(1)
        measured[at, j] = now

    stale = rows[(moved[measured[rows, cluster], cluster] > 0)]
    measure(stale, cluster[stale])
    measured[rows, cluster] = now
    own = np.sqrt(squared[rows, cluster].astype(np.float64))
    for j in range(history.shape[1]):
        least = np.sqrt(squared[:, j].astype(np.float64)) - moved[measured[:, j], j]
        near = (least <= own * (1 + SLACK) + SLACK) & (cluster != j)
        measure(rows[near], np.full(near.sum(), j))
        exact = near | (cluster == j)
        squared_now = np.where(exact, squared[:, j], np.iinfo(np.int64).max)
        current = squared[rows, cluster]
        better = (squared_now < current) | ((squared_now == current) & (j < cluster))
        cluster[better] = j
        own[better] = np.sqrt(squared_now[better].astype(np.float64))


def _first_state(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def measure_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors in zip(batch["ids"], batch["vectors"]):
                x = unpacked(ids, vectors)[1]
                squared = np.stack([np.square(x - centre).sum(1) for centre in centroids], 1)
                yield _state(ids, vectors, squared.argmin(1), squared, np.zeros(squared.shape, np.int32))

    return blocks.mapInPandas(measure_all, STATE)


def _state(ids: bytes, vectors: bytes, cluster: np.ndarray, squared: np.ndarray, measured: np.ndarray) -> pd.DataFrame:
    arrays = {"cluster": cluster.astype(np.int64), "squared": squared, "measured": measured}
    return pd.DataFrame({"ids": [ids], "vectors": [vectors]} | {name: [a.tobytes()] for name, a in arrays.items()})


def _next_state(state: DataFrame, history: np.ndarray) -> DataFrame:
    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                x = unpacked(row.ids, row.vectors)[1]
                cluster = np.frombuffer(row.cluster, np.int64).copy()
                squared = np.frombuffer(row.squared, np.int64).reshape(len(x), -1).copy()
                measured = np.frombuffer(row.measured, np.int32).reshape(len(x), -1).copy()
                assign(x, cluster, squared, measured, history)
                yield _state(row.ids, row.vectors, cluster, squared, measured)

    return state.mapInPandas(update, STATE)


def _moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: component by component the floor of the mean; empty ones stay."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                x, cluster = unpacked(row.ids, row.vectors)[1], np.frombuffer(row.cluster, np.int64)
                for j in np.unique(cluster):
                    mine = x[cluster == j]
                    found[j] += np.append(mine.sum(0), len(mine))
        at = np.nonzero(found[:, -1])[0]
        if len(at):
            yield pd.DataFrame({"cluster": at, "sums": list(found[at])})

    parts = state.mapInPandas(sums, "cluster long, sums array<long>").select("cluster", F.posexplode("sums"))
    moved = centroids.copy()
    cells = {(r.cluster, r.pos): r.total for r in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect()}
    for (cluster, at), value in cells.items():
        if at < centroids.shape[1]:
            moved[cluster, at] = value // cells[cluster, centroids.shape[1]]
    return moved


def clusters(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64, k: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """``id_col, cluster, distance`` of every vector, and the final centroids.

    ``distance`` is the exact squared distance to the centroid, in the steps in which components are counted. Of
    equally near centroids the one with the smallest number counts. Vectors that are null, have another length
    than ``dims``, or hold null or non-finite components are left out. Repeated rows count as often as they occur.
    Fewer vectors than ``k`` give as many centroids as there are vectors, none give no rows.

    Each round keeps its bounds in the cluster's memory and disks; a lost part is computed again from the table.
    """
    finite = finite_vectors(vectors, id_col, vector_col).where(F.size("vector") == dims)
    schema = "id long, cluster int, distance long"
    history = starting_centroids(finite, k, seed)[None]
    if not history.size:
        empty = finite.sparkSession.createDataFrame([], schema)
        return empty.withColumnRenamed("id", id_col), np.empty((0, dims), np.int64)
    state = _first_state(packed(finite, STEPS, LARGEST), history[0])
    kept = None
    for _ in range(rounds):
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        history = np.concatenate([history, _moved_centroids(state, history[-1])[None]])
        if kept is not None:
            kept.unpersist()
        kept, state = state, _next_state(state, history)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, cluster = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["cluster"], np.int64)
                squared = np.frombuffer(row["squared"], np.int64).reshape(len(ids), -1)
                yield pa.RecordBatch.from_pydict({"id": ids, "cluster": cluster.astype(np.int32), "distance": squared[np.arange(len(ids)), cluster]})

    return state.mapInArrow(unpack, schema).withColumnRenamed("id", id_col), history[-1]


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, the inertia of that cluster and of all, and the centroid's digest."""
    found, centroids = clusters(read_corpus(spark, data_dir, "embeddings"))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    texts = [",".join(map(str, centre)) for centre in centroids.tolist()]
    rows = [(r.cluster, r.cluster_inertia, sum(x.cluster_inertia for x in inertia), texts[r.cluster]) for r in inertia]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
