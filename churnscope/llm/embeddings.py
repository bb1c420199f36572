"""Near-duplicate vectors through a pivot permutation index.

Each vector is described by its nearest reference points (pivots), nearest first. Near copies see the pivots
in almost the same order, so they share several of the first ones. The inverted lists hold the vectors by
every group of pivots they have among their nearest, so meeting in a list means sharing that many pivots, and
only vectors that meet are compared, by their exact cosine. Every vector is indexed; only the pivots are a
sample. No two pivots are close to each other: pivots inside a large group of near copies would all be about
as near to each of its members, and their order would say nothing.

Equal vectors are merged before the search and counted with their number. Long lists are cut into tiles and
compared tile by tile, each pair of tiles in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, components, read_corpus, spanning_links, stored


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector``: vectors as bytes, without those that have no direction or no label."""
    rows = vectors.where(c(label_col).isNotNull() & c(vector_col).isNotNull()).select(
        c(id_col).cast("long").alias("id"), c(label_col).cast("string").alias("label"), c(vector_col).cast("array<double>").alias("vector")
    )

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            arrays = [np.asarray(v, np.float64) + 0.0 for v in batch["vector"]]
            good = [bool(len(v) and np.isfinite(v).all() and v.any()) for v in arrays]
            kept = batch[good][["id", "label"]]
            yield kept.assign(vector=[v.tobytes() for v, g in zip(arrays, good) if g])

    return rows.mapInPandas(check, "id long, label string, vector binary")


def _units(rows: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_pivots(distinct: DataFrame, n_pivots: int, apart: float) -> dict[int, np.ndarray]:
    """Up to ``n_pivots`` unit vectors by number of dimensions, every two with a cosine below ``apart``.

    Vectors are tried in the order of their hashes. Those too close to a chosen pivot are left out of the next
    sample, so a group of any size takes one pivot and the search ends when no other vector is left.
    """
    chosen: dict[int, np.ndarray] = {}

    def far(rows: list[bytes]) -> np.ndarray:
        reference = chosen.get(len(rows[0]) // 8)
        return np.ones(len(rows), bool) if reference is None else (_units(rows) @ reference.T).max(1) < apart

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                yield part[far(list(part["vector"]))]

    left = distinct.select("vector")
    while sum(map(len, chosen.values())) < n_pivots:
        sample = left.orderBy(F.xxhash64("vector"), "vector").limit(4 * n_pivots).collect()
        for vector in (bytes(r.vector) for r in sample):
            if sum(map(len, chosen.values())) < n_pivots and far([vector])[0]:
                size = len(vector) // 8
                chosen[size] = np.concatenate([chosen.get(size, np.empty((0, size))), _units([vector])])
        if len(sample) < 4 * n_pivots:
            break
        left = distinct.select("vector").mapInPandas(others, "vector binary")
    return chosen


def _posted(distinct: DataFrame, pivots: Broadcast, nearest: int, shared: int) -> DataFrame:
    """One row per vector and list: the list's pivots, and the vector's nearest pivots in ascending order."""

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                reference = pivots.value.get(size // 8)
                if reference is None:  # no pivot has this many dimensions: one common list
                    yield part.assign(pivots=[[]] * len(part), list="")
                    continue
                close = np.argsort(-(_units(list(part["vector"])) @ reference.T), axis=1, kind="stable")[:, :nearest]
                close = np.sort(close, axis=1)
                lists = [[" ".join(map(str, g)) for g in combinations(row, min(shared, len(row)))] for row in close.tolist()]
                yield part.assign(pivots=close.tolist(), list=lists).explode("list")

    return distinct.mapInPandas(post, "id long, label string, vector binary, copies long, pivots array<int>, list string")


def _compare(batches: Iterator[pd.DataFrame], min_cosine: float, shared: int) -> Iterator[pd.DataFrame]:
    """For each pair of tiles: how many linked vectors each vector has, and links that span them."""
    for batch in batches:
        for key, low, high, tiles, ids, vectors, copies, pivots in batch.itertuples(index=False):
            tiles, ids, copies = np.asarray(tiles), np.asarray(ids), np.asarray(copies)
            unit = _units(list(vectors))
            near = np.array([list(p) for p in pivots], np.int64).reshape(len(ids), -1)
            own = np.array([int(p) for p in key.split()], np.int64)
            left, right = np.nonzero(tiles == low)[0], np.nonzero(tiles == high)[0]
            i, j = np.nonzero(unit[left] @ unit[right].T >= min_cosine)
            i, j = left[i], right[j]
            once = i < j if low == high else np.ones(len(i), bool)
            i, j = i[once], j[once]
            if len(own):  # two vectors can meet in several lists: the first of them counts
                both = (near[i][:, :, None] == near[j][:, None, :]).any(2)
                rank = np.cumsum(both, axis=1)
                first = np.where(both & (rank <= shared), near[i], -1)
                first.sort(axis=1)
                once = (first[:, -len(own) :] == own).all(1)
                i, j = i[once], j[once]
            if not len(i):
                continue
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            a, b = spanning_links(ids[i], ids[j])
            target = dict(zip(a.tolist(), b.tolist()))
            at = np.nonzero(links)[0]
            yield pd.DataFrame({"id": ids[at], "links": links[at].astype(np.int64), "to": [target.get(x, x) for x in ids[at].tolist()]})


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    n_pivots: int = 128,
    pivots_apart: float = 0.9,
    nearest: int = 8,
    shared: int = 2,
    tile_rows: int = 1000,
) -> DataFrame:
    """``id_col, n_links, component_id``: links of each vector and the smallest id it reaches over links.

    Vectors link when their labels are equal and their cosine in double precision is at least ``min_cosine``.
    The index finds pairs that share ``shared`` of their ``nearest`` pivots; pivots are the ``n_pivots`` vectors
    with the smallest hash whose cosine to one another is below ``pivots_apart``. Vectors that are null, zero, or hold null or non-finite components, and those
    without a label, link with nothing. Repeated rows of one id count as separate vectors.
    """
    usable = stored(_usable(vectors, id_col, vector_col, label_col), "vectors")
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    pivots = choose_pivots(distinct, n_pivots, pivots_apart)
    posted = stored(_posted(distinct.select("id", "label", "vector", "copies"), vectors.sparkSession.sparkContext.broadcast(pivots), nearest, shared), "pivot-lists")

    lists = ["label", "list", F.length("vector").alias("size")]
    long_lists = posted.groupBy(*lists).agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("tiles")).where("tiles > 1")
    tiled = (
        posted.withColumn("size", F.length("vector"))
        .join(long_lists, ["label", "list", "size"], "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), c("tiles") - 1)))
    )
    pairs = (
        tiled.groupBy("label", "list", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .agg(F.collect_list(F.struct("tile", "id", "vector", "copies", "pivots")).alias("rows"))
        .where(F.size("rows") > 1)
        .select("list", "low", "high", "rows.tile", "rows.id", "rows.vector", "rows.copies", "rows.pivots")
    )
    found = stored(pairs.mapInPandas(lambda batches: _compare(batches, min_cosine, shared), "id long, links long, to long"), "vector-links")
    groups = components(found, "id", "to")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    merged = (
        distinct.join(counts, "id", "left")
        .join(groups, distinct.id == groups.node, "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + c("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = usable.join(merged, ["label", "vector"]).groupBy("id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = vectors.select(c(id_col).cast("long").alias("id"))
    return every.join(linked, "id", "left").select(
        c("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its links, its group, and whether it is the one its group keeps."""
    found = near_duplicates(read_corpus(spark, data_dir, "embeddings"))
    return found.withColumn("kept", c("vec_id") == c("component_id"))
