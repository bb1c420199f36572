"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's fingerprint has one bit per hash bit, set when more than half of its word shingles have
it set. Documents whose fingerprints differ in few bits are near copies. All fingerprints are compared
exactly, in tiles: a tile holds fingerprints with the same number of set bits in each quarter, and two
tiles are compared only if those counts differ by no more than the allowed distance in sum, since the
distance of two fingerprints is never below that sum. Equal fingerprints are merged first and a tile
pair reports at most one link per fingerprint, so large groups of copies cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, components, read_corpus, spanning_links, stored

QUARTERS = 4
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and shingles count as often as
    they occur. A text with fewer words than a shingle is a single shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[i:j], 42) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Column with the fingerprint of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def near_pairs(a: np.ndarray, b: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all fingerprints that differ in at most ``max_distance`` bits."""
    a, b = a.astype(np.int64).view(np.uint64), b.astype(np.int64).view(np.uint64)  # bits of signed values count by magnitude
    return np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_distance)


def _tiles(prints: DataFrame, tile_rows: int) -> DataFrame:
    """One row per tile: ``cell`` (set bits per quarter), ``tile``, and arrays of fingerprints and documents."""
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(QUARTERS)]
    cells = prints.withColumn("cell", F.array(*[q.cast("int") for q in quarter]))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("tiles"))
    return (
        cells.join(F.broadcast(sizes), "cell")  # at most 17^4 rows
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .groupBy("cell", "tile")
        .agg(F.collect_list(F.struct("fingerprint", "document")).alias("rows"))
        .select("cell", "tile", c("rows.fingerprint").alias("prints"), c("rows.document").alias("documents"))
    )


def _links(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Links between documents of all tile pairs whose bit counts allow the distance."""
    steps = [d for d in product(range(-max_distance, max_distance + 1), repeat=QUARTERS) if sum(map(abs, d)) <= max_distance]
    forward = F.array(*[F.array(*map(F.lit, d)) for d in steps if d >= (0,) * QUARTERS])
    right = tiles.select(*[c(x).alias(f"{x}_2") for x in tiles.columns])
    last = tiles.groupBy(c("cell").alias("cell_2")).agg(F.max("tile").alias("last"))
    # Each pair of tiles is a key of its own, so the tiles of a very full cell meet in many tasks.
    pairs = (
        tiles.select("cell", "tile", F.explode(forward).alias("step"))
        .withColumn("cell_2", F.zip_with("cell", "step", lambda x, d: x + d))
        .join(F.broadcast(last), "cell_2")  # at most 17^4 rows
        .withColumn("tile_2", F.explode(F.sequence(F.when(c("cell") == c("cell_2"), c("tile")).otherwise(0), c("last"))))
        .join(tiles, ["cell", "tile"])
        .join(right, ["cell_2", "tile_2"])
        .select("prints", "documents", "prints_2", "documents_2")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for a, ids, b, ids_2 in batch.itertuples(index=False):
                i, j = near_pairs(np.asarray(a), np.asarray(b), max_distance)
                left, right = np.asarray(ids)[i], np.asarray(ids_2)[j]
                apart = left != right
                if apart.any():
                    found.append(spanning_links(left[apart], right[apart]))
            yield pd.DataFrame({"left": np.concatenate([f[0] for f in found]), "right": np.concatenate([f[1] for f in found])})

    return pairs.mapInPandas(compare, "left long, right long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2048,
) -> DataFrame:
    """``id_col, fingerprint, component_id``: each document with its group of near copies.

    Documents link when their fingerprints differ in at most ``max_distance`` bits; ``component_id`` is
    the smallest id reachable over links, so a document without near copies carries its own id. Null,
    empty and blank texts have fingerprint 0 and link like any other. Repeated rows are returned as
    often as they occur; rows with a null id keep a null or foreign ``component_id`` and link nothing.
    Only the two named columns are read, so other columns cannot clash. Ids must be integers.
    """
    prints = stored(docs.select(c(id_col).cast("long").alias("document"), fingerprint(c(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    first = stored(prints.where("document is not null").groupBy("fingerprint").agg(F.min("document").alias("document")), "distinct-fingerprints")
    groups = components(_links(stored(_tiles(first, tile_rows), "tiles"), max_distance), "left", "right")
    of_print = (
        first.join(groups, first.document == groups.node, "left")
        .select("fingerprint", F.coalesce("component", "document").alias("component_id"))
    )
    return prints.join(of_print, "fingerprint", "left").select(c("document").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id; columns unchanged."""
    found = near_duplicates(docs, id_col, text_col, **options)
    extra = found.where(c(id_col) != c("component_id")).select(c(id_col).alias("_extra_id")).distinct()
    return docs.join(extra, docs[id_col] == c("_extra_id"), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
