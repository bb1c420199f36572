"""Helpers the corpus operators share: intermediate tables, row sampling by key, graph components.

Intermediate results are written as Parquet under the session's shared checkpoint folder, so a lost
executor costs a re-read and never a recomputation of what came before. The files are removed when
the application ends.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir

c = F.col


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def key_remainder(key: str | Column, modulus: int) -> Column:
    """CRC-32 of the key's text modulo ``modulus``: a fold number that depends on the key alone."""
    return F.crc32((c(key) if isinstance(key, str) else key).cast("string").cast("binary")) % modulus


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to at most one per node without changing which nodes are connected.

    Every node is linked to the smallest node it reaches through the given links.
    """
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph given by its links.

    Returns ``node, component`` for every node that has a link to another node; ``component`` is the
    smallest node reachable. Nodes are re-linked to their smallest neighbour, alternating between the
    larger and the smaller neighbours, until every component is a star around its smallest node. The
    number of passes grows with the logarithm of the number of nodes. Neighbour lists are never
    gathered: each pass is a minimum per node and a join, so a node with very many links stays cheap.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    stars = stored(links.where(c(left) != c(right)).select(high.alias("high"), low.alias("low")).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before or not state[0]:
            return stars.select(c("high").alias("node"), c("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        before = state
        both = stars.select(c("high").alias("u"), c("low").alias("v")).union(stars.select("low", "high"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(c("v") > c("u")).join(least, "u").select(c("v").alias("high"), c("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").where(c("low") != c("m")).select(c("low").alias("high"), c("m").alias("low"))
        stars = stored(small.union(least.select("high", "m")).distinct(), "links")
