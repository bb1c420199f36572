"""Written tables that survive a kill: a new version is written beside the old one and then switched on.

A table folder has two slots for its rows, and one small marker file whose name says which slot is current. A
job writes the slot that is not current and renames the marker at the end. Killed before that, it leaves the old
table; killed after it, the new one. The next version overwrites the older slot, so at most two versions take up
space, and a job can replace a table that it reads. Readers of the version before the current one are not
disturbed. One job may write a table at a time.

Large tables with a key are cut into buckets that each have two slots, so a small change rewrites a small part.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.session import checkpoint_dir

c = F.col

_MARKER = re.compile(r"_version-(\d+)-([-ab]+)(?:\.(\w+))?")
_OTHER = {"a": "b", "b": "a", "-": "a"}
# The marker's name holds one letter for each bucket, and file names end at 255 characters.
MOST_BUCKETS = 192


def file_at(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system and the path object of ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def state_of_files(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of the files in ``paths``; other data give another digest."""
    state = []
    for path in paths:
        files, location = file_at(spark, path)
        state.append(sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files.listStatus(location)))
    return hashlib.md5(repr(state).encode()).hexdigest()


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder until the application ends, and read back.

    It cuts the plan, survives lost executors, and has a known size: joins broadcast it only while it is small.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    files, location = file_at(spark, path)
    files.deleteOnExit(location)
    return spark.read.schema(df.schema).parquet(path)


def _newest_marker(spark: SparkSession, path: str) -> re.Match | None:
    files, location = file_at(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(location)] if files.exists(location) else []
    return max(filter(None, map(_MARKER.fullmatch, names)), key=lambda m: int(m[1]), default=None)


def _switch(spark: SparkSession, path: str, slots: str, source: str) -> None:
    before = _newest_marker(spark, path)
    name = f"_version-{int(before[1]) + 1 if before else 1:08d}-{slots}" + (f".{source}" if source else "")
    files, marker = file_at(spark, f"{path}/{name}")
    if before is None:
        files.create(marker, False).close()
    elif not files.rename(file_at(spark, f"{path}/{before[0]}")[1], marker):
        raise OSError(f"could not switch {path} to its new version")


def source_of(spark: SparkSession, path: str) -> str | None:
    """What the current version was written with as ``source``; None if there is no version."""
    marker = _newest_marker(spark, path)
    return (marker[3] or "") if marker else None


def store(df: DataFrame, path: str, *partition_by: str, source: str = "") -> DataFrame:
    """Replace the table at ``path`` by ``df`` and return it as written."""
    spark = df.sparkSession
    before = _newest_marker(spark, path)
    slot = _OTHER[before[2]] if before else "a"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{slot}")
    _switch(spark, path, slot, source)
    return spark.read.schema(df.schema).parquet(f"{path}/{slot}").select(*df.columns)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``; None if there is none."""
    marker = _newest_marker(spark, path)
    return spark.read.parquet(f"{path}/{marker[2]}") if marker else None


def bucket_of(key: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def buckets_in(df: DataFrame, key: str, buckets: int) -> set[int]:
    """The buckets that rows of ``df`` fall into, at most ``buckets`` numbers."""
    return {r.bucket for r in df.select(bucket_of(key, buckets).alias("bucket")).distinct().collect()}


def store_buckets(df: DataFrame, path: str, key: str, buckets: int, touched: set[int], source: str = "", fresh: bool = False) -> None:
    """Replace the ``touched`` buckets of the table at ``path`` by ``df``, which must hold rows for each of them.

    The other buckets stay as they are; with ``fresh`` they become empty.
    """
    if buckets > MOST_BUCKETS:
        raise ValueError(f"a table has at most {MOST_BUCKETS} buckets")
    spark = df.sparkSession
    before = _newest_marker(spark, path)
    slots = before[2] if before else "-" * buckets
    following = F.array(*[F.lit(_OTHER[s]) for s in slots])
    placed = df.withColumn("bucket", bucket_of(key, buckets)).withColumn("slot", F.get(following, c("bucket")))
    (
        placed.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "slot")
        .parquet(path)
    )
    now = "".join(_OTHER[s] if k in touched else "-" if fresh else s for k, s in enumerate(slots))
    _switch(spark, path, now, source)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, only: set[int] | None = None) -> DataFrame | None:
    """The current rows of a bucketed table, of all buckets or of those in ``only``; None if there is no table."""
    marker = _newest_marker(spark, path)
    if marker is None:
        return None
    parts = [f"{path}/bucket={k}/slot={s}" for k, s in enumerate(marker[2]) if s != "-" and (only is None or k in only)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
