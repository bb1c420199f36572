"""Written tables: a failed write keeps the old version, and a job can replace a table that it reads."""

import os

import pytest
from pyspark.sql import functions as F

from churnscope.sources import changes
from churnscope.sources.stored import buckets_in, read_buckets, read_stored, source_of, store, store_buckets
from churnscope.sources.tables import struct_type


def ids(df):
    return sorted(r.id for r in df.collect())


def test_versions_replace_each_other(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_stored(spark, path) is None and source_of(spark, path) is None
    assert ids(store(spark.range(3), path, source="a1")) == [0, 1, 2]
    for _ in range(3):  # each version is made from the one before
        store(read_stored(spark, path).select((F.col("id") + 1).alias("id")), path, source="a2")
    assert ids(read_stored(spark, path)) == [3, 4, 5] and source_of(spark, path) == "a2"
    assert len([name for name in os.listdir(path) if not name.startswith(".")]) == 3  # two slots and the marker


def test_a_failed_write_keeps_the_old_version(spark, tmp_path):
    path = str(tmp_path / "table")
    store(spark.range(3), path)
    store(spark.range(4), path)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error("made to fail")).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store(broken, path)
    assert ids(read_stored(spark, path)) == [0, 1, 2, 3]
    assert ids(store(spark.range(2), path)) == [0, 1]


def test_only_touched_buckets_change(spark, tmp_path):
    path, schema = str(tmp_path / "table"), spark.range(1).schema
    store_buckets(spark.range(50), path, "id", 8, set(range(8)), fresh=True)
    some = spark.createDataFrame([(3,), (4,)], schema)
    touched = buckets_in(some, "id", 8)
    rest = ids(spark.range(50).where(~F.pmod(F.xxhash64("id"), F.lit(8)).isin(touched)))
    store_buckets(some, path, "id", 8, touched)
    assert ids(read_buckets(spark, path, schema)) == sorted([*rest, 3, 4])
    assert ids(read_buckets(spark, path, schema, touched)) == [3, 4]
    store_buckets(some, path, "id", 8, touched, fresh=True)
    assert ids(read_buckets(spark, path, schema)) == [3, 4]
    store_buckets(some.limit(0), path, "id", 8, set(), fresh=True)
    assert ids(read_buckets(spark, path, schema)) == []


def test_a_new_export_starts_the_customer_table_anew(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    spark.createDataFrame([], struct_type("snapshot_updates")).write.parquet(f"{data}/snapshot_updates.parquet")
    for first in (0, 5):
        export = spark.createDataFrame([], struct_type("account_snapshot"))
        export = spark.range(first, 8).select(F.col("id").cast("string").alias("customer_id")).unionByName(export, allowMissingColumns=True)
        export.write.mode("overwrite").parquet(f"{data}/account_snapshot.parquet")
        for _ in range(2):
            got = changes.snapshot_apply_updates(spark, data, out)
            assert sorted(r.customer_id for r in got.collect()) == [str(k) for k in range(first, 8)]
