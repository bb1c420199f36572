"""Ordered computations that stay distributed when one group is huge.

Numbering rows within a group (and finding each row's successor) is normally a window partitioned by
the group, which puts a whole group in one task. If one customer holds a third of all rows that task
holds a third of the data. Here the order column is cut into fixed-width ranges: rows are numbered
inside each (group, range) window, whose size is bounded by the range width, and each range gets its
offset from a small per-range count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.sources.stored import scratch_table

c = F.col


def number_within_groups(df: DataFrame, key: str, order: str, range_width: int = 1 << 16) -> DataFrame:
    """Add ``seq`` (1-based position by ``order`` within ``key``) and ``next_order`` (the following row's order value).

    ``order`` must be an integer column whose values are unique within a group.
    """
    ranged = df.withColumn("_range", F.floor(c(order) / F.lit(range_width)))
    per_range = ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"))
    by_range = Window.partitionBy(key).orderBy("_range")
    offsets = per_range.select(
        key,
        "_range",
        F.coalesce(F.sum("_n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(by_range).alias("_next_first"),
    )
    inside = Window.partitionBy(key, "_range").orderBy(order)
    return (
        ranged.join(offsets, on=[key, "_range"])
        .withColumn("seq", c("_offset") + F.row_number().over(inside))
        .withColumn("next_order", F.coalesce(F.lead(order).over(inside), c("_next_first")))
        .drop("_range", "_offset", "_next_first")
    )


def number_by_text(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add ``name``: the 0-based position by ``order``, whose values are unique within ``key``, without gaps.

    Text cannot be cut into ranges by arithmetic. Instead the rows are sorted across all tasks and written, so each
    file holds one range. A row's position is its place in the file plus the rows of its key in the files before.
    """
    written = scratch_table(df.sort(key, order), "sorted").select("*", c("_metadata.file_name").alias("_file"), c("_metadata.row_index").alias("_row"))
    files = written.groupBy(key, "_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(key, "_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - c("_first")).alias("_offset"))
    return written.join(offsets, [key, "_file"]).withColumn(name, c("_row") + c("_offset")).drop("_file", "_row", "_offset")


def exact_quantiles(df: DataFrame, key: str, value: str, shares: dict[str, float], range_width: int) -> DataFrame:
    """``key`` and one column per entry of ``shares``: exact quantiles of the integer column ``value``.

    Of n values in order, the quantile is the one at position share * (n - 1), interpolated between its
    neighbours. Values are counted per range first; only the few ranges that hold a wanted position are ordered.
    """
    ranged = df.where(c(value).isNotNull()).select(key, value, F.floor(c(value) / F.lit(range_width)).alias("_range"))
    group = Window.partitionBy(key)
    ranges = (
        ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(group.orderBy("_range")) - c("_n"))
        .withColumn("_total", F.sum("_n").over(group))
    )
    places = []
    for name, share in shares.items():
        place = F.lit(share) * (c("_total") - 1)
        above = place - F.floor(place)
        for position, weight in ((F.floor(place), 1 - above), (F.floor(place) + 1, above)):
            places.append(F.struct(F.lit(name).alias("_name"), (position - c("_before")).alias("_position"), weight.alias("_weight")))
    wanted = ranges.select(key, "_range", "_n", F.inline(F.array(*places))).where("_weight > 0 AND _position >= 0 AND _position < _n").drop("_n")
    inside = Window.partitionBy(key, "_range").orderBy(value)
    values = (
        ranged.join(wanted.select(key, "_range").distinct(), [key, "_range"], "left_semi")
        .groupBy(key, "_range", value).agg(F.count(F.lit(1)).alias("_same"))
        .withColumn("_end", F.sum("_same").over(inside))
    )
    found = values.join(wanted, [key, "_range"]).where((c("_position") < c("_end")) & (c("_position") >= c("_end") - c("_same")))
    return found.groupBy(key).agg(*[F.sum(F.when(c("_name") == name, c("_weight") * c(value))).alias(name) for name in shares])
