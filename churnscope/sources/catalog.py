"""The plan catalogue and the matching of exported plan names against it.

Exported plan values drift in case and surrounding spaces (' suite', 'SUITE'); the catalogue name is
the canonical one. Matching is an equi-join on the normalised key. The catalogue is a dimension of a
handful of rows; Catalyst broadcasts it because its size is below the broadcast threshold, and falls
back to a shuffle join by itself if a catalogue were ever that large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.tables import read_table


def plan_key(col: Column) -> Column:
    """Normalised plan key: surrounding spaces removed, case folded."""
    return F.lower(F.trim(col))


def read_plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan catalogue with columns (plan, ordinal, monthly_price)."""
    return read_table(spark, data_dir, "plan_catalog")


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """(plan_key, catalog_plan, list_price, ordinal) for the join."""
    return catalog.select(
        plan_key(F.col("plan")).alias("_plan_key"),
        F.col("plan").alias("_catalog_plan"),
        F.col("monthly_price").alias("_list_price"),
        F.col("ordinal").alias("_ordinal"),
    )


def with_catalog_plan(df: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the catalogue match of ``df.plan``.

    Adds ``_catalog_plan`` (null when unmatched in a left join), ``_list_price`` and ``_ordinal``.
    """
    keyed = df.withColumn("_plan_key", plan_key(F.col("plan")))
    return keyed.join(catalog_keys(catalog), on="_plan_key", how=how).drop("_plan_key")
