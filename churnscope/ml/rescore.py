"""Scoring changed customers with the stored models and upserting the scores.

The customers are those whose winning change in the feed is an upsert; their record is that change,
with the plan matched to the catalogue as in the snapshot. Features use the category codes of the
training run, extended for values training never saw, and the stored pipelines score them unchanged:
nothing is refitted. The new scores replace the customers' rows in the table of current scores (or add
rows for new customers), which starts as a copy of the training run's scored table. That table itself
stays as it is, so reports on the models do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.ml import models as m
from churnscope.ml.features import extend_codes, materialised_codes, with_features
from churnscope.ml.training import Trained
from churnscope.sources.catalog import with_catalog_plan
from churnscope.sources.changes import latest_changes
from churnscope.sources.stored import read_stored, store
from churnscope.sources.tables import RECORD_COLUMNS

c = F.col

RESCORED_COLUMNS = ["customer_id", "last_change_seq", "plan", "churned", "churn_score", "upsell_score"]


def changed_records(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Winning upsert records, one per customer, with ``last_change_seq`` and the catalogue plan name."""
    upserts = latest_changes(changes).filter(c("op") == "upsert")
    matched = with_catalog_plan(upserts, catalog, how="left")
    return matched.select(
        "customer_id",
        c("change_seq").alias("last_change_seq"),
        *[F.coalesce(c("_catalog_plan"), c("plan")).alias("plan") if n == "plan" else c(n) for n in RECORD_COLUMNS],
    )


def rescore(spark: SparkSession, run: Trained, changes: DataFrame, catalog: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Scores of the changed customers, with every model column the scored table keeps."""
    records = changed_records(changes, catalog)
    codes = materialised_codes(extend_codes(run.codes(spark), records))
    return m.score(run.models(), with_features(records, catalog, codes), params)


def current_scores(spark: SparkSession, run: Trained) -> DataFrame:
    """The latest score of every customer: as trained, with all rescored customers since."""
    current = read_stored(spark, run.current_scores_path)
    return run.scored(spark) if current is None else current


def upsert_scores(spark: SparkSession, run: Trained, rescored: DataFrame) -> None:
    """Replace or add the rescored customers' rows in the table of current scores."""
    current = current_scores(spark, run)
    previous_split = current.select("customer_id", c("is_test").alias("_was_test"))
    fresh = (
        rescored.join(previous_split, on="customer_id", how="left")
        .withColumn("is_test", F.coalesce(c("_was_test"), F.lit(False)))
        .select(*current.columns)
    )
    kept = current.join(rescored.select("customer_id"), on="customer_id", how="left_anti")
    store(kept.unionByName(fresh), run.current_scores_path)


def rescore_changed_customers(
    spark: SparkSession, run: Trained, changes: DataFrame, catalog: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """Score the changed customers with the stored models, upsert them and return their scores."""
    rescored = store(rescore(spark, run, changes, catalog, params), f"{run.folder}/rescored_customers")
    upsert_scores(spark, run, rescored)
    return rescored.select(*RESCORED_COLUMNS)
