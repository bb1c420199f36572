"""Drift of the churn scores between two scoring runs of one stored model, to tell when to train again.

The first run scored the customers as exported. The second scores them as they stand after the change feed, with the
same model and the same category codes, so a customer whose record did not change keeps the score. The scores of both
runs are kept in one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.ml import models as m
from churnscope.ml.features import extend_codes, materialised_codes, with_features
from churnscope.ml.training import Trained
from churnscope.sources.snapshot import clean_customers
from churnscope.sources.stored import store

c = F.col

SCORE_COLUMNS = ["customer_id", "plan", "churned", "churn_score"]


def score_again(spark: SparkSession, run: Trained, table: DataFrame, catalog: DataFrame) -> DataFrame:
    """Churn scores of a customer table by the stored model, for customers on a catalogue plan."""
    customers = clean_customers(table, catalog)
    codes = materialised_codes(extend_codes(run.codes(spark), customers))
    scored = m.probability(run.models().churn, with_features(customers, catalog, codes), "_probability_of_churn")
    return scored.withColumn("churn_score", m.score_of(c("_probability_of_churn"))).select(*SCORE_COLUMNS)


def drift_by_plan(scores: DataFrame, risk_score: float, tolerance: float) -> DataFrame:
    """Per plan the figures of run 1 and run 2 in ``scores`` and their shifts; ``retrain`` if a shift exceeds ``tolerance``."""

    def of(run: int, value: Column) -> Column:
        return F.when(c("run") == run, value)

    high = F.when(c("churn_score") > risk_score, 100.0).otherwise(0.0)
    figures = {f"customers_{n}": F.count(of(n, F.lit(1))) for n in (1, 2)}
    figures |= {f"mean_score_{n}": F.avg(of(n, c("churn_score"))) for n in (1, 2)}
    figures |= {f"high_share_{n}": F.avg(of(n, high)) for n in (1, 2)}
    shifts = {"mean_shift": c("mean_score_2") - c("mean_score_1"), "share_shift": c("high_share_2") - c("high_share_1")}
    plans = scores.groupBy("plan").agg(*[value.alias(name) for name, value in figures.items()]).withColumns(shifts)
    retrain = F.coalesce((F.abs("mean_shift") > tolerance), F.lit(False)) | F.coalesce(F.abs("share_shift") > tolerance, F.lit(False))
    return plans.select(
        "plan", "customers_1", "customers_2", "mean_score_1", "mean_score_2", "mean_shift", "high_share_1", "high_share_2", "share_shift", retrain.alias("retrain")
    )


def scored_customer_drift(spark: SparkSession, run: Trained, table: DataFrame, catalog: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Score ``table`` with the run's churn model, keep both runs' scores, and return the drift per plan."""
    first = run.scored(spark).select(F.lit(1).alias("run"), *SCORE_COLUMNS)
    second = score_again(spark, run, table, catalog).select(F.lit(2).alias("run"), *SCORE_COLUMNS)
    return drift_by_plan(store(first.unionByName(second), run.compared_scores_path, "run"), params.risk_score, params.drift_tolerance)
