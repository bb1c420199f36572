"""Report runs: each builds every data set of one report, writes them as tables and returns a manifest.

A run is an ordered list of steps. Each step is a DataFrame from the operator modules; it is written
under ``<output>/<input label>/<report>/<data set>`` (overwritten, so a rerun replaces it) and counted
back from the written table. The manifest has one row per step: its position, the data set name, the
row count and the table location.

* ``sql_report_run`` writes the clean customer base table first and computes the nine analytic
  reports of the SQL script from that written table, in the script's order;
* ``eda_report_run`` writes the data behind the exploratory churn charts;
* ``cohort_revenue_report_run`` writes the cohort retention, revenue roll-forward, lifetime value and
  retention data sets;
* ``dashboard_refresh`` re-aggregates the scored customer table (training it first when there is no
  training run for the input) into the data sets of the one-page executive dashboard.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DEFAULT
from churnscope.functions import evaluation as ev
from churnscope.functions.rules import quadrant
from churnscope.ml import training
from churnscope.operators import accounts, churn, cohorts, model_reports, revenue
from churnscope.plans import jobs
from churnscope.session import table_path
from churnscope.sources.catalog import read_plan_catalog
from churnscope.sources.snapshot import customers

c = F.col

Step = tuple[str, Callable[[], DataFrame]]


def run_steps(spark: SparkSession, data_dir: str, report: str, steps: list[Step], out_dir: str | None = None) -> DataFrame:
    """Write each step's DataFrame in order and return the manifest (step, dataset, rows, path)."""
    root = table_path(spark, report, out_dir, data_dir)
    manifest = []
    for position, (name, build) in enumerate(steps, start=1):
        path = f"{root}/{name}"
        build().write.mode("overwrite").parquet(path)
        manifest.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(position).alias("step"),
                F.lit(name).alias("dataset"),
                "rows",
                F.lit(path).alias("path"),
            )
        )
    return reduce(DataFrame.unionByName, manifest)


def sql_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Base customer table, then the nine analytic reports computed from it."""
    base_path = table_path(spark, "sql_report", out_dir, data_dir) + "/base_customers"
    top_price = jobs._top_price(spark, data_dir)

    def base() -> DataFrame:
        return spark.read.parquet(base_path)

    steps: list[Step] = [
        ("base_customers", lambda: customers(spark, data_dir)),
        ("churn_by_plan", lambda: churn.churn_by_plan(base())),
        ("mrr_movement", lambda: revenue.mrr_movement(base())),
        ("cohort_retention", lambda: cohorts.cohort_retention(base())),
        ("ltv_by_plan", lambda: revenue.ltv_by_plan(base())),
        ("nrr_by_plan", lambda: revenue.nrr_by_plan(base())),
        ("risk_watchlist", lambda: accounts.risk_watchlist(base())),
        ("upsell_pipeline", lambda: accounts.upsell_shortlist(base(), top_price)),
        ("churn_by_segment", lambda: churn.churn_by_segment(base())),
        ("business_summary", lambda: churn.business_summary(base())),
    ]
    return run_steps(spark, data_dir, "sql_report", steps, out_dir)


def eda_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn by plan, apps, tenure, plan mix, country and industry."""
    s = customers(spark, data_dir)
    catalog = read_plan_catalog(spark, data_dir)
    steps: list[Step] = [
        ("churn_by_plan", lambda: churn.churn_rate_in_plan_order(s, catalog)),
        ("churn_by_apps_bin", lambda: churn.churn_by_apps_bin(s)),
        ("churn_by_tenure_bin", lambda: churn.churn_by_tenure_bin(s)),
        ("plan_distribution", lambda: churn.plan_distribution(s, catalog)),
        ("churn_by_country", lambda: churn.churn_by_country(s)),
        ("churn_by_industry", lambda: churn.churn_by_industry(s)),
    ]
    return run_steps(spark, data_dir, "eda_report", steps, out_dir)


def cohort_revenue_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort retention, revenue movement and roll-forward, lifetime value and retention per plan."""
    s = customers(spark, data_dir)
    catalog = read_plan_catalog(spark, data_dir)
    steps: list[Step] = [
        ("cohort_retention", lambda: cohorts.cohort_retention(s)),
        ("cohort_cells", lambda: cohorts.cohort_cells(s)),
        ("cohort_survival", lambda: cohorts.cohort_survival(s)),
        ("mrr_movement_by_month", lambda: revenue.mrr_movement_by_month(s)),
        ("mrr_rollforward", lambda: revenue.mrr_rollforward(s)),
        ("mrr_growth", lambda: revenue.mrr_growth(s)),
        ("ltv_by_plan", lambda: revenue.ltv_by_plan(s)),
        ("ltv_churn_adjusted", lambda: revenue.ltv_churn_adjusted(s, catalog)),
        ("nrr_by_plan", lambda: revenue.nrr_by_plan(s)),
        ("gross_retention_by_plan", lambda: revenue.gross_retention_by_plan(s, catalog)),
    ]
    return run_steps(spark, data_dir, "cohort_revenue_report", steps, out_dir)


def quadrant_sample(scored: DataFrame, size: int = DEFAULT.sample_size, seed: int = DEFAULT.seed) -> DataFrame:
    """Seeded sample of active lower-plan customers with model scores and quadrant, for the scatter panel."""
    q = quadrant(c("churn_score"), c("upsell_score"), DEFAULT.risk_score, DEFAULT.quadrant_upsell_score)
    eligible = F.coalesce((c("churned") == 0) & (c("plan") != DEFAULT.top_plan), F.lit(False))
    return (
        scored.filter(eligible)
        .select("customer_id", "churn_score", "upsell_score", q.alias("quadrant"), ev.stable_hash(c("customer_id"), seed).alias("_h"))
        .orderBy("_h", "customer_id")
        .limit(size)
        .drop("_h")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Header figures and the five panels of the executive dashboard from the scored customer table."""
    run = training.trained(spark, data_dir)
    catalog = read_plan_catalog(spark, data_dir)

    def scored() -> DataFrame:
        rows = model_reports.with_row_price(run.scored(spark))
        # model features are stored as doubles; the panels count them
        return rows.withColumns({n: c(n).cast("long") for n in ("apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months")})

    steps: list[Step] = [
        ("kpi_header", lambda: model_reports.kpi_header(scored(), model_reports.churn_model_metrics(scored()))),
        ("churn_by_plan", lambda: churn.churn_rate_in_plan_order(scored(), catalog)),
        ("churn_by_apps_bin", lambda: churn.churn_by_apps_bin(scored())),
        ("churn_by_tenure_bin", lambda: churn.churn_by_tenure_bin(scored())),
        ("mrr_rollforward", lambda: revenue.mrr_rollforward(scored())),
        ("quadrant_counts", lambda: model_reports.model_quadrant_counts(scored())),
        ("quadrant_sample", lambda: quadrant_sample(scored())),
    ]
    return run_steps(spark, data_dir, "dashboard", steps, out_dir)

