"""Report runs write every data set and their manifests count what each written table holds."""

import pytest
from pyspark.sql import functions as F

from churnscope.operators import churn, revenue
from churnscope.plans import jobs, report_runs
from compare import assert_same_rows


def _manifest(df):
    return {r["dataset"]: r for r in df.collect()}


@pytest.mark.parametrize("run", ["sql_report_run", "eda_report_run", "cohort_revenue_report_run"])
def test_manifest_counts_written_tables(spark, sf_dir, run):
    manifest = _manifest(getattr(report_runs, run)(spark, sf_dir))
    steps = sorted(r["step"] for r in manifest.values())
    assert steps == list(range(1, len(steps) + 1))
    for r in manifest.values():
        assert spark.read.parquet(r["path"]).count() == r["rows"]


def test_sql_report_matches_reports(spark, sf_dir):
    manifest = _manifest(report_runs.sql_report_run(spark, sf_dir))
    assert list(manifest)[0] == "base_customers"
    assert manifest["base_customers"]["rows"] == jobs._s(spark, sf_dir).count()
    assert_same_rows(spark.read.parquet(manifest["churn_by_plan"]["path"]), churn.CHURN_BY_PLAN_SQL, sf_dir)
    assert_same_rows(spark.read.parquet(manifest["nrr_by_plan"]["path"]), revenue.NRR_BY_PLAN_SQL, sf_dir)


def test_dashboard_refresh(spark, sf_dir):
    manifest = _manifest(report_runs.dashboard_refresh(spark, sf_dir))
    assert manifest["kpi_header"]["rows"] == 1
    assert manifest["quadrant_counts"]["rows"] == 4
    sample = spark.read.parquet(manifest["quadrant_sample"]["path"])
    assert sample.count() == manifest["quadrant_sample"]["rows"] <= 500
    assert sample.select("customer_id").distinct().count() == sample.count()
    assert sample.filter(F.col("quadrant").isNull()).count() == 0
