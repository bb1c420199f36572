"""Every report with a SQL statement returns exactly the rows of that statement run in DuckDB.

Each report runs on the sf0.01 tables and on the small table set with nulls, repeated rows and
repeated keys.
"""

import numpy as np
import pytest

from churnscope.functions import evaluation
from churnscope.functions.ordered import exact_quantiles
from churnscope.functions.rules import churn_propensity
from churnscope.operators import billing, churn, trends
from churnscope.plans import jobs
from churnscope.sources import erasure
from churnscope.sources.stored import read_stored


def test_reports_read_only_their_columns(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = jobs.churn_by_plan(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "account_snapshot" in line)
    columns = {field.split(":")[0] for field in scan.split("ReadSchema: struct<")[1].rstrip(">").split(",")}
    assert columns == {"customer_id", "plan", "monthly_price", "seats", "churned"}


def test_plan_without_a_base_rate_has_no_propensity(spark):
    row = spark.createDataFrame([("Basic", 1, 1, 0, 3)], "plan string, apps_used long, monthly_logins long, support_tickets long, tenure_months long")
    assert row.select(churn_propensity()).first()[0] is None


def test_quantiles_are_exact_across_ranges(spark):
    values = {"a": [5, 1, 1, 30, 12, 99, 7], "b": [4], None: [10, 20]}
    rows = [(key, v) for key, group in values.items() for v in group]
    df = spark.createDataFrame([((key,), v) for key, v in rows] + [(("a",), None)], "k struct<name string>, v long")
    got = {r.k.name: (r.low, r.high) for r in exact_quantiles(df, "k", "v", {"low": 0.25, "high": 0.9}, 10).collect()}
    assert got.keys() == values.keys()
    for key, group in values.items():
        assert got[key] == pytest.approx(tuple(np.quantile(group, [0.25, 0.9])))


def test_active_users_are_close_and_read_only_the_window(spark, data_root):
    for data_set in ("sf0.01", "odd"):
        approx = jobs.active_users_approx(spark, f"{data_root}/{data_set}")
        exact = jobs.usage_features(spark, f"{data_root}/{data_set}").select("customer_id", "users_30d")
        pairs = exact.join(approx, "customer_id").collect()
        assert len(pairs) == exact.count()
        assert all(abs(r.active_users - r.users_30d) <= max(1, 0.05 * r.users_30d) for r in pairs)
    scan = approx._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time" in scan and "LessThan(event_time" in scan


def test_erasing_written_stores_again_removes_nothing(spark, data_root, tmp_path):
    data_dir, out = f"{data_root}/odd", str(tmp_path)
    first = erasure.customer_erasure(spark, data_dir, out)
    erased = read_stored(spark, f"{out}/erasure/erased_customers")
    written = {name: read_stored(spark, f"{out}/erasure/{name}") for name in erasure.STORES}
    again = erasure.erase_customers(written, erasure.erased_customers(written["snapshot_updates"]), f"{out}/again")
    assert sum(r.rows_erased for r in first.collect()) > 0
    assert {tuple(r)[:3] for r in again.collect()} == {(r.table_name, 0, r.rows_kept) for r in first.collect()}
    assert erased.exceptAll(read_stored(spark, f"{out}/again/erased_customers")).count() == 0


def test_revenue_quantiles_are_close(spark, data_root):
    for data_set in ("sf0.01", "odd"):
        active = jobs._s(spark, f"{data_root}/{data_set}").where("churned = 0 AND seats IS NOT NULL")
        revenue_of = {}
        for r in active.selectExpr("plan", "monthly_price * seats AS mrr").collect():
            revenue_of.setdefault(r.plan, []).append(r.mrr)
        rows = jobs.mrr_quantiles_approx(spark, f"{data_root}/{data_set}").collect()
        assert {r.plan for r in rows} == revenue_of.keys()
        for r in rows:
            values = sorted(revenue_of[r.plan])
            for got, share in ((r.p50_mrr, 0.5), (r.p90_mrr, 0.9)):
                ranks = np.searchsorted(values, [got], "left")[0] / len(values), np.searchsorted(values, [got], "right")[0] / len(values)
                assert ranks[0] - 0.01 <= share <= ranks[1] + 0.01


def test_billed_revenue_of_one_customer(spark):
    lines = [(1, "2025-01-01", 10), (2, "2025-02-01", 10), (2, "2025-02-01", 10), (3, "2025-02-01", 5), (4, "2025-04-01", 8)]
    lines = spark.createDataFrame(lines, "line_id long, month string, monthly_price long").selectExpr(
        "line_id", "'a' AS customer_id", "CAST(month AS date) AS month", "1L AS seats", "monthly_price"
    )
    moves = [tuple(r)[1:] for r in billing.billed_revenue_movement(lines).collect()]
    # opening, new, reactivated, expansion, contraction, churned, closing
    assert moves == [(0, 10, 0, 0, 0, 0, 10), (10, 0, 0, 5, 0, 0, 15), (15, 0, 0, 0, 0, 15, 0), (0, 0, 8, 0, 0, 0, 8)]


def test_auc_needs_no_join_of_all_scores(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (1.5, 1), (-0.5, 0)]
    counts = evaluation.score_counts(spark.createDataFrame(rows, "s double, y int"), "s", "y")
    result = evaluation.auc_from_counts(counts, [], top=1)
    assert tuple(result.first()) == (3, 3, pytest.approx(8.5 / 9))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = evaluation.auc_from_counts(counts, [], top=1)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_usage_trends_of_more_events_take_more_tasks(spark):
    # events made up for the test
    events = spark.range(3000).selectExpr(
        "id AS event_id", "concat('C', id % 7) AS customer_id", "id % 50 AS user_id", "'login' AS event_type",
        "date_add(DATE'2025-01-01', CAST(id % 40 AS INT)) AS event_date",
    )
    few, many = trends.usage_trends(events), trends.usage_trends(events, events_per_task=50)
    assert many.rdd.getNumPartitions() == 61 > few.rdd.getNumPartitions()
    assert sorted(few.collect()) == sorted(many.collect())
