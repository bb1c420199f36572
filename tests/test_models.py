"""Checks of the learned churn and upsell models and their reports.

Model outputs have no fixed expected rows, so these tests check what must hold whatever the trees
learn: split sizes per class, score ranges, AUC floors, laws between reports (ROC area equals AUC,
histogram counts sum to class sizes, quadrants sum to the population), determinism, and that
rescoring an unchanged record reproduces its stored score.
"""

import math
import threading

import pytest
from pyspark.sql import functions as F

from churnscope.config import DEFAULT
from churnscope.functions.ordered import number_by_text
from churnscope.ml.drift import drift_by_plan
from churnscope.plans import jobs
from churnscope.sources.changes import read_changes


@pytest.fixture(scope="module")
def scored(spark, sf_dir):
    return jobs.scored_customers(spark, sf_dir).checkpoint(eager=True)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_split_is_stratified_and_repeatable(spark, sf_dir):
    first = jobs.stratified_split(spark, sf_dir)
    per_class = _rows(first.groupBy("churned").agg(F.count("*").alias("n"), F.count_if("is_test").alias("t")))
    for r in per_class:
        assert abs(r["t"] - 0.2 * r["n"]) <= 1
    again = jobs.stratified_split(spark, sf_dir).repartition(3)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_category_codes_run_without_gaps(spark, data_root):
    codes = jobs.category_codes(spark, f"{data_root}/odd")
    for r in _rows(codes.groupBy("column_name").agg(F.min("code").alias("lo"), F.max("code").alias("hi"), F.count("*").alias("n"))):
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1


def test_text_is_numbered_across_files(spark):
    words = sorted({f"{'é' * (n % 3)}{n:x}" for n in range(500)})
    rows = [(key, w) for key in ("a", "b") for w in words] + [("c", "")]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        numbered = number_by_text(spark.createDataFrame(rows, "k string, v string").repartition(3), "k", "v", "n")
        files = len(numbered.inputFiles())
        got = {(r.k, r.v): r.n for r in numbered.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert files > 3
    assert got == {(key, w): n for key in ("a", "b") for n, w in enumerate(words)} | {("c", ""): 0}


def test_scored_table_ranges(scored):
    bad = scored.filter(
        (F.col("churn_score") < 0) | (F.col("churn_score") > 100) | (F.col("upsell_score") < 0) | (F.col("upsell_score") > 100)
    )
    assert bad.count() == 0
    ineligible = scored.filter(~((F.col("churned") == 0) & (F.col("plan") != DEFAULT.top_plan)))
    assert ineligible.filter(F.col("upsell_score") != 0.0).count() == 0
    assert scored.select("customer_id").distinct().count() == scored.count()


def test_churn_metrics_and_roc_agree(spark, sf_dir, scored):
    m = _rows(jobs.churn_model_metrics(spark, sf_dir))[0]
    assert m["auc"] >= 0.60
    for k in ("accuracy", "precision", "recall", "f1"):
        assert 0.0 <= m[k] <= 1.0
    roc = jobs.model_roc_curves(spark, sf_dir)
    for model in ("churn", "upsell"):
        pts = sorted(
            ((r["fpr"], r["tpr"]) for r in _rows(roc.filter(F.col("model") == model))),
        )
        assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
        area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
        if model == "churn":
            assert math.isclose(area, m["auc"], abs_tol=1e-6)
    up = _rows(jobs.upsell_model_metrics(spark, sf_dir))[0]
    if up["test_rows"] >= 200:
        assert up["auc"] >= 0.95


def test_cross_validation(spark, sf_dir):
    rows = _rows(jobs.churn_model_cv(spark, sf_dir))
    folds = [r for r in rows if r["fold"] is not None]
    total = [r for r in rows if r["fold"] is None][0]
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in folds) == total["rows"]
    assert all(r["auc"] >= 0.55 for r in folds)
    mean = sum(r["auc"] for r in folds) / 5
    assert math.isclose(total["auc"], mean, rel_tol=1e-9)


def test_importance_sums_to_one(spark, sf_dir, scored):
    rows = _rows(jobs.feature_importance(spark, sf_dir))
    assert len(rows) == 13
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)
    for r in rows:
        want = "high" if r["importance"] > 0.12 else "medium" if r["importance"] > 0.06 else "low"
        assert r["band"] == want


def test_histogram_and_quadrants_follow_scores(spark, sf_dir, scored):
    hist = jobs.model_score_histogram(spark, sf_dir)
    sizes = {r["churned"]: r["n"] for r in _rows(scored.groupBy("churned").agg(F.count("*").alias("n")))}
    for r in _rows(hist.groupBy("churned").agg(F.sum("count").alias("n"), F.count("*").alias("bins"))):
        assert r["n"] == sizes[r["churned"]] and r["bins"] == 30
    means = {r["churned"]: r["m"] for r in _rows(scored.groupBy("churned").agg(F.avg("churn_score").alias("m")))}
    assert means[1] > means[0]
    quads = _rows(jobs.model_quadrant_counts(spark, sf_dir))
    population = scored.filter((F.col("churned") == 0) & (F.col("plan") != DEFAULT.top_plan)).count()
    assert len(quads) == 4 and sum(q["customers"] for q in quads) == population


def test_kpi_header_exact_parts(spark, sf_dir, scored):
    k = _rows(jobs.kpi_header(spark, sf_dir))[0]
    s = jobs.churn_by_plan(spark, sf_dir)
    assert k["total_customers"] == scored.count()
    assert k["upsell_candidates"] == scored.filter(F.col("upsell_flag") == 1).count()
    assert math.isclose(k["churn_rate_pct"], 100.0 * scored.filter(F.col("churned") == 1).count() / scored.count())
    assert k["churn_auc"] >= 0.60
    assert s.count() > 0


def test_drift_of_a_plan_in_one_run_only(spark):
    scores = spark.createDataFrame([(1, "a", 50.0), (1, "b", 10.0), (2, "b", 70.0)], "run int, plan string, churn_score double")
    rows = {r.plan: tuple(r)[1:] for r in drift_by_plan(scores, 60, 5).collect()}
    assert rows["a"] == (1, 0, 50.0, None, None, 0.0, None, None, False)
    assert rows["b"] == (1, 1, 10.0, 70.0, 60.0, 0.0, 100.0, 100.0, True)


def test_scores_repeat(spark, sf_dir, scored):
    first = scored.select("customer_id", "churn_score", "upsell_score")
    again = jobs.scored_customers(spark, sf_dir).select("customer_id", "churn_score", "upsell_score")
    assert first.exceptAll(again).count() == 0


def test_impact_follows_from_the_scores(spark, sf_dir, scored):
    customers = jobs._s(spark, sf_dir).select("customer_id", "monthly_price", "seats")
    rows = scored.where("churned = 0").join(customers, "customer_id").collect()
    risky = [r for r in rows if r.churn_score > 60]
    ready = [r for r in rows if r.upsell_score > 60 and r.plan != DEFAULT.top_plan]
    seats = [r.seats for r in ready if r.seats is not None]
    potential = len(ready) * (105 - sum(r.monthly_price for r in ready) / len(ready)) * sum(seats) / len(seats)
    (got,) = jobs.model_impact_summary(spark, sf_dir).collect()
    assert (got.at_risk_customers, got.at_risk_mrr) == (len(risky), sum(r.monthly_price * (r.seats or 0) for r in risky))
    assert (got.upsell_customers, got.upsell_row_sum) == (len(ready), sum((105 - r.monthly_price) * (r.seats or 0) for r in ready))
    assert got.upsell_potential == pytest.approx(potential) and got.five_pct_scenario == pytest.approx(potential / 20)
