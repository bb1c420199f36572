"""Runnable jobs: each reads the input tables under ``data_dir`` and returns the report's DataFrame.

These are the entry points a scheduler or notebook calls: ``job(spark, data_dir)``. They only wire
inputs to the DataFrame operators; all logic lives in the operator modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DEFAULT
from churnscope.ml import drift, features, forecast, rescore, split, training
from churnscope.operators import accounts, billing, churn, cohorts, model_reports, next_apps, revenue, rule_scores, snapshot_build, support, trends, usage
from churnscope.sources import changes, erasure, events, snapshot, tickets
from churnscope.sources.catalog import read_plan_catalog
from churnscope.sources.snapshot import customers, snapshot_rejects_job
from churnscope.sources.tables import read_table


def _s(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The clean snapshot; naming the columns a report uses keeps the others out of the scan and the shuffle."""
    return customers(spark, data_dir, *columns)


def _cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_plan_catalog(spark, data_dir)


# Churn reports


def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_plan(_s(spark, data_dir, "plan", "monthly_price", "seats", "churned"))


def churn_rate_in_plan_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_rate_in_plan_order(_s(spark, data_dir, "plan", "churned"), _cat(spark, data_dir))


def churn_by_apps_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_apps_bin(_s(spark, data_dir, "plan", "apps_used", "churned"))


def churn_by_tenure_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_tenure_bin(_s(spark, data_dir, "plan", "tenure_months", "churned"))


def plan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.plan_distribution(_s(spark, data_dir, "plan"), _cat(spark, data_dir))


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_country(_s(spark, data_dir, "plan", "country", "churned"))


def churn_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_industry(_s(spark, data_dir, "plan", "industry", "churned"))


def headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.headline(_s(spark, data_dir, "plan", "churned", "upsell_flag"))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_segment(_s(spark, data_dir, "plan", "monthly_price", "apps_used", "seats", "tenure_months", "churned"))


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.business_summary(_s(spark, data_dir, "plan", "monthly_price", "seats", "tenure_months", "churned"))


# Cohorts


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_s(spark, data_dir, "signup_date", "plan", "tenure_months"))


def cohort_retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_counts(_s(spark, data_dir, "signup_date", "plan", "tenure_months"))


def cohort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_cells(_s(spark, data_dir, "signup_date", "plan", "tenure_months"))


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_survival(_s(spark, data_dir, "signup_date", "plan", "tenure_months", "churned", "churn_month"))


# Revenue


def mrr_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_movement(_s(spark, data_dir, "signup_date", "plan", "monthly_price", "seats", "churned", "churn_month"))


def mrr_movement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_movement_by_month(_s(spark, data_dir, "signup_date", "plan", "monthly_price", "seats", "churned", "churn_month"))


def mrr_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_rollforward(_s(spark, data_dir, "signup_date", "plan", "monthly_price", "seats", "churned"))


def mrr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_growth(_s(spark, data_dir, "signup_date", "plan", "monthly_price", "seats", "churned"))


def ltv_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.ltv_by_plan(_s(spark, data_dir, "plan", "monthly_price", "seats", "tenure_months", "churned"))


def ltv_churn_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.ltv_churn_adjusted(_s(spark, data_dir, "plan", "seats", "tenure_months", "churned"), _cat(spark, data_dir))


def nrr_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.nrr_by_plan(_s(spark, data_dir, "signup_date", "plan", "monthly_price", "seats", "churned"))


def gross_retention_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.gross_retention_by_plan(_s(spark, data_dir, "plan", "churned"), _cat(spark, data_dir))


def mrr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_quantiles_approx(_s(spark, data_dir, "plan", "monthly_price", "seats", "churned"))


def _billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_billing")


def billed_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.billed_revenue_movement(_billing(spark, data_dir))


def revenue_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.revenue_cohort_retention(read_table(spark, data_dir, "account_snapshot"), _billing(spark, data_dir))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.billing_reconciliation(read_table(spark, data_dir, "account_snapshot"), _billing(spark, data_dir))


# Account lists


def _top_price(spark: SparkSession, data_dir: str):
    """The top plan's catalogue price as a scalar subquery column."""
    cat = _cat(spark, data_dir)
    return cat.filter(F.col("plan") == DEFAULT.top_plan).select("monthly_price").scalar()


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.risk_watchlist(_s(spark, data_dir, "plan", "monthly_price", "apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months", "churned"))


def risk_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.risk_flag_counts(_s(spark, data_dir, "plan", "monthly_price", "apps_used", "monthly_logins", "seats", "tenure_months", "churned"))


def upsell_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.upsell_shortlist(_s(spark, data_dir, "plan", "monthly_price", "apps_used", "monthly_logins", "seats", "tenure_months", "churned"), _top_price(spark, data_dir))


def health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.health_check(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "tenure_months", "churned"))


def upsell_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.upsell_rule_agreement(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "seats", "tenure_months", "churned", "upsell_flag"))


# Rule scores


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.churn_propensity_report(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "support_tickets", "tenure_months"))


def upsell_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.upsell_points_report(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "seats", "tenure_months", "churned", "upsell_flag"))


def rule_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.rule_score_auc(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months", "churned", "upsell_flag"))


def rule_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.rule_score_roc(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months", "churned", "upsell_flag"))


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.rule_classification_report(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "support_tickets", "tenure_months", "churned"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.score_histogram(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "support_tickets", "tenure_months", "churned"))


def quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.quadrant_counts(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months", "churned"))


def deterministic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.deterministic_sample(_s(spark, data_dir, "plan", "apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months", "churned"))


def impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.impact_summary(_s(spark, data_dir, "plan", "monthly_price", "apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months", "churned"), _top_price(spark, data_dir))


def conversion_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scores.conversion_scenario(_s(spark, data_dir, "plan", "monthly_price", "apps_used", "monthly_logins", "support_tickets", "seats", "tenure_months", "churned"), _top_price(spark, data_dir))


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_rejects_job(spark, data_dir)


# Change feed, events and tickets


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.snapshot_load(spark, data_dir)


def snapshot_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.snapshot_apply_updates(spark, data_dir)


def snapshot_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.snapshot_as_of_date(spark, data_dir)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.customer_history_job(spark, data_dir)


def mrr_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    before = read_table(spark, data_dir, "account_snapshot").distinct()
    after = changes.apply_updates(before, changes.read_changes(spark, data_dir))
    return revenue.mrr_change_bridge(before, after)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    return erasure.customer_erasure(spark, data_dir)


def usage_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.usage_events_ingest(spark, data_dir)


def ticket_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.ticket_log_ingest(spark, data_dir)


def ticket_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.ticket_resolution_report(tickets.read_tickets(spark, data_dir), read_table(spark, data_dir, "account_snapshot"))


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_features_job(spark, data_dir)


def support_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.support_ticket_counts_job(spark, data_dir)


def snapshot_from_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.snapshot_from_activity_job(spark, data_dir)


def usage_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.usage_trend_features(spark, data_dir)


def next_app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_apps.next_app_recommendations(spark, data_dir)


def snapshot_from_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_build.snapshot_from_billing(spark, data_dir)


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.active_users_approx_job(spark, data_dir)


def ingest_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.ingest_delay_quantiles_approx_job(spark, data_dir)


# Learned models


def _featured(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _s(spark, data_dir)
    return training.featured_split(s, _cat(spark, data_dir), features.materialised_codes(features.category_codes(s)))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_matrix(_s(spark, data_dir), _cat(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_codes(_s(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.stratified_split(_s(spark, data_dir, "plan", "churned"), DEFAULT.test_share, DEFAULT.seed)


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.scored_customers(spark, data_dir)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.with_row_price(training.trained(spark, data_dir).scored(spark))


def churn_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.churn_model_metrics(_scored(spark, data_dir))


def churn_model_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.churn_model_cv(_featured(spark, data_dir))


def _upsell_evaluation(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = model_reports.upsell_split(_featured(spark, data_dir))
    return model_reports.upsell_evaluation(split, training.upsell_evaluation_model(spark, data_dir, split))


def upsell_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.upsell_model_metrics(*_upsell_evaluation(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.feature_importance(spark, training.trained(spark, data_dir).models().churn)


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    _, upsell_test = _upsell_evaluation(spark, data_dir)
    return model_reports.model_roc_curves(_scored(spark, data_dir), upsell_test)


def model_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.model_score_histogram(_scored(spark, data_dir))


def model_quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.model_quadrant_counts(_scored(spark, data_dir))


def model_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_reports.model_impact_summary(_scored(spark, data_dir), _top_price(spark, data_dir))


def kpi_header(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    return model_reports.kpi_header(scored, model_reports.churn_model_metrics(scored))


def scored_customer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    before = read_table(spark, data_dir, "account_snapshot").distinct()
    after = changes.apply_updates(before, changes.read_changes(spark, data_dir))
    return drift.scored_customer_drift(spark, training.trained(spark, data_dir), after, _cat(spark, data_dir))


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.churn_forecast(spark, data_dir)


def rescore_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rescore.rescore_changed_customers(
        spark, training.trained(spark, data_dir), changes.read_changes(spark, data_dir), _cat(spark, data_dir)
    )
