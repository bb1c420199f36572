"""Account lists for customer success and sales: risk watchlist, risk counts, upsell shortlist, health checks.

Lists are narrow projections with a filter on the clean snapshot; the shortlist is a top-k (Spark
plans it as TakeOrderedAndProject: each task keeps its own best k, so only k rows per task move).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.functions.rules import churn_risk_flag, mrr, severity, shortlist_rule, upsell_points, upsell_rule_flag
from churnscope.sources.snapshot import CUSTOMERS_SQL

c = F.col

_RISK_SQL = """CASE WHEN apps_used = 1 AND monthly_logins < 5 AND tenure_months <= 5 THEN 'Critical'
     WHEN apps_used <= 2 AND monthly_logins < 10 AND tenure_months <= 6 THEN 'High'
     WHEN monthly_logins < 8 AND tenure_months <= 12 THEN 'Medium' ELSE 'Low' END"""


def risk_watchlist(s: DataFrame) -> DataFrame:
    """Active customers with MRR, a Critical/High/Medium/Low churn-risk flag and its severity rank."""
    flag = churn_risk_flag()
    return (
        s.filter(c("churned") == 0)
        .select(
            "customer_id",
            "plan",
            "apps_used",
            "monthly_logins",
            "tenure_months",
            "support_tickets",
            mrr().alias("monthly_revenue"),
            flag.alias("churn_risk_flag"),
        )
        .withColumn("severity", severity(c("churn_risk_flag")))
        .orderBy("severity", c("monthly_revenue").desc_nulls_last(), "customer_id")
    )


RISK_WATCHLIST_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
w AS (SELECT customer_id, plan, apps_used, monthly_logins, tenure_months, support_tickets,
             monthly_price * seats AS monthly_revenue, {_RISK_SQL} AS churn_risk_flag
      FROM s WHERE churned = 0)
SELECT *, CAST(CASE churn_risk_flag WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 ELSE 4 END AS INTEGER) AS severity
FROM w
"""


def risk_flag_counts(s: DataFrame) -> DataFrame:
    """Active customers and their total MRR per churn-risk flag."""
    return (
        s.filter(c("churned") == 0)
        .groupBy(churn_risk_flag().alias("churn_risk_flag"))
        .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum(mrr()), F.lit(0)).alias("monthly_revenue"))
        .orderBy(severity(c("churn_risk_flag")))
    )


RISK_FLAG_COUNTS_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT {_RISK_SQL} AS churn_risk_flag, COUNT(*) AS customers,
       CAST(COALESCE(SUM(monthly_price * seats), 0) AS BIGINT) AS monthly_revenue
FROM s WHERE churned = 0 GROUP BY 1
"""


def upsell_shortlist(s: DataFrame, top_price: F.Column, params: Params = DEFAULT) -> DataFrame:
    """The ``shortlist_size`` engaged active lower-plan customers with the largest MRR gain from moving to the top plan.

    Ties are broken by customer_id so the list is reproducible.
    """
    return (
        s.filter(shortlist_rule(params.top_plan) & c("seats").isNotNull())
        .select(
            "customer_id",
            "plan",
            "apps_used",
            "monthly_logins",
            "seats",
            "tenure_months",
            mrr().alias("current_mrr"),
            ((top_price - c("monthly_price")) * c("seats")).alias("upsell_mrr_potential"),
        )
        .orderBy(c("upsell_mrr_potential").desc(), c("customer_id").asc())
        .limit(params.shortlist_size)
    )


UPSELL_SHORTLIST_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT customer_id, plan, apps_used, monthly_logins, seats, tenure_months,
       monthly_price * seats AS current_mrr,
       ((SELECT monthly_price FROM plan_catalog WHERE plan = 'Suite') - monthly_price) * seats AS upsell_mrr_potential
FROM s
WHERE churned = 0 AND plan != 'Suite' AND apps_used >= 4 AND monthly_logins >= 15 AND tenure_months >= 6
  AND seats IS NOT NULL
ORDER BY upsell_mrr_potential DESC, customer_id
LIMIT 100
"""


def health_check(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Active customers at the health-check month using fewer than two apps and fewer than eight logins."""
    cond = (
        (c("churned") == 0)
        & (c("tenure_months") == params.health_check_month)
        & (c("apps_used") < 2)
        & (c("monthly_logins") < 8)
    )
    return (
        s.filter(F.coalesce(cond, F.lit(False)))
        .select("customer_id", "plan", "apps_used", "monthly_logins", "tenure_months")
        .orderBy("customer_id")
    )


HEALTH_CHECK_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT customer_id, plan, apps_used, monthly_logins, tenure_months
FROM s WHERE churned = 0 AND tenure_months = 3 AND apps_used < 2 AND monthly_logins < 8
"""


def upsell_rule_agreement(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Customers per combination of stored upsell flag, points-rule flag and shortlist rule."""
    return (
        s.select(
            c("upsell_flag").alias("stored_flag"),
            upsell_rule_flag(upsell_points(), params.top_plan).alias("rule_flag"),
            shortlist_rule(params.top_plan).cast("int").alias("shortlist"),
        )
        .groupBy("stored_flag", "rule_flag", "shortlist")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("stored_flag", "rule_flag", "shortlist")
    )


_POINTS_SQL = """(CASE WHEN apps_used >= 4 THEN 2 ELSE 0 END + CASE WHEN monthly_logins >= 15 THEN 2 ELSE 0 END
  + CASE WHEN seats >= 10 THEN 1 ELSE 0 END + CASE WHEN tenure_months >= 6 THEN 1 ELSE 0 END)"""

UPSELL_RULE_AGREEMENT_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT upsell_flag AS stored_flag,
       CAST(CASE WHEN plan != 'Suite' AND churned = 0 AND {_POINTS_SQL} >= 4 THEN 1 ELSE 0 END AS INTEGER) AS rule_flag,
       CAST(CASE WHEN churned = 0 AND plan != 'Suite' AND apps_used >= 4 AND monthly_logins >= 15 AND tenure_months >= 6 THEN 1 ELSE 0 END AS INTEGER) AS shortlist,
       COUNT(*) AS customers
FROM s GROUP BY 1, 2, 3
"""
