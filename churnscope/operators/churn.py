"""Churn reports over the clean snapshot: by plan, usage, tenure, geography, industry and segment.

Every report is one grouped aggregate (partial aggregation before the shuffle, a handful of groups
after it). Where a report needs a figure over all customers next to each group (the overall rate),
the groups are aggregated first and the total is taken over the few aggregated rows, not over the
customers again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.functions.numeric import exact_mean, exact_percent, round_half_even, round_half_up
from churnscope.functions.rules import APPS_BINS, TENURE_BINS, customer_segment, mrr, right_closed_bin
from churnscope.sources.snapshot import CUSTOMERS_SQL

c = F.col


def churn_by_plan(s: DataFrame) -> DataFrame:
    """Customers, churned customers, churn rate (%, 2 dp) and average MRR (2 dp) per plan."""
    return (
        s.groupBy("plan")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("churned").alias("churned_count"),
            exact_mean(mrr()).alias("_avg_mrr"),
        )
        .select(
            "plan",
            "total_customers",
            "churned_count",
            round_half_up(exact_percent(c("churned_count"), c("total_customers")), 2).alias("churn_rate_pct"),
            round_half_up(c("_avg_mrr"), 2).alias("avg_monthly_revenue"),
        )
        .orderBy(c("churn_rate_pct").desc(), "plan")
    )


CHURN_BY_PLAN_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT plan, COUNT(*) AS total_customers, CAST(SUM(churned) AS BIGINT) AS churned_count,
       ROUND(100.0 * SUM(churned) / COUNT(*), 2) AS churn_rate_pct,
       ROUND(AVG(monthly_price * seats), 2) AS avg_monthly_revenue
FROM s GROUP BY plan
"""


def _plan_groups(s: DataFrame) -> DataFrame:
    return s.groupBy("plan").agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").alias("churned"))


def churn_rate_in_plan_order(s: DataFrame, catalog: DataFrame) -> DataFrame:
    """Churn rate (%, 1 dp, half to even) for every catalogue plan in catalogue order; plans without customers show null."""
    return (
        catalog.select("ordinal", "plan")
        .join(_plan_groups(s), on="plan", how="left")
        .select(
            "ordinal",
            "plan",
            F.coalesce(c("customers"), F.lit(0)).alias("customers"),
            round_half_even(exact_percent(c("churned"), c("customers")), 1).alias("churn_rate_pct"),
        )
        .orderBy("ordinal")
    )


CHURN_RATE_IN_PLAN_ORDER_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
g AS (SELECT plan, COUNT(*) AS n, SUM(churned) AS k FROM s GROUP BY plan)
SELECT p.ordinal, p.plan, COALESCE(g.n, 0) AS customers,
       round_even(100.0 * g.k / g.n, 1) AS churn_rate_pct
FROM plan_catalog p LEFT JOIN g ON g.plan = p.plan
"""


def _binned_churn(s: DataFrame, column: str, bins) -> DataFrame:
    index, label = right_closed_bin(c(column), bins)
    return (
        s.select(index.alias("bin"), label.alias("label"), "churned")
        .filter(c("bin").isNotNull())
        .groupBy("bin", "label")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").alias("churned"))
        .withColumn("churn_rate_pct", F.lit(100.0) * c("churned") / c("customers"))
    )


def churn_by_apps_bin(s: DataFrame) -> DataFrame:
    """Churn rate in five right-closed bins of apps used; customers outside every bin are left out."""
    return _binned_churn(s, "apps_used", APPS_BINS).orderBy("bin")


def churn_by_tenure_bin(s: DataFrame) -> DataFrame:
    """Churn rate in five right-closed tenure bins; the first two bins are the early-tenure danger zone."""
    return (
        _binned_churn(s, "tenure_months", TENURE_BINS)
        .withColumn("danger_zone", c("bin") <= 1)
        .orderBy("bin")
    )


def _bin_case_sql(column: str, bins) -> tuple[str, str]:
    idx = " ".join(f"WHEN {column} > {lo} AND {column} <= {hi} THEN {i}" for i, (lo, hi, _) in enumerate(bins))
    lab = " ".join(f"WHEN {column} > {lo} AND {column} <= {hi} THEN '{name}'" for lo, hi, name in bins)
    return f"CASE {idx} END", f"CASE {lab} END"


_APPS_BIN_SQL, _APPS_LABEL_SQL = _bin_case_sql("apps_used", APPS_BINS)
_TENURE_BIN_SQL, _TENURE_LABEL_SQL = _bin_case_sql("tenure_months", TENURE_BINS)

CHURN_BY_APPS_BIN_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
b AS (SELECT {_APPS_BIN_SQL} AS bin, {_APPS_LABEL_SQL} AS label, churned FROM s)
SELECT CAST(bin AS INTEGER) AS bin, label, COUNT(*) AS customers, CAST(SUM(churned) AS BIGINT) AS churned,
       100.0 * SUM(churned) / COUNT(*) AS churn_rate_pct
FROM b WHERE bin IS NOT NULL GROUP BY bin, label
"""

CHURN_BY_TENURE_BIN_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
b AS (SELECT {_TENURE_BIN_SQL} AS bin, {_TENURE_LABEL_SQL} AS label, churned FROM s)
SELECT CAST(bin AS INTEGER) AS bin, label, COUNT(*) AS customers, CAST(SUM(churned) AS BIGINT) AS churned,
       100.0 * SUM(churned) / COUNT(*) AS churn_rate_pct, bin <= 1 AS danger_zone
FROM b WHERE bin IS NOT NULL GROUP BY bin, label
"""


def plan_distribution(s: DataFrame, catalog: DataFrame) -> DataFrame:
    """Customers and share of all customers (%, 1 dp, half to even) on each catalogue plan."""
    groups = s.groupBy("plan").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return (
        catalog.select("ordinal", "plan")
        .join(groups, on="plan", how="left")
        .withColumn("customers", F.coalesce(c("customers"), F.lit(0)).cast("long"))
        .withColumn("share_pct", round_half_even(exact_percent(c("customers"), total), 1))
        .select("ordinal", "plan", "customers", "share_pct")
        .orderBy("ordinal")
    )


PLAN_DISTRIBUTION_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
g AS (SELECT plan, COUNT(*) AS n FROM s GROUP BY plan),
t AS (SELECT COUNT(*) AS total FROM s)
SELECT p.ordinal, p.plan, COALESCE(g.n, 0) AS customers,
       CASE WHEN t.total > 0 THEN round_even(100.0 * COALESCE(g.n, 0) / t.total, 1) END AS share_pct
FROM plan_catalog p LEFT JOIN g ON g.plan = p.plan, t
"""


def churn_by_country(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Churn rate and customers per country, a high-churn band and the overall rate on every row.

    Customers with no country count in the overall rate but form no row.
    """
    groups = s.groupBy("country").agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").alias("churned"))
    everyone = Window.partitionBy()
    return (
        groups.withColumn(
            "overall_pct", F.lit(100.0) * F.sum("churned").over(everyone) / F.sum("customers").over(everyone)
        )
        .filter(c("country").isNotNull())
        .withColumn("churn_pct", F.lit(100.0) * c("churned") / c("customers"))
        .withColumn("high_churn", c("churn_pct") > params.country_high_churn)
        .select("country", "churn_pct", "customers", "high_churn", "overall_pct")
        .orderBy("churn_pct", "country")
    )


CHURN_BY_COUNTRY_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT country, 100.0 * AVG(churned) AS churn_pct, COUNT(*) AS customers,
       100.0 * AVG(churned) > 35 AS high_churn,
       (SELECT 100.0 * AVG(churned) FROM s) AS overall_pct
FROM s WHERE country IS NOT NULL GROUP BY country
"""


def churn_by_industry(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Churn rate and customers per industry (as stored) with a high-churn band; null industry left out."""
    return (
        s.filter(c("industry").isNotNull())
        .groupBy("industry")
        .agg(F.avg("churned").alias("_rate"), F.count(F.lit(1)).alias("customers"))
        .withColumn("churn_pct", F.lit(100.0) * c("_rate"))
        .withColumn("high_churn", c("churn_pct") > params.industry_high_churn)
        .select("industry", "churn_pct", "customers", "high_churn")
        .orderBy("churn_pct", "industry")
    )


CHURN_BY_INDUSTRY_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT industry, 100.0 * AVG(churned) AS churn_pct, COUNT(*) AS customers,
       100.0 * AVG(churned) > 38 AS high_churn
FROM s WHERE industry IS NOT NULL GROUP BY industry
"""


def headline(s: DataFrame) -> DataFrame:
    """One row: customers, churned customers, churn rate (%) and upsell candidates."""
    return s.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("churned"), F.lit(0)).alias("churned"),
        (F.lit(100.0) * F.try_divide(F.sum("churned"), F.count(F.lit(1)))).alias("churn_rate_pct"),
        F.count_if(c("upsell_flag") == 1).alias("upsell_candidates"),
    )


HEADLINE_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT COUNT(*) AS customers, CAST(COALESCE(SUM(churned), 0) AS BIGINT) AS churned,
       100.0 * SUM(churned) / NULLIF(COUNT(*), 0) AS churn_rate_pct,
       COUNT(*) FILTER (WHERE upsell_flag = 1) AS upsell_candidates
FROM s
"""


def churn_by_segment(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Customers, churn rate (2 dp), average tenure (1 dp) and average MRR (2 dp) per usage segment."""
    return (
        s.withColumn("customer_segment", customer_segment(params.top_plan))
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("churned").alias("_churned"),
            exact_mean(c("tenure_months")).alias("_tenure"),
            exact_mean(mrr()).alias("_mrr"),
        )
        .select(
            "customer_segment",
            "customers",
            round_half_up(exact_percent(c("_churned"), c("customers")), 2).alias("churn_rate_pct"),
            round_half_up(c("_tenure"), 1).alias("avg_tenure"),
            round_half_up(c("_mrr"), 2).alias("avg_monthly_revenue"),
        )
        .orderBy(c("churn_rate_pct").desc(), "customer_segment")
    )


CHURN_BY_SEGMENT_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
g AS (
  SELECT CASE WHEN apps_used = 1 THEN 'Single-app (1)'
              WHEN apps_used BETWEEN 2 AND 4 THEN 'Multi-app (2–4)'
              WHEN apps_used >= 5 AND plan != 'Suite' THEN 'Power user (5+)'
              ELSE 'Suite' END AS customer_segment, *
  FROM s
)
SELECT customer_segment, COUNT(*) AS customers,
       ROUND(100.0 * SUM(churned) / COUNT(*), 2) AS churn_rate_pct,
       ROUND(AVG(tenure_months), 1) AS avg_tenure,
       ROUND(AVG(monthly_price * seats), 2) AS avg_monthly_revenue
FROM g GROUP BY customer_segment
"""


def business_summary(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Six headline figures as (metric, value text) rows, from a single pass over the customers.

    Values print as plain decimals with the stated number of decimals.
    """
    top = params.top_plan
    figures = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("churned"), F.lit(0)).alias("churned"),
        F.coalesce(F.sum(F.when(c("churned") == 0, mrr())), F.lit(0)).alias("active_mrr"),
        exact_mean(mrr() * c("tenure_months")).alias("avg_ltv"),
        F.count_if(c("plan") == top).alias("top_plan_customers"),
    )
    def as_text(col):
        return col.cast("string")

    rows = [
        ("Total customers", as_text(c("n"))),
        ("Churned customers", as_text(c("churned"))),
        ("Overall churn rate (%)", as_text(F.round(exact_percent(c("churned"), c("n")), 2).cast("decimal(38,2)"))),
        ("Total active MRR ($)", as_text(c("active_mrr"))),
        ("Avg LTV per customer ($)", as_text(F.round(c("avg_ltv"), 0).cast("decimal(38,0)"))),
        (f"{top} customers (%)", as_text(F.round(exact_percent(c("top_plan_customers"), c("n")), 1).cast("decimal(38,1)"))),
    ]
    stacked = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in rows])
    return figures.select(F.inline(stacked))


BUSINESS_SUMMARY_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
a AS (
  SELECT COUNT(*) AS n, CAST(COALESCE(SUM(churned), 0) AS BIGINT) AS churned,
         CAST(COALESCE(SUM(CASE WHEN churned = 0 THEN monthly_price * seats END), 0) AS BIGINT) AS active_mrr,
         SUM(monthly_price * seats * tenure_months)::DECIMAL(38,0) / COUNT(monthly_price * seats * tenure_months) AS avg_ltv,
         COUNT(*) FILTER (WHERE plan = 'Suite') AS top_n
  FROM s
)
SELECT 'Total customers' AS metric, CAST(n AS VARCHAR) AS value FROM a
UNION ALL SELECT 'Churned customers', CAST(churned AS VARCHAR) FROM a
UNION ALL SELECT 'Overall churn rate (%)', CAST(ROUND(100.0 * churned / n, 2)::DECIMAL(38,2) AS VARCHAR) FROM a
UNION ALL SELECT 'Total active MRR ($)', CAST(active_mrr AS VARCHAR) FROM a
UNION ALL SELECT 'Avg LTV per customer ($)', CAST(ROUND(avg_ltv, 0)::DECIMAL(38,0) AS VARCHAR) FROM a
UNION ALL SELECT 'Suite customers (%)', CAST(ROUND(100.0 * top_n / n, 1)::DECIMAL(38,1) AS VARCHAR) FROM a
"""
