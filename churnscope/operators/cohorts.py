"""Signup-cohort reports: cohort age (tenure reached), retention counts, heat-map cells and survival.

Each report is a single aggregation per signup quarter with one conditional count per horizon; the
per-horizon rows of the heat map and of the survival table are produced by unpivoting the few
aggregated rows, never by re-reading the customers per horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.functions.numeric import exact_percent, round_half_even, round_half_up
from churnscope.functions.rules import quarter_label, quarter_start
from churnscope.sources.snapshot import CUSTOMERS_SQL

c = F.col


def _reached(n: int) -> F.Column:
    return F.count_if(c("tenure_months") >= n)


def cohort_retention(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per signup quarter: cohort size and the share (%, 1 dp, half up) whose tenure reached each horizon."""
    hs = params.horizons
    groups = s.groupBy(quarter_start(c("signup_date")).alias("cohort_quarter")).agg(
        F.count(F.lit(1)).alias("cohort_size"), *[_reached(n).alias(f"_r{n}") for n in hs]
    )
    return groups.select(
        "cohort_quarter",
        "cohort_size",
        *[round_half_up(exact_percent(c(f"_r{n}"), c("cohort_size")), 1).alias(f"m{n}_retention") for n in hs],
    ).orderBy("cohort_quarter")


COHORT_RETENTION_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT CAST(date_trunc('quarter', signup_date) AS DATE) AS cohort_quarter, COUNT(*) AS cohort_size,
       {', '.join(f"ROUND(100.0 * COUNT(*) FILTER (WHERE tenure_months >= {n}) / COUNT(*), 1) AS m{n}_retention" for n in DEFAULT.horizons)}
FROM s GROUP BY 1
"""


def cohort_retention_counts(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per cohort label (e.g. 2024Q2): customers, retained counts per horizon and their percentages (1 dp, half to even)."""
    hs = params.horizons
    groups = s.groupBy(quarter_label(c("signup_date")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"), *[_reached(n).alias(f"retained_m{n}") for n in hs]
    )
    return groups.select(
        "cohort",
        "customers",
        *[f"retained_m{n}" for n in hs],
        *[round_half_even(exact_percent(c(f"retained_m{n}"), c("customers")), 1).alias(f"retained_m{n}_pct") for n in hs],
    ).orderBy("cohort")


COHORT_RETENTION_COUNTS_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
g AS (
  SELECT CAST(year(signup_date) AS VARCHAR) || 'Q' || CAST(quarter(signup_date) AS VARCHAR) AS cohort,
         COUNT(*) AS customers,
         {', '.join(f"COUNT(*) FILTER (WHERE tenure_months >= {n}) AS retained_m{n}" for n in DEFAULT.horizons)}
  FROM s GROUP BY 1
)
SELECT cohort, customers, {', '.join(f"retained_m{n}" for n in DEFAULT.horizons)},
       {', '.join(f"round_even(100.0 * retained_m{n} / customers, 1) AS retained_m{n}_pct" for n in DEFAULT.horizons)}
FROM g
"""


def cohort_cells(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Heat-map cells (cohort, horizon, 'Month N', pct) with pct > 0; cohorts at 0 everywhere are dropped."""
    hs = params.horizons
    counts = cohort_retention_counts(s, params)
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("horizon"),
                F.lit(f"Month {n}").alias("horizon_label"),
                c(f"retained_m{n}_pct").alias("pct"),
            )
            for n in hs
        ]
    )
    return (
        counts.filter(F.greatest(*[c(f"retained_m{n}_pct") for n in hs]) > 0)
        .select("cohort", F.inline(cells))
        .filter(c("pct") > 0)
        .orderBy("cohort", "horizon")
    )


COHORT_CELLS_SQL = f"""
WITH t AS ({COHORT_RETENTION_COUNTS_SQL}),
u AS (
  {' UNION ALL '.join(f"SELECT cohort, {n} AS horizon, 'Month {n}' AS horizon_label, retained_m{n}_pct AS pct, greatest({', '.join(f'retained_m{m}_pct' for m in DEFAULT.horizons)}) AS top FROM t" for n in DEFAULT.horizons)}
)
SELECT cohort, CAST(horizon AS INTEGER) AS horizon, horizon_label, pct FROM u WHERE top > 0 AND pct > 0
"""


def cohort_survival(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per signup quarter and horizon N: customers old enough (tenure >= N) and the share still subscribed at N.

    A customer survives N when active, or when it churned after month N; a churned customer without a
    churn month does not survive.
    """
    hs = params.horizons

    def survived(n: int) -> F.Column:
        return (c("churned") == 0) | ((c("churned") == 1) & (c("churn_month") > n))

    groups = s.groupBy(quarter_start(c("signup_date")).alias("cohort_quarter")).agg(
        *[_reached(n).alias(f"_e{n}") for n in hs],
        *[F.count_if((c("tenure_months") >= n) & F.coalesce(survived(n), F.lit(False))).alias(f"_s{n}") for n in hs],
    )
    cells = F.array(
        *[F.struct(F.lit(n).alias("horizon"), c(f"_e{n}").alias("eligible"), c(f"_s{n}").alias("survived")) for n in hs]
    )
    return (
        groups.select("cohort_quarter", F.inline(cells))
        .filter(c("eligible") > 0)
        .withColumn("survival_pct", F.lit(100.0) * c("survived") / c("eligible"))
        .orderBy("cohort_quarter", "horizon")
    )


COHORT_SURVIVAL_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
u AS (
  {' UNION ALL '.join(f"SELECT CAST(date_trunc('quarter', signup_date) AS DATE) AS cohort_quarter, {n} AS horizon, tenure_months >= {n} AS eligible, tenure_months >= {n} AND (churned = 0 OR (churned = 1 AND churn_month > {n})) AS survived FROM s" for n in DEFAULT.horizons)}
)
SELECT cohort_quarter, CAST(horizon AS INTEGER) AS horizon,
       COUNT(*) FILTER (WHERE eligible) AS eligible,
       COUNT(*) FILTER (WHERE survived) AS survived,
       100.0 * COUNT(*) FILTER (WHERE survived) / COUNT(*) FILTER (WHERE eligible) AS survival_pct
FROM u GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE eligible) > 0
"""
