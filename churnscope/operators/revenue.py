"""Recurring-revenue reports: MRR movement, compounding roll-forward, lifetime value, net and gross retention.

MRR of a customer is price per seat times seats. Movement by month is one aggregation: every customer
contributes to exactly one side (new MRR in its signup month when active, churned MRR in the month it
left when churned), so both sides come out of a single shuffle with conditional sums and no join.

The roll-forward carries a rounded balance from month to month, which no window frame expresses. The
months are few (bounded by the calendar span, not by the number of customers), so the monthly totals
are gathered into one array and folded with the SQL ``aggregate`` higher-order function on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.functions.numeric import exact_mean, exact_percent, round_half_even, round_half_up
from churnscope.functions.rules import band, churn_month_start, month_start, mrr
from churnscope.sources.changes import SNAPSHOT_APPLY_UPDATES_SQL
from churnscope.sources.snapshot import CUSTOMERS_SQL

c = F.col


def mrr_movement(s: DataFrame) -> DataFrame:
    """Monthly new, churned and net new MRR in the report's original form.

    The new side is grouped by (signup month, plan) and the churn side by month, then joined on month
    only, so a month's churned MRR repeats on each of its plan rows, and months with churn but no new
    active MRR have no row. Kept as is because published figures were computed this way; the
    corrected form is :func:`mrr_movement_by_month`.
    """
    new_side = (
        s.filter(c("churned") == 0)
        .groupBy(month_start(c("signup_date")).alias("month"), "plan")
        .agg(F.coalesce(F.sum(mrr()), F.lit(0)).alias("new_mrr"))
    )
    churn_side = (
        s.filter((c("churned") == 1) & c("churn_month").isNotNull())
        .groupBy(churn_month_start().alias("month"))
        .agg(F.coalesce(F.sum(mrr()), F.lit(0)).alias("churn_mrr"))
    )
    return (
        new_side.join(churn_side, on="month", how="left")
        .select(
            "month",
            "new_mrr",
            F.coalesce(c("churn_mrr"), F.lit(0)).alias("churn_mrr"),
            (c("new_mrr") - F.coalesce(c("churn_mrr"), F.lit(0))).alias("net_new_mrr"),
        )
        .orderBy("month")
    )


MRR_MOVEMENT_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
m AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, plan,
         CAST(COALESCE(SUM(monthly_price * seats), 0) AS BIGINT) AS new_mrr
  FROM s WHERE churned = 0 GROUP BY 1, 2
),
ch AS (
  SELECT CAST(date_trunc('month', signup_date) + INTERVAL 1 MONTH * churn_month AS DATE) AS month,
         CAST(COALESCE(SUM(monthly_price * seats), 0) AS BIGINT) AS churn_mrr
  FROM s WHERE churned = 1 AND churn_month IS NOT NULL GROUP BY 1
)
SELECT m.month, m.new_mrr, COALESCE(ch.churn_mrr, 0) AS churn_mrr, m.new_mrr - COALESCE(ch.churn_mrr, 0) AS net_new_mrr
FROM m LEFT JOIN ch USING (month)
"""


def mrr_movement_by_month(s: DataFrame) -> DataFrame:
    """Monthly new, churned and net new MRR, one row per month, churn-only months included."""
    is_new = c("churned") == 0
    is_churn = (c("churned") == 1) & c("churn_month").isNotNull()
    month = F.when(is_new, month_start(c("signup_date"))).when(is_churn, churn_month_start())
    return (
        s.select(month.alias("month"), is_new.alias("_new"), mrr().alias("_mrr"))
        .filter(c("month").isNotNull())
        .groupBy("month")
        .agg(
            F.coalesce(F.sum(F.when(c("_new"), c("_mrr"))), F.lit(0)).alias("new_mrr"),
            F.coalesce(F.sum(F.when(~c("_new"), c("_mrr"))), F.lit(0)).alias("churn_mrr"),
        )
        .withColumn("net_new_mrr", c("new_mrr") - c("churn_mrr"))
        .orderBy("month")
    )


MRR_MOVEMENT_BY_MONTH_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
e AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, monthly_price * seats AS new_mrr, 0 AS churn_mrr
  FROM s WHERE churned = 0
  UNION ALL
  SELECT CAST(date_trunc('month', signup_date) + INTERVAL 1 MONTH * churn_month AS DATE), 0, monthly_price * seats
  FROM s WHERE churned = 1 AND churn_month IS NOT NULL
)
SELECT month, CAST(COALESCE(SUM(new_mrr), 0) AS BIGINT) AS new_mrr, CAST(COALESCE(SUM(churn_mrr), 0) AS BIGINT) AS churn_mrr,
       CAST(COALESCE(SUM(new_mrr), 0) - COALESCE(SUM(churn_mrr), 0) AS BIGINT) AS net_new_mrr
FROM e GROUP BY month
"""


def monthly_new_mrr(s: DataFrame) -> DataFrame:
    """New MRR of active customers per signup month (months with active signups only)."""
    return (
        s.filter(c("churned") == 0)
        .groupBy(month_start(c("signup_date")).alias("month"))
        .agg(F.coalesce(F.sum(mrr()), F.lit(0)).alias("new_mrr"))
    )


_ROLL_ROW = "struct<month:date,new_mrr:bigint,expansion_mrr:bigint,churn_mrr:bigint,closing_mrr:bigint>"


def rollforward(monthly: DataFrame, opening: float, expansion: float, churn: float) -> DataFrame:
    """Compounding roll-forward over every calendar month between the first and last month of ``monthly``.

    ``monthly`` has (month, new_mrr). Per month, from the carried base: expansion = round(base*e),
    churn = -round(base*c), closing = round(base + new + base*e - base*c) from unrounded parts, with
    rounding half to even in double arithmetic; the closing is the next month's base.
    """
    e, ch, o = (f"CAST({float(v)!r} AS DOUBLE)" for v in (expansion, churn, opening))
    closing = f"bround(acc.base + x.new_mrr + acc.base * {e} - acc.base * {ch}, 0)"
    fold = f"""
      aggregate(
        series,
        named_struct('base', {o}, 'rows', CAST(array() AS array<{_ROLL_ROW}>)),
        (acc, x) -> named_struct(
          'base', {closing},
          'rows', concat(acc.rows, array(named_struct(
             'month', x.month,
             'new_mrr', x.new_mrr,
             'expansion_mrr', CAST(bround(acc.base * {e}, 0) AS BIGINT),
             'churn_mrr', CAST(-bround(acc.base * {ch}, 0) AS BIGINT),
             'closing_mrr', CAST({closing} AS BIGINT))))),
        acc -> acc.rows)
    """
    gathered = monthly.agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", "new_mrr"))).alias("by_month"),
    ).filter(c("first").isNotNull())
    series = F.transform(
        F.sequence(c("first"), c("last"), F.expr("INTERVAL 1 MONTH")),
        lambda m: F.struct(
            m.alias("month"), F.coalesce(F.try_element_at(c("by_month"), m), F.lit(0).cast("long")).alias("new_mrr")
        ),
    )
    return (
        gathered.select(series.alias("series"))
        .select(F.inline(F.expr(fold)))
        .orderBy("month")
    )


def mrr_rollforward(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Roll-forward of MRR from an opening balance with real new MRR and parameter expansion / churn rates."""
    return rollforward(
        monthly_new_mrr(s), params.rollforward_opening, params.rollforward_expansion, params.rollforward_churn
    )


MRR_ROLLFORWARD_SQL = f"""
WITH RECURSIVE s AS ({CUSTOMERS_SQL}),
m AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month,
         CAST(COALESCE(SUM(monthly_price * seats), 0) AS BIGINT) AS new_mrr
  FROM s WHERE churned = 0 GROUP BY 1
),
span AS (
  SELECT CAST(g.month AS DATE) AS month, row_number() OVER (ORDER BY g.month) AS i
  FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m) g
),
series AS (SELECT span.month, span.i, COALESCE(m.new_mrr, 0) AS new_mrr FROM span LEFT JOIN m USING (month)),
r AS (
  SELECT i, month, new_mrr,
         CAST(round_even(480000.0::DOUBLE * 0.0175::DOUBLE, 0) AS BIGINT) AS expansion_mrr,
         CAST(-round_even(480000.0::DOUBLE * 0.0415::DOUBLE, 0) AS BIGINT) AS churn_mrr,
         round_even(480000.0::DOUBLE + new_mrr + 480000.0::DOUBLE * 0.0175::DOUBLE - 480000.0::DOUBLE * 0.0415::DOUBLE, 0) AS base
  FROM series WHERE i = 1
  UNION ALL
  SELECT x.i, x.month, x.new_mrr,
         CAST(round_even(r.base * 0.0175::DOUBLE, 0) AS BIGINT),
         CAST(-round_even(r.base * 0.0415::DOUBLE, 0) AS BIGINT),
         round_even(r.base + x.new_mrr + r.base * 0.0175::DOUBLE - r.base * 0.0415::DOUBLE, 0)
  FROM r JOIN series x ON x.i = r.i + 1
)
SELECT month, new_mrr, expansion_mrr, churn_mrr, CAST(base AS BIGINT) AS closing_mrr FROM r
"""


def mrr_growth(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Growth (%) of the rolled-forward MRR from the first month's closing to the last month's closing."""
    roll = mrr_rollforward(s, params)
    return roll.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min_by("closing_mrr", "month").alias("first_mrr"),
        F.max_by("closing_mrr", "month").alias("last_mrr"),
    ).withColumn(
        "growth_pct",
        F.lit(100.0) * F.try_divide((c("last_mrr") - c("first_mrr")).cast("double"), c("first_mrr").cast("double")),
    )


MRR_GROWTH_SQL = f"""
WITH roll AS ({MRR_ROLLFORWARD_SQL})
SELECT min(month) AS first_month, max(month) AS last_month,
       arg_min(closing_mrr, month) AS first_mrr, arg_max(closing_mrr, month) AS last_mrr,
       100.0 * (arg_max(closing_mrr, month) - arg_min(closing_mrr, month)) / NULLIF(arg_min(closing_mrr, month), 0) AS growth_pct
FROM roll
"""


def ltv_by_plan(s: DataFrame) -> DataFrame:
    """Per plan: average MRR (2 dp), average tenure (1 dp), average realised LTV = MRR x tenure (2 dp), churn rate (2 dp)."""
    return (
        s.groupBy("plan")
        .agg(
            exact_mean(mrr()).alias("_mrr"),
            exact_mean(c("tenure_months")).alias("_tenure"),
            exact_mean(mrr() * c("tenure_months")).alias("_ltv"),
            F.sum("churned").alias("_churned"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            "plan",
            round_half_up(c("_mrr"), 2).alias("avg_monthly_revenue"),
            round_half_up(c("_tenure"), 1).alias("avg_tenure_months"),
            round_half_up(c("_ltv"), 2).alias("avg_ltv"),
            round_half_up(exact_percent(c("_churned"), c("_n")), 2).alias("churn_rate_pct"),
        )
        .orderBy(c("avg_ltv").desc_nulls_last(), "plan")
    )


LTV_BY_PLAN_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT plan, ROUND(AVG(monthly_price * seats), 2) AS avg_monthly_revenue,
       ROUND(AVG(tenure_months), 1) AS avg_tenure_months,
       ROUND(AVG(monthly_price * seats * tenure_months), 2) AS avg_ltv,
       ROUND(100.0 * SUM(churned) / COUNT(*), 2) AS churn_rate_pct
FROM s GROUP BY plan
"""


def ltv_churn_adjusted(s: DataFrame, catalog: DataFrame) -> DataFrame:
    """Churn-adjusted LTV per catalogue plan: list price x average seats / max(churn rate, 1 %), whole number, half to even."""
    groups = s.groupBy("plan").agg(
        F.avg("churned").alias("churn_rate"),
        F.avg("tenure_months").alias("avg_tenure"),
        F.avg("seats").alias("avg_seats"),
    )
    return (
        catalog.select("ordinal", "plan", c("monthly_price").alias("list_price"))
        .join(groups, on="plan", how="left")
        .withColumn("monthly_revenue", c("list_price") * c("avg_seats"))
        .withColumn("ltv", F.bround(c("monthly_revenue") / F.greatest(c("churn_rate"), F.lit(0.01)), 0))
        .select("ordinal", "plan", "churn_rate", "avg_tenure", "avg_seats", "list_price", "monthly_revenue", "ltv")
        .orderBy("ordinal")
    )


LTV_CHURN_ADJUSTED_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
g AS (SELECT plan, AVG(churned) AS churn_rate, AVG(tenure_months) AS avg_tenure, AVG(seats) AS avg_seats FROM s GROUP BY plan)
SELECT p.ordinal, p.plan, g.churn_rate, g.avg_tenure, g.avg_seats, p.monthly_price AS list_price,
       p.monthly_price * g.avg_seats AS monthly_revenue,
       round_even(p.monthly_price * g.avg_seats / greatest(g.churn_rate, 0.01), 0) AS ltv
FROM plan_catalog p LEFT JOIN g ON g.plan = p.plan
"""


def nrr_by_plan(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Net revenue retention per plan around a cutoff date, over customers with known seats.

    start = MRR signed up before the cutoff; expansion = (price - base price) x seats of active customers
    signed up since (negative below the base price); churned = MRR of churned customers. Plans whose
    start is not positive have no row. NRR % is rounded to 1 dp, half up.
    """
    cutoff = F.lit(params.nrr_cutoff)
    base = F.lit(params.nrr_base_price)
    before = c("signup_date") < cutoff
    return (
        s.filter(c("seats").isNotNull())
        .groupBy("plan")
        .agg(
            F.sum(F.when(before, mrr()).otherwise(0)).alias("start_mrr"),
            F.sum(F.when(~before & (c("churned") == 0), (c("monthly_price") - base) * c("seats")).otherwise(0)).alias(
                "expansion_mrr"
            ),
            F.sum(F.when(c("churned") == 1, mrr()).otherwise(0)).alias("churned_mrr"),
        )
        .filter(c("start_mrr") > 0)
        .withColumn(
            "nrr_pct",
            round_half_up(
                exact_percent(c("start_mrr") + c("expansion_mrr") - c("churned_mrr"), c("start_mrr")), 1
            ),
        )
        .orderBy(c("nrr_pct").desc(), "plan")
    )


NRR_BY_PLAN_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
p AS (
  SELECT plan,
         CAST(SUM(CASE WHEN signup_date < DATE '2024-01-01' THEN monthly_price * seats ELSE 0 END) AS BIGINT) AS start_mrr,
         CAST(SUM(CASE WHEN signup_date >= DATE '2024-01-01' AND churned = 0 THEN (monthly_price - 20) * seats ELSE 0 END) AS BIGINT) AS expansion_mrr,
         CAST(SUM(CASE WHEN churned = 1 THEN monthly_price * seats ELSE 0 END) AS BIGINT) AS churned_mrr
  FROM s WHERE seats IS NOT NULL GROUP BY plan
)
SELECT plan, start_mrr, expansion_mrr, churned_mrr,
       ROUND(100.0 * (start_mrr + expansion_mrr - churned_mrr) / start_mrr, 1) AS nrr_pct
FROM p WHERE start_mrr > 0
"""


RETENTION_BANDS = [(90.0, "below_90"), (100.0, "below_100")]


def gross_retention_by_plan(s: DataFrame, catalog: DataFrame) -> DataFrame:
    """Retention-based revenue retention per catalogue plan: (1 - churn rate) x 100, 1 dp half to even, with a band."""
    groups = s.groupBy("plan").agg(F.count(F.lit(1)).alias("_n"), F.sum("churned").alias("_k"))
    pct = round_half_even(exact_percent(c("_n") - c("_k"), c("_n")), 1)
    return (
        catalog.select("ordinal", "plan")
        .join(groups, on="plan", how="left")
        .withColumn("retention_pct", pct)
        .withColumn("band", band(c("retention_pct"), RETENTION_BANDS, "at_least_100"))
        .select("ordinal", "plan", "retention_pct", "band")
        .orderBy("ordinal")
    )


GROSS_RETENTION_BY_PLAN_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
g AS (SELECT plan, COUNT(*) AS n, SUM(churned) AS k FROM s GROUP BY plan),
r AS (SELECT p.ordinal, p.plan, round_even(100.0 * (g.n - g.k) / g.n, 1) AS retention_pct
      FROM plan_catalog p LEFT JOIN g ON g.plan = p.plan)
SELECT ordinal, plan, retention_pct,
       CASE WHEN retention_pct IS NULL THEN NULL WHEN retention_pct < 90 THEN 'below_90'
            WHEN retention_pct < 100 THEN 'below_100' ELSE 'at_least_100' END AS band
FROM r
"""


def mrr_quantiles_approx(s: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of active customers' MRR per plan (rank error 1/accuracy)."""
    q = F.percentile_approx(mrr().cast("double"), [0.5, 0.9], accuracy)
    return (
        s.filter((c("churned") == 0) & c("seats").isNotNull())
        .groupBy("plan")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
        .select("plan", "customers", c("_q")[0].alias("p50_mrr"), c("_q")[1].alias("p90_mrr"))
        .orderBy("plan")
    )


def customer_mrr(table: DataFrame) -> DataFrame:
    """(customer_id, mrr) where mrr counts only active customers with known price and seats, else 0."""
    value = F.when((c("churned") == 0) & c("monthly_price").isNotNull() & c("seats").isNotNull(), mrr()).otherwise(0)
    return table.select("customer_id", value.alias("mrr"))


BRIDGE_CATEGORIES = ["new", "expansion", "contraction", "churn", "unchanged"]


def mrr_change_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """MRR bridge between two customer tables: new, expansion, contraction, churn and unchanged customers."""
    joined = customer_mrr(before).withColumnRenamed("mrr", "b").join(
        customer_mrr(after).withColumnRenamed("mrr", "a"), on="customer_id", how="full"
    )
    b, a = F.coalesce(c("b"), F.lit(0)), F.coalesce(c("a"), F.lit(0))
    category = (
        F.when((b == 0) & (a > 0), F.lit("new"))
        .when((b > 0) & (a == 0), F.lit("churn"))
        .when((b > 0) & (a > 0) & (a > b), F.lit("expansion"))
        .when((b > 0) & (a > 0) & (a < b), F.lit("contraction"))
        .otherwise(F.lit("unchanged"))
    )
    return (
        joined.select(category.alias("category"), b.alias("b"), a.alias("a"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("b").alias("mrr_before"),
            F.sum("a").alias("mrr_after"),
            F.sum(c("a") - c("b")).alias("mrr_delta"),
        )
        .orderBy("category")
    )


MRR_CHANGE_BRIDGE_SQL = f"""
WITH b AS (SELECT customer_id, CASE WHEN churned = 0 AND monthly_price IS NOT NULL AND seats IS NOT NULL
                               THEN monthly_price * seats ELSE 0 END AS mrr
           FROM (SELECT DISTINCT * FROM account_snapshot)),
a AS (SELECT customer_id, CASE WHEN churned = 0 AND monthly_price IS NOT NULL AND seats IS NOT NULL
                          THEN monthly_price * seats ELSE 0 END AS mrr
      FROM ({SNAPSHOT_APPLY_UPDATES_SQL})),
j AS (SELECT coalesce(b.mrr, 0) AS b, coalesce(a.mrr, 0) AS a FROM b FULL JOIN a ON b.customer_id = a.customer_id)
SELECT CASE WHEN b = 0 AND a > 0 THEN 'new' WHEN b > 0 AND a = 0 THEN 'churn'
            WHEN b > 0 AND a > b THEN 'expansion' WHEN b > 0 AND a > 0 AND a < b THEN 'contraction'
            ELSE 'unchanged' END AS category,
       COUNT(*) AS customers, SUM(b) AS mrr_before, SUM(a) AS mrr_after, SUM(a - b) AS mrr_delta
FROM j GROUP BY 1
"""
