"""Reports on what customers were billed: revenue movement, revenue kept by cohorts, and billing errors.

A customer can have several billing lines in a month and lines can be delivered twice, so revenue is summed
over distinct lines. A month without lines counts as no revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.functions.numeric import safe_divide

c = F.col

REVENUE_HORIZONS = (3, 6, 12, 24)


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def _months_apart(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def _amount() -> Column:
    return c("monthly_price") * F.coalesce(c("seats"), F.lit(0))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``customer_id, month, amount`` of every billing line, redelivered copies once."""
    once = lines.select("line_id", "customer_id", "month", "monthly_price", "seats").distinct()
    return once.select("customer_id", _month(c("month")).alias("month"), _amount().alias("amount"))


def billed_revenue_movement(lines: DataFrame) -> DataFrame:
    """Per month: opening revenue, new, reactivated, expanded, contracted and churned revenue, closing revenue.

    Every billed month of a customer is compared with the customer's billed month before and after it. It
    counts towards its own month, and towards the next one as opening revenue and, if nothing follows, churn.
    """
    billed = distinct_lines(lines).groupBy("customer_id", "month").agg(F.sum("amount").alias("mrr")).where("mrr > 0")
    history = Window.partitionBy("customer_id").orderBy("month")
    next_month = F.add_months("month", 1).alias("month")
    before, none = c("_before"), F.lit(0).cast("long")
    continued = F.coalesce(c("_last_month") == F.add_months("month", -1), F.lit(False))
    followed = F.coalesce(c("_next_month") == F.add_months("month", 1), F.lit(False))

    def only(condition: Column, value: Column, name: str) -> Column:
        return F.when(condition, value).otherwise(none).alias(name)

    own = F.struct(
        c("month"),
        none.alias("opening_mrr"),
        only(before.isNull(), c("mrr"), "new_mrr"),
        only(before.isNotNull() & ~continued, c("mrr"), "reactivated_mrr"),
        only(continued, F.greatest(c("mrr") - before, none), "expansion_mrr"),
        only(continued, F.greatest(before - c("mrr"), none), "contraction_mrr"),
        none.alias("churned_mrr"),
        c("mrr").alias("closing_mrr"),
    )
    figures = ["opening_mrr", "new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "closing_mrr"]
    carried = {"opening_mrr": c("mrr"), "churned_mrr": F.when(followed, none).otherwise(c("mrr"))}
    after = F.struct(next_month, *[carried.get(n, none).alias(n) for n in figures])
    moves = (
        billed.withColumn("_before", F.lag("mrr").over(history))
        .withColumn("_last_month", F.lag("month").over(history))
        .withColumn("_next_month", F.lead("month").over(history))
        .select(F.inline(F.array(own, after)))
        .groupBy("month")
        .agg(*[F.sum(n).alias(n) for n in figures])
    )
    span = lines.agg(F.min(_month(c("month"))).alias("first"), F.max(_month(c("month"))).alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return months.join(moves, "month", "left").select("month", *[F.coalesce(c(n), none).alias(n) for n in figures]).orderBy("month")


BILLED_REVENUE_MOVEMENT_SQL = """
WITH l AS (SELECT DISTINCT * FROM monthly_billing),
m AS (SELECT unnest(generate_series(min(date_trunc('month', month)), max(date_trunc('month', month)), INTERVAL 1 MONTH))::DATE AS month
      FROM l),
r AS (SELECT customer_id, date_trunc('month', month)::DATE AS month, SUM(monthly_price * COALESCE(seats, 0)) AS mrr FROM l GROUP BY ALL),
g AS (SELECT k.customer_id, m.month, COALESCE(r.mrr, 0) AS now
      FROM (SELECT DISTINCT customer_id FROM l) k CROSS JOIN m LEFT JOIN r ON r.customer_id = k.customer_id AND r.month = m.month),
p AS (SELECT *, COALESCE(lag(now) OVER w, 0) AS was,
             COALESCE(max(now) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever
      FROM g WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT month, CAST(SUM(was) AS BIGINT) AS opening_mrr,
       CAST(SUM(CASE WHEN ever = 0 THEN now ELSE 0 END) AS BIGINT) AS new_mrr,
       CAST(SUM(CASE WHEN ever > 0 AND was = 0 THEN now ELSE 0 END) AS BIGINT) AS reactivated_mrr,
       CAST(SUM(CASE WHEN was > 0 AND now > was THEN now - was ELSE 0 END) AS BIGINT) AS expansion_mrr,
       CAST(SUM(CASE WHEN now > 0 AND now < was THEN was - now ELSE 0 END) AS BIGINT) AS contraction_mrr,
       CAST(SUM(CASE WHEN now = 0 THEN was ELSE 0 END) AS BIGINT) AS churned_mrr,
       CAST(SUM(now) AS BIGINT) AS closing_mrr
FROM p GROUP BY month
"""


def revenue_cohort_retention(snapshot: DataFrame, lines: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per signup quarter and horizon: the share of starting revenue that is still billed that many months later.

    A customer counts at most with the starting revenue, so growth of one never hides the loss of another.
    Only customers whose horizon lies before the as-of month take part.
    """
    signups = snapshot.select("customer_id", "signup_date").distinct()
    since = _months_apart(c("month"), c("signup_date"))
    sums = [F.coalesce(F.sum(F.when(c("_since") == n, c("amount"))), F.lit(0)).alias(f"_{n}") for n in (0, *REVENUE_HORIZONS)]
    customers = (
        distinct_lines(lines)
        .join(signups, "customer_id")
        .withColumn("_since", since)
        .where(c("_since").isin(0, *REVENUE_HORIZONS))
        .groupBy("customer_id", "signup_date")
        .agg(*sums)
        .where(c("_0") > 0)
    )
    horizons = F.array(*[F.struct(F.lit(n).alias("horizon"), F.least("_0", f"_{n}").alias("_kept")) for n in REVENUE_HORIZONS])
    return (
        customers.select("signup_date", "_0", F.inline(horizons))
        .where(c("horizon") < _months_apart(F.lit(params.as_of), c("signup_date")))
        .groupBy(F.trunc("signup_date", "quarter").alias("cohort_quarter"), "horizon")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_0").alias("start_mrr"), F.sum("_kept").alias("retained_mrr"))
        .withColumn("retention_pct", safe_divide(F.lit(100) * c("retained_mrr"), c("start_mrr")))
        .orderBy("cohort_quarter", "horizon")
    )


REVENUE_COHORT_RETENTION_SQL = """
WITH r AS (SELECT customer_id, date_trunc('month', month) AS month, SUM(monthly_price * COALESCE(seats, 0)) AS mrr
           FROM (SELECT DISTINCT * FROM monthly_billing) GROUP BY ALL),
s AS (SELECT DISTINCT a.customer_id, a.signup_date, r.mrr AS start
      FROM account_snapshot a JOIN r ON r.customer_id = a.customer_id AND r.month = date_trunc('month', a.signup_date)
      WHERE r.mrr > 0),
h AS (SELECT s.*, n.horizon, date_trunc('month', signup_date) + to_months(n.horizon) AS due
      FROM s CROSS JOIN (VALUES (3), (6), (12), (24)) n(horizon))
SELECT date_trunc('quarter', signup_date)::DATE AS cohort_quarter, horizon, COUNT(*) AS customers,
       CAST(SUM(start) AS BIGINT) AS start_mrr, CAST(SUM(least(start, COALESCE(r.mrr, 0))) AS BIGINT) AS retained_mrr,
       100.0 * SUM(least(start, COALESCE(r.mrr, 0))) / SUM(start) AS retention_pct
FROM h LEFT JOIN r ON r.customer_id = h.customer_id AND r.month = h.due
WHERE due <= DATE '2025-05-01' GROUP BY ALL
"""


def billing_reconciliation(snapshot: DataFrame, lines: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Customers whose bill of the last month before the as-of date differs from their record, and how."""
    last = F.add_months(_month(F.lit(params.as_of)), -1)
    month = lines.where((c("month") >= last) & (c("month") < F.add_months(last, 1)))
    billed = distinct_lines(month).groupBy("customer_id").agg(F.sum("amount").alias("billed_mrr"))
    expected = snapshot.select("customer_id", "monthly_price", "seats", "churned").distinct().select(
        "customer_id", "churned", F.when(c("churned") == 0, _amount()).otherwise(0).alias("expected_mrr")
    )
    issue = (
        F.when(c("churned").isNull(), "no record")
        .when(c("churned") == 1, "billed after leaving")
        .when(c("billed_mrr") == 0, "not billed")
        .otherwise("amount differs")
    )
    return (
        expected.join(billed, "customer_id", "full")
        .na.fill(0, ["expected_mrr", "billed_mrr"])
        .where(c("expected_mrr") != c("billed_mrr"))
        .select("customer_id", "expected_mrr", "billed_mrr", (c("billed_mrr") - c("expected_mrr")).alias("difference"), issue.alias("issue"))
    )


BILLING_RECONCILIATION_SQL = """
WITH b AS (SELECT customer_id, CAST(SUM(monthly_price * COALESCE(seats, 0)) AS BIGINT) AS billed
           FROM (SELECT DISTINCT * FROM monthly_billing) WHERE date_trunc('month', month) = DATE '2025-05-01' GROUP BY customer_id),
a AS (SELECT DISTINCT customer_id, churned, CASE WHEN churned = 0 THEN monthly_price * COALESCE(seats, 0) ELSE 0 END AS expected
      FROM account_snapshot)
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, COALESCE(expected, 0) AS expected_mrr, COALESCE(billed, 0) AS billed_mrr,
       COALESCE(billed, 0) - COALESCE(expected, 0) AS difference,
       CASE WHEN a.customer_id IS NULL THEN 'no record' WHEN churned = 1 THEN 'billed after leaving'
            WHEN COALESCE(billed, 0) = 0 THEN 'not billed' ELSE 'amount differs' END AS issue
FROM a FULL JOIN b ON a.customer_id = b.customer_id WHERE COALESCE(billed, 0) <> COALESCE(expected, 0)
"""
