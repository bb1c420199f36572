"""The whole customer snapshot built from operational data: billing, usage and tickets.

The customer export is only asked who the customers are and for what does not change after signup. Plan, price and
seats come from the last month that was billed, whether a customer left from that month's distance to the as-of date,
usage and tickets from their logs, and the upsell label from the readiness rule on these new values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.functions.rules import upsell_points
from churnscope.operators.rule_scores import POINTS_SQL
from churnscope.operators.usage import SNAPSHOT_USAGE_SQL, snapshot_from_activity
from churnscope.session import table_path
from churnscope.sources.events import delivered_events
from churnscope.sources.stored import store
from churnscope.sources.tables import SNAPSHOT_COLUMNS, read_table

c = F.col


def last_billed(lines: DataFrame) -> DataFrame:
    """``customer_id, last_month, seats, plan, monthly_price`` of each customer's last month with a billing line.

    Seats add up over the month's lines. Plan and price are those of its dearest line, of equal ones the first.
    """
    once = lines.select("line_id", "customer_id", F.trunc("month", "month").alias("last_month"), "plan", "seats", "monthly_price").distinct()
    months = once.groupBy("customer_id", "last_month").agg(
        F.sum(F.coalesce("seats", F.lit(0))).alias("seats"),
        F.max_by(F.struct("plan", "monthly_price"), F.struct("monthly_price", -c("line_id"))).alias("line"),
    )
    latest = months.groupBy("customer_id").agg(F.max_by(F.struct("last_month", "seats", "line"), "last_month").alias("at"))
    return latest.select("customer_id", "at.last_month", "at.seats", "at.line.plan", "at.line.monthly_price")


def build_snapshot(customers: DataFrame, lines: DataFrame, events: DataFrame, tickets: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per customer of ``customers``, with the columns and types of the exported snapshot.

    Customers without any billing line count as gone in their first month. Pauses in billing don't matter.
    """
    lasting = customers.select("customer_id", "signup_date", "tenure_months", "company_size", "industry", "country").distinct()
    joined = lasting.join(last_billed(lines), "customer_id", "left")
    months = F.months_between(c("last_month"), F.trunc("signup_date", "month")).cast("long") + 1
    left = F.coalesce(c("last_month") < F.trunc(F.date_sub(F.lit(params.as_of), 1), "month"), F.lit(True))
    labelled = joined.withColumns({
        "churned": left.cast("long"),
        "churn_month": F.when(left, F.greatest(F.coalesce(months, F.lit(1)), F.lit(1))),
        "upsell_flag": F.lit(0),
        **{n: F.lit(0) for n in ("apps_used", "monthly_logins", "support_tickets")},
    })
    active = snapshot_from_activity(labelled, events, tickets, params)
    ready = (c("churned") == 0) & ~c("plan").eqNullSafe(params.top_plan) & (upsell_points() >= 4)
    return active.withColumn("upsell_flag", ready.cast("long")).select(*SNAPSHOT_COLUMNS)


def snapshot_from_billing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the snapshot from the tables in ``data_dir``, write it and return it."""
    built = build_snapshot(
        read_table(spark, data_dir, "account_snapshot"), read_table(spark, data_dir, "monthly_billing"), delivered_events(spark, data_dir), read_table(spark, data_dir, "ticket_log")
    )
    return store(built, table_path(spark, "customer_snapshot_from_billing", out_dir, data_dir))


SNAPSHOT_FROM_BILLING_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, customer_id, date_trunc('month', month) AS m, plan, seats, monthly_price FROM monthly_billing),
last AS (SELECT * FROM l QUALIFY m = max(m) OVER (PARTITION BY customer_id)),
b AS (
  SELECT customer_id, max(m) AS m, CAST(SUM(COALESCE(seats, 0)) AS BIGINT) AS seats FROM last GROUP BY customer_id
),
p AS (SELECT * FROM last QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY monthly_price DESC, line_id) = 1),
{SNAPSHOT_USAGE_SQL},
s AS (
  SELECT a.customer_id, a.signup_date, p.plan, p.monthly_price,
         CAST(greatest(1, COALESCE(ef.apps, 0)) AS BIGINT) AS apps_used, CAST(COALESCE(ef.logins, 0) AS BIGINT) AS monthly_logins,
         CAST(COALESCE(tf.tickets, 0) AS BIGINT) AS support_tickets, b.seats, a.company_size, a.industry, a.country, a.tenure_months,
         CAST(CASE WHEN b.m = DATE '2025-05-01' THEN 0 ELSE 1 END AS BIGINT) AS churned,
         CASE WHEN b.m IS NULL THEN 1
              WHEN b.m < DATE '2025-05-01' THEN greatest(1, date_diff('month', date_trunc('month', a.signup_date), b.m) + 1) END AS churn_month
  FROM (SELECT DISTINCT * FROM account_snapshot) a
  LEFT JOIN b USING (customer_id) LEFT JOIN p USING (customer_id) LEFT JOIN ef USING (customer_id) LEFT JOIN tf USING (customer_id)
)
SELECT *, CAST(CASE WHEN churned = 0 AND plan IS DISTINCT FROM 'Suite' AND {POINTS_SQL} >= 4 THEN 1 ELSE 0 END AS BIGINT) AS upsell_flag
FROM s
"""
