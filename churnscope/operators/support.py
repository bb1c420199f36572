"""Support queues: how fast tickets are closed and how many of a queue's customers leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.numeric import safe_divide
from churnscope.functions.ordered import exact_quantiles

c = F.col

_MICROS_PER_HOUR = 3_600_000_000


def ticket_resolution_report(tickets: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per priority and channel: tickets opened and closed, hours to close, and churn among the customers.

    Tickets closed before they were opened count as closed but have no hours. Tickets without a priority are
    a queue of their own; the two columns are joined as one struct, in which nulls are equal.
    """
    queued = tickets.withColumn("queue", F.struct("priority", "channel"))
    counts = queued.groupBy("queue").agg(F.count(F.lit(1)).alias("opened"), F.count("closed_at").alias("closed"))
    timed = queued.where("closed_at >= opened_at").select("queue", (F.unix_micros("closed_at") - F.unix_micros("opened_at")).alias("open_for"))
    hours = exact_quantiles(timed, "queue", "open_for", {"median": 0.5, "p90": 0.9}, range_width=_MICROS_PER_HOUR // 60)
    known = (
        queued.select("queue", "customer_id").distinct()
        .join(snapshot.select("customer_id", "churned").distinct(), "customer_id")
        .groupBy("queue")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(c("churned") == 1).alias("churned_customers"))
    )
    return (
        counts.join(hours, "queue", "left").join(known, "queue", "left").na.fill(0, ["customers", "churned_customers"])
        .select(
            "queue.priority", "queue.channel", "opened", "closed",
            (c("median") / _MICROS_PER_HOUR).alias("median_hours"),
            (c("p90") / _MICROS_PER_HOUR).alias("p90_hours"),
            "customers", "churned_customers",
            safe_divide(F.lit(100) * c("churned_customers"), c("customers")).alias("churned_pct"),
        )
        .orderBy("priority", "channel")
    )


TICKET_RESOLUTION_REPORT_SQL = """
WITH t AS (SELECT *, CASE WHEN closed_at >= opened_at THEN (epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0 END AS hours
           FROM ticket_log),
a AS (SELECT DISTINCT customer_id, churned FROM account_snapshot)
SELECT priority, channel, COUNT(*) AS opened, COUNT(closed_at) AS closed,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
       COUNT(DISTINCT a.customer_id) AS customers, COUNT(DISTINCT a.customer_id) FILTER (WHERE churned = 1) AS churned_customers,
       100.0 * COUNT(DISTINCT a.customer_id) FILTER (WHERE churned = 1) / NULLIF(COUNT(DISTINCT a.customer_id), 0) AS churned_pct
FROM t LEFT JOIN a USING (customer_id) GROUP BY priority, channel
"""
