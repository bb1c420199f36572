"""Support tickets: status normalisation, timestamp checks and the clean ticket table.

Status values drift in case and trailing spaces; they are trimmed and lower-cased. A ticket closed
before it was opened keeps its row, loses its closing time and is flagged ``time_valid = false``;
those tickets are also written to a separate report table for the support team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.times import seconds_between
from churnscope.session import table_path
from churnscope.sources.stored import store
from churnscope.sources.tables import read_table

c = F.col
TICKET_COLUMNS = [
    "ticket_id", "customer_id", "opened_at", "closed_at", "status", "priority", "channel", "subject", "body",
    "time_valid", "resolution_hours", "known_customer",
]


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_log")


def normalised_status(col: F.Column) -> F.Column:
    return F.lower(F.trim(col))


def clean_tickets(tickets: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Tickets with normalised status, checked times, resolution hours and whether the customer is known."""
    valid = c("closed_at").isNull() | (c("closed_at") >= c("opened_at"))
    known = customer_ids.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
    return (
        tickets.withColumn("status", normalised_status(c("status")))
        .withColumn("time_valid", valid)
        .withColumn("closed_at", F.when(valid, c("closed_at")))
        .withColumn("resolution_hours", seconds_between(c("opened_at"), c("closed_at")) / F.lit(3600.0))
        .join(known, on="customer_id", how="left")
        .withColumn("known_customer", F.coalesce(c("known_customer"), F.lit(False)))
        .select(*TICKET_COLUMNS)
    )


def ticket_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean ticket table and the report of tickets closed before opening; return the clean table."""
    tickets = read_tickets(spark, data_dir)
    snapshot_ids = read_table(spark, data_dir, "account_snapshot").select("customer_id")
    clean = clean_tickets(tickets, snapshot_ids)
    stored = store(clean, table_path(spark, "tickets_clean", out_dir, data_dir))
    invalid = tickets.filter(c("closed_at") < c("opened_at")).select("ticket_id", "customer_id", "opened_at", "closed_at")
    store(invalid, table_path(spark, "tickets_closed_before_opened", out_dir, data_dir))
    return stored


TICKET_LOG_INGEST_SQL = """
WITH k AS (SELECT DISTINCT customer_id FROM account_snapshot)
SELECT t.ticket_id, t.customer_id, t.opened_at,
       CASE WHEN t.closed_at IS NULL OR t.closed_at >= t.opened_at THEN t.closed_at END AS closed_at,
       lower(trim(t.status)) AS status, t.priority, t.channel, t.subject, t.body,
       (t.closed_at IS NULL OR t.closed_at >= t.opened_at) AS time_valid,
       CASE WHEN t.closed_at >= t.opened_at THEN (epoch_us(t.closed_at) - epoch_us(t.opened_at)) / 3600000000.0 END AS resolution_hours,
       k.customer_id IS NOT NULL AS known_customer
FROM ticket_log t LEFT JOIN k ON k.customer_id = t.customer_id
"""
