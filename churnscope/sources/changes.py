"""The customer change feed: latest-change merge, the maintained customer table and its history.

A change is a full customer record ('upsert') or an erasure ('delete'), ordered by ``change_seq``.
Changes can arrive late and twice, so order of arrival means nothing: per customer the change with the
largest ``change_seq`` wins. The maintained table keeps a tombstone for deleted customers (their
winning ``change_seq``), so a change that arrives after a delete but was committed before it cannot
bring the customer back. Merging the same feed twice changes nothing.

The per-customer winner is an aggregate (``max_by`` over ``change_seq``), not a window, so a customer
with very many changes is reduced map-side before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.config import DEFAULT, Params
from churnscope.functions.ordered import number_within_groups
from churnscope.functions.times import utc_midnight
from churnscope.session import table_path
from churnscope.sources.stored import buckets_in, read_buckets, source_of, state_of_files, store, store_buckets
from churnscope.sources.tables import RECORD_COLUMNS, SNAPSHOT_COLUMNS, read_table, struct_type, table_location

c = F.col
TABLE_COLUMNS = [*SNAPSHOT_COLUMNS, "last_change_seq"]
TABLE_SCHEMA = T.StructType(struct_type("account_snapshot").fields).add("last_change_seq", "long").add("deleted", "boolean")
# Parts of the maintained table; a batch of changes rewrites only those that it touches.
BUCKETS = 64


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with redelivered copies once."""
    return read_table(spark, data_dir, "snapshot_updates").dropDuplicates(["change_seq"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per customer the winning change: (customer_id, change_seq, op, record columns...)."""
    payload = F.struct(c("change_seq"), c("op"), *[c(n) for n in RECORD_COLUMNS])
    return (
        changes.groupBy("customer_id")
        .agg(F.max_by(payload, c("change_seq")).alias("w"))
        .select("customer_id", "w.*")
    )


def initial_table(snapshot: DataFrame) -> DataFrame:
    """The maintained table before any change: snapshot rows with no change and no tombstone."""
    return snapshot.select(*SNAPSHOT_COLUMNS, F.lit(None).cast("long").alias("last_change_seq"), F.lit(False).alias("deleted"))


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``table`` (columns as :func:`initial_table`): newer change_seq wins, deletes leave tombstones."""
    win = latest_changes(changes).select(
        "customer_id",
        c("change_seq").alias("_seq"),
        c("op").alias("_op"),
        *[c(n).alias(f"_new_{n}") for n in RECORD_COLUMNS],
    )
    joined = table.join(win, on="customer_id", how="full")
    takes_change = c("_seq").isNotNull() & (c("last_change_seq").isNull() | (c("_seq") > c("last_change_seq")))
    is_delete = c("_op") == "delete"
    cols = [c("customer_id")]
    for n in RECORD_COLUMNS:
        cols.append(
            F.when(takes_change & is_delete, F.lit(None)).when(takes_change, c(f"_new_{n}")).otherwise(c(n)).alias(n)
        )
    cols.append(F.when(takes_change, c("_seq")).otherwise(c("last_change_seq")).alias("last_change_seq"))
    cols.append(F.when(takes_change, is_delete).otherwise(F.coalesce(c("deleted"), F.lit(False))).alias("deleted"))
    return joined.select(*cols)


def visible(table: DataFrame) -> DataFrame:
    """The customer table as users see it: tombstones hidden."""
    return table.filter(~c("deleted")).select(*TABLE_COLUMNS)


def apply_updates(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot after the whole feed: upserts replace or add customers, deletes remove them."""
    return visible(merge_changes(initial_table(snapshot), changes))


def start_table(path: str, snapshot: DataFrame, source: str = "", buckets: int = BUCKETS) -> None:
    """Write the maintained customer table anew from ``snapshot``, before any change."""
    store_buckets(initial_table(snapshot), path, "customer_id", buckets, buckets_in(snapshot, "customer_id", buckets), source, fresh=True)


def upsert_into_table(spark: SparkSession, path: str, changes: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge ``changes`` into the customer table stored at ``path``, rewriting only the buckets they touch."""
    touched = buckets_in(changes, "customer_id", buckets)
    if touched:
        merged = merge_changes(read_buckets(spark, path, TABLE_SCHEMA, touched), changes)
        store_buckets(merged, path, "customer_id", buckets, touched, source_of(spark, path) or "")


def customer_table(spark: SparkSession, path: str) -> DataFrame:
    """The maintained customer table as users see it (deleted customers hidden)."""
    return visible(read_buckets(spark, path, TABLE_SCHEMA))


def snapshot_apply_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the change feed into the maintained customer table and return it.

    The table starts from the customer export. A new export in its place starts the table anew.
    """
    path = table_path(spark, "customer_table", out_dir, data_dir)
    export = state_of_files(spark, table_location(data_dir, "account_snapshot"))
    if source_of(spark, path) != export:
        start_table(path, read_table(spark, data_dir, "account_snapshot").distinct(), export)
    upsert_into_table(spark, path, read_changes(spark, data_dir))
    return customer_table(spark, path)


def snapshot_as_of(snapshot: DataFrame, changes: DataFrame, day: date) -> DataFrame:
    """The customer snapshot at the start of ``day`` (UTC), with tenure in 30-day months up to that day.

    Changes committed on or after ``day`` are left out, whenever they arrived.
    """
    months = F.floor(F.date_diff(F.lit(day), c("signup_date")) / 30)
    tenure = F.when(c("signup_date").isNotNull(), F.greatest(months, F.lit(1)))
    then = apply_updates(snapshot, changes.where(c("updated_at") < utc_midnight(day)))
    return then.withColumn("tenure_months", tenure.cast("long")).select(*SNAPSHOT_COLUMNS)


def snapshot_as_of_date(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: Params = DEFAULT) -> DataFrame:
    """Write the snapshot of the parameters' day beside those of other days and return it."""
    snapshot = read_table(spark, data_dir, "account_snapshot").distinct()
    path = f"{table_path(spark, 'dated_snapshots', out_dir, data_dir)}/as_of={params.dated_snapshot}"
    return store(snapshot_as_of(snapshot, read_changes(spark, data_dir), params.dated_snapshot), path)


SNAPSHOT_AS_OF_DATE_SQL = """
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM snapshot_updates WHERE updated_at < TIMESTAMPTZ '2025-08-01 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
),
s AS (
  SELECT DISTINCT * FROM account_snapshot WHERE customer_id NOT IN (SELECT customer_id FROM w)
  UNION ALL BY NAME
  SELECT * EXCLUDE (change_seq, op, updated_at, batch_id) FROM w WHERE op = 'upsert'
)
SELECT * REPLACE (CASE WHEN signup_date IS NOT NULL
                       THEN greatest(1, CAST(floor((DATE '2025-08-01' - signup_date) / 30.0) AS BIGINT)) END AS tenure_months)
FROM s
"""


def customer_history(snapshot: DataFrame, changes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Versioned history: the snapshot record (version 0) then every change in change_seq order.

    valid_from is the as-of date for the snapshot version and updated_at for changes; next_change_seq
    is the following version's change_seq; only a customer's last version is current, unless it is a
    delete.
    """
    as_of = utc_midnight(params.as_of)
    base = snapshot.select(
        "customer_id",
        F.lit("snapshot").alias("op"),
        F.lit(None).cast("long").alias("change_seq"),
        as_of.alias("valid_from"),
        "plan", "seats", "monthly_price", "churned",
    )
    numbered = number_within_groups(
        changes.select("customer_id", "op", "change_seq", c("updated_at").alias("valid_from"), "plan", "seats", "monthly_price", "churned"),
        "customer_id",
        "change_seq",
    )
    firsts = numbered.filter(c("seq") == 1).select("customer_id", c("change_seq").alias("_first_seq"))
    base_rows = base.join(firsts, on="customer_id", how="left").select(
        "customer_id",
        F.lit(0).alias("version"),
        "op",
        "change_seq",
        c("_first_seq").alias("next_change_seq"),
        "valid_from",
        "plan", "seats", "monthly_price", "churned",
    )
    change_rows = numbered.select(
        "customer_id",
        c("seq").cast("int").alias("version"),
        "op",
        "change_seq",
        c("next_order").alias("next_change_seq"),
        "valid_from",
        "plan", "seats", "monthly_price", "churned",
    )
    history = base_rows.unionByName(change_rows)
    return history.withColumn(
        "is_current", c("next_change_seq").isNull() & (c("op") != "delete")
    ).select(
        "customer_id", "version", "op", "change_seq", "next_change_seq", "valid_from", "is_current",
        "plan", "seats", "monthly_price", "churned",
    )


def customer_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history table (replacing it, so a rerun adds no versions) and return it."""
    snapshot = read_table(spark, data_dir, "account_snapshot").distinct()
    history = customer_history(snapshot, read_changes(spark, data_dir))
    return store(history, table_path(spark, "customer_history", out_dir, data_dir))


SNAPSHOT_APPLY_UPDATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_snapshot),
ch AS (SELECT DISTINCT * FROM snapshot_updates),
w AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1)
SELECT d.*, CAST(NULL AS BIGINT) AS last_change_seq FROM d WHERE customer_id NOT IN (SELECT customer_id FROM w)
UNION ALL
SELECT customer_id, signup_date, plan, monthly_price, apps_used, monthly_logins, support_tickets, seats, company_size, industry, country, tenure_months, churned, churn_month, upsell_flag, change_seq AS last_change_seq FROM w WHERE op = 'upsert'
"""

CUSTOMER_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_snapshot),
ch AS (SELECT DISTINCT * FROM snapshot_updates),
v AS (
  SELECT customer_id, 0 AS version, 'snapshot' AS op, CAST(NULL AS BIGINT) AS change_seq,
         TIMESTAMPTZ '2025-06-01 00:00:00+00' AS valid_from, plan, seats, monthly_price, churned FROM d
  UNION ALL
  SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq), op, change_seq, updated_at,
         plan, seats, monthly_price, churned FROM ch
),
n AS (SELECT *, lead(change_seq) OVER (PARTITION BY customer_id ORDER BY version) AS next_change_seq,
             lead(version) OVER (PARTITION BY customer_id ORDER BY version) AS next_version FROM v)
SELECT customer_id, CAST(version AS INTEGER) AS version, op, change_seq, next_change_seq, valid_from,
       (next_version IS NULL AND op != 'delete') AS is_current, plan, seats, monthly_price, churned
FROM n
"""
