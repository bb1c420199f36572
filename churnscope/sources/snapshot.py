"""The customer snapshot: cleaning, loading with quarantine, and rule checks.

The raw export repeats some customers (exact copies) and spells some plans differently. The clean
snapshot keeps each customer once and names the plan as the catalogue does; rows whose plan is null
or unknown go to a quarantine table with a reason. Nothing else is changed or imputed.

Deduplication is ``distinct()`` over all columns: repeated rows are exact copies, so this keeps one
row per customer, and it runs as a hash aggregate with map-side partial aggregation, so a customer
exported many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.rules import any_true
from churnscope.session import table_path
from churnscope.sources.catalog import read_plan_catalog, with_catalog_plan
from churnscope.sources.stored import store
from churnscope.sources.tables import SNAPSHOT_COLUMNS, read_table

# The clean snapshot in SQL (DuckDB dialect), over views named like the input tables. Reports that
# have a SQL statement of their own start from this relation.
CUSTOMERS_SQL = """
SELECT DISTINCT a.customer_id, a.signup_date, c.plan, a.monthly_price, a.apps_used,
       a.monthly_logins, a.support_tickets, a.seats, a.company_size, a.industry, a.country,
       a.tenure_months, a.churned, a.churn_month, a.upsell_flag
FROM account_snapshot a
JOIN plan_catalog c ON lower(trim(a.plan)) = lower(trim(c.plan))
"""


def read_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_snapshot")


def labelled_snapshot(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct raw rows with ``_catalog_plan`` (null when the plan is null or unknown)."""
    return with_catalog_plan(raw.distinct(), catalog, how="left")


def clean_customers(raw: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """One row per customer whose plan matches the catalogue, with the catalogue's plan name.

    Rows of one customer are copies, so dropping repeated rows of the key and any ``columns`` keeps each
    customer once. Without ``columns`` all are returned.
    """
    kept = [n for n in SNAPSHOT_COLUMNS if not columns or n == "customer_id" or n in columns]
    matched = with_catalog_plan(raw, catalog, how="inner")
    return matched.withColumn("plan", F.col("_catalog_plan")).select(*kept).distinct()


def customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The clean snapshot read from the tables in ``data_dir``, with ``columns`` or all of them."""
    return clean_customers(read_raw_snapshot(spark, data_dir), read_plan_catalog(spark, data_dir), *columns)


def quarantined(labelled: DataFrame) -> DataFrame:
    """Rows left out of the clean snapshot, with the reason and the exported plan text."""
    reason = F.when(F.col("plan").isNull(), F.lit("null_plan")).otherwise(F.lit("unknown_plan"))
    return labelled.filter(F.col("_catalog_plan").isNull()).select(
        *SNAPSHOT_COLUMNS, reason.alias("reason")
    )


def snapshot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw export, write the clean snapshot and its quarantine, return the clean table.

    Both outputs are replaced, so a rerun leaves no duplicates.
    """
    raw = read_raw_snapshot(spark, data_dir)
    labelled = labelled_snapshot(raw, read_plan_catalog(spark, data_dir)).persist()
    try:
        store(quarantined(labelled), table_path(spark, "customer_snapshot_quarantine", out_dir, data_dir))
        clean = labelled.filter(F.col("_catalog_plan").isNotNull()).withColumn("plan", F.col("_catalog_plan"))
        return store(clean.select(*SNAPSHOT_COLUMNS), table_path(spark, "customer_snapshot", out_dir, data_dir))
    finally:
        labelled.unpersist()


# Rule checks on the raw export; each rule is (name, condition, offending value).
_REQUIRED_VALUES = ["apps_used", "monthly_logins", "support_tickets", "seats", "company_size", "industry", "country"]


def snapshot_rejects(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (customer_id, rule) a distinct exported row breaks; value is the plan text for plan errors."""
    labelled = labelled_snapshot(raw, catalog)
    c = F.col
    rules = [
        ("unknown_plan", c("_catalog_plan").isNull(), c("plan")),
        ("missing_value", any_true([c(n).isNull() for n in _REQUIRED_VALUES]), F.lit(None).cast("string")),
        ("zero_usage", F.coalesce((c("apps_used") == 0) | (c("seats") == 0), F.lit(False)), F.lit(None).cast("string")),
        ("churn_month_missing", F.coalesce((c("churned") == 1) & c("churn_month").isNull(), F.lit(False)), F.lit(None).cast("string")),
        ("churn_month_on_active", F.coalesce((c("churned") == 0) & c("churn_month").isNotNull(), F.lit(False)), F.lit(None).cast("string")),
        ("churn_after_tenure", F.coalesce(c("churn_month") > c("tenure_months"), F.lit(False)), F.lit(None).cast("string")),
    ]
    broken = F.array(
        *[F.when(cond, F.struct(F.lit(name).alias("rule"), value.alias("value"))) for name, cond, value in rules]
    )
    return (
        labelled.select("customer_id", F.filter(broken, lambda r: r.isNotNull()).alias("broken"))
        .select("customer_id", F.inline("broken"))
    )


def snapshot_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_rejects(read_raw_snapshot(spark, data_dir), read_plan_catalog(spark, data_dir))


SNAPSHOT_REJECTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM account_snapshot),
l AS (
  SELECT d.*, c.plan AS catalog_plan
  FROM d LEFT JOIN plan_catalog c ON lower(trim(d.plan)) = lower(trim(c.plan))
)
SELECT customer_id, 'unknown_plan' AS rule, plan AS value FROM l WHERE catalog_plan IS NULL
UNION ALL
SELECT customer_id, 'missing_value', NULL FROM l
 WHERE {' OR '.join(f'{n} IS NULL' for n in _REQUIRED_VALUES)}
UNION ALL
SELECT customer_id, 'zero_usage', NULL FROM l WHERE apps_used = 0 OR seats = 0
UNION ALL
SELECT customer_id, 'churn_month_missing', NULL FROM l WHERE churned = 1 AND churn_month IS NULL
UNION ALL
SELECT customer_id, 'churn_month_on_active', NULL FROM l WHERE churned = 0 AND churn_month IS NOT NULL
UNION ALL
SELECT customer_id, 'churn_after_tenure', NULL FROM l WHERE churn_month > tenure_months
"""

SNAPSHOT_LOAD_SQL = CUSTOMERS_SQL
