"""Erasing customers from every store that holds their data, with an account of what was removed.

The change feed says who must be erased: customers whose latest change is a deletion. That one list of keys is
written first and then carried through all stores. Each store is written anew without the erased rows; the given
tables stay as they are. Deletions themselves stay in the feed, as they keep the customer erased when old records
arrive again. Afterwards the written stores are read back and must hold no erased row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import table_path
from churnscope.sources.changes import latest_changes, read_changes
from churnscope.sources.stored import store
from churnscope.sources.tables import read_table

c = F.col

# For each store: the column that tells its rows apart (equal ones are copies), and the customer's key.
STORES = {
    "account_snapshot": ("customer_id", "customer_id"),
    "snapshot_updates": ("change_seq", "CASE WHEN op = 'upsert' THEN customer_id END"),
    "ticket_log": ("ticket_id", "customer_id"),
    "usage_events": ("event_id", "upper(trim(customer_id))"),
}


def erased_customers(changes: DataFrame) -> DataFrame:
    """``customer_id`` of the customers whose latest change is a deletion."""
    return latest_changes(changes).where(c("op") == "delete").select("customer_id")


def without_customers(table: DataFrame, name: str, erased: DataFrame) -> DataFrame:
    """The rows of store ``name`` that stay; rows without a customer stay."""
    keys = erased.select(c("customer_id").alias("_erased"))
    return table.join(keys, F.expr(STORES[name][1]) == c("_erased"), "left_anti")


def account(table: DataFrame, name: str, erased: DataFrame) -> DataFrame:
    """``table_name, rows_erased, rows_kept, customers_erased`` for one store, copies of a row counted once."""
    row, customer = STORES[name]
    keys = erased.select(c("customer_id").alias("_erased"))
    rows = table.select(c(row).alias("_row"), F.expr(customer).alias("_customer")).distinct()
    marked = rows.join(keys, c("_customer") == c("_erased"), "left")
    return marked.agg(F.count("_erased").alias("rows_erased"), F.count_if(c("_erased").isNull()).alias("rows_kept"), F.count_distinct("_erased").alias("customers_erased")).select(
        F.lit(name).alias("table_name"), "rows_erased", "rows_kept", "customers_erased"
    )


def erase_customers(tables: dict[str, DataFrame], erased: DataFrame, folder: str) -> DataFrame:
    """Write every store without the erased customers under ``folder`` and return the account of all stores."""
    erased = store(erased, f"{folder}/erased_customers")
    written = {name: store(without_customers(table, name, erased), f"{folder}/{name}") for name, table in tables.items()}
    before, after = (reduce(DataFrame.unionByName, [account(t, name, erased) for name, t in stores.items()]) for stores in (tables, written))
    report = store(before, f"{folder}/account")
    kept = {r.table_name: r.rows_kept for r in report.collect()}
    wrong = [r.table_name for r in after.collect() if r.rows_erased or r.rows_kept != kept[r.table_name]]
    if wrong:
        raise RuntimeError(f"erasure is not complete in {', '.join(wrong)}")
    return report


def customer_erasure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Erase the customers whom the change feed deletes from all stores in ``data_dir``; see :func:`erase_customers`."""
    tables = {name: read_table(spark, data_dir, name) for name in STORES}
    return erase_customers(tables, erased_customers(read_changes(spark, data_dir)), table_path(spark, "erasure", out_dir, data_dir))


CUSTOMER_ERASURE_SQL = """
WITH er AS (
  SELECT customer_id FROM snapshot_updates GROUP BY customer_id HAVING arg_max(op, change_seq) = 'delete'
)""" + "\nUNION ALL".join(f"""
SELECT '{name}' AS table_name, COUNT(*) FILTER (WHERE gone) AS rows_erased, COUNT(*) FILTER (WHERE NOT gone) AS rows_kept,
       COUNT(DISTINCT customer) FILTER (WHERE gone) AS customers_erased
FROM (SELECT customer, COALESCE(customer IN (SELECT customer_id FROM er), false) AS gone
      FROM (SELECT DISTINCT {row} AS row_key, {customer} AS customer FROM {name}))""" for name, (row, customer) in STORES.items())
