"""Input tables: their schemas and a validated Parquet reader.

Each input is one Parquet table ``<data_dir>/<name>.parquet``. The reader projects exactly the
declared columns (so the scan reads nothing else) and fails with one clear message that lists every
missing or mistyped column, instead of letting a job return an empty or silently wrong result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_DATE = T.DateType()
_TS = T.TimestampType()

# Customer record columns shared by the snapshot and the change feed, in export order.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("signup_date", _DATE),
    ("plan", _STR),
    ("monthly_price", _LONG),
    ("apps_used", _LONG),
    ("monthly_logins", _LONG),
    ("support_tickets", _LONG),
    ("seats", _LONG),
    ("company_size", _STR),
    ("industry", _STR),
    ("country", _STR),
    ("tenure_months", _LONG),
    ("churned", _LONG),
    ("churn_month", _LONG),
    ("upsell_flag", _LONG),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "plan_catalog": [("plan", _STR), ("ordinal", _INT), ("monthly_price", _LONG)],
    "account_snapshot": [("customer_id", _STR), *RECORD_FIELDS],
    "snapshot_updates": [
        ("change_seq", _LONG),
        ("customer_id", _STR),
        ("op", _STR),
        ("updated_at", _TS),
        ("batch_id", _LONG),
        *RECORD_FIELDS,
    ],
    "ticket_log": [
        ("ticket_id", _LONG),
        ("customer_id", _STR),
        ("opened_at", _TS),
        ("closed_at", _TS),
        ("status", _STR),
        ("priority", _STR),
        ("channel", _STR),
        ("subject", _STR),
        ("body", _STR),
    ],
    "usage_events": [
        ("event_id", _LONG),
        ("customer_id", _STR),
        ("user_id", _LONG),
        ("event_type", _STR),
        ("app", _STR),
        ("event_time", _TS),
        ("ingested_at", _TS),
        ("session_id", _STR),
        ("detail", _STR),
    ],
    "monthly_billing": [
        ("line_id", _LONG),
        ("customer_id", _STR),
        ("month", _DATE),
        ("plan", _STR),
        ("seats", _LONG),
        ("monthly_price", _LONG),
    ],
}

SNAPSHOT_COLUMNS = [name for name, _ in SCHEMAS["account_snapshot"]]


class SchemaError(ValueError):
    """An input table lacks a required column or carries one of another type."""


def struct_type(name: str) -> T.StructType:
    return T.StructType([T.StructField(col, dtype, True) for col, dtype in SCHEMAS[name]])


def validate(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and project its columns in order."""
    expected = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col, dtype in expected:
        if col not in actual:
            problems.append(f"missing column {col!r} ({dtype.simpleString()})")
        elif actual[col] != dtype:
            problems.append(f"column {col!r} is {actual[col].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaError(f"table {name!r}: " + "; ".join(problems))
    return df.select(*[col for col, _ in expected])


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` and validate it."""
    return validate(spark.read.parquet(table_location(data_dir, name)), name)
