"""Per-customer daily usage counts maintained from the event stream.

New event files landing in a folder are read as a stream. Each micro-batch (``foreachBatch``):

1. normalises the events as the batch ingest does and drops copies inside the batch;
2. drops events already stored by an earlier micro-batch, by an anti-join on (event month, event_id)
   against the stored event table, which is partitioned by event month so only the batch's months
   are scanned;
3. writes the new events under (event_month, batch) partitions with dynamic partition overwrite, so a
   replayed micro-batch replaces its own files instead of adding to them;
4. recounts events, logins and distinct users for every (customer, day) of the months the batch
   touched, from the stored events, and overwrites just those month partitions of the daily table.

Months rather than days are the partition unit: events arrive up to about a month late, so a
micro-batch touches one or two months, and a month folder holds enough rows to make files of a
useful size.

Late events therefore update their own day, however late they arrive, a replayed copy counts once,
and distinct users stay exact because they are recounted from stored events rather than summed.
Progress is kept in the stream checkpoint; the stored tables are the state, so a restart neither
loses nor double counts events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from churnscope.functions.times import utc_date
from churnscope.sources.events import EVENT_COLUMNS, distinct_events
from churnscope.sources.tables import struct_type

c = F.col

DAILY_COLUMNS = ["customer_id", "event_date", "events", "logins", "users"]


def _stored_schema() -> T.StructType:
    base = struct_type("usage_events")
    return T.StructType(
        [
            *base.fields,
            T.StructField("event_date", T.DateType()),
            T.StructField("event_month", T.DateType()),
            T.StructField("batch", T.LongType()),
        ]
    )


def _stored_events(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_stored_schema()).parquet(path)
    except AnalysisException:
        return None


def daily_counts(events: DataFrame) -> DataFrame:
    """(customer_id, event_date, events, logins, users) over distinct normalised events."""
    return events.groupBy("customer_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(c("event_type") == "login").alias("logins"),
        F.count_distinct("user_id").alias("users"),
    )


def apply_batch(spark: SparkSession, events_path: str, daily_path: str, batch: DataFrame, batch_id: int) -> None:
    """Store the micro-batch's new events and recount the days they fall on."""
    fresh = (
        distinct_events(batch.select(*EVENT_COLUMNS))
        .filter(c("customer_id").isNotNull())
        .withColumn("event_month", F.trunc("event_date", "month"))
    )
    # one value per calendar month; as literals they keep the other partitions out of the scans
    months = [r.month for r in batch.select(F.trunc(utc_date(c("event_time")), "month").alias("month")).distinct().collect()]
    stored = _stored_events(spark, events_path)
    if stored is not None:
        earlier = stored.filter(c("event_month").isin(months) & (c("batch") < batch_id)).select("event_month", "event_id")
        fresh = fresh.join(earlier, on=["event_month", "event_id"], how="left_anti")
    (
        fresh.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_month", "batch")
        .parquet(events_path)
    )
    recount = daily_counts(_stored_events(spark, events_path).filter(c("event_month").isin(months)))
    (
        recount.withColumn("event_month", F.trunc("event_date", "month"))
        .select(*DAILY_COLUMNS, "event_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_month")
        .parquet(daily_path)
    )


def start(
    spark: SparkSession,
    landing_dir: str,
    events_path: str,
    daily_path: str,
    stream_checkpoint: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Start the stream from ``landing_dir``; see the module notes for what each micro-batch does."""
    source = (
        spark.readStream.schema(struct_type("usage_events"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, events_path, daily_path, batch, batch_id)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", stream_checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_usage(spark: SparkSession, daily_path: str) -> DataFrame:
    """The maintained daily usage table."""
    schema = T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("events", T.LongType()),
            T.StructField("logins", T.LongType()),
            T.StructField("users", T.LongType()),
            T.StructField("event_date", T.DateType()),
            T.StructField("event_month", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(daily_path).select(*DAILY_COLUMNS)
