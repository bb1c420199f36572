"""The change feed applied to the customer table as a Structured Streaming job.

New feed files landing in a folder are read as a stream. Each micro-batch goes through ``foreachBatch``
into the maintained customer table, which is cut into hash buckets of ``customer_id``: only the buckets the
batch touches are read, merged with the same rule as the batch merge (largest change_seq wins, deletes
leave tombstones) and rewritten, so a small batch rewrites a small part of a large table.

Stops, restarts and kills are safe: progress lives in the stream checkpoint, a batch is switched on as a whole
after it is written, and the merge is idempotent (a change whose change_seq is not above the customer's last
applied one changes nothing), so a replayed batch leaves the same table. Arrival order does not matter for the
result, because the winner is chosen by change_seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnscope.sources.changes import BUCKETS, start_table, upsert_into_table
from churnscope.sources.stored import source_of
from churnscope.sources.tables import struct_type


def start(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    stream_checkpoint: str,
    snapshot: DataFrame,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int = 100,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the customer table at ``table_path``.

    With ``available_now`` the query processes what has landed and stops; otherwise it runs on a
    ``processing_time`` trigger until stopped.
    """
    if source_of(spark, table_path) is None:
        start_table(table_path, snapshot, buckets=buckets)
    feed = (
        spark.readStream.schema(struct_type("snapshot_updates"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_into_table(batch.sparkSession, table_path, batch.dropDuplicates(["change_seq"]), buckets)

    writer = feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", stream_checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
