"""The payment feed as a stream.

New files landing in the feed folder are picked up as they arrive; the
declared schema is imposed, never inferred, so a malformed file cannot
change column types mid-stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstat.sources.tables import TRANSACTIONS_SCHEMA


def read_feed(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the delivery files in ``folder`` matching ``pattern``.

    ``folder`` may be a pattern, which then also matches tables of one file.
    """
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_completion(stream: DataFrame, on_batch, checkpoint_location: str, name: str | None = None) -> None:
    """Process everything available now through ``on_batch(batch_df, batch_id)``
    and stop.  Progress is recorded under ``checkpoint_location``, so a later
    run resumes after the last completed micro-batch."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_location)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()
