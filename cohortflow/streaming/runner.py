"""Helpers for reading tables as streams and running streaming queries."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortflow.operators.lookup import bloom_prefilter
from cohortflow.sources import files
from cohortflow.sources.extracts import read_table
from cohortflow.sources.schemas import SCHEMAS
from cohortflow.sources.tables import Table, Warehouse, collect_distinct_months


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Attributes:
        every: Processing-time interval, such as ``"5 minutes"``. If None, process the available data and stop.
        batch_bytes: Maximum input bytes per micro-batch. Files are never split across batches.
    """

    every: str | None = None
    batch_bytes: int = 64 * 2**30


DEFAULT_TRIGGER = TriggerConfig()


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream a table's Parquet files with its declared schema, validating existing files against it first."""
    if not files.exists(spark, f"{data_dir}/{table_name}.parquet"):
        raise FileNotFoundError(
            f"streams read Parquet files, and {data_dir} has no {table_name}.parquet"
        )
    try:
        read_table(spark, data_dir, table_name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", trigger_config.batch_bytes
    )
    # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def drop_already_stored_events(
    batch_df: DataFrame, date_col: str, table: Table
) -> DataFrame:
    """Return the events in a deduplicated batch whose ``event_id`` is not yet in the date-partitioned table.

    The table is the stream's only deduplication state. Duplicates share a date, so even for late data
    only the batch's months are scanned, and only ids that pass the Bloom filter are shuffled.
    """
    stored_ids = table.read(collect_distinct_months(batch_df, date_col)).select(
        "event_id"
    )
    return batch_df.join(
        bloom_prefilter(stored_ids, batch_df, "event_id"), "event_id", "left_anti"
    )


def run_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run a streaming query, checkpointed in the warehouse, and block until it finishes or is stopped."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=f"{warehouse.root}/checkpoints/{name}"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
