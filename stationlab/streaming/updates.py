"""The correction feed as a stream.

Each micro-batch reduces its messages to one deciding message per key and
merges them into the stored state, a table with one row per corrected key.
The merge is a maximum over (published_at, update_id), so it is
idempotent and order-free: a redelivered message, a batch replayed after a
restart, or an older message arriving late never changes a newer result.

State versions are committed atomically and numbered by batch id, so a
replayed batch rewrites the same version. The daily table with the state's
decisions applied is kept beside it, partitioned by year. Every micro-batch
replaces the years that its messages name and leaves the files of all others.
Only observations that may have been corrected are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from stationlab.functions.columns import observation_year
from stationlab.operators import updates as upd_ops
from stationlab.operators.observations import rows_of_years
from stationlab.session import MAX_FILE_AGE, fresh_output_path, stream_source, table_path
from stationlab.sources import sinks, tables
from stationlab.sources.daily import RAW_DAILY_SCHEMA

STATE_SCHEMA = StructType([f for f in tables.UPDATE_SCHEMA.fields])


@dataclass(frozen=True)
class UpdatePaths:
    state: str
    daily: str
    checkpoint: str


def read_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    latest = sinks.latest_version_path(spark, state_root)
    return spark.read.parquet(latest) if latest else None


def _merge_batch(spark: SparkSession, base_daily: DataFrame, paths: UpdatePaths):
    rows = base_daily.count()

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = upd_ops.deciding_messages(batch)
        current = read_state(spark, paths.state)
        merged = incoming if current is None else upd_ops.merge_decisions(current, incoming)
        sinks.commit_version(merged.select(*upd_ops.MESSAGE_COLUMNS), paths.state, batch_id + 1)
        if not sinks.path_exists(spark, f"{paths.daily}/_SUCCESS"):
            whole = merged_daily(spark, base_daily, paths).withColumn("year", observation_year("date"))
            sinks.write_partitions_in_place(whole, paths.daily, "year", rows)
            return
        years = [row.year for row in batch.select(observation_year("date").alias("year")).distinct().collect()]
        if years:
            renewed = merged_daily(spark, base_daily, paths, years).withColumn("year", observation_year("date"))
            sinks.replace_partitions(renewed, paths.daily, "year", years, rows)
    return merge


def start_update_stream(spark: SparkSession, source: str, base_daily: DataFrame, paths: UpdatePaths,
                        max_files_per_trigger: int | None = None, available_now: bool = False):
    source, name_filter = stream_source(source)
    reader = spark.readStream.schema(tables.UPDATE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream.foreachBatch(_merge_batch(spark, base_daily, paths))
              .option("checkpointLocation", paths.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merged_daily(spark: SparkSession, base_daily: DataFrame, paths: UpdatePaths,
                 years: list[int | None] | None = None) -> DataFrame:
    """The daily table, or chosen years of it, with the current state applied (merge on read)."""
    state = read_state(spark, paths.state)
    if years is not None:
        base_daily, state = rows_of_years(base_daily, years), state and rows_of_years(state, years)
    return base_daily if state is None else upd_ops.apply_decisions(base_daily, state)


def read_merged_daily(spark: SparkSession, paths: UpdatePaths) -> DataFrame:
    """The stored daily table as of the last batch."""
    schema = StructType([*RAW_DAILY_SCHEMA.fields, StructField("year", IntegerType())])
    return sinks.read_partitions(spark, paths.daily, schema).select(*RAW_DAILY_SCHEMA.names)


def run_update_stream(spark: SparkSession, source: str, base_daily: DataFrame, paths: UpdatePaths,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every message file present now, merge, and return the state."""
    q = start_update_stream(spark, source, base_daily, paths, max_files_per_trigger, available_now=True)
    q.awaitTermination()
    return read_state(spark, paths.state)


def stream_daily_updates(spark: SparkSession, root: str) -> DataFrame:
    """Run the correction feed as a stream; the current deciding message of every key."""
    base = fresh_output_path(spark, "daily_updates_stream")
    paths = UpdatePaths(state=f"{base}/state", daily=f"{base}/daily", checkpoint=f"{base}/_checkpoint")
    return run_update_stream(spark, table_path(root, "daily_updates"), tables.daily_raw(spark, root), paths)
