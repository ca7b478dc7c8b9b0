"""Incremental ingest of daily observation files.

New files are read as a stream with the declared raw schema and validated with
the same rules as the batch conversion. One file sink stores valid rows and
the quarantine in the conversion's layout, so each file is read once. The sink's commit log
together with the query checkpoint gives exactly-once output: after a stop and
restart the stream resumes at the first uncommitted batch, and readers of the
table only see committed files. Read the table by its root folder, since that
log does not cover reads of a partition's folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.plans import jobs
from stationlab.session import MAX_FILE_AGE, fresh_output_path, stream_source, table_path
from stationlab.sources import daily as daily_source


@dataclass(frozen=True)
class IngestPaths:
    table: str
    checkpoint: str


def raw_daily_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Raw daily rows of files arriving under ``source`` (Parquet or headerless CSV)."""
    source, name_filter = stream_source(source)
    reader = spark.readStream.schema(daily_source.RAW_DAILY_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return reader.option("header", "false").csv(source)
    return reader.parquet(source)


def start_daily_ingest(raw_stream: DataFrame, paths: IngestPaths, available_now: bool = False,
                       processing_time: str | None = None):
    """Start the stream that validates arriving rows and appends them to the stored table."""
    writer = (jobs.converted_rows(raw_stream).hint("rebalance", F.col("valid"), F.col("year"))
              .writeStream.format("parquet").outputMode("append").partitionBy("valid", "year")
              .option("checkpointLocation", paths.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(paths.table)


def run_daily_ingest(spark: SparkSession, source: str, paths: IngestPaths,
                     max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Process every file present now, then stop; returns all valid rows stored so far.

    Running it again picks up only new files. ``jobs.read_quarantined_daily``
    reads the rejected rows.
    """
    start_daily_ingest(raw_daily_stream(spark, source, max_files_per_trigger, fmt), paths,
                       available_now=True).awaitTermination()
    return jobs.read_converted_daily(spark, paths.table)


def stream_daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the daily table's files as a stream and return the stored valid rows."""
    base = fresh_output_path(spark, "daily_ingest")
    return run_daily_ingest(spark, table_path(root, "daily"), IngestPaths(f"{base}/daily", f"{base}/_checkpoint"))
