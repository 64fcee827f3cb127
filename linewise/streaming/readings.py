"""Telemetry kept up to date by a Structured Streaming job.

Each micro-batch of raw telemetry is validated and classified with the same expressions
as the batch loader and then merged into a table partitioned by date.  Of several copies
of a reading the earliest arrival wins, whichever batch brings it, and replaces a stored
one.  So late rows are kept, no streaming state grows with the data, and neither the way
the stream is cut into batches nor a restart, which repeats a batch at most, changes the
table.

The alarm episodes are kept from the same table: each date that a batch touches gets its
series of alarms anew, and series that go on over midnight are joined when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linewise.operators.episodes import DAY_SERIES, day_series
from linewise.operators.quality import READING_COLUMNS
from linewise.sources.dated import DatedTable
from linewise.sources.loads import MERGED_READINGS, merge_telemetry
from linewise.sources.store import is_file
from linewise.sources.tables import as_utc_timestamps

def readings_writer(channels: DataFrame, target: str) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: merge each micro-batch into the readings table at ``target``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_telemetry(as_utc_timestamps(batch), channels, target, f"stream-{batch_id}")
    return write


def episodes_writer(channels: DataFrame, target: str, series: str) -> Callable[[DataFrame, int], None]:
    """As ``readings_writer``, and replace the alarm series of every date touched in the table at ``series``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table, dates = merge_telemetry(as_utc_timestamps(batch), channels, target, f"stream-{batch_id}")
        # a batch that is repeated after a failure finds its readings stored, but its dates may not be done
        if dates:
            series_table(batch.sparkSession, series).replace(day_series(table.read(dates)), dates)
    return write


def series_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, DAY_SERIES)


def start_telemetry_stream(spark: SparkSession, source: str, writer: Callable[[DataFrame, int], None], checkpoint: str,
                           files_per_batch: int | None = 1, available_now: bool = True):
    """Start a stream over ``source``, a Parquet file or a folder of them, that hands each micro-batch to ``writer``.

    With ``available_now`` the query processes every file present and stops,
    which suits scheduled runs; otherwise it keeps polling for new files.  Without
    ``files_per_batch`` all files that have arrived come in one batch.
    """
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, source):  # a stream reads folders only
        source, _, name = source.rpartition("/")
        stream = stream.option("pathGlobFilter", name)
    query = stream.parquet(source).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")).start()


def read_readings(spark: SparkSession, target: str) -> DataFrame:
    """Readings of a table that ``load_readings`` wrote."""
    return spark.read.parquet(target).select(*READING_COLUMNS)


def stored_readings(spark: SparkSession, target: str) -> DataFrame:
    """Readings of a table that ``merge_telemetry`` keeps."""
    return DatedTable(spark, target, MERGED_READINGS).read()
