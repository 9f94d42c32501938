"""Structured Streaming versions of the ingest jobs.

Sources are file streams with declared schemas (never inferred); each job
keeps its progress in a checkpoint folder, so a stopped job restarted on the
same checkpoint neither loses nor repeats input:

* bronze and silver rows go to Parquet file sinks, whose commit log makes
  every micro-batch visible exactly once;
* aggregates and parsed landing lines are written per micro-batch with
  ``foreachBatch`` into a folder named by the batch id, overwritten on
  replay, so a re-run batch replaces its own output instead of adding to it.

``run_until_done`` drives a query with an available-now trigger: it consumes
what has arrived and stops, which is also how a scheduled incremental load
runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators import conform
from tripmart.operators.timeparts import folder_month_start
from tripmart.schemas import FEEDS, SILVER_COLUMNS, SILVER_PARTITION
from tripmart.sources import landing

_BATCH = "batch_id"

#: Most partitions that streaming state is dealt to.  In every micro-batch each state task reports on all partitions, so
#: what reaches the driver grows with the square of their number.  State holds windows and zones, not trips.
STATE_PARTITIONS = 32


def read_feed_stream(spark: SparkSession, source: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None, format: str = "parquet",
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source`` (a folder or glob) with a declared schema.

    A micro-batch takes all files that have arrived, or as many as one of the two limits allows.
    """
    reader = spark.readStream.format(format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(source)


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams first started within keep their state in at most ``STATE_PARTITIONS`` partitions.

    A stream takes the setting when it starts, and a restarted one keeps that of its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.start(path)


def stream_bronze(stream: DataFrame, year: int, path: str, checkpoint: str,
                  run_ts: dt.datetime) -> StreamingQuery:
    """Append a raw feed stream to bronze, partitioned by vendor_id."""
    from tripmart.plans.layers import bronze_frame
    bronze = bronze_frame(stream, FEEDS[year], run_ts)
    if dict(bronze.dtypes)["vendor_id"] == "string":
        bronze = bronze.withColumn("vendor_id_text", F.col("vendor_id"))
    return _file_sink(bronze, path, checkpoint, "vendor_id")


def stream_silver(stream: DataFrame, year: int, path: str, checkpoint: str,
                  run_ts: dt.datetime) -> StreamingQuery:
    """Conform a 2019-layout feed stream and append it to silver, partitioned by pickup zone."""
    from tripmart.plans.layers import bronze_frame
    feed = FEEDS[year]
    if feed.coordinates:
        raise ValueError("coordinate layouts need the zone join; load them in batch")
    silver = conform.conform_zoned_feed(bronze_frame(stream, feed, run_ts), feed)
    return (silver.select(*SILVER_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_appender(path, f"{checkpoint.rstrip('/')}-appended")).trigger(availableNow=True).start())


def _appender(path: str, marks: str):
    """Append each batch to the silver table at ``path``, which may hold rows of other jobs.

    Appended batches are marked under ``marks`` and skipped when replayed; only a
    stop between an append and its mark repeats that one batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        from tripmart.plans.incremental import path_exists
        from tripmart.plans.layers import append_to_silver
        spark = batch.sparkSession
        if path_exists(spark, marks) and not spark.read.schema("batch long").parquet(marks).where(F.col("batch") == batch_id).isEmpty():
            return
        append_to_silver(batch, path)
        spark.range(batch_id, batch_id + 1).toDF("batch").write.mode("append").parquet(marks)
    return write


def _batch_writer(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{_BATCH}={batch_id}")
    return write


def stream_hourly_zone_counts(stream: DataFrame, path: str, checkpoint: str,
                              time_col: str = "tpep_pickup_datetime",
                              zone_col: str = "PULocationID") -> StreamingQuery:
    """Hourly trips and fares per zone; every batch writes the complete current table.

    No watermark: a late row still updates its window, so the last batch
    holds the exact final counts.  The state grows with the number of
    (hour, zone) windows, not with the number of trips.
    """
    agg = (stream.where(F.col(time_col).isNotNull())
           .groupBy(F.window(time_col, "1 hour").alias("w"), F.col(zone_col))
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"))
           .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), zone_col,
                   "trips", "fare_sum"))
    with _few_state_partitions(stream.sparkSession):
        return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(_batch_writer(path)).trigger(availableNow=True).start())


def latest_complete_batch(spark: SparkSession, path: str) -> DataFrame:
    """The table written by the last batch of a complete-mode batch writer."""
    df = spark.read.parquet(path)
    last = df.agg(F.max(_BATCH)).first()[0]
    return df.where(F.col(_BATCH) == last).drop(_BATCH)


def timely(time_col: str, file_col: str = "source_file") -> Column:
    """Whether a pickup is no later than a day after the month its file is named for.

    A file cannot hold later trips, so such a time is an error and must not
    move a watermark.  Files without a month in their name are trusted.
    """
    latest = F.date_add(F.add_months(folder_month_start(file_col).cast("date"), 1), 1)
    return F.coalesce(F.col(time_col) < latest.cast("timestamp_ntz"), F.lit(True))


def stream_untimely_trips(stream: DataFrame, path: str, checkpoint: str,
                          time_col: str = "tpep_pickup_datetime") -> StreamingQuery:
    """Store the trips that ``stream_watermarked_counts`` sets aside for their impossible pickup time."""
    return _file_sink(stream.where(~timely(time_col)), path, checkpoint, None)


def stream_watermarked_counts(stream: DataFrame, path: str, checkpoint: str, lateness: str = "2 hours",
                              time_col: str = "tpep_pickup_datetime",
                              zone_col: str = "PULocationID") -> StreamingQuery:
    """Hourly zone counts emitted once per window after ``lateness``; later rows are dropped.

    Trips with a pickup after their file's month take no part (see ``timely``).
    The watermark is the latest pickup seen minus ``lateness``.  A window is
    written once, when the watermark passes its end, and its state is then
    dropped, so state is bounded by the open windows.  As Spark does for every
    stateful operator, a row is dropped when its time is at or before the
    watermark of the micro-batch before its own; a row only one batch late
    still counts if its window is still open.
    """
    ts = F.col(time_col).cast("timestamp")
    agg = (stream.where(F.col(time_col).isNotNull() & timely(time_col)).withColumn("__ts", ts)
           .withWatermark("__ts", lateness)
           .groupBy(F.window("__ts", "1 hour").alias("w"), F.col(zone_col))
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum"))
           .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                   F.col("w.end").cast("timestamp_ntz").alias("window_end"), zone_col, "trips", "fare_sum"))
    with _few_state_partitions(stream.sparkSession):
        return _file_sink(agg, path, checkpoint, None)


def read_landing_stream(spark: SparkSession, root: str, years=landing.LAYOUT_YEARS) -> DataFrame:
    """Lines of the landing files that arrive under ``root`` (a landing text table), with their split's position."""
    text = spark.readStream.format("text").schema(landing.LANDING_TEXT_SCHEMA).load(root)
    return landing.split_positions(text, years)


def stream_landing_files(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Parse landing files as they arrive; each batch's parsed lines land in
    their own batch folder, replaced if the batch is replayed.

    Files are read and numbered split by split, so one of any size is spread
    over tasks.  If a file is stored in several parts, they must arrive in one
    batch: line numbers and the header count from its first part.
    """
    def parse(batch: DataFrame) -> DataFrame:
        return landing.parse_lines(landing.numbered_lines(batch.withColumn("seq", F.monotonically_increasing_id())))
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_writer(path, parse)).trigger(availableNow=True).start())


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by a per-batch writer, without the batch column."""
    reader = spark.read
    df = reader.parquet(path)
    df = df.drop(_BATCH)
    return df.select(*schema.fieldNames()) if schema is not None else df
