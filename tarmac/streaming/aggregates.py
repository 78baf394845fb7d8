"""Running statistics over a stream of flight records.

The flight stream is read from Parquet files as they arrive. No row is
dropped as late: the statistics are totals over all rows ever seen, kept as
streaming state (one row per airport, airline or route, bounded by the
dimension) in the checkpoint. Each micro-batch writes the complete result
to a folder of its own; readers take the newest committed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import completed
from tarmac.functions.delay import delay_stat_aggs
from tarmac.sources.tables import FLIGHT_SCHEMA


def flight_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Flight records read as a stream from Parquet files under ``source``.

    ``file_glob`` limits the stream to matching file names in ``source``.
    """
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def airport_traffic_state(flights: DataFrame) -> DataFrame:
    ends = flights.where(completed()).select(F.explode(F.array(
        F.struct(F.col("origin_airport_id").alias("airport_id"), F.lit(1).alias("dep"),
                 F.lit(0).alias("arr")),
        F.struct(F.col("dest_airport_id").alias("airport_id"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr")),
    )).alias("e")).select("e.*")
    return ends.groupBy("airport_id").agg(F.sum("dep").cast("bigint").alias("departures"),
                                          F.sum("arr").cast("bigint").alias("arrivals"))


def carrier_delay_state(flights: DataFrame) -> DataFrame:
    return (flights.where(completed() & F.col("arr_delay").isNotNull())
            .groupBy("airline_id").agg(*delay_stat_aggs("arr_delay")))


def route_delay_state(flights: DataFrame) -> DataFrame:
    return (flights.where(completed() & F.col("arr_delay").isNotNull())
            .groupBy("origin_airport_id", "dest_airport_id")
            .agg(F.count("arr_delay").alias("num_flights"),
                 F.sum("arr_delay").alias("delay_sum")))


def start_snapshots(state: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Write the complete aggregate after every micro-batch to ``output/batch=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (state.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest snapshot written by :func:`start_snapshots`."""
    snapshots = spark.read.parquet(output)
    newest = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(newest, on="batch", how="left_semi").drop("batch")
