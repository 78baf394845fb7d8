"""Continuous ingest of extract lines into the flight table.

Lines arrive as Parquet files of ``(file_name, line_no, line)`` rows in a
landing folder. Each micro-batch is parsed and written to its own folder of
the flight table (``tag=b<batch id>``) with overwrite semantics, and the
stream's progress lives in its checkpoint: a batch retried after a failure
replaces its own output, and a restarted stream continues after the last
committed batch, so no line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.flight_table import append_lines
from tarmac.sources.tables import EXTRACT_LINE_SCHEMA


def batch_tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def start_extract_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         file_glob: str | None = None) -> StreamingQuery:
    """Start streaming extract lines from ``source`` into the flight table ``table``.

    ``file_glob`` limits the stream to matching file names in ``source``.
    """
    reader = spark.readStream.schema(EXTRACT_LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_lines(batch.sparkSession, batch, table, tag=batch_tag(batch_id), mode="overwrite")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()
