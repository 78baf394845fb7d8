"""Raw text files read in splits, with exact line numbers.

Spark cuts a large file into splits that different tasks read, so a task doesn't
know how many lines come before its own. The lines of every split are therefore
counted first, in a scan that keeps no text; the counts of the earlier splits then
shift the numbers of the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import run_dir


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of the text files under ``path``, numbered from 1 in each file.

    Lines end in a newline only, so a carriage return before it stays. A file may also be a
    folder ``file_name=<name>`` of part files, which are numbered through in the order of their names.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    named = text if "file_name" in text.columns else text.withColumn("file_name", F.col("_metadata.file_name"))
    lines = named.select(
        F.col("file_name").cast("string").alias("file_name"), F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"))
    earlier = (Window.partitionBy("file_name").orderBy(F.length("part"), "part", "block")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = (lines.groupBy("file_name", "part", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("part", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    # One row per split. Written first, so that Spark knows whether it is small enough to broadcast.
    counted = run_dir(spark, "line_counts") + "/splits"
    splits.write.parquet(counted)
    return lines.join(spark.read.parquet(counted), ["part", "block"]).select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")
