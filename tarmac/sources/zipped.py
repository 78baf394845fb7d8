"""Reading a named CSV member out of zip archives of code files.

Spark's CSV reader does not open zip archives, so the archives are loaded as
binary files (one row per archive, spread over tasks) and a pandas function
unpacks the named member of each, piece by piece. Only the packed archive is
ever held whole. A missing member gives no rows.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Records handed to Spark at once.
PIECE = 10_000


def _open_member(archive: zipfile.ZipFile, member: str) -> io.BufferedIOBase | None:
    """The file called ``member`` in any folder of the archive."""
    for info in archive.infolist():
        if not info.is_dir() and info.filename.rsplit("/", 1)[-1] == member:
            return archive.open(info)
    return None


def _records(member: str, encoding: str):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for path, content in ((p, c) for batch in batches for p, c in zip(batch["path"], batch["content"])):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                found = _open_member(archive, member)
                if found is None:
                    continue
                # Python's reader keeps line breaks inside quotes, which end a record elsewhere.
                rows = csv.reader(io.TextIOWrapper(found, encoding, newline=""))
                for piece in batched(enumerate(rows, 1), PIECE):
                    numbers, fields = zip(*piece)
                    yield pd.DataFrame({"archive": path, "record_no": numbers, "fields": fields})
    return unpack


def read_zipped_csv(spark: SparkSession, path: str, member: str, schema: str, header: bool = True,
                    pattern: str = "*.zip", encoding: str = "utf-8-sig") -> DataFrame:
    """``archive, record_no`` and the columns of ``schema`` from CSV member ``member`` of every archive.

    Archives are the files under ``path`` whose name matches ``pattern``. Quotes inside quoted fields
    are doubled, backslashes are ordinary, and empty text stays empty. Missing fields are null, and so is
    text that isn't of the column's type.
    """
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    records = archives.mapInPandas(_records(member, encoding), "archive string, record_no long, fields array<string>")
    if header:
        records = records.where(F.col("record_no") > 1)
    columns = [F.get("fields", F.lit(i)).try_cast(f.dataType).alias(f.name)
               for i, f in enumerate(StructType.fromDDL(schema).fields)]
    return records.where(F.size("fields") > 0).select("archive", "record_no", *columns)


# Ship this module's code with the pandas functions that use it, so executors
# need no separate installation of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
