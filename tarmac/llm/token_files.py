"""Token-id files: documents as one long sequence of ids, coded with Simple-8b.

A file holds the ids of consecutive documents, each closed by an end id. Layout,
all little-endian: the coded 64-bit words; the first word of every block (int64);
the doc_ids and the number of ids of every document (int64 each); then five
int64: words, blocks, documents, ids, and a format number. A block can be decoded
on its own, so readers may seek. Files are written under a temporary name and
then renamed, so a task that is run again replaces its file with an equal one.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.simple8b import BLOCK, decode, encode
from tarmac.llm.storage import documents, new_folder, stored
from tarmac.llm.tokens import CachedTokenizer

FORMAT = 0x31423853
_TAIL = 5 * 8
_NULL_ID = -2 ** 63  # stands for a null doc_id in a file
#: Blocks coded or decoded at a time.
_GROUP = 128


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _write_file(path: str, batches: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write documents ``(doc_id, ids)`` to one file; returns how many documents and ids."""
    system, target = _open(path)
    draft = f"{target}.{uuid.uuid4().hex}.tmp"
    doc_ids, lengths, starts, pending, waiting, words = [], [], [], [], 0, 0
    with system.open_output_stream(draft) as out:
        def flush(values: np.ndarray) -> None:
            nonlocal words
            coded, first = encode(values)
            out.write(coded.astype("<u8").tobytes())
            starts.append(first + words)
            words += len(coded)

        for doc_id, ids in batches:
            doc_ids.append(doc_id)
            lengths.append(len(ids))
            pending.append(ids)
            waiting += len(ids)
            if waiting >= BLOCK * _GROUP:
                values = np.concatenate(pending)
                whole = len(values) // BLOCK * BLOCK
                flush(values[:whole])
                pending, waiting = [values[whole:]], len(values) - whole
        if waiting:
            flush(np.concatenate(pending))
        blocks = np.concatenate([np.zeros(0, np.int64), *starts])
        tail = [words, len(blocks), len(doc_ids), sum(lengths), FORMAT]
        out.write(np.concatenate([blocks, doc_ids, lengths, tail]).astype("<i8").tobytes())
    system.move(draft, target)
    return len(doc_ids), sum(lengths)


def write_token_files(df: DataFrame, folder: str, vocabulary: str, *, key: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every whole text into files under ``folder``, in ascending order of ``key``.

    ``vocabulary`` is the file of a tokenizer for the ``tokenizers`` library, readable
    by every executor. Returns ``file, documents, ids`` in file order (``part``). Null
    keys come first; a null text is an empty document, which holds only the end id.
    """
    rows = (df.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                      F.monotonically_increasing_id().alias("row"))
            .repartitionByRange("key", "row")  # the row spreads the copies of a repeated key
            .sortWithinPartitions("key", "row"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer.load(vocabulary)

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for doc_id, ids in zip(batch.column("key").fill_null(_NULL_ID).to_pylist(),
                                       tokenizer.encode(batch.column("text"))):
                    yield doc_id, np.append(ids, np.uint32(end_id))

        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.s8b"
        n_docs, n_ids = _write_file(path, encoded())
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [path], "documents": [n_docs], "ids": [n_ids]},
                                         schema=_FILES)

    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    return rows.mapInArrow(write, "part int, file string, documents long, ids long")


_FILES = pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file, ``(doc_id, ids)``, decoded a group of blocks at a time."""
    system, target = _open(path)
    with system.open_input_file(target) as f:
        size = f.size()

        def numbers(at: int, n: int, kind: str = "<i8") -> np.ndarray:
            return np.frombuffer(f.read_at(n * 8, at), kind)

        words, blocks, docs, ids, kind = map(int, numbers(size - _TAIL, 5))
        if kind != FORMAT:
            raise ValueError(f"{path} is not a token file")
        starts = np.append(numbers(words * 8, blocks), words)
        doc_ids = numbers((words + blocks) * 8, docs)
        lengths = numbers((words + blocks + docs) * 8, docs)
        held, group = np.zeros(0, np.uint32), 0
        for doc_id, length in zip(doc_ids.tolist(), lengths.tolist()):
            parts, have = [held], len(held)
            while have < length:
                last = min(group + _GROUP, blocks)
                coded = numbers(int(starts[group]) * 8, int(starts[last] - starts[group]), "<u8")
                values = decode(coded, starts[group:last] - starts[group], ids - group * BLOCK)
                parts.append(values.astype(np.uint32))
                have, group = have + len(parts[-1]), last
            joined = np.concatenate(parts) if len(parts) > 1 else held
            yield (None if doc_id == _NULL_ID else doc_id), joined[:length]
            held = joined[length:]


def read_summary(files: DataFrame) -> DataFrame:
    """What the files hold: ``doc_id, start, n_tokens, ids_crc32`` of every document.

    ``files`` is what ``write_token_files`` returns, stored. ``start`` counts the ids
    of all documents before; the checksum is over little-endian 32-bit ids.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc_id, ids in read_documents(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _summary(rows)
                        rows = []
                yield _summary(rows)

    # A fixed number of partitions keeps Spark from merging these few rows into one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.select("file", "start").repartition(tasks, "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _summary(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents into token files and report what the files hold.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder named by the
    environment variable ``TOKENIZER_DIR``. Returns ``doc_id, start, n_tokens, ids_crc32``;
    every document ends with id 0, which ``n_tokens`` counts.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(spark, "document_tokens")
    files = stored(write_token_files(documents(spark, data_dir), f"{folder}/tokens", vocabulary), folder, "files")
    return read_summary(files)
