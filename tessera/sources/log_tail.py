"""Following growing log files: a streaming source that remembers how far each file has been read.

``spark.readStream.format("log_tail").load(folder)`` gives one row per line of the files below ``folder``:
``file`` (its path below the folder), ``start`` (the byte at which the line begins) and ``line``. A step of the
stream covers a range of bytes of each file, from its old to its new size, and a line belongs to the step
in which its newline arrives. So an unfinished line waits, a range can be split among tasks at any byte, and
the sizes kept in the query's checkpoint are all that a restart needs.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.sequence import position_in_partition

SCHEMA = pa.schema([("file", pa.string()), ("start", pa.int64()), ("line", pa.string())])
# Bytes read at a time, and bytes after which a file's news are split among tasks.
BLOCK, SPLIT = 4 << 20, 64 << 20


@dataclass
class Span(InputPartition):
    """The newlines of ``file`` from byte ``start`` up to ``end``."""

    file: str
    start: int
    end: int


def line_beginning(source, at: int, block: int = BLOCK) -> int:
    """Where the line begins that holds byte ``at`` of an open file."""
    while at > 0:
        low = max(0, at - block)
        source.seek(low)
        found = source.read(at - low).rfind(b"\n")
        if found >= 0:
            return low + found + 1
        at = low
    return 0


def finished_lines(source, start: int, end: int, block: int = BLOCK) -> Iterator[tuple[list[int], list[bytes]]]:
    """First bytes and texts of the lines whose newline lies in ``[start, end)``, a block at a time."""
    begin = line_beginning(source, start, block)
    source.seek(begin)
    # The part of the first line before ``start`` is read with it; no newline stands there.
    at, rest = begin, [b""]
    while at < end:
        data = source.read(min(block, end - at))
        if not data:
            raise OSError(f"the file ends at byte {at}, but had {end}")
        at += len(data)
        first, *others = data.split(b"\n")
        rest.append(first)
        if others:
            lines = [b"".join(rest), *others[:-1]]
            starts = []
            for line in lines:
                starts.append(begin)
                begin += len(line) + 1
            yield starts, lines
            rest = [others[-1]]


class LogTailReader(DataSourceStreamReader):
    """Offsets are the files' sizes by path. A file that has shrunk was replaced and is read from its beginning."""

    def __init__(self, folder: str, split: int):
        self.folder, self.split = folder, split

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, root = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        return {posixpath.relpath(f.path, root): f.size for f in sorted(found, key=lambda f: f.path) if f.type == fs.FileType.File}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        spans = []
        for file, size in end.items():
            known = start.get(file, 0)
            known = known if known <= size else 0
            spans += [Span(file, at, min(at + self.split, size)) for at in range(known, size, self.split)]
        return spans

    def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(posixpath.join(root, partition.file)) as source:
            for starts, lines in finished_lines(source, partition.start, partition.end):
                texts = [line.decode("utf-8", "replace") for line in lines]
                yield pa.record_batch([[partition.file] * len(lines), starts, texts], schema=SCHEMA)


class LogTail(DataSource):
    """Options: ``path``, the folder as a path or URI that all machines can read, and ``splitBytes``."""

    @classmethod
    def name(cls) -> str:
        return "log_tail"

    def schema(self) -> str:
        return "file string, start long, line string"

    def streamReader(self, schema) -> LogTailReader:
        return LogTailReader(self.options["path"], int(self.options.get("splitBytes", SPLIT)))


def log_tail(spark: SparkSession, folder: str, split_bytes: int = SPLIT) -> DataFrame:
    """The lines of the growing files below ``folder`` as a stream."""
    spark.dataSource.register(LogTail)
    return spark.readStream.format("log_tail").option("splitBytes", split_bytes).load(folder)


def start_log_collection(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Land the lines of ``log_tail`` in ``out_dir``, each once, however often the query is stopped and started."""
    writer = lines.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def collected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file, position, line`` of all landed lines; positions count from 1 in each file."""
    landed = spark.read.schema("file string, start long, line string").parquet(out_dir)
    return position_in_partition(landed, ["file"], "start", out="position").select("file", "position", "line")
