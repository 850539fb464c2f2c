"""Large files read in ranges, each by its own task.

Spark's ``binaryFile`` source hands over a whole file as one value, which ends
at 2 GB.  Here a file is only opened where its bytes are needed, and a task
reads its range piece by piece.  Plain files and block-compressed ones (BGZF, as
``bgzip`` and aligners write it) are cut anywhere; other gzipped files have one
range.  Files are opened through Arrow, by their URI (``file``, ``hdfs``, ``s3``,
``gs``) or as a path that every machine has.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zlib
from collections.abc import Callable, Iterator
from importlib import import_module

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Compressed or plain bytes of one task.
RANGE_BYTES = 64 << 20
PIECE_BYTES = 1 << 20
_BLOCK_START = b"\x1f\x8b\x08\x04"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def open_file(path: str) -> pa.NativeFile:
    """A file opened for reading at any place."""
    system, path = _located(path)
    return system.open_input_file(path)


def new_file(path: str) -> pa.NativeFile:
    """A file opened for writing; missing folders are made."""
    system, path = _located(path)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path)


def md5_range(path: str) -> Iterator[pa.RecordBatch]:
    """The MD5 digest of a file, read piece by piece."""
    digest = hashlib.md5()
    with open_file(path) as file:
        while content := file.read(PIECE_BYTES):
            digest.update(content)
    yield pa.RecordBatch.from_pydict({"path": [path], "md5": [digest.hexdigest()]})


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modification_time, length`` of all files below a folder, empty ones included; their contents stay unread."""
    system, place = _located(folder)
    prefix = folder[: folder.find(place)] if "://" in folder else ""
    found = system.get_file_info(fs.FileSelector(place, recursive=True))
    rows = [(prefix + f.path, f.mtime, f.size) for f in found if f.type == fs.FileType.File]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint")


def block_size(header: bytes) -> int:
    """Bytes of the BGZF block that starts with ``header``, 0 if none does."""
    if not header.startswith(_BLOCK_START) or len(header) < 18:
        return 0
    end, at = 12 + struct.unpack_from("<H", header, 10)[0], 12
    while at + 6 <= min(end, len(header)):
        name, length = header[at : at + 2], struct.unpack_from("<H", header, at + 2)[0]
        if name == b"BC" and length == 2:
            return struct.unpack_from("<H", header, at + 4)[0] + 1
        at += 4 + length
    return 0


def _read_at(file: pa.NativeFile, place: int, length: int) -> bytes:
    file.seek(place)
    return file.read(length)


def first_block(file: pa.NativeFile, place: int, size: int) -> int:
    """Where the first block at or after ``place`` starts; ``size`` if none does."""
    if place == 0:
        return 0
    near = _read_at(file, place, 2 << 16)  # a block has 64 KB at most
    at = near.find(_BLOCK_START)
    while at >= 0:
        length = block_size(near[at : at + 64])
        after = place + at + length
        if length and (after == size or block_size(_read_at(file, after, 64))):
            return place + at
        at = near.find(_BLOCK_START, at + 1)
    return size


def blocks(file: pa.NativeFile, place: int, size: int) -> Iterator[tuple[int, bytes]]:
    """Start and unpacked bytes of every block from ``place`` on."""
    held, start = b"", place
    while place < size:
        if place - start + (1 << 16) > len(held):  # a block may begin here that is not held whole
            held, start = _read_at(file, place, 4 * PIECE_BYTES), place
        at = place - start
        length = block_size(held[at : at + 64])
        if not length or at + length > len(held):
            raise ValueError(f"damaged block at byte {place}")
        yield place, gzip.decompress(held[at : at + length])
        place += length


def pieces(path: str, start: int, stop: int) -> Iterator[tuple[bool, bytes]]:
    """The unpacked content from ``start`` to the end of the file, with a mark on what lies beyond ``stop``."""
    with open_file(path) as file:
        size = file.size()
        if not path.endswith(".gz"):
            while start < size:
                end = min(start + PIECE_BYTES, stop if start < stop else size)
                yield start >= stop, _read_at(file, start, end - start)
                start = end
        elif is_blocked(file):
            for place, content in blocks(file, first_block(file, start, size), size):
                yield place >= stop, content
        else:
            file.seek(0)
            with gzip.GzipFile(fileobj=file) as unpacked:
                while content := unpacked.read(PIECE_BYTES):
                    yield False, content


def is_blocked(file: pa.NativeFile) -> bool:
    return bool(block_size(_read_at(file, 0, 64)))


def lines(found: Iterator[tuple[bool, bytes]], first: bool) -> Iterator[tuple[bool, str]]:
    """Every line from a range on, with a mark on those that belong to the range.

    A range has the lines that start after its first byte, up to and with one
    that starts at its end.  The ``first`` range also has the line at its start.
    So no range needs to know how the one before it ends.
    """
    own, last, skip, held = True, False, not first, []
    text = lambda: b"".join(held).removesuffix(b"\r").decode("utf-8", "replace")
    for beyond, content in found:
        if beyond and own and not last:
            if skip:
                return
            last = True  # the line that is being read is the last one of the range
        start = 0
        while (end := content.find(b"\n", start)) >= 0:
            held.append(content[start:end])
            if not skip:
                yield own, text()
                own = own and not last
            skip, held, start = False, [], end + 1
        if start < len(content):
            held.append(content[start:])
    if held and not skip:
        yield own, text()


class _Range(InputPartition):
    def __init__(self, value: dict) -> None:
        super().__init__(value)


class _Reader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.task, self.ranges = options["task"], json.loads(options["ranges"])

    def partitions(self) -> list[InputPartition]:
        return [_Range(r) for r in self.ranges]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        module, name = self.task.rsplit(".", 1)
        yield from getattr(import_module(module), name)(**partition.value)


class FileRanges(DataSource):
    """Runs a function of this library over ranges of files, one task each."""

    @classmethod
    def name(cls) -> str:
        return "seqframe_file_ranges"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


def over_ranges(spark: SparkSession, task: Callable[..., Iterator[pa.RecordBatch]], ranges: list[dict], schema: str) -> DataFrame:
    """The rows that ``task`` gives for each range; ``ranges`` holds its arguments."""
    if not ranges:
        return spark.createDataFrame([], schema)
    spark.dataSource.register(FileRanges)
    source = spark.read.format(FileRanges.name()).schema(schema)
    return source.options(task=f"{task.__module__}.{task.__name__}", ranges=json.dumps(ranges)).load()


def cut(path: str, length: int, range_bytes: int) -> list[dict]:
    """Ranges of a file; a gzipped file without blocks has one."""
    step = range_bytes
    if path.endswith(".gz"):
        with open_file(path) as file:
            step = range_bytes if is_blocked(file) else max(1, length)
    return [{"path": path, "start": at, "stop": min(at + step, length)} for at in range(0, length, step)] or [
        {"path": path, "start": 0, "stop": 0}
    ]


UNREADABLE = (OSError, EOFError, ValueError, zlib.error)
