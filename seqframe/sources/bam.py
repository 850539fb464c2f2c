"""Binary alignment files (BAM) as tables of alignment records, and back.

A BAM file is a row of compressed blocks, and a record may start in any block
and end in another.  Each task reads a range of blocks.  Nothing marks where a
record starts, so every task first looks for a place from which a few plausible
records follow each other, and then walks from record to record past the end
of its range.  Where one range's walk ends, the next one's first record must
start.  A range that guessed otherwise walks again from the right place, so the
result never depends on a guess.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.sources import file_ranges

#: Compressed bytes of one task; they unpack to about four times as many.
RANGE_BYTES = 16 << 20
BATCH_RECORDS = 20_000
#: Records that must follow each other plausibly for a place to count as the start of one.
CHAIN = 4
RECORD = ("file_path string, qname string, flag int, rname string, pos bigint, mapq int, cigar string, rnext string, "
          "pnext bigint, tlen bigint, seq string, qual string, tags string")
_FIXED = struct.Struct("<iiiBBHHHiiii")
_FIELDS = np.dtype([
    ("size", "<i4"), ("contig", "<i4"), ("pos", "<i4"), ("name", "u1"), ("mapq", "u1"), ("bin", "<u2"), ("ops", "<u2"), ("flag", "<u2"),
    ("bases", "<i4"), ("next_contig", "<i4"), ("next_pos", "<i4"), ("tlen", "<i4"),
])
_BASES = "=ACMGRSVTWYHKDBN"
_BASE_PAIRS = np.array([[ord(a), ord(b)] for a in _BASES for b in _BASES], dtype=np.uint8)
_OPS = "MIDNSHP=X"
_NUMBERS = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I", "f": "f"}


class _Blocks:
    """Unpacked bytes from one block on, read as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        size = file.size()
        self.rest = file_ranges.blocks(file, file_ranges.first_block(file, start, size), size)
        self.data, self.own, ahead = bytearray(), 0, None
        for place, content in self.rest:
            if place >= stop:
                ahead = content
                break
            self.data += content
        self.own = len(self.data)
        self.data += ahead or b""

    def reach(self, end: int) -> bool:
        """Unpack further blocks until ``end`` bytes are there; False if the file has fewer."""
        while len(self.data) < end:
            _, content = next(self.rest, (0, None))
            if content is None:
                return False
            self.data += content
        return True


def read_header(path: str) -> tuple[list[str], int]:
    """Names of the contigs, and the number of unpacked bytes before the first record."""
    with file_ranges.open_file(path) as file:
        found = _Blocks(file, 0, 1)
        if not found.reach(12) or found.data[:4] != b"BAM\1":
            raise ValueError(f"not a BAM file: {path}")
        at = 8 + struct.unpack_from("<i", found.data, 4)[0]
        found.reach(at + 4)
        contigs, count = [], struct.unpack_from("<i", found.data, at)[0]
        at += 4
        for _ in range(count):
            found.reach(at + 4)
            length = struct.unpack_from("<i", found.data, at)[0]
            found.reach(at + 8 + length)
            contigs.append(found.data[at + 4 : at + 3 + length].decode())
            at += 8 + length
        return contigs, at


def _plausible(found: _Blocks, at: int, contigs: int) -> bool:
    """Whether CHAIN records, or all up to the end of the file, could follow each other from ``at``."""
    for _ in range(CHAIN):
        if not found.reach(at + 36):
            return at == len(found.data)
        size, contig, pos, name, _, _, ops, _, bases, next_contig, next_pos, _ = _FIXED.unpack_from(found.data, at)
        least = 32 + name + 4 * ops + (bases + 1) // 2 + bases
        if bases < 0 or name < 1 or not least <= size < 1 << 29 or not -1 <= contig < contigs or not -1 <= next_contig < contigs:
            return False
        if pos < -1 or next_pos < -1 or not found.reach(at + 36 + name) or found.data[at + 35 + name]:
            return False
        at += 4 + size
    return True


def walk_range(path: str, start: int, stop: int, first: int | None) -> Iterator[pa.RecordBatch]:
    """Where a range's first record starts, the length of the range, and where the record after its last one starts.

    All are unpacked bytes from the range's first block on.  Without ``first`` its place is guessed.
    """
    contigs, header = read_header(path)
    with file_ranges.open_file(path) as file:
        found = _Blocks(file, start, stop)
        if first is None:
            first = header if start == 0 else next((i for i in range(found.own) if _plausible(found, i, len(contigs))), found.own)
        at = first
        while at < found.own and found.reach(at + 4):
            at += 4 + max(_FIXED.size - 4, struct.unpack_from("<i", found.data, at)[0])
    yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "first": [first], "own": [found.own], "next": [at]})


def _text(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """The bytes of each span as a string; ``*`` where it is missing."""
    sizes = sizes.astype(np.int64)
    ends = np.cumsum(sizes)
    chosen = data[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = np.concatenate([[0], ends]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(chosen)])
    return text if missing is None else pc.if_else(pa.array(missing), "*", text)


@lru_cache(maxsize=1 << 16)
def _cigar(packed: bytes) -> str:
    return "".join(f"{x >> 4}{_OPS[x & 15]}" for x in struct.unpack(f"<{len(packed) // 4}I", packed)) or "*"


@lru_cache(maxsize=1 << 16)
def _tags(packed: bytes) -> str:
    """Optional fields as in SAM text; every integer type reads as ``i``."""
    found, at = [], 0
    number = lambda kind, value: f"{value:g}" if kind == "f" else str(value)
    while at < len(packed):
        name, kind = packed[at : at + 2].decode(), chr(packed[at + 2])
        at += 3
        if kind == "A":
            value, at = chr(packed[at]), at + 1
        elif kind in "ZH":
            end = packed.index(0, at)
            value, at = packed[at:end].decode("utf-8", "replace"), end + 1
        elif kind == "B":
            part, count = chr(packed[at]), struct.unpack_from("<i", packed, at + 1)[0]
            code = f"<{count}{_NUMBERS[part]}"
            value = ",".join([part, *(number(part, x) for x in struct.unpack_from(code, packed, at + 5))])
            at += 5 + struct.calcsize(code)
        else:
            value = number(kind, struct.unpack_from("<" + _NUMBERS[kind], packed, at)[0])
            at += struct.calcsize("<" + _NUMBERS[kind])
            kind = kind if kind == "f" else "i"
        found.append(f"{name}:{kind}:{value}")
    return "\t".join(found)


def decode(path: str, data: bytes, starts: np.ndarray, contigs: list[str]) -> pa.RecordBatch:
    """Records that begin at ``starts`` as rows with the values of SAM text."""
    whole = np.frombuffer(data, dtype=np.uint8)
    fixed = whole[starts[:, None] + np.arange(36)].view(_FIELDS).ravel()
    name, ops, bases = (fixed[f].astype(np.int64) for f in ("name", "ops", "bases"))
    names = np.array([*contigs, "*"], dtype=object)
    at_ops = starts + 36 + name
    at_bases = at_ops + 4 * ops
    packed = (bases + 1) // 2
    at_qual = at_bases + packed
    at_tags, end = at_qual + bases, starts + 4 + fixed["size"]
    # Two bases to a byte; the second half of an odd read's last byte is left out.
    before = np.cumsum(packed) - packed
    pairs = _BASE_PAIRS[whole[np.repeat(at_bases - before, packed) + np.arange(packed.sum())]].ravel()
    no_qual = (bases == 0) | (whole[np.minimum(at_qual, len(whole) - 1)] == 0xFF)
    cigars = [_cigar(data[a:b]) for a, b in zip(at_ops.tolist(), at_bases.tolist())]
    tags = [_tags(data[a:b]) for a, b in zip(at_tags.tolist(), end.tolist())]
    same = (fixed["next_contig"] == fixed["contig"]) & (fixed["contig"] >= 0)
    columns = [
        pa.array([path] * len(starts)), _text(whole, starts + 36, name - 1, name < 2), pa.array(fixed["flag"].astype(np.int32)),
        pa.array(names[fixed["contig"]], pa.string()), pa.array(fixed["pos"].astype(np.int64) + 1), pa.array(fixed["mapq"].astype(np.int32)),
        pa.array(cigars, pa.string()), pa.array(np.where(same, "=", names[fixed["next_contig"]]), pa.string()),
        pa.array(fixed["next_pos"].astype(np.int64) + 1), pa.array(fixed["tlen"].astype(np.int64)),
        _text(pairs, 2 * before, bases, bases == 0), _text(whole + np.uint8(33), at_qual, np.where(no_qual, 0, bases), no_qual),
        pa.array(tags, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in RECORD.split(", ")])


def read_range(path: str, start: int, stop: int, first: int) -> Iterator[pa.RecordBatch]:
    """The records that start in a range of blocks, of which the first one starts at ``first``."""
    contigs, _ = read_header(path)
    with file_ranges.open_file(path) as file:
        found = _Blocks(file, start, stop)
        starts, at = [], first
        while at < found.own:
            if not found.reach(at + _FIXED.size) or not found.reach(end := at + 4 + struct.unpack_from("<i", found.data, at)[0]) or end < at + _FIXED.size:
                raise ValueError(f"{path} has a damaged record")
            starts.append(at)
            at = end
            if len(starts) == BATCH_RECORDS or at >= found.own:
                yield decode(path, bytes(found.data[starts[0] : end]), np.array(starts) - starts[0], contigs)
                starts = []


def alignments(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of all BAM files below a folder, whatever their size, with the values of SAM text.

    Files are read twice, once to find where the records of each range start.
    """
    files = file_ranges.listed_files(spark, folder).filter(F.col("path").endswith(".bam")).orderBy("path").collect()
    ranges = [
        {"path": f.path, "start": at, "stop": min(at + range_bytes, f.length)} for f in files for at in range(0, f.length, range_bytes)
    ]
    walked: dict[tuple[str, int], object] = {}
    todo = [{**r, "first": None} for r in ranges]
    while todo:
        schema = "path string, start bigint, first bigint, own bigint, next bigint"
        walked |= {(r.path, r.start): r for r in file_ranges.over_ranges(spark, walk_range, todo, schema).collect()}
        placed, todo, expected, open_path = [], [], None, None
        for part in ranges:
            if part["path"] != open_path:
                open_path, expected = part["path"], None
            elif expected is None:
                continue  # an earlier range of the file has to be walked again
            found = walked[part["path"], part["start"]]
            if expected is None:
                expected = found.first
            if expected >= found.own:  # one record reaches over the whole range
                expected -= found.own
            elif expected == found.first:
                placed.append({**part, "first": expected})
                expected = found.next - found.own
            else:
                todo.append({**part, "first": expected})
                expected = None
    return file_ranges.over_ranges(spark, read_range, placed, RECORD)


def _region_bin(start: int, end: int) -> int:
    """The smallest region of the format's index that holds a stretch of a contig, counted from 0."""
    for shift, first in ((14, 4681), (17, 585), (20, 73), (23, 9), (26, 1)):
        if start >> shift == (end - 1) >> shift:
            return first + (start >> shift)
    return 0


def encode(row, contigs: dict[str, int]) -> bytes:
    """One alignment record, given by the values of SAM text.  Qualities of another length than the bases are left out."""
    ops = [(int(n), _OPS.index(o)) for n, o in _split_cigar(row.cigar)]
    seq = "" if row.seq == "*" else row.seq
    codes = [max(_BASES.find(b), 0) if b in _BASES else 15 for b in seq.upper()] + [0]
    packed = bytes(codes[i] << 4 | codes[i + 1] for i in range(0, len(seq), 2))
    qual = bytes(ord(c) - 33 for c in row.qual) if len(row.qual) == len(seq) and row.qual != "*" else b"\xff" * len(seq)
    contig = contigs.get(row.rname, -1)
    following = contig if row.rnext == "=" else contigs.get(row.rnext, -1)
    covered = sum(n for n, o in ops if _OPS[o] in "MDN=X") or 1
    name, pos = row.qname.encode() + b"\0", row.pos - 1
    body = b"".join([
        struct.pack("<iiBBHHHiiii", contig, pos, len(name), row.mapq, _region_bin(pos, pos + covered) if pos >= 0 else 4680, len(ops), row.flag,
                    len(seq), following, row.pnext - 1, row.tlen),
        name, *(struct.pack("<I", n << 4 | o) for n, o in ops), packed, qual, *map(_encoded_tag, filter(None, row.tags.split("\t"))),
    ])
    return struct.pack("<i", len(body)) + body


def _split_cigar(cigar: str) -> list[tuple[str, str]]:
    found, number = [], ""
    for c in "" if cigar == "*" else cigar:
        if c.isdigit():
            number += c
        else:
            found.append((number, c))
            number = ""
    return found


def _encoded_tag(tag: str) -> bytes:
    name, kind, value = tag.split(":", 2)
    head = (name + kind).encode()
    if kind == "B":
        part, *values = value.split(",")
        numbers = [float(v) if part == "f" else int(v) for v in values]
        return head + part.encode() + struct.pack(f"<i{len(values)}{_NUMBERS[part]}", len(values), *numbers)
    if kind in "if":
        return head + struct.pack("<" + kind, float(value) if kind == "f" else int(value))
    return head + value.encode() + (b"" if kind == "A" else b"\0")


def file_header(contigs: dict[str, int]) -> bytes:
    """The header of a file sorted by coordinate; ``contigs`` maps names, in order, to lengths."""
    text = "@HD\tVN:1.6\tSO:coordinate\n" + "".join(f"@SQ\tSN:{n}\tLN:{length}\n" for n, length in contigs.items())
    names = (struct.pack("<i", len(n.encode()) + 1) + n.encode() + b"\0" + struct.pack("<i", length) for n, length in contigs.items())
    return b"BAM\1" + struct.pack("<i", len(text)) + text.encode() + struct.pack("<i", len(contigs)) + b"".join(names)


def packed_blocks(content: Iterable[bytes], block_bytes: int = 0xFF00) -> Iterator[bytes]:
    """BGZF blocks of a stream of bytes, the empty last one included."""
    held = bytearray()
    for part in content:
        held += part
        while len(held) >= block_bytes:
            yield _block(bytes(held[:block_bytes]))
            del held[:block_bytes]
    if held:
        yield _block(bytes(held))
    yield _block(b"")


def _block(content: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(content) + packer.flush()
    head = struct.pack("<4BI2BH2sHH", 31, 139, 8, 4, 0, 0, 255, 6, b"BC", 2, len(packed) + 25)
    return head + packed + struct.pack("<II", zlib.crc32(content), len(content))


def write_files(records: DataFrame, folder: str, contigs: dict[str, int]) -> DataFrame:
    """Write each ``file_path`` of an alignment table as a BAM file below a shared folder, and return ``path, records``.

    Records come in the order of ``contigs`` and positions, unmapped ones
    last.  One task writes a file, holding one block at a time.
    """
    numbers = {name: i for i, name in enumerate(contigs)}
    order = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]) if numbers else F.create_map().cast("map<string,int>")
    placed = records.withColumn("_contig", F.coalesce(F.try_element_at(order, F.col("rname")), F.lit(len(contigs))))
    sorted_records = placed.repartition("file_path").sortWithinPartitions("file_path", "_contig", "pos", "qname", "flag")

    def write(batches):
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for path, own in itertools.groupby(rows, lambda row: row.file_path):
            target, written = f"{folder}/{path.lstrip('/')}", 0

            def content():
                nonlocal written
                yield file_header(contigs)
                for row in own:
                    written += 1
                    yield encode(row, numbers)

            with file_ranges.new_file(target) as file:
                for block in packed_blocks(content()):
                    file.write(block)
            yield pd.DataFrame({"path": [target], "records": [written]})

    return sorted_records.drop("_contig").mapInPandas(write, "path string, records bigint")
