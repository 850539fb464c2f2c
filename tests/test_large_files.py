"""Files read in ranges, against the reader of whole files; refused records and departing tiles, worked by hand."""

from __future__ import annotations

import gzip
import hashlib
import struct
import zlib

import pytest
from pyspark.sql import Row

from seqframe.operators import lane_balance, read_qc
from seqframe.sources import file_ranges, listing, raw_files


def blocked(content: bytes, size: int) -> bytes:
    """``content`` as BGZF blocks of ``size`` unpacked bytes."""
    found = b""
    for part in [content[i : i + size] for i in range(0, len(content), size)] + [b""]:
        packer = zlib.compressobj(6, zlib.DEFLATED, -15)
        packed = packer.compress(part) + packer.flush()
        found += struct.pack("<4BI2BH2sHH", 31, 139, 8, 4, 0, 0, 255, 6, b"BC", 2, len(packed) + 25) + packed
        found += struct.pack("<II", zlib.crc32(part), len(part))
    return found


# Made-up files for the test; some records are damaged on purpose.
FASTQ = b"".join(b"@r%d x\n%s\n+\n%s\n" % (i, b"ACGT" * (i % 9), b"IIII" * (i % 9)) for i in range(300)) + b"@bad\nAC\n+\nI\nr\n\n\n\n@cut\nA"
FASTA = b"junk\n\n" + b"".join(b">t%d\r\n%s" % (i, b"ACGT\r\n" * (i * 7 % 40)) for i in range(60))
SAM = b"@HD\tVN:1\n" + b"".join(b"q%d\t0\tc\t%d\t9\t4M\t*\t0\t0\tACGT\t*\n" % (i, i + 1) + b"\n#x\n" * (i % 3 == 0) for i in range(200))
FILES = {
    "a.fastq": FASTQ, "b.fa": FASTA, "c.sam": SAM, "one_line.fa": b">x\n" + b"ACGT" * 3000, "empty.fastq": b"", "ends.fastq": b"@a\nA\n+\nI\n\n\n",
    "d.fastq.gz": blocked(FASTQ, 700), "e.fa.gz": blocked(FASTA, 100), "f.sam.gz": gzip.compress(SAM),
    "cut.fastq.gz": gzip.compress(FASTQ)[:-9], "cut_blocks.fastq.gz": blocked(FASTQ, 700)[:-60], "notes.txt": b"no records here\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("raw")
    for name, content in FILES.items():
        (path / name).write_bytes(content)
    return str(path)


def test_checksums_without_loading_whole_files(spark, folder, monkeypatch):
    monkeypatch.setattr(file_ranges, "PIECE_BYTES", 10)
    found = {r.path.rsplit("/", 1)[1]: (r.size, r.md5) for r in listing.stored_checksums(spark, folder).collect()}
    assert found == {name: (len(content), hashlib.md5(content).hexdigest()) for name, content in FILES.items()}


@pytest.mark.parametrize("range_bytes", [301, 1 << 20])
def test_ranges_give_the_records_of_whole_files(spark, folder, range_bytes):
    table = lambda df: sorted(
        ((r.path.rsplit("/", 1)[1], r.record_no or 0, r.lines or [], r.reason or "") for r in df.collect()), key=str
    )
    whole = raw_files.records(spark.read.format("binaryFile").load(folder).select("path", "content"))
    assert table(raw_files.stored_records(spark, folder, range_bytes=range_bytes)) == table(whole)


def test_refused_records_have_a_reason(spark):
    rows = [Row(path=f"/r/{name}", content=bytearray(content)) for name, content in FILES.items()]
    found = raw_files.refusals(spark.createDataFrame(rows, "path string, content binary")).collect()
    of = lambda name: sorted(tuple(r)[1:] for r in found if r.path == f"/r/{name}")
    # The broken record after 300 sound ones is too short, the next has no name sign, the last is cut.
    assert of("a.fastq") == of("d.fastq.gz") == [("fastq", 300, 3, 301, "length"), ("fastq", 300, 3, 302, "name"), ("fastq", 300, 3, 303, "truncated")]
    assert of("b.fa") == [("fa", 60, 1, 0, "name")]
    assert of("c.sam") == [("sam", 200, 0, None, None)]
    assert of("empty.fastq") == [("fastq", 0, 0, None, None)]
    assert of("ends.fastq") == [("fastq", 1, 0, None, None)]
    assert of("cut.fastq.gz") == [("fastq", 0, 0, None, "unreadable")]
    assert of("notes.txt") == [(None, 0, 0, None, "format")]


def test_departing_tiles(spark):
    # Lane 1: median 10, distances 1 0 1 10 (median 1). Lane 2 has no spread.
    density = {1: [9.0, 10.0, 11.0, 20.0, None, 10.0, 9.0], 2: [5.0, 5.0, 5.0, 6.0]}
    rows = [Row(run_folder="300101_M_7_FLOW", lane=k, tile=t, cluster_density=v, phasing_pct=0.1) for k, vs in density.items() for t, v in enumerate(vs)]
    found = lane_balance.departing_tiles(
        spark.createDataFrame(rows, "run_folder string, lane long, tile long, cluster_density double, phasing_pct double")
    )
    assert sorted(tuple(r) for r in found.drop("run_folder").collect()) == [
        ("FLOW", 1, 3, "density", 20.0, 10.0, 1.0, 10.0), ("FLOW", 2, 3, "density", 6.0, 5.0, 0.0, None)
    ]


def test_empty_reads_do_not_count_in_tile_quality(spark):
    name = "@i:1:f:1:1101:5:5 1:N:0:A"
    reads = spark.createDataFrame([Row(file_path="f", name_line=name, seq="A", qual="I"), Row(file_path="f", name_line=name, seq="", qual="")])
    assert [(r.cycle, r.tile_mean, r.deviation) for r in read_qc.tile_quality(reads).collect()] == [(1, 40.0, 0.0)]


def test_blocks_are_found_anywhere(tmp_path):
    path = tmp_path / "x.gz"
    path.write_bytes(blocked(b"abc" * 5000, 900))
    with file_ranges.open_file(str(path)) as file:
        size = file.size()
        starts = [at for at, _ in file_ranges.blocks(file, 0, size)]
        for place in range(0, size, 37):
            assert file_ranges.first_block(file, place, size) == min((s for s in starts if s >= place), default=size)
