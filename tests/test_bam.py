"""BAM files against the records they were made from, however they are cut."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Row

from seqframe.sources import bam

CONTIGS = {"chr1": 250_000_000, "chr10": 1000, "chrM": 16_000}


def records(n: int) -> list[dict]:
    """Made-up alignments: clipped, spliced, unmapped, without bases or qualities, and with every type of tag."""
    rng, rows = random.Random(2), []
    for i in range(n):
        mapped, length = rng.random() < 0.9, rng.choice([0, 1, 2, 50, 101])
        seq = "".join(rng.choice("ACGTN") for _ in range(length)) or "*"
        contig = rng.choice([*CONTIGS]) if mapped else "*"
        rows.append({
            "file_path": f"/run 1/s{i % 2}.bam", "qname": f"q:{i}" if i % 50 else "*", "flag": 0 if mapped else 4, "rname": contig,
            "pos": rng.randrange(1, 900) if mapped else 0, "mapq": rng.randrange(60), "cigar": f"3S{length}M1000N2D7M" if mapped else "*",
            "rnext": rng.choice(["*", "=", "chrM"]) if contig not in ("*", "chrM") else "*", "pnext": rng.randrange(3), "tlen": rng.randrange(-500, 500),
            "seq": seq, "qual": "*" if seq == "*" or i % 7 == 0 else "".join(chr(33 + rng.randrange(42)) for _ in seq),
            "tags": "\t".join(["NH:i:1", "XA:A:c", "MD:Z:10 A5", "XF:f:0.5", "XB:B:s,-3,4", "XI:i:-70000"][: i % 7]),
        })
    return rows + rows[:3]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bam"))
    table = spark.createDataFrame([Row(**r) for r in records(1500)], bam.RECORD)
    written = bam.write_files(table, path, CONTIGS).collect()
    assert sum(r.records for r in written) == 1503 and len(written) == 2
    return path


@pytest.mark.parametrize("range_bytes", [5000, 1 << 20])
def test_files_give_back_their_records(spark, folder, range_bytes):
    found = bam.alignments(spark, folder, range_bytes=range_bytes).collect()
    plain = lambda rows: sorted((r["file_path"].split("/run 1/")[-1], *[r[c.split()[0]] for c in bam.RECORD.split(", ")[1:]]) for r in rows)
    assert plain(found) == plain(records(1500))


def test_small_blocks_and_wrong_guesses(tmp_path, monkeypatch):
    """Ranges shorter than a record, and places that only look like a record, change nothing."""
    rows = [SimpleNamespace(**r) for r in records(60)]
    numbers = {name: i for i, name in enumerate(CONTIGS)}
    path = tmp_path / "a.bam"
    path.write_bytes(b"".join(bam.packed_blocks([bam.file_header(CONTIGS), *(bam.encode(r, numbers) for r in rows)], block_bytes=90)))
    monkeypatch.setattr(bam, "_plausible", lambda found, at, contigs: at == 5)

    class Local:
        """Runs the tasks of ranges one after the other."""

        def __init__(self, batches):
            self.rows = [SimpleNamespace(**r) for b in batches for r in b.to_pylist()]

        def collect(self):
            return self.rows

    monkeypatch.setattr(bam.file_ranges, "over_ranges", lambda spark, task, ranges, schema: Local([b for r in ranges for b in task(**r)]))
    files = [SimpleNamespace(path=str(path), length=path.stat().st_size)]
    listing = SimpleNamespace(filter=lambda c: listing, orderBy=lambda c: listing, collect=lambda: files)
    monkeypatch.setattr(bam.file_ranges, "listed_files", lambda spark, folder: listing)
    monkeypatch.setattr(bam.F, "col", lambda name: SimpleNamespace(endswith=lambda end: None))
    found = bam.alignments(None, "", range_bytes=70).collect()
    assert [(r.qname, r.pos, r.seq, r.tags) for r in found] == [(r.qname, r.pos, r.seq, r.tags) for r in rows]
