"""Streaming jobs: late rows, repeats across batches, restarts and replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from seqframe.operators import classify, read_qc
from seqframe.streaming import classification, ledger, read_stats

LISTING = "path string, modification_time timestamp, length long, content binary"
FASTQ = "file_path string, record_no long, name_line string, seq string, qual string"


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ledger_accepts_late_rows_and_survives_restart(spark, scratch):
    src = f"{scratch}/listing"
    t1, t2, t3 = datetime(2030, 1, 1), datetime(2030, 2, 1), datetime(2030, 3, 1)
    batches = [
        [("/d/a", t2, 2, bytearray(b"v2")), ("/d/b", t1, 1, bytearray(b"b"))],
        # Arrives late: older than what was already seen for /d/a, plus a repeat.
        [("/d/a", t1, 1, bytearray(b"1")), ("/d/b", t1, 1, bytearray(b"b"))],
        [("/d/a", t3, 3, bytearray(b"v3!"))],
    ]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for rows in batches[:2]:
        _write(spark, rows, LISTING, src)
        ledger.update_ledger(src, out, ckpt, spark, max_files_per_trigger=1)
    _write(spark, batches[2], LISTING, src)
    result = {r.path: r for r in ledger.update_ledger(src, out, ckpt, spark, max_files_per_trigger=1).collect()}
    # Restarting with nothing new changes nothing.
    again = {r.path: r for r in ledger.update_ledger(src, out, ckpt, spark).collect()}
    assert result == again
    a = result["/d/a"]
    assert (a.first_time, a.latest_time, a.size, a.versions, a.listings) == (t1, t3, 3, 3, 3)
    b = result["/d/b"]
    assert (b.versions, b.listings) == (1, 2)
    # Same answer as one batch over everything.
    whole = ledger.ledger_view(ledger.batch_partials(spark.read.parquet(src)))
    assert {r.path: r for r in whole.collect()} == result


def test_streaming_read_stats_equal_batch_stats(spark, scratch):
    src = f"{scratch}/fastq"
    rec = [("/f/x_S1_L001_R1_001.fastq.gz", i, f"@I:1:F:1:1101:{i}:1 1:{'Y' if i == 2 else 'N'}:0:A", "ACGTN"[: 2 + i % 3], "IIIII"[: 2 + i % 3])
           for i in range(6)]
    _write(spark, rec[:4], FASTQ, src)
    # The second file repeats record 3 and adds the rest.
    _write(spark, rec[3:], FASTQ, src)
    out = read_stats.update_read_stats(spark, src, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    streamed = sorted(tuple(r) for r in out.collect())
    batch = read_qc.read_stats(spark.read.parquet(src).dropDuplicates(["file_path", "record_no"]))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert out.first().reads == 6
    assert spark.read.parquet(src).filter(F.col("record_no") == 3).count() == 2


def test_classification_stream_joins_batches_of_one_sample(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    results = spark.read.parquet(f"{root}/gene_results.parquet")
    rules, nodes = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("pair_rules", "forest_nodes"))
    src = f"{scratch}/results"
    half = F.xxhash64("gene_id") % 2 == 0
    args = (spark, src, rules, nodes, f"{scratch}/out", f"{scratch}/ckpt")
    # One sample arrives in two parts; the second part also brings the others.
    one = F.col("file_path") == results.agg(F.min("file_path")).first()[0]
    results.filter(one & half).coalesce(1).write.mode("append").parquet(src)
    assert classification.update_calls(*args).count() == 1
    results.filter(~(one & half)).coalesce(1).write.mode("append").parquet(src)
    got = sorted(tuple(r) for r in classification.update_calls(*args).collect())
    whole = classify.classify(classify.expression_by_symbol(results), rules, nodes).select(*classification.CALL_COLUMNS)
    assert got == sorted(tuple(r) for r in whole.collect())
    # A restart without new files changes nothing.
    assert sorted(tuple(r) for r in classification.update_calls(*args).collect()) == got
