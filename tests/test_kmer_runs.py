"""K-mers packed by runs against a join on the k-mers themselves, on made-up sequences with repeats."""

import random

import pytest
from pyspark.sql import functions as F

from seqframe.operators import kmer_runs, kmers


@pytest.fixture(scope="module")
def sequences(spark):
    """Targets with short and long repeats and other letters than A, C, G and T; reads from both strands, some changed."""
    rng = random.Random(5)
    turned = str.maketrans("ACGT", "TGCA")
    plain = ["".join(rng.choice("ACGT") for _ in range(400)) for _ in range(6)]
    targets = plain + [
        plain[0][:200] + plain[1][100:300], plain[2] + plain[2][::-1].translate(turned), "A" * 90 + plain[3][:80], "ACG" * 40 + plain[4][:60],
        "CA" * 50, plain[5][:50] + "R" + plain[5][51:200], plain[5][:70] + "N" + plain[5][71:],
    ]
    reads = []
    for _ in range(150):
        target = rng.choice(targets)
        start = rng.randrange(max(1, len(target) - 101))
        read = list(target[start:start + 101])
        if rng.random() < 0.5:
            read[rng.randrange(len(read))] = rng.choice("ACGTNR")
        reads.append("".join(read) if rng.random() < 0.5 else "".join(read)[::-1].translate(turned))
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    return (
        frame([(f"t{i}", s) for i, s in enumerate(targets)], "target_id string, seq string"),
        frame([("s", f"r{i}", 1, s) for i, s in enumerate(reads)], "sample_id string, read_name string, mate int, seq string"),
    )


def test_runs_give_the_counts_of_single_kmers(sequences):
    targets, reads = sequences
    held = kmers.windows(targets, "seq", ["target_id"]).select("target_id", "kmer").checkpoint()
    own = kmers.windows(reads, "seq", ["read_name"]).select("read_name", "kmer").checkpoint()
    expected = {(r.read_name, r.target_id): r["count"] for r in own.join(held, "kmer").groupBy("read_name", "target_id").count().collect()}
    runs = kmer_runs.pack(own, ["read_name"]).join(kmer_runs.pack(held, ["target_id"]).withColumnRenamed("run", "other"), "seed")
    first, last = kmer_runs.shared(F.col("run"), F.col("other"))
    found = runs.groupBy("read_name", "target_id").agg(F.sum(F.greatest(last - first + 1, F.lit(0))).alias("n")).filter("n > 0").collect()
    assert {(r.read_name, r.target_id): r.n for r in found} == expected


def test_a_run_holds_several_kmers(sequences):
    """What is shuffled: under a fifth as many rows as k-mers, where sequences have no short repeats."""
    held = kmers.windows(sequences[0].filter("target_id < 't6' and length(target_id) = 2"), "seq", ["target_id"])
    assert 5 * kmer_runs.pack(held, ["target_id"]).count() < held.count()


def test_hits_on_the_target_are_those_of_single_kmers(sequences):
    """Votes for each strand and the smallest implied start, for every read against the target it matches alone."""
    targets, reads = sequences
    index = kmers.windows(targets, "seq", ["target_id"]).select("kmer", "target_id", (F.col("offset") + 1).alias("pos"), "reverse").checkpoint()
    matches = kmers.match_reads(reads, index.select("kmer", "target_id").distinct()).checkpoint()
    used = kmers.unique_target_reads(reads, matches)
    single = kmers.read_kmers(used, keep=("target_id",)).join(index.withColumnRenamed("reverse", "other"), ["kmer", "target_id"])
    same = F.col("reverse") == F.col("other")
    expected = single.groupBy("read_name").agg(F.count_if(same), F.count_if(~same), F.min(F.col("pos") - F.col("offset"))).collect()
    hits = kmers.target_hits(reads, matches, index)
    found = hits.groupBy("read_name").agg(
        F.sum(F.when(F.col("same"), F.col("hits")).otherwise(0)), F.sum(F.when(F.col("same"), 0).otherwise(F.col("hits"))), F.min("start")
    ).collect()
    assert len(expected) > 50
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))
