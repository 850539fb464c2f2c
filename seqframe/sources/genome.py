"""Genome sequences cut into chunks: windows across chunk edges and transcript sequences.

A contig is never assembled into one string.  Each chunk is extended with
the first bases of the next chunk (a lead over the contig's chunks, which
are few per contig), so every k-base window starting in a chunk is read
from that chunk's row alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.sequence import reverse_complement


def distinct_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks with repeated rows removed (same genome, contig and offset are copies)."""
    return chunks.dropDuplicates(["genome", "contig", "chunk_offset"]).select(
        "genome", "contig", "chunk_offset", F.upper("seq").alias("seq")
    )


def extended_chunks(chunks: DataFrame, overlap: int) -> DataFrame:
    """Each chunk with ``overlap`` bases of the following chunk appended (``ext``)."""
    c = distinct_chunks(chunks)
    w = Window.partitionBy("genome", "contig").orderBy("chunk_offset")
    nxt = F.lead("seq").over(w)
    nxt_offset = F.lead("chunk_offset").over(w)
    follows = nxt_offset == F.col("chunk_offset") + F.length("seq")
    return c.select(
        "genome", "contig", "chunk_offset", "seq",
        F.concat(F.col("seq"), F.when(follows, F.substring(nxt, 1, overlap)).otherwise(F.lit(""))).alias("ext"),
    )


def genome_windows(chunks: DataFrame, k: int) -> DataFrame:
    """Every full k-base window of every contig: ``genome, contig, pos, window``.

    Windows come from one linear regex pass over each extended chunk (a
    zero-width look-ahead captures k bases at every position); only windows
    starting inside the chunk itself are kept.
    """
    ext = extended_chunks(chunks, k - 1)
    return ext.select(
        "genome", "contig", "chunk_offset", F.length("seq").alias("_len"),
        F.posexplode(F.regexp_extract_all("ext", F.lit(f"(?=(.{{{k}}}))"), 1)).alias("_i", "window"),
    ).filter(F.col("_i") < F.col("_len")).select(
        "genome", "contig", (F.col("chunk_offset") + F.col("_i")).alias("pos"), "window"
    )


def exon_pieces(exons: DataFrame, chunks: DataFrame, genome: str = "host") -> DataFrame:
    """Genomic sequence of each exon by the chunks it lies in (``transcript_id, start, end, r_start, piece``)."""
    from seqframe.operators.intervals import overlap_join

    host = distinct_chunks(chunks).filter(F.col("genome") == genome).select(
        F.col("contig").alias("r_contig"), F.col("chunk_offset").alias("r_start"),
        (F.col("chunk_offset") + F.length("seq") - 1).alias("r_end"), F.col("seq").alias("_chunk"),
    )
    return overlap_join(exons.select("transcript_id", "contig", "start", "end"), host, broadcast_right=False).select(
        "transcript_id", "start", "end", "r_start",
        F.substring(
            "_chunk",
            (F.greatest("start", "r_start") - F.col("r_start") + 1).cast("int"),
            (F.least("end", "r_end") - F.greatest("start", "r_start") + 1).cast("int"),
        ).alias("piece"),
    )


def transcript_sequences(models: DataFrame, chunks: DataFrame) -> DataFrame:
    """Spliced 5'-to-3' sequence of each transcript: ``transcript_id, seq, length``.

    Exons are joined in position order and the result reverse-complemented
    on the minus strand.  Transcripts whose exons are not all covered by the
    genome are left out.
    """
    exons = models.select("transcript_id", "contig", "strand", "length", F.explode("exons").alias("e")).select(
        "transcript_id", "contig", "strand", "length", F.col("e.start").alias("start"), F.col("e.end").alias("end")
    )
    # The pieces of all exons meet once, by transcript.
    spliced = exon_pieces(exons, chunks).groupBy("transcript_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "end", "r_start", "piece"))), lambda p: p.piece), "").alias("_s")
    )
    tx = spliced.join(models.select("transcript_id", "strand", "length"), "transcript_id")
    return tx.filter(F.length("_s") == F.col("length")).select(
        "transcript_id",
        F.when(F.col("strand") == "-", reverse_complement(F.col("_s"))).otherwise(F.col("_s")).alias("seq"),
        "length",
    )
