"""Packing of documents into token sequences of one length: concatenate, then cut.

The first pass tokenises every document and stores its ids with the number of
tokens before it in its partition.  The partitions' totals, summed in order,
give each document its place in one endless row of tokens, and the second pass
cuts that row into windows.  Only totals, one per partition, meet in one task.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqframe.llm.byte_bpe import binary_rows
from seqframe.llm.paths import stored, tokenizer_file
from seqframe.llm.piece_cache import PieceCache, flat, keep_one
from seqframe.llm.word_arrays import map_text, piece_hashes, word_bounds
from seqframe.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2


def _cache(path: str) -> PieceCache:
    # A task has one core; a thread for each core of the machine would only keep more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return PieceCache(
        lambda words: flat([e.ids for e in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)])
    )


def tokenize(df: DataFrame, tokenizer_path: str, keep: list[str], end_id: int | None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit), ``n_tokens``, and the row's place in its partition.

    The tokenizer must drop white space and treat each word by itself, as
    word-end vocabularies do; every different word is then encoded once and
    looked up afterwards.  ``end_id`` is appended to every row.  ``part`` is
    the partition and ``before`` the number of tokens of its earlier rows.
    """

    def make():
        cache = keep_one(("packing", tokenizer_path), lambda: _cache(tokenizer_path))
        part, seen = TaskContext.get().partitionId(), 0

        def compute(data, offsets):
            nonlocal seen
            starts, ends, rows = word_bounds(data, offsets)
            ids, counts = cache.ids(data, starts, ends, piece_hashes(data, starts, ends))
            bounds = np.concatenate([[0], np.cumsum(counts)])[rows]
            if end_id is not None:
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            before = seen + bounds[:-1]
            seen += int(bounds[-1])
            return binary_rows(ids.astype("<u4"), bounds), sizes, np.full(len(sizes), part), before

        return compute

    return map_text(df, keep, text, "token_ids binary, n_tokens bigint, part int, before bigint", make)


def pack(
    df: DataFrame, tokenizer_path: str, keep: list[str], length: int = SEQUENCE_TOKENS, end_id: int = END_ID, text: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    Adds ``start`` (the document's tokens before the piece), ``length``,
    ``tokens`` (its ids, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in the sequence) to the
    kept columns; kept columns of these names give way.  Every sequence is
    full except the last.  A null or empty text has its end id alone.
    """
    names = {"start", "length", "tokens", "doc_tokens", "sequence_id", "offset"}
    keep = [c for c in keep if c.lower() not in names]
    rows = stored(tokenize(df, tokenizer_path, keep, end_id, text), "tokens")
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    # One row per partition that the first pass wrote, whatever the number of documents.
    placed = rows.join(F.broadcast(bases), "part").withColumn("_at", F.col("_base") + F.col("before"))
    at, size = F.col("_at"), F.col("n_tokens")

    def piece(sequence):
        start = F.greatest(sequence * length - at, F.lit(0))
        end = F.least((sequence + 1) * length - at, size)
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("token_ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")).alias("tokens"),
            size.alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (at + start - sequence * length).alias("offset"),
        )

    windows = F.sequence(F.floor(at / length), F.floor((at + size - 1) / length))
    return placed.select(*keep, F.inline(F.transform(windows, piece)))


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents and return each piece with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file(TOKENIZER_FILE, tokenizer_dir), ["doc_id"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
