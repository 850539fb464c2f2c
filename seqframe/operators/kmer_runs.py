"""K-mers packed by runs, so that a shuffle moves one short row for several neighbouring k-mers.

Neighbouring k-mers of a sequence mostly hold the same seed: of the 19-base
words in a k-mer, on either strand, the one that comes first in a scrambled
order.  Seen from its seed, a k-mer is told by the bases on both sides, 12 in
all, and a run of neighbours by at most 12 on each side.  These and the places
that the k-mers take in the run fit into one number.

Equal k-mers have equal seeds, so k-mers meet in an equi-join on ``seed``, and
:func:`shared` tells how many a pair of runs has in common.  Every row given to
:func:`pack` is in exactly one run; summed over all pairs of runs, the number
of equal pairs of k-mers is that of a join on the k-mers themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

K = 31
SEED = 19
FLANK = K - SEED
# Place of a k-mer that is not made of 31 bases A, C, G and T: such k-mers are runs of their own, told by a digest.
OTHER = 15

_SIDE = 2 * FLANK
_BASE = np.full(256, 4, dtype=np.uint8)
_BASE[[ord(c) for c in "ACGT"]] = range(4)


def _bases(kmers: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each k-mer and its reverse complement at two bits a base, and whether it consists of ``K`` plain bases."""
    _, ends, data = kmers.buffers()
    ends = np.frombuffer(ends, dtype=np.int32)[kmers.offset : kmers.offset + len(kmers) + 1]
    text = np.frombuffer(data or b"", dtype=np.uint8)
    plain = np.diff(ends) == K
    if plain.all():
        bases = _BASE[text[ends[0] : ends[-1]]].reshape(-1, K)
    else:
        bases = np.full((len(kmers), K), 4, dtype=np.uint8)
        bases[plain] = _BASE[text[ends[:-1][plain, None] + np.arange(K)]]
    columns = np.ascontiguousarray(bases.T)
    plain = columns.max(axis=0) < 4
    code = np.zeros(len(kmers), dtype=np.uint64)
    for base in columns & 3:
        code = code << np.uint64(2) | base
    return code, _reverse_complement(code), plain


def _reverse_complement(code: np.ndarray) -> np.ndarray:
    turned = ~code
    for bits, mask in ((2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F)):
        shift, mask = np.uint64(bits), np.uint64(mask)
        turned = turned >> shift & mask | (turned & mask) << shift
    return turned.byteswap() >> np.uint64(64 - 2 * K)


def _scrambled(words: np.ndarray) -> np.ndarray:
    """A one-to-one reordering, so that seeds are not the words with most A."""
    mixed = (words ^ np.uint64(0x5BD1E995A7)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _seeds(code: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed of each k-mer, the number of bases right of it, and whether the seed reads along the reverse complement."""
    word = np.uint64((1 << 2 * SEED) - 1)
    seed = right = turned = None
    for n in range(FLANK + 1):
        one = code >> np.uint64(2 * n) & word
        two = back >> np.uint64(2 * (FLANK - n)) & word
        found = _scrambled(np.minimum(one, two))
        if seed is None:
            seed, right, turned = found, np.zeros(len(code), dtype=np.int64), two < one
            continue
        better = found < seed
        seed = np.where(better, found, seed)
        right = np.where(better, n, right)
        turned = np.where(better, two < one, turned)
    return seed, right, turned


def _pack_batch(batch: pa.RecordBatch, keys: list[str], placed: bool) -> pa.RecordBatch:
    n = batch.num_rows
    kmers = batch.column("kmer")
    code, back, plain = _bases(kmers)
    seed, right, turned = _seeds(code, back)
    # Along the seed's own strand: bases left of it, and both sides outwards from the seed.
    at = np.where(turned, right, FLANK - right)
    along, against = np.where(turned, back, code), np.where(turned, code, back)
    left_side = (along >> (2 * (FLANK - at + SEED)).astype(np.uint64)).astype(np.int64)
    right_side = (against >> (2 * (at + SEED)).astype(np.uint64)).astype(np.int64)
    seed = seed.view(np.int64).copy()
    for i in np.flatnonzero(~plain).tolist():
        digest = hashlib.blake2b(kmers[i].as_py().encode(), digest_size=11).digest()
        seed[i], left_side[i] = int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big")
        right_side[i], at[i], turned[i] = 0, OTHER, False

    # A row goes on with the run of the row before if it lies one base further, with the same bases around the seed.
    step = np.diff(at)
    low, high = np.minimum(at[1:], at[:-1]), np.maximum(at[1:], at[:-1])
    unlike = (left_side[1:] ^ left_side[:-1]) & ((1 << 2 * low) - 1)
    unlike |= (right_side[1:] ^ right_side[:-1]) & ((1 << 2 * np.maximum(FLANK - high, 0)) - 1)
    joined = (np.abs(step) == 1) & (seed[1:] == seed[:-1]) & (unlike == 0) & plain[1:] & plain[:-1]
    for name in keys:
        column = batch.column(name)
        joined &= pc.equal(column.slice(1), column.slice(0, n - 1)).fill_null(False).to_numpy(zero_copy_only=False)
    if placed:
        strand = batch.column("reverse").to_numpy(zero_copy_only=False).astype(bool) ^ turned
        place = batch.column("pos").to_numpy(zero_copy_only=False) + np.where(strand, FLANK - at, at)
        joined &= (strand[1:] == strand[:-1]) & (place[1:] == place[:-1])
    # A run goes in one direction.
    joined[1:] &= (step[1:] == step[:-1]) | ~joined[:-1]

    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    last = np.append(first[1:], n) - 1
    rising = at[last] >= at[first]
    most, least = np.where(rising, last, first), np.where(rising, first, last)
    run = left_side[most] | right_side[least] << _SIDE | at[least] << 2 * _SIDE | at[most] << 2 * _SIDE + 4
    rows = pa.array(first)
    columns = [batch.column(name).take(rows) for name in keys] + [pa.array(seed[first]), pa.array(run)]
    if placed:
        columns += [pa.array(place[first]), pa.array(strand[first])]
    return pa.RecordBatch.from_arrays(columns, [*keys, "seed", "run", *(["place", "strand"] if placed else [])])


def pack(kmers: DataFrame, keys: list[str], pos: str | None = None) -> DataFrame:
    """Runs of the canonical k-mers in column ``kmer``: ``keys``, ``seed`` and ``run``.

    Rows that follow each other as in their sequence share runs; in any other
    order the runs are shorter.  With ``pos``, the column of the k-mers'
    positions, and ``reverse``, their orientation, a run also has the ``place``
    and ``strand`` of its seed in the sequence.
    """
    placed = pos is not None
    extra = [F.col(pos).cast("bigint").alias("pos"), F.col("reverse")] if placed else []
    fields = [kmers.schema[name] for name in keys] + [StructField("seed", LongType()), StructField("run", LongType())]
    if placed:
        fields += [StructField("place", LongType()), StructField("strand", BooleanType())]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _pack_batch(batch, keys, placed)

    return kmers.filter(F.col("kmer").isNotNull()).select(*keys, "kmer", *extra).mapInArrow(packed, StructType(fields))


def _same_bases(differing: Column) -> Column:
    """Equal bases outwards from the seed, given the differing bits of one side."""
    return F.shiftright(F.bit_count(differing.bitwiseAND(-differing) - 1), 1)


def shared(one: Column, other: Column) -> tuple[Column, Column]:
    """First and last place of the k-mers that two runs of one seed share; there are none if the last is smaller."""
    side = F.lit((1 << _SIDE) - 1).cast("bigint")
    differing = one.bitwiseXOR(other)
    left = _same_bases(differing.bitwiseAND(side))
    right = _same_bases(F.shiftright(differing, _SIDE).bitwiseAND(side))

    def place(run: Column, bits: int) -> Column:
        return F.shiftright(run, 2 * _SIDE + bits).bitwiseAND(F.lit(15).cast("bigint")).cast("int")

    first = F.greatest(place(one, 0), place(other, 0), FLANK - right)
    return first, F.least(place(one, 4), place(other, 4), left)
