"""SAM record fields as Column expressions: flag bits, tags and CIGAR walks.

All CIGAR work is row-local (higher-order array functions), so it never
adds a shuffle and stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqframe.functions.common import at, try_cast

# SAM flag bits.
PAIRED = 0x1
PROPER = 0x2
UNMAPPED = 0x4
MATE_UNMAPPED = 0x8
REVERSE = 0x10
MATE_REVERSE = 0x20
FIRST = 0x40
SECOND = 0x80
SECONDARY = 0x100
QC_FAIL = 0x200
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800

BLOCK_TYPE = "array<struct<start:bigint,end:bigint>>"


def has(flag: Column, bits: int) -> Column:
    """True when any of ``bits`` is set in ``flag``."""
    return (flag.bitwiseAND(F.lit(bits))) != 0


def lacks(flag: Column, bits: int) -> Column:
    """True when none of ``bits`` is set in ``flag``."""
    return (flag.bitwiseAND(F.lit(bits))) == 0


def primary_mapped(flag: Column) -> Column:
    """Mapped and not secondary: the records counting and QC stages use."""
    return lacks(flag, UNMAPPED | SECONDARY)


def mate_number(flag: Column) -> Column:
    """1 for flag 0x40, 2 for 0x80, else 0."""
    return F.when(has(flag, FIRST), 1).when(has(flag, SECOND), 2).otherwise(0)


def int_tag(tags: Column, name: str) -> Column:
    """Integer value of an ``XX:i:n`` tag in tab-separated tag text; null when absent."""
    return try_cast(
        F.nullif(F.regexp_extract(tags, rf"(?:^|\t){name}:i:(-?\d+)", 1), F.lit("")), "int"
    )


def cigar_ops(cigar: Column) -> Column:
    """CIGAR as ``array<struct<n:int, op:string>>``; empty for ``*`` or null."""
    tokens = F.regexp_extract_all(F.coalesce(cigar, F.lit("")), F.lit(r"(\d+[MIDNSHP=X])"), 1)
    return F.transform(
        tokens,
        lambda t: F.struct(
            F.substring(t, 1, F.length(t) - 1).cast("int").alias("n"),
            F.substring(t, -1, 1).alias("op"),
        ),
    )


def _covers(op: Column) -> Column:
    return op.isin("M", "=", "X")


def _skips(op: Column) -> Column:
    return op.isin("D", "N")


def reference_length(cigar: Column) -> Column:
    """Reference bases spanned: the sum of M, =, X, D and N lengths."""
    return F.aggregate(
        cigar_ops(cigar),
        F.lit(0).cast("bigint"),
        lambda acc, o: acc + F.when(_covers(o.op) | _skips(o.op), o.n).otherwise(0),
    )


def covered_bases(cigar: Column) -> Column:
    """Bases aligned to the reference: the sum of M, = and X lengths."""
    return F.aggregate(
        cigar_ops(cigar),
        F.lit(0).cast("bigint"),
        lambda acc, o: acc + F.when(_covers(o.op), o.n).otherwise(0),
    )


def count_op(cigar: Column, op: str) -> Column:
    """Number of CIGAR operations of one kind, such as ``N`` splices."""
    return F.size(F.filter(cigar_ops(cigar), lambda o: o.op == op))


def aligned_blocks(pos: Column, cigar: Column) -> Column:
    """Reference intervals covered by the read, 1-based and closed.

    M, = and X cover and advance; D and N advance and end a block; I, S,
    H and P do neither, so runs separated only by I stay one block.
    Example: pos 100 with ``5S20M100N10M2D15M`` gives 100-119, 220-229 and
    232-246.
    """
    start = F.struct(
        pos.cast("bigint").alias("ref"),
        F.array().cast(BLOCK_TYPE).alias("blocks"),
    )

    def step(acc: Column, o: Column) -> Column:
        last = at(acc.blocks, -1)
        n_blocks = F.size(acc.blocks)
        extend = (n_blocks > 0) & (last.end == acc.ref - 1)
        covered = F.when(
            extend,
            F.concat(
                F.slice(acc.blocks, 1, n_blocks - 1),
                F.array(F.struct(last.start.alias("start"), (acc.ref + o.n - 1).alias("end"))),
            ),
        ).otherwise(
            F.concat(
                acc.blocks,
                F.array(F.struct(acc.ref.alias("start"), (acc.ref + o.n - 1).alias("end"))),
            )
        )
        return F.struct(
            F.when(_covers(o.op) | _skips(o.op), acc.ref + o.n).otherwise(acc.ref).alias("ref"),
            F.when(_covers(o.op), covered).otherwise(acc.blocks).alias("blocks"),
        )

    return F.aggregate(cigar_ops(cigar), start, step, lambda acc: acc.blocks)


def introns(pos: Column, cigar: Column) -> Column:
    """Reference intervals skipped by ``N`` operations, 1-based and closed."""
    start = F.struct(
        pos.cast("bigint").alias("ref"),
        F.array().cast(BLOCK_TYPE).alias("gaps"),
    )

    def step(acc: Column, o: Column) -> Column:
        return F.struct(
            F.when(_covers(o.op) | _skips(o.op), acc.ref + o.n).otherwise(acc.ref).alias("ref"),
            F.when(
                o.op == "N",
                F.concat(acc.gaps, F.array(F.struct(acc.ref.alias("start"), (acc.ref + o.n - 1).alias("end")))),
            )
            .otherwise(acc.gaps)
            .alias("gaps"),
        )

    return F.aggregate(cigar_ops(cigar), start, step, lambda acc: acc.gaps)


def _clip(ops: Column, index: int) -> Column:
    """Soft and hard clip length at one end of the CIGAR (1 first, -1 last)."""
    def clip_at(i: int) -> Column:
        o = at(ops, i)
        return F.when((F.size(ops) >= abs(i)) & o.op.isin("S", "H"), o.n).otherwise(0)

    second = 2 if index == 1 else -2
    # A hard clip may sit outside a soft clip (for example 5H10S...).
    return clip_at(index) + F.when(
        at(ops, index).op == "H", clip_at(second)
    ).otherwise(0)


def unclipped_five_prime(pos: Column, cigar: Column, reverse: Column) -> Column:
    """Unclipped 5' position of a read, as duplicate marking keys it.

    Forward reads: ``pos`` minus leading clips.  Reverse reads: the last
    reference base plus trailing clips.
    """
    ops = cigar_ops(cigar)
    forward_end = pos - _clip(ops, 1)
    reverse_end = pos + reference_length(cigar) - 1 + _clip(ops, -1)
    return F.when(reverse, reverse_end).otherwise(forward_end)
