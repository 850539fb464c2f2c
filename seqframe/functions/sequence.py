"""Base and quality strings as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHRED_OFFSET = 33


def reverse_complement(seq: Column) -> Column:
    """Reverse complement of an upper-case ACGTN sequence."""
    return F.reverse(F.translate(seq, "ACGTN", "TGCAN"))


def phred_scores(qual: Column) -> Column:
    """Phred+33 quality string as an array of integers."""
    return F.transform(F.split(qual, ""), lambda c: F.ascii(c) - PHRED_OFFSET)


def count_chars(seq: Column, chars: str) -> Column:
    """Number of characters of ``seq`` that are in ``chars`` (exact case)."""
    return F.length(seq) - F.length(F.regexp_replace(seq, f"[{chars}]", ""))


def quality_sum_at_least(qual: Column, minimum: int) -> Column:
    """Sum of base qualities of ``minimum`` or more, as duplicate marking scores a read."""
    return F.aggregate(
        phred_scores(qual),
        F.lit(0).cast("bigint"),
        lambda acc, q: acc + F.when(q >= minimum, q).otherwise(0),
    )
