"""Words and word n-grams of whole text columns as numpy arrays.

Arrow hands a task its texts as one buffer of UTF-8 bytes with row offsets.
The functions here find and hash every word of such a buffer with array
operations, so no Python code runs per row or per word.  A word is a maximal
run of bytes other than space and ``\\t \\n \\v \\f \\r``.

Hashes have 64 bits and depend on the words alone, never on the batch, the
row or the partition that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Bytes of text handled at a time; a longer text is handled alone and whole.
#: The arrays made on the way take many times as much memory, and a worker keeps it for later tasks.
CHUNK_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of a little-endian block.
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start + size - 1`` of every pair, one after the other."""
    total = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each pair of bounds.

    Blocks of eight bytes are scrambled together with their place in the piece
    and summed.  A polynomial of the bytes modulo 2**64 would not do: it maps
    some texts, such as the Thue-Morse word and its complement, to one value.
    """
    sizes = ends - starts
    blocks = (sizes + 7) // 8
    place = spread(np.zeros(len(blocks), dtype=np.int64), blocks)
    of_byte = np.ndarray(len(data), dtype="<u8", buffer=np.append(data, np.zeros(8, dtype=np.uint8)), strides=(1,))
    left = np.minimum(np.repeat(sizes, blocks) - 8 * place, 8)
    block = of_byte[np.repeat(starts, blocks) + 8 * place] & _FIRST_BYTES[left]
    found = np.zeros(len(starts), dtype=np.uint64)
    full = np.flatnonzero(blocks)
    if len(full):
        found[full] = np.add.reduceat(mix(block + (place.astype(np.uint64) + np.uint64(1)) * _STEP), (np.cumsum(blocks) - blocks)[full])
    return mix(found + sizes.astype(np.uint64))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _STEP + second)


def run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring values, built from runs of half the length."""
    found, length, power, width = None, 0, values, 1
    while width <= n:
        if n & width:
            found = power if found is None else _joined(found[: max(0, len(values) - length - width + 1)], power[length:])
            length += width
        power, width = _joined(power[:-width], power[width:]) if 2 * width <= n else power, 2 * width
    return found


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, their bytes, their offsets.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each row's words begin in that list.

    ``is_word`` marks the byte values that words consist of.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = offsets[1:-1]
    before[cuts[cuts < len(data)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def ngram_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a row, and the position of each run's first word.

    ``rows`` holds where each row's words begin, as :func:`word_bounds` returns it.
    """
    last = np.repeat(rows[1:], np.diff(rows))
    at = np.flatnonzero(np.arange(len(words)) + n <= last)
    return run_hashes(words, n)[at], at


def map_text(df: DataFrame, keep: list[str], text: str, added: str, make, using: tuple[str, ...] = ()) -> DataFrame:
    """Add columns computed from whole texts, in one pass without a shuffle.

    ``keep`` names the columns carried along; one that has the name of an
    added column gives way to it.  ``added`` is a DDL list of the new columns.
    ``make()`` runs once per task and returns a function from a chunk's bytes
    and row offsets to one Arrow array (or list) per added column; it also
    gets the same rows of the columns named in ``using``.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in keep if c.lower() not in names]
    source = df.select(*[df[c] for c in kept], df[text].alias("_text"), *[df[c].alias(f"_use{i}") for i, c in enumerate(using)])
    schema = StructType([source.schema[c] for c in kept] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches):
        compute = make()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(len(kept))):
                rest = batch.slice(first, len(offsets) - 1)
                found = compute(data, offsets, *rest.columns[len(kept) + 1 :])
                values = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(found, types)]
                yield pa.RecordBatch.from_arrays([*rest.columns[: len(kept)], *values], names=schema.names)

    return source.mapInArrow(run, schema)
