"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

without running it.  Every code point gets a symbol: its class, and what its
neighbours on the right allow it to begin.  A small automaton over these symbols
knows where a piece starts.  Its moves are functions from state to state, and
composing functions is associative, so stretches of the text are composed side
by side, the results are scanned, and each stretch is then walked from its true
first state.  Each different piece goes through pair merging once and is looked
up afterwards.  The places where tokens end are kept, and decoding uses them.
"""

from __future__ import annotations

import base64
import heapq
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.paths import tokenizer_file
from seqframe.llm.piece_cache import SLOTS, PieceCache, flat
from seqframe.llm.word_arrays import map_text, piece_hashes, spread
from seqframe.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
LETTER, NUMBER, SPACE = 1, 2, 3
#: Pieces longer than this are merged with a heap instead of rescanning the pairs.
SHORT_PIECE = 48


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's own pattern engine sees it."""
    points = [p for p in range(0x110000) if not 0xD800 <= p < 0xE000]
    text = "".join(map(chr, points))
    classes = np.zeros(0x110000, dtype=np.uint8)
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        engine = tiktoken.Encoding(f"class {kind}", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(engine.encode_ordinary(text)).decode("utf-8")
        classes[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    return classes


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the byte at which each starts."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[lead].astype(np.int32)
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.int32)
    for low, high, mask, length in ((0xC0, 0xE0, 0x1F, 2), (0xE0, 0xF0, 0x0F, 3), (0xF0, 0x100, 0x07, 4)):
        at = np.flatnonzero((points >= low) & (points < high) & (data[lead] >= 0xC0))
        value = points[at] & mask
        for k in range(1, length):
            value = (value << 6) | (padded[lead[at] + k] & 0x3F)
        points[at] = -value - 1
    return np.where(points < 0, -points - 1, points), lead


#: States: in letters, numbers, other signs or white space, after a space that joins the next piece,
#: after a contraction, and with one or two letters of a contraction to come.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINING, DONE, ONE_LEFT, TWO_LEFT = range(8)
#: Symbols 0 to 3 are the classes (other, letter, number, white space that more follows or that ends the text).
LAST_BLANK, LAST_SPACE, SHORT_CONTRACTION, LONG_CONTRACTION, SYMBOLS = 4, 5, 6, 7, 8


def _moves() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece starts, by symbol and state; symbols from SYMBOLS on begin a text."""
    after, starts = np.zeros((2 * SYMBOLS, 8), dtype=np.uint8), np.ones((2 * SYMBOLS, 8), dtype=bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, 0: IN_OTHERS, SPACE: IN_SPACE}
    for symbol, state in runs.items():
        after[symbol] = state
        starts[symbol, [state] if symbol == SPACE else [state, JOINING]] = False
    after[LAST_BLANK], after[LAST_SPACE] = IN_SPACE, JOINING
    for symbol, state in ((SHORT_CONTRACTION, ONE_LEFT), (LONG_CONTRACTION, TWO_LEFT)):
        after[symbol] = state
        after[symbol, [IN_OTHERS, JOINING]], starts[symbol, [IN_OTHERS, JOINING]] = IN_OTHERS, False
    after[:SYMBOLS, ONE_LEFT], after[:SYMBOLS, TWO_LEFT] = DONE, ONE_LEFT
    starts[:SYMBOLS, [ONE_LEFT, TWO_LEFT]] = False
    after[SYMBOLS:] = after[:SYMBOLS, DONE, None]
    return after.ravel(), starts.ravel()


_AFTER, _STARTS = _moves()


def states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol, by a scan over composed moves."""
    stretches = max(1, math.isqrt(len(symbols)))
    steps = -(-len(symbols) // stretches)
    # One row per step, so that each step reads neighbouring values.
    table = np.zeros(stretches * steps, dtype=np.int64)
    table[: len(symbols)] = symbols
    table = np.ascontiguousarray(table.reshape(stretches, steps).T) * 8
    moves = np.tile(np.arange(8), (stretches, 1))
    for symbol in table:
        moves = _AFTER[symbol[:, None] + moves]
    width = 1
    while width < stretches:  # compose every stretch with all before it
        moves[width:] = np.take_along_axis(moves[width:], moves[:-width], axis=1)
        width *= 2
    state = np.concatenate([[DONE], moves[:-1, DONE]]).astype(np.uint8)
    before = np.empty((steps, stretches), dtype=np.uint8)
    for step, symbol in enumerate(table):
        before[step] = state
        state = _AFTER[symbol + state]
    return before.T.ravel()[: len(symbols)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte at which each piece of the split pattern starts; pieces cover every byte."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    points, lead = code_points(data)
    symbol = code_point_classes()[np.minimum(points, 0x10FFFF)]
    n = len(points)
    row_start = np.zeros(n + 3, dtype=bool)
    row_start[np.searchsorted(lead, offsets)] = True
    row_start[n:] = True
    last = np.flatnonzero((symbol == SPACE) & ~row_start[1 : n + 1] & (np.append(symbol[1:], SPACE) != SPACE))
    mark = np.flatnonzero((points == 0x27) & ~row_start[1 : n + 1])
    points = np.append(points, [0, 0])
    one, two = points[mark + 1], np.where(row_start[mark + 2], 0, points[mark + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = (one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbol[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    symbol[mark[short]], symbol[mark[long]] = SHORT_CONTRACTION, LONG_CONTRACTION
    symbol[row_start[:n]] += SYMBOLS
    return lead[_STARTS[symbol.astype(np.int64) * 8 + states_before(symbol)]]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the adjacent pair of lowest rank is merged, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > SHORT_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks)
    order = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while order and (best := min(order)) < none:
        i = order.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del order[i]
        if i:
            order[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(order):
            order[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for a long piece, with the pairs in a heap."""
    n = len(piece)
    end = list(range(1, n + 1))  # end of the part that starts at i; 0 when i starts none
    left = list(range(-1, n - 1))  # start of the part before it
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and end[i] < n:
            stop = end[end[i]]
            rank = ranks.get(piece[i:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, i, stop))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            left[stop] = i
        offer(i)
        offer(left[i])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


@lru_cache(maxsize=2)
def piece_cache(path: str, slots: int = SLOTS) -> PieceCache:
    ranks = read_ranks(path)
    return PieceCache(lambda pieces: flat([merge_pairs(p, ranks) for p in pieces]), slots)


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow binary column whose row i holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


@lru_cache(maxsize=2)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and by id where each starts and how many it has."""
    ranks = read_ranks(path)
    size, start = (np.zeros(max(ranks.values(), default=-1) + 1, dtype=np.int64) for _ in range(2))
    place = 0
    for token, rank in ranks.items():
        start[rank], size[rank] = place, len(token)
        place += len(token)
    return np.frombuffer(b"".join(ranks), dtype=np.uint8), start, size


def encode(df: DataFrame, rank_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``token_ends`` and ``n_tokens`` to the kept columns.

    Ids are little-endian unsigned 32-bit integers, and so are the ends, the
    bytes of the text up to and with each token.  No special tokens are added
    or recognised.  A null text counts as empty and has no tokens.  Rows are
    independent: repeated rows give repeated results.
    """

    def make():
        cache, (_, _, size) = piece_cache(rank_path), token_bytes(rank_path)

        def compute(data, offsets):
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            ids, counts = cache.ids(data, starts, ends, piece_hashes(data, starts, ends))
            before = np.concatenate([[0], np.cumsum(counts)])
            bounds = before[np.searchsorted(starts, offsets)]
            token_ends = np.cumsum(size[ids]) - np.repeat(offsets[:-1], np.diff(bounds))
            return binary_rows(ids.astype("<u4"), bounds), binary_rows(token_ends.astype("<u4"), bounds), np.diff(bounds)

        return compute

    return map_text(df, keep, text, "token_ids binary, token_ends binary, n_tokens bigint", make)


def decode(df: DataFrame, rank_path: str, keep: list[str], ids: str = "token_ids", ends: str = "token_ends") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for, each laid where the encoder found it to end.

    A null or empty id list gives no bytes.
    """

    def make():
        pool, start, size = token_bytes(rank_path)

        def compute(data, offsets, kept_ends):
            tokens, rows = data.view("<u4"), offsets // 4
            last = np.frombuffer(b"".join(e[-4:] for e in kept_ends.fill_null(b"").to_pylist()), dtype="<u4")
            filled = np.diff(rows) > 0
            lengths = np.zeros(len(filled), dtype=np.int64)
            lengths[filled] = last
            return (binary_rows(pool[spread(start[tokens], size[tokens])], np.concatenate([[0], np.cumsum(lengths)])),)

        return compute

    return map_text(df, keep, ids, "decoded binary", make, using=(ends,))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = tokenizer_file(RANK_FILE, tokenizer_dir)
    coded = encode(read_table(spark, folder, "documents"), path, ["doc_id"])
    both = decode(coded, path, ["doc_id", "n_tokens", "token_ids"])
    return both.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
