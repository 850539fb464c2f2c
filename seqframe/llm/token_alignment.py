"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, the text is cut into groups, and all tokens of a group belong together.
One step of the merge looks at the next token of either side for all texts of
a batch at once, moves on the side that ends first, and cuts where both end.
Long texts start in several places, at cuts found beforehand, so that a batch
does not wait for its longest text; finished texts drop out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm import byte_bpe
from seqframe.llm.paths import stored, tokenizer_file
from seqframe.llm.piece_cache import PieceCache, flat
from seqframe.llm.word_arrays import map_text, piece_hashes, spread
from seqframe.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
#: Places in the table of known words of each side; a task holds two such tables.
SLOTS = 1 << 19
#: Tokens between two starting places of a long text.
LANE = 512
#: A pair of ids that makes up this part of all pairs of documents, or more, is frequent; there are at most as many.
FREQUENT = 100_000


class PieceTokenizer:
    """A sentence-piece model with byte fallback, which puts a space before every text.

    No piece of such a model continues past the start of a word, so words are
    encoded by themselves, each with the spaces before it, and looked up again.
    """

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.space = self.model.piece_to_id("▁")
        tokens = [
            bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.cache = PieceCache(self._encode, SLOTS)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model adds the first space again, but not to an empty text.
        found = self.model.encode([w[1:].decode("utf-8", "replace") for w in words], num_threads=1)
        return flat([ids if len(w) > 1 else [self.space] for w, ids in zip(words, found)])

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows and where each row's begin.  Every row that is not empty starts with a space."""
        space = data == 0x20
        first = space & ~np.append(False, space[:-1])[: len(space)]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        ids, counts = self.cache.ids(data, starts, ends, piece_hashes(data, starts, ends))
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def _piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def same_bytes(tokenizer: PieceTokenizer, ids: np.ndarray, rows: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which rows have tokens whose bytes, joined, are the row's own."""
    sizes = tokenizer.size[ids]
    joined = tokenizer.bytes[spread(tokenizer.start[ids], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[rows]
    same = np.diff(ends) == np.diff(offsets)
    at = np.flatnonzero(same)
    lengths = np.diff(offsets)[at]
    unlike = joined[spread(ends[at], lengths)] != data[spread(offsets[at], lengths)]
    same[np.repeat(at, lengths)[unlike]] = False
    return same


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_rows: np.ndarray, b_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each side before every place where both end.

    ``a_ends`` and ``b_ends`` are the bytes at which tokens end, over all rows;
    ``a_rows`` and ``b_rows`` tell where each row's tokens begin.
    """
    # Further starting places: every LANE tokens, the next one that ends with a token of the other side.
    full = np.diff(a_rows) > 0
    a, b, a_last = a_rows[:-1][full], b_rows[:-1][full], a_rows[1:][full]
    lanes = (a_last - a - 1) // LANE
    trial = np.repeat(a, lanes) + LANE * (spread(np.zeros(len(a), dtype=np.int64), lanes) + 1) - 1
    last = np.minimum(trial + LANE, np.repeat(a_last, lanes)) - 1
    while len(trial):
        partner = np.searchsorted(b_ends, a_ends[trial])
        met = b_ends[partner] == a_ends[trial]
        a, b = np.append(a, trial[met] + 1), np.append(b, partner[met] + 1)
        trial, last = trial[~met] + 1, last[~met]
        trial, last = trial[trial < last], last[trial < last]
    order = np.argsort(a)
    a, b = a[order], b[order]
    stop = np.append(a[1:], len(a_ends))[: len(a)]
    cuts_a, cuts_b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    while len(a):
        left, right = a_ends[a], b_ends[b]
        a, b = a + (left <= right), b + (right <= left)
        cut = left == right
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    a, b = np.concatenate(cuts_a), np.concatenate(cuts_b)
    order = np.argsort(a)
    return a[order], b[order]


def linked_ids(a_ids, b_ids, a_cuts, b_cuts, row_of_group, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row its different linked pairs ``a * 2**32 + b``, how often each occurs, and where each row's pairs begin."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    groups = np.arange(len(a_cuts))

    def distinct(ids, sizes):
        """Different ids of each group and how often they occur; where each group's begin."""
        found, times = np.unique(np.repeat(groups, sizes) << 32 | ids, return_counts=True)
        return found & 0xFFFFFFFF, times, np.searchsorted(found >> 32, np.arange(len(groups) + 1)), found >> 32

    single = (a_sizes == 1) & (b_sizes == 1)
    several = np.flatnonzero(~single)
    a_of, b_of = np.repeat(single, a_sizes), np.repeat(single, b_sizes)
    a_sizes, b_sizes = np.where(single, 0, a_sizes), np.where(single, 0, b_sizes)
    left, left_times, _, group = distinct(a_ids[~a_of], a_sizes)
    right, right_times, begin, _ = distinct(b_ids[~b_of], b_sizes)
    partners = np.diff(begin)[group]
    at = spread(begin[:-1][group], partners)
    pairs = np.concatenate([a_ids[a_of] << 32 | b_ids[b_of], np.repeat(left, partners) << 32 | right[at]])
    times = np.concatenate([np.ones(int(single.sum()), dtype=np.int64), np.repeat(left_times, partners) * right_times[at]])
    rows = np.concatenate([row_of_group[single], row_of_group[np.repeat(group, partners)]]) if len(several) else row_of_group[single]
    order = np.lexsort((pairs, rows))
    pairs, times, rows = pairs[order], times[order], rows[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (rows[1:] != rows[:-1]))[: len(pairs)])
    times = np.add.reduceat(times, new) if len(new) else times
    return pairs[new], times, np.searchsorted(rows[new], np.arange(n_rows + 1))


@lru_cache(maxsize=1)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of the numbers below ``n``, from the left, and how many each has."""
    width = len(str(n)) + 1
    text = np.array([str(i).encode() for i in range(n)], dtype=f"S{width}")
    return text.view(np.uint8).reshape(n, width), np.char.str_len(text)


def group_texts(a_ids, b_ids, a_cuts, b_cuts, a_rows: np.ndarray, b_rows: np.ndarray) -> pa.Array:
    """Per row its groups as ``a1,a2|b1;a3|b2,b3``."""
    digits, length = _decimals(1 << 16)
    a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    place_a = np.arange(len(a_ids)) + np.repeat(b_cuts - b_sizes, a_sizes)
    place_b = np.arange(len(b_ids)) + np.repeat(a_cuts, b_sizes)
    ids = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    ids[place_a], ids[place_b] = a_ids, b_ids
    text, size = digits[ids], length[ids]
    mark = np.full(len(ids), ord(","), dtype=np.uint8)
    mark[a_cuts + b_cuts - b_sizes - 1], mark[a_cuts + b_cuts - 1] = ord("|"), ord(";")
    text[np.arange(len(ids)), size] = mark
    size = size + 1
    rows = a_rows + b_rows
    size[rows[1:][np.diff(rows) > 0] - 1] -= 1  # nothing after a row's last group
    bounds = np.concatenate([[0], np.cumsum(size)])[rows].astype(np.int32)
    flat_text = text[np.arange(text.shape[1]) < size[:, None]]
    return pa.Array.from_buffers(pa.string(), len(rows) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(flat_text)])


def align(df: DataFrame, byte_path: str, piece_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add the alignment of two tokenizers' tokens to the kept columns.

    ``byte_path`` holds the ranks of a byte-level vocabulary (side A), which
    gets every text with a space before it; ``piece_path`` a sentence-piece
    model (side B), which adds that space itself.  New columns: ``n_a``, ``n_b``
    and ``n_groups``; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the
    different linked pairs of ids as ``a * 2**32 + b``; and ``times``, how often
    each is linked.  A text that is null or empty, or that a side does not give
    back byte by byte, has no tokens.  Repeated rows give repeated results.
    """

    def make():
        cache, (_, _, a_size), pieces = byte_bpe.piece_cache(byte_path, SLOTS), byte_bpe.token_bytes(byte_path), _piece_tokenizer(piece_path)

        def compute(data, offsets):
            starts = byte_bpe.piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            a_ids, counts = cache.ids(data, starts, ends, piece_hashes(data, starts, ends))
            a_rows = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
            b_ids, b_rows = pieces.ids(data, offsets)
            same = same_bytes(pieces, b_ids, b_rows, data, offsets)
            a_ends, b_ends = np.cumsum(a_size[a_ids]), np.cumsum(pieces.size[b_ids])
            if not same.all():  # leave out the tokens of the other rows
                left, right = np.repeat(same, np.diff(a_rows)), np.repeat(same, np.diff(b_rows))
                shift = np.concatenate([[0], b_ends])[b_rows[:-1]] - offsets[:-1]
                b_ends = (b_ends - np.repeat(shift, np.diff(b_rows)))[right]
                a_ids, a_ends, b_ids = a_ids[left], a_ends[left], b_ids[right]
                a_rows, b_rows = (np.concatenate([[0], np.cumsum(np.where(same, np.diff(r), 0))]) for r in (a_rows, b_rows))
            a_ids, b_ids = a_ids.astype(np.int64), b_ids.astype(np.int64)
            a_cuts, b_cuts = common_cuts(a_ends, b_ends, a_rows, b_rows)
            groups = np.searchsorted(a_cuts, a_rows, side="right")
            row_of_group = np.repeat(np.arange(len(offsets) - 1), np.diff(groups))
            pairs, times, bounds = linked_ids(a_ids, b_ids, a_cuts, b_cuts, row_of_group, len(offsets) - 1)
            listed = lambda values: pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
            texts = group_texts(a_ids, b_ids, a_cuts, b_cuts, a_rows, b_rows)
            return np.diff(a_rows), np.diff(b_rows), np.diff(groups), texts, listed(pairs), listed(times)

        return compute

    spaced = df.withColumn(text, F.when(F.col(text) != "", F.concat(F.lit(" "), F.col(text))))
    added = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<bigint>"
    return map_text(spaced, keep, text, added, make)


def count_links(aligned: DataFrame) -> DataFrame:
    """``row, n_links, n_best, count_sum`` for every row of a stored alignment with ``row``, ``pairs`` and ``times``.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds the
    counts of all links, ``n_best`` counts the links whose pair has the highest
    count of its id on side A.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = links.groupBy("pairs").agg(F.count("*").alias("count"))
    a_id = F.shiftright("pairs", 32)
    counts = stored(counts, "pair-counts")
    # As many rows as side A has ids.
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("highest"))
    judged = counts.join(highest, a_id == F.col("a")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("count")).scalar()
    # Pairs that many rows hold would crowd a shuffle by pair.  Their counts sum to the total at most,
    # so there are no more than FREQUENT of them, and they can go to every task.
    frequent = F.col("count") * FREQUENT >= total
    sums = lambda found: found.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"),
    )
    known = links.join(F.broadcast(judged.filter(frequent)), "pairs", "left")
    rest = known.filter("count IS NULL").select("row", "pairs", "times").join(judged.filter(~frequent), "pairs")
    both = sums(known.filter("count IS NOT NULL")).unionByName(sums(rest))
    return both.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])


def align_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest of the groups."""
    paths = [tokenizer_file(name, tokenizer_dir) for name in (BYTE_FILE, PIECE_FILE)]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align(read_table(spark, folder, "documents"), *paths, ["doc_id"]).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"
    )
    aligned = stored(aligned, "alignments")
    found = aligned.drop("pairs", "times").join(count_links(aligned), "row", "left")
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", *filled, "groups_sha256")
