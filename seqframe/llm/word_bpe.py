"""BPE encoding and decoding with word ends, for many words at a time.

The symbols of all new words lie in one flat array.  Each round looks up the
neighbouring pairs that have changed by binary search in the sorted pairs of
the merge list, and merges in every word at once.  A round takes more than the
one pair of lowest rank: it takes every pair that no later merge can beat.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqframe.llm.byte_bpe import binary_rows
from seqframe.llm.paths import tokenizer_file
from seqframe.llm.piece_cache import PieceCache
from seqframe.llm.word_arrays import map_text, piece_hashes, spread, word_bounds
from seqframe.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
NEVER = np.iinfo(np.int64).max


class Merges:
    """The merge list of a vocabulary, sorted by pair."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, made = (np.array([vocabulary[s] for s in side], dtype=np.int64) for side in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.base = max(vocabulary.values(), default=0) + 1
        keys = left * self.base + right
        order = np.argsort(keys, kind="stable")
        # A search must always find a place; no pair has this key.
        self.keys, self.rank, self.made = np.append(keys[order], NEVER), np.append(order, NEVER), np.append(made[order], 0)
        #: The lowest rank among the merges that each symbol takes part in.
        self.next_rank = np.full(self.base, NEVER)
        for side in (left, right):
            np.minimum.at(self.next_rank, side, np.arange(len(pairs)))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, NEVER if it does not merge, and the symbol it becomes."""
        key = left * self.base + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.rank[at], NEVER), self.made[at]

    def apply(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word as far as possible; ``words`` has the word of each symbol, in order.

        A pair merges in this round if both neighbours rank higher and if its
        rank is below that of every pair which the word's merges could newly
        form.  Nothing can then take one of its symbols first, so the result is
        that of merging one pair after the other.  In a row of equal pairs,
        every second one merges, from the left.
        """
        finished = []
        rank, made = np.full(len(symbols), NEVER), np.zeros(len(symbols), dtype=np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            changed = changed[changed < len(symbols) - 1]
            rank[changed], made[changed] = self.find(symbols[changed], symbols[changed + 1])
            last = np.append(words[1:] != words[:-1], True)
            rank[last] = NEVER
            first = np.flatnonzero(np.append(True, last[:-1]))
            sizes = np.diff(np.append(first, len(words)))
            done = np.repeat(np.minimum.reduceat(rank, first) == NEVER, sizes)
            if done.any():
                finished.append((words[done], symbols[done]))
                symbols, words, rank, made = (x[~done] for x in (symbols, words, rank, made))
                if not len(symbols):
                    break
                first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
                sizes = np.diff(np.append(first, len(words)))
            new = np.where(rank < NEVER, self.next_rank[made], NEVER)
            # The lowest pair always merges, also in a list that ranks a later merge before an earlier one.
            limit = np.repeat(np.maximum(np.minimum.reduceat(new, first), np.minimum.reduceat(rank, first) + 1), sizes)
            before, after = np.append(NEVER, rank[:-1]), np.append(rank[1:], NEVER)
            run = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
            of_run = np.repeat(run, np.diff(np.append(run, len(rank))))
            merge = (rank < limit) & (before[of_run] > rank) & (after >= rank) & ((np.arange(len(rank)) - of_run) % 2 == 0)
            at = np.flatnonzero(merge)
            symbols[at] = made[at]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            symbols, words, rank, made = (x[stays] for x in (symbols, words, rank, made))
            changed = np.unique(np.concatenate([place[at], np.maximum(place[at] - 1, 0)]))
        if not finished:
            return words, symbols
        words, symbols = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(words, kind="stable")
        return words[order], symbols[order]


class WordTokenizer:
    """A tokenizer file whose words do not depend on their neighbours.

    The file's own normaliser and splitting rules prepare the words; merging is
    done here.  Strings of special tokens inside a text are taken for those
    tokens, as the tokenizers library does unless told otherwise.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.rules = Tokenizer.from_file(path)
        vocabulary, suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"] or ""
        self.merges = Merges(vocabulary, model["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        #: Symbol of each character inside and at the end of a piece; splitting leaves one character per byte.
        self.inside, self.at_end = (np.zeros(0x200, dtype=np.int64) for _ in range(2))
        for table, end in ((self.inside, ""), (self.at_end, suffix)):
            for c in range(len(table)):
                table[c] = vocabulary.get(chr(c) + end, 0)
        names = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        self.tokens = [names.get(i, "").encode() for i in range(max(names, default=-1) + 1)]

    def pieces(self, text: str) -> tuple[list[str], np.ndarray]:
        """The pieces of words that are joined by single line ends, and the number of the word of each."""
        plain = self.rules.normalizer.normalize_str(text)
        found = self.rules.pre_tokenizer.pre_tokenize_str(plain)
        gaps = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), dtype=np.uint32) == 0x20)
        starts = np.fromiter((span[0] for _, span in found), dtype=np.int64, count=len(found))
        return [piece for piece, _ in found], np.searchsorted(gaps, starts)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode("utf-8", "replace") for w in words]
        # Words that hold special tokens or a space of another script are prepared by themselves.
        odd = [i for i, t in enumerate(texts) if len(t.split()) != 1 or self.special_pattern and self.special_pattern.search(t)]
        plain = np.setdiff1d(np.arange(len(texts)), odd)
        pieces, of_word = self.pieces("\n".join(texts[i] for i in plain.tolist())) if len(plain) else ([], plain)
        owners, special_at, special_ids = [plain[of_word]], [], []
        for i in odd:
            before = len(pieces)
            for part in self.special_pattern.split(texts[i]) if self.special_pattern else [texts[i]]:
                if part in self.special:
                    special_at.append(len(pieces))
                    special_ids.append(self.special[part])
                    pieces.append("")
                elif part:
                    pieces += self.pieces(part)[0]
            owners.append(np.full(len(pieces) - before, i))
        of_word = np.concatenate(owners)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        symbols, ends = self.inside[letters], np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.at_end[letters[ends]]
        of_piece, ids = self.merges.apply(symbols, np.repeat(np.arange(len(pieces)), sizes))
        of_piece, ids = np.append(of_piece, np.array(special_at, dtype=np.int64)), np.append(ids, np.array(special_ids, dtype=np.int64))
        order = np.lexsort((of_piece, of_word[of_piece]))
        return ids[order].astype(np.uint32), np.bincount(of_word[of_piece], minlength=len(words))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@lru_cache(maxsize=2)
def _cache(path: str) -> PieceCache:
    return PieceCache(_tokenizer(path).encode)


def encode(df: DataFrame, tokenizer_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` to the kept columns.

    No special tokens are added.  The tokenizer must drop white space and
    treat each word by itself, as word-end vocabularies do.  A null, empty or
    blank text has no tokens.  Repeated rows give repeated results.
    """

    def make():
        cache = _cache(tokenizer_path)

        def compute(data, offsets):
            starts, ends, rows = word_bounds(data, offsets)
            ids, counts = cache.ids(data, starts, ends, piece_hashes(data, starts, ends))
            bounds = np.concatenate([[0], np.cumsum(counts)])[rows]
            return binary_rows(ids.astype("<u4"), bounds), np.diff(bounds)

        return compute

    return map_text(df, keep, text, "token_ids binary, n_tokens bigint", make)


def decode(df: DataFrame, tokenizer_path: str, keep: list[str], ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the tokens with one space between them, as a tokenizer without a decoding rule gives them.

    A null or empty id list gives an empty text.
    """

    def make():
        tokens = [t + b" " for t in _tokenizer(tokenizer_path).tokens]
        pool, size = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.array([len(t) for t in tokens], dtype=np.int64)
        start = np.cumsum(size) - size

        def compute(data, offsets):
            found, rows = data.view("<u4"), offsets // 4
            sizes = size[found]
            last = rows[1:][np.diff(rows) > 0] - 1
            sizes[last] -= 1  # no space after a row's last token
            before = np.concatenate([[0], np.cumsum(sizes)])
            return (binary_rows(pool[spread(start[found], sizes)], before[rows]),)

        return compute

    return map_text(df, keep, ids, "decoded binary", make).withColumn("decoded", F.col("decoded").cast("string"))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by a vocabulary with word ends, decode the ids again, and return digests of both."""
    path = tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    coded = encode(read_table(spark, folder, "documents"), path, ["doc_id"])
    both = decode(coded, path, ["doc_id", "n_tokens", "token_ids"])
    return both.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
