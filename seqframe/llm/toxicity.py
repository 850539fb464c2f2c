"""Toxicity of texts from abusive words, misspelled ones included, and their surroundings.

The lexicon is learned from labelled texts: whole words, and stems for words
that vary in their endings.  It is kept as a trie.  A Levenshtein automaton
runs over the trie, so one pass over a word finds lexicon words at most one
edit away.  Words inside quotation marks count apart from the rest, because a
text that quotes an insult is not the one that insults.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.labels import Logistic, fold, labelled_sample
from seqframe.llm.piece_cache import SLOTS, PieceCache, flat, forget
from seqframe.llm.word_arrays import lower_ascii, map_text, piece_hashes, text_chunks, word_bounds
from seqframe.sources.tables import read_table

#: Labelled texts to learn from, at most, and their characters in all.
SAMPLE_TEXTS = 5000
SAMPLE_CHARS = 30_000_000
#: Words remembered while learning, which happens in the driver: its memory is needed for later steps.
SAMPLE_SLOTS = 1 << 16
#: Words on each side in which the quotation marks around a hit are looked for.
CONTEXT_WORDS = 12
#: Shorter lexicon words must match exactly.
FUZZY_LENGTH = 5
STEM_LENGTH = 4

NONE, EXACT, NEAR = 0, 1, 2
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _plain(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case, with typographic punctuation (U+2000 to U+203F, U+00A1 to U+00BF) blanked."""
    data = lower_ascii(data)
    one = np.append(data[1:], 0)
    wide = np.flatnonzero((data == 0xE2) & (one == 0x80))
    narrow = np.flatnonzero((data == 0xC2) & (one > 0xA0) & (one < 0xC0))
    for at, length in ((wide, 3), (narrow, 2)):
        for k in range(length):
            data[at + k] = 0x20
    return data


def words_of(text: str) -> set[str]:
    data = _plain(np.frombuffer(text.encode(), dtype=np.uint8))
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]), _IS_LETTER)
    raw = data.tobytes()
    return {raw[a:b].decode("utf-8", "replace").lower() for a, b in zip(starts.tolist(), ends.tolist())}


def learn_lexicon(sample: list[tuple[str, int]], least: int = 6, odds: float = 12.0) -> dict[str, bool]:
    """Words and stems found almost only in toxic texts: term -> whether it is a stem.

    A term must occur ``least`` times in toxic texts, counting each different
    word of a text once, and be ``odds`` times as frequent there as in clean
    ones.  A stem must have several endings.
    """
    toxic = [words_of(t) for t, y in sample if y == 1]
    bad = Counter(w for words in toxic for w in words if w)
    stems: set[str] = set()
    longer, n = list(bad), STEM_LENGTH
    while longer:  # a stem extends a shorter one
        endings = Counter(w[:n] for w in longer if len(w) > n)
        longer = [w for w in longer if endings[w[:n]] >= 3]
        stems.update(w[:n] for w in longer)
        n += 1
    prefixes = lambda words: (w[:n] for w in words for n in range(STEM_LENGTH, len(w) + 1) if w[:n] in stems)
    bad_stems = Counter(s for words in toxic for s in prefixes(words))
    seen, seen_stems, n_clean = Counter(), Counter(), 0
    for text, label in sample:
        if label == 0:
            words, n_clean = words_of(text), n_clean + 1
            seen.update(words & bad.keys())
            seen_stems.update(prefixes(words))
    share = max(1, n_clean) / max(1, len(toxic))
    telling = lambda hits, misses: hits >= least and hits * share >= odds * (misses + 0.5)
    lexicon: dict[str, bool] = {}
    for stem in sorted(stems, key=lambda s: (len(s), s)):
        if telling(bad_stems[stem], seen_stems[stem]) and not any(stem[:n] in lexicon for n in range(STEM_LENGTH, len(stem))):
            lexicon[stem] = True
    for word, hits in sorted(bad.items()):
        if telling(hits, seen[word]) and not any(word[:n] in lexicon for n in range(STEM_LENGTH, len(word) + 1)):
            lexicon[word] = False
    return lexicon


class LexiconAutomaton:
    """A Levenshtein automaton of distance one over the trie of a lexicon, made deterministic as it runs.

    A state is a set of (trie node, edits made).  Nodes are prefixes of terms.
    """

    def __init__(self, lexicon: dict[str, bool]) -> None:
        self.lexicon = lexicon
        self.children: dict[str, dict[str, str]] = defaultdict(dict)
        for term in lexicon:
            for n in range(len(term)):
                self.children[term[:n]][term[n]] = term[: n + 1]
        self.start = self._close({("", 0)})
        self.moves: dict[frozenset, dict[str, frozenset]] = defaultdict(dict)

    def _close(self, state: set[tuple[str, int]]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, edits in state if not edits for child in self.children.get(node, {}).values()}
        return frozenset(state | skipped)

    def _move(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if edits == 0 and self.lexicon.get(node):
                after.add((node, 0))  # past a stem any ending follows
            for other, child in self.children.get(node, {}).items():
                if other == letter:
                    after.add((child, edits))
                elif not edits:
                    after.add((child, 1))
            if not edits:
                after.add((node, 1))
        return self._close(after)

    def match(self, word: str) -> int:
        """EXACT for a lexicon word or a word with a lexicon stem, NEAR for one edit away, else NONE."""
        state = self.start
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._move(state, letter)
            state = moves[letter]
            if not state:
                return NONE
        found = {edits for node, edits in state if node in self.lexicon and (not edits or not self.lexicon[node] and len(node) >= FUZZY_LENGTH)}
        return EXACT if 0 in found else NEAR if found else NONE


def _quote_marks(data: np.ndarray) -> np.ndarray:
    """Number of quotation marks before each byte."""
    padded = np.concatenate([[0, 0], data])
    one, two = padded[1:-1], padded[:-2]
    mark = (data == 0x22) | (one == 0xC2) & ((data == 0xAB) | (data == 0xBB))
    mark |= (two == 0xE2) & (one == 0x80) & (data >= 0x9C) & (data <= 0x9F)
    return np.concatenate([[0], np.cumsum(mark)])


class ToxicityModel:
    """Lexicon and weights, learned from labelled texts."""

    def __init__(self, sample: list[tuple[str, int]]) -> None:
        halves = sample[::2], sample[1::2]
        labels = np.array([y for half in halves for _, y in half])
        # Each half is judged with the lexicon of the other, as unseen texts will be.
        features = [self._with(learn_lexicon(halves[1 - k])).features_of([t for t, _ in halves[k]]) for k in (0, 1)]
        self.weights = Logistic(np.concatenate(features), labels)
        self._with(learn_lexicon(sample))

    def _with(self, lexicon: dict[str, bool]) -> ToxicityModel:
        self.lexicon = lexicon
        return self

    def matcher(self, slots: int = SLOTS) -> PieceCache:
        automaton = LexiconAutomaton(self.lexicon)
        return PieceCache(lambda words: flat([[automaton.match(w.decode("utf-8", "replace").lower())] for w in words]), slots)

    def features(self, matcher: PieceCache, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per row: lexicon words outside and inside quotations, near misses, and their share of all words."""
        plain = _plain(data)
        starts, ends, rows = word_bounds(plain, offsets, _IS_LETTER)
        kinds, _ = matcher.ids(plain, starts, ends, piece_hashes(plain, starts, ends))
        hits = np.flatnonzero(kinds)
        row = np.searchsorted(rows, hits, side="right") - 1
        quotes = _quote_marks(data)
        first = np.maximum(hits - CONTEXT_WORDS, rows[row])
        last = np.minimum(hits + CONTEXT_WORDS, rows[row + 1] - 1)
        before = quotes[starts[hits]] - quotes[np.where(first == rows[row], offsets[row], starts[first])]
        after = quotes[np.where(last == rows[row + 1] - 1, offsets[row + 1], ends[last])] - quotes[ends[hits]]
        quoted = (before % 2 == 1) & (after > 0)
        count = lambda which: np.bincount(row[which], minlength=len(offsets) - 1)
        own, near, cited = (count(w) for w in ((kinds[hits] == EXACT) & ~quoted, (kinds[hits] == NEAR) & ~quoted, quoted))
        share = own / (np.diff(rows) + 20.0)
        return np.column_stack([own > 0, np.log1p(own), np.log1p(near), np.log1p(cited), np.minimum(share, 0.2)])

    def features_of(self, texts: list[str]) -> np.ndarray:
        import pyarrow as pa

        matcher = self.matcher(SAMPLE_SLOTS)
        made = [self.features(matcher, data, offsets) for _, data, offsets in text_chunks(pa.array(texts, pa.string()))]
        return np.concatenate(made) if made else np.zeros((0, 5))


def score_toxicity(df: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for more toxic texts) to the kept columns.

    Whole texts are read.  A null or empty text has no lexicon word and gets
    the score of such texts.  Repeated texts get equal scores.
    """

    def make():
        forget()
        matcher = model.matcher()
        return lambda data, offsets: (model.weights.score(model.features(matcher, data, offsets)),)

    return map_text(df, keep, text, "score double", make)


def fit(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fold."""
    train = fold(F.col("doc_id"), folds) != held_out_fold
    return ToxicityModel(labelled_sample(documents, labels, "toxic", train, SAMPLE_TEXTS, SAMPLE_CHARS))


def score_documents(spark: SparkSession, folder: str, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    model = fit(documents, read_table(spark, folder, "labels"), folds, held_out_fold)
    scored = score_toxicity(documents, model, ["doc_id"])
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
