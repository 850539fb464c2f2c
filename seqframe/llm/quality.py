"""Text quality by compression: which labelled corpus makes a text smaller?

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text compresses better with the dictionary that resembles it, so the
difference of the two sizes, divided by their sum, tells its class; a logistic
curve fitted on texts that built neither dictionary turns it into a score.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.labels import Logistic, fold, labelled_sample
from seqframe.llm.word_arrays import map_text
from seqframe.sources.tables import read_table

#: Labelled texts to learn from, at most, and their characters in all.
SAMPLE_TEXTS = 6000
SAMPLE_CHARS = 30_000_000
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
PIECE_BYTES = 2048


class CompressionClassifier:
    """Scores how much more a text resembles the good texts than the bad ones."""

    def __init__(self, sample: list[tuple[str, int]]) -> None:
        for_dictionaries, for_curve = sample[::2], sample[1::2]
        self.dictionaries = [self._dictionary([t.encode() for t, y in for_dictionaries if y == label]) for label in (0, 1)]
        self.curve = Logistic(self.features([t.encode() for t, _ in for_curve]), np.array([y for _, y in for_curve]))

    @staticmethod
    def _dictionary(texts: list[bytes]) -> bytes:
        pieces = [piece for t in texts for piece in cut(t) if piece]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: the text itself serves
            return b"".join(pieces)[-DICTIONARY_BYTES:]

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.dictionaries:
            data = zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None
            if data:
                data.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False))
        return made

    def features(self, texts: list[bytes]) -> np.ndarray:
        """The normalised size difference, and how far the text shrinks at all: endless repetition shrinks most."""
        bad, good = self._compressors()
        size = lambda by, text: sum(len(by.compress(piece)) for piece in cut(text))
        sizes = np.array([(size(bad, t), size(good, t), len(t)) for t in texts], dtype=float).reshape(-1, 3)
        shrunk = np.log((sizes[:, 1] + 10) / (sizes[:, 2] + 10))
        return np.column_stack([(sizes[:, 0] - sizes[:, 1]) / (sizes[:, 0] + sizes[:, 1]), np.maximum(shrunk, -2.0), np.minimum(shrunk, -2.0)])


def cut(text: bytes) -> list[bytes]:
    """A text in pieces, each compressed by itself, so that the dictionary counts all along a long text."""
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)] or [b""]


def score_quality(df: DataFrame, classifier: CompressionClassifier, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) to the kept columns.

    Whole texts are compressed.  A null or empty text gets the score of no
    evidence either way.  Repeated texts get equal scores.
    """

    def make():
        def compute(data, offsets):
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            return (classifier.curve.score(classifier.features(texts)),)

        return compute

    return map_text(df, keep, text, "score double", make)


def score_documents(spark: SparkSession, folder: str, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    sample = labelled_sample(
        documents, read_table(spark, folder, "labels"), "quality",
        fold(F.col("doc_id"), folds) != held_out_fold, SAMPLE_TEXTS, SAMPLE_CHARS,
    )
    scored = score_quality(documents, CompressionClassifier(sample), ["doc_id"])
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
