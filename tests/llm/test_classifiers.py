"""Quality and toxicity scores: held-out accuracy, fuzzy matching and odd rows."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from seqframe.llm import quality, toxicity
from seqframe.llm.labels import labelled_sample


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_words_one_edit_away():
    import random

    rng = random.Random(3)
    # Made-up lexicon; "grum" is a stem.
    automaton = toxicity.LexiconAutomaton({"blargh": False, "snorf": False, "ugh": False, "grum": True})
    words = ["blargh", "blagh", "blaargh", "snrof", "snorfs", "norf", "ug", "grumbles", "grxmbles", "", "gru"]
    words += ["".join(rng.choice("snorfblagh") for _ in range(rng.randrange(3, 8))) for _ in range(3000)]
    for word in words:
        exact = word in ("blargh", "snorf", "ugh") or word.startswith("grum")
        near = min(distance(word, "blargh"), distance(word, "snorf")) <= 1
        assert automaton.match(word) == (toxicity.EXACT if exact else toxicity.NEAR if near else toxicity.NONE), word


def test_quoted_words_weigh_less():
    # Made-up training texts: the word is an insult outside quotation marks only.
    filler = "you and some plain words about the weather and the long road home today"
    sample = []
    for i in range(200):
        sample += [(f"{filler} {i} snorf", i % 4 < 2)] if i % 4 < 2 else [(f"{filler} {i}", 0)]
    model = toxicity.ToxicityModel(sample)
    features = model.features_of(["you are a snorf", 'they wrote "you are a snorf" on it', "you are a snorff", "fine", "", 'a “snorf” said'])
    assert features[:, 1].astype(bool).tolist() == [True, False, False, False, False, False]
    assert features[:, 3].astype(bool).tolist() == [False, True, False, False, False, True]
    assert features[2, 2] > 0
    scores = model.weights.score(features)
    assert scores[0] > 0.5 > scores[3]


@pytest.mark.parametrize(
    "query, target, folds, fold, least",
    [(quality.score_documents, "quality", 3, 1, 0.93), (toxicity.score_documents, "toxic", 5, 0, 0.95)],
)
def test_held_out_accuracy(spark, data_dir, query, target, folds, fold, least):
    folder = f"{data_dir}/sf0.1"
    rows = query(spark, folder).collect()
    labels = {r.doc_id: r[target] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    right = {y: [p == y for t, p in judged if t == y] for y in (0, 1)}
    print(target, {y: (sum(v), len(v)) for y, v in right.items()})
    assert sum(map(sum, right.values())) / len(judged) >= least


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, "x"), (None, "", "y"), (3, "word " * 200_000, None), (3, "word", "z"), (3, "word", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.fit(docs, none)
    scored = toxicity.score_toxicity(docs, model, ["doc_id", "score"]).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    scored = quality.score_quality(docs, quality.CompressionClassifier([]), ["doc_id", "score"]).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score_toxicity(docs.filter(F.lit(False)), model, ["doc_id"]).count() == 0


def test_long_texts_are_learned_from_within_the_total(spark):
    texts = [(i, "a" * size) for i, size in enumerate([10, 200_000, 30, 30, 5])] + [(9, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int")
    sizes = lambda total: sorted(len(t) for t, _ in labelled_sample(docs, labels, "toxic", F.lit(True), 100, total))
    assert sizes(1_000_000) == [5, 10, 30, 30, 200_000]
    # Both texts of 30 characters would not fit.
    assert sizes(50) == [5, 10] and sizes(0) == []


def test_learning_takes_little_memory_for_few_texts():
    """Learning runs in the driver, so what it takes must follow the texts.  The texts and the insult are made up."""
    import tracemalloc

    sample = [(f"word{i} and more of it" + " blarghful" * (i % 2), i % 2) for i in range(60)]
    tracemalloc.start()
    try:
        toxicity.ToxicityModel(sample)
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
