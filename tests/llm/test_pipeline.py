"""The stages of the corpus pipeline on a small table, one after the other."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seqframe.llm import packing
from seqframe.llm.paths import tokenizer_file


def test_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    # Made up: a secret and a passage of another document, a row without text, and one without an id.
    secret = "AKIA" + "QWERTY12" * 2
    long = docs.filter("n_chars > 2000 AND doc_id > 5").orderBy("doc_id").first()
    passage = " ".join(long.text.split()[100:160])
    added = [(10**6, f"my key {secret} and then {passage}", "en", "x", 1), (10**6 + 1, None, "en", "x", 0), (None, "no id here", "en", "x", 1)]
    docs = docs.union(spark.createDataFrame(added, docs.schema))
    before, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, folder).cache()
        seen[name] = {r.doc_id: r for r in after.collect()}
        before = after
    toxic, similar, spans, clean, packed = seen.values()
    # Few of the labels here show foreign insults, so some of those pass.
    assert sum(i in toxic for i, y in labels.items() if y == 1) <= 0.4 * sum(labels.values())
    assert sum(i in toxic for i, y in labels.items() if y == 0) >= 0.99 * sum(y == 0 for y in labels.values())
    assert len(similar) < len(toxic) and {None, 10**6, 10**6 + 1} <= similar.keys() == spans.keys() == clean.keys()
    assert spans[10**6].text.split() == f"my key {secret} and then".split()
    assert clean[10**6].text == "my key [secret] and then" and clean[10**6 + 1].text is None
    assert packed.keys() == clean.keys()
    tokenizer = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER_FILE))
    ids = tokenizer.encode(clean[10**6].text, add_special_tokens=False).ids + [packing.END_ID]
    pieces = before.filter(F.col("doc_id") == 10**6).orderBy("start").collect()
    assert np.frombuffer(b"".join(p.tokens for p in pieces), dtype="<u4").tolist() == ids


def test_different_texts_under_one_id_stay(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(1, a), (1, b), (1, a), (2, a + " end"), (3, c), (3, None), (4, b), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (1, b), (3, c), (3, None), (None, a)]))


def test_no_documents_pass_through_every_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_a_worker_keeps_the_tables_of_one_operator():
    from seqframe.llm import piece_cache

    first = piece_cache.keep_one(("a",), object)
    assert piece_cache.keep_one(("a",), object) is first
    piece_cache.keep_one(("b",), object)
    assert piece_cache.keep_one(("a",), object) is not first
    piece_cache.forget()
    assert not piece_cache._kept


def test_looking_up_many_texts_takes_little_memory():
    """Working arrays follow the chunk, not the column: 8 MB of texts need less than 12 MB on the way."""
    import tracemalloc

    import pyarrow as pa

    from seqframe.llm.piece_cache import PieceCache
    from seqframe.llm.word_arrays import piece_hashes, text_chunks, word_bounds

    texts = pa.array([" ".join(f"word{(i * j) % 5000}" for j in range(200)) for i in range(4500)])
    cache = PieceCache(lambda words: (np.zeros(len(words), dtype=np.uint32), np.ones(len(words), dtype=np.int64)), 1 << 16)
    tracemalloc.start()
    found = 0
    for _, data, offsets in text_chunks(texts):
        starts, ends, _ = word_bounds(data, offsets)
        found += len(cache.ids(data, starts, ends, piece_hashes(data, starts, ends))[0])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 200 * 4500 and peak < 12e6, peak
