"""BPE with word ends against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from seqframe.llm import word_bpe
from seqframe.llm.paths import tokenizer_file

#: Words with equal polynomial hashes modulo 2**64, whatever the base.
TWINS = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in range(2)]

# Made-up texts: control strings, spaces of other scripts, repeated letters, letters that change when lower-cased.
ODD = [
    None, "", " ", "\n\t", "it's THEY'RE 'tis ''s", "x<|endoftext|>y <|startoftext|><|endoftext|> <|endoftext", "a　b\xa0c\x85d",
    "İstanbul ǅ É ﬁ", "日本語 😀😀 \x1c a", "a" * 1001 + " " + "aab" * 50, "baaa" * 31, "x " * 3000, *TWINS,
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(word_bpe.TOKENIZER_FILE)


def random_texts(n: int, letters: str, size: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(size))) for _ in range(n)]


def test_ids_and_decoded_text_equal_the_library(spark, path):
    texts = ODD + random_texts(2000, "abst vel'd  re\n\t'!.9٣é 日😀ML", 40) + random_texts(3, "aeinrst", 9000)
    rows = [Row(id=i, text=t, decoded="clashing name") for i, t in enumerate(texts)]
    coded = word_bpe.encode(spark.createDataFrame(rows, "id long, text string, decoded string"), path, ["id", "decoded"])
    own = Tokenizer.from_file(path)
    for r in word_bpe.decode(coded, path, ["id", "n_tokens", "token_ids", "decoded"]).collect():
        ids = own.encode(texts[r.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, dtype="<u4").tolist() == ids, repr(texts[r.id])
        assert (r.n_tokens, r.decoded) == (len(ids), own.decode(ids, skip_special_tokens=False))


def test_merging_in_rounds_equals_one_merge_after_the_other():
    merges = [("b", "a"), ("a", "a"), ("ba", "a"), ("aa", "aa"), ("c", "ba"), ("a", "b"), ("c", "c"), ("aa", "b")]
    symbols = ["a", "b", "c", *dict.fromkeys(a + b for a, b in merges)]
    table = word_bpe.Merges({s: i for i, s in enumerate(symbols)}, [f"{a} {b}" for a, b in merges])

    def one_by_one(word: str) -> list[str]:
        parts = list(word)
        while True:
            ranked = [(merges.index(pair), i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    words = [w for w in random_texts(3000, "aabc", 14) if w]
    letters = np.array([symbols.index(c) for w in words for c in w])
    owner, found = table.apply(letters, np.repeat(np.arange(len(words)), [len(w) for w in words]))
    for i, word in enumerate(words):
        assert [symbols[s] for s in found[owner == i]] == one_by_one(word), word


def test_documents_table(spark, data_dir, path):
    folder = f"{data_dir}/sf0.001"
    own = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in word_bpe.encode_documents(spark, folder).collect():
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = own.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_no_rows(spark, path):
    empty = spark.createDataFrame([], "id long, text string")
    assert word_bpe.decode(word_bpe.encode(empty, path, ["id"]), path, ["id", "token_ids"]).count() == 0
