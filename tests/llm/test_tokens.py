"""Tokens and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import Row
from tokenizers import Tokenizer

from seqframe.llm import byte_bpe, packing
from seqframe.llm.paths import tokenizer_file
from seqframe.llm.word_arrays import text_chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The Thue-Morse word and its complement have equal polynomial hashes modulo 2**64, whatever the base.
TWINS = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in range(2)]

# Made-up texts that meet every branch of the split pattern.
ODD = [
    None, "", " ", "\n", "  a", "it's they're we'll 'tis ''s 's't 'ree x'\n't '", "a  b\t\tc \n", "x'", "'l", "'r", "'v e",
    "  x   9٣½ç'd", "日本語 テキスト！ 😀😀 é", "\x00\x1c\x1d a", "!!'s ... 'M 'll", " 'll", "ab" * 400, "é" * 90 + "'s",
    "<|endoftext|> <|startoftext|>", "word\r\n\r\nnext  ", *TWINS,
]


def reference():
    ranks = byte_bpe.read_ranks(tokenizer_file(byte_bpe.RANK_FILE))
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    alphabet = "abst vel'd  re\n\t'!.9٣é 日😀ML"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(40))) for _ in range(n)]


def frame(spark, texts):
    rows = [Row(doc_id=i, text=t, token_ids="clashing name") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    texts = ODD + random_texts(3000)
    path = tokenizer_file(byte_bpe.RANK_FILE)
    coded = byte_bpe.encode(frame(spark, texts), path, ["doc_id", "token_ids"])
    got = {r.doc_id: r for r in byte_bpe.decode(coded, path, ["doc_id", "n_tokens", "token_ids", "token_ends"]).collect()}
    own = reference()
    for i, text in enumerate(texts):
        expected = own.encode_ordinary(text or "")
        assert np.frombuffer(got[i].token_ids, dtype="<u4").tolist() == expected, repr(text)
        assert got[i].n_tokens == len(expected)
        assert bytes(got[i].decoded) == (text or "").encode()
        sizes = [len(own.decode_single_token_bytes(t)) for t in expected]
        assert np.frombuffer(got[i].token_ends, dtype="<u4").tolist() == np.cumsum(sizes, dtype=int).tolist()


def test_long_pieces_merge_like_short_ones():
    ranks = byte_bpe.read_ranks(tokenizer_file(byte_bpe.RANK_FILE))
    rng = random.Random(1)
    for _ in range(300):
        piece = "".join(rng.choice("thean é") for _ in range(rng.randrange(2, 40))).encode()
        if piece not in ranks:
            assert byte_bpe._merge_long(piece, ranks) == byte_bpe.merge_pairs(piece, ranks)


def test_documents_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    own = reference()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in byte_bpe.encode_documents(spark, folder).collect():
        ids = np.array(own.encode_ordinary(texts[r.doc_id] or ""), dtype="<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


@pytest.mark.parametrize("length", [1, 7, 4096])
def test_packing_cuts_the_concatenated_documents(spark, length):
    texts = ODD + random_texts(200)
    path = tokenizer_file(packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    df = frame(spark, texts).repartition(5)
    pieces = packing.pack(df, path, ["doc_id"], length=length).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(p.tokens for p in own), dtype="<u4").tolist() == ids, repr(text)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for k, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:j]) for j in range(len(own))]
        assert sum(p.length for p in own) == length or k == len(by_sequence) - 1


def test_packing_documents_table_checksums(spark, data_dir):
    rows = packing.pack_documents(spark, f"{data_dir}/sf0.001").collect()
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    tokenizer = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    for r in rows[:300]:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], dtype="<u4").tobytes())


def test_no_rows(spark):
    empty = frame(spark, ["x"]).limit(0)
    assert byte_bpe.encode(empty, tokenizer_file(byte_bpe.RANK_FILE), ["doc_id"]).count() == 0
    assert packing.pack(empty, tokenizer_file(packing.TOKENIZER_FILE), ["doc_id"]).count() == 0


def test_chunks_cover_all_rows():
    import pyarrow as pa

    column = pa.array(["a" * 3_000_000, None, "b", "", "c" * 2_000_000])
    rows = [(first + i, off[i + 1] - off[i]) for first, _, off in text_chunks(column) for i in range(len(off) - 1)]
    assert rows == [(0, 3_000_000), (1, 0), (2, 1), (3, 0), (4, 2_000_000)]
    assert os.environ["TOKENIZER_DIR"]
