"""Aligned tokens against a plain version built on the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import Row
from tokenizers import Tokenizer

from seqframe.llm import token_alignment as ta
from seqframe.llm.paths import tokenizer_file

# Made-up texts: spaces in rows, control strings, other scripts, and the sign that stands for a space in pieces.
ODD = [
    None, "", " ", "   ", "\n", "a", " a  b   c ", "x\r\n\ty", "<s>[INST]</s> <0x41> <unk> <|endoftext|>", "a▁b c", "▁",
    "日本語 テキスト 😀😀", "a\x00b \x01", "①\xa0ﬁ é", "=" * 3000, "ab" * 2000, "word " * 1500, "don't we'll " * 3,
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(11)
    letters = "the quick\n\t'=.93é 日😀  "
    return ["".join(rng.choice(letters) for _ in range(rng.choice([5, 30, 300]))) for _ in range(n)]


def plain(texts: list[str | None]) -> list[tuple]:
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(ta.PIECE_FILE))
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    to_byte = {chr(c): c for c in letters} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(letters)))}

    def piece_bytes(i: int) -> bytes:
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        left = a.encode(" " + text, add_special_tokens=False).ids if text else []
        right = b.encode(text, num_threads=1) if text else []
        left_bytes = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in left]
        right_bytes = [piece_bytes(i) for i in right]
        whole = (" " + text).encode() if text else b""
        if not text or b"".join(left_bytes) != whole or b"".join(right_bytes) != whole:
            found.append(([], []))
            continue
        ends = [[sum(map(len, t[: i + 1])) for i in range(len(t))] for t in (left_bytes, right_bytes)] if len(whole) < 400 else []
        if not ends:
            for t in (left_bytes, right_bytes):
                at, own = 0, []
                for x in t:
                    at += len(x)
                    own.append(at)
                ends.append(own)
        cuts, groups, i, j = sorted(set(ends[0]) & set(ends[1])), [], 0, 0
        for cut in cuts:
            k, m = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
            groups.append((left[i:k], right[j:m]))
            i, j = k, m
        found.append((groups, [(x, y) for p, q in groups for x in p for y in q]))
    counts = Counter(pair for _, links in found for pair in set(links))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups, links in found:
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        rows.append((
            sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), len(links),
            sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    return rows


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("frequent", [ta.FREQUENT, 20])
def test_alignments_equal_the_plain_version(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(ta, "FREQUENT", frequent)
    texts = ODD + random_texts(400) + ["the same text"] * 40
    rows = [Row(doc_id=i, text=t, groups="clashing name") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in ta.align_documents(spark, str(tmp_path)).collect()}
    for i, expected in enumerate(plain(texts)):
        assert found[i] == expected, repr(texts[i])


def test_documents_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in ta.align_documents(spark, folder).collect()}
    assert [found[r.doc_id] for r in rows] == plain([r.text for r in rows])


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert ta.align_documents(spark, str(tmp_path)).count() == 0
