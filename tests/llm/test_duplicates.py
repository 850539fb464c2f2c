"""Similar documents and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from seqframe.llm import repeated_spans, shingle_join
from seqframe.llm.groups import in_pairs_of_pieces
from seqframe.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, n):
    words = WORD.findall(lower(text))
    return {tuple(words)} if 0 < len(words) < n else {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def expected_classes(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def copies(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts: unrelated ones, exact copies and copies with a few changed words."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeioubcdfg") for _ in range(4)) for _ in range(800)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "one  two\t")]
    for size in (12, 30, 60, 150, 400):
        for _ in range(4):
            base = text(size)
            for _ in range(12):
                words = list(base)
                for _ in range(rng.randrange(0, max(2, size // 30))):
                    words[rng.randrange(size)] = rng.choice(vocabulary)
                docs.append((len(docs), " ".join(words)))
    base = text(120)
    for _ in range(150):  # more than one piece
        words = list(base)
        for _ in range(rng.randrange(0, 6)):
            words[rng.randrange(120)] = rng.choice(vocabulary)
        docs.append((len(docs), " ".join(words)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("n, percent, every_key", [(3, 90, False), (5, 80, False), (5, 80, True)])
def test_similar_documents(spark, n, percent, every_key):
    docs = copies(n)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, keys string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(df, n, percent, every_key=every_key).collect()}
    assert got == expected_classes(docs, n, percent)


def test_similar_documents_odd_rows(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (3, "a b c d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id) for r in shingle_join.similar_documents(df, 3, 90).collect())
    assert got == [(-1, None), (3, 3), (7, 3), (7, 3)]
    assert shingle_join.similar_documents(df.limit(0), 3, 90).count() == 0


def expected_spans(docs, length):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in docs}
    for i in sorted(words):
        for p in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][p : p + length]), (i, p))
    result = {}
    for i, own in words.items():
        gone = set()
        for p in range(len(own) - length + 1):
            if first[tuple(own[p : p + length])] < (i, p):
                gone.update(range(p, p + length))
        result[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return result


@pytest.mark.parametrize("length", [4, 20])
def test_repeated_spans(spark, length):
    rng = random.Random(length)
    text = lambda n: [rng.choice(["é", "b", "cc", "ddd", "f!"]) + str(rng.randrange(60)) for _ in range(n)]
    passages = [text(n) for n in (length, length + 1, 25, 60)]
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "\t \n")]
    for _ in range(120):
        words = text(rng.randrange(0, 50))
        for _ in range(rng.randrange(0, 4)):
            words += rng.choice(passages)[rng.randrange(3) :] + text(rng.randrange(0, 9))
        docs.append((len(docs), rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, owned string")
    got = repeated_spans.remove_repeated_spans(df.repartition(3), ["doc_id", "owned"], length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected_spans(docs, length)


def test_documents_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    spans = expected_spans(docs, 20)
    for r in repeated_spans.deduplicate_documents(spark, folder).collect():
        n, gone, text = spans[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(text.encode()).hexdigest())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.documents_by_similarity(spark, folder).collect()}
    assert got == expected_classes(docs, 3, 90)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b").unionAll(spark.sql("SELECT 1000L AS a, 1001L AS b"))
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_settled_members_meet_only_the_others(spark):
    rows = [(g, i, i >= others) for g, others, n in ((1, 5, 40), (2, 0, 40), (3, 9, 9)) for i in range(n)]
    members = spark.createDataFrame(rows, "g int, id long, done boolean")
    tasks = {}
    for r in in_pairs_of_pieces(members, "g", "id", 4, settled="done").collect():
        tasks.setdefault((r.g, r.low, r.high), []).append((r.id, r.piece))
    met = {(g, min(a, b), max(a, b)) for (g, low, high), rows in tasks.items() for a, p in rows for b, q in rows if a != b and (p != q or low == high)}
    wanted = {(g, a, b) for g, others, n in ((1, 5, 40), (3, 9, 9)) for a in range(others) for b in range(a + 1, n)}
    assert wanted == met


@pytest.mark.parametrize("slice_shingles", [1 << 20, 3000])
def test_documents_that_share_only_a_passage_do_not_all_meet(spark, monkeypatch, slice_shingles):
    """A passage of 60 words brings 300 made-up texts of 100 words into one group; 20 of them have a near copy there."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    texts = [passage + [f"w{rng.randrange(10**6)}" for _ in range(40)] for _ in range(300)]
    texts += [[*t[:-1], "changed"] for t in texts[:20]]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    met = []

    def pieces(members, *args, **names):
        pairs = in_pairs_of_pieces(members, *args, **names)
        met.extend(r.id for r in pairs.select("id").collect())
        return pairs

    monkeypatch.setattr(shingle_join, "in_pairs_of_pieces", pieces)
    monkeypatch.setattr(shingle_join, "SLICE_SHINGLES", slice_shingles)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(df, words=5, percent=80).collect()}
    assert got == expected_classes(docs, 5, 80)
    assert set(met) <= {*range(20), *range(300, 320)}


def test_texts_of_equal_polynomial_hashes_stay_apart(spark):
    """The Thue-Morse word and its complement, which any polynomial modulo 2**64 maps to one value."""
    one, other = ("".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in range(2))
    rest = " ".join(f"w{i}" for i in range(19))
    docs = [(0, one), (1, other), (2, f"{one} {rest}"), (3, f"{other} {rest}")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.similar_documents(df, words=3, percent=80).collect()} == {0: 0, 1: 1, 2: 2, 3: 2}
    assert [r.n_removed for r in repeated_spans.remove_repeated_spans(df, ["doc_id"]).collect()] == [0] * 4


def test_repeated_spans_of_odd_rows(spark):
    """Rows that share an id are one document, a null id counts as the largest, and near copies differ in one word."""
    words = [f"w{i}" for i in range(90)]
    near = [*words[:45], "other", *words[46:]]
    rows = [(1, " ".join(near)), (1, " ".join(words)), (2, " ".join(words)), (None, " ".join(near)), (3, None), (4, "w1 w2")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_words, r.n_removed, r.kept_text) for r in repeated_spans.remove_repeated_spans(df, ["doc_id"]).collect())
    both = sorted([(1, 90, 0, " ".join(near)), (1, 90, 0, " ".join(words))])
    assert got == [*both, (2, 90, 90, ""), (3, 0, 0, ""), (4, 2, 0, "w1 w2"), (9, 90, 90, "")]
    assert repeated_spans.remove_repeated_spans(df.limit(0), ["doc_id"]).count() == 0


def test_paths_where_copies_branch(spark):
    """Copies that each change one word somewhere give every anchor several paths."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(40)}" for _ in range(300)]
    docs = []
    for i in range(40):
        own = list(base)
        own[rng.randrange(300)] = f"x{i % 7}"
        docs.append((i, " ".join(own[rng.randrange(60) :])))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = repeated_spans.remove_repeated_spans(df, ["doc_id"], 12).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected_spans(docs, 12)
