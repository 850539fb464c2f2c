"""Secret scans and chat formatting against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from seqframe.llm import chat, secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


# Made-up credentials for the test.
KEY, MIXED = "AKIA" + "QWERTY12" * 2, "Ab1/" * 10
PARTS = [
    "password = abcdef ", "Token:'ab' ", "api_key=", "secret: token: abcdefgh ", KEY + " ", "AKIASHORT ", "0123456789abcdef" * 2, "é😀 ", "\n", "word ",
    "deadbeef", "passwd\"=\"x.y-z_1=\" ", "AKIAKIA" + "Z" * 20, "TOKEN=token=abc123 ", MIXED + " ", "https://host.example/path ",
]


def test_spans_equal_plain_regular_expressions(spark):
    rng = random.Random(2)
    texts = [None, "", *PARTS, *["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(800)]]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = secret_scan.find_secrets(df, ["doc_id", "text", "spans"]).withColumn("clean", secret_scan.redact(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.base] == base_spans(r.text or "")
        assert {tuple(s) for s in r.base} <= {tuple(s) for s in r.spans}
        assert r.clean is None or KEY not in r.clean and not base_spans(r.clean.replace("[secret]", "\n"))


def test_weak_parts_need_a_complement(spark):
    far = "word " * 200
    texts = [MIXED, f"{KEY} {MIXED}", f"{MIXED} then {KEY}", f"{KEY} {far} {MIXED}", "https://host.example", f"https://host.example {KEY}"]
    texts += [f"https://host.example {MIXED}", f"https://host.example {far} {MIXED}", f"https://host.example/a.{MIXED} https://other.example"]
    texts += [f"https://host.example/a.{MIXED} {KEY}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secret_scan.find_secrets(df, ["doc_id"]).collect()
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in rows}
    assert kinds == {0: [], 1: ["access", "secret"], 2: ["secret", "access"], 3: ["access"], 4: [], 5: ["endpoint", "access"]} | {
        6: ["endpoint", "secret"], 7: [], 8: [], 9: ["endpoint", "secret", "access"],
    }


def test_layouts_are_told_apart(spark):
    records = spark.createDataFrame(
        [
            (1, [("user", "hi"), ("assistant", None)], None, None, None, None, None, None),
            (2, None, [("human", "x")], None, None, None, None, None),
            (3, None, None, "q", "a", None, None, None),
            (4, None, None, "q", None, None, None, None),
            (5, None, None, None, None, "do", "with", "done"),
            (6, None, None, None, None, None, "with", None),
        ],
        "id long, messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>, "
        "prompt string, response string, instruction string, input string, output string",
    )
    got = {r.id: r.turns for r in records.select("id", chat.canonical_turns(records, ("id",)).alias("turns")).collect()}
    turns = {i: t and [tuple(x) for x in t] for i, t in got.items()}
    assert turns == {
        1: [("user", "hi"), ("assistant", None)], 2: [("human", "x")], 3: [("user", "q"), ("assistant", "a")], 4: [("user", "q")],
        5: [("user", "do"), ("user", "with"), ("assistant", "done")], 6: None,
    }


def test_formatting_is_reversible(spark):
    rng = random.Random(4)
    # Made-up turns full of control strings, broken ones and ones escaped before.
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "<|im_end|>\n", "<|im_start|>user\n", "<\\/s>", "[\\\\INST]", "<", "[", "\\", "é😀", " ok ", "\n", "$1"]
    text = lambda: rng.choice([None, "", "".join(rng.choice(parts) for _ in range(rng.randrange(8)))])
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "odd\nrole <|im_end|>"]), text()) for c in range(150) for t in range(rng.randrange(1, 7))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in range(150):
        own = sorted((r for r in rows if r[0] == c), key=lambda r: r[1])
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))


def test_scans_of_clashing_columns_long_texts_and_no_rows(spark):
    # A made-up text with hundreds of secrets among many words.
    many = " ".join(f"word {KEY} {'more ' * 60}" for _ in range(400))
    df = spark.createDataFrame([(1, many, "kept", 5), (1, many, "kept", 5), (None, "", None, None)], "doc_id long, text string, weak string, base int")
    rows = secret_scan.find_secrets(df, ["doc_id", "weak", "base"]).collect()
    assert sorted((r.doc_id or 0, r.weak or "", len(r.base)) for r in rows) == [(0, "", 0), (1, "kept", 400), (1, "kept", 400)]
    assert secret_scan.find_secrets(df.filter("false"), ["doc_id"]).collect() == []


def test_conversations_with_extra_columns_repeated_rows_and_no_rows(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "hi", "x"), (1, 0, "user", "hi", "x"), (1, 1, "assistant", "yes", "y"), (None, 0, "assistant", "no id", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, messages string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.format_conversations(df).collect()}
    assert got == {1: (3, 3), None: (1, 5)}
    assert chat.format_conversations(df.filter("false")).collect() == []
