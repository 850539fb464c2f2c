"""Gene-pair rules, tree ensemble and consensus on hand-worked cases."""

from __future__ import annotations

import pytest

from seqframe.operators import classify as C

EXPR = "sample_id string, symbol string, gene_id string, tpm double"
RULES = "model string, rule_no int, gene_a string, gene_b string, weight double"
NODES = ("tree int, node int, gene_a string, gene_b string, if_false int, if_true int, "
         "probabilities array<double>")


def test_symbols_from_gene_ids(spark):
    rows = [("/r/S1.genes.results", g, "t", 1.0, 1.0, 1.0, float(i), 1.0)
            for i, g in enumerate(["E1_HLA-A", "E2_Y_RNA", "E3", "E0_Y"])]
    df = spark.createDataFrame(rows, "file_path string, gene_id string, transcript_ids string, length double, "
                                     "effective_length double, expected_count double, tpm double, fpkm double")
    out = {r.symbol: (r.gene_id, r.tpm) for r in C.expression_by_symbol(df).collect()}
    # E0_Y sorts before E2_Y_RNA, so it wins the repeated symbol Y.
    assert out == {"HLA_A": ("E1_HLA-A", 0.0), "Y": ("E0_Y", 3.0)}


def test_rule_score_and_grade_example(spark):
    expr = spark.createDataFrame([("s", g, g, v) for g, v in [("A", 5.0), ("B", 3.0), ("C", 3.0)]], EXPR)
    rules = spark.createDataFrame(
        [("Grade", 1, "A", "B", 2.0), ("Grade", 2, "B", "C", 1.0), ("Grade", 3, "C", "A", 1.0), ("Grade", 4, "A", "D", 4.0)],
        RULES,
    )
    scores = {r.model: r.score for r in C.rule_scores(expr, rules).collect()}
    assert scores["Grade"] == pytest.approx(0.5)
    assert scores["Uro"] is None
    grade = C.grade_calls(C.rule_scores(expr, rules)).first()
    assert grade.grade == "ej grad 3"
    usable = {r.model: (r.rules, r.usable, r.usable_weight) for r in C.usable_rules(expr, rules).collect()}
    assert usable["Grade"] == (4, 3, 4.0)


def test_scores_survive_increasing_transform(spark):
    base = [("A", 5.0), ("B", 3.0), ("C", 3.5), ("D", 0.1)]
    rules = spark.createDataFrame(
        [(m, i, a, b, 1.0 + i) for m in C.ALL_MODELS for i, (a, b) in enumerate([("A", "B"), ("C", "D"), ("D", "B")])],
        RULES,
    )

    def scores(f):
        expr = spark.createDataFrame([("s", g, g, f(v)) for g, v in base], EXPR)
        return sorted((r.model, r.score) for r in C.rule_scores(expr, rules).collect())

    assert scores(lambda v: v) == scores(lambda v: v ** 3 + 7)


def test_rule_calls_ties_go_to_earlier_model(spark):
    scores = spark.createDataFrame(
        [("s", m, v) for m, v in [("Uro", 0.6), ("GU", 0.6), ("Basal", None), ("Mes", 0.1), ("ScNE", 0.2),
                                  ("UroA", 0.3), ("UroB", 0.3), ("UroC", 0.1), ("Grade", 0.9)]],
        "sample_id string, model string, score double",
    )
    call = C.rule_calls(scores).first()
    assert (call.main_class, call.subtype) == ("Uro", "UroA")
    table = {r.model: (r.level, r.rank, r.is_max) for r in C.score_table(scores, C.rule_calls(scores)).collect()}
    assert table["Uro"] == ("main", 1, True)
    assert table["Basal"] == ("main", 5, False)
    assert table["UroA"] == ("sub", 1, True)


def test_forest_call_picks_class_not_summed_main(spark):
    probs = spark.createDataFrame(
        [("s", c, p) for c, p in zip(C.FOREST_CLASSES, [0.4, 0.0, 0.0, 0.0, 0.3, 0.3, 0.0])],
        "sample_id string, class string, probability double",
    )
    call = C.forest_calls(probs).first()
    assert (call.main_class, call.subtype) == ("Basal", "Basal")


def _tree(spark):
    # One tree: node 1 splits on A > B; node 2 (false) and node 3 (true) are leaves.
    leaf_false = [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    leaf_true = [0.0, 0.0, 0.0, 0.0, 0.75, 0.25, 0.0]
    return spark.createDataFrame(
        [(1, 1, "A", "B", 2, 3, None), (1, 2, None, None, None, None, leaf_false), (1, 3, None, None, None, None, leaf_true)],
        NODES,
    )


def test_forest_walk_and_missing_genes(spark):
    expr = spark.createDataFrame(
        [("s1", "A", "A", 5.0), ("s1", "B", "B", 1.0), ("s2", "A", "A", 1.0), ("s2", "B", "B", 1.0), ("s3", "A", "A", 1.0)],
        EXPR,
    )
    out = {(r.sample_id, r["class"]): (r.probability, tuple(r.missing_genes)) for r in C.forest_scores(expr, _tree(spark)).collect()}
    assert out[("s1", "UroA")] == (0.75, ())
    # A tie goes to if_false.
    assert out[("s2", "Basal")] == (1.0, ())
    assert out[("s3", "Basal")] == (None, ("B",))
    calls = {r.sample_id: (r.main_class, r.subtype) for r in C.forest_calls(C.forest_scores(expr, _tree(spark))).collect()}
    assert calls == {"s1": ("Uro", "UroA"), "s2": ("Basal", "Basal"), "s3": (None, None)}


def test_consensus_disagreeing_subtype(spark):
    forest = spark.createDataFrame([("s", "Uro", "UroA"), ("n", None, None)], "sample_id string, main_class string, subtype string")
    rules = spark.createDataFrame([("s", "Uro", "UroB"), ("n", "GU", "GU")], "sample_id string, main_class string, subtype string")
    grades = spark.createDataFrame([("s", 0.7, "grad 3"), ("n", 0.1, "ej grad 3")], "sample_id string, score double, grade string")
    out = {r.sample_id: r for r in C.consensus(forest, rules, grades).collect()}
    s = out["s"]
    assert (s.main_subtype, s.subtype, s.detail_main, s.detail_sub, s.grade) == (
        "Urotel-lik", "Ej Bedömbar:", "Urotel-lik", "Ej Bedömbar:Urotel-lik A|Urotel-lik B", "grad 3")
    n = out["n"]
    assert (n.main_subtype, n.subtype, n.detail_main) == ("Ej Bedömbar:", "Ej Bedömbar:", "Ej Bedömbar:|Genomiskt Instabil")


def test_leaf_masks_find_the_leaf_a_walk_reaches(spark):
    """Random trees, a tree of one leaf, and more leaves than a number has bits."""
    import random

    rng, rows, trees = random.Random(4), [], {}
    genes = [f"G{i}" for i in range(8)]
    for tree in range(6):
        open_nodes, number, nodes = [1], 1, {}
        while open_nodes:
            node = open_nodes.pop(rng.randrange(len(open_nodes)))
            if tree == 0 or number > 200 or number > 3 * tree * tree and rng.random() < 0.2:
                nodes[node] = [round(rng.random(), 3) for _ in C.FOREST_CLASSES]
                rows.append((tree, node, None, None, None, None, nodes[node]))
            else:
                a, b = rng.sample(genes, 2)
                nodes[node] = (a, b, number + 1, number + 2)
                rows.append((tree, node, a, b, number + 1, number + 2, None))
                open_nodes += [number + 1, number + 2]
                number += 2
        trees[tree] = nodes
    table = spark.createDataFrame(rows, "tree int, node int, gene_a string, gene_b string, if_false int, if_true int, probabilities array<double>")
    tpm = {(f"S{s}", g): float(rng.randrange(9)) for s in range(12) for g in genes}
    expression = spark.createDataFrame([(s, g, v) for (s, g), v in tpm.items()], "sample_id string, symbol string, tpm double")
    found = {(r.sample_id, r["class"]): r.probability for r in C.forest_scores(expression, table).collect()}
    for s in range(12):
        reached = []
        for nodes in trees.values():
            node = nodes[1]
            while isinstance(node, tuple):
                node = nodes[node[3] if tpm[f"S{s}", node[0]] > tpm[f"S{s}", node[1]] else node[2]]
            reached.append(node)
        for i, name in enumerate(C.FOREST_CLASSES):
            assert found[f"S{s}", name] == pytest.approx(sum(p[i] for p in reached) / len(reached))
