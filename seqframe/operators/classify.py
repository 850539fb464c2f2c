"""Gene-pair subtype classification: rule models, tree ensemble, consensus.

A rule or a split compares the TPM of two genes within one sample, so the
result of a sample never depends on other samples and any strictly
increasing transform of its TPM leaves every call unchanged.  Models are
small tables; they are broadcast behind a size check.  Expression is cut
to the model genes with a semi join before any shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.functions.common import at
from seqframe.operators.common import cohort_grid, ordered_values

# Rule models in tie-breaking order, by level.
MAIN_MODELS = ("Uro", "GU", "Basal", "Mes", "ScNE")
SUB_MODELS = ("UroA", "UroB", "UroC")
GRADE_MODEL = "Grade"
ALL_MODELS = MAIN_MODELS + SUB_MODELS + (GRADE_MODEL,)

# Classes of the tree ensemble, in the order of each leaf's probabilities.
FOREST_CLASSES = ("Basal", "GU", "Mes", "ScNE", "UroA", "UroB", "UroC")

# Display labels of the class codes.
CLASS_LABELS = {
    "Uro": "Urotel-lik",
    "UroA": "Urotel-lik A",
    "UroB": "Urotel-lik B",
    "UroC": "Urotel-lik C",
    "GU": "Genomiskt Instabil",
    "Basal": "Basal/Skivepitel-lik",
    "Mes": "Mesenkymal-lik",
    "ScNE": "Neuroendokrin-lik",
}
GRADE_HIGH = "grad 3"
GRADE_LOW = "ej grad 3"
NOT_ASSESSABLE = "Ej Bedömbar:"
GRADE_THRESHOLD = 0.5
SCORE_DECIMALS = 12


def class_label(code: Column) -> Column:
    """Display label of a class code; null for null or unknown codes."""
    mapping = F.create_map(*[F.lit(x) for kv in CLASS_LABELS.items() for x in kv])
    return F.try_element_at(mapping, code)


def expression_by_symbol(gene_results: DataFrame) -> DataFrame:
    """TPM per sample and gene symbol from per-sample gene abundance files.

    The symbol is the second ``_`` token of the gene id with ``-`` turned
    into ``_``; ids without ``_`` give no row.  When a symbol repeats within
    a file, the row first in ascending gene id order wins.
    """
    rows = gene_results.dropDuplicates(["file_path", "gene_id"]).select(
        paths.sample_from_gene_results(F.col("file_path")).alias("sample_id"),
        "gene_id",
        F.translate(at(F.split("gene_id", "_"), 2), "-", "_").alias("symbol"),
        "tpm",
    )
    rows = rows.filter(F.col("gene_id").contains("_") & F.col("sample_id").isNotNull())
    return rows.groupBy("sample_id", "symbol").agg(
        F.min("gene_id").alias("gene_id"),
        F.min_by("tpm", "gene_id").alias("tpm"),
    )


def expression_samples(expression: DataFrame) -> DataFrame:
    return expression.select("sample_id").distinct()


def _pair_values(expression: DataFrame, pairs: DataFrame) -> DataFrame:
    """TPM of gene_a and gene_b for each sample and pair where both are present."""
    genes = pairs.select(F.col("gene_a").alias("symbol")).union(pairs.select(F.col("gene_b").alias("symbol"))).distinct()
    expr = expression.join(genes, "symbol", "left_semi").select("sample_id", "symbol", "tpm")
    a = expr.select("sample_id", F.col("symbol").alias("gene_a"), F.col("tpm").alias("tpm_a"))
    b = expr.select("sample_id", F.col("symbol").alias("gene_b"), F.col("tpm").alias("tpm_b"))
    with_a = a.join(pairs, "gene_a")
    return with_a.join(b, ["sample_id", "gene_b"])


def clean_rules(rules: DataFrame) -> DataFrame:
    return rules.dropDuplicates(["model", "rule_no"])


def usable_rules(expression: DataFrame, rules: DataFrame) -> DataFrame:
    """Per sample and model: rules, usable rules (both genes present) and their weight."""
    rules = clean_rules(rules)
    totals = rules.groupBy("model").agg(F.count("*").cast("int").alias("rules"))
    usable = (
        _pair_values(expression, rules.select("model", "rule_no", "gene_a", "gene_b", "weight"))
        .groupBy("sample_id", "model")
        .agg(F.count("*").cast("int").alias("usable"), F.sum("weight").alias("usable_weight"))
    )
    grid = cohort_grid(expression_samples(expression), totals)
    return grid.join(usable, ["sample_id", "model"], "left").select(
        "sample_id", "model", "rules",
        F.coalesce("usable", F.lit(0)).cast("int").alias("usable"),
        F.coalesce("usable_weight", F.lit(0.0)).alias("usable_weight"),
    )


def rule_scores(expression: DataFrame, rules: DataFrame) -> DataFrame:
    """Weight of true usable rules over weight of usable rules, per sample and model.

    0 when no usable rule holds; null when the model has no usable rule.
    """
    rules = clean_rules(rules)
    hits = (
        _pair_values(expression, rules.select("model", "rule_no", "gene_a", "gene_b", "weight"))
        .groupBy("sample_id", "model")
        .agg(
            F.sum(F.when(F.col("tpm_a") > F.col("tpm_b"), F.col("weight")).otherwise(0.0)).alias("_true"),
            F.sum("weight").alias("_all"),
        )
    )
    grid = cohort_grid(expression_samples(expression), ordered_values(ALL_MODELS, "model", "model_order"))
    score = F.when(F.col("_all").isNotNull() & (F.col("_all") != 0), F.col("_true") / F.col("_all"))
    return grid.join(hits, ["sample_id", "model"], "left").select("sample_id", "model", score.alias("score"))


def _argmax(candidates: tuple[str, ...], value: str, name: str) -> Column:
    """Best candidate by value (rounded), ties to the earlier candidate, nulls skipped."""
    order = F.create_map(*[x for i, c in enumerate(candidates) for x in (F.lit(c), F.lit(i))])
    best = F.min(
        F.when(
            F.col(name).isin(*candidates) & F.col(value).isNotNull() & ~F.isnan(F.col(value)),
            F.struct(
                (-F.round(F.col(value), SCORE_DECIMALS)).alias("neg"),
                F.try_element_at(order, F.col(name)).alias("rank"),
                F.col(name).alias("name"),
            ),
        )
    )
    return best.getField("name")


def rule_calls(scores: DataFrame) -> DataFrame:
    """Main class by the five main models; for Uro, the best subclass."""
    calls = scores.groupBy("sample_id").agg(
        _argmax(MAIN_MODELS, "score", "model").alias("main_class"),
        _argmax(SUB_MODELS, "score", "model").alias("_sub"),
    )
    subtype = F.when(F.col("main_class") == "Uro", F.col("_sub")).otherwise(F.col("main_class"))
    return calls.select("sample_id", "main_class", subtype.alias("subtype"))


def grade_calls(scores: DataFrame) -> DataFrame:
    """Molecular grade from the grade model: strictly above 0.5 is grade 3."""
    grade = scores.filter(F.col("model") == GRADE_MODEL)
    label = (
        F.when(F.col("score").isNull() | F.isnan("score"), F.lit(None).cast("string"))
        .when(F.col("score") > GRADE_THRESHOLD, GRADE_HIGH)
        .otherwise(GRADE_LOW)
    )
    return grade.select("sample_id", "score", label.alias("grade"))


def score_table(scores: DataFrame, calls: DataFrame) -> DataFrame:
    """Scores in display order per level, best of each level marked.

    Subclass rows appear only for samples whose rule call is Uro.
    """
    levels = ordered_values(ALL_MODELS, "model", "model_order").withColumn(
        "level",
        F.when(F.col("model").isin(*MAIN_MODELS), "main").when(F.col("model").isin(*SUB_MODELS), "sub").otherwise("grade"),
    )
    rows = scores.join(F.broadcast(levels), "model").join(calls.select("sample_id", "main_class"), "sample_id", "left")
    rows = rows.filter((F.col("level") != "sub") | (F.col("main_class") == "Uro"))
    w = Window.partitionBy("sample_id", "level").orderBy(F.col("score").desc_nulls_last(), F.col("model_order"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "sample_id", "level", "model", "score", "rank",
        ((F.col("rank") == 1) & F.col("score").isNotNull()).alias("is_max"),
    )


def forest_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct gene pairs tested by split nodes."""
    return nodes.filter(F.col("gene_a").isNotNull()).select("gene_a", "gene_b").distinct()


def pair_features(expression: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per sample and split pair: tpm(gene_a) > tpm(gene_b); null when a gene is absent."""
    pairs = forest_pairs(nodes.dropDuplicates(["tree", "node"]))
    present = _pair_values(expression, pairs).select(
        "sample_id", "gene_a", "gene_b", (F.col("tpm_a") > F.col("tpm_b")).alias("value")
    )
    grid = cohort_grid(expression_samples(expression), pairs)
    return grid.join(present, ["sample_id", "gene_a", "gene_b"], "left").select(
        "sample_id", "gene_a", "gene_b", "value"
    )


#: Leaves of a tree whose bits share a number.
WORD_LEAVES = 62
ALL_LEAVES = 2**WORD_LEAVES - 1
_MASKS = "tree int, gene_a string, gene_b string, word int, if_false bigint, if_true bigint, probabilities array<double>"


def leaf_masks(nodes: pd.DataFrame) -> pd.DataFrame:
    """For each split of one tree, the bits of the leaves that either outcome leaves possible.

    Leaves have rows without genes: their own bit is in ``if_true``.  Bits are
    dealt to numbers (``word``) of WORD_LEAVES bits; a split has a row for each
    number in which it rules out a leaf.  A child that does not exist counts as a
    leaf without probabilities.
    """
    tree = nodes["tree"].iloc[0]
    known = {row.node: row for row in nodes.itertuples(index=False)}
    ruled_out: dict[tuple[int, int], list[int]] = {}
    rows, count, todo = [], 0, [(1, ())] if 1 in known else []
    while todo:
        node, path = todo.pop()
        row = known.get(node)
        if row is not None and pd.notna(row.gene_a) and len(path) < len(known):
            todo += [(row.if_false, (*path, (node, 0))), (row.if_true, (*path, (node, 1)))]
            continue
        word, bit = count // WORD_LEAVES, 1 << count % WORD_LEAVES
        count += 1
        for split, outcome in path:
            ruled_out.setdefault((split, word), [0, 0])[1 - outcome] |= bit
        if row is not None:
            rows.append((tree, None, None, word, None, bit, row.probabilities))
    for (split, word), (if_false, if_true) in ruled_out.items():
        row = known[split]
        rows.append((tree, row.gene_a, row.gene_b, word, ALL_LEAVES & ~if_false, ALL_LEAVES & ~if_true, None))
    columns = dict(zip([c.split()[0] for c in _MASKS.split(", ")], zip(*rows) if rows else [()] * 7))
    # Bits do not survive as doubles, which missing values would make of them.
    return pd.DataFrame(columns | {c: pd.array(columns[c], dtype="Int64") for c in ("if_false", "if_true")})


def forest_scores(expression: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per sample and class: mean over trees of the reached leaf's probability.

    No tree is walked.  Each outcome of a split rules out the leaves on its
    other side, so the bits of the leaves that all outcomes leave, combined with
    ``bit_and``, show the leaf that a sample reaches.  Only these bits are shuffled.
    Genes of split nodes are read as expression symbols are, with ``-``
    turned into ``_``.
    """
    nodes = nodes.dropDuplicates(["tree", "node"]).withColumns(
        {gene: F.replace(gene, F.lit("-"), F.lit("_")) for gene in ("gene_a", "gene_b")}
    )
    split_genes = (
        nodes.filter(F.col("gene_a").isNotNull())
        .select(F.explode(F.array("gene_a", "gene_b")).alias("symbol"))
        .distinct()
    )
    samples = expression_samples(expression)
    present = expression.select("sample_id", "symbol").join(split_genes, "symbol", "left_semi")
    missing = (
        cohort_grid(samples, split_genes)
        .join(present, ["sample_id", "symbol"], "left_anti")
        .groupBy("sample_id")
        .agg(F.array_sort(F.collect_set("symbol")).alias("missing_genes"))
    )
    features = pair_features(expression, nodes)
    masks = nodes.groupBy("tree").applyInPandas(leaf_masks, _MASKS)
    leaves = masks.filter(F.col("gene_a").isNull()).select("tree", "word", F.col("if_true").alias("left"), "probabilities")
    outcome = F.when(F.coalesce("value", F.lit(False)), F.col("if_true")).otherwise(F.col("if_false")).alias("mask")
    met = features.join(masks.filter(F.col("gene_a").isNotNull()), ["gene_a", "gene_b"]).select("sample_id", "tree", "word", outcome)
    # A tree that is a single leaf has no split, but its leaf is reached all the same.
    every = cohort_grid(samples, leaves.groupBy("tree", "word").agg(F.bit_or("left").alias("mask"))).select("sample_id", "tree", "word", "mask")
    reached = met.unionByName(every).groupBy("sample_id", "tree", "word").agg(F.bit_and("mask").alias("left"))
    probs = reached.join(leaves, ["tree", "word", "left"]).select("sample_id", F.posexplode("probabilities").alias("class_idx", "p"))
    # Every (sample, tree) reaches one leaf, so the mean over rows is the mean over trees.
    mean = probs.groupBy("sample_id", "class_idx").agg(F.avg("p").alias("probability"))
    classes = ordered_values(FOREST_CLASSES, "class", "class_idx")
    grid = cohort_grid(samples, classes)
    out = grid.join(mean, ["sample_id", "class_idx"], "left").join(missing, "sample_id", "left")
    has_missing = F.coalesce(F.size("missing_genes"), F.lit(0)) > 0
    return out.select(
        "sample_id",
        "class",
        F.when(has_missing, F.lit(None).cast("double")).otherwise(F.col("probability")).alias("probability"),
        F.coalesce("missing_genes", F.array().cast("array<string>")).alias("missing_genes"),
    )


def forest_calls(scores: DataFrame) -> DataFrame:
    """Best forest class (ties in class order) and its main class (UroA-C become Uro)."""
    calls = scores.groupBy("sample_id").agg(_argmax(FOREST_CLASSES, "probability", "class").alias("subtype"))
    main = F.when(F.col("subtype").isin(*SUB_MODELS), F.lit("Uro")).otherwise(F.col("subtype"))
    return calls.select("sample_id", main.alias("main_class"), "subtype")


def consensus(forest: DataFrame, rules: DataFrame, grades: DataFrame) -> DataFrame:
    """Main subtype and subtype accepted only where forest and rules agree; rules' grade."""
    f = forest.select("sample_id", F.col("main_class").alias("f_main"), F.col("subtype").alias("f_sub"))
    r = rules.select("sample_id", F.col("main_class").alias("r_main"), F.col("subtype").alias("r_sub"))
    g = grades.select("sample_id", "grade")
    both = f.join(r, "sample_id", "full").join(g, "sample_id", "left")
    no_call = F.col("f_main").isNull() | F.col("r_main").isNull()

    def agreed(fc: str, rc: str) -> Column:
        return F.when(F.col(fc) == F.col(rc), class_label(F.col(fc)))

    def detail(fc: str, rc: str) -> Column:
        return F.coalesce(
            agreed(fc, rc),
            F.concat(
                F.lit(NOT_ASSESSABLE),
                F.coalesce(class_label(F.col(fc)), F.lit("")),
                F.lit("|"),
                F.coalesce(class_label(F.col(rc)), F.lit("")),
            ),
        )

    main = F.when(no_call, NOT_ASSESSABLE).otherwise(F.coalesce(agreed("f_main", "r_main"), F.lit(NOT_ASSESSABLE)))
    sub = F.when(no_call, NOT_ASSESSABLE).otherwise(F.coalesce(agreed("f_sub", "r_sub"), F.lit(NOT_ASSESSABLE)))
    return both.select(
        "sample_id",
        main.alias("main_subtype"),
        sub.alias("subtype"),
        detail("f_main", "r_main").alias("detail_main"),
        detail("f_sub", "r_sub").alias("detail_sub"),
        "grade",
    )


def classify(expression: DataFrame, rules: DataFrame, nodes: DataFrame) -> DataFrame:
    """Consensus calls of both models for every sample of ``expression``."""
    scores = rule_scores(expression, rules)
    return consensus(forest_calls(forest_scores(expression, nodes)), rule_calls(scores), grade_calls(scores))
