"""Subtype classification queries over a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqframe.operators import classify as C
from seqframe.operators import markers
from seqframe.sources.tables import read_table


def _expression(spark: SparkSession, root: str) -> DataFrame:
    return C.expression_by_symbol(read_table(spark, root, "gene_results"))


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pair_rules")


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forest_nodes")


def expression_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """TPM per sample and gene symbol."""
    return _expression(spark, root).select("sample_id", "symbol", "gene_id", "tpm")


def usable_rules(spark: SparkSession, root: str) -> DataFrame:
    """Usable rules per sample and rule model."""
    return C.usable_rules(_expression(spark, root), _rules(spark, root))


def rule_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rule-model scores per sample."""
    return C.rule_scores(_expression(spark, root), _rules(spark, root))


def rule_calls(spark: SparkSession, root: str) -> DataFrame:
    """Main class and subclass from the rule models."""
    return C.rule_calls(rule_scores(spark, root))


def grade_calls(spark: SparkSession, root: str) -> DataFrame:
    """Molecular grade from the grade rule model."""
    return C.grade_calls(rule_scores(spark, root))


def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Rule scores ranked within each level."""
    scores = rule_scores(spark, root)
    return C.score_table(scores, C.rule_calls(scores))


def pair_features(spark: SparkSession, root: str) -> DataFrame:
    """Split-pair outcomes of the tree ensemble per sample."""
    return C.pair_features(_expression(spark, root), _nodes(spark, root))


def forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Tree-ensemble class probabilities per sample."""
    return C.forest_scores(_expression(spark, root), _nodes(spark, root))


def forest_calls(spark: SparkSession, root: str) -> DataFrame:
    """Tree-ensemble best class and main class per sample."""
    return C.forest_calls(forest_scores(spark, root))


def consensus_calls(spark: SparkSession, root: str) -> DataFrame:
    """Consensus of the two models, with the rules' grade and display labels."""
    return C.classify(_expression(spark, root), _rules(spark, root), _nodes(spark, root))


def subtype_marker_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes whose expression sets each called class apart from all other samples."""
    return markers.marker_genes(markers.gene_tpm(read_table(spark, root, "gene_results")), rule_calls(spark, root))


# Reference SQL (DuckDB, raw tables as views) for the classifier's plain parts.
_EXPRESSION = r"""
WITH g AS (SELECT DISTINCT ON (file_path, gene_id) * FROM gene_results),
s AS (SELECT regexp_extract(file_path, '([^/]*)\.genes\.results$', 1) AS sample_id, gene_id,
             replace(split_part(gene_id, '_', 2), '-', '_') AS symbol, tpm
      FROM g WHERE strpos(gene_id, '_') > 0),
e AS (SELECT sample_id, symbol, min(gene_id) AS gene_id, arg_min(tpm, gene_id) AS tpm FROM s GROUP BY 1, 2)"""

EXPRESSION_BY_SYMBOL_SQL = _EXPRESSION + "\nSELECT sample_id, symbol, gene_id, tpm FROM e"

_RULE_PAIRS = _EXPRESSION + r""",
r AS (SELECT DISTINCT ON (model, rule_no) * FROM pair_rules),
u AS (SELECT a.sample_id, r.model, r.weight, a.tpm > b.tpm AS hit
      FROM r JOIN e a ON a.symbol = r.gene_a JOIN e b ON b.symbol = r.gene_b AND b.sample_id = a.sample_id),
samples AS (SELECT DISTINCT sample_id FROM e)"""

USABLE_RULES_SQL = _RULE_PAIRS + r""",
t AS (SELECT model, CAST(count(*) AS INTEGER) AS rules FROM r GROUP BY 1)
SELECT s.sample_id, t.model, t.rules, CAST(count(u.weight) AS INTEGER) AS usable, coalesce(sum(u.weight), 0) AS usable_weight
FROM samples s CROSS JOIN t LEFT JOIN u ON u.sample_id = s.sample_id AND u.model = t.model
GROUP BY 1, 2, 3
"""

RULE_SCORES_SQL = _RULE_PAIRS + r""",
m AS (SELECT * FROM (VALUES ('Uro'), ('GU'), ('Basal'), ('Mes'), ('ScNE'), ('UroA'), ('UroB'), ('UroC'), ('Grade')) t(model))
SELECT s.sample_id, m.model,
       CASE WHEN coalesce(sum(u.weight), 0) = 0 THEN NULL
            ELSE sum(CASE WHEN u.hit THEN u.weight ELSE 0 END) / sum(u.weight) END AS score
FROM samples s CROSS JOIN m LEFT JOIN u ON u.sample_id = s.sample_id AND u.model = m.model
GROUP BY 1, 2
"""

GRADE_CALLS_SQL = "WITH sc AS (" + RULE_SCORES_SQL + r""")
SELECT sample_id, score, CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 'grad 3' ELSE 'ej grad 3' END AS grade
FROM sc WHERE model = 'Grade'
"""

_LEVELS = r"""o AS (SELECT * FROM (VALUES ('Uro', 0, 'main'), ('GU', 1, 'main'), ('Basal', 2, 'main'), ('Mes', 3, 'main'),
        ('ScNE', 4, 'main'), ('UroA', 5, 'sub'), ('UroB', 6, 'sub'), ('UroC', 7, 'sub'), ('Grade', 8, 'grade'))
        t(model, ord, level))"""

RULE_CALLS_SQL = "WITH sc AS (" + RULE_SCORES_SQL + "),\n" + _LEVELS + r""",
j AS (SELECT sc.sample_id, sc.model, o.level,
             row_number() OVER (PARTITION BY sc.sample_id, o.level ORDER BY round(sc.score, 12) DESC, o.ord) AS rn
      FROM sc JOIN o USING (model) WHERE sc.score IS NOT NULL AND o.level <> 'grade'),
b AS (SELECT s.sample_id, max(j.model) FILTER (WHERE j.level = 'main' AND j.rn = 1) AS main_class,
             max(j.model) FILTER (WHERE j.level = 'sub' AND j.rn = 1) AS sub
      FROM (SELECT DISTINCT sample_id FROM sc) s LEFT JOIN j USING (sample_id) GROUP BY 1)
SELECT sample_id, main_class, CASE WHEN main_class = 'Uro' THEN sub ELSE main_class END AS subtype FROM b
"""

SCORE_TABLE_SQL = "WITH calls AS (" + RULE_CALLS_SQL + "), sc AS (" + RULE_SCORES_SQL + "),\n" + _LEVELS + r""",
rows AS (SELECT sc.sample_id, o.level, sc.model, sc.score, o.ord FROM sc JOIN o USING (model)
         JOIN calls USING (sample_id) WHERE o.level <> 'sub' OR calls.main_class = 'Uro'),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sample_id, level ORDER BY score DESC NULLS LAST, ord) AS INTEGER) AS rank
      FROM rows)
SELECT sample_id, level, model, score, rank, rank = 1 AND score IS NOT NULL AS is_max FROM r
"""

PAIR_FEATURES_SQL = _EXPRESSION + r""",
n AS (SELECT DISTINCT ON (tree, node) * FROM forest_nodes),
p AS (SELECT DISTINCT gene_a, gene_b FROM n WHERE gene_a IS NOT NULL),
samples AS (SELECT DISTINCT sample_id FROM e)
SELECT s.sample_id, p.gene_a, p.gene_b, a.tpm > b.tpm AS value
FROM samples s CROSS JOIN p
LEFT JOIN e a ON a.sample_id = s.sample_id AND a.symbol = p.gene_a
LEFT JOIN e b ON b.sample_id = s.sample_id AND b.symbol = p.gene_b
"""

# Each tree walked per sample with a recursive query, the plain way.
FOREST_SCORES_SQL = "WITH RECURSIVE " + _EXPRESSION.strip()[len("WITH "):] + r""",
n AS (SELECT DISTINCT ON (tree, node) * REPLACE (replace(gene_a, '-', '_') AS gene_a, replace(gene_b, '-', '_') AS gene_b)
      FROM forest_nodes),
samples AS (SELECT DISTINCT sample_id FROM e),
trees AS (SELECT DISTINCT tree FROM n),
walk AS (SELECT s.sample_id, t.tree, 1 AS node, 0 AS depth FROM samples s CROSS JOIN trees t
         UNION ALL
         SELECT w.sample_id, w.tree, CASE WHEN coalesce(a.tpm > b.tpm, false) THEN n.if_true ELSE n.if_false END, w.depth + 1
         FROM walk w JOIN n ON n.tree = w.tree AND n.node = w.node AND n.gene_a IS NOT NULL
         LEFT JOIN e a ON a.sample_id = w.sample_id AND a.symbol = n.gene_a
         LEFT JOIN e b ON b.sample_id = w.sample_id AND b.symbol = n.gene_b
         WHERE w.depth < 1000),
leaf AS (SELECT w.sample_id, w.tree, n.probabilities FROM walk w JOIN n ON n.tree = w.tree AND n.node = w.node
         WHERE n.gene_a IS NULL),
cls AS (SELECT sample_id, unnest(['Basal', 'GU', 'Mes', 'ScNE', 'UroA', 'UroB', 'UroC']) AS class,
               unnest(probabilities) AS p FROM leaf),
mean AS (SELECT sample_id, class, avg(p) AS probability FROM cls GROUP BY 1, 2),
genes AS (SELECT DISTINCT gene_a AS g FROM n WHERE gene_a IS NOT NULL UNION SELECT DISTINCT gene_b FROM n WHERE gene_a IS NOT NULL),
miss AS (SELECT s.sample_id, list_sort(list(DISTINCT genes.g)) AS missing_genes FROM samples s CROSS JOIN genes
         WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.sample_id = s.sample_id AND e.symbol = genes.g) GROUP BY 1),
grid AS (SELECT * FROM samples CROSS JOIN (SELECT unnest(['Basal', 'GU', 'Mes', 'ScNE', 'UroA', 'UroB', 'UroC']) AS class))
SELECT grid.sample_id, grid.class,
       CASE WHEN len(coalesce(miss.missing_genes, [])) > 0 THEN NULL ELSE mean.probability END AS probability,
       coalesce(miss.missing_genes, CAST([] AS VARCHAR[])) AS missing_genes
FROM grid LEFT JOIN mean USING (sample_id, class) LEFT JOIN miss USING (sample_id)
"""

FOREST_CALLS_SQL = "WITH fs AS (" + FOREST_SCORES_SQL + r"""),
o AS (SELECT * FROM (VALUES ('Basal', 0), ('GU', 1), ('Mes', 2), ('ScNE', 3), ('UroA', 4), ('UroB', 5), ('UroC', 6)) t(class, ord)),
r AS (SELECT fs.sample_id, fs.class,
             row_number() OVER (PARTITION BY fs.sample_id ORDER BY round(fs.probability, 12) DESC, o.ord) AS rn
      FROM fs JOIN o USING (class) WHERE fs.probability IS NOT NULL),
b AS (SELECT s.sample_id, max(r.class) FILTER (WHERE r.rn = 1) AS subtype
      FROM (SELECT DISTINCT sample_id FROM fs) s LEFT JOIN r USING (sample_id) GROUP BY 1)
SELECT sample_id, CASE WHEN subtype IN ('UroA', 'UroB', 'UroC') THEN 'Uro' ELSE subtype END AS main_class, subtype FROM b
"""

CONSENSUS_CALLS_SQL = "WITH fc AS (" + FOREST_CALLS_SQL + "), rc AS (" + RULE_CALLS_SQL + "), gc AS (" + GRADE_CALLS_SQL + r"""),
lab AS (SELECT * FROM (VALUES ('Uro', 'Urotel-lik'), ('UroA', 'Urotel-lik A'), ('UroB', 'Urotel-lik B'),
        ('UroC', 'Urotel-lik C'), ('GU', 'Genomiskt Instabil'), ('Basal', 'Basal/Skivepitel-lik'),
        ('Mes', 'Mesenkymal-lik'), ('ScNE', 'Neuroendokrin-lik')) t(code, label)),
s AS (SELECT sample_id FROM fc UNION SELECT sample_id FROM rc),
j AS (SELECT s.sample_id, fc.main_class AS fm, fc.subtype AS fs, rc.main_class AS rm, rc.subtype AS rs, gc.grade,
             (SELECT label FROM lab WHERE code = fc.main_class) AS lfm, (SELECT label FROM lab WHERE code = fc.subtype) AS lfs,
             (SELECT label FROM lab WHERE code = rc.main_class) AS lrm, (SELECT label FROM lab WHERE code = rc.subtype) AS lrs
      FROM s LEFT JOIN fc USING (sample_id) LEFT JOIN rc USING (sample_id) LEFT JOIN gc USING (sample_id))
SELECT sample_id,
       CASE WHEN fm IS NULL OR rm IS NULL THEN 'Ej Bedömbar:' WHEN fm = rm THEN lfm ELSE 'Ej Bedömbar:' END AS main_subtype,
       CASE WHEN fm IS NULL OR rm IS NULL THEN 'Ej Bedömbar:' WHEN fs = rs THEN lfs ELSE 'Ej Bedömbar:' END AS subtype,
       CASE WHEN fm = rm THEN lfm ELSE 'Ej Bedömbar:' || coalesce(lfm, '') || '|' || coalesce(lrm, '') END AS detail_main,
       CASE WHEN fs = rs THEN lfs ELSE 'Ej Bedömbar:' || coalesce(lfs, '') || '|' || coalesce(lrs, '') END AS detail_sub,
       grade
FROM j
"""
