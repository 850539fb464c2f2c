"""From raw documents to packed token sequences, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm import packing, repeated_spans, secret_scan, shingle_join, toxicity
from seqframe.llm.paths import stored, tokenizer_file
from seqframe.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half.  The labels below ``folder`` teach the score.

    Null and empty texts hold nothing toxic and stay, and so do repeated rows.
    """
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, COLUMNS).filter(F.col("score") < 0.5).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares four fifths of its five-word shingles.

    Rows without an id cannot be compared and all stay; of rows that share an id and a text one stays.
    Different texts under one id are different documents.
    """
    named = docs.filter(F.col("doc_id").isNotNull()).withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = shingle_join.similar_documents(named, words=5, percent=80, doc_id="_row").select("_row", "component_id").distinct()
    first = named.select("doc_id", "_row").join(classes, "_row").groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    one = named.join(first.select("first.*"), ["doc_id", "_row"], "left_semi").dropDuplicates(["doc_id", "_row"])
    return one.select(*COLUMNS).unionByName(docs.filter(F.col("doc_id").isNull()).select(*COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without passages of 20 words or more that occur earlier; untouched ones keep their layout."""
    cut = repeated_spans.remove_repeated_spans(docs, COLUMNS)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _with_text(cut, text)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated rows too, with a mark in place of every secret; null and empty texts stay as they are."""
    found = secret_scan.find_secrets(docs, COLUMNS)
    return _with_text(found, secret_scan.redact(F.col("text"), F.col("spans")))


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token sequences of one length, with their ids.

    A null or empty text has only its end mark; repeated rows are packed one by one.
    """
    return packing.pack(docs, tokenizer_file(packing.TOKENIZER_FILE), ["doc_id"])


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
