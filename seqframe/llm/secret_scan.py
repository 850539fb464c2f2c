"""Secrets in texts: credentials that show by themselves, and weaker parts that only count together.

Everything runs as column expressions and joins.  Assigned passwords and
tokens, access key ids and long hexadecimal strings are reported wherever they
stand.  A 40-character mixed string or an endpoint address is weak evidence:
it is reported only when a complementary part of the same credential, weak or
not, stands within SCOPE code points, which an interval join over scope-sized
bins finds.  A mixed string inside an address is mostly a piece of its path, so
it and an address do not support each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.paths import stored
from seqframe.sources.tables import read_table

SCOPE = 400
#: kind: pattern, group whose length counts, least length.  Listed in the order of equal starts.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0, 20),
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
WEAK = {
    "secret": (r"(?<![A-Za-z0-9/+=])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40),
    "endpoint": (r"""https?://[^\s"'<>]++""", 0, 8),
}
#: The part of a credential that each kind is.
PART = {"assign": "secret", "access": "identifier", "hex": "secret", "secret": "secret", "endpoint": "endpoint"}
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost non-overlapping matches as spans in code points, end exclusive.

    The text between matches and the matches themselves, laid end to end, give the positions.
    """
    gaps = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
        F.transform(gaps, F.length).alias("gap"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state, match):
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(match["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = F.coalesce(match["value"] >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    listed = F.aggregate(found, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(SPANS))


def find_secrets(df: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans`` (arrays of start, rank, kind, end) to the kept columns.

    ``base`` has the strong kinds, ``spans`` also the weak parts that a
    complement supports.  Both are sorted by start, then kind.  A null text
    counts as empty and has none.  Repeated rows give repeated results, and
    kept columns called ``base`` or ``spans`` give way to the new ones.
    """
    keep = [c for c in keep if c.lower() not in ("base", "spans")]
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = lambda patterns, first: F.array_sort(F.concat(*[spans(whole, k, first + i, *p) for i, (k, p) in enumerate(patterns.items())]))
    scanned = stored(
        df.select(
            *[df[c].alias(c) for c in keep],
            F.struct(df[doc_id], F.xxhash64(whole), F.length(whole)).cast("struct<id:string,hash:bigint,size:int>").alias("_row"),
            kinds(STRONG, 0).alias("base"), kinds(WEAK, len(STRONG)).alias("_weak"),
        ),
        "secrets",
    )
    row = F.concat_ws(":", "_row.id", "_row.hash", "_row.size")
    part = F.create_map(*[F.lit(x) for pair in PART.items() for x in pair])
    some = scanned.filter(F.size("_weak") > 0).select(row.alias("_key"), "base", "_weak").dropDuplicates(["_key"])
    addresses = F.filter("_weak", lambda s: s["kind"] == "endpoint")
    inside = lambda s: (s["kind"] != "endpoint") & F.exists(addresses, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    weak = some.select("_key", F.inline(F.transform("_weak", lambda s: F.struct(s.alias("span"), (~inside(s)).alias("free")))))
    strong = some.select("_key", F.explode("base").alias("other"), F.lit(True).alias("strong"))
    support = (
        strong.unionByName(weak.filter("free").select("_key", F.col("span").alias("other"), F.lit(False).alias("strong")))
        .withColumn("near", F.floor(F.col("other.start") / SCOPE))
        .withColumn("bin", F.explode(F.array(F.col("near") - 1, F.col("near"), F.col("near") + 1)))
        .withColumnRenamed("_key", "_other")
    )
    weak = weak.withColumn("bin", F.floor(F.col("span.start") / SCOPE))
    linked = weak.join(
        support,
        (weak["_key"] == support["_other"]) & (weak["bin"] == support["bin"]) & (weak["free"] | support["strong"])
        & (F.abs(weak["span.start"] - support["other.start"]) <= SCOPE) & (part[weak["span.kind"]] != part[support["other.kind"]]),
        "left_semi",
    )
    added = linked.groupBy("_key").agg(F.collect_list("span").alias("_added"))
    all_spans = F.array_sort(F.concat("base", F.coalesce("_added", F.array().cast(SPANS))))
    return scanned.withColumn("_key", row).join(added, "_key", "left").select(*keep, "base", all_spans.alias("spans"))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state, span):
        fresh = span["start"] >= state["at"]
        piece = F.when(fresh, F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], piece).alias("done"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, step, rest)).otherwise(text)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in STRONG], F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
