"""Jaccard join of documents on their sets of word n-grams.

Equal sets are collapsed first.  Then documents that may be similar are
brought together: the hashes of a set are laid out in a ring in sorted order,
and if two sets reach the similarity, the ring of their union has a long run of
shared hashes, so runs of a few neighbouring hashes serve as join keys.  Within
each group that these keys connect, a T-occurrence search finds the links: a
document of n shingles needs T of them in common with a partner, so every
partner is in one of its n - T + 1 shortest inverted lists.  Those are merged,
and the long lists are only probed for the candidates found.

A large group is mostly one text with small changes.  Its members first meet
the one document they share most keys with, which costs one comparison each.
Whoever that connects to the bulk of the group then has to meet the others only.
Many of the others are like nobody: they share a passage with the group, or have
more changes than the similarity allows.  A member of which too few shingles
occur anywhere else in its group has no partner and is left out beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.groups import Forest, in_pairs_of_pieces
from seqframe.llm.paths import stored
from seqframe.llm.word_arrays import lower_ascii, map_text, mix, ngram_hashes, piece_hashes, run_hashes, word_bounds
from seqframe.operators.graph import connected_components
from seqframe.sources.tables import read_table

#: Sets up to this size use a key at every place of the ring, larger ones at KEY_PLACES fixed places.
KEYS_EVERYWHERE = 128
KEY_PLACES = 64
#: Documents compared in one task at a time, times two.
PIECE_DOCUMENTS = 64
#: Shingles of a group counted in one task at a time, about.
SLICE_SHINGLES = 1 << 20

_PLACES = (np.arange(KEY_PLACES, dtype=np.uint64) << np.uint64(58))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``n`` lower-cased words; shorter rows have one of all words."""
    data = lower_ascii(data)
    starts, ends, rows = word_bounds(data, offsets)
    words = piece_hashes(data, starts, ends)
    grams, at = ngram_hashes(words, rows, n)
    bounds = np.searchsorted(at, rows)
    short = np.flatnonzero((np.diff(rows) < n) & (np.diff(rows) > 0))
    whole = {i: run_hashes(words[rows[i] : rows[i + 1]], rows[i + 1] - rows[i])[0] for i in short.tolist()}
    return [
        np.array([whole[i]], dtype=np.uint64) if i in whole else np.unique(grams[a:b])
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    ]


def ring_keys(shingles: np.ndarray, run: int, everywhere: bool = False) -> np.ndarray:
    """Hashes of ``run`` neighbouring shingles in sorted, circular order, at all places or, in a large set, at KEY_PLACES."""
    n = len(shingles)
    if n < run:
        return np.zeros(0, dtype=np.uint64)  # sets this small are similar only if equal
    at = np.arange(n) if everywhere or n <= KEYS_EVERYWHERE else np.unique(np.searchsorted(shingles, _PLACES) % n)
    key = np.zeros(len(at), dtype=np.uint64)
    for k in range(run):
        key = mix(key ^ shingles[(at + k) % n])
    return key


def overlap_links(sets: list[np.ndarray], pieces: np.ndarray, classes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of one task whose similarity reaches ``percent``.

    Pairs inside one piece are left out if the task holds two pieces.  A pair
    that is connected already, by its class or by links, is not compared.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    tokens, lists = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(lists, kind="stable")
    postings = owners[order]
    list_start = np.concatenate([[0], np.cumsum(np.bincount(lists, minlength=len(tokens)))])
    own_start = np.concatenate([[0], np.cumsum(sizes)])
    across = len(np.unique(pieces)) > 1
    forest, links = Forest(len(sets), classes), []
    for x in range(len(sets)):
        own = lists[own_start[x] : own_start[x + 1]]
        needed = -(-percent * len(own) // 100)
        length = list_start[own + 1] - list_start[own]
        by_length = own[np.argsort(length, kind="stable")]
        short, long = by_length[: len(own) - needed + 1], by_length[len(own) - needed + 1 :]
        merged = np.concatenate([postings[list_start[t] : list_start[t + 1]] for t in short.tolist()])
        times = np.bincount(merged, minlength=len(sets))
        found = np.flatnonzero(times)
        times = times[found]
        fits = (found > x) & (100 * sizes[found] >= percent * len(own)) & (100 * len(own) >= percent * sizes[found])
        # Not similar even if the partner is in all long lists.
        fits &= (100 + percent) * (times + len(long)) >= percent * (len(own) + sizes[found])
        if across:
            fits &= pieces[found] != pieces[x]
        long = np.sort(long)
        for y, shared in zip(found[fits].tolist(), times[fits].tolist()):
            if forest.root[x] == forest.root[y]:
                continue
            theirs = lists[own_start[y] : own_start[y + 1]]
            at = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            shared += int((theirs[at] == long).sum())
            if 100 * shared >= percent * (len(own) + len(theirs) - shared):
                forest.join(x, y)
                links.append((x, y))
    return links


def in_stars(members: DataFrame, near: DataFrame) -> DataFrame:
    """Members of groups larger than a piece, dealt into pieces that each hold the hub its members share most keys with.

    ``near`` holds ``id, hub, count``, the number of keys that the two share.
    """
    large = members.groupBy("group").count().filter(F.col("count") > PIECE_DOCUMENTS).select("group")
    crowded = members.join(large, "group", "left_semi").select("id")
    nearest = near.join(crowded, "id", "left_semi").groupBy("id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub"))
    sizes = nearest.groupBy("hub").agg(F.ceil(F.count("*") / PIECE_DOCUMENTS).cast("int").alias("_pieces"))
    dealt = nearest.join(sizes, "hub").select("id", "hub", F.pmod(F.xxhash64("id", F.lit(7)), F.col("_pieces")).cast("int").alias("piece"))
    hubs = sizes.select(F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("piece"))
    return dealt.unionByName(hubs).join(members.select("id", "shingles", F.col("id").alias("class")), "id")


def without_partner(members: DataFrame, percent: int) -> DataFrame:
    """``id`` of those in groups larger than a piece that cannot link, as too few of their shingles occur elsewhere in the group.

    Shingles are hashes, so slices of their range are about even.  Every slice
    of a group is counted on its own, and a member has one row for each.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("_members"), F.sum(F.length("shingles") / 8).alias("_shingles"))
    slices = sizes.filter(F.col("_members") > PIECE_DOCUMENTS).select("group", F.ceil(F.col("_shingles") / SLICE_SHINGLES).cast("int").alias("slices"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for group, member, data, n in zip(*(batch[name].to_pylist() for name in ("group", "id", "shingles", "slices"))):
                shingles = np.frombuffer(data, dtype=np.uint64)
                edges = np.array([(k << 64) // n for k in range(1, n)], dtype=np.uint64)
                needed = -(-percent * len(shingles) // 100)
                rows += [(group, k, member, needed, part.tobytes()) for k, part in enumerate(np.split(shingles, np.searchsorted(shingles, edges)))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["group", "slice", "id", "needed", "shingles"],
                )

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
        _, at, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(parts)), [len(s) for s in parts])
        common = np.bincount(owners[times[at] > 1], minlength=len(parts))
        return pa.table({"id": table["id"], "needed": table["needed"], "common": pa.array(common, pa.int64())})

    cuts = members.join(slices, "group").select("group", "id", "shingles", "slices").mapInArrow(
        cut, "group bigint, slice int, id bigint, needed bigint, shingles binary"
    )
    counted = cuts.groupBy("group", "slice").applyInArrow(count, "id bigint, needed bigint, common bigint")
    return counted.groupBy("id").agg(F.sum("common").alias("_common"), F.min("needed").alias("_needed")).filter("_common < _needed").select("id")


def with_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add each member's ``class`` by the links so far, and ``settled`` for those in the largest class of a group larger than a piece."""
    known = connected_components(links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("class")).checkpoint()
    sizes = members.select("id", "group").join(known, "id").groupBy("group", "class").count()
    largest = sizes.groupBy("group").agg(F.max_by("class", F.struct("count", -F.col("class"))).alias("_largest"))
    classed = members.join(known, "id", "left").withColumn("class", F.coalesce("class", "id"))
    return classed.join(largest, "group", "left").withColumn("settled", F.coalesce(F.col("class") == F.col("_largest"), F.lit(False))).drop("_largest")


def similar_documents(
    df: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text", every_key: bool = False
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``df``.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more.  ``component_id`` is
    the smallest id reachable by links.  A null, empty or blank text has no
    shingles and links with nothing; neither does a row without an id, whose
    component is null.  Rows that share an id count as one document.

    The join keys bring a similar pair together for certain if one of the sets
    has at most 128 shingles, and else with a chance of failure below 1e-6.
    With ``every_key`` it is certain for all sets, at the price of a key for
    every shingle.
    """
    run = min(6, math.floor(percent / max(1, 100 - percent)))

    def sketch():
        def compute(data, offsets):
            sets = shingle_sets(data, offsets, words)
            digests = [s.tobytes() and int(mix(s).sum()).to_bytes(8, "little") + int(np.bitwise_xor.reduce(mix(mix(s)))).to_bytes(8, "little") for s in sets]
            return np.array([len(s) for s in sets]), pa.array(digests, pa.binary()), [ring_keys(s, run, every_key).view(np.int64) for s in sets]

        return compute

    sketches = stored(map_text(df, [doc_id], text, "n_shingles bigint, digest binary, keys array<bigint>", sketch), "sketches")
    originals = sketches.filter((F.col("n_shingles") > 0) & F.col(doc_id).isNotNull()).groupBy("digest").agg(F.min(doc_id).alias("original"))
    keys = sketches.join(originals.select(F.col("original").alias(doc_id)), doc_id, "left_semi").select(
        F.col(doc_id).alias("id"), F.explode("keys").alias("key")
    )
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).filter("hub < _last").drop("_last")
    near = stored(keys.join(hubs, "key").filter("id <> hub").groupBy("id", "hub").count(), "hubs")
    groups = connected_components(near, "id", "hub").select(F.col("node").alias(doc_id), F.col("component").alias("group"))

    def sets_only():
        return lambda data, offsets: ([s.tobytes() for s in shingle_sets(data, offsets, words)],)

    members = map_text(df.select(doc_id, text).join(groups, doc_id), [doc_id, "group"], text, "shingles binary", sets_only)
    members = stored(members.withColumnRenamed(doc_id, "id"), "members")

    def search(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
        links = overlap_links(sets, table["piece"].to_numpy(), table["class"].to_numpy(), percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()), "b": pa.array([ids[y] for _, y in links], pa.int64())})

    link = "a bigint, b bigint"
    met = in_stars(members, near).groupBy("hub", "piece").applyInArrow(search, link).checkpoint()
    partnered = members.join(without_partner(members, percent).checkpoint(), "id", "left_anti")
    pairs = in_pairs_of_pieces(with_classes(partnered, met), "group", "id", PIECE_DOCUMENTS, settled="settled")
    links = pairs.groupBy("group", "low", "high").applyInArrow(search, link).unionByName(met)
    classes = connected_components(links, "a", "b").select(F.col("node").alias("original"), "component")
    resolved = originals.join(classes, "original", "left").select("digest", F.coalesce("component", "original").alias("_class"))
    return sketches.join(resolved, "digest", "left").select(
        doc_id, "n_shingles", F.when(F.col(doc_id).isNotNull(), F.coalesce("_class", doc_id)).alias("component_id")
    )


def documents_by_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)
