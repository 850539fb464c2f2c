"""Removal of long passages that occur earlier in the corpus, word by word.

Runs of ``length`` words are the edges of a De Bruijn graph of the corpus; two
edges meet in the words they share.  Most edges lie on paths that never branch,
and such a path needs one row, not one for each word.  Edges that share an
anchor, the short run of words with the smallest hash among theirs, form a path
of about eight edges.  An anchor depends on the words alone, so every copy of a
passage is cut into the same paths, wherever it stands.

Spark joins bring the paths of an anchor together.  Each different path keeps
its source, the first document that holds it, and every later copy goes as a
whole.  Only where an anchor carries several paths does the graph branch; the
sources of these paths then compare their edges one by one.  Source documents,
and places within a document, decide which of several equal runs stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.word_arrays import map_text, mix, piece_hashes, run_hashes, word_bounds
from seqframe.sources.tables import read_table

#: Words in an anchor.
ANCHOR = 6
_LAST = 2**63 - 1


def _edges(data: np.ndarray, offsets: np.ndarray, length: int):
    """Words of a chunk and its edges: word bounds, rows, edge starts, their rows, hashes and anchors."""
    starts, ends, rows = word_bounds(data, offsets)
    words = piece_hashes(data, starts, ends)
    last = np.repeat(rows[1:], np.diff(rows))
    at = np.flatnonzero(np.arange(len(words)) + length <= last)
    row = np.searchsorted(rows, at, side="right") - 1
    if not len(at):
        none = np.zeros(0, dtype=np.uint64)
        return starts, ends, rows, at, row, none, none
    anchor = min(ANCHOR, length)
    smallest, width = run_hashes(words, anchor), 1
    span = length - anchor + 1  # anchors in an edge
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[: len(smallest) - (span - width)], smallest[span - width :])
    return starts, ends, rows, at, row, run_hashes(words, length)[at], smallest[at]


def _paths(row: np.ndarray, edge: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each edge's path, all edges of its row with its anchor, and the first edge of every path."""
    if not len(edge):
        return edge, np.zeros(0, dtype=np.int64)
    key = _in_row(anchor, row)
    cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    _, first, path = np.unique(key[cuts], return_index=True, return_inverse=True)
    total = np.zeros(len(first), dtype=np.uint64)
    np.add.at(total, path, np.add.reduceat(mix(edge), cuts))
    hashes = mix(total + anchor[cuts][first])
    return np.repeat(hashes[path], np.diff(np.append(cuts, len(edge)))), np.sort(cuts[first])


def _in_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Values told apart by the row they belong to."""
    return values ^ mix(row.astype(np.uint64))


def _first_of(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the first occurrence of each value in its row."""
    return np.sort(np.unique(_in_row(values, row), return_index=True)[1])


def _lists(values: np.ndarray, row: np.ndarray, n_rows: int) -> pa.Array:
    bounds = np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the row of each."""
    column = column.fill_null([])
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(column)), sizes)


def _listed(values: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value stands in the list of its own row."""
    wanted, of_row = _flat(lists)
    return np.isin(_in_row(values, row), _in_row(wanted, of_row))


def remove_repeated_spans(
    df: DataFrame, keep: list[str], length: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop every word covered by a run of ``length`` words that also starts earlier.

    Earlier means in a document of a smaller id, or earlier in the same one.
    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined
    by single spaces) to the kept columns.  A null text has no words.  A null
    id counts as the largest.  Rows that share an id are one document, whose
    words stay in each of them.
    """
    keep = [c for c in keep if c.lower() not in ("n_words", "n_removed", "kept_text")]
    own = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_LAST))
    texts = df.select(*{c: None for c in [*keep, text]}, own.alias("_doc"))

    def paths():
        def compute(data, offsets):
            *_, row, edge, anchor = _edges(data, offsets, length)
            path, at = _paths(row, edge, anchor)
            return _lists(anchor[at], row[at], len(offsets) - 1), _lists(path[at], row[at], len(offsets) - 1)

        return compute

    of_rows = map_text(texts.select("_doc", text), ["_doc"], text, "anchors array<bigint>, paths array<bigint>", paths)
    places = of_rows.select("_doc", F.inline(F.arrays_zip(F.col("anchors").alias("anchor"), F.col("paths").alias("path"))))
    shared = places.groupBy("anchor").agg(
        F.min("_doc").alias("_first"), F.max("_doc").alias("_last"), (F.min("path") < F.max("path")).alias("_branches")
    ).filter("_first < _last").select("anchor", "_first", "_branches")
    met = places.join(shared, "anchor").select("_doc", "path", "_first", "_branches")
    sources = met.filter("_branches").groupBy("path").agg(F.min("_doc").alias("_source"))
    source = F.coalesce("_source", "_first")
    by_doc = (
        met.join(sources, "path", "left")
        .filter((F.col("_doc") > source) | F.col("_branches"))
        .groupBy("_doc")
        .agg(
            F.collect_list(F.when(F.col("_doc") > source, F.col("path"))).alias("_copied"),
            F.collect_list(F.when(F.col("_doc") == source, F.col("path"))).alias("_open"),
        )
    )
    candidates = texts.join(by_doc, "_doc", "left")

    def open_edges():
        def compute(data, offsets, opened):
            *_, row, edge, anchor = _edges(data, offsets, length)
            at = np.flatnonzero(_listed(_paths(row, edge, anchor)[0], row, opened))
            at = at[_first_of(row[at], edge[at])]
            return (_lists(edge[at], row[at], len(offsets) - 1),)

        return compute

    # Carrying the same columns as the last step lets both read one shuffle of the texts and one of the paths.
    carried = ["_doc", "_copied", *[c for c in keep if c != text]]
    of_edges = map_text(candidates, carried, text, "edges array<bigint>", open_edges, using=("_open",))
    firsts = of_edges.select("_doc", F.explode("edges").alias("edge")).groupBy("edge").agg(F.min("_doc").alias("_doc"))
    owned = firsts.groupBy("_doc").agg(F.collect_list("edge").alias("_owned"))

    def cut():
        def compute(data, offsets, copied, opened, owned):
            starts, ends, rows, at, row, edge, anchor = _edges(data, offsets, length)
            path, _ = _paths(row, edge, anchor)
            stays = ~_listed(path, row, copied) & (~_listed(path, row, opened) | _listed(edge, row, owned))
            first = np.zeros(len(at), dtype=bool)
            first[_first_of(row, edge)] = True
            gone = at[~(stays & first)]
            cover = np.bincount(gone, minlength=len(starts) + 1) - np.bincount(gone + length, minlength=len(starts) + 1)
            removed = np.cumsum(cover)[: len(starts)] > 0
            before = np.concatenate([[0], np.cumsum(removed)])[rows]
            return np.diff(rows), np.diff(before), joined_words(data, offsets, starts, ends, rows, ~removed)

        return compute

    final = candidates.join(owned, "_doc", "left")
    return map_text(final, keep, text, "n_words bigint, n_removed bigint, kept_text string", cut, using=("_copied", "_open", "_owned"))


def joined_words(data, offsets, starts, ends, rows, kept) -> pa.Array:
    """Per row its kept words with one space between them."""
    word_row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    left = np.flatnonzero(kept)
    follows = np.append(word_row[left][1:] == word_row[left][:-1], False)[: len(left)]
    edge = np.zeros(len(data) + 1, dtype=np.int64)
    edge[starts[left]] += 1
    edge[ends[left]] -= 1
    mask = np.cumsum(edge)[:-1] > 0
    gaps = ends[left][follows]  # a word that another follows has a space after it
    mask[gaps] = True
    out = data.copy()
    out[gaps] = 0x20
    bounds = np.concatenate([[0], np.cumsum(mask)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(out[mask])])


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of every document without its repeated passages of 20 words or more."""
    left = remove_repeated_spans(read_table(spark, folder, "documents"), ["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
