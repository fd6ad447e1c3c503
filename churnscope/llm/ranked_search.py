"""Ranked lexical search of all documents for a set of query texts.

Documents are reduced to the terms that the queries ask for and scored by term
frequency, document length and term rarity, in integers. Each task lays its
documents out as a frequent-pattern tree: a document's terms, most frequent
first, are its path, so documents that share terms share a path. A subtree knows
the greatest frequency of each term and the smallest length measure in it, which
bound every score below. A query walks the tree depth first, leaves out subtrees
whose bound is under its tenth best score so far, and scores the documents of the
others. Only each task's best documents are shuffled.

Queries are a stated set: they are searched in blocks of bounded vocabulary, and
each block is one pass over all texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.documents import read_documents, text_slices, written

TOP = 10
#: Distinct terms that the queries of one block may have together, unless a
#: single query has more.
BLOCK_TERMS = 20_000
#: Numbers in one tree's table of documents by terms.
TREE_CELLS = 1 << 24
#: Most documents of a tree, and documents below which a path is not split.
TREE_DOCUMENTS, LEAF_DOCUMENTS = 4096, 128
#: ASCII letters and digits, lower-cased, and all other characters beyond ASCII
#: make terms; the rest of ASCII separates them.
_CHARACTERS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return (text or b"").translate(_CHARACTERS).split()


@dataclass
class Tree:
    """Nodes in depth-first order. ``skip`` is the node after a node's subtree;
    ``leaf`` marks nodes whose documents ``start`` to ``end`` are scored."""

    start: np.ndarray
    end: np.ndarray
    skip: np.ndarray
    leaf: np.ndarray


def build_tree(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Tree]:
    """Order of the documents along the paths of their terms, and the tree.

    ``flat`` holds the documents' terms from ``offsets`` on, most frequent first.
    A node's branches are the documents that share so many terms that no branch
    has more than half of them (copies stay together); neighbouring branches of
    few documents share a leaf.
    """
    paths = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    order = np.array(sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()), int)
    shared = np.zeros(len(order) + 1, int)  # terms that a path has in common with the one before
    for i, (one, other) in enumerate(zip(order[:-1], order[1:]), 1):
        n = min(len(paths[one]), len(paths[other]))
        differ = paths[one][:n] != paths[other][:n]
        shared[i] = differ.argmax() if differ.any() else n if len(paths[one]) != len(paths[other]) else len(flat)
    nodes: list[tuple[int, int, bool]] = []

    def grow(lo: int, hi: int) -> None:
        at = len(nodes)
        nodes.append((lo, hi, True))
        common, cuts = shared[lo + 1 : hi], np.zeros(0, int)
        if hi - lo > LEAF_DOCUMENTS:
            for depth in np.unique(common[common < len(flat)]):
                cuts = lo + 1 + np.flatnonzero(common <= depth)
                if np.diff([lo, *cuts, hi]).max() <= (hi - lo) / 2:
                    break
        if not len(cuts):
            return
        nodes[at] = (lo, hi, False)
        left = lo
        for cut, following in zip(cuts, [*cuts[1:], hi]):
            if following - left > LEAF_DOCUMENTS:
                grow(left, cut)
                left = cut
        grow(left, hi)

    if len(order):
        grow(0, len(order))
    start, end, leaf = (np.array(c) for c in zip(*nodes)) if nodes else (np.zeros(0, int),) * 3
    return order, Tree(start, end, np.searchsorted(start, end), leaf)


def _scores(weights: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Scores of documents (columns of ``tf``) for one query's terms (rows). They
    never fall with ``tf`` and never rise with ``m``."""
    return (weights[:, None] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))).sum(axis=0)


class _Best:
    """The best documents of one query so far: scores and row labels."""

    def __init__(self) -> None:
        self.found: list[tuple[int, bool, int]] = []
        self.least = 1

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        hits = np.flatnonzero(scores >= self.least)
        if len(hits):
            new = zip((-scores[hits]).tolist(), missing[hits].tolist(), ids[hits].tolist())
            self.found = sorted([*self.found, *new])[:TOP]
            if len(self.found) == TOP:
                self.least = -self.found[-1][0]


def _search_block(batch: pa.Table, queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, best: list[_Best]) -> None:
    """Search one tree of documents for every query."""
    lists, counts = batch.column("terms").combine_chunks(), batch.column("tf").combine_chunks()
    offsets = lists.offsets.to_numpy().astype(int)
    flat = lists.values.to_numpy()
    order, tree = build_tree(flat, offsets)
    if not len(order):
        return
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    used = slice(offsets[0], offsets[-1])
    tf = np.zeros((n_terms, len(order)), np.int64)
    tf[flat[used], np.repeat(place, np.diff(offsets))] = counts.values.to_numpy()[used]
    m = batch.column("m").to_numpy()[order]
    ids = batch.column("doc_id").fill_null(0).to_numpy()[order]
    missing = batch.column("doc_id").is_null().to_numpy()[order]
    spans = list(zip(tree.start, tree.end))
    most = np.stack([tf[:, a:b].max(axis=1) for a, b in spans], axis=1)
    least = np.array([m[a:b].min() for a, b in spans])
    for (wanted, weights), top in zip(queries, best):
        bound = _scores(weights, most[wanted], least)
        node = 0
        while node < len(bound):
            if bound[node] < top.least:
                node = tree.skip[node]
                continue
            if tree.leaf[node]:
                a, b = spans[node]
                top.add(_scores(weights, tf[wanted, a:b], m[a:b]), ids[a:b], missing[a:b])
            node += 1


def _count(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms), and the wanted terms with their frequencies, of
    every document that has a term."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids, sizes, found, times = [], [], [], []
            for i, text in zip(batch.column("doc_id"), batch.column("text")):
                words = terms(text.as_py())
                if words:
                    held = Counter(map(wanted.value.get, words))
                    held.pop(None, None)
                    ids.append(i.as_py())
                    sizes.append(len(words))
                    found.append(list(held))
                    times.append(list(held.values()))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip([ids, sizes, found, times], types)], ["doc_id", "n", "terms", "tf"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, tf array<bigint>")


def _search(docs: DataFrame, block: dict[int, list[bytes]]) -> DataFrame:
    """(item, doc_id, score): each task's best documents for each query."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for found in block.values() for t in found))}
    counted = written(_count(docs, vocabulary), "query-terms")
    with_terms, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    # Terms are numbered anew, the most frequent first.
    number = np.empty(len(held), np.int32)
    number[np.argsort(-held, kind="stable")] = np.arange(len(held))
    wanted = [np.array([vocabulary[t] for t in found], int) for found in block.values()]
    queries = [(number[w], weights[w]) for w in wanted]
    shared = spark.sparkContext.broadcast((list(block), queries, number))
    at_once = max(LEAF_DOCUMENTS, min(TREE_DOCUMENTS, TREE_CELLS // max(1, len(vocabulary))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, asked, renumbered = shared.value
        best = [_Best() for _ in items]
        for table in _trees(batches, renumbered, at_once):
            _search_block(table, asked, len(renumbered), best)
        rows = [(item, None if missing else i, -score) for item, top in zip(items, best) for score, missing, i in top.found]
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    m = F.expr(f"10 + (90 * n * {with_terms}L) div {length}L").alias("m")
    # The search takes long for few bytes: a given number of parts is not merged by size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = counted.where("size(terms) > 0").select("doc_id", m, "terms", "tf").repartition(parts)
    return rows.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _trees(batches: Iterator[pa.RecordBatch], number: np.ndarray, at_once: int) -> Iterator[pa.Table]:
    """Documents for one tree each, their terms numbered and ordered by frequency."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            held.append(batch.slice(start, at_once))
            if sum(b.num_rows for b in held) >= at_once:
                yield _ordered(held, number)
                held = []
    if held:
        yield _ordered(held, number)


def _ordered(held: list[pa.RecordBatch], number: np.ndarray) -> pa.Table:
    table = pa.Table.from_batches(held).combine_chunks()
    lists = table.column("terms").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    new = number[lists.flatten().to_numpy()]
    order = np.lexsort((new, np.repeat(np.arange(len(sizes)), sizes)))
    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
    counts = table.column("tf").combine_chunks().flatten().to_numpy()
    table = table.set_column(table.column_names.index("terms"), "terms", pa.ListArray.from_arrays(offsets, pa.array(new[order])))
    return table.set_column(table.column_names.index("tf"), "tf", pa.ListArray.from_arrays(offsets, pa.array(counts[order])))


def _blocks(items: DataFrame) -> Iterator[tuple[list[tuple], dict[int, list[bytes]]]]:
    """Query rows in blocks, and the distinct terms of each by row number."""
    rows, block, held = [], {}, set()
    for row in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        found = list(dict.fromkeys(terms(row[1])))
        if block and len(held | set(found)) > BLOCK_TERMS:
            yield rows, block
            rows, block, held = [], {}, set()
        rows.append((len(rows), row[0]))
        block[len(rows) - 1] = found
        held.update(found)
    if block:
        yield rows, block


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` best documents of every row of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score; documents without a common term have
    no row. Null and empty texts have no terms. Repeated items count once; texts
    under the same item_id each have a ranking. Equal scores are ranked by doc_id,
    documents without one last, and repeated documents each take a place.
    """
    spark = docs.sparkSession
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
    ranked = spark.createDataFrame([], schema)
    best_first = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    for rows, block in _blocks(items):
        names = spark.createDataFrame(rows, f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search(docs, block).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= TOP)
        ranked = ranked.union(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each passage of the ``benchmark`` table, to find
    evaluation texts that leaked into a training corpus."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return search(read_documents(spark, folder), items)
