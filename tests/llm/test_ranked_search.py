"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnscope.llm import ranked_search


def _terms(text):
    found = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def _ranking(docs, items):
    counts = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + (90 * sum(c.values()) * n_docs) // n_terms
            score = 0
            for t in set(_terms(text)):
                df = sum(t in other for _, other in counts)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        best = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:10]
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(rows)


def test_search_equals_a_score_of_every_document(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 30)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Été", "日本", "X9"]
    common = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, common, k=draw.randint(1, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(20)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "_-+ "), (None, docs[5][1]), (2003, "w1 " * 9000)]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(8)] + [(8, docs[5][1]), (9, None), (10, "absent"), (11, "W1_w2")]
    found = ranked_search.search(documents(docs), spark.createDataFrame(items + items[:2], "item_id bigint, text string"))
    assert sorted(tuple(r) for r in found.collect()) == _ranking(docs, items)


def test_search_of_empty_tables(spark, documents, odd_documents):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.search(documents([(1, None)]), items).count() == 0
    assert ranked_search.search(odd_documents.limit(0), items).count() == 0
    assert ranked_search.search(odd_documents, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert ranked_search.search(odd_documents, items).count() == 4


@pytest.mark.parametrize("rows", [[[0, 1, 2], [0, 1], [0, 3], [], [4]] * 200, [list(range(i)) for i in range(1500)], [[1, 2]] * 500])
def test_a_subtree_covers_its_documents(rows):
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    order, tree = ranked_search.build_tree(np.array([t for r in rows for t in r], np.int32), offsets)
    paths = [rows[i] for i in order]
    assert paths == sorted(paths)
    leaves = np.flatnonzero(tree.leaf)
    assert tree.start[leaves].tolist() == [0, *tree.end[leaves][:-1].tolist()] and tree.end[leaves][-1] == len(rows)
    assert (tree.skip[leaves] == leaves + 1).all() and tree.skip[0] == len(tree.skip)
