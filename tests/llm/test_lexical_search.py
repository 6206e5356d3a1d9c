"""Ranked search against scoring every pair, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in TERM.findall(text or "")]


def _score_all_pairs(docs, items, k):
    found = {i: Counter(_terms(t)) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in found.items()}
    n, words = sum(v > 0 for v in lengths.values()), sum(lengths.values())
    held = Counter(term for own in found.values() for term in own)
    rows = []
    for item, text in items:
        scores = []
        for doc, own in found.items():
            m = 75 + 25 * lengths[doc] * n // words
            part = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            scores.append((-sum(part(t) for t in _terms(text) if own[t]), doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("block, group", [(4_000_000, 4_000_000), (500, 150)])
def test_ranks_equal_scoring_every_pair(spark, monkeypatch, block, group):
    monkeypatch.setattr(lexical_search, "BLOCK_SCORES", block)
    monkeypatch.setattr(lexical_search, "GROUP_BYTES", group)
    r = random.Random(4)
    vocabulary = [a + b for a in "ABcdéß漢" for b in ("x", "Y", "9", "ÉÉ")]
    text = lambda most: "".join(r.choice(vocabulary) + r.choice([" ", "-", "\n", "_", "\x00", " "]) for _ in range(r.randint(1, most)))
    docs = [(i, text(60)) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + [(5000, None), (5001, ""), (5002, "?! ..."), (5003, "cx " * 100_000)]
    items = [(i, text(12)) for i in range(30)] + [(40, None), (41, ""), (42, docs[3][1]), (43, "nowhere"), (44, "cx cx cx Ax")]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, n int")
    rows = lexical_search.rank_documents(frame, spark.createDataFrame(items + items[:2], "item_id int, text string"), k=7).collect()
    assert sorted(map(tuple, rows)) == _score_all_pairs(docs, items, 7)


def test_queries_share_the_sums_of_common_terms():
    shared, r = range(40), random.Random(6)
    queries = [Counter([*shared, 100 + q, 200 + q % 3]) for q in range(20)]
    sums = lexical_search.share_sums(queries)
    scores = np.array([[r.randrange(1000) for _ in range(5)] for _ in range(300)])
    assert (sums.scores(scores) == [sum(scores[t] * n for t, n in q.items()) for q in queries]).all()
    added = sums.rows - len(sums.leaves)
    assert added < 120 < sum(len(q) - 1 for q in queries)


def test_no_documents_and_no_queries_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in lexical_search.rank_documents(docs, items).collect()] == [1]
