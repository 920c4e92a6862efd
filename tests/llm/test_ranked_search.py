"""Ranked search against scoring every document.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from lakeworks.llm import queries, ranked_search
from lakeworks.llm.ranked_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    out = []
    for item, ts in wanted.items():
        scored = []
        for doc_id, c in counts:
            if c:
                m = 100 - 50 + 50 * sum(c.values()) * n_docs // total
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                            * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in ts if c[t])
                if score > 0:
                    scored.append((-score, doc_id))
        out += [(item, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("shard, query_bytes", [(7, 1 << 20), (64, 60), (10_000, 1 << 20)])
def test_equals_scoring_every_document(spark, monkeypatch, shard, query_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "_BLOCK", 4)
    rng = random.Random(shard)
    vocabulary = [f"w{n}" for n in range(60)] + ["Été", "ÉTÉ", "İx", "日本", "under_score", "it's", "A1"]
    usual = [1 / (n + 1) for n in range(len(vocabulary))]
    text = lambda most: " ".join(rng.choices(vocabulary, usual, k=rng.randint(1, most)))
    docs = [(n, text(rng.choice([5, 40, 400]))) for n in range(300)]
    docs += [(n, docs[5][1]) for n in range(300, 380)]  # ties
    docs += [(400, None), (401, ""), (402, "... !"), (None, docs[3][1]), (403, "w1 " * 300_000), (7, docs[7][1])]
    items = [(n, text(12)) for n in range(25)] + [(30, None), (31, "?"), (32, "absent"), (1, "w5 w59"), (None, "w2 w40")]
    found = rank_documents(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, score int, rank int").repartition(4),
        spark.createDataFrame([(*i, 3) for i in items], "item_id bigint, text string, doc_id int"), 10)
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0] is None, r)) == ranked_by_brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} bigint, text string") for key in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert rank_documents(docs, items).count() == rank_documents(docs, one).count() == 0


def test_query_ranks_every_document(spark, sf001):
    read = lambda name, key: [(r[key], r["text"]) for r in queries.read_table(spark, sf001, name).collect()]
    want = ranked_by_brute_force(read("documents", "doc_id"), read("benchmark", "item_id"), 50)
    assert sorted(map(tuple, queries.ranked_documents(spark, sf001).collect())) == want
