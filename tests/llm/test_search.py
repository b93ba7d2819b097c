"""Ranked search against a plain scorer of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.llm import jobs, ranked_search
from ledgerloom.llm.terms import split_terms
from ledgerloom.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    held = [(i, Counter(t), len(t)) for i, t in ((i, terms(text)) for i, text in docs) if t]
    total = sum(n for *_, n in held)
    df = Counter(t for _, counts, _ in held for t in counts)
    out = []
    for item, text in items:
        scores = []
        for i, counts, n in held:
            m = 75 + 25 * n * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms(text) if t in counts
            )
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_search_equals_scoring_every_document(spark, tables, folder):
    docs, items = (read_table(spark, tables[folder], t).collect() for t in ("documents", "benchmark"))
    expected = plain_search([(d.doc_id, d.text) for d in docs], [(i.item_id, i.text) for i in items], 20)
    assert ordered(map(tuple, jobs.benchmark_search(spark, tables[folder]).collect())) == ordered(expected)


def test_many_shards_and_odd_rows(spark):
    docs = [(i, " ".join(f"w{i * j % 17}" for j in range(1, i % 40 + 2)), "x") for i in range(900)]
    docs += [(None, "w1 w2", "x"), (7, "w1 w2", None), (7, "w1 w2", None), (901, None, "x"), (902, " -- ", "x"), (903, "w3 " * 70_000 + "Ünter", "x")]
    items = [(1, "w1 W2 w2 w5"), (2, "ünter Ünter"), (2, "w3"), (None, "w16"), (4, None), (5, "absent")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    index = ranked_search.build_index(frame, shard_bytes=4000).cache()
    assert index.select("shard").distinct().count() > 5
    expected = ordered(plain_search([d[:2] for d in docs], items, 7))
    assert ordered(map(tuple, ranked_search.search(index, queries, 7).collect())) == expected
    assert ordered(map(tuple, ranked_search.search(index, queries, 7, block_bytes=10).collect())) == expected
    assert ranked_search.search_documents(frame.limit(0), queries).count() == 0
    assert ranked_search.search_documents(frame, queries.limit(0)).count() == 0


def test_unpromising_lists_stay_packed():
    """Most entries of a common word are never unpacked once better documents are known."""
    docs = [(i, "common rare" if i < 30 else "common") for i in range(5000)]
    rows = ranked_search.index_shard(0, pa.array([i for i, _ in docs]), pa.array([text for _, text in docs]))
    shard = ranked_search.Shard(pa.Table.from_batches(rows), 5000, 5030)
    common, rare = split_terms(pa.array(["common rare"])).hash.view("int64").tolist()
    docs_found, _ = shard.best([(common, 1), (rare, 5000)], 20)
    assert docs_found.tolist() == list(range(20))
    assert {block for _, block in shard.unpacked} == {0}

