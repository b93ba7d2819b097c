"""Passages of test items in documents, against a plain search of every window."""

from __future__ import annotations

import hashlib
import re

import pytest

from ledgerloom.llm import decontamination, jobs
from ledgerloom.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items, size=10):
    """Number of words, which of them are hit, and the items."""
    mine, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        k = min(size, len(other))
        windows = {tuple(other[a : a + k]) for a in range(len(other) - k + 1)} if k else set()
        for a in range(len(mine) - k + 1):
            if tuple(mine[a : a + k]) in windows:
                hit.update(range(a, a + k))
                found.add(item)
    return len(mine), hit, found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_overlaps_equal_a_plain_search(spark, tables, folder):
    docs, items = (read_table(spark, tables[folder], t).collect() for t in ("documents", "benchmark"))
    docs = docs[:300]
    expected = {}
    for d in docs:
        n, hit, found = plain_overlap(d.text, [(str(i.item_id), i.text) for i in items])
        expected[d.doc_id] = (n, len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    got = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_overlaps(spark, tables[folder]).collect()}
    assert {i: got[i] for i in expected} == expected
    assert any(e[-1] for e in expected.values())


ITEMS = [(1, "one two three four"), (2, "Three, FOUR five"), (2, "nine"), (None, "é è"), (4, None), (5, "...")]
DOCS = [
    (1, "Zero one  two-three\nfour, five six.", "a"), (2, "one two three", None), (3, "é (è) nine", "b"), (3, "é (è) nine", "b"),
    (4, None, None), (None, "", "c"), (5, "clean " * 50_000 + "nine", "d"),
]


def test_odd_rows_in_one_or_many_blocks(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, overlap string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block in (1 << 20, 5):
        found = decontamination.find_overlaps(docs.drop("overlap"), items, size=3, block_bytes=block).collect()
        got = sorted((r.doc_id or 0, r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in found)
        assert got == [
            (0, 0, 0, []), (1, 7, 5, ["1", "2"]), (2, 3, 3, ["1"]), (3, 3, 3, [None, "2"]), (3, 3, 3, [None, "2"]),
            (4, 0, 0, []), (5, 50_001, 1, ["2"]),
        ]
        cleaned = decontamination.remove_overlaps(docs, items, size=3, block_bytes=block)
        assert cleaned.columns == docs.columns
        assert sorted((r.doc_id or 0, (r.text or "")[-8:], r.overlap) for r in cleaned.collect()) == sorted([
            (0, "", "c"), (1, "ro  six.", "a"), (2, "", None), (3, "", "b"), (3, "", "b"), (4, "", None), (5, "n clean ", "d"),
        ], key=lambda r: r[:2])
    whole = decontamination.remove_overlaps(docs, items, size=3, whole=True)
    assert sorted(r.doc_id or 0 for r in whole.collect()) == [0, 4]
    assert decontamination.remove_overlaps(docs, items.limit(0)).count() == len(DOCS)
    assert decontamination.remove_overlaps(docs.limit(0), items).count() == 0
