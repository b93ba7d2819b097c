"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs, similar_sets
from ledgerloom.llm.words import WORD
from ledgerloom.sources.tables import read_table


def shingles(text, size):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    """(doc_id, set size, smallest linked doc_id) by comparing all pairs of distinct sets."""
    sets = {i: frozenset(shingles(t, size)) for i, t in rows}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    def link(i, j):
        a, b = find(i), find(j)
        parent[max(a, b)] = min(a, b)

    for i, s in sets.items():
        if s:
            link(i, first[s])
    for (s, i), (t, j) in combinations(first.items(), 2):
        if s and t and min(len(s), len(t)) * 100 >= percent * max(len(s), len(t)):
            shared = len(s & t)
            if 100 * shared >= percent * (len(s) + len(t) - shared):
                link(i, j)
    return {(i, len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent", "seed"), [(3, 90, 1), (5, 80, 2), (1, 60, 3)])
def test_families_of_edited_copies(spark, size, percent, seed):
    """Made-up families whose members differ in few or many words, around the limit."""
    rng = random.Random(seed)
    rows = []
    for length in (3, 11, 12, 40, 45, 200, 210):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(45):
            text = list(base)
            for _ in range(rng.randrange(max(2, length // 12))):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = [f"x{rng.randrange(40)}"]
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", "A", "a", "a b", "b a"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r)[:3] for r in similar_sets.link_similar(docs, size, percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_related_families_are_not_paired(spark, monkeypatch):
    """Made-up templates: four families that share most of their text, each
    with small edits.  Comparisons grow with the documents, not their pairs."""
    compared = []
    compare = similar_sets.compare

    def counting(pairs, sets, percent):
        compared.append(pairs.count())
        return compare(pairs, sets, percent)

    monkeypatch.setattr(similar_sets, "compare", counting)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(4):
        own = list(base)
        own[60 * family : 60 * family + 40] = [f"f{family}x{i}" for i in range(40)]
        for _ in range(75):
            text = list(own)
            text[rng.randrange(300)] = f"e{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r)[:3] for r in similar_sets.link_similar(docs, 5, 80).collect()}
    assert got == brute_force(rows, 5, 80)
    assert sum(compared) < 40 * len(rows), compared  # all pairs are 150 for each document


def test_corpus(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = [(r.doc_id, r.text) for r in read_table(spark, root, "documents").collect()]
    assert {tuple(r) for r in jobs.similar_documents(spark, root).collect()} == brute_force(rows, 3, 90)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(None, text, 1), (4, text + " ", 2), (4, text, 3), (4, "other words", 4), (5, None, 5), (6, "é " * 150_000, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_sets.link_similar(docs).collect())
    assert got == [(0, 3, 4), (4, 1, 4), (4, 3, 4), (4, 3, 4), (5, 0, 5), (6, 1, 6)]
    left = similar_sets.drop_similar(docs)
    assert left.columns == docs.columns
    kept = sorted(r.id for r in left.collect())
    assert len(kept) == 4 and kept[0] in (2, 3) and kept[1:] == [4, 5, 6]  # one of the near copies, though they share an id
    unnamed = docs.where("id < 4").withColumn("doc_id", F.lit(None).cast("long"))
    assert similar_sets.drop_similar(unnamed).select("text").distinct().count() == 1
    assert similar_sets.drop_similar(docs.limit(0)).count() == 0
