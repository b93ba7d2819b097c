"""Packed sequences hold the whole text of every document."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from ledgerloom.llm import jobs, packing
from ledgerloom.llm.words import WORD
from ledgerloom.sources.tables import read_table


def test_sequences_hold_all_texts(spark, data_dir):
    root = str(data_dir / "sf0.01")
    found = defaultdict(dict)
    for r in jobs.packed_sequences(spark, root).collect():
        assert r.n_words == sum(r.lengths) <= 2048
        for doc, piece, length, text in zip(r.doc_ids, r.pieces, r.lengths, r.texts, strict=True):
            found[doc][piece] = re.findall(WORD, text)
            assert len(found[doc][piece]) == length
    docs = read_table(spark, root, "documents").collect()
    assert {d.doc_id: re.findall(WORD, d.text or "") for d in docs} == {
        doc: [w for _, words in sorted(pieces.items()) for w in words] for doc, pieces in found.items()
    }


def test_each_piece_takes_the_tightest_place():
    """Against a search through all open sequences, piece by piece."""
    rng = np.random.default_rng(3)
    for per_source, n_sources, n_clusters in ((1, 3, 4), (2, 4, 30), (4, 2, 300)):
        n = 300
        lengths = rng.integers(0, 101, n)
        sources, clusters = rng.integers(0, n_sources, n), rng.integers(0, n_clusters, n)
        got = packing.best_fit(lengths, sources, clusters, 100, per_source)
        held: list[list[int]] = []
        for k in np.lexsort((clusters, sources, -lengths)).tolist():
            free = [100 - sum(lengths[j] for j in pieces) for pieces in held]
            fits = {
                b: free[b] for b, pieces in enumerate(held)
                if free[b] >= lengths[k] and clusters[k] not in clusters[pieces] and (sources[pieces] == sources[k]).sum() < per_source
            }
            if got[k] == len(held):
                assert not fits  # opened only if nothing else accepts the piece
                held.append([k])
            else:
                assert fits[got[k]] == min(fits.values())
                held[got[k]].append(k)


def test_odd_rows_are_packed(spark):
    rows = [(1, "a b c", None, 1), (1, "a b c", None, 1), (None, None, "s", 2), (3, "", "s", 3), (4, "w " * 50, "t", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cluster int")
    found = packing.pack(docs, capacity=20).collect()
    placed = sorted((i or 0, p, n) for r in found for i, p, n in zip(r.doc_ids, r.pieces, r.lengths, strict=True))
    assert placed == [(0, 0, 0), (1, 0, 3), (1, 0, 3), (3, 0, 0), (4, 0, 20), (4, 1, 20), (4, 2, 10)]
    assert all(r.doc_ids.count(1) <= 1 for r in found)  # copies never share a sequence
    assert packing.pack(docs.limit(0)).count() == 0
