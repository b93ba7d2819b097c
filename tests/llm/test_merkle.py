"""The manifest against trees built by plain recursion."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs, merkle
from ledgerloom.sources.tables import read_table


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, fanout=2):
    """The root, and for each leaf the (before, after) of each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % fanout
            proofs[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + fanout])))
            at[leaf] = i // fanout
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def plain_manifest(rows, fanout=2):
    """``rows``: (group, order, leaf); gives sorted (order, leaf, subroot, root, proof)."""
    groups = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(group, []).append((order, leaf))
    trees = [(leaves, *plain_tree([leaf for _, leaf in leaves], fanout)) for leaves in groups.values()]
    root, above = plain_tree([subroot for _, subroot, _ in trees], fanout)
    return sorted(
        (order, leaf, subroot, root, proof + rest)
        for (leaves, subroot, proofs), rest in zip(trees, above, strict=True) for (order, leaf), proof in zip(leaves, proofs, strict=True)
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_manifest_of_the_documents(spark, tables, folder):
    docs = read_table(spark, tables[folder], "documents").collect()
    rows = [(d.lang, d.doc_id, record(d.doc_id, d.source, d.lang, d.n_chars, d.text)) for d in docs]
    expected = {order: rest for order, *rest in plain_manifest(rows)}
    changed = {d.doc_id for d in docs if zlib.crc32(str(d.doc_id).encode()) % 7 == 0 and d.n_chars is not None}
    got = jobs.document_manifest(spark, tables[folder]).collect()
    assert len(got) == len(docs)
    for r in got:
        leaf, subroot, root, proof = expected[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, h(*(a + b for a, b in proof)))
        assert r.verified == (r.doc_id not in changed) == (r.folded_root == root)


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_any_fanout_and_odd_rows(spark, fanout):
    rows = [("b", i, h(str(i))) for i in range(11)] + [(None, 5, h("x"))] * 3 + [("é", 1, h("y")), ("", 2, h("z"))]
    frame = spark.createDataFrame([(*r, "t") for r in rows], "lang string, doc_id long, node string, tree string").repartition(3)
    found = merkle.manifest(frame, F.col("node"), "lang", "doc_id", fanout=fanout)
    got = sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect())
    assert got == plain_manifest(rows, fanout)
    folded = found.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root"))
    assert folded.count() == 0


def test_one_row_and_none(spark):
    frame = spark.createDataFrame([("a", None, "digest")], "lang string, doc_id long, node string")
    assert [tuple(r) for r in merkle.manifest(frame, F.col("node"), "lang", "doc_id").collect()] == [("a", None, "digest", "digest", "digest", [])]
    assert merkle.manifest(frame.limit(0), F.col("node"), "lang", "doc_id").count() == 0
