"""Removed bytes against a plain dictionary of all strings."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerloom.llm import jobs, repeated_passages
from ledgerloom.sources.tables import read_table


def plain(rows, length):
    first, out = {}, set()
    texts = [(i, (t or "").encode()) for i, t in sorted(rows)]
    for i, text in texts:
        for s in range(len(text) - length + 1):
            first.setdefault(text[s : s + length], (i, s))
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if first[text[s : s + length]] != (i, s):
                gone[s : s + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.add((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length", [33, 100])
def test_made_up_repeats(spark, length):
    """Texts glued together from shared passages, periodic runs and noise."""
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("abcé \n") for _ in range(n))
    shared = [noise(rng.randrange(20, 400)) for _ in range(12)] + ["ab" * 150, "x" * 300, "line of text\n" * 30]
    rows = [(i, "".join(rng.choice([rng.choice(shared), noise(rng.randrange(60))]) for _ in range(8))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, rows[3][1]), (83, "vwxyz" * 21 + "0123456789" * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = repeated_passages.cut_repeats(docs, length).drop("kept").collect()
    assert {tuple(r) for r in got} == plain(rows, length)


def test_corpus(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = [(r.doc_id, r.text) for r in read_table(spark, root, "documents").collect()]
    assert {tuple(r) for r in jobs.repeated_text(spark, root).collect()} == plain(rows, 100)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "é" * 200, 1), (2, "é" * 200, 2), (2, "é" * 200, 3), (3, "a", 4)], "doc_id long, text string, start int")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeated_passages.cut_repeats(docs).collect())
    assert got == [(0, 400, 400), (2, 400, 398), (2, 400, 398), (3, 1, 0)]
    assert repeated_passages.cut_repeats(docs.limit(0)).count() == 0


def test_texts_without_repeats_stay_where_they_are(spark, tmp_path, capsys):
    """Only those that may have a repeat are dealt out to meet their spans."""
    path = str(tmp_path / "docs")
    spark.range(300).selectExpr("id AS doc_id", "repeat(sha2(string(id), 256), if(id % 100 = 0, 4, 1)) AS text").write.parquet(path)
    result = repeated_passages.cut_repeats(spark.read.parquet(path))
    assert result.where("n_removed > 0").count() == 3 and result.count() == 300
    capsys.readouterr()
    result.explain()
    lines = capsys.readouterr().out.splitlines()
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    at = lines[union].index("Union")
    last = max(i for i, line in enumerate(lines) if i > union and line[at : at + 3] == "+- ")
    assert "Scan" in "".join(lines[last:]) and "Exchange" not in "".join(lines[last:])
