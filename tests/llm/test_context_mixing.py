"""The language model: base scores against plain counting, model scores on texts it has not seen."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm import context_mixing, jobs
from ledgerloom.llm.words import WORD
from ledgerloom.sources.tables import read_table


def tokens(text):
    return [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores_of_the_corpus(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs = {r.doc_id: tokens(r.text) for r in read_table(spark, root, "documents").collect()}
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 5 == 1}
    c = Counter(t for i, ts in docs.items() if i not in held for t in ts)
    total = sum(c.values())
    rows = jobs.language_model_scores(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        ts = docs[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(ts), sum(t in c for t in ts), total)
        assert math.isclose(r.base_score, sum(math.log10((c[t] + 0.5) / (total + 0.5 * (len(c) + 1))) for t in ts), rel_tol=1e-9)


def test_held_out_texts(spark, data_dir):
    """The model finds unseen texts more likely than word frequencies do,
    though these do not even spell the words that they do not know."""
    unseen = jobs.language_model_scores(spark, str(data_dir / "sf0.1")).where("held_out").toPandas()
    assert unseen.score.sum() > 0.95 * unseen.base_score.sum()


def test_spelling_is_a_probability():
    """Over all texts of one or two letters the probabilities add up to less than one."""
    code = context_mixing.Code(np.bincount(np.frombuffer(b"ab ba ab aa ab", np.uint8), minlength=256))
    slots = (context_mixing.TABLES, 1 << context_mixing.SLOT_BITS)
    model = context_mixing.Model(code, np.zeros(slots, np.float32), np.ones((8, context_mixing.INPUTS), np.float32), np.zeros((8, 32), np.float32))
    letters = [chr(i) for i in range(33, 127)]
    words = letters + [a + b for a in letters for b in letters]
    bits = model.log2(context_mixing.Stream.of(pa.array([w.lower() for w in words])))
    assert 0 < sum(2**x for w, x in zip(words, bits, strict=True) if w == w.lower()) <= 1


def test_contexts_cross_words(spark):
    """Two words that are as frequent are told apart by the word before them."""
    learned = [(0, "north wind"), (0, "south rain")] * 50
    asked = [(1, "north wind"), (2, "north rain"), (3, "south rain"), (4, "south wind")]
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string")
    score = {r.doc_id: r.score for r in context_mixing.score(docs, F.col("doc_id") == 0).where("doc_id > 0").collect()}
    assert score[1] > score[2] + 1 and score[3] > score[4] + 1


def test_weights_adapt_to_the_text():
    """With tables that know nothing, a repeated passage gets cheaper the longer it goes on."""
    code = context_mixing.Code(np.zeros(256))
    odds = np.zeros((context_mixing.TABLES, 1 << context_mixing.SLOT_BITS), np.float32)
    model = context_mixing.Model(code, odds, np.full((8, context_mixing.INPUTS), 0.1, np.float32), np.zeros((8, 32), np.float32))
    one, two, three = model.log2(context_mixing.Stream.of(pa.array(["abcdefgh" * n for n in (100, 200, 300)])))
    assert 0 > three - two > 0.9 * (two - one)


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "a b"), (2, "a " * 100_000), (3, "x" * 300_000), (4, "a b"), (4, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for training in (F.col("doc_id") == 4, F.lit(False)):
        got = sorted((r.doc_id or 0, r.n_tokens, r.score < 0) for r in context_mixing.score(docs, training).collect())
        assert got == [(0, 3, True), (1, 1, True), (1, 1, True), (2, 100_001, True), (3, 2, True), (4, 3, True), (4, 3, True)]
    assert context_mixing.score(docs.limit(0), F.lit(True)).count() == 0
