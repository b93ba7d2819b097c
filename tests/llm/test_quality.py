"""Text statistics against a plain count, and the two quality models on held-out labels."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import additive_model, decision_list, jobs
from ledgerloom.llm.text_stats import measure, text_statistics
from ledgerloom.llm.words import WORD

WORDS = re.compile(WORD)


def plain(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_lines": len(lines),
        "n_distinct_words": len(set(words)), "n_next_equal": sum(a == b for a, b in zip(words, words[1:], strict=False)),
    }


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab|é \n\t\x1f", max_size=120), max_size=8))
def test_measure_equals_plain_counts(texts):
    found = measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {k: int(found[k][i]) for k in plain(text)} == plain(text)


def test_statistics_of_odd_rows(spark):
    rows = [(1, None, "x"), (1, "a b", "x"), (None, "", None), (4, "w " * 200_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")  # a column named like a result
    got = {(r.doc_id, r.n_words) for r in text_statistics(docs).collect()}
    assert got == {(1, 0), (1, 2), (None, 0), (4, 200_000)}
    assert text_statistics(docs.limit(0)).count() == 0


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(int)  # neither feature tells anything alone
    model = additive_model.fit(x[:4000], y[:4000], "abc")
    assert ((model.predict(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9


def test_models_without_labels():
    assert additive_model.fit(np.zeros((0, 2)), [], "ab").predict(np.ones((1, 2)))[0] == 0.5
    assert decision_list.learn(np.zeros((0, 2)), [], ["a", "b"]) == []


def test_decision_list_finds_thresholds():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    bad = (x[:, 0] > 0.8) | ((x[:, 1] < 0.3) & (x[:, 2] > 0.6))
    rules = decision_list.learn(x, bad, "abc")
    hit = np.zeros(3000, dtype=bool)
    for rule in rules:
        hit |= decision_list._covers(rule, dict(zip("abc", x.T, strict=True)), 3000)
    assert (hit == bad).mean() > 0.93


def test_quality_on_held_out_labels(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scored = jobs.quality_scores(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95
    ruled = jobs.quality_rules(spark, root).join(labels, "doc_id").toPandas()
    good = ruled[(ruled.quality == 1) & ~ruled.base_failed]
    assert good.kept.mean() > 0.98
    assert ruled[ruled.quality == 0].kept.mean() < 0.2
    print((scored.predicted == scored.quality).mean(), good.kept.mean(), ruled[ruled.quality == 0].kept.mean())
