"""Figures about a text that tell prose from junk: how long, how repetitive,
how much of it is symbols, capitals or tables.  All of a column's texts are
measured together with array arithmetic; texts are read whole and in their
own case.  A null text has the figures of an empty one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import _hash, mix, pieces, spans_to_sums, split

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!?")] = True
_START = (np.arange(256) & 0xC0) != 0x80  # first byte of a character

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_next_equal", "n_upper", "n_digits", "n_marks", "n_bars", "n_lines")
SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _distinct(keys: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys of each of ``n`` texts; ``of`` says which text a key is from."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.bincount(of[order[new]], minlength=n)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures of :data:`COUNTS` for each text."""
    n = len(texts)
    w = split(texts, lower=False)
    of = w.text
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    in_text = lambda flags: spans_to_sums(flags[w.data], w.offsets)

    # characters in words: all that are not white space
    spaces = np.zeros(256, dtype=bool)
    spaces[[9, 10, 11, 12, 13, 32]] = True
    chars = in_text(_START & ~spaces)

    # words covered by a window of eight words that the text holds twice or more
    h, factor = w.hash, 0x9E3779B97F4A7C15
    step = 1
    while step < WINDOW and len(h) > step:
        h = h[:-step] + np.uint64(pow(factor, step, 2**64)) * h[step:]
        step *= 2
    covered = np.zeros(len(w.start) + 1, dtype=np.int32)
    if step == WINDOW and len(h):
        whole = np.flatnonzero(of[: len(h)] == of[WINDOW - 1 : WINDOW - 1 + len(h)])
        twice = whole[_repeated(h[whole] + salt[of[whole]])]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW, -1)
    repeat = spans_to_sums(np.cumsum(covered[:-1]) > 0, w.first)

    # lines with a word that equal an earlier one
    breaks = np.flatnonzero(w.data == 10)
    starts = np.union1d(w.offsets[:-1], breaks + 1)
    starts = starts[starts < len(w.data)]
    line_of = np.searchsorted(w.offsets, starts, side="right") - 1
    stop = np.minimum(np.append(breaks, len(w.data))[np.searchsorted(breaks, starts)], w.offsets[line_of + 1])
    full = np.searchsorted(w.start, stop) > np.searchsorted(w.start, starts)
    starts, stop, line_of = starts[full], stop[full], line_of[full]
    lines = np.bincount(line_of, minlength=n)
    keys = _hash(w.data, starts, stop) + salt[line_of] if len(starts) else np.zeros(0, np.uint64)

    keyed = w.hash + salt[of] if len(of) else np.zeros(0, np.uint64)
    same = np.zeros(len(keyed), dtype=bool)
    same[1:] = keyed[1:] == keyed[:-1]
    bars = np.zeros(256, dtype=bool)
    bars[124] = True
    return {
        "n_words": w.counts, "word_chars": chars, "n_symbols": in_text(_SYMBOL),
        "n_dup_lines": lines - _distinct(keys, line_of, n), "n_repeat_words": repeat,
        "n_distinct_words": _distinct(keyed, of, n), "n_next_equal": spans_to_sums(same, w.first),
        "n_upper": in_text(_UPPER), "n_digits": in_text(_DIGIT), "n_marks": in_text(_MARK),
        "n_bars": in_text(bars), "n_lines": lines,
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the figures of :data:`COUNTS` for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = {k: pa.array(v, pa.int64()) for k, v in measure(batch.column("text")).items()}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {SCHEMA}")


#: Ratios that do not depend on the length of a text, as Spark expressions over the counts.
RATIOS = {
    "mean_word_chars": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
    "next_equal_share": "n_next_equal / n_words",
    "upper_share": "n_upper / word_chars",
    "digit_share": "n_digits / word_chars",
    "mark_share": "n_marks / n_words",
    "bar_share": "n_bars / n_words",
    "words_per_line": "n_words / n_lines",
}
FEATURES = ("n_words", *RATIOS)


def features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for each text, as :func:`with_ratios` gives them."""
    found = measure(texts)
    ratios = [[found[name].astype(float) for name in ratio.split(" / ")] for ratio in RATIOS.values()]
    return np.stack([found["n_words"], *[np.divide(a, b, out=np.zeros(len(a)), where=b > 0) for a, b in ratios]], axis=1)


def with_ratios(stats: DataFrame) -> DataFrame:
    """Add the columns of :data:`RATIOS`; a ratio over nothing is 0."""
    return stats.withColumns({k: F.coalesce(F.expr(f"try_divide({' , '.join(v.split(' / '))})"), F.lit(0.0)) for k, v in RATIOS.items()})
