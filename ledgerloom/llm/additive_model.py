"""A quality classifier that can be read: a generalised additive model with
pairwise interactions.

Every feature has a lookup table from its bin to a number, and so has every
chosen pair of features.  A document's score is the logistic function of the
sum of its numbers.  The tables are learned by boosting: round after round,
each feature in turn gets a shallow tree fitted to what the model still gets
wrong, and the tree's leaves are added to its table.  Pairs follow once the
single features are settled; those that explain most of the rest are kept.

Training takes a bounded sample of labelled rows (``max_rows``), since a few
thousand rows settle tables this small.  Scoring covers all rows and is one
addition per table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text_stats import FEATURES, features
from ledgerloom.llm.words import pieces


@dataclass
class AdditiveModel:
    features: tuple[str, ...]
    edges: list[np.ndarray]  # upper edges of the bins of each feature
    tables: list[np.ndarray]
    intercept: float
    coarse: list[np.ndarray] = field(default_factory=list)  # bin to wide bin, for pairs
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        rows = np.nan_to_num(rows)
        return np.stack([np.searchsorted(e, rows[:, i]) for i, e in enumerate(self.edges)], axis=1)

    def logit(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.intercept)
        for i, table in enumerate(self.tables):
            out += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            out += table[self.coarse[i][bins[:, i]], self.coarse[j][bins[:, j]]]
        return out

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(self.bins(rows)), -30, 30)))


def _leaf(g: float | np.ndarray, h: float | np.ndarray) -> float | np.ndarray:
    return g / (h + 2.0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Values of a shallow tree over ordered bins with gradient ``g`` and weight ``h``."""
    out, parts = np.zeros(len(g)), [(0, len(g))]

    def best(a: int, b: int) -> tuple[float, int]:
        left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
        all_g, all_h = g[a:b].sum(), h[a:b].sum()
        if not len(left_g):
            return 0.0, a
        gain = left_g * _leaf(left_g, left_h) + (all_g - left_g) * _leaf(all_g - left_g, all_h - left_h) - all_g * _leaf(all_g, all_h)
        return float(gain.max()), a + 1 + int(gain.argmax())

    while len(parts) < leaves:
        (gain, at), part = max((best(*p), p) for p in parts)
        if gain <= 1e-9:
            break
        parts.remove(part)
        parts += [(part[0], at), (at, part[1])]
    for a, b in parts:
        out[a:b] = _leaf(g[a:b].sum(), h[a:b].sum())
    return out


def fit(rows: np.ndarray, label: np.ndarray, names: Sequence[str] = FEATURES, bins: int = 48, wide: int = 8,
        rounds: int = 120, pair_rounds: int = 40, pairs: int = 8, rate: float = 0.15) -> AdditiveModel:
    """Learn from ``rows`` (one column per feature) and 0/1 labels.  Without
    rows of both labels every score is the share of ones (0.5 without rows)."""
    rows = np.nan_to_num(np.asarray(rows, dtype=float).reshape(-1, len(names)))
    label = np.asarray(label, dtype=float)
    share = np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    model = AdditiveModel(tuple(names), edges, [np.zeros(len(e) + 1) for e in edges], float(np.log(share / (1 - share))))
    model.coarse = [np.arange(len(e) + 1) * wide // (len(e) + 1) for e in edges]
    if len(np.unique(label)) < 2:
        return model
    b = model.bins(rows)
    logit = model.logit(b)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            p = 1 / (1 + np.exp(-logit))
            step = rate * _tree(np.bincount(b[:, i], label - p, len(table)), np.bincount(b[:, i], p * (1 - p), len(table)), 4)
            table += step
            logit += step[b[:, i]]

    c = np.stack([model.coarse[i][b[:, i]] for i in range(len(edges))], axis=1)

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        p, cell = 1 / (1 + np.exp(-logit)), c[:, i] * wide + c[:, j]
        return np.bincount(cell, label - p, wide * wide), np.bincount(cell, p * (1 - p), wide * wide)

    def gain(pair: tuple[int, int]) -> float:
        g, h = grid(*pair)
        return float((g * _leaf(g, h)).sum())

    chosen = sorted(combinations(range(len(edges)), 2), key=gain, reverse=True)[:pairs]
    model.pairs = {pair: np.zeros((wide, wide)) for pair in chosen}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            g, h = (x.reshape(wide, wide) for x in grid(i, j))
            # a tree of depth two: the best cut of one feature, then of the other on either side
            cut = max(range(1, wide), key=lambda k: sum(float((s := g[part].sum(0)) @ _leaf(s, h[part].sum(0))) for part in (slice(0, k), slice(k, wide))))
            step = np.empty_like(table)
            for part in (slice(0, cut), slice(cut, wide)):
                step[part] = _tree(g[part].sum(0), h[part].sum(0), 2)
            table += rate * step
            logit += rate * step[c[:, i], c[:, j]]
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` documents, chosen by a
    hash of their id.  Null labels are left out."""
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col(label)]
    chosen = labels.where(F.col(label).isNotNull()).orderBy(*order).limit(max_rows).select("doc_id", F.col(label).cast("double").alias("_label"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["label", "features"])

    found = texts.mapInArrow(run, "label double, features array<double>").toArrow().to_pydict()
    rows = sorted(zip(found["features"], found["label"], strict=True))  # the same order in every run, then mixed
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    return np.array([r[0] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows])


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.predict(features(batch.column("text"))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, at_least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``at_least`` so much."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(shared.value.predict(features(batch.column("text"))) >= at_least))

    return docs.mapInArrow(run, docs.schema)
