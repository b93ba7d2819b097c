"""Quality rules learned as a decision list.

Rules are conjunctions of thresholds such as ``symbol_share > 0.12 AND
n_words <= 300``.  Sequential covering learns them one by one: a rule grows,
condition by condition, towards rows labelled bad that no earlier rule
covers, is pruned on rows set aside, and joins the list if it is right often
enough there.  The list becomes one Spark conditional expression, so applying
it needs no Python and anyone can read why a document was rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A rule is a conjunction of (feature, is_greater, threshold).
Rule = list[tuple[str, bool, float]]


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, dtype=bool)
    for name, greater, at in rule:
        hit &= rows[name] > at if greater else rows[name] <= at
    return hit


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, candidates: dict[str, np.ndarray], most: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = []
    hit = np.ones(len(bad), dtype=bool)
    while len(rule) < most and not bad[hit].all():
        was, best = np.log2(bad[hit].mean()), (1e-6, None)
        for name, cuts in candidates.items():
            values = rows[name][hit]
            at = np.searchsorted(cuts, values)  # value <= cuts[k] exactly if at <= k
            p = np.cumsum(np.bincount(at, bad[hit], len(cuts) + 1))
            n = np.cumsum(np.bincount(at, minlength=len(cuts) + 1))
            for greater in (False, True):
                good_p, all_n = (p[-1] - p[:-1], n[-1] - n[:-1]) if greater else (p[:-1], n[:-1])
                gain = np.where(good_p > 0, good_p * (np.log2(np.maximum(good_p, 1e-9) / np.maximum(all_n, 1)) - was), 0)
                if len(gain) and gain.max() > best[0]:
                    best = (float(gain.max()), (name, greater, float(cuts[gain.argmax()])))
        if best[1] is None:
            break
        rule.append(best[1])
        hit &= _covers([best[1]], rows, len(bad))
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The prefix of the rule that separates rows set aside best, how often it is right, and how many it covers."""
    tried = []
    for k in range(len(rule), 0, -1):
        hit = _covers(rule[:k], rows, len(bad))
        right, n = int(bad[hit].sum()), int(hit.sum())
        tried.append(((2 * right - n) / max(n, 1), n, k, right / max(n, 1)))
    _, n, k, precision = max(tried)
    return rule[:k], precision, n


def learn(rows: np.ndarray, bad: np.ndarray, features: Sequence[str], max_rules: int = 24,
          max_conditions: int = 4, min_precision: float = 0.75, min_covered: int = 3) -> list[Rule]:
    """Rules for rows labelled ``bad``, in the order in which they apply.
    Without rows of both kinds there are no rules, and nothing is rejected."""
    bad = np.asarray(bad, dtype=bool)
    columns = {name: np.asarray(rows, dtype=float).reshape(-1, len(features))[:, i] for i, name in enumerate(features)}
    candidates = {k: np.unique(np.quantile(v, np.linspace(0, 1, 65)[1:-1])) if len(v) else v for k, v in columns.items()}
    aside = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules and bad[left & ~aside].any():
        part = lambda rows_of: {k: v[rows_of] for k, v in columns.items()}
        rule = _grow(part(left & ~aside), bad[left & ~aside], candidates, max_conditions)
        if not rule:
            break
        rule, precision, n = _prune(rule, part(left & aside), bad[left & aside])
        if n < min_covered or precision < min_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, columns, len(bad))
    return rules


def kept(rules: list[Rule]) -> Column:
    """False for the rows that a rule rejects; the first rule that applies decides."""
    out = None
    for rule in rules:
        hit = F.lit(True)
        for name, greater, at in rule:
            hit = hit & (F.col(name) > F.lit(at) if greater else F.col(name) <= F.lit(at))
        out = F.when(hit, F.lit(False)) if out is None else out.when(hit, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))
