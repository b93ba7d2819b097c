"""Roles recovered from transcripts, and the most likely path against all paths."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from ledgerloom.llm import transcripts as t


def made_up(rng, n):
    """Made-up chats as transcripts in which one marker in six is missing."""
    rows = []
    for i in range(n):
        parts, states, roles = [], [], []
        for k in range(rng.randrange(1, 9)):
            role = 1 + k % 2
            lines = [" ".join(["word"] * rng.randrange(2, 8 if role == 1 else 60)) + ("?" if role == 1 else ".") for _ in range(1 if role == 1 else 3)]
            mark = rng.choice([f"{t.SPEAKERS[t.ROLES[role]][i % 3].title()}: ", f"### {t.ROLES[role]}\n"]) if k == 0 or rng.random() > 1 / 6 else ""
            parts.append(mark + "\n".join(lines))
            states += [2 * role] + [2 * role + 1] * (parts[-1].count("\n"))
            roles.append(t.ROLES[role])
        rows.append((i, "\n\n".join(parts), states, roles))
    return rows


def test_recovers_roles(spark):
    rng = random.Random(5)
    schema = "conv_id long, text string, states array<long>, truth array<string>"
    model = t.learn(spark.createDataFrame(made_up(rng, 300), schema))
    unseen = made_up(rng, 300)
    got = {r.conv_id: r.roles for r in t.parse(spark.createDataFrame(unseen, schema), model, "conv_id").collect()}
    assert sum(got[i] == roles for i, _, _, roles in unseen) > 285


def test_best_of_all_paths():
    rng = np.random.default_rng(3)
    model = t.TurnModel(rng.normal(size=6), rng.normal(size=(6, 6)), rng.normal(size=(6, 64)))
    for _ in range(5):
        shown = rng.integers(0, 64, 5)
        score = lambda p: model.start[p[0]] + sum(model.step[a, b] for a, b in zip(p, p[1:], strict=False)) + sum(model.shows[s, x] for s, x in zip(p, shown, strict=True))
        assert tuple(model.states(shown)) == max(product(range(6), repeat=5), key=score)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, " \n ", []), (None, "User: hi\n\nBot: a: b", [2, 4]), (4, "word " * 100_000, [2]), (5, "[x]: y", [0, 1])]
    docs = spark.createDataFrame(rows, "id long, text string, states array<long>")
    got = {(r.id, r.chat[:40]) for r in t.parse(docs, t.learn(docs), "id").collect()}
    assert {(1, ""), (None, "<|user|>\nhi\n<|end|>\n<|assistant|>\na: b\n<"[:40])} <= got
    assert t.parse(docs.limit(0), t.learn(docs.limit(0)), "id").count() == 0
