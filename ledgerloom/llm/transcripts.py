"""Turning plain transcripts into chats with known roles.

In a transcript every speaker writes lines, and only some turns start with a
marker such as ``User:`` or ``### Assistant``.  A hidden Markov model reads
the lines: its states say who speaks and whether a turn begins, and each line
shows its marker, whether a blank line precedes it, whether it asks something,
and how long it is.  The most likely sequence of states (Viterbi) gives the
turns, which are then written in one canonical form.

The model is learned by counting over transcripts whose turns are known.

Defined cases: a null or blank transcript has no turns; a marker that is
written within a line is text; lines keep their wording, blank lines between
them are dropped; repeated rows are parsed each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Words that name a speaker at the start of a line.
SPEAKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "q", "question", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent"),
}
_OF = {word: 1 + i for i, role in enumerate(ROLES) for word in SPEAKERS[role]}
_MARKER = re.compile(r"\s*(?:<\|(\w+)\|>|\[(\w+)\]:?|#{1,4} *(\w+):?(?=\s*$)|\**(\w+)\** *:)\s*")
_SYMBOLS = 4 * 2 * 2 * 4


def read_marker(line: str) -> tuple[int, str]:
    """The speaker that a line names (0 for none, else 1 + its role) and the rest of the line."""
    found = _MARKER.match(line)
    role = _OF.get(next(filter(None, found.groups())).lower(), 0) if found else 0
    return (role, line[found.end() :]) if role else (0, line)


def read_lines(text: str | None) -> tuple[np.ndarray, list[str], list[str]]:
    """What each line shows as one number, the lines, and the lines without their markers."""
    shown, lines, bare = [], [], []
    gap = True
    for line in (text or "").split("\n"):
        if not line.strip():
            gap = True
            continue
        role, rest = read_marker(line)
        length = min(3, len(rest) // 80)
        shown.append(((role * 2 + gap) * 2 + rest.rstrip().endswith("?")) * 4 + length)
        lines.append(line)
        bare.append(rest)
        gap = False
    return np.array(shown, dtype=np.int64), lines, bare


@dataclass
class TurnModel:
    """Log probabilities; state 2 * role begins a turn, 2 * role + 1 goes on."""

    start: np.ndarray
    step: np.ndarray
    shows: np.ndarray

    def states(self, shown: np.ndarray) -> np.ndarray:
        """The most likely states of a transcript's lines."""
        if not len(shown):
            return np.zeros(0, dtype=np.int64)
        back = np.zeros((len(shown), len(self.start)), dtype=np.int64)
        best = self.start + self.shows[:, shown[0]]
        for i, symbol in enumerate(shown[1:], 1):
            options = best[:, None] + self.step
            back[i] = options.argmax(axis=0)
            best = options.max(axis=0) + self.shows[:, symbol]
        path = [int(best.argmax())]
        for i in range(len(shown) - 1, 0, -1):
            path.append(int(back[i][path[-1]]))
        return np.array(path[::-1])


def learn(known: DataFrame) -> TurnModel:
    """Count over transcripts with known turns: ``text``, and for each line
    that is not blank its state in ``states``."""
    n = 2 * len(ROLES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + n * n + n * _SYMBOLS, dtype=np.int64)
        for batch in batches:
            for text, states in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                shown = read_lines(text.as_py())[0]
                states = np.array(states or [], dtype=np.int64)
                if len(states) and len(states) == len(shown):
                    total[states[0]] += 1
                    np.add.at(total, n + states[:-1] * n + states[1:], 1)
                    np.add.at(total, n + n * n + states * _SYMBOLS + shown, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    counts = np.full(n + n * n + n * _SYMBOLS, 0.1)
    for cell, seen in known.select("text", "states").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] += seen
    start, step, shows = counts[:n], counts[n : n + n * n].reshape(n, n), counts[n + n * n :].reshape(n, _SYMBOLS)
    start[1::2] = 0  # a transcript begins with a turn
    for role in range(len(ROLES)):  # only the speaker of a turn goes on with it
        step[[s for s in range(n) if s // 2 != role], 2 * role + 1] = 0
    with np.errstate(divide="ignore"):
        return TurnModel(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, step, shows)))


def render(roles: Sequence[str], turns: Sequence[str]) -> str:
    """The canonical form of a chat."""
    return "".join(f"<|{role}|>\n{turn}\n<|end|>\n" for role, turn in zip(roles, turns, strict=True))


def parse(transcripts: DataFrame, model: TurnModel, key: str) -> DataFrame:
    """One row for each transcript: its ``key``, ``roles`` and ``turns`` in order, and the ``chat`` in canonical form."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    kind = transcripts.schema[key].dataType.simpleString()
    texts = pa.list_(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, turns = [], []
            for text in batch.column(1):
                shown, lines, bare = read_lines(text.as_py())
                found: list[tuple[str, list[str]]] = []
                for state, line, rest in zip(shared.value.states(shown).tolist(), lines, bare, strict=True):
                    if state % 2 == 0:
                        found.append((ROLES[state // 2], [rest] if rest.strip() else []))
                    else:
                        found[-1][1].append(line)
                roles.append([role for role, _ in found])
                turns.append(["\n".join(t) for _, t in found])
            chats = [render(*x) for x in zip(roles, turns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(roles, texts), pa.array(turns, texts), pa.array(chats, pa.string())], [key, "roles", "turns", "chat"])

    return transcripts.select(key, "text").mapInArrow(run, f"`{key}` {kind}, roles array<string>, turns array<string>, chat string")
