"""A language model that predicts texts bit by bit by mixing many guesses.

A text is one stream of bytes, closed by an end mark.  Each byte is a short
series of yes-no decisions (a Huffman code, so frequent bytes take few).
Several predictors guess each decision, each from another context: the last
one to six bytes, across words; the beginning of the current word; and that
together with the word before it.  A predictor is a table of odds that hashed
contexts share.  One more guesses the byte that followed the last six bytes
the last time they stood in this text, so passages that repeat cost little.
A gate, how long such guesses have come true, picks the weights by which the
log odds are added up, and a last table refines the sum by how often such a
prediction came true.

The model learns from all training texts: all tasks count the decisions in
each context; then each task learns weights online, and the weights of all
tasks are averaged.  There, each decision is predicted without its own count.
A text is scored from these weights on, and they adapt to it: after every few
bytes they are corrected by the errors made in them.  Texts are scored side by
side, each with weights of its own, so a score depends on its text and the
model only.  The tables have a fixed size, so they are safe to broadcast.

Beside it stands a base score by word frequencies alone.  Word counts grow
with the corpus and are joined to the texts, not broadcast.

Defined cases: a null text is an empty one, just an end mark; repeated rows
are scored each; without training texts the model starts with even odds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import SPACES, buffers, pieces, prefix_hashes, split
from ledgerloom.session import materialize

ORDERS = (1, 2, 3, 4, 6)  # bytes of context
TABLES = len(ORDERS) + 2  # and two for words
INPUTS = TABLES + 1  # and the repeated passage
SLOT_BITS = 21
GATES, STEPS = 8, 32
END = 255  # no byte of UTF-8
END_HASH = -1  # stands for the end mark among word hashes
RATE = 0.2  # of the weights of a text
TURN = 32  # bytes of a text between corrections of its weights
SIDE_BY_SIDE = 512  # texts
PIECE = 16 << 20  # bytes of text whose words are looked up together
_BLOCK = 2 << 20  # bytes of text whose contexts are found together
_PAD = max(ORDERS)
_RUNS = np.array([1 + min(int(n + 1).bit_length() - 1, GATES - 2) for n in range(1 << (GATES - 2))], dtype=np.uint8)


class Code:
    """A prefix code for bytes: the node and direction of each decision."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, i, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        parent: dict[int, tuple[int, int]] = {}
        for node in range(256, 511):
            (a, _, x), (b, _, y) = heapq.heappop(heap), heapq.heappop(heap)
            parent[x], parent[y] = (node, 0), (node, 1)
            heapq.heappush(heap, (a + b, node, node))
        paths = []
        for byte in range(256):
            path, at = [], byte
            while at in parent:
                at, way = parent[at]
                path.append(2 * (at - 256) + way)
            paths.append(path[::-1])
        self.length = np.array([len(p) for p in paths])
        self.first = np.cumsum(self.length) - self.length
        self.steps = np.array([s for p in paths for s in p], dtype=np.uint32)


@dataclass
class Decisions:
    """The decisions of the next few bytes of some texts."""

    text: np.ndarray  # of each decision, numbered within ``texts``
    way: np.ndarray
    gate: np.ndarray
    slots: list[np.ndarray]  # of each table
    repeat: np.ndarray  # 1 or -1 if a repeated passage would go on with yes or no, else 0
    texts: np.ndarray


@dataclass
class Stream:
    """The bytes of texts in a row, each after an empty context and before an end mark."""

    data: np.ndarray
    first: np.ndarray  # byte of each text
    end: np.ndarray  # mark of each text

    @classmethod
    def of(cls, texts: pa.Array) -> Stream:
        letters, offsets = buffers(texts)
        shift = _PAD + (_PAD + 1) * np.arange(len(texts))
        data = np.zeros(len(letters) + (_PAD + 1) * len(texts), dtype=np.uint8)
        data[np.arange(len(letters)) + np.repeat(shift, np.diff(offsets))] = letters
        first, end = offsets[:-1] + shift, offsets[1:] + shift
        data[end] = END
        return cls(data, first, end)

    def contexts(self) -> list[np.ndarray]:
        """A hash of what stands before each byte, for each table."""
        keys, key = [], np.zeros(len(self.data), dtype=np.uint32)
        for back in range(1, _PAD + 1):
            key[back:] = (key[back:] + self.data[:-back] + np.uint32(1)) * np.uint32(0x9E3779B1)
            key ^= key >> np.uint32(15)
            if back in ORDERS:
                keys.append(key.copy())
        starts = np.zeros(len(self.data), dtype=np.int64)
        starts[1:] = np.where(SPACES[self.data[:-1]] | (self.data[:-1] == 0), np.arange(1, len(self.data)), 0)
        starts = np.maximum.accumulate(starts)
        word = prefix_hashes(self.data, starts)
        both = word + word[starts - 1] * np.uint64(0xD6E8FEB86659FD93)
        return keys + [((w * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(32)).astype(np.uint32) for w in (word, both)]

    def repeats(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, the one that followed the same ``key`` the last time
        in its text, and the gate: 0 if there is none, else by the number of
        such guesses in a row that have just come true."""
        place = np.arange(len(self.data))
        ordered = np.sort(key.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64))
        at, same = (ordered & np.uint64(0xFFFFFFFF)).astype(np.int64), np.diff(ordered >> np.uint64(32)) == 0
        then = np.full(len(place), -1)
        then[at[1:][same]] = at[:-1][same]
        begin = np.zeros(len(place), dtype=np.int64)
        begin[self.first] = self.first
        there = then >= np.maximum(np.maximum.accumulate(begin), 1)
        guess = np.where(there, self.data[then], 0)
        wrong = np.maximum.accumulate(np.where(there & (guess == self.data), 0, place))
        run = place - 1 - np.concatenate([[-1], wrong[:-1]])
        return guess, np.where(there, _RUNS[np.minimum(run, len(_RUNS) - 1)], 0)

    def decisions(self, code: Code) -> Iterator[Decisions]:
        """Some texts at a time, a few bytes of each at a time, in order."""
        if not len(self.first):
            return
        keys = self.contexts()
        guess, gates = self.repeats(keys[len(ORDERS) - 1])
        by_length = np.argsort(self.first - self.end, kind="stable")
        for group in range(0, len(by_length), SIDE_BY_SIDE):
            texts = by_length[group : group + SIDE_BY_SIDE]
            size = self.end[texts] - self.first[texts] + 1
            for done in range(0, int(size[0]), TURN):
                open_texts = texts[: np.searchsorted(-size, -done)]
                n = np.minimum(size[: len(open_texts)] - done, TURN)
                byte_text = np.repeat(np.arange(len(n)), n)
                where = np.arange(len(byte_text)) + np.repeat(self.first[open_texts] + done - (np.cumsum(n) - n), n)
                byte = self.data[where]
                n = code.length[byte]
                begins = np.cumsum(n) - n
                place = np.arange(int(n.sum()))
                steps = code.steps[np.repeat(code.first[byte] - begins, n) + place]
                other = code.steps.take(np.repeat(code.first[guess[where]] - begins, n) + place, mode="clip")
                gate = np.repeat(gates[where], n)
                agrees = (other >> np.uint32(1) == steps >> np.uint32(1)) & (gate > 0)
                node = (steps >> np.uint32(1)) * np.uint32(0x85EBCA6B)
                yield Decisions(
                    np.repeat(byte_text, n), (steps & np.uint32(1)).astype(np.float32), gate,
                    [((np.repeat(key[where], n) + node) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - SLOT_BITS) for key in keys],
                    np.where(agrees, 2 * (other & np.uint32(1)).astype(np.float32) - 1, np.float32(0)), open_texts,
                )


@dataclass
class Model:
    code: Code
    odds: np.ndarray  # log odds of a slot, for each table
    weights: np.ndarray  # for each gate and input
    refined: np.ndarray  # log odds for each gate and step of the prediction

    def log2(self, stream: Stream) -> np.ndarray:
        """The log2 probability of each text."""
        total = np.zeros(len(stream.first))
        weights = np.tile(self.weights.astype(np.float32), (len(total), 1, 1))
        for d in stream.decisions(self.code):
            own = weights[d.texts].reshape(-1, INPUTS)
            cell = d.text * GATES + d.gate
            inputs = [odds.take(s) for odds, s in zip(self.odds, d.slots, strict=True)] + [d.repeat]
            x = _mix(own, cell, inputs)
            own += RATE * _errors(d.way, x, cell, inputs, len(own))
            weights[d.texts] = own.reshape(-1, GATES, INPUTS)
            x = (x + self.refined[d.gate, _step(x)]) / 2
            total[d.texts] -= np.bincount(d.text, np.log1p(np.exp(np.where(d.way > 0, -x, x))), len(d.texts))
        return total / np.log(2)


def _mix(weights: np.ndarray, cell: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
    return np.clip(sum(w.take(cell) * o for w, o in zip(np.ascontiguousarray(weights.T), inputs, strict=True)), -12, 12)


def _errors(way: np.ndarray, x: np.ndarray, cell: np.ndarray, inputs: list[np.ndarray], cells: int) -> np.ndarray:
    """How far to move the weights of each cell: the mean of error times input, less where decisions are few."""
    wrong = way - 1 / (1 + np.exp(-x))
    n = np.bincount(cell, minlength=cells) + 20
    return np.stack([np.bincount(cell, wrong * o, cells) / n for o in inputs], axis=1).astype(np.float32)


def _step(x: np.ndarray) -> np.ndarray:
    return ((x + 12) * ((STEPS - 1) / 24) + 0.5).astype(np.int64)


def _log_odds(no, yes):
    return np.log((yes + np.float32(0.3)) / (no + np.float32(0.3)))


def count_bytes(docs: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, dtype=np.int64)
        for batch in pieces(batches):
            total += np.bincount(buffers(batch.column("text"))[0], minlength=256)
            total[END] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    rows = docs.select("text").mapInArrow(run, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    return np.array([n for _, n in sorted(tuple(r) for r in rows)] or [0] * 256)


def add_contexts(total: np.ndarray, texts: pa.Array, code: Code) -> None:
    """Add to ``total`` how often each slot of each table sees a no and a yes."""
    for d in Stream.of(texts).decisions(code):
        way = d.way.astype(np.uint32)
        for counts, slot in zip(total, d.slots, strict=True):
            np.add.at(counts, 2 * slot + way, np.uint32(1))


def count_contexts(docs: DataFrame, code: Code) -> np.ndarray:
    """How often each slot of each table saw a no and a yes."""
    slots, part = 1 << SLOT_BITS, 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TABLES, 2 * slots), dtype=np.uint32)
        for batch in pieces(batches, size=_BLOCK):
            add_contexts(total, batch.column("text"), code)
        flat = total.reshape(-1, part)
        for i in np.flatnonzero(flat.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"part": [int(i)], "counts": [pa.compress(flat[i].tobytes(), "zstd", asbytes=True)]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = np.frombuffer(pa.decompress(packed, 4 * part, "zstd"), dtype=np.uint32)
                merged[i] = merged.get(i, 0) + counts.astype(np.float32)
        for i, counts in merged.items():
            yield pa.RecordBatch.from_pydict({"part": [i], "counts": [pa.compress(counts.tobytes(), "zstd", asbytes=True)]})

    schema = "part long, counts binary"
    rows = docs.select("text").mapInArrow(run, schema).repartition("part").mapInArrow(merge, schema)
    out = np.zeros((TABLES * 2 * slots // part, part), dtype=np.float32)
    for row in rows.toLocalIterator():  # the tables, 120 MB in all
        out[row.part] = np.frombuffer(pa.decompress(row.counts, 4 * part, "zstd"), dtype=np.float32)
    return out.reshape(TABLES, slots, 2)


def without_own(counts: np.ndarray) -> np.ndarray:
    """The log odds of each slot without one no, and without one yes."""
    no, yes = counts[..., 0], counts[..., 1]
    out = np.empty_like(counts)
    out[..., 0] = _log_odds(np.maximum(no - 1, 0), yes)
    out[..., 1] = _log_odds(no, np.maximum(yes - 1, 0))
    return out.reshape(len(counts), -1)


def learn_weights(batches: Iterator[pa.RecordBatch], code: Code, odds: np.ndarray, rate: float) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of decisions, the weights after them, and for each gate and
    step of the prediction how often it was made and came out as yes."""
    weights = np.full((GATES, INPUTS), 1.5 / INPUTS, dtype=np.float32)
    came, seen = np.zeros((2, GATES * STEPS)), 0
    for batch in pieces(batches, size=_BLOCK):
        for d in Stream.of(batch.column("text")).decisions(code):
            way = d.way.astype(np.uint32)
            inputs = [table.take(2 * slot + way) for table, slot in zip(odds, d.slots, strict=True)] + [d.repeat]
            x = _mix(weights, d.gate, inputs)
            weights += rate * _errors(d.way, x, d.gate, inputs, GATES)
            cell = d.gate.astype(np.int64) * STEPS + _step(x)
            came += [np.bincount(cell, minlength=GATES * STEPS), np.bincount(cell, d.way, GATES * STEPS)]
            seen += len(d.way)
    return seen, weights, came


def refine(came: np.ndarray) -> np.ndarray:
    """The log odds of a yes for each gate and step of the prediction."""
    n, yes = came.reshape(2, GATES, STEPS)
    prior = 1 / (1 + np.exp(-np.linspace(-12, 12, STEPS)))
    return np.log((yes + 20 * prior) / (n - yes + 20 * (1 - prior))).astype(np.float32)


def learn(docs: DataFrame, rate: float = 0.05) -> Model:
    """The model of all texts of ``docs``."""
    code = Code(count_bytes(docs))
    counts = count_contexts(docs, code)
    shared = docs.sparkSession.sparkContext.broadcast(without_own(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, weights, came = learn_weights(batches, code, shared.value, rate)
        yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [(weights * float(seen)).ravel().tolist()], "came": [came.ravel().tolist()]})

    tasks = docs.select("text").mapInArrow(run, "seen long, weights array<double>, came array<double>")
    sums = tasks.select("seen", F.posexplode(F.concat("weights", "came"))).groupBy("pos").agg(F.sum("col"), F.sum("seen")).collect()
    shared.unpersist()
    values = np.array([v for _, v, _ in sorted(tuple(r) for r in sums)] or [0.0] * (GATES * (INPUTS + 2 * STEPS)))
    weights = values[: GATES * INPUTS].reshape(GATES, -1) / max(1, sums[0][2] if sums else 1)
    return Model(code, _log_odds(counts[..., 0], counts[..., 1]), weights.astype(np.float32), refine(values[GATES * INPUTS :]))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of texts, each text closed by an end mark, and where each text begins."""
    w = split(texts)
    n = w.counts + 1
    hashes = np.full(int(n.sum()), END_HASH)
    hashes[np.arange(len(w.hash)) + w.text] = w.hash.view(np.int64)
    return hashes, np.cumsum(n) - n


def count_words(docs: DataFrame) -> DataFrame:
    """One row for each distinct token: ``hash`` and its number ``c``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=PIECE):
            hashes, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n)], ["hash", "c"])

    return docs.select("text").mapInArrow(run, "hash long, c long").groupBy("hash").agg(F.sum("c").alias("c"))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that occur in the texts for which ``training`` is true),
    ``train_tokens`` (all tokens there), ``base_score`` (log10 probability by
    smoothed word frequencies alone) and ``score`` (log10 probability of the
    text, byte by byte, by the model)."""
    known = materialize(count_words(docs.where(training)), "word-counts")
    total, distinct = known.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    model = docs.sparkSession.sparkContext.broadcast(learn(docs.where(training)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=PIECE):
            hashes, first = tokens(batch.column("text"))
            hashes, word = np.unique(hashes, return_inverse=True)
            bits = np.concatenate([model.value.log2(Stream.of(part.column("text"))) for part in pieces(iter([batch]), size=_BLOCK)])
            yield pa.RecordBatch.from_pydict({
                "doc_ids": [batch.column("doc_id").to_pylist()], "scores": [bits * np.log10(2)],
                "first": [first], "word": [word.astype(np.int32)], "hashes": [hashes],
            })

    texts = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(read, "doc_ids array<long>, scores array<double>, first array<long>, word array<int>, hashes array<long>")
        .withColumn("piece", F.monotonically_increasing_id()),
        "scored-texts",
    )
    wanted = texts.select("piece", F.posexplode("hashes").alias("i", "hash"))
    found = wanted.join(known, "hash").groupBy("piece").agg(F.collect_list(F.struct("i", "c")).alias("found"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids, scores, first, word = (batch.column(name)[k].values for name in ("doc_ids", "scores", "first", "word"))
                first, word = first.to_numpy(), word.to_numpy()
                c = np.zeros(int(word.max()) + 1, dtype=np.int64)
                if (f := batch.column("found")[k].values) is not None:
                    c[f.field("i").to_numpy()] = f.field("c").to_numpy()
                base = np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.diff(np.append(first, len(word)))), pa.array(np.add.reduceat((c > 0).astype(np.int64)[word], first)),
                    pa.array(np.add.reduceat(base[word], first)), scores,
                ], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = texts.drop("hashes").join(found, "piece", "left").select("doc_ids", "scores", "first", "word", "found").mapInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return rows.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
