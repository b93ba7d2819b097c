"""Removing passages that an earlier document, or an earlier place in the same
one, holds already: every byte covered by a string of ``length`` bytes that
also starts earlier.

No index of the whole corpus is built.  Equal strings have equal parts, so
every string is represented by its anchor, the smallest of the hashes of its
parts (64 bytes long for strings of 100), and neighbouring strings with the same anchor form a stretch.

1. A Bloom filter learns which anchors occur more than once.  Stretches of
   other anchors cannot repeat and go no further.
2. Of equal stretches, the one in the smallest document stays and the others
   are removed whole.  This settles the inside of long repeats.
3. Where one anchor stands in different stretches, which is where repeats
   begin and end, the strings of those that stay are compared one by one.

Repeats within one text are found on the spot.  Strings are compared by
64-bit hashes.

Defined cases: texts are read as UTF-8, null as empty; rows that share a
``doc_id`` count as one place and remove nothing from each other; a null
``doc_id`` comes last; an empty table has no rows.  A cut may split a
character; what is left is given as bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.exact_copies import MAX_BITS, hash_places, holds, possibly_repeated, repeated_bits, split_by_list
from ledgerloom.llm.words import _CODES, buffers, mix, pieces
from ledgerloom.session import materialize

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 21


def anchor_size(length: int) -> int:
    """A power of two, long enough that an anchor rarely repeats by chance."""
    return 1 << (2 * length // 3).bit_length() - 1


def _hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the possible anchors, and of the strings of ``length`` bytes, that start at each byte."""
    level, size, levels = _CODES[data], 1, {1: _CODES[data]}
    while size * 2 <= length:
        level = level[:-size] * np.uint64(pow(_BASE, size, 2**64)) + level[size:]
        size *= 2
        levels[size] = level
    total, done = np.zeros(len(data) - length + 1, dtype=np.uint64), 0
    for size in sorted(levels, reverse=True):
        if done + size <= length:
            total = total * np.uint64(pow(_BASE, size, 2**64)) + levels[size][done : done + len(total)]
            done += size
    return mix(levels[anchor_size(length)]), mix(total)


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return values if size == width else best(values[: len(values) - (width - size)], values[width - size :])


class Strings:
    """All strings of ``length`` bytes within texts, in stretches that share an anchor."""

    def __init__(self, texts: pa.Array, length: int):
        data, offsets = buffers(texts)
        counts = np.maximum(0, np.diff(offsets) - length + 1)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        if len(self.text):
            anchors, hashes = _hashes(data, length)
            at = offsets[self.text] + self.start
            width = length - anchor_size(length) + 1
            anchor, self.hash = _sliding(np.minimum, anchors, width)[at], hashes[at]
            chosen = np.zeros(len(anchors) + width - 1, dtype=np.uint64)
            chosen[at + width - 1] = anchor
            self.chosen = anchors[_sliding(np.maximum, chosen, width) == anchors]  # one for each place of an anchor
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (self.text[1:] != self.text[:-1]))
            since = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            self.first = np.flatnonzero(since % length == 0)  # of each stretch; its ends then tell all of it
            self.anchor = anchor[self.first]
        else:
            self.hash, self.first, self.anchor = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
            self.chosen = self.anchor
        self.size = np.diff(np.append(self.first, len(self.text)))

    def content(self) -> np.ndarray:
        last = self.hash[self.first + self.size - 1]
        return mix(self.hash[self.first] + mix(last + self.size.astype(np.uint64)))

    def within(self, stretches: np.ndarray) -> np.ndarray:
        """The strings of some stretches."""
        return np.flatnonzero(np.repeat(stretches, self.size))


def _seen_before(strings: Strings, among: np.ndarray) -> np.ndarray:
    """Which of some strings stand earlier in their own text."""
    key = mix(strings.hash[among] + mix(strings.text[among].astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    again = np.append(False, key[order[1:]] == key[order[:-1]])[: len(order)]
    return among[order[again]]


def _runs(at: np.ndarray, text: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings as spans: text, start and end."""
    at = np.sort(at)
    cut = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(text[at]) > 0))[: len(at)])
    last = np.append(cut[1:], len(at))[: len(cut)] - 1
    return text[at[cut]], start[at[cut]], start[at[last]] + length


def _by_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Spans of bytes that stand earlier: ``doc_id``, ``text_hash``, ``start`` and
    ``end``; they may overlap.  Documents without repeats have no rows."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")

    def places(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([hash_places(Strings(b.column(0), length).chosen) for b in pieces(iter([batch]), size=_PIECE)])

    repeated = spark.sparkContext.broadcast(repeated_bits(docs.select("text"), places, MAX_BITS))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=_PIECE):
            s = Strings(batch.column("text"), length)
            maybe = holds(repeated.value, hash_places(s.anchor)).all(axis=1)
            text, start, end = _runs(_seen_before(s, s.within(maybe)), s.text, s.start, length)
            first = s.first[maybe]
            of = pa.array(np.concatenate([s.text[first], text]))
            none = pa.nulls(len(text), pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(of), batch.column("text_hash").take(of),
                pa.array(np.concatenate([s.start[first], start])), pa.array(np.concatenate([s.start[first] + s.size[maybe] - 1 + length, end])),
                pa.concat_arrays([pa.array(s.anchor[maybe].view(np.int64)), none]), pa.concat_arrays([pa.array(s.content()[maybe].view(np.int64)), none]),
            ], ["doc_id", "text_hash", "start", "end", "anchor", "content"])

    span = "doc_id long, text_hash long, start long, end long"
    found = materialize(texts.mapInArrow(stretches, span + ", anchor long, content long"), "stretches")
    inner = found.where("content is not null")
    first = inner.groupBy("content").agg(F.min("doc_id").alias("low"), F.min("anchor").alias("anchor"))
    first = materialize(first, "first-stretches")
    edges = first.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("open"))
    judged = materialize(
        inner.drop("anchor").join(first.join(edges, "anchor").select("content", "low", "open"), "content")
        .where("doc_id > low or open").select("doc_id", "text_hash", "start", "end", (F.col("doc_id") > F.col("low")).alias("later")),
        "judged-stretches",
    )
    whole = judged.where("later").drop("later")
    parts = materialize(_by_text(judged.where("not later")), "stretches-to-search")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=_PIECE):
            s = Strings(batch.column("text"), length)
            spans = batch.column("spans")
            of = np.repeat(np.arange(len(batch)), pc.list_value_length(spans).to_numpy(zero_copy_only=False).astype(np.int64))
            begin, end = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
            base = np.searchsorted(s.text, of) + begin
            n = end - begin - length + 1
            at = np.unique(np.repeat(base - np.cumsum(n) + n, n) + np.arange(n.sum()))
            of = pa.array(s.text[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("text_hash").take(of), pa.array(s.start[at]), pa.array(s.hash[at].view(np.int64))],
                ["doc_id", "text_hash", "start", "content"],
            )

    again = split_by_list(texts, F.col("text_hash"), parts.select("text_hash"))[0].join(parts, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "spans")
    singles = materialize(again.mapInArrow(strings, "doc_id long, text_hash long, start long, content long"), "strings")
    singles = possibly_repeated(singles, "content", "repeated-strings")
    earliest = singles.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("content", "low")
    later = singles.join(earliest, "content").where("doc_id > low").select("doc_id", "text_hash", "start", (F.col("start") + length).alias("end"))
    own = found.where("content is null").select("doc_id", "text_hash", "start", "end")
    return own.union(whole).union(later)


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept`` (the bytes that are left) and
    ``kept_sha256``."""
    last = F.lit(2**63 - 1)
    spans = materialize(_by_text(find_repeats(docs, length)), "repeated-spans")
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("_hash_of", F.xxhash64("text"))
    listed, others = split_by_list(texts, F.col("_hash_of"), spans.select("_hash"))
    joined = listed.join(spans, (F.coalesce("doc_id", last) == spans["_id"]) & (F.col("_hash_of") == spans["_hash"]), "left")
    joined = joined.unionByName(others, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = buffers(batch.column("text"))
            rows = []
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                text = data[a:b]
                spans = batch.column("spans")[k].values
                gone = np.zeros(len(text), dtype=bool)
                if spans is not None:
                    change = np.zeros(len(text) + 1, dtype=np.int64)
                    np.add.at(change, spans.field("start").to_numpy(), 1)
                    np.add.at(change, spans.field("end").to_numpy(), -1)
                    gone = np.cumsum(change[:-1]) > 0
                kept = text[~gone].tobytes()
                begins = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((len(text), int(gone.sum()), begins, kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return joined.select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
