"""Benchmark decontamination: find passages of test items in documents, and
remove them.

A window is ``size`` consecutive terms of an item; a shorter item is one
window as a whole.  The windows of the items are broadcast as a set of
hashes.  One scan of the documents hashes their own windows, looks them up,
and compares the terms themselves wherever a hash is found.  Nothing is
shuffled.

Items are read in blocks of ``BLOCK_BYTES`` of text (one item at least), so
what is broadcast has a bound.  Test sets are mostly smaller than one block;
for each further block the documents are scanned once more.

Defined cases: null texts, and texts without terms, overlap with nothing and
stay as they are; repeated documents are each judged; items that share their
id count as one item, and so do those without an id; without items nothing
is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.terms import free_name, split_terms
from ledgerloom.llm.words import Words, mix, pieces, spans_to_sums
from ledgerloom.session import materialize

BLOCK_BYTES = 16 << 20
_SLOTS = 1 << 22  # a first, rough lookup of a hash
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_OVERLAP = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, end: long>>>"


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of each window of ``size`` words within a text."""
    n = len(words.start) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = words.hash[:n].copy()
    for k in range(1, size):
        found = found * _FACTOR + words.hash[k : k + n]
    text = words.text
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return at, mix(found[at] + np.uint64(size))


class Windows:
    """The windows of a block of items."""

    def __init__(self, ids: list[str | None], texts: list[str | None], size: int):
        self.ids = ids
        words = split_terms(pa.array(texts, pa.large_string()))
        lengths = np.minimum(words.counts, size)
        found = []
        for k in np.unique(lengths[lengths > 0]).tolist():
            at, hashes = window_hashes(words, k)
            of = words.text[at]
            mine = lengths[of] == k
            found += zip(hashes[mine].tolist(), at[mine].tolist(), [k] * int(mine.sum()), of[mine].tolist(), strict=True)
        items: dict[tuple[int, bytes], set[int]] = {}
        for h, at, k, of in found:
            passage = normal(words.data[words.start[at] : words.end[at + k - 1]].tobytes())
            items.setdefault((h, passage), set()).add(of)
        self.sizes = sorted({k for _, _, k, _ in found})
        self.items: dict[int, dict[bytes, list[int]]] = {}
        for (h, passage), holders in items.items():
            self.items.setdefault(h, {})[passage] = sorted(holders)
        self.hashes = np.sort(np.fromiter(self.items, np.uint64, len(self.items)))
        self.slots = np.packbits(np.bincount((self.hashes % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS) > 0)

    def places(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """First word, number of words and items of each window that occurs in ``words``."""
        for size in self.sizes:
            at, hashes = window_hashes(words, size)
            slot = (hashes % np.uint64(_SLOTS)).astype(np.int64)
            maybe = np.flatnonzero((self.slots[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
            maybe = maybe[np.isin(hashes[maybe], self.hashes)]
            for first, h in zip(at[maybe].tolist(), hashes[maybe].tolist(), strict=True):
                passage = normal(words.data[words.start[first] : words.end[first + size - 1]].tobytes())
                if passage in self.items[h]:
                    yield first, size, self.items[h][passage]


def normal(passage: bytes) -> bytes:
    """Terms with one space between them."""
    return b" ".join(passage.split())


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Ids and texts of the items, a block at a time."""
    ids: list[str | None] = []
    texts: list[str | None] = []
    held = 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        length = len((text or "").encode())
        if ids and held + length > block_bytes:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(item_id)
        texts.append(text)
        held += length
    yield ids, texts


def _scan(rows: DataFrame, overlap: str, windows: Windows) -> DataFrame:
    """Add to the column ``overlap`` what ``rows`` share with a block of items."""
    sent = rows.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_terms(batch.column("text"))
            place = batch.schema.get_field_index(overlap)
            known = batch.column(place).to_pylist()
            hit = np.zeros(len(words.start) + 1, dtype=np.int64)
            items: dict[int, set[str | None]] = {}
            for i, earlier in enumerate(known):
                if earlier and earlier["items"]:
                    items[i] = set(earlier["items"])
                    for span in earlier["spans"]:
                        for edge, step in ((span["start"], 1), (span["end"], -1)):
                            hit[np.searchsorted(words.start, words.offsets[i] + edge)] += step
            text = words.text
            for first, size, holders in sent.value.places(words):
                hit[first] += 1
                hit[first + size] -= 1
                items.setdefault(int(text[first]), set()).update(sent.value.ids[i] for i in holders)
            hit = np.cumsum(hit)[:-1] > 0
            n_hit = spans_to_sums(hit, words.first)
            found = []
            for i, n in enumerate(words.counts.tolist()):
                spans = []
                if i in items:
                    a, b = words.first[i], words.first[i + 1]
                    edges = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)) + a
                    spans = [
                        {"start": int(words.start[s] - words.offsets[i]), "end": int(words.end[e - 1] - words.offsets[i])}
                        for s, e in zip(edges[::2], edges[1::2], strict=True)
                    ]
                found.append({
                    "n_words": n, "n_hit": int(n_hit[i]), "spans": spans,
                    "items": sorted(items.get(i, ()), key=lambda x: (x is not None, x)),
                })
            yield batch.set_column(place, batch.schema.field(place), pa.array(found, batch.schema.field(place).type))

    return rows.mapInArrow(run, rows.schema)


def find_overlaps(docs: DataFrame, items: DataFrame, size: int = 10, name: str = "overlap", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``name``: ``n_words``, ``n_hit`` (words in passages
    of an item), ``items`` (ids, sorted as text) and ``spans`` (where these
    passages start and end in the UTF-8 text, without overlaps)."""
    found = docs.select("*", F.lit(None).cast(_OVERLAP).alias(name))
    for i, block in enumerate(item_blocks(items, block_bytes)):
        found = _scan(materialize(found, "overlaps") if i else found, name, Windows(*block, size))
    return found


def remove_overlaps(docs: DataFrame, items: DataFrame, size: int = 10, whole: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the passages of test items, or, if ``whole``, without
    the documents that hold one."""
    name = free_name(docs.columns, "overlap")
    found = find_overlaps(docs, items, size, name, block_bytes)
    if whole:
        return found.where(F.col(f"{name}.n_hit") == 0).drop(name)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = []
            for text, overlap in zip(batch.column(place).to_pylist(), batch.column(name).to_pylist(), strict=True):
                if overlap["spans"]:
                    raw, at, kept = text.encode(), 0, []
                    for span in overlap["spans"]:
                        kept.append(raw[at : span["start"]])
                        at = span["end"]
                    text = b"".join([*kept, raw[at:]]).decode()
                texts.append(text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type)).drop_columns(name)

    return found.mapInArrow(cut, docs.schema)
