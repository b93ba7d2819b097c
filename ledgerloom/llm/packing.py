"""Packing documents into sequences of a fixed number of words.

Best fit with conflicts: a piece of text goes to the sequence whose free
space it fills most closely, unless that sequence already holds a document of
the same duplicate cluster, or as many of the same source as are allowed.
Then the next looser sequence is tried, and so on; a new one is opened if
none accepts the piece.  Each sequence carries what it holds as two bit maps,
so a conflict is one AND.

Documents are dealt to shards by a hash, and each shard is packed on its own,
longest piece first.  A shard holds a few thousand documents, fewer if they
are long, whatever the size of the corpus, and leaves a handful of sequences
part empty.  Texts longer than a sequence are cut into full pieces and a
rest; nothing is left out.

Defined cases: a null source is a source of its own; documents without words
take no space and still get a place; repeated rows are placed each; an empty
table gives no sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.exact_copies import digest
from ledgerloom.llm.words import pieces as text_pieces, split

#: A shard holds about so many documents, and letters, at most.
SHARD_ROWS = 4_000
SHARD_LETTERS = 32_000_000


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, per_source: int) -> np.ndarray:
    """The sequence of each piece.  ``sources`` and ``clusters`` are small whole numbers."""
    at_free: dict[int, list[int]] = defaultdict(list)  # free space -> sequences
    free_sizes = 0  # bit f is set if some sequence has f words free
    source_bits: list[int] = []  # per_source bits for each source, filled from below
    cluster_bits: list[int] = []
    out = np.empty(len(lengths), dtype=np.int64)
    full = (1 << per_source) - 1
    for k in np.lexsort((clusters, sources, -lengths)).tolist():
        need, shift, cluster = int(lengths[k]), int(sources[k]) * per_source, 1 << int(clusters[k])
        left, found = free_sizes >> need, None
        free = need
        while left and found is None:
            step = (left & -left).bit_length() - 1
            free, left = free + step, left >> step
            for i, b in enumerate(at_free[free]):
                if not cluster_bits[b] & cluster and (source_bits[b] >> shift) & full != full:
                    found = at_free[free].pop(i)
                    break
            else:
                free, left = free + 1, left >> 1
        if found is None:
            found, free = len(source_bits), capacity
            source_bits.append(0)
            cluster_bits.append(0)
        elif not at_free[free]:
            free_sizes &= ~(1 << free)
        held = (source_bits[found] >> shift) & full
        source_bits[found] |= ((held << 1) | 1) << shift
        cluster_bits[found] |= cluster
        at_free[free - need].append(found)
        free_sizes |= 1 << (free - need)
        out[k] = found
    return out


def _numbered(values: list) -> np.ndarray:
    seen: dict = {}
    return np.array([seen.setdefault(v, len(seen)) for v in values], dtype=np.int64)


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4, with_text: bool = True) -> DataFrame:
    """One row for each sequence: ``sequence_id``, ``n_words``, and in order of
    place ``doc_ids``, ``pieces`` (number of the piece within its document),
    ``lengths`` in words and ``texts`` (null unless ``with_text``)."""
    types = pa.schema([("sequence_id", pa.string()), ("n_words", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                       ("pieces", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("texts", pa.list_(pa.string()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            counts = split(batch.column("text"), lower=False, hashes=False).counts
            batch = batch.append_column("words", pa.array(counts, pa.int64()))
            yield batch if with_text else batch.drop_columns("text")

    def place(table: pa.Table) -> pa.Table:
        words = table["words"].to_numpy()
        pieces = np.maximum(1, -(-words // capacity))
        of = np.repeat(np.arange(len(words)), pieces)
        number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        lengths = np.minimum(capacity, words[of] - number * capacity)
        sources, clusters = _numbered(table["source"].to_pylist()), _numbered(table["cluster"].to_pylist())
        bins = best_fit(lengths, sources[of], clusters[of], capacity, per_source)
        order = np.argsort(bins, kind="stable")
        cuts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offsets = pa.array(np.append(cuts, len(order)), pa.int32())
        lists = lambda values: pa.ListArray.from_arrays(offsets, values)
        texts = None
        if with_text:
            w = split(table["text"], lower=False, hashes=False)
            first = w.first[of] + number * capacity
            last = first + lengths - 1
            texts = [bytes(w.data[w.start[a] : w.end[b]]).decode() if b >= a else "" for a, b in zip(first[order], last[order], strict=True)]
        shard = table["shard"][0].as_py()
        return pa.Table.from_arrays([
            pa.array([f"{shard}-{i}" for i in range(len(cuts))]), pa.array(np.add.reduceat(lengths[order], cuts)),
            lists(pa.array(table["doc_id"].to_pylist(), pa.int64()).take(pa.array(of[order]))), lists(pa.array(number[order])),
            lists(pa.array(lengths[order])), lists(pa.array(texts, pa.string())) if with_text else pa.nulls(len(cuts), pa.list_(pa.string())),
        ], schema=types)

    rows = docs.select(F.col("doc_id").cast("long"), "text", "source", F.xxhash64(digest(F.col("text"))).alias("cluster"))
    measured = rows.mapInArrow(measure, "doc_id long, " + "text string, " * with_text + "source string, cluster long, words long")
    n_docs, letters = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    shards = max(1, n_docs // SHARD_ROWS, letters // SHARD_LETTERS)
    sharded = measured.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)))
    return sharded.groupBy("shard").applyInArrow(
        place, "sequence_id string, n_words long, doc_ids array<long>, pieces array<long>, lengths array<long>, texts array<string>"
    )
