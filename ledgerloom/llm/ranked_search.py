"""Ranked lexical search: the best documents for each query, found exactly
without scoring every document that shares a word with it.

**Index.**  Documents are indexed in shards of about ``SHARD_BYTES`` of text.
For each term a shard lists the documents that hold it, in blocks of 256
neighbouring documents, packed into two bytes for most entries.  Beside each
block stand the most occurrences and the shortest document in it, which bound
what any of its documents can score.  No figure of the whole corpus is part
of the index, so shards can be added later.

**Search** (Block-Max MaxScore).  Every shard keeps its best documents for a
query; the worst of them sets the bar.  The terms with the lowest bounds that
cannot reach the bar even together are not essential: a document must hold
one of the others.  Only these essential lists are unpacked, from the most
promising block on.  If the block bounds of the remaining lists cannot lift
any document found over the bar, these lists are not unpacked at all.
The best documents of all shards are then merged.

**Score.**  A term that ``df`` of ``N`` documents hold weighs
``floor(1000 * ln((2N + 2) / (2df + 1)))``.  It adds its weight times
``10**9 * tf div (1000 * tf + 12 * m)``, once for each time the query names it,
with ``m = 75 + 25 * n * N div L`` for a document of ``n`` of the corpus' ``L`` terms.

Terms are known by 64-bit hashes.  Queries are sent to the shards in blocks of
``BLOCK_BYTES`` of text, one query at least, so what is broadcast has a bound.

Defined cases: null texts and texts without terms match nothing; equal scores
rank by ascending ``doc_id``, null last; repeated documents and repeated
queries are each ranked; an empty corpus gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import item_blocks
from ledgerloom.llm.terms import split_terms
from ledgerloom.llm.words import pieces
from ledgerloom.session import materialize

SHARD_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
_WIDTH = 256  # documents of a block, so that a place in it is one byte
_BLOCK = np.dtype([("block", "<u4"), ("most", "<u4"), ("shortest", "<u4"), ("offset", "<u4"), ("held", "<u2"), ("bytes", "<u2")])

#: One row for each term of a shard, and one without a term that lists its documents.
INDEX = "shard long, term long, n_docs long, n_terms long, blocks binary, postings binary, doc_ids array<long>, lengths array<long>"


def _starts(*changing: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    new = np.ones(len(changing[0]), dtype=bool)
    if len(new):
        new[1:] = reduce(np.logical_or, (values[1:] != values[:-1] for values in changing))
    return np.flatnonzero(new)


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])


def index_shard(shard: int, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard."""
    words = split_terms(texts)
    lengths, order = words.counts, np.argsort(words.hash, kind="stable")
    term, doc = words.hash[order].view(np.int64), words.text[order]
    at = _starts(term, doc)  # one entry for each document that holds a term
    times = np.diff(at, append=len(term))
    term, doc = term[at], doc[at]
    names = [field.split()[0] for field in INDEX.split(", ")]
    as_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    yield pa.RecordBatch.from_arrays([
        pa.array([shard]), pa.nulls(1, pa.int64()), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
        pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), as_list(doc_ids), as_list(pa.array(lengths, pa.int64())),
    ], names)
    if not len(term):
        return
    first = _starts(term, doc // _WIDTH)
    blocks = np.zeros(len(first), dtype=_BLOCK)
    held = np.diff(first, append=len(term))
    blocks["block"], blocks["held"] = doc[first] // _WIDTH, held
    blocks["most"] = np.maximum.reduceat(times, first)
    blocks["shortest"] = np.minimum.reduceat(lengths[doc], first)
    blocks["bytes"] = np.where(blocks["most"] < 256, 1, 4)
    sizes = held * (1 + blocks["bytes"].astype(np.int64))
    offsets = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), dtype=np.uint8)
    of = np.repeat(np.arange(len(first)), held)
    place = np.arange(len(term)) - first[of]
    packed[offsets[of] + place] = doc % _WIDTH
    for k in range(4):
        wide = blocks["bytes"][of] > k
        packed[(offsets[of] + held[of] + place * blocks["bytes"][of] + k)[wide]] = (times[wide] >> (8 * k)) & 255
    lists = _starts(term[first])  # the first block of each term
    cuts = np.append(offsets[lists], len(packed))
    blocks["offset"] = offsets - np.repeat(offsets[lists], np.diff(lists, append=len(first)))
    n_docs = np.add.reduceat(held, lists)
    for a in range(0, len(lists), 50_000):  # rows travel in batches of moderate size
        b = min(a + 50_000, len(lists))
        edges = np.append(lists, len(first))[a : b + 1]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(b - a, shard)), pa.array(term[first][lists[a:b]]), pa.array(n_docs[a:b]), pa.nulls(b - a, pa.int64()),
            _binary(blocks[edges[0] : edges[-1]].view(np.uint8), (edges - edges[0]) * _BLOCK.itemsize),
            _binary(packed[cuts[a] : cuts[b]], cuts[a : b + 1] - cuts[a]),
            pa.nulls(b - a, pa.list_(pa.int64())), pa.nulls(b - a, pa.list_(pa.int64())),
        ], names)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index all ``docs`` (``doc_id``, ``text``); see ``INDEX`` for the columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, shard = 0, TaskContext.get().partitionId() << 32
        for piece in pieces(batches, size=min(shard_bytes, 4 << 20)):
            if held and size + piece.nbytes > shard_bytes:
                rows = pa.Table.from_batches(held).combine_chunks()
                yield from index_shard(shard, rows["doc_id"].combine_chunks(), rows["text"])
                held, size, shard = [], 0, shard + 1
            held.append(piece)
            size += piece.nbytes
        if held:
            rows = pa.Table.from_batches(held).combine_chunks()
            yield from index_shard(shard, rows["doc_id"].combine_chunks(), rows["text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, INDEX)


class Shard:
    """The lists of a shard that the queries at hand name."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        docs = rows.filter(pc.is_null(rows["term"]))
        self.doc_ids = docs["doc_ids"].combine_chunks().flatten()
        self.tie = self.doc_ids.fill_null(2**63 - 1).to_numpy()
        lengths = docs["lengths"].combine_chunks().flatten().to_numpy()
        self.penalty = lambda n: 12 * (75 + 25 * n * n_docs // n_terms)
        self.of_doc = self.penalty(lengths)
        self.width = -(-len(lengths) // _WIDTH)
        self.lists = {}
        for term, blocks, postings in zip(*(rows[c].to_pylist() for c in ("term", "blocks", "postings")), strict=True):
            if term is not None:
                self.lists[term] = (np.frombuffer(blocks, _BLOCK), postings)
        self.bounds = {term: self._bounds(blocks) for term, (blocks, _) in self.lists.items()}
        self.unpacked: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def value(times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        return 10**9 * times // (1000 * times + penalty)

    def _bounds(self, blocks: np.ndarray) -> np.ndarray:
        """The most a document of each block can get for one term of weight 1."""
        out = np.zeros(self.width, dtype=np.int64)
        out[blocks["block"]] = self.value(blocks["most"].astype(np.int64), self.penalty(blocks["shortest"].astype(np.int64)))
        return out

    def unpack(self, term: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Places within a block of the documents that hold ``term``, and what it adds to them at weight 1."""
        found = self.unpacked.get((term, block))
        if found is None:
            blocks, postings = self.lists[term]
            entry = blocks[np.searchsorted(blocks["block"], block)]
            at, held = int(entry["offset"]), int(entry["held"])
            places = np.frombuffer(postings, np.uint8, held, at).astype(np.int64)
            times = np.frombuffer(postings, "<u1" if entry["bytes"] == 1 else "<u4", held, at + held).astype(np.int64)
            found = self.unpacked[term, block] = places, self.value(times, self.of_doc[places + block * _WIDTH])
        return found

    def best(self, query: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for the (term, weight) pairs of a query, and their scores."""
        query = [(term, weight) for term, weight in query if weight and term in self.lists]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not query:
            return docs, scores
        query.sort(key=lambda q: int(self.bounds[q[0]].max()) * q[1])
        limits = np.stack([self.bounds[term] * weight for term, weight in query])
        reach = np.cumsum(limits.max(axis=1))  # of each term and all less important ones
        total = limits.sum(axis=0)
        bar = 1
        for block in np.argsort(-total, kind="stable").tolist():
            if total[block] < bar:
                break
            essential = int(np.searchsorted(reach, bar))
            here = limits[:, block]
            found = np.zeros(_WIDTH, dtype=np.int64)
            for q in range(essential, len(query)):
                if here[q]:
                    places, values = self.unpack(query[q][0], block)
                    found[places] += values * query[q][1]
            rest = int(here[:essential].sum())
            open_ = found > 0
            for q in range(essential - 1, -1, -1):
                open_ &= found + rest >= bar
                if not open_.any():
                    break
                if here[q]:
                    places, values = self.unpack(query[q][0], block)
                    found[places] += values * query[q][1]
                    rest -= int(here[q])
            new = np.flatnonzero(open_ & (found >= bar))
            if len(new):
                docs, scores = np.append(docs, new + block * _WIDTH), np.append(scores, found[new])
                kept = np.lexsort((self.tie[docs], -scores))[:k]
                docs, scores = docs[kept], scores[kept]
                if len(docs) == k:
                    bar = max(1, int(scores[-1]))
        return docs, scores


def _search_shard(queries: Broadcast, n_docs: int, n_terms: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the best documents of a shard for each of the ``queries``."""

    def run(rows: pa.Table) -> pa.Table:
        shard = Shard(rows, n_docs, n_terms)
        found = [shard.best(query, k) for query in queries.value]
        return pa.table({
            "item": np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found]),
            "doc_id": shard.doc_ids.take(pa.array(np.concatenate([docs for docs, _ in found]))),
            "score": np.concatenate([scores for _, scores in found]),
        })

    return run


def search(index: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of a written ``index`` for the text of each of
    ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``."""
    spark = index.sparkSession
    shards = index.where("term is null")
    n_docs, n_terms = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    results = []
    for ids, texts in item_blocks(items, block_bytes):
        words = split_terms(pa.array(texts, pa.large_string()))
        terms = spark.createDataFrame(pa.table({"term": np.unique(words.hash).view(np.int64)}))
        named = index.join(F.broadcast(terms), "term", "left_semi")  # at most the terms of a block
        holders = dict(named.groupBy("term").agg(F.sum("n_docs")).toLocalIterator())
        weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in holders.items()}
        queries: list[dict[int, int]] = [{} for _ in ids]
        for item, term in zip(words.text.tolist(), words.hash.view(np.int64).tolist(), strict=True):
            if term in weights:
                queries[item][term] = queries[item].get(term, 0) + weights[term]
        sent = spark.sparkContext.broadcast([list(query.items()) for query in queries])
        best = named.unionByName(shards).groupBy("shard").applyInArrow(_search_shard(sent, n_docs, n_terms, k), "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"item": np.arange(len(ids)), "item_id": pa.array(ids, pa.string())}))
        results.append(ranked.join(F.broadcast(names), "item").select(
            F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score"
        ))
    return reduce(DataFrame.unionByName, results)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Index ``docs`` and search them for each of ``items``."""
    return search(materialize(build_index(docs), "search-index"), items, k)
