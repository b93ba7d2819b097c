"""Exact duplicates, found with two passes over a Bloom filter.

Texts are equal when they are identical without their white space.  One scan
of the texts writes a narrow table: digest and length of each.  The first
pass over it builds a Bloom filter whose bits know whether one or more
documents set them.  The second pass asks it about every digest: a document
with any bit that it alone has set cannot have a copy and passes straight
through; only the others are shuffled, and grouped exactly.

The filter has about ``bits_per_row`` bits for each document up to a fixed
bound of 2**28 (32 MB), so it is safe to broadcast.  In a corpus beyond the
bound more documents look repeated and are shuffled, with the same result.

Defined cases: a null text equals an empty one; among equal texts the one
with the most characters stays, then the smallest ``doc_id`` (null last);
of rows that also share their ``doc_id``, exactly one stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.terms import free_name
from ledgerloom.llm.words import SPACE
from ledgerloom.session import materialize

MAX_BITS = 1 << 28
_SEGMENT = 1 << 17  # bytes of the filter that travel together
_SLICE = 1 << 20  # bytes of rows whose places in a filter are found together


def digest(text) -> F.Column:
    """SHA-256 of a text without its white space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", ""), 256))


def _places(digests: pa.Array, bits: int) -> np.ndarray:
    """Two places in the filter for each digest."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint64).reshape(-1, 4)
    return (raw[:, :2] & np.uint64(bits - 1)).astype(np.int64)


class BitCounter:
    """Which bits of a filter were set once, and which more often."""

    def __init__(self, bits: int):
        self.once, self.more = np.zeros(bits // 8, dtype=np.uint8), np.zeros(bits // 8, dtype=np.uint8)

    def add(self, places: np.ndarray) -> None:
        flat = np.sort(places, axis=None)
        new = np.append(True, flat[1:] != flat[:-1])[: len(flat)]
        again = np.concatenate([flat[~new], flat[new][holds(self.once, flat[new])]])
        for bits, at in ((self.more, again), (self.once, flat)):
            np.bitwise_or.at(bits, at >> 3, (128 >> (at & 7)).astype(np.uint8))


def holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each place is set in a filter."""
    return (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 > 0


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, a few at a time, since their places take many times their memory."""
    n = max(1, len(batch) * _SLICE // max(1, batch.nbytes))
    for at in range(0, len(batch), n):
        yield batch.slice(at, n)


def repeated_bits(rows: DataFrame, places: Callable[[pa.RecordBatch], np.ndarray], bits: int, times: int = 2) -> np.ndarray:
    """The bits that all ``rows`` set at least ``times`` times, which is once or twice."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = BitCounter(bits)
        for batch in batches:
            for some in _slices(batch):
                counter.add(places(some))
        for i in range(0, bits // 8, _SEGMENT):
            if counter.once[i : i + _SEGMENT].any():
                pair = np.concatenate([counter.once[i : i + _SEGMENT], counter.more[i : i + _SEGMENT]])
                yield pa.RecordBatch.from_pydict(
                    {"segment": [i // _SEGMENT], "bits": [pa.compress(pair.tobytes(), "zstd", asbytes=True)]}
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = min(_SEGMENT, bits // 8)
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                pair = np.frombuffer(pa.decompress(packed, 2 * width, "zstd"), dtype=np.uint8)
                once, more = merged.setdefault(segment, (np.zeros(width, np.uint8), np.zeros(width, np.uint8)))
                more |= pair[width:] | (once & pair[:width])
                once |= pair[:width]
        for segment, found in merged.items():
            yield pa.RecordBatch.from_pydict({"segment": [segment], "bits": [found[times - 1].tobytes()]})

    schema = "segment long, bits binary"
    pieces = rows.mapInArrow(build, schema).repartition("segment").mapInArrow(merge, schema)
    out = np.zeros(bits // 8, dtype=np.uint8)
    for row in pieces.toLocalIterator():  # the filter, 32 MB at most
        out[row.segment * _SEGMENT : row.segment * _SEGMENT + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def hash_places(hashes: np.ndarray, bits: int = MAX_BITS) -> np.ndarray:
    """Two places in the filter for each 64-bit hash."""
    hashes = hashes.view(np.uint64)
    return np.stack([hashes & np.uint64(bits - 1), hashes >> np.uint64(65 - bits.bit_length())], axis=1).astype(np.int64)


def filter_bits(hashes: int | None) -> int:
    """The size of a filter for so many hashes, up to ``MAX_BITS``."""
    return 1 << min(MAX_BITS.bit_length() - 1, max(16, ((hashes or 0) * 8).bit_length()))


@contextmanager
def sent_to_tasks(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """``value`` as a broadcast that is released after the block, by which time
    all that needs it must be written."""
    sent = spark.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy()


def possibly_repeated(rows: DataFrame, column: str, label: str) -> DataFrame:
    """A table of ``rows`` without most of those whose 64-bit hash in ``column``
    occurs once.  ``rows`` is read three times, so it should be a table."""
    bits = filter_bits(rows.count())
    repeated = repeated_bits(rows.select(column), lambda batch: hash_places(batch.column(0).to_numpy(), bits), bits)
    with sent_to_tasks(rows.sparkSession, repeated) as sent:

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(holds(sent.value, hash_places(batch.column(column).to_numpy(), bits)).all(axis=1)))

        return materialize(rows.mapInArrow(run, rows.schema), label)


def split_by_list(docs: DataFrame, own: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose 64-bit hash ``own`` may be in the only column of
    ``listed``, and all others, which need not be shuffled to be compared with it."""
    bits = filter_bits(listed.count())
    known = docs.sparkSession.sparkContext.broadcast(
        repeated_bits(listed, lambda batch: hash_places(batch.column(0).to_numpy(), bits), bits, times=1)
    )

    @F.arrow_udf("boolean")
    def maybe(hashes: pa.Array) -> pa.Array:
        return pa.array(holds(known.value, hash_places(hashes.to_numpy(), bits)).all(axis=1))

    return docs.where(maybe(own)), docs.where(~maybe(own))


def find_copies(docs: DataFrame, bits_per_row: int = 16) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id`` (the document
    that stays in its place), ``group_size``, ``kept`` and ``digest``."""
    spark = docs.sparkSession
    narrow = materialize(
        docs.select(
            "doc_id", digest(F.col("text")).alias("digest"),
            F.coalesce(F.length("text"), F.lit(0)).alias("length"), F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    bits = 1 << min(MAX_BITS.bit_length() - 1, max(16, (narrow.count() * bits_per_row).bit_length()))
    repeated = spark.sparkContext.broadcast(repeated_bits(narrow.select("digest"), lambda batch: _places(batch.column(0), bits), bits))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(batch.column("digest"), bits)
            yield batch.append_column("maybe", pa.array(holds(repeated.value, places).all(axis=1)))

    asked = narrow.mapInArrow(ask, "doc_id long, digest binary, length int, row long, maybe boolean")
    single = asked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest",
    )
    maybe = asked.where("maybe")
    best = F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    groups = maybe.groupBy("digest").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
    several = maybe.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "digest",
    )
    return single.unionByName(several)


def drop_copies(docs: DataFrame, bits_per_row: int = 16) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Documents are dropped by ``doc_id``.  Where rows share a ``doc_id``, which
    is rare, their texts are compared again to tell them apart."""
    other, own, of = (free_name(docs.columns, name) for name in ("id_of", "digest", "digest_of"))
    found = materialize(find_copies(docs, bits_per_row), "copies")
    shared = materialize(
        found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias(other)),
        "shared-ids",
    )
    same = F.col("doc_id").eqNullSafe(F.col(other))
    gone = found.where(~F.col("kept")).select(F.col("doc_id").alias(other)).union(shared)
    listed, others = split_by_list(docs, F.xxhash64("doc_id"), gone.select(F.xxhash64(other)))
    rest = others.unionByName(listed.join(gone, same, "left_anti"))
    if shared.isEmpty():
        return rest
    winners = found.where("kept").select(F.col("doc_id").alias(other), F.col("digest").alias(of))
    apart = (
        listed.join(shared, same, "left_semi").withColumn(own, digest(F.col("text")))
        .dropDuplicates(["doc_id", own])
        .join(winners, same & (F.col(own) == F.col(of)), "left_semi").drop(own)
    )
    return rest.unionByName(apart)
