"""Near duplicates: documents whose sets of word n-grams have a Jaccard
similarity of ``percent`` or more, found exactly.

Two sets that similar differ in at most H elements, and H follows from their
sizes.  So the universe of n-grams is cut into H + 1 or more segments by
ranges of their hashes (one cut for each band of set sizes); two similar sets
agree on at least one whole segment.

1. Index every segment of every set by a hash.  There are a quarter more
   segments than H, so similar sets agree on several.  A Bloom filter knows
   the hashes that occur more than once; sets with too few of them are done,
   and most of a corpus ends here without being shuffled.
2. For the others, index also what is left of each segment when any one
   element is deleted.  This tells where a set differs from all others by one
   element, and where by two.  Where these certain differences exceed H the
   set has no partner.  Otherwise it must be looked up in just enough of the
   segments it shares, and the least crowded ones are allocated.
3. In each allocated segment all sets are compared, exactly, with one of
   them, the centre: the one that shares most, so it is typical of its group.
   No pairs within the group are emitted.
4. What is left are pairs of sets of which one is not similar to the centre.
   Both differ from the centre in few elements, and they can only be similar
   if they share many of these differences.  So sets are grouped again, by
   the first few of their differences.  Groups whose sets are all linked by
   now are done, and in the others only sets of different components are
   compared.
5. Where that would still be many pairs, as in families of related templates,
   each group gets a new centre and is split by the distance from it:
   similar sets are about equally far from any third one.

Equal sets are one set from the start, so a large group of copies costs no
more than one document.  Sets and n-grams are known by 64-bit hashes.

Defined cases: a text with fewer words than an n-gram is one n-gram; null
texts and texts without words are similar to nothing; repeated rows are
similar to each other; an empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.exact_copies import filter_bits, hash_places, holds, possibly_repeated, repeated_bits, sent_to_tasks, split_by_list
from ledgerloom.llm.terms import free_name
from ledgerloom.llm.words import mix, pieces, split
from ledgerloom.operators.components import connected_components
from ledgerloom.session import materialize

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PAIRS_PER_ROW = 8  # so many pairs for each row of a group cost less than a new centre


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts, and where each text's begin."""
    words = split(texts)
    sets = []
    grams = words.hash.copy()
    for k in range(1, size):
        grams[:-k] = grams[:-k] * _FACTOR + words.hash[k:]
    grams = mix(grams)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            found = np.sort(grams[a : b - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:  # the whole sequence, kept apart from longer ones
            whole = np.array([b - a], dtype=np.uint64)
            for h in words.hash[a:b]:
                whole = mix(whole * _FACTOR + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), first


class Segments:
    """How sets of each size are cut into segments."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [max(1, -(-percent // (100 - percent)))]  # smaller sets are similar only when equal
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4))
        self.edges = np.array(edges)

    def differences(self, n):
        """The most elements in which a set of ``n`` and a similar larger one differ."""
        return n * (100 - self.percent) // self.percent

    def entries(self, n: int) -> list[tuple[int, int]]:
        """(band, number of segments) in which a set of ``n`` elements is
        indexed: its own band and, if similar smaller sets lie there, the one below."""
        own = int(np.searchsorted(self.edges, n, side="right")) - 1
        smallest = -(-n * self.percent // 100)
        return [(b, int(self.differences(self.edges[b + 1] - 1)) * 5 // 4 + 1) for b in (own, own - 1)
                if b >= 0 and smallest < self.edges[b + 1]]


def _segments(tokens: np.ndarray, band: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the tokens in each segment, a salt for each, and the segment of each token."""
    of = ((tokens >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
    cuts = np.searchsorted(of, np.arange(count + 1))
    salt = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 32) + np.uint64(1))
    return total[cuts[1:]] - total[cuts[:-1]], salt, of


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _sets_of(docs: DataFrame, size: int) -> DataFrame:
    """``id`` and ``tokens`` of the distinct sets of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, first = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [_signed(_set_ids(tokens, first)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), _signed(tokens))], ["id", "tokens"]
            )

    return docs.select("text").mapInArrow(run, "id long, tokens array<long>").groupBy("id").agg(F.first("tokens").alias("tokens"))


def _set_ids(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ _FACTOR), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def index_segments(docs: DataFrame, size: int, segments: Segments) -> DataFrame:
    """A table of ``doc_id``, ``text_hash``, ``n_shingles`` and ``id`` of the set of each
    document, and in ``shared`` the hashes of segments that may occur elsewhere,
    where there are as many of them as similar sets share.

    The texts are read twice, which costs less than keeping all segments."""
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = filter_bits(letters * (100 - segments.percent) // (3 * segments.percent))  # six letters a word, two segments for each of H differences

    def hashes_of(tokens: np.ndarray) -> list[np.ndarray]:
        return [mix(sums + salt) for sums, salt, _ in (_segments(tokens, *entry) for entry in segments.entries(len(tokens)))]

    def places(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for piece in pieces(iter([batch])):
            tokens, first = shingle_sets(piece.column("text"), size)
            for a, b in zip(first[:-1], first[1:], strict=True):
                found += hashes_of(tokens[a:b])
        return hash_places(np.concatenate(found), bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, first = shingle_sets(batch.column("text"), size)
            entries, rows = [], [0]
            for a, b in zip(first[:-1], first[1:], strict=True):
                for (band, count), hashes in zip(segments.entries(int(b - a)), hashes_of(tokens[a:b]), strict=True):
                    hits = hashes[holds(sent.value, hash_places(hashes, bits)).all(axis=1)]
                    needed = count - min(int(segments.differences(b - a)), count - 1)
                    if len(hits) >= needed:
                        entries.append((band, needed, hits))
                rows.append(len(entries))
            ends = np.concatenate([[0], np.cumsum([len(hits) for *_, hits in entries], dtype=np.int64)])
            hits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(np.concatenate([np.zeros(0, np.uint64), *(e[2] for e in entries)])))
            shared = pa.StructArray.from_arrays([pa.array([e[k] for e in entries], pa.int32()) for k in (0, 1)] + [hits], ["band", "needed", "hashes"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(first)), _signed(_set_ids(tokens, first)),
                pa.ListArray.from_arrays(pa.array(rows, pa.int32()), shared),
            ], ["doc_id", "text_hash", "n_shingles", "id", "shared"])

    with sent_to_tasks(docs.sparkSession, repeated_bits(docs.select("text"), places, bits)) as sent:
        return materialize(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            run, "doc_id long, text_hash long, n_shingles long, id long, shared array<struct<band: int, needed: int, hashes: array<long>>>"
        ), "segments")


def possible_partners(shared: DataFrame) -> DataFrame:
    """The ``id`` of each set that agrees with others on as many segments as similar sets do."""
    rows = shared.select("id", F.inline("shared")).select("id", "band", "needed", F.explode("hashes").alias("hash"))
    several = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return rows.join(several, "hash").groupBy("id", "band", "needed").agg(F.count(F.lit(1)).alias("n")).where("n >= needed").select("id").distinct()


def allocate(sets: DataFrame, segments: Segments) -> DataFrame:
    """The segments in which sets must be looked up: ``hash``, ``id``, and how much
    the set shares in all (``weight``).  ``sets`` have ``shared``, their segments
    that may occur elsewhere.

    A Bloom filter holds all segments and all deletion neighbourhoods.  Where it
    is wrong a segment looks nearer to others than it is, and the set is looked
    up once more than it need be."""
    whole_salt, less_salt = np.uint64(1), np.uint64(2)

    def parts(tokens: np.ndarray, band: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The segments, what is left of them without each token, and the segment of each token."""
        sums, salt, of = _segments(tokens, band, count)
        return mix(sums + salt), mix(sums[of] - mix(tokens) + salt[of]), of

    def places(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for tokens, bands in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            tokens = tokens.values.to_numpy().view(np.uint64)
            for band, count in segments.entries(len(tokens)):
                if band in bands:
                    whole, less, _ = parts(tokens, band, count)
                    found += [mix(whole ^ whole_salt), mix(less ^ less_salt)]
        return hash_places(np.concatenate(found), bits)

    bits = filter_bits(sets.agg(F.sum(F.size("tokens") * F.size("shared"))).first()[0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each segment that may be shared, the differences that are certain if it is not; and those of all other segments."""
        for batch in batches:
            for set_id, tokens, rows in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                tokens = tokens.values.to_numpy().view(np.uint64)
                hits = {row["band"].as_py(): row["hashes"].values.to_numpy().view(np.uint64) for row in rows}
                for band, count in segments.entries(len(tokens)):
                    if band not in hits:
                        continue  # too few segments are shared for a partner here
                    whole, less, of = parts(tokens, band, count)
                    near = holds(known.value, hash_places(mix(whole ^ less_salt), bits)).all(axis=1)
                    near[of[holds(known.value, hash_places(mix(less ^ whole_salt), bits)).all(axis=1)]] = True
                    apart, maybe = np.where(near, 1, 2), np.isin(whole, hits[band])
                    open_ = min(int(segments.differences(len(tokens))), count - 1) + 1 - int(apart[~maybe].sum())
                    n = int(maybe.sum())
                    if open_ > 0:
                        yield pa.RecordBatch.from_arrays([
                            _signed(whole[maybe]), pa.array(np.full(n, set_id)), pa.array(np.full(n, band, np.int32)),
                            pa.array(np.full(n, open_, np.int32)), pa.array(apart[maybe].astype(np.int32)),
                        ], ["hash", "id", "band", "open", "apart"])

    with sent_to_tasks(sets.sparkSession, repeated_bits(sets.select("tokens", "shared.band"), places, bits, times=1)) as known:
        units = sets.select("id", "tokens", "shared").mapInArrow(measure, "hash long, id long, band int, open int, apart int")
        units = materialize(units, "near-segments")
    crowd = units.groupBy("hash").agg(F.count(F.lit(1)).alias("holders"))
    alone = F.col("holders") == 1
    # a segment where nobody comes near is worth two certain differences, one
    # where somebody is one element away is worth one, a shared one nothing
    entries = units.join(crowd, "hash").groupBy("id", "band", "open").agg(
        F.sum(F.when(alone, F.col("apart")).otherwise(0)).alias("apart"),
        F.array_sort(F.collect_list(F.when(~alone, F.struct("holders", "hash")))).alias("shared"),
    )
    missing = (F.col("open") - F.col("apart")).cast("int")
    weight = F.aggregate("shared", F.lit(0).cast("long"), lambda total, s: total + s["holders"])
    open_ = materialize(entries.where((missing > 0) & (F.size("shared") > 0)).select("id", "shared", missing.alias("missing"), weight.alias("weight")), "allocations")
    wanted = open_.select(F.explode(F.slice("shared", 1, F.col("missing"))).alias("s")).select("s.hash").distinct()
    return open_.select("id", "weight", F.explode("shared.hash").alias("hash")).join(wanted, "hash", "left_semi")


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add to each pair (``a``, ``b``) the size ``n`` of b, the elements in only one
    of the sets (half of each hash; the ``added`` ones of b first), and whether they are ``similar``."""
    a, b = (sets.select(F.col("id").alias(x), F.col("tokens").alias(f"_{x}")) for x in "ab")
    both = F.size("_a") + F.size("_b")
    apart = F.size("apart")
    return (
        pairs.join(a, "a").join(b, "b")
        .withColumn("_more", F.array_except("_b", "_a")).withColumn("apart", F.concat("_more", F.array_except("_a", "_b")))
        .select("a", "b", F.size("_b").alias("n"), F.transform("apart", lambda t: F.shiftright(t, 32).cast("int")).alias("apart"), F.size("_more").alias("added"), (100 * (both - apart) >= percent * (both + apart)).alias("similar"))
    )


def _difference_keys(batch: pa.RecordBatch) -> np.ndarray:
    """A hash of centre and element for each difference."""
    apart = batch.column("apart")
    sizes = np.array([len(x) for x in apart], dtype=np.int64)
    return mix(np.repeat(batch.column("a").to_numpy().view(np.uint64), sizes) + mix(apart.flatten().to_numpy().view(np.uint32)))


def by_differences(compared: DataFrame, segments: Segments) -> DataFrame:
    """Groups of sets that may be similar though one of them is not ``similar``
    to the centre they were compared with: the group ``t``, the set ``b`` and its size ``n``.

    Such sets share some of their differences from the centre.  If all sets
    put theirs in the same order, the first shared one is among the first few
    of both; how few follows from the sizes.  Differences that many similar
    sets have, and elements that only the centre has, come last."""
    percent = segments.percent
    similar = compared.where("similar")
    bits = filter_bits(similar.agg(F.sum(F.size("apart"))).first()[0])

    def first_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = _difference_keys(batch), 0
            last = holds(crowded.value, hash_places(keys, bits)).all(axis=1)
            columns = (batch.column(name).to_pylist() for name in ("a", "b", "n", "added", "similar"))
            for a, b, n, added, similar, apart in zip(*columns, batch.column("apart"), strict=True):
                size = len(apart)
                few = n * (100 - percent) // percent + 1
                if similar:
                    few = min(few, size * 100 // (100 + percent) + 1)
                key, late = keys[at : at + size], last[at : at + size]
                chosen = key[np.lexsort((key, np.arange(size) >= added, late))[:few]]
                at += size
                yield pa.RecordBatch.from_arrays([
                    _signed(chosen), pa.array(np.full(len(chosen), b)), pa.array(np.full(len(chosen), n, np.int32)), pa.array(np.full(len(chosen), similar)),
                ], ["t", "b", "n", "similar"])

    known = repeated_bits(similar.select("a", "apart"), lambda batch: hash_places(_difference_keys(batch), bits), bits)
    with sent_to_tasks(compared.sparkSession, known) as crowded:
        looked_up = materialize(compared.mapInArrow(first_few, "t long, b long, n int, similar boolean"), "differences")
    return possibly_repeated(looked_up, "t", "shared-differences")


def open_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of groups that hold several components, with the component
    ``of`` each set, the largest one in the group (``main``) and the group's
    ``members``.  Of groups with the same sets, one is left."""
    rows = groups.join(labels.withColumnRenamed("id", "b"), "b", "left").select("t", "b", "n", F.coalesce("component", "b").alias("of"))
    parts = rows.groupBy("t", "of").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("b")).alias("who"))
    several = parts.groupBy("t").agg(
        F.max(F.struct("members", "of"))["of"].alias("main"), F.sum("members").alias("members"), F.bit_xor("who").alias("who"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1")
    chosen = several.groupBy("members", "who").agg(F.min(F.struct("t", "main")).alias("group")).select("group.*", "members")
    return materialize(rows.join(chosen, "t"), "open-groups")


def between_components(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets of a group that are in different components.
    One of them is outside the largest, so sets that are linked already are not paired."""
    outside = rows.where("of != main").select("t", F.col("b").alias("x"), F.col("n").alias("nx"), F.col("of").alias("of_x"))
    sizes = (F.col("nx") * 100 >= F.col("n") * percent) & (F.col("n") * 100 >= F.col("nx") * percent)
    once = (F.col("of") == F.col("main")) | (F.col("x") < F.col("b"))
    return outside.join(rows, "t").where((F.col("of") != F.col("of_x")) & once & sizes).select(
        F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b")
    ).distinct()


def with_centres(rows: DataFrame) -> DataFrame:
    """Each set of a group with one from outside the largest component as the
    centre ``a``, and the size of the ``widest`` set of the group."""
    centres = rows.groupBy("t").agg(F.max(F.when(F.col("of") != F.col("main"), F.col("b"))).alias("a"), F.max("n").alias("widest"))
    return materialize(rows.join(centres, "t").where("a != b").select("t", "a", "b", "n", "widest"), "new-centres")


def split_by_distance(rows: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Smaller groups of the sets that were ``compared`` with the centre of theirs.

    Similar sets differ in at most two steps' worth of elements, and so do their
    distances from the centre.  Each group spans three steps, so both are in one."""
    step = F.floor(F.col("widest") * (100 - percent) / (100 + percent)) + 1
    place = F.floor(F.size("apart") / step)
    return rows.join(compared.select("a", "b", "apart"), ["a", "b"]).select(
        "t", "b", "n", F.explode(F.sequence(F.greatest(place - 2, F.lit(0)), place)).alias("place")
    ).select(F.xxhash64("t", "place").alias("t"), "b", "n")


def link_sets(looked_up: DataFrame, sets: DataFrame, segments: Segments) -> DataFrame:
    """The ``component`` of the ``id`` of each set that is similar to another one."""

    def compare_some(pairs: DataFrame) -> DataFrame:
        """``pairs`` is a table, mostly a small one, and only its sets are shuffled."""
        some = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
        return materialize(compare(pairs, some, segments.percent), "compared")

    def components(links: DataFrame) -> DataFrame:
        return connected_components(links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("group")), "id", "group")

    centres = looked_up.groupBy("hash").agg(F.max(F.struct("weight", "id"))["id"].alias("a"))
    stars = looked_up.join(centres, "hash").where("a != id").select("a", F.col("id").alias("b")).distinct()
    compared = materialize(compare(stars, sets, segments.percent), "compared")
    links = compared.where("similar").select("a", "b")
    groups, before = by_differences(compared, segments), float("inf")
    while True:
        labels = components(links)
        rows = open_groups(groups, labels)
        n, pairs = rows.agg(F.count(F.lit(1)), F.sum(F.when(F.col("of") != F.col("main"), F.col("members").cast("double")))).first()
        if not n:
            return labels
        if pairs <= _PAIRS_PER_ROW * n or pairs > before - n:  # few, or the last centres saved less than they cost
            break
        before, rows = pairs, with_centres(rows)
        compared = compare_some(materialize(rows.select("a", "b").distinct(), "pairs"))
        links = links.union(compared.where("similar").select("a", "b"))
        groups = split_by_distance(rows, compared, segments.percent)
    rest = compare_some(materialize(between_components(rows, segments.percent), "pairs")).where("similar").select("a", "b")
    return labels if rest.isEmpty() else components(links.union(rest))


def link_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest ``doc_id`` it is linked with through any
    number of similar documents, its own included), ``text_hash``, and ``kept``:
    false for all but the first document of each group."""
    segments = Segments(percent)
    indexed = index_segments(docs, size, segments)
    shared = materialize(indexed.where(F.size("shared") > 0).select("id", "shared").dropDuplicates(["id"]), "shared-segments")
    candidates = possible_partners(shared)
    holders = materialize(
        indexed.join(candidates, "id", "left_semi").groupBy("id").agg(F.min(F.struct("doc_id", "text_hash")).alias("of")).select("of.*"),
        "candidates",
    )
    same = docs["doc_id"].cast("long").eqNullSafe(holders["doc_id"]) & (F.xxhash64(docs["text"]) == holders["text_hash"])
    bits = filter_bits(holders.count())
    texts = repeated_bits(holders.select("text_hash"), lambda batch: hash_places(batch.column(0).to_numpy(), bits), bits, times=1)
    with sent_to_tasks(docs.sparkSession, texts) as sent:  # so that hardly any other text is shuffled

        @F.arrow_udf("boolean")
        def maybe(text_hash: pa.Array) -> pa.Array:
            return pa.array(holds(sent.value, hash_places(text_hash.to_numpy(), bits)).all(axis=1))

        near = docs.where(maybe(F.xxhash64("text"))).join(holders, same, "left_semi")
        sets = materialize(_sets_of(near, size).join(shared, "id"), "sets")

    looked_up = materialize(allocate(sets, segments), "looked-up")
    labels = link_sets(looked_up, sets, segments)

    of = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id"))
    labelled = materialize(
        indexed.select("doc_id", "text_hash", "n_shingles", "id").join(labels, "id", "left").select("doc_id", "text_hash", "n_shingles", of.alias("set")),
        "set-labels",
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    smallest = labelled.where("set is not null").groupBy("set").agg(F.min(order).alias("first"))
    apart = F.col("set").isNull()
    return labelled.join(smallest, "set", "left").select(
        "doc_id", "n_shingles", F.when(apart, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"), "text_hash",
        (apart | (order == F.col("first"))).alias("kept"),
    )


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of linked ones: the one with the
    smallest ``doc_id`` (null last), then the smallest hash of its text.  Rows
    that share both ``doc_id`` and text stay or go together."""
    doc_id, text_hash = (free_name(docs.columns, name) for name in ("id_of", "hash_of"))
    gone = materialize(
        link_similar(docs, size, percent).where(~F.col("kept")).select(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash)), "near-copies"
    )
    listed, others = split_by_list(docs, F.xxhash64("text"), gone.select(text_hash))
    same = listed["doc_id"].eqNullSafe(gone[doc_id]) & (F.xxhash64(listed["text"]) == gone[text_hash])
    return others.unionByName(listed.join(gone, same, "left_anti"))
