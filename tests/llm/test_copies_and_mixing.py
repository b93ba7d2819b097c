"""Exact copies against a plain grouping, and the mix against its targets."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import exact_copies, jobs, mixing, similar_sets
from ledgerloom.sources.tables import read_table

ROWS = [
    (1, "a b", "s", 1), (2, "ab ", "s", 2), (3, "a\tb", None, 3), (4, "", None, 4), (5, None, "t", 5),
    (None, "ab", "t", 6), (7, "é" * 300_000, "t", 7), (8, "c", "t", 8), (8, "c", "t", 8), (9, " \n", "u", 9),
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copies_equal_a_plain_grouping(spark, tables):
    docs = read_table(spark, tables["odd"], "documents")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[norm(r.text)].append((-len(r.text or ""), r.doc_id))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g
    }
    assert {tuple(r) for r in jobs.exact_duplicates(spark, tables["odd"]).collect()} == expected


def test_odd_rows_keep_one_of_each_text(spark):
    found = exact_copies.find_copies(frame(spark)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found) == [
        (0, 1, 4, False), (1, 1, 4, True), (2, 1, 4, False), (3, 1, 4, False), (4, 9, 3, False), (5, 9, 3, False),
        (7, 7, 1, True), (8, 8, 2, False), (8, 8, 2, True), (9, 9, 3, True),
    ]
    left = exact_copies.drop_copies(frame(spark))
    assert sorted(r.doc_id for r in left.collect()) == [1, 7, 8, 9]
    assert left.columns == frame(spark).columns
    assert exact_copies.drop_copies(frame(spark).limit(0)).count() == 0


def test_few_documents_are_compared_with_a_list(spark):
    docs = spark.range(-1, 10_000).select(F.when(F.col("id") >= 0, F.col("id")).alias("doc_id"))  # one without a number
    gone = docs.where("doc_id is null or doc_id % 100 = 0")
    listed, others = exact_copies.split_by_list(docs, F.xxhash64("doc_id"), gone.select(F.xxhash64("doc_id")))
    assert listed.exceptAll(gone).count() < 1000 and gone.exceptAll(listed).isEmpty()
    assert listed.count() + others.count() == docs.count()


def test_targets_share_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 0}
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    table = spark.createDataFrame([(k, v, weights[k]) for k, v in sizes.items()], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got["a"] == 30 and got[None] == 0  # both at their limit; 1480 words are left for weights 2 and 1
    assert abs(got["b"] - 1480 * 2 / 3) < 1e-6 and abs(got["c"] - 1480 / 3) < 1e-6


def test_mix_of_the_corpus(spark, data_dir):
    root = str(data_dir / "sf0.1")
    rows = jobs.source_mix(spark, root).toPandas()
    docs = read_table(spark, root, "documents").toPandas()
    sizes = docs.assign(size=docs.text.map(lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")))).set_index("doc_id")
    assert (rows.set_index("doc_id")["size"].sort_index() == sizes["size"].sort_index()).all()
    rows["source"] = rows.doc_id.map(sizes.source)
    for _, g in rows.groupby("source"):
        assert abs(g.taken.sum() / g.target.iloc[0] - 1) < 0.02
    assert (rows.taken <= 3 * rows["size"]).all()
    assert abs(rows.drop_duplicates("source").target.sum() / rows["size"].sum() - 1) < 1e-9
    again = jobs.source_mix(spark, root).toPandas()
    assert (again.set_index("doc_id").taken.sort_index() == rows.set_index("doc_id").taken.sort_index()).all()


def test_mix_emits_whole_rows(spark):
    docs = frame(spark)
    mixed = mixing.mix_sources(docs, mixing.cycled_weights((5, 2, 1)))
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_sources(docs.limit(0), mixing.cycled_weights((5, 2, 1))).count() == 0


def test_columns_may_have_any_name(spark):
    names = ("_id", "id_of", "digest", "_digest", "_source", "source_of", "rate_of", "_rate", "mix", "_mix", "copy", "hash_of")
    docs = spark.createDataFrame(
        [(i, f"{'same' if i < 3 else i} text", "s", *[f"{n}{i}" for n in names]) for i in (1, 2, 3, 4, 4)],
        ["doc_id", "text", "source", *names],
    )
    for result in (exact_copies.drop_copies(docs), mixing.mix_sources(docs, mixing.cycled_weights((1,))), similar_sets.drop_similar(docs)):
        assert result.columns == docs.columns
        assert all(r._id == f"_id{r.doc_id}" and r.mix == f"mix{r.doc_id}" for r in result.collect())


def test_filters_take_long_texts_a_few_at_a_time(spark):
    """Places in a filter take far more memory than the rows, so they are never found for a large batch at once."""
    docs = spark.range(400, numPartitions=1).select(F.repeat(F.lpad(F.col("id").cast("string"), 10, "x"), 2000).alias("text"))

    def places(batch):
        assert batch.nbytes < 2 << 20
        return np.array([[int(t.as_py()[:10].strip("x")) // 2] for t in batch.column(0)])

    bits = exact_copies.repeated_bits(docs, places, 1 << 10)
    assert np.flatnonzero(np.unpackbits(bits)).tolist() == list(range(200))
