"""The corpus operators applied to the tables of a folder.

Every job takes (spark, root), reads whole tables, and returns one row per
document, page or sequence with the figures a reader needs to follow what
the operator decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    additive_model, context_mixing, decision_list, decontamination, exact_copies, merkle, mixing, packing, ranked_search, repeated_passages,
    similar_sets, warc,
)
from ledgerloom.llm.text_stats import FEATURES, text_statistics, with_ratios
from ledgerloom.session import materialize, new_workspace, prepare
from ledgerloom.sources.tables import read_table

#: Labelled rows that a quality model learns from, at most.
TRAINING_ROWS = 20_000


def held_out(buckets: int) -> F.Column:
    """Documents that models never learn from: one of ``buckets`` parts by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % buckets == 1, F.lit(False))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    prepare(spark)
    found = exact_copies.find_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 90% or more of their
    three-word shingles, each named by its smallest document."""
    prepare(spark)
    return similar_sets.link_similar(read_table(spark, root, "documents"), size=3, percent=90).drop("text_hash", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document when the sources, in
    order of name, weigh 5, 2 and 1 in turn and repeat three times at most."""
    prepare(spark)
    counted = mixing.count_copies(read_table(spark, root, "documents"), mixing.cycled_weights((5, 2, 1)))
    return counted.select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target",
        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"),
    )


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in an earlier one, or earlier in the
    same one, in passages of 100 bytes or more, and a checksum of the rest."""
    prepare(spark)
    return repeated_passages.cut_repeats(read_table(spark, root, "documents")).drop("kept")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is to a language model that learned from
    four fifths of them, and to plain word frequencies."""
    prepare(spark)
    scored = context_mixing.score(read_table(spark, root, "documents"), ~held_out(5))
    return scored.select("doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether it passes the base rules
    (20 words or more, at most 30% of them in repeated passages) and the
    rules learned from the quality labels."""
    prepare(spark)
    docs = read_table(spark, root, "documents")
    rows, label = additive_model.labelled_sample(docs, read_table(spark, root, "labels"), "quality", TRAINING_ROWS)
    rules = decision_list.learn(rows, label == 0, FEATURES)
    stats = with_ratios(text_statistics(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & decision_list.kept(rules)).alias("kept"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality model's score of each document, learned from two thirds of the labels."""
    prepare(spark)
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(3))
    model = additive_model.fit(*additive_model.labelled_sample(docs, labels, "quality", TRAINING_ROWS))
    scored = additive_model.score(docs, model)
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and tell for each page which
    record holds its payload."""
    prepare(spark)
    path = new_workspace(spark, "web-archive")
    warc.write_captures(read_table(spark, root, "pages"), path, date="2024-04-01T00:00:00Z")
    captures = materialize(
        warc.assemble(warc.read_records(spark, path, with_payload=False)).select(
            "capture_id", F.get_json_object("metadata.fields", "$['page-id']").cast("long").alias("page_id"),
            "response.payload_bytes", "response.payload_digest", F.col("response.kind").alias("record_type"), "response.refers_to",
        ),
        "captures",
    )
    originals = captures.where(F.col("record_type") == "response").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("_of"), F.col("payload_bytes").alias("_bytes")
    )
    return captures.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("_of").alias("refers_to")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 words: which documents,
    which pieces of them, and the text of each piece."""
    prepare(spark)
    return packing.pack(read_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    prepare(spark)
    return ranked_search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of ten words that a
    benchmark item has too, and of which items."""
    prepare(spark)
    found = decontamination.find_overlaps(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    items = F.col("overlap.items")
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, with a check of each proof against a
    copy of the table in which every seventh document (by checksum of its id)
    counts one character too many."""
    prepare(spark)
    record = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    n_chars = F.col("n_chars") + F.when(altered, 1).otherwise(0)
    seen = merkle.record_digest(["doc_id", "source", "lang", n_chars, "text"])
    found = merkle.manifest(
        read_table(spark, root, "documents"), merkle.record_digest(record), group="lang", order="doc_id", carry={"seen": seen}
    ).withColumn("folded_root", merkle.fold(F.col("seen"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
