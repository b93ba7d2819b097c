"""Mixing the sources of a corpus to target weights.

Every source is to give a share of the mix that follows its weight.  Its
words are summed, the target over that sum is the rate at which its
documents repeat, and each document is emitted floor(rate) times plus one
more copy with the probability of the fraction.  That draw comes from a hash
of a seed and the document, so a rerun, or a task run again after a lost
executor, emits the same copies.

No source repeats more than ``max_repeats`` times; what it cannot take is
shared among the others by weight until none is above its limit.

Defined cases: a null text has no words; a null source is a source of its
own; documents without words and sources whose target is zero give size
zero but are still drawn at their source's rate (rate 1 for a source without
any word); repeated rows are drawn alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.terms import free_name
from ledgerloom.llm.words import WORD
from ledgerloom.session import materialize


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    Targets are level * weight, cut at ``max_repeats * source_size``.  The
    level rises until the targets add up to all sizes; every round is one sum
    over the sources, and only its totals come to the driver."""
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0.0)).alias("open_weight"),
            F.count(F.when(at_limit, F.lit(1))).alias("full"),
        ).first()
        if sums.full == full or not sums.open_weight:
            break
        full = sums.full
        level = (sums.total - sums.taken) / sums.open_weight
    target = limit if not sums.open_weight else F.least(limit, F.col("weight") * F.lit(level))
    return sources.withColumn("target", target.cast("double"))


def count_copies(docs: DataFrame, weights, max_repeats: float = 3.0, seeds: int = 32, name: str = "_mix") -> DataFrame:
    """``docs`` with a struct ``name``: the document's ``size`` in words, its
    source's ``source_size`` and ``target``, and how many ``copies`` the mix
    takes.  ``weights`` gets the table of distinct sources (``source``,
    ``source_size``) and returns it with a positive ``weight``.

    A few long documents can carry a small source far from its target.  So
    each source draws with the one of ``seeds`` seeds that comes nearest; one
    grouped sum tries them all."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "text")
    narrow = materialize(docs.select("source", size.alias("size"), key.alias("key")), "document-sizes")
    sources = materialize(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    most = F.lit(float(max_repeats))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), most)).otherwise(F.least(F.lit(1.0), most))
    targets = materialize(
        source_targets(materialize(weights(sources), "source-weights"), max_repeats)
        .select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate")),
        "source-targets",
    )

    def copies(seed, key, rate) -> F.Column:
        draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(2**53))
        return F.floor(rate) + (draw < F.col(rate) - F.floor(rate)).cast("long")

    tried = narrow.join(targets, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source", "target").agg(
        *[F.sum(F.col("size") * copies(F.lit(k), F.col("key"), "_rate")).alias(f"taken{k}") for k in range(seeds)]
    )
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(seeds)]))
    drawn = materialize(tried.select(F.col("_source").alias("_drawn"), nearest["seed"].alias("seed")), "source-seeds")
    source_of, of_source, rate_of = (free_name(docs.columns, c) for c in ("source_of", "of_source", "rate_of"))
    rates = materialize(  # a table of known size, so the planner need not shuffle the texts to join it
        targets.join(drawn, F.col("_source").eqNullSafe(F.col("_drawn"))).select(
            F.col("_source").alias(source_of), F.struct("source_size", "target", "seed").alias(of_source), F.col("_rate").alias(rate_of)
        ),
        "source-rates",
    )
    taken = copies(F.col(f"{of_source}.seed"), key, rate_of)
    return docs.join(rates, F.col("source").eqNullSafe(F.col(source_of))).select(
        *[docs[c] for c in docs.columns],
        F.struct(size.alias("size"), F.col(f"{of_source}.source_size"), F.col(f"{of_source}.target"), taken.alias("copies")).alias(name),
    )


def mix_sources(docs: DataFrame, weights, max_repeats: float = 3.0) -> DataFrame:
    """The mix: rows of ``docs``, each as often as its copies."""
    name, copy = free_name(docs.columns, "mix"), free_name(docs.columns, "copy")
    counted = count_copies(docs, weights, max_repeats, name=name)
    return counted.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(f"{name}.copies").cast("int")))).drop(name, copy)


def cycled_weights(cycle: tuple[float, ...]):
    """Weights for :func:`count_copies`: the sources in order of code point,
    null last, weigh the values of ``cycle`` in turn."""
    from ledgerloom.operators.accounts import consecutive_ids

    def weigh(sources: DataFrame) -> DataFrame:
        ordered = sources.withColumn("_last", F.col("source").isNull().cast("int"))
        numbered = consecutive_ids(ordered, ["_last", "source"], -1, "_number")
        values = F.array(*[F.lit(float(x)) for x in cycle])
        return numbered.withColumn("weight", F.get(values, (F.col("_number") % len(cycle)).cast("int"))).drop(
            "_number", "_last"
        )

    return weigh
