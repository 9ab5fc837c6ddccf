"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and 2, the expected number of its copies.
Of all rates whose words add up to the source's target, entropy balancing takes
those closest to "one copy of each": the odds of a rate are an exponential tilt
of the document's size, ``rate / (2 - rate) = exp(tilt * size)``. The tilts solve
a convex dual problem, one per source, found by Newton steps over counts of
documents per source and size. Rates are then rounded to whole copies.

All steps are DataFrame operations; only the largest miss reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.session import materialize
from clicklake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Most copies of a document.
MOST = 2
#: Parts into which the documents of one source and size are split, so that no
#: task holds them all.
PARTS = 16
#: Starting points of the rounding that are tried per source.
STARTS = 16
#: Rates are counted in whole units of one copy's millionth, so that sums do not
#: depend on their order and a rerun rounds alike.
UNIT = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``key``, by which they are ordered, and
    ``source_size``. In that order they get the weights in turn and share ``share``
    times all words. No target exceeds MOST times its source's size; the excess
    goes to the other sources by weight. So sources are filled to a common level
    per unit of weight, and those full below that level stop there.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy("key")) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", MOST * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    words_left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = ranked.withColumn("level", words_left / weight_left)
    ranked = ranked.withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # The first source that is not full has the level of all that are not.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(level * F.col("weight"))
    return ranked.select("key", "source_size", target.alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return MOST / (1 + F.exp(-F.greatest(F.least(tilt * size, F.lit(700.0)), F.lit(-700.0))))


def _exact(number: Column) -> Column:
    """A decimal, whose sums do not depend on their order."""
    return number.cast("decimal(38,6)")


def balance(counts: DataFrame, tolerance: float = 1e-5, max_steps: int = 40) -> DataFrame:
    """The tilt of each source, by Newton steps that run over all sources at once.

    ``counts`` has ``key``, ``size``, ``docs``, ``source_size`` and ``target``. From a tilt of
    zero the steps approach the solution from one side, so none overshoots. A
    target of 0 or of MOST times the size has no finite tilt; steps there end once
    within the tolerance.
    """
    tilts = counts.groupBy("key").agg(F.lit(0.0).alias("tilt"))
    for _ in range(max_steps):
        size, docs = F.col("size"), F.col("docs")
        rate = _rate(F.col("tilt"), size)
        moments = counts.join(tilts, "key").groupBy("key").agg(
            F.first("tilt").alias("tilt"),
            (F.first("target") - F.sum(_exact(docs * rate * size)).cast("double")).alias("miss"),
            F.sum(_exact(docs * rate * (MOST - rate) / MOST * size * size)).cast("double").alias("slope"),
            (tolerance * F.first("source_size")).alias("allowed"),
        )
        moves = (F.abs("miss") > F.col("allowed")) & (F.col("slope") > 0)
        step = F.when(moves, F.col("miss") / F.col("slope")).otherwise(0.0)
        tilts = materialize(moments.select("key", (F.col("tilt") + step).alias("tilt"), moves.alias("moves")))
        if not tilts.agg(F.max("moves")).first()[0]:
            break
    return tilts.select("key", "tilt")


def _rounding(groups: DataFrame) -> DataFrame:
    """Where each group of documents of one source, size and part begins in its source's summed rates.

    Adds ``begin`` in UNITs, from the starting point that comes closest to the target.
    """
    larger = Window.partitionBy("key").orderBy(F.desc("size"), "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum(F.col("rate") * F.col("docs")).over(larger), F.lit(0)))
    starts = F.explode(F.sequence(F.lit(0), F.lit(UNIT - 1), F.lit(UNIT // STARTS)))
    first = F.col("before") + F.col("start")
    copies = F.floor((first + F.col("rate") * F.col("docs")) / UNIT) - F.floor(first / UNIT)
    tried = groups.withColumn("start", starts).groupBy("key", "start")
    tried = tried.agg(F.abs(F.sum(copies * F.col("size")) - F.first("target")).alias("miss"))
    best = tried.groupBy("key").agg(F.min(F.struct("miss", "start"))["start"].alias("start"))
    return groups.join(best, "key").withColumn("begin", F.col("before") + F.col("start"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """The number of copies of every document in the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all its columns are kept, and ``_mix``
    is added: a struct of ``size`` (words), ``source_size``, ``target`` (of the source),
    ``rate`` and ``copies``. Texts without a word, NULL ones included, have size 0 and
    a rate of 1. Repeated rows get copies each for itself. An empty table gives an
    empty result.

    Rounding runs through each source from large to small documents and hands out
    a copy whenever the summed rates pass a whole number, so the words taken miss
    the target by half the largest document at most; of several starting points
    it takes the one that comes closest.
    """
    sized = docs.withColumns(
        {
            "_key": F.when(F.col("source").isNull(), "2").otherwise(F.concat(F.lit("1"), "source")),
            "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
            "_part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"),
        }
    )
    groups = sized.groupBy(F.col("_key").alias("key"), F.col("_size").alias("size"), F.col("_part").alias("part"))
    groups = materialize(groups.agg(F.count("*").alias("docs")))
    totals = groups.groupBy("key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    groups = materialize(groups.join(source_targets(totals, weights, share), "key"))
    counts = groups.groupBy("key", "size", "source_size", "target").agg(F.sum("docs").alias("docs"))
    rate = F.round(_rate(F.col("tilt"), F.col("size")) * UNIT).cast("bigint")
    rounded = _rounding(groups.join(balance(materialize(counts)), "key").withColumn("rate", rate))

    keys = ["_key", "_size", "_part"]
    placed = sized.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id")))
    joined = placed.join(
        rounded.select(
            F.col("key").alias("_key"), F.col("size").alias("_size"), F.col("part").alias("_part"),
            F.struct("source_size", "target", "rate", "begin").alias("_group"),
        ),
        keys,
    )
    end = F.col("_group.begin") + F.col("_group.rate") * F.col("_place")
    mix = F.struct(
        F.col("_size").alias("size"),
        "_group.source_size",
        "_group.target",
        (F.col("_group.rate") / UNIT).alias("rate"),
        (F.floor(end / UNIT) - F.floor((end - F.col("_group.rate")) / UNIT)).alias("copies"),
    )
    return joined.select(*(docs[c] for c in docs.columns), mix.alias("_mix"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.copies") * F.col("_mix.size")).alias("taken")
    )
