"""Mix the sources of a corpus to target weights by dealing out equal blocks of words.

Sources get whole numbers of blocks by the Sainte-Lague method (each next block goes to the
highest quotient target / (2 * blocks + 1)), and so do the shards of each source. A shard lists its
documents in a seeded order and takes its blocks as one run from a seeded start, on top of full
passes where it needs more words than it has. So most documents are taken whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.stored import row_id, store

WORD = r"[^\x20\x09-\x0D]+"


def apportion(parties: DataFrame, groups: Sequence[str], party: Sequence[str], weight: str, seats: str) -> DataFrame:
    """Add column ``quota``: each group's ``seats`` shared over its parties by highest quotients.

    A party's final quota lies within a known distance of its exact share, so only the last few
    seats of each party compete. Ties go to the lower ``party`` columns.
    """
    group = Window.partitionBy(*groups)
    total, count = F.sum(weight).over(group), F.count("*").over(group)
    share = F.col(weight) / F.col("_total")
    sized = parties.withColumn("_total", F.greatest(total.cast("double"), F.lit(1e-9))).withColumn("_count", count)
    sized = sized.withColumn("_least", F.floor(F.greatest(F.lit(0.0), F.col(seats) - F.col("_count") / 2) * share + 0.5))
    sized = sized.withColumn("_most", F.floor((F.col(seats) + F.col("_count") / 2) * share + 0.5) + 1)
    sized = sized.withColumn("_open", F.col(seats) - F.sum("_least").over(group))
    seat = F.explode(F.sequence(F.col("_least"), F.col("_most")))
    rank = F.row_number().over(group.orderBy(F.desc("_quotient"), *party, "_seat"))
    won = (
        sized.select(*groups, *party, "_least", "_open", weight, seat.alias("_seat"))
        .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") + 1)).withColumn("_rank", rank)
        .groupBy(*groups, *party).agg(F.sum(((F.col("_rank") <= F.col("_open")) & (F.col(weight) > 0)).cast("long")).alias("_won"))
    )
    keys = [*groups, *party]
    won = won.toDF(*[f"_{c}" for c in keys], "_won")
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    quota = (F.col("_least") + F.col("_won")).cast("long").alias("quota")
    return sized.join(won, on).select(*parties.columns, quota)


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Words wanted of each source: ``share`` of all words split by weight, at most ``most`` times its own.

    ``weights`` repeat over the sources in code point order, null last. What a full source cannot
    take goes to the others by weight: all others stand at one level of words per weight, found
    from running sums over the sources in the order in which they fill up.
    """
    by_name = Window.partitionBy("all").orderBy(F.col("source").asc_nulls_last())
    by_filling = Window.partitionBy("all").orderBy("fills_at", F.col("source").asc_nulls_last())
    whole = Window.partitionBy("all")
    before = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    after = by_filling.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    left = F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(whole)
    return (
        sources.withColumn("all", F.lit(0)).withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight).withColumn("full", F.lit(most) * F.col("source_size"))
        .withColumn("fills_at", F.col("full") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(after)).withColumn("level", level)
        .select("source", "source_size", F.least("full", F.col("weight") * F.col("level")).alias("target"))
    )


def _hash(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2,
    block: int = 16, shard_words: int = 4_000_000, seed: int = 7,
) -> DataFrame:
    """Words that a mix of all sources takes of each document.

    Returns per row of ``docs`` (doc_id, source, text; others are ignored): doc_id, size (words),
    source_size, target (words wanted of its source), taken (words taken, repeats counted), passes
    (times the whole document is taken) and, for the part taken once more, begin and length in
    words. A null or empty text has size 0 and a null source is a source of its own. No document
    is taken more than ``most`` times, and equal input and ``seed`` give an equal mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = store(docs.select("doc_id", row_id().alias("id"), F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = sources.withColumn("all", F.lit(0))
    sources = sources.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy("all")) / block).cast("long"))
    sources = store(apportion(sources, ["all"], ["source"], "target", "seats").drop("all", "seats"), "sources")

    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    known = sources.withColumnRenamed("source", "_source")
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("shard", F.pmod(_hash(seed, "id"), shards).cast("int"))
    sums = placed.groupBy("source", "shard", "quota").agg(F.sum("size").alias("words")).withColumnRenamed("quota", "seats")
    quotas = apportion(sums, ["source"], ["shard"], "words", "seats")
    blocks = F.ceil(F.col("words") / block)
    quotas = quotas.withColumn("blocks", blocks).withColumn("quota", F.least("quota", most * F.col("blocks")))
    passes = F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0)
    quotas = quotas.withColumn("passes", passes).withColumn("extra", F.col("quota") - F.col("passes") * F.col("blocks"))
    first = F.pmod(_hash(seed, "source", "shard"), F.col("blocks") - F.col("extra") + 1) * block
    quotas = quotas.select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "passes",
        first.alias("run_begin"), (first + F.col("extra") * block).alias("run_end"),
    )
    order = Window.partitionBy("source", "shard").orderBy(_hash(seed + 1, "id"), "id", "size")
    placed = placed.drop("quota").withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    start = F.col("end") - F.col("size")
    begin = F.greatest(F.col("run_begin") - start, F.lit(0))
    length = F.greatest(F.least(F.col("run_end") - start, F.col("size")) - begin, F.lit(0))
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + length).cast("long").alias("taken"),
        F.col("passes").cast("int").alias("passes"), begin.cast("long").alias("begin"), length.cast("long").alias("length"),
    )
