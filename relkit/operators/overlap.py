"""For every item, the items whose member sets overlap most with its own, exactly.

Most pairs of items share a single member. Among those that share equally many members with a
given item, the smallest have the highest similarity, so one member's few smallest items stand
for all pairs that share only that member. Pairs that share more are found at their least busy
common member: each item brings its busier members along, so the pair is counted on the spot and
only pairs that can be among the best are passed on. Items that bring the same busier members
look the same from there, and again the smallest few are enough.

A pair also meets at its other common members, where less of its overlap is seen; the highest
count holds. Items with very many members would bring too much along. They are compared by
counting common members pair by pair, after leaving out items too small to be similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.sources.store import write_table

#: Items of at most this many members bring their busier members along.
FIRST_TIER = 512
#: A larger item is first compared with large items of at least this fraction of its size (1 / factor).
TIER_FACTOR = 256


def _similarity(shared: Column, size: str, other_size: str) -> Column:
    return shared / (F.col(size) + F.col(other_size) - shared)


def _item_sets(links: DataFrame, top: int, first_tier: int) -> DataFrame:
    """Per item: ``size``, ``last`` and its ``members``, the least busy first (none for large items).

    ``last`` is the size and id up to which items sharing one member can be among the best: some
    member has ``top`` other items up to there. ``copy`` numbers large items with the same members.
    """
    by_size = Window.partitionBy("member").orderBy("size", "item").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One more than asked for, since an item is among its own member's items.
    links = links.select("*", *[F.nth_value(c, top + 1).over(by_size).alias(f"last_{c}") for c in ("size", "item")])
    links = links.withColumn("last", F.when(F.col("last_size").isNotNull(), F.struct(F.col("last_size").alias("size"), F.col("last_item").alias("item"))))
    member = F.when(F.col("size") <= first_tier, F.struct("items", "member"))
    marks = [F.bit_xor(F.xxhash64("member")), F.bit_xor(F.xxhash64(F.lit("second"), "member"))]
    sets = links.repartition("item").groupBy("item", "size").agg(
        F.min("last").alias("last"), F.sort_array(F.collect_list(member)).alias("members"), F.struct(*marks).alias("marks"))
    sets = sets.withColumn("members", F.col("members.member"))
    large = F.col("size") > first_tier
    copy = F.row_number().over(Window.partitionBy("size", "marks").orderBy("item"))
    return sets.where(~large).drop("marks").withColumn("copy", F.lit(1)).unionByName(
        sets.where(large).withColumn("copy", copy).drop("marks"))


def _pairs_at_members(sets: DataFrame, top: int) -> DataFrame:
    """``item``, ``other``, ``shared`` and ``either`` (members of at least one) for pairs without large items."""
    met = sets.select("item", "size", "last", "members", F.posexplode("members").alias("at", "member"))
    met = met.select("member", "item", "size", F.col("last.size").alias("last_size"), F.col("last.item").alias("last_item"),
                     F.expr("slice(members, at + 2, size(members))").alias("busier")).repartition("member")
    # Each busier member sets one of 64 bits; ``hidden`` counts those that found theirs set.
    bits = F.expr("aggregate(busier, 0L, (bits, m) -> bits | shiftleft(1L, int(pmod(xxhash64(m), 64))))")
    # The last columns decide nothing; with them both sides of the join read the same shuffled rows.
    alike = F.row_number().over(Window.partitionBy("member", "busier").orderBy("size", "item", "last_size", "last_item"))
    met_bits = met.withColumn("bits", bits).withColumn("hidden", F.size("busier") - F.bit_count("bits"))
    others = met_bits.withColumn("n", alike).where(F.col("n") <= top + 1).select(
        "member", *[F.col(c).alias(f"other_{c}") for c in ("item", "size", "busier", "bits", "hidden")])

    common = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    at_most = 1 + common + F.least("hidden", "other_hidden")
    least = 1 / (F.col("size") + F.col("last_size") - 1)
    near = F.col("last_size").isNull() | (F.col("other_size") < F.col("last_size")) | (
        (F.col("other_size") == F.col("last_size")) & (F.col("other_item") <= F.col("last_item")))
    hopeful = near | ((common > 0) & (_similarity(at_most, "size", "other_size") >= least))
    pairs = met_bits.join(others, "member").where(~F.col("item").eqNullSafe(F.col("other_item")) & hopeful).select(
        "member", "item", F.col("other_item").alias("other"), (F.col("size") + F.col("other_size")).alias("sizes"), least.alias("least"),
        F.when(common > 0, 1 + F.size(F.array_intersect("busier", "other_busier"))).otherwise(1).cast("bigint").alias("shared"))
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    best = F.row_number().over(Window.partitionBy("member", "item").orderBy(F.desc("similarity"), "other"))
    return pairs.withColumn("similarity", similarity).withColumn("n", best).where(
        (F.col("n") <= top) & (F.col("similarity") >= F.coalesce("least", F.lit(0.0)))
    ).select("item", "other", "shared", (F.col("sizes") - F.col("shared")).alias("either"))


def _pairs_with_large_items(links: DataFrame, sets: DataFrame, top: int, first_tier: int, tier_factor: int) -> DataFrame:
    """The same columns for pairs with at least one item of more than ``first_tier`` members."""
    sets = sets.withColumn("last_size", F.col("last.size"))
    large = links.where(F.col("size") > first_tier).select("member", "item")
    large = large.join(sets.where(F.col("size") > first_tier).select("item", "size", "last_size", "copy"), "item")
    small = sets.where(F.col("size") <= first_tier).select(F.explode("members").alias("member"), "item", "size", "last_size")
    least = F.coalesce(1 / (F.col("size") + F.col("last_size") - 1), F.lit(0.0))
    other_least = F.coalesce(1 / (F.col("other_size") + F.col("other_last_size") - 1), F.lit(0.0))

    def others(rows: DataFrame) -> DataFrame:
        return rows.select("member", *[F.col(c).alias(f"other_{c}") for c in ("item", "size", "last_size")])

    # A few copies of a large item stand for all of them.
    fronts = others(large.where(F.col("copy") <= top + 1))
    among = large.join(fronts, "member").where((F.col("item") != F.col("other_item")) & (F.col("other_size") * tier_factor >= F.col("size")))
    among = among.groupBy("item", "other_item", "size", "other_size").agg(F.count(F.lit(1)).alias("shared"))
    among = among.withColumn("reached", _similarity(F.col("shared"), "size", "other_size"))
    best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("reached")))
    reached = among.withColumn("n", best).where(F.col("n") == top).select("item", "reached")
    large = large.join(reached, "item", "left").withColumn("least", F.greatest(least, "reached"))

    # The smaller item's share of the larger one is the most that their similarity can be.
    most = F.least("size", "other_size") / F.greatest("size", "other_size")
    pairs = large.join(fronts.unionByName(others(small)), "member").where(
        (F.col("item") != F.col("other_item")) & (most >= F.least("least", other_least)))
    pairs = pairs.groupBy("item", "other_item", "size", "other_size", "least", "other_last_size").agg(F.count(F.lit(1)).alias("shared"))
    ways = F.array(F.struct("item", F.col("other_item").alias("other"), "least"),
                   F.struct(F.col("other_item").alias("item"), F.col("item").alias("other"), other_least.alias("least")))
    pairs = pairs.select("shared", (F.col("size") + F.col("other_size") - F.col("shared")).alias("either"), F.inline(ways))
    return pairs.where(F.col("shared") / F.col("either") >= F.col("least")).select("item", "other", "shared", "either")


def most_overlapping(links: DataFrame, top: int, folder: str, first_tier: int = FIRST_TIER,
                     tier_factor: int = TIER_FACTOR) -> DataFrame:
    """The ``top`` most similar other items of every item in ``links`` (``item`` bigint, ``member``).

    Returns ``item``, ``other``, ``rank``, ``shared`` (members of both) and ``similarity``
    (shared members by members of either), ties going to the lower id. Repeated links count
    once, links without item or member not at all. Items that share no member with another
    have no row. Intermediate tables are written under ``folder``; the tier settings change
    the cost, never the result.
    """
    links = links.select("item", "member").dropna().distinct()
    links = links.withColumn("items", F.count(F.lit(1)).over(Window.partitionBy("member"))).repartition("item")
    links = write_table(links.join(links.groupBy("item").agg(F.count(F.lit(1)).alias("size")), "item"), f"{folder}/links")
    sets = write_table(_item_sets(links, top, first_tier), f"{folder}/sets")

    pairs = _pairs_at_members(sets, top).unionByName(_pairs_with_large_items(links, sets, top, first_tier, tier_factor))
    pairs = pairs.repartition("item").groupBy("item", "other").agg(F.max("shared").alias("shared"), F.min("either").alias("either"))
    best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "other"))
    return (
        pairs.withColumn("similarity", F.col("shared") / F.col("either")).withColumn("rank", best).where(F.col("rank") <= top)
        .select("item", "other", "rank", "shared", "similarity")
    )
