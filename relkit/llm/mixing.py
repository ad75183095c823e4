"""Mixing sources to target sizes by copying or leaving out whole documents.

A source's target size over its size is the number of copies that each of its
documents should have on average. The whole part is certain; the fraction is
settled by pivotal rounding: two documents of a source meet, and a random one of
them gives words to the other until one document is either taken or left. The
other keeps the rest and meets the next. Expected copies stay as wanted, and so
does the source's total, up to its last open document.

Documents meet in small random groups, each of which leaves one document open;
these meet again in the next round, so that the number of open documents falls by
a constant factor and no source, however large, is handled in one place.

The documents of a group meet from the longest down. The longer of two can take up
most of what the shorter one gives, so it is mostly a short document that stays open,
and little depends on the last one of a source: it is taken if it holds at least half
of its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.words import SPACED_WORD, fresh_name
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

WEIGHTS = (3, 1, 2)
#: Size of the mix over the size of all sources.
MIX_SHARE = 1.5
MAX_COPIES = 2
#: Documents that meet in one place in a round.
GROUP = 64


def word_count(text: Column) -> Column:
    """Spaced words in a text; 0 for a missing one."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``target`` size of every source, given one row (``source``, ``source_size``) for each.

    Sources in code-point order, NULL last, take the weights in turn and split
    ``share`` of the total size by weight. None gets more than ``max_copies``
    times its size; what that leaves over is split again among the others.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    limit = max_copies * F.col("source_size")
    # Sources reach their limit in the order of limit / weight; a level is right for
    # the first source that stays below its limit at that level, and falls after it.
    by_fill = Window.orderBy(limit / F.col("weight"), "source")
    before, from_here = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (share * total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(from_here)
    levelled = weighted.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    found = F.max("level").over(Window.partitionBy())
    return levelled.select(
        "source", "source_size", F.least(F.coalesce(found * F.col("weight"), limit), limit).cast("double").alias("target")
    )


def _chance(seed: int, *parts: Column | str) -> Column:
    """A number in [0, 1) that depends on ``seed`` and ``parts`` only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / float(1 << 53)


def _meet(held: Column, new: Column, seed: int) -> Column:
    """One pivotal step: who of two documents is settled, whether it is taken, and the other with the rest."""
    room, spare = held["size"] - held["mass"], new["size"] - new["mass"]
    up, down = F.least(room, new["mass"]), F.least(held["mass"], spare)  # words the held one can get or give
    gets = _chance(seed, held["id"], new["id"]) * (up + down) < down
    gets = gets | (up + down == 0)

    def settle(settled, taken, other, mass):
        rest = F.struct(other["size"].alias("size"), other["id"].alias("id"), mass.alias("mass"))
        return F.struct(rest.alias("open"), F.struct(settled["id"].alias("id"), F.lit(taken).alias("taken")).alias("settled"))

    return F.when(
        gets,
        F.when(room <= new["mass"], settle(held, 1, new, new["mass"] - up)).otherwise(settle(new, 0, held, held["mass"] + up)),
    ).otherwise(
        F.when(held["mass"] <= spare, settle(held, 0, new, new["mass"] + down)).otherwise(settle(new, 1, held, held["mass"] - down))
    )


def _settle_group(members: Column, seed: int, id_type: str) -> Column:
    """Let the documents of a sorted array meet one after another: one stays open, the rest are settled."""
    settled_type = f"array<struct<id: {id_type}, taken: int>>"
    start = F.struct(F.get(members, F.lit(0)).alias("open"), F.array().cast(settled_type).alias("settled"))

    def step(state, new):
        met = F.transform(F.array(_meet(state["open"], new, seed)), lambda m: F.struct(
            m["open"].alias("open"), F.concat(state["settled"], F.array(m["settled"])).alias("settled")
        ))
        return F.get(met, F.lit(0))

    return F.aggregate(F.slice(members, F.lit(2), F.size(members)), start, step)


def round_documents(units: DataFrame, seed: int) -> DataFrame:
    """``taken`` (0 or 1) for every unit, given its ``source``, ``id``, ``size`` and wanted ``mass``."""
    folder = new_run_dir(units.sparkSession, "mixing")
    id_type = units.schema["id"].dataType.simpleString()
    settled, open_, step = [], write_table(units, f"{folder}/open"), 0
    while True:
        counts = open_.groupBy("source").agg(F.count(F.lit(1)).alias("n_open"))
        if (counts.agg(F.max("n_open")).first()[0] or 0) <= 1:
            break
        step += 1
        counts = counts.select(F.col("source").alias("of"), F.ceil(F.col("n_open") / GROUP).alias("n_groups"))
        met = (
            open_.join(counts, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", F.pmod(F.xxhash64(F.lit(seed + step), "id"), F.col("n_groups")).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("size", "id", "mass")), asc=False).alias("members"))
            .select("source", _settle_group(F.col("members"), seed + step, id_type).alias("met"))
        )
        met = write_table(met, f"{folder}/{step}")
        settled.append(met.select("source", F.inline("met.settled")))
        open_ = met.select("source", "met.open.*")
    last = (F.col("size") <= 2 * F.col("mass")).cast("int")
    everything = open_.select("source", "id", last.alias("taken"))
    for part in settled:
        everything = everything.unionByName(part)
    return everything


def plan_mix(
    docs: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, seed: int = 1,
) -> DataFrame:
    """``copies`` of every document in the mix: one row per different (``id``, ``source``, ``size``).

    Also gives ``source_size`` and ``target`` of the source. Rows alike in id,
    source and size are settled together. Missing texts have size 0; documents
    without a source are a source of their own; a source without words keeps each
    document once. The same documents and seed give the same mix.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    folder = new_run_dir(docs.sparkSession, "mixing_sizes")
    units = write_table(sized.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("n_rows")), f"{folder}/units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"))
    targets = write_table(source_targets(sizes, weights, share), f"{folder}/targets").withColumnRenamed("source", "of")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    wanted = units.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("ratio", ratio)
    all_size = F.col("size") * F.col("n_rows")
    taken = round_documents(
        wanted.where((F.col("size") > 0) & (F.col("ratio") > F.floor("ratio"))).select(
            "source", F.struct("id", "size").alias("id"), all_size.alias("size"),
            ((F.col("ratio") - F.floor("ratio")) * all_size).alias("mass"),
        ),
        seed,
    ).select(F.col("source").alias("its"), F.col("id.id").alias("taken_id"), F.col("id.size").alias("taken_size"), "taken")
    same = (
        F.col("id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("its"))
        & (F.col("size") == F.col("taken_size"))
    )
    copies = (F.floor("ratio") + F.coalesce("taken", F.lit(0))).cast("int")
    return wanted.join(taken, same, "left").select(
        "id", "source", "size", "n_rows", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, seed: int = 1,
) -> DataFrame:
    """The mix itself: every document as many times as `plan_mix` says, with all its columns."""
    plan = plan_mix(
        docs, id_col=id_col, source_col=source_col, text_col=text_col, weights=weights, share=share, seed=seed
    ).where("copies > 0")
    size = fresh_name(docs.columns, "size")
    mine = docs.withColumn(size, word_count(F.col(text_col))).alias("mine")
    plan = plan.select("id", "source", "size", "copies").alias("plan")
    same = (
        F.col(f"mine.{id_col}").eqNullSafe(F.col("plan.id")) & F.col(f"mine.{source_col}").eqNullSafe(F.col("plan.source"))
        & (F.col(f"mine.{size}") == F.col("plan.size"))
    )
    repeated = mine.join(plan, same).select("mine.*", F.explode(F.sequence(F.lit(1), F.col("plan.copies"))).alias(size + "_copy"))
    return repeated.select(*docs.columns)


def mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    plan = plan_mix(read_shared(spark, data_dir, "documents"))
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows")))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies",
    )
