"""Consecutive surrogate keys without a single-partition stage.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned on a total order and sorted within each partition;
``monotonically_increasing_id`` then encodes (partition index, position in
partition). The input is checkpointed first so the sampled range boundaries
are fixed, per-partition row counts (one row per partition, a size bounded by
the partition count) give each partition its offset, and every row's id is
``start + offset + position``. Only the tiny offsets table is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relkit.sources.store import checkpoint

_POSITION_BITS = 33


def assign_ids(
    df: DataFrame,
    order: Sequence[Column],
    start: Column | int = 1,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order``.

    ``order`` must be a total order (end it with a unique column) so the
    numbering does not depend on partitioning. ``start`` may be a literal or a
    scalar Column such as ``table.agg(F.max("id") + 1).scalar()``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_seq_tag", F.monotonically_increasing_id())
    )
    tagged = checkpoint(tagged)
    part = F.shiftright(F.col("_seq_tag"), _POSITION_BITS)
    tagged = tagged.withColumn("_seq_part", part).withColumn(
        "_seq_pos", F.col("_seq_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = tagged.join(F.broadcast(offsets), "_seq_part").withColumn(
        id_col, (start_col + F.col("_seq_off") + F.col("_seq_pos")).cast("bigint")
    )
    return out.drop("_seq_tag", "_seq_part", "_seq_pos", "_seq_off")


def next_id(table: DataFrame, id_col: str = "id") -> Column:
    """Largest existing id plus one (1 for an empty table), as a scalar subquery."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).scalar()
