"""Connected components of a graph given as a table of links.

Each round points every node's larger neighbours at its smallest neighbour, then
every node's smaller neighbours and itself at the smallest of them. Both steps
keep the components and shrink them to stars around their smallest node within
about log(nodes) rounds. Neighbour sets are never gathered: a step is a grouped
minimum and a join. Every round is written to the shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.sources.store import new_run_dir, write_table


def _towards_least(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` but the smallest ones.

    ``links`` has two columns of one comparable type, in any direction and with
    any repeats; links of a node to itself and links with NULL say nothing.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    first, second = links.columns
    current = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    current = write_table(current.where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") > F.col("b"))).distinct(), f"{folder}/0")
    state, step = None, 0
    while True:
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or seen[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, step = seen, step + 1
        current = write_table(_among_smaller(_towards_least(current)), f"{folder}/{step}")
