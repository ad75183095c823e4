"""Merkle manifest of a table: one digest for all of it, and a proof for every row.

Every row is a leaf. The leaves of a group form a binary tree in the order of their
ids, and the groups' roots form the tree above. A row's proof is the list of its
siblings on the way up: whoever knows the root can check the row with it alone.

Only every few levels of the trees are stored. The nodes between two stored levels
belong to aligned subtrees of bounded size, so a task that extracts proofs computes
them anew from the stored nodes below, gives out the siblings and forgets them.
Proofs are spread from the root down and never stored for the rows: a leaf's subtree
gets the way above it once, and each leaf is checked on the spot.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.ids import assign_ids
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

#: Stored levels are this many levels apart, so a subtree has at most 1,024 stored nodes below it.
LEVELS_APART = 10


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value; ``-`` if missing."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def digest_of(parts: list[str]) -> str:
    """Digest of a node from the digests of its children, as text one after another."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return max(leaves - 1, 0).bit_length()


def regrow(digests: list[str], levels: int) -> list[list[str]]:
    """A subtree's nodes level by level, from the given ones up."""
    rows = [digests]
    for _ in range(levels):
        below = rows[-1]
        rows.append([digest_of(below[i : i + 2]) for i in range(0, len(below), 2)])
    return rows


def way_up(rows: list[list[str]], at: int) -> list[str]:
    """Siblings of node ``at`` up to its subtree's top: ``<`` or ``>`` for the side and the digest, empty if alone."""
    steps = []
    for row in rows[:-1]:
        other = at ^ 1
        steps.append(("<" if other < at else ">") + row[other] if other < len(row) else "")
        at >>= 1
    return steps


def follow(digest: str, steps: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for step in steps:
        digest = digest_of([step[1:], digest] if step[:1] == "<" else [digest, step[1:]])
    return digest


def _subtree(nodes: pa.Table, base: int, apart: int) -> tuple[pa.Table, list[list[str]]]:
    """The stored nodes below one subtree in order, and all nodes of the subtree."""
    nodes = nodes.sort_by("at")
    height = tree_height(nodes.column("size")[0].as_py())
    return nodes, regrow(nodes.column("digest").to_pylist(), min(max(height - base, 0), apart))


def _top(base: int, apart: int):
    def top(nodes: pa.Table) -> pa.Table:
        nodes, rows = _subtree(nodes, base, apart)
        first = nodes.slice(0, 1)
        return pa.table([first["tree"], first["above"], first["size"], pa.array(rows[-1])], ["tree", "at", "size", "digest"])

    return top


def store_levels(leaves: DataFrame, folder: str, apart: int = LEVELS_APART) -> list[DataFrame]:
    """The stored levels of all trees, leaves first; the last one holds the roots.

    ``leaves`` has ``tree``, ``at`` (gapless from 0 in each tree), ``size`` (leaves of
    the tree) and ``digest``.
    """
    stored = [leaves]
    tallest = tree_height(leaves.agg(F.max("size")).first()[0] or 0)
    for base in range(0, tallest, apart):
        below = stored[-1].select("tree", "at", "size", "digest", F.shiftright("at", apart).alias("above"))
        above = below.groupBy("tree", "above").applyInArrow(_top(base, apart), "tree bigint, at bigint, size bigint, digest string")
        stored.append(write_table(above, f"{folder}/level_{base + apart}"))
    return stored


def _below(nodes: DataFrame, ways: DataFrame, apart: int):
    """Each subtree's stored nodes together with the way above it."""
    nodes = nodes.withColumn("above", F.shiftright("at", apart))
    return nodes.groupBy("tree", "above").cogroup(ways.withColumnRenamed("at", "above").groupBy("tree", "above"))


def _down(base: int, apart: int):
    def down(nodes: pa.Table, way: pa.Table) -> pa.Table:
        nodes, rows = _subtree(nodes, base, apart)
        rest = way["steps"][0].as_py()
        steps = [way_up(rows, i) + rest for i in range(len(nodes))]
        same = [pa.array(way[c].to_pylist() * len(nodes), pa.string()) for c in ("subroot", "root")]
        return pa.table([nodes["tree"], nodes["at"], pa.array(steps, pa.list_(pa.string())), *same], WAY_COLUMNS)

    return down


def spread_ways(stored: list[DataFrame], ways: DataFrame, folder: str, apart: int = LEVELS_APART) -> DataFrame:
    """``ways`` (``tree``, ``at``, ``steps``, ``subroot``, ``root``) of the roots, carried down to the level above the leaves."""
    for level in range(len(stored) - 2, 0, -1):
        ways = write_table(_below(stored[level], ways, apart).applyInArrow(_down(level * apart, apart), WAY), f"{folder}/ways_{level}")
    return ways


WAY = "tree bigint, at bigint, steps array<string>, subroot string, root string"
WAY_COLUMNS = ["tree", "at", "steps", "subroot", "root"]


def check_rows(leaves: DataFrame, *, apart: int = LEVELS_APART) -> DataFrame:
    """Build the manifest of ``leaves`` and check the digest shown for every row against it.

    ``leaves`` has ``id``, ``part`` (the group), ``leaf`` (the row's digest) and
    ``shown`` (the digest that is presented later; NULL if it is the same). Returns
    ``id``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof`` (the digest of all
    siblings, from the leaf up), ``folded`` (the root that the shown digest leads to) and
    ``verified``.

    Groups are ordered by name and leaves by id, missing ones first; rows with one id are
    ordered by digest, and each is a leaf of its own. An empty table has no rows and no root.
    """
    folder = new_run_dir(leaves.sparkSession, "manifest")
    id_type = leaves.schema["id"].dataType.simpleString()
    rows = write_table(leaves.select("id", "part", "leaf", "shown"), f"{folder}/rows")
    order = [F.col("part").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf")]
    numbered = write_table(assign_ids(rows, order, start=0, id_col="place"), f"{folder}/numbered")
    # A group's tree is known by the place of its first leaf.
    trees = write_table(
        numbered.groupBy("part").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), f"{folder}/trees"
    )
    placed = numbered.join(trees.withColumnRenamed("part", "tree_part"), F.col("part").eqNullSafe(F.col("tree_part"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "size", F.col("leaf").alias("digest"), "id", "shown"
    )
    stored = store_levels(write_table(placed, f"{folder}/leaves"), f"{folder}/groups", apart)

    subroots = assign_ids(stored[-1].select("tree", "digest"), [F.col("tree")], start=0, id_col="at")
    subroots = write_table(
        subroots.select(F.lit(-1).cast("bigint").alias("tree"), "at", F.lit(trees.count()).cast("bigint").alias("size"),
                        "digest", F.col("tree").alias("below")),
        f"{folder}/subroots",
    )
    upper = store_levels(subroots, f"{folder}/root", apart)
    none = F.array().cast("array<string>")
    top = upper[-1].select("tree", F.lit(0).cast("bigint").alias("at"), none.alias("steps"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    if len(upper) == 1:  # a single group's root is the root of all
        ways = subroots.select(F.col("below").alias("tree"), F.lit(0).cast("bigint").alias("at"), none.alias("steps"),
                               F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    else:
        def to_groups(nodes: pa.Table, way: pa.Table) -> pa.Table:
            nodes, tree = _subtree(nodes, 0, apart)
            steps = [way_up(tree, i) + way["steps"][0].as_py() for i in range(len(nodes))]
            root = pa.array(way["root"].to_pylist() * len(nodes))
            return pa.table([nodes["below"], pa.array([0] * len(nodes), pa.int64()), pa.array(steps, pa.list_(pa.string())),
                             nodes["digest"], root], WAY_COLUMNS)

        ways = _below(subroots, spread_ways(upper, top, f"{folder}/root", apart), apart).applyInArrow(to_groups, WAY)
    ways = spread_ways(stored, write_table(ways, f"{folder}/group_ways"), f"{folder}/groups", apart)

    def check(nodes: pa.Table, way: pa.Table) -> pa.Table:
        nodes, tree = _subtree(nodes, 0, apart)
        rest, subroot, root = (way[c][0].as_py() for c in ("steps", "subroot", "root"))
        digests = nodes["digest"].to_pylist()
        proofs, folded = [], []
        for i, (digest, shown) in enumerate(zip(digests, nodes["shown"].to_pylist())):
            steps = way_up(tree, i) + rest
            proofs.append(digest_of([step[1:] for step in steps]))
            folded.append(follow(shown or digest, steps))
        return pa.table([nodes["id"], nodes["digest"], pa.array([subroot] * len(nodes)), pa.array([root] * len(nodes)),
                         pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])],
                        ["id", "leaf", "subroot", "root", "proof", "folded", "verified"])

    checked = f"id {id_type}, leaf string, subroot string, root string, proof string, folded string, verified boolean"
    return _below(stored[0], ways, apart).applyInArrow(check, checked)


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the manifest after one in seven had its length changed."""
    docs = read_shared(spark, data_dir, "documents")
    rest = ("source", "lang")
    longer = F.col("n_chars").cast("decimal(20,0)") + 1
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("part"),
        row_digest(F.col("doc_id"), *map(F.col, rest), F.col("n_chars"), F.col("text")).alias("leaf"),
        F.when(changed, row_digest(F.col("doc_id"), *map(F.col, rest), longer, F.col("text"))).alias("shown"),
    )
    return check_rows(leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), "verified",
    )
