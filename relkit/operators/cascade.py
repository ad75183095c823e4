"""Foreign-key cascades over whole tables.

``ON DELETE CASCADE`` becomes one pass over the foreign-key graph in
topological order: each table is visited once, after all its parents, so every
path of a diamond applies. What travels down the graph is the set of *deleted
keys* of each parent, never the surviving parents, so rows with a NULL key and
rows that were already orphans stay, exactly as a database cascade leaves them.
Deleted key sets are written to the run folder before children use them, which
cuts the lineage at every level of a deep graph.

``ON UPDATE CASCADE`` (re-keying) applies a whole ``(old, new)`` mapping in one
join per table after the mapping has been validated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.changes import is_true
from relkit.sources.schemas import TableSpec
from relkit.sources.store import write_table
from relkit.sources.tables import table_path


@dataclass(frozen=True)
class Edge:
    """``child.column`` references ``parent.parent_column`` and cascades."""

    parent: str
    child: str
    column: str
    parent_column: str = "id"


def edges_from_specs(specs: Mapping[str, TableSpec]) -> list[Edge]:
    """The cascade graph declared by the specs' foreign keys."""
    return [
        Edge(fk.parent, name, fk.column, fk.parent_column)
        for name, spec in specs.items()
        for fk in spec.foreign_keys
    ]


def topological_order(tables: Sequence[str], edges: Sequence[Edge]) -> list[str]:
    """Parents before children; raises on a cycle."""
    nodes = list(dict.fromkeys(list(tables) + [e.parent for e in edges] + [e.child for e in edges]))
    indegree = {n: 0 for n in nodes}
    for e in edges:
        indegree[e.child] += 1
    ready = [n for n in nodes if indegree[n] == 0]
    order: list[str] = []
    while ready:
        n = ready.pop(0)
        order.append(n)
        for e in edges:
            if e.parent == n:
                indegree[e.child] -= 1
                if indegree[e.child] == 0:
                    ready.append(e.child)
    if len(order) != len(nodes):
        raise ValueError("the foreign-key graph has a cycle; a cascade needs an acyclic graph")
    return order


def _levels(tables: Sequence[str], edges: Sequence[Edge]) -> list[list[str]]:
    """``tables`` grouped by depth: each table after every parent it has in ``tables``."""
    order = [t for t in topological_order(tables, edges) if t in tables]
    depth: dict[str, int] = {}
    for t in order:
        depth[t] = 1 + max((depth[e.parent] for e in edges if e.child == t and e.parent in depth), default=-1)
    return [[t for t in order if depth[t] == d] for d in range(max(depth.values(), default=-1) + 1)]


@dataclass
class CascadeResult:
    """New table versions and (rows before, rows after) per table."""

    remaining: dict[str, DataFrame]
    counts: dict[str, tuple[int, int]]  # table -> (rows_before, rows_after)

    def report(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        rows = [
            (t, before, before - after, after)
            for t in tables
            for before, after in [self.counts[t]]
        ]
        return spark.createDataFrame(
            rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"
        )


def cascade_delete(
    tables: Mapping[str, DataFrame],
    edges: Sequence[Edge],
    roots: Mapping[str, Column | DataFrame],
    out_dir: str,
    root_key: str = "id",
    concurrency: int = 4,
    folders: Mapping[str, str] | None = None,
) -> CascadeResult:
    """Delete rows matching ``roots[table]`` and, transitively, every descendant.

    ``tables`` holds every table of the graph; ``roots`` maps a table to the
    rows deleted on purpose: either a condition (an unknown condition deletes
    nothing) or a DataFrame whose ``root_key`` column lists the keys to delete.
    New versions of all tables are written under ``out_dir/<table>.parquet``, or under
    the folder that ``folders`` names for a table, and returned in ``remaining``.
    """
    deleted_keys: dict[tuple[str, str], DataFrame] = {}
    remaining: dict[str, DataFrame] = {}
    counts: dict[str, tuple[int, int]] = {}

    def visit(name: str) -> tuple[str, DataFrame, dict, tuple[int, int]]:
        df = tables[name]
        root = roots.get(name)
        if isinstance(root, DataFrame):
            keys = root.select(F.col(root_key).alias("_root_key")).distinct().withColumn("_root", F.lit(True))
            marked = df.join(keys, df[root_key] == keys["_root_key"], "left").drop("_root_key")
            marked = marked.withColumn("_doomed", F.coalesce(F.col("_root"), F.lit(False))).drop("_root")
        else:
            doomed = is_true(root) if root is not None else F.lit(False)
            marked = df.withColumn("_doomed", doomed)
        for i, e in enumerate(x for x in edges if x.child == name):
            keys = deleted_keys.get((e.parent, e.parent_column))
            if keys is None:
                continue
            flag = f"_by_parent_{i}"
            marks = keys.select(F.col("_key").alias(f"_pk_{i}")).withColumn(flag, F.lit(True))
            marked = marked.join(marks, marked[e.column] == marks[f"_pk_{i}"], "left").drop(f"_pk_{i}")
            marked = marked.withColumn("_doomed", F.col("_doomed") | F.coalesce(F.col(flag), F.lit(False))).drop(flag)
        own_keys = {}
        parent_cols = sorted({e.parent_column for e in edges if e.parent == name})
        joined = isinstance(root, DataFrame) or any(e.child == name for e in edges)
        if parent_cols and joined:
            # Both the deleted keys and the surviving rows read the marks; write
            # them once instead of evaluating the joins twice.
            marked = write_table(marked, f"{out_dir}/_marked/{name}")
        for pcol in parent_cols:
            keys = marked.where("_doomed").select(F.col(pcol).alias("_key")).where(F.col("_key").isNotNull()).distinct()
            own_keys[(name, pcol)] = write_table(keys, f"{out_dir}/_deleted_keys/{name}/{pcol}")
        kept = write_table(marked.where(~F.col("_doomed")).drop("_doomed"),
                           table_path((folders or {}).get(name, out_dir), name))
        return name, kept, own_keys, (df.count(), kept.count())

    if not tables:
        return CascadeResult(remaining, counts)
    session = next(iter(tables.values())).sparkSession
    # Tables of one depth depend only on earlier depths, so their jobs run side by side.
    for level in _levels(list(tables), edges):
        with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(level)))) as pool:
            results = list(pool.map(inheritable_thread_target(session)(visit), level))
        for name, kept, own_keys, count in results:
            remaining[name] = kept
            deleted_keys.update(own_keys)
            counts[name] = count
    return CascadeResult(remaining, counts)


def validate_mapping(mapping: DataFrame, keys: DataFrame, key_col: str = "id") -> list[str]:
    """Reasons a re-keying mapping ``(old_id, new_id)`` must be refused (empty when valid).

    Refused: an old id mapped twice, two old ids mapped to one new id, or a new
    id equal to a key that the mapping leaves in place.
    """
    problems = []
    if not mapping.groupBy("old_id").count().where("count > 1").isEmpty():
        problems.append("an old id is mapped more than once")
    if not mapping.where(F.col("new_id").isNotNull()).groupBy("new_id").count().where("count > 1").isEmpty():
        problems.append("new ids collide with each other")
    if not mapping.where(F.col("new_id").isNull() | F.col("old_id").isNull()).isEmpty():
        problems.append("the mapping has a NULL id")
    unmapped = keys.select(F.col(key_col).alias("old_id")).where(F.col("old_id").isNotNull()).join(
        mapping.select("old_id"), "old_id", "left_anti"
    )
    clash = mapping.select(F.col("new_id").alias("old_id")).join(unmapped, "old_id", "left_semi")
    if not clash.isEmpty():
        problems.append("new ids collide with unmapped keys")
    return problems


def rekey(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` values found in ``mapping.old_id`` by ``new_id``.

    Adds ``_rekeyed`` marking changed rows. The mapping is validated to have
    unique old ids, so the join never multiplies rows.
    """
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    joined = df.join(m, df[column] == m["_old"], "left")
    return joined.withColumn("_rekeyed", F.col("_new").isNotNull() & (F.col("_new") != F.col(column))).withColumn(
        column, F.coalesce(F.col("_new"), F.col(column)).cast(df.schema[column].dataType)
    ).drop("_old", "_new")
