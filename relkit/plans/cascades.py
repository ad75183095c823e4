"""Cascading deletes along the declared foreign-key graph of both domains.

The graph comes from the table specs (every foreign key cascades on delete),
so adding a table or a key to a spec extends the cascade without code. Any
depth works: tables are visited once in topological order and each level's
deleted keys are written before its children read them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from relkit.operators.cascade import cascade_delete, edges_from_specs, topological_order
from relkit.sources.schemas import CATEGORIES, SOCIAL, TAXI
from relkit.sources.store import new_run_dir
from relkit.sources.tables import social_tables, taxi_tables

GRAPH_SPECS = {**SOCIAL, **TAXI, "categories": CATEGORIES}
GRAPH_EDGES = edges_from_specs(GRAPH_SPECS)


def delete_with_descendants(
    spark: SparkSession,
    data_dir: str,
    roots: Mapping[str, Column],
    out_dir: str | None = None,
) -> DataFrame:
    """Delete the rows matching ``roots[table]`` and every descendant, in one job.

    Returns ``(table_name, rows_before, rows_deleted, rows_after)`` for every
    table of the graph; new versions are written under the run folder.
    """
    run = out_dir or new_run_dir(spark, "cascade_delete")
    tables = {**social_tables(spark, data_dir), **taxi_tables(spark, data_dir)}
    res = cascade_delete(tables, GRAPH_EDGES, roots, run)
    order = topological_order(list(tables), GRAPH_EDGES)
    return res.report(spark, [t for t in order if t in tables])
