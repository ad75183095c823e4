"""Set-based inserts, updates and deletes over immutable tables.

A change never edits files in place: it returns new DataFrames (the kept,
changed or appended rows), which a job audits and then writes as a new
version of the table. An unknown (NULL) condition never updates or deletes a
row, matching SQL's three-valued ``WHERE``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relkit.operators.ids import assign_ids, next_id
from relkit.operators.integrity import flag_rules, violations
from relkit.sources.schemas import TableSpec
from relkit.sources.store import write_table
from relkit.sources.tables import added_path

ROW_RULES = ("not_null", "check", "length", "foreign_key")

log = logging.getLogger(__name__)


class RuleViolation(ValueError):
    """New rows broke declared rules; nothing was written."""


def is_true(cond: Column) -> Column:
    """NULL-safe truth: unknown counts as false."""
    return F.coalesce(cond, F.lit(False))


def apply_defaults(rows: DataFrame, spec: TableSpec, skip: Sequence[str] = ("id",),
                   keep: Sequence[str] = ()) -> DataFrame:
    """Give every declared column a value: given columns as they are (an explicit
    NULL stays NULL), omitted columns their declared default or NULL. Columns
    come out in declared order and type; ``skip`` columns are left out and
    ``keep`` columns (such as a batch position) are carried along."""
    given = set(rows.columns)
    cols = []
    for c in spec.columns:
        if c.name in skip:
            continue
        if c.name in given:
            cols.append(F.col(c.name).cast(c.spark_type).alias(c.name))
        elif c.has_default:
            cols.append(F.lit(c.default).cast(c.spark_type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return rows.select(*cols, *keep)


def insert_select(source: DataFrame, spec: TableSpec, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``INSERT INTO t (columns) SELECT ...``: the source's leading columns map to
    ``columns`` by position, are cast to the declared types, and every other
    declared column takes its default. ``keep`` names trailing source columns
    carried along unchanged (such as an ordering key)."""
    n = len(columns)
    if len(source.columns) < n + len(keep):
        raise ValueError(f"the select gives {len(source.columns)} columns for {n} target columns")
    renamed = source.select(
        *[F.col(src).alias(dst) for src, dst in zip(source.columns[:n], columns)],
        *[F.col(k) for k in keep],
    )
    return apply_defaults(renamed, spec, keep=keep)


def with_new_ids(
    table: DataFrame,
    rows: DataFrame,
    order: Sequence[Column],
    spec: TableSpec,
    id_col: str = "id",
) -> DataFrame:
    """Number ``rows`` from the table's largest id plus one, in ``order``,
    and return them in the table's declared column order and types."""
    numbered = assign_ids(rows, order, start=next_id(table, id_col), id_col=id_col)
    return numbered.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns])


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column) -> DataFrame:
    """``UPDATE t SET c = v WHERE cond``; every row is returned."""
    hit = is_true(cond)
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def first_match(column: str, rules: Sequence[tuple[Column, Column]]) -> Column:
    """``CASE WHEN p1 THEN v1 ... ELSE column END``: the first true rule wins."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.col(column)) if expr is not None else F.col(column)


def update_first_match(df: DataFrame, column: str, rules: Sequence[tuple[Column, Column]]) -> DataFrame:
    """``UPDATE t SET c = CASE WHEN p1 THEN v1 ... ELSE c END``; every row is returned."""
    return df.withColumn(column, first_match(column, rules))


def split_where(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """``DELETE FROM t WHERE cond`` as (kept, deleted); they partition the input."""
    hit = is_true(cond)
    return df.where(~hit), df.where(hit)


def mark_matches(df: DataFrame, column: str, keys: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` is one of ``keys[key_col]``.

    The keys are reduced to distinct values first, so no row is multiplied.
    """
    marks = keys.select(F.col(key_col).alias("_mk_key")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(marks, df[column] == marks["_mk_key"], "left").drop("_mk_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def delete_unreferenced(
    df: DataFrame, key: str, refs: DataFrame, ref_col: str, extra: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """``DELETE ... WHERE key NOT IN (SELECT ref_col ...) AND extra`` as (kept, deleted).

    The referencing column is required, so plain anti-join membership matches
    SQL's ``NOT IN``.
    """
    marked = mark_matches(df, key, refs.where(F.col(ref_col).isNotNull()), ref_col, "_referenced")
    cond = ~F.col("_referenced")
    if extra is not None:
        cond = cond & extra
    kept, deleted = split_where(marked, cond)
    return kept.drop("_referenced"), deleted.drop("_referenced")


def audited_rows(
    new_rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    run: str,
    kinds: Sequence[str] = ROW_RULES,
    raise_on_violation: bool = False,
) -> tuple[DataFrame, bool]:
    """Write rows to be added to a table once and audit them; the table itself is not touched.

    The rows go to ``run/<table>.added`` and their violations to ``run/violations``.
    Returns (the new rows as written, refused); the caller adds them only when not
    refused. With ``raise_on_violation`` a refusal raises :class:`RuleViolation` instead.
    """
    new_rows = write_table(new_rows, added_path(run, spec.name))
    found = write_table(violations(flag_rules(new_rows, spec, parents, kinds), spec), f"{run}/violations")
    refused = not found.isEmpty()
    if refused:
        log.warning("append to %s refused: new rows break declared rules; see %s/violations", spec.name, run)
    if refused and raise_on_violation:
        raise RuleViolation(f"new {spec.name} rows break declared rules; see {run}/violations")
    return new_rows, refused
