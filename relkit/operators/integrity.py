"""Declared rules applied to whole tables.

Spark's Parquet tables accept NOT NULL, key, UNIQUE, CHECK, length and
foreign-key declarations without enforcing them, so these jobs find the rows
that break them. Each job is set-based:

* row rules (NOT NULL, CHECK, length) are one projection over one scan;
* key and UNIQUE rules aggregate the key first (map-side partial counts, so a
  hot key costs one row per task) and join the usually tiny set of repeated
  keys back, which adaptive execution broadcasts when it is small;
* foreign keys aggregate the distinct child values first, keep those no
  parent key matches, and join only the missing values back.

Kinds of rule: ``not_null``, ``key``, ``unique``, ``check``, ``length``,
``foreign_key``. A CHECK passes when its predicate is NULL. ``length`` also covers
numbers that arrive in another type than declared and are too large for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from relkit.functions.numeric import too_wide
from relkit.functions.text import overlong
from relkit.sources.schemas import ForeignKey, TableSpec
from relkit.sources.store import write_tables

RULE_KINDS = ("not_null", "key", "unique", "check", "length", "foreign_key")


# ------------------------------------------------------------ row rules


def null_counts(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for every required column, zeros included."""
    name = table_name or spec.name
    cols = spec.required
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(
        F.lit(name).alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                    for c in cols
                ]
            )
        ),
    )


def check_failures(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """``(table_name, id, rule_name)``, one row per distinct failing (row id, rule)."""
    name = table_name or spec.name
    if not spec.checks:
        return df.sparkSession.createDataFrame([], "table_name string, id bigint, rule_name string")
    failing = F.filter(
        F.array(
            *[F.when(~F.coalesce(ch.predicate(), F.lit(True)), F.lit(ch.name)) for ch in spec.checks]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(F.col(spec.id_column).alias("id"), failing.alias("_failing"))
        .where(F.size("_failing") > 0)
        .select(F.lit(name).alias("table_name"), "id", F.explode("_failing").alias("rule_name"))
        .distinct()
    )


def overlong_values(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """``(table_name, id, column_name, length)`` for text values longer than declared."""
    name = table_name or spec.name
    failing = F.filter(
        F.array(
            *[
                F.when(
                    overlong(c, n),
                    F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length")),
                )
                for c, n in spec.lengths
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(F.col(spec.id_column).alias("id"), failing.alias("_failing"))
        .where(F.size("_failing") > 0)
        .select(F.lit(name).alias("table_name"), "id", F.inline("_failing"))
        .distinct()
    )


# ------------------------------------------------------ key and unique


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, plus any key with a NULL part.

    Returns ``(*key, copies)``. Partial aggregation keeps a hot key cheap.
    """
    null_part = F.lit(False)
    for k in key:
        null_part = null_part | F.col(k).isNull()
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where((F.col("copies") > 1) | null_part)
    )


def key_versions(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """``(table_name, id, copies, versions)`` for ids held by several rows or NULL.

    ``versions`` counts distinct complete rows: 1 means exact re-deliveries,
    more means conflicting rows. Only rows of repeated ids are grouped on all
    columns, so the wide shuffle is limited to the problem rows.
    """
    name = table_name or spec.name
    key = spec.id_column
    dups = repeated_keys(df.select(key), [key]).select(F.col(key).alias("_dup_key"))
    problem = df.join(dups, df[key].eqNullSafe(dups["_dup_key"]), "left_semi")
    per_version = problem.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
    ).select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("id"), "copies", "versions")


def value_clashes(df: DataFrame, column: str, id_col: str = "id") -> DataFrame:
    """Non-NULL values held by two or more rows: ``(value, rows, lowest_id)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("lowest_id"))
        .where(F.col("rows") >= 2)
    )


# --------------------------------------------------------- foreign keys


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id",
                    spread: bool = False) -> DataFrame:
    """``(value, rows)`` for non-NULL child values that no parent row holds.

    The child is aggregated to its distinct values first (partial counts
    before the shuffle, so a hot value costs one row per task). The parent
    test is a left join keeping unmatched values rather than an anti join,
    which the optimizer would push below the aggregation and so shuffle the
    raw child column instead of its distinct values.

    ``spread`` suits reports that check many columns at once, where one task may
    hold the memory of every check. Sorted ids compress so well that adaptive
    execution would merge millions of them into a few tasks, so both sides stay in
    the session's number of shuffle partitions, and are matched without sorting.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_value"))
    if spread:
        partitions = int(parent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parents = parents.repartition(partitions, "_value").hint("shuffle_hash")
    parents = parents.withColumn("_parent_found", F.lit(True))
    return (
        values.join(parents, "_value", "left")
        .where(F.col("_parent_found").isNull())
        .select(F.col("_value").alias("value"), "rows")
    )


def orphans(
    child: DataFrame,
    fk: ForeignKey,
    parent: DataFrame,
    table_name: str,
) -> DataFrame:
    """``(table_name, column_name, missing_id, rows)`` for one foreign key."""
    return missing_parents(child, fk.column, parent, fk.parent_column, spread=True).select(
        F.lit(table_name).alias("table_name"),
        F.lit(fk.column).alias("column_name"),
        F.col("value").cast("bigint").alias("missing_id"),
        F.col("rows").cast("bigint"),
    )


# ------------------------------------------------------------ row flags


def _marker_join(df: DataFrame, marks: DataFrame, cols: Sequence[str], flag: str) -> DataFrame:
    """Left-join a distinct set of key values, turning a match into ``flag``."""
    renamed = marks.select(*[F.col(c).alias(f"_m_{c}") for c in cols]).withColumn(flag, F.lit(True))
    cond = None
    for c in cols:
        part = df[c] == renamed[f"_m_{c}"]
        cond = part if cond is None else cond & part
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_m_{c}" for c in cols]).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_rules(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    kinds: Sequence[str] = RULE_KINDS,
    folder: str | None = None,
) -> DataFrame:
    """Add ``_rules``: the array of ``struct(kind, rule)`` each row breaks.

    ``parents`` maps a parent table name to its rows (only the key column is
    read). Rows are never dropped or multiplied: every join is against a
    distinct set of offending key values. With ``folder`` these sets are written
    there first: their size is then known when the joins are planned, and the rows
    need no shuffle to meet a small set.
    """
    parents = parents or {}
    parts: list[Column] = []

    no_rules = F.array().cast("array<struct<kind:string,rule:string>>")

    def rule(kind: str, name: str, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("rule")))

    if "not_null" in kinds:
        for c in spec.required:
            parts.append(rule("not_null", c, F.col(c).isNull()))
    if "check" in kinds:
        for ch in spec.checks:
            parts.append(rule("check", ch.name, ~F.coalesce(ch.predicate(), F.lit(True))))
    if "length" in kinds:
        for c, n in spec.lengths:
            parts.append(rule("length", c, overlong(c, n)))
        for c in spec.columns:
            declared = c.spark_type
            if isinstance(declared, DecimalType) and df.schema[c.name].dataType != declared:
                parts.append(rule("length", c.name, too_wide(c.name, declared.precision, declared.scale)))
    # Judged before the joins below, so that these move only the columns that the caller keeps, not long texts.
    out = df.withColumn("_f_row", F.filter(F.array(*parts), lambda x: x.isNotNull()) if parts else no_rules)

    parts = []
    marks: dict[str, tuple[DataFrame, list[str]]] = {}
    if "key" in kinds and spec.key:
        key = list(spec.key)
        marks["_f_key"] = repeated_keys(df.select(*key), key).where(F.col("copies") > 1).select(*key), key
        null_part = F.lit(False)
        for k in key:
            null_part = null_part | F.col(k).isNull()
        parts.append(rule("key", ",".join(key), F.col("_f_key") | null_part))
    if "unique" in kinds:
        for u in spec.unique:
            flag = f"_f_unique_{u}"
            marks[flag] = value_clashes(df, u, spec.id_column).select(u), [u]
            parts.append(rule("unique", u, F.col(flag)))
    if "foreign_key" in kinds:
        for fk in spec.foreign_keys:
            if fk.parent not in parents:
                continue
            missing = missing_parents(df, fk.column, parents[fk.parent], fk.parent_column)
            flag = f"_f_fk_{fk.column}"
            marks[flag] = missing.select(F.col("value").alias(fk.column)), [fk.column]
            parts.append(rule("foreign_key", fk.column, F.col(flag)))
    found = {flag: values for flag, (values, _) in marks.items()}
    if folder:
        found = write_tables(found, folder)
    for flag, (_, cols) in marks.items():
        out = _marker_join(out, found[flag], cols, flag)
    rules = F.concat("_f_row", F.filter(F.array(*parts), lambda x: x.isNotNull())) if parts else F.col("_f_row")
    helper = [c for c in out.columns if c.startswith("_f_")]
    return out.withColumn("_rules", rules).drop(*helper)


def label_references(
    df: DataFrame,
    references: Mapping[str, tuple[DataFrame, str]],
    checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``_rules`` (array of ``kind:rule`` texts) for rows arriving into a table.

    ``references`` maps a column to (parent table, parent key): a value that is
    NULL or that no parent holds breaks ``foreign_key:<column>``. ``checks``
    maps a rule name to a condition that must not be false.
    """
    out = df
    parts = []
    for i, (col, (parent, pkey)) in enumerate(references.items()):
        flag = f"_has_parent_{i}"
        out = _marker_join(out, parent.select(F.col(pkey).alias(col)).distinct(), [col], flag)
        parts.append(F.when(~F.col(flag), F.lit(f"foreign_key:{col}")))
    for name, cond in (checks or {}).items():
        parts.append(F.when(~F.coalesce(cond, F.lit(True)), F.lit(f"check:{name}")))
    rules = F.filter(F.array(*parts), lambda x: x.isNotNull()) if parts else F.array().cast("array<string>")
    return out.withColumn("_rules", rules).drop(*[c for c in out.columns if c.startswith("_has_parent_")])


def row_key(spec: TableSpec) -> Column:
    """A text key identifying a row in violation reports."""
    cols = list(spec.key) if spec.key else spec.column_names
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def violations(flagged: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """One row per stored row that breaks a rule: ``(table_name, row_key, rules)``."""
    name = table_name or spec.name
    return flagged.where(F.size("_rules") > 0).select(
        F.lit(name).alias("table_name"), row_key(spec).alias("row_key"), F.col("_rules").alias("rules")
    )


def summarize_violations(
    spark: SparkSession, violation_rows: DataFrame, tables: Sequence[str], kinds: Sequence[str] = RULE_KINDS
) -> DataFrame:
    """``(table_name, rule_kind, violating_rows)`` for every table and kind, zeros included.

    A row breaking several rules of one kind counts once for that kind.
    """
    per_row = violation_rows.select(
        "table_name", F.array_distinct(F.transform("rules", lambda r: r["kind"])).alias("kinds")
    )
    counts = (
        per_row.select("table_name", F.explode("kinds").alias("rule_kind"))
        .groupBy("table_name", "rule_kind")
        .agg(F.count(F.lit(1)).alias("violating_rows"))
    )
    grid = spark.createDataFrame(
        [(t, k) for t in tables for k in kinds], "table_name string, rule_kind string"
    )
    return grid.join(counts, ["table_name", "rule_kind"], "left").select(
        "table_name", "rule_kind", F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint").alias("violating_rows")
    )
