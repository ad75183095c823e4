"""Zoo domain: owners, animal types, cages, animals, volunteer departments,
volunteers and animal-cage links, all derived from the shared source tables
(see :mod:`relkit.sources.zoo`).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions import concat_skip_null, day_month_year, text_after
from relkit.operators.cascade import cascade_delete, edges_from_specs
from relkit.operators.changes import audited_rows, with_new_ids
from relkit.operators.cleaning import LOAD_REPORT_SCHEMA, load_tables
from relkit.operators.integrity import flag_rules, summarize_violations, violations
from relkit.operators.lookups import count_lookup, register_sql_function, register_views, value_lookup
from relkit.sources.schemas import ANIMALS, VOLUNTEERS, ZOO
from relkit.sources.store import new_run_dir, write_table, write_tables
from relkit.sources.tables import table_path
from relkit.sources.zoo import EDUCATION_DEPARTMENT, zoo_tables

# Answer for an animal that exists but has no (known) owner.
FOR_ADOPTION = "For adoption"
# The city whose volunteers the city report lists, and how far past its first
# position the address text starts (the city, a comma and a space).
CITY = "Sofia"
CITY_SKIP = 7

ZOO_EDGES = edges_from_specs(ZOO)
ZOO_ORDER = list(ZOO)
ZOO_AUDIT_KINDS = ("not_null", "key", "check", "length", "foreign_key")
ZOO_ROW_RULES = ("not_null", "check", "length", "foreign_key")


def _run_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or new_run_dir(spark, label)


# ================================================================ reports


def volunteer_roster(volunteers: DataFrame) -> DataFrame:
    """All volunteers by name, then animal id (unknown last), then department."""
    return volunteers.orderBy(
        F.col("name").asc(), F.col("animal_id").asc_nulls_last(), F.col("department_id").asc(),
        F.col("id").asc(),
    ).select("name", "phone_number", "address", "animal_id", "department_id")


def animal_list(animals: DataFrame, animal_types: DataFrame) -> DataFrame:
    """Animals with their type name and ``dd.MM.yyyy`` birthdate, by name."""
    types = animal_types.select(F.col("id").alias("animal_type_id"), "animal_type")
    return (
        animals.join(types, "animal_type_id")
        .orderBy(F.col("name").asc(), F.col("id").asc())
        .select("name", "animal_type", day_month_year("birthdate").alias("birthdate"))
    )


def top_owners(owners: DataFrame, animals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` owner names with most animals; namesakes are counted together."""
    per_owner = animals.where(F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        owners.select("id", "name")
        .join(per_owner, "id")
        .groupBy("name")
        .agg(F.sum("n").cast("bigint").alias("count_of_animals"))
        .orderBy(F.col("count_of_animals").desc(), F.col("name").asc())
        .limit(k)
    )


def caged_mammals(owners: DataFrame, animals: DataFrame, animal_types: DataFrame, animals_cages: DataFrame,
                  cages: DataFrame, animal_type: str = "Mammals") -> DataFrame:
    """Owned animals of ``animal_type`` (the animal's own type) that sit in an existing cage."""
    wanted = animal_types.where(F.col("animal_type") == animal_type).select(F.col("id").alias("animal_type_id"))
    a = animals.join(wanted, "animal_type_id", "left_semi").select(
        F.col("id").alias("animal_id"), F.col("name").alias("animal_name"), "owner_id"
    )
    o = owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"), "phone_number")
    c = cages.select(F.col("id").alias("cage_id"))
    return (
        animals_cages.join(c, "cage_id", "left_semi")
        .join(a, "animal_id")
        .join(o, "owner_id")
        .orderBy(F.col("owner_name").asc(), F.col("animal_name").desc(), F.col("cage_id").asc(),
                 F.col("animal_id").asc())
        .select(
            concat_skip_null("owner_name", F.lit(" - "), "animal_name").alias("owner_animal"),
            "phone_number",
            "cage_id",
        )
    )


def city_volunteers(volunteers: DataFrame, departments: DataFrame, department: str = EDUCATION_DEPARTMENT,
                    city: str = CITY, skip: int = CITY_SKIP) -> DataFrame:
    """Volunteers of ``department`` whose address contains ``city``, with the text
    starting ``skip`` characters after the city's first position."""
    dept = departments.where(F.col("department_name") == department).select(F.col("id").alias("department_id"))
    return (
        volunteers.where(F.col("address").contains(city))
        .join(dept, "department_id", "left_semi")
        .orderBy(F.col("name").asc(), F.col("id").asc())
        .select(F.col("name").alias("volunteers"), "phone_number",
                text_after("address", city, skip).alias("address"))
    )


def adoptable(animals: DataFrame, animal_types: DataFrame, born_from: str = "2017-01-01",
              excluded_type: str = "Birds") -> DataFrame:
    """Ownerless animals born on or after ``born_from`` whose type is not ``excluded_type``.

    The year test is written as a date range so it reaches the scan as a filter.
    """
    types = animal_types.where(F.col("animal_type") != excluded_type).select(
        F.col("id").alias("animal_type_id"), "animal_type"
    )
    return (
        animals.where(F.col("owner_id").isNull() & (F.col("birthdate") >= F.lit(born_from).cast("date")))
        .join(types, "animal_type_id")
        .orderBy(F.col("name").asc(), F.col("id").asc())
        .select(F.col("name").alias("animal"), F.year("birthdate").alias("birth_year"), "animal_type")
    )


def volunteer_counts(volunteers: DataFrame, departments: DataFrame, names: DataFrame,
                     arg_col: str = "department_name") -> DataFrame:
    """For each department name asked: volunteers of all departments with that name."""
    named = volunteers.select("department_id").join(
        departments.select(F.col("id").alias("department_id"), "department_name"), "department_id"
    )
    return count_lookup(names, arg_col, named, "department_name", "volunteer_count")


def owner_answers(animals: DataFrame, owners: DataFrame) -> DataFrame:
    """``(name, owner_name)`` per animal name: the lowest-id animal of that name decides;
    no owner (or an unknown one) gives the adoption text."""
    first = animals.groupBy("name").agg(F.min_by("owner_id", "id").alias("owner_id"))
    o = owners.select(F.col("id").alias("owner_id"), F.col("name").alias("_owner"))
    return first.join(o, "owner_id", "left").select(
        "name", F.coalesce("_owner", F.lit(FOR_ADOPTION)).alias("owner_name")
    )


def owner_lookup(animals: DataFrame, owners: DataFrame, names: DataFrame, arg_col: str = "animal_name"
                 ) -> DataFrame:
    """For each animal name asked, its owner's name, the adoption text, or NULL if unknown."""
    return value_lookup(names, arg_col, owner_answers(animals, owners), "name", "owner_name", "owner_name")


# ================================================================== changes


def assign_owner(animals: DataFrame, owners: DataFrame, owner_name: str) -> DataFrame:
    """Every ownerless animal gets the id of the one owner named ``owner_name``.

    The id is a scalar subquery: no match leaves the animals ownerless, and
    several matches make the job fail at run time, changing nothing.
    """
    owner_id = owners.where(F.col("name") == F.lit(owner_name)).select("id").scalar()
    return animals.withColumn(
        "owner_id", F.when(F.col("owner_id").isNull(), owner_id).otherwise(F.col("owner_id")).cast("int")
    )


def new_volunteers(volunteers: DataFrame, batch: DataFrame, order) -> DataFrame:
    """Volunteers from a batch, numbered after the largest volunteer id in ``order``."""
    return with_new_ids(volunteers, batch, order, VOLUNTEERS)


def new_animals(animals: DataFrame, batch: DataFrame, order) -> DataFrame:
    """Animals from a batch with ISO-text birthdates; an unreadable date becomes NULL
    (and then fails the NOT NULL audit)."""
    parsed = batch.withColumn("birthdate", F.try_to_date(F.col("birthdate").cast("string"), "yyyy-MM-dd"))
    return with_new_ids(animals, parsed, order, ANIMALS)


def _append_checked(table: DataFrame, new_rows: DataFrame, spec, parents: Mapping[str, DataFrame], run: str
                    ) -> DataFrame:
    """Zoo tables are derived from shared ones, so the table with its new rows is written whole."""
    rows, _ = audited_rows(new_rows, spec, parents, run, kinds=ZOO_ROW_RULES, raise_on_violation=True)
    write_table(table.unionByName(rows), table_path(run, spec.name))
    return rows


# ===================================================================== jobs


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return zoo_tables(spark, data_dir)


def volunteer_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All volunteers by name, animal (unknown last) and department."""
    return volunteer_roster(_tables(spark, data_dir)["volunteers"])


def animal_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every animal with its type and day.month.year birthdate, by name."""
    t = _tables(spark, data_dir)
    return animal_list(t["animals"], t["animal_types"])


def top_owners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five owner names with the most animals, namesakes together."""
    t = _tables(spark, data_dir)
    return top_owners(t["owners"], t["animals"])


def caged_mammals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned mammals sitting in a cage, labelled owner - animal."""
    t = _tables(spark, data_dir)
    return caged_mammals(t["owners"], t["animals"], t["animal_types"], t["animals_cages"], t["cages"])


def city_volunteers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education program assistants living in Sofia, with the address after the city."""
    t = _tables(spark, data_dir)
    return city_volunteers(t["volunteers"], t["volunteers_departments"])


def adoptable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownerless animals born after 2016 that are not birds."""
    t = _tables(spark, data_dir)
    return adoptable(t["animals"], t["animal_types"])


def add_volunteers(spark: SparkSession, data_dir: str, batch: DataFrame, order, out_dir: str | None = None
                   ) -> DataFrame:
    """Append a batch of volunteers (no ids) after auditing every volunteers rule;
    raises :class:`RuleViolation` without writing when a row breaks one."""
    run = _run_dir(spark, out_dir, "zoo_add_volunteers")
    t = _tables(spark, data_dir)
    return _append_checked(t["volunteers"], new_volunteers(t["volunteers"], batch, order), VOLUNTEERS,
                           {"animals": t["animals"], "volunteers_departments": t["volunteers_departments"]}, run)


def add_animals(spark: SparkSession, data_dir: str, batch: DataFrame, order, out_dir: str | None = None
                ) -> DataFrame:
    """Append a batch of animals with ISO-text birthdates after auditing every animals
    rule; raises :class:`RuleViolation` without writing on a bad date, NULL or missing parent."""
    run = _run_dir(spark, out_dir, "zoo_add_animals")
    t = _tables(spark, data_dir)
    return _append_checked(t["animals"], new_animals(t["animals"], batch, order), ANIMALS,
                           {"owners": t["owners"], "animal_types": t["animal_types"]}, run)


def assign_owner_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     owner_name: str = "Customer#000000001") -> DataFrame:
    """Give every ownerless animal to the one owner with the given name; returns every animal."""
    run = _run_dir(spark, out_dir, "zoo_assign_owner")
    t = _tables(spark, data_dir)
    return write_table(assign_owner(t["animals"], t["owners"], owner_name), f"{run}/animals.parquet")


def close_department(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     department: str = EDUCATION_DEPARTMENT) -> DataFrame:
    """Delete departments named ``department`` and, by cascade, their volunteers.
    Writes both tables; returns the remaining volunteers."""
    run = _run_dir(spark, out_dir, "zoo_close_department")
    t = _tables(spark, data_dir)
    names = ["volunteers_departments", "volunteers"]
    edges = [e for e in ZOO_EDGES if e.parent == "volunteers_departments"]
    res = cascade_delete({n: t[n] for n in names}, edges,
                         {"volunteers_departments": F.col("department_name") == F.lit(department)}, run)
    return res.remaining["volunteers"]


def _cascade_report(spark: SparkSession, data_dir: str, run: str, roots, names) -> DataFrame:
    t = _tables(spark, data_dir)
    res = cascade_delete(t, ZOO_EDGES, roots, run)
    return res.report(spark, names)


def remove_owner(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 owner_name: str = "Shared Name") -> DataFrame:
    """Delete owners named ``owner_name`` and cascade to their animals, those
    animals' volunteers and cage links. NULL keys stay."""
    run = _run_dir(spark, out_dir, "zoo_remove_owner")
    return _cascade_report(spark, data_dir, run, {"owners": F.col("name") == F.lit(owner_name)},
                           ["owners", "animals", "volunteers", "animals_cages"])


def remove_animal_type(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       animal_type: str = "Mammals") -> DataFrame:
    """Delete an animal type and cascade along both paths of the diamond."""
    run = _run_dir(spark, out_dir, "zoo_remove_animal_type")
    return _cascade_report(spark, data_dir, run, {"animal_types": F.col("animal_type") == F.lit(animal_type)},
                           ["animal_types", "cages", "animals", "animals_cages", "volunteers"])


def audit(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One violation row per zoo row breaking a rule: ``(table_name, row_key, rules)``."""
    parts = [violations(flag_rules(tables[n], ZOO[n], tables, ZOO_AUDIT_KINDS), ZOO[n]) for n in ZOO_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each kind of declared rule, per zoo table (zeros included)."""
    return summarize_violations(spark, audit(spark, _tables(spark, data_dir)), ZOO_ORDER, ZOO_AUDIT_KINDS)


def build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the seven typed zoo tables, write their violating rows, and
    return ``(table_name, rows, violations)``."""
    run = _run_dir(spark, out_dir, "zoo_build")
    built = write_tables(_tables(spark, data_dir), run)
    found = write_table(audit(spark, built), f"{run}/violations")
    per_table = found.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    sizes = spark.createDataFrame([(n, built[n].count()) for n in ZOO_ORDER], "table_name string, rows bigint")
    return sizes.join(per_table, "table_name", "left").select(
        "table_name", "rows", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean load of the seven zoo tables built from the shared tables.

    Copies of keyed rows collapse to one (the link table keeps its repeats);
    rows breaking a declared rule go to ``<run>/quarantine`` with the rules
    they break, judging parents first (owners and types, then cages and
    animals, then departments, volunteers and links). Returns one row of
    counts per table: rows_read = copies_dropped + rows_rejected + rows_kept.
    """
    run = _run_dir(spark, out_dir, "zoo_load")
    rows = load_tables(_tables(spark, data_dir), ZOO, run, keep_repeats=["animals_cages"])
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def register_routines(spark: SparkSession, tables: Mapping[str, DataFrame], prefix: str = "zoo") -> None:
    """Register ``zoo_volunteer_count(department_name)`` and ``zoo_owner_lookup(animal_name)``."""
    v = register_views(dict(tables), prefix)
    register_sql_function(
        spark, "zoo_volunteer_count", "searched_department STRING", "BIGINT",
        f"""(SELECT count(*) FROM {v['volunteers']} vo JOIN {v['volunteers_departments']} d
              ON vo.department_id = d.id WHERE d.department_name = searched_department)""",
    )
    register_sql_function(
        spark, "zoo_owner_lookup", "animal_name STRING", "STRING",
        f"""(SELECT coalesce(min_by(o.name, a.id), CASE WHEN count(a.id) > 0 THEN '{FOR_ADOPTION}' END)
             FROM {v['animals']} a LEFT JOIN {v['owners']} o ON a.owner_id = o.id
             WHERE a.name = animal_name)""",
    )


def script_run(spark: SparkSession, data_dir: str, volunteer_batch: DataFrame, animal_batch: DataFrame,
               batch_order, out_dir: str | None = None, owner_name: str = "Kaloqn Stoqnov") -> DataFrame:
    """The whole zoo script in file order: two inserts, owner assignment,
    department closure, six reports and the two routines. Each step reads the
    tables as changed by the steps before it. Returns ``(step, rows_out, refused)``."""
    run = _run_dir(spark, out_dir, "zoo_script_run")
    t = write_tables(_tables(spark, data_dir), f"{run}/built")
    steps = []

    def append(step: str, name: str, new_rows: DataFrame, spec, parents: Mapping[str, DataFrame]) -> None:
        rows, refused = audited_rows(new_rows, spec, parents, f"{run}/{step}", kinds=ZOO_ROW_RULES)
        if not refused:
            t[name] = t[name].unionByName(rows)
        steps.append((step, 0 if refused else rows.count(), refused))

    append("zoo_add_volunteers", "volunteers", new_volunteers(t["volunteers"], volunteer_batch, batch_order),
           VOLUNTEERS, {"animals": t["animals"], "volunteers_departments": t["volunteers_departments"]})
    append("zoo_add_animals", "animals", new_animals(t["animals"], animal_batch, batch_order),
           ANIMALS, {"owners": t["owners"], "animal_types": t["animal_types"]})
    before = t["animals"]
    t["animals"] = write_table(assign_owner(before, t["owners"], owner_name), f"{run}/zoo_assign_owner/animals.parquet")
    owned = F.count_if(F.col("owner_id").isNotNull())
    steps.append(("zoo_assign_owner", t["animals"].agg(owned).first()[0] - before.agg(owned).first()[0], False))
    closed = cascade_delete(
        {"volunteers_departments": t["volunteers_departments"], "volunteers": t["volunteers"]},
        [e for e in ZOO_EDGES if e.parent == "volunteers_departments"],
        {"volunteers_departments": F.col("department_name") == F.lit(EDUCATION_DEPARTMENT)},
        f"{run}/zoo_close_department",
    )
    t.update(closed.remaining)
    dept_before, dept_after = closed.counts["volunteers_departments"]
    steps.append(("zoo_close_department", dept_before - dept_after, False))
    reports = {
        "zoo_volunteer_roster": volunteer_roster(t["volunteers"]),
        "zoo_animal_list": animal_list(t["animals"], t["animal_types"]),
        "zoo_top_owners": top_owners(t["owners"], t["animals"]),
        "zoo_caged_mammals": caged_mammals(t["owners"], t["animals"], t["animal_types"], t["animals_cages"],
                                           t["cages"]),
        "zoo_city_volunteers": city_volunteers(t["volunteers"], t["volunteers_departments"]),
        "zoo_adoptable": adoptable(t["animals"], t["animal_types"]),
    }
    for step, written in write_tables(reports, f"{run}/reports").items():
        steps.append((step, written.count(), False))
    register_routines(spark, t, prefix=f"zoo_{uuid.uuid4().hex[:12]}")
    return spark.createDataFrame(steps, "step string, rows_out bigint, refused boolean")
