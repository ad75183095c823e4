"""Structured Streaming jobs over arriving likes, comments and rides.

Every job reads a table's files as a stream with the declared schema and runs
with a checkpoint folder, so a stopped job restarts where it left off.

* **Copies.** A re-delivered row is dropped whether it arrives in the same
  batch, a later batch or after a restart: each micro-batch is checked against
  the ids that earlier ones stored, so executors hold no state between batches.
  With ``keep_state=True`` the ids live in Spark's state store instead, which
  suits short intervals but keeps every id in the executors' care for ever.
  A run folder stays with the way it was begun with.
* **Exactly-once landing.** Each micro-batch is written to its own
  ``batch=<id>`` folder in overwrite mode, so a batch replayed after a failure
  replaces its partial output instead of adding to it.
* **Running counts.** Each micro-batch writes only the keys whose counts
  changed. The current table
  is the latest row per key; after each run it is written as a snapshot, and
  readers combine the newest snapshot with the changes written after it
  (:func:`current_rows`), so reading never rescans the whole history.
* **Quarantine.** Rows that break a rule are written, with the broken rules,
  next to the clean rows of the same batch.

With state and very large key sets, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relkit.functions import day_or_night, rounded_mean
from relkit.operators.integrity import flag_rules, label_references, summarize_violations, violations
from relkit.sources.schemas import COMMENTS, COURSES, LIKES, SOCIAL, TableSpec
from relkit.sources.store import is_directory, list_subfolders, new_run_dir, path_exists, write_table
from relkit.sources.tables import read_table, social_tables, table_parts, taxi_tables
from relkit.plans.taxi import ride_facts


#: Files that a micro-batch takes at most.
FILES_PER_BATCH = 64


def read_stream(spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = FILES_PER_BATCH
                ) -> DataFrame:
    """Stream a table of ``data_dir`` in arrival order with the declared schema.

    A folder table streams every file that lands in it; a single-file table
    streams that file from its parent folder.
    """
    def part(path: str) -> DataFrame:
        reader = spark.readStream.schema(spec.schema).option("maxFilesPerTrigger", files_per_batch)
        if is_directory(spark, path):
            return reader.parquet(path)
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)

    return reduce(DataFrame.unionByName, [part(p) for p in table_parts(spark, data_dir, spec.name)])


def parent_keys(spark: SparkSession, data_dir: str, root: str, columns: Mapping[str, str]
                ) -> dict[str, tuple[DataFrame, str]]:
    """For each column, the distinct ids of the table it refers to, written once for all micro-batches."""
    folder = f"{root}/_parents/{uuid.uuid4().hex}"
    return {
        column: (write_table(read_table(spark, data_dir, table).select("id").distinct(), f"{folder}/{table}"), "id")
        for column, table in columns.items()
    }


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by the per-batch writer under ``path``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_rows(changes: DataFrame, key: str, batch_col: str = "batch") -> DataFrame:
    """The current table from an update-mode changelog: the last row written per key."""
    value_cols = [c for c in changes.columns if c not in (key, batch_col)]
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.col(batch_col)).alias("_v"), F.max(batch_col).alias(batch_col)
    )
    return latest.select(key, "_v.*", batch_col)


def _newest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The last batch in the newest complete snapshot; Spark marks a folder once all of it is written."""
    folders = [n for n in list_subfolders(spark, f"{root}/snapshots") if n.startswith("upto=")]
    done = [int(n.split("=", 1)[1]) for n in folders if path_exists(spark, f"{root}/snapshots/{n}/_SUCCESS")]
    return max(done) if done else None


def current_rows(spark: SparkSession, root: str, schema: str, key: str, only: Column | None = None) -> DataFrame:
    """The current table of a changelog under ``root``: the newest snapshot plus
    only the changes written after it (older batch folders are pruned by the
    ``batch`` partition filter). ``schema`` lists the key, the values and ``batch``.
    With ``only``, rows for which it does not hold are not read."""
    only = F.lit(True) if only is None else only
    upto = _newest_snapshot(spark, root)
    changes = batches(spark, f"{root}/changes", schema).where(only)
    if upto is None:
        return latest_rows(changes, key)
    snapshot = spark.read.schema(schema).parquet(f"{root}/snapshots/upto={upto}").where(only)
    return latest_rows(snapshot.unionByName(changes.where(F.col("batch") > upto)), key)


def compact(spark: SparkSession, root: str, schema: str, key: str) -> DataFrame:
    """Write the current table as ``snapshots/upto=<last batch>`` when changes arrived
    since the newest snapshot, and return it. Readers then skip older changes."""
    current = current_rows(spark, root, schema, key)
    last = current.agg(F.max("batch")).first()[0]
    newest = _newest_snapshot(spark, root)
    if last is None or (newest is not None and newest >= last):
        return current
    path = f"{root}/snapshots/upto={last}"
    current.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _per_batch_writer(out: Mapping[str, Callable[[DataFrame], DataFrame]], root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, select in out.items():
                select(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def _reference_rules(references: Mapping[str, tuple[DataFrame, str]], checks: Mapping[str, Column] | None = None
                     ) -> Callable[[DataFrame], DataFrame]:
    """A batch labeller built on :func:`relkit.operators.integrity.label_references`."""
    return lambda batch: label_references(batch, references, checks)


def _within_ids_of(batch: DataFrame, column: str) -> Column:
    """Holds for rows whose ``column`` may equal an ``id`` of the batch.

    Ids mostly arrive in ascending order, so that Parquet skips most of what earlier batches stored.
    """
    low, high = batch.agg(F.min("id"), F.max("id")).first()
    return F.col(column).isNull() | F.col(column).between(F.lit(low), F.lit(high))


def _first_deliveries(batch: DataFrame, batch_id: int, stored: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row for each key of the batch that no earlier batch stored.

    ``stored`` names, per folder, the column that holds each key column there. Only
    folders of earlier batches are read, so a replayed batch never sees its own output.
    """
    fresh = batch.dropDuplicates(list(next(iter(stored.values()))))
    for folder, columns in stored.items():
        types = {name: batch.schema[key].dataType.simpleString() for key, name in columns.items()}
        seen = batches(batch.sparkSession, folder, ", ".join(f"{n} {t}" for n, t in types.items()) + ", batch bigint")
        seen = seen.where((F.col("batch") < batch_id) & _within_ids_of(batch, columns["id"]))
        seen = seen.select(*[F.col(name).alias(f"_{key}") for key, name in columns.items()])
        fresh = fresh.join(seen, reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in columns]), "left_anti")
    return fresh


def _start_once_each(stream: DataFrame, write: Callable[[DataFrame, int], None], stored: Mapping[str, Mapping[str, str]],
                     root: str, keep_state: bool) -> StreamingQuery:
    """Hand each row of ``stream`` to ``write`` once; later copies of its keys are dropped."""
    def check_and_write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write(_first_deliveries(batch, batch_id, stored), batch_id)
        finally:
            batch.unpersist()

    if keep_state:
        stream = stream.dropDuplicates(list(next(iter(stored.values()))))
    return (
        stream.writeStream.foreachBatch(write if keep_state else check_and_write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _start_landing(stream: DataFrame, label: Callable[[DataFrame], DataFrame], columns: list[str], root: str,
                   keep_state: bool) -> StreamingQuery:

    def clean(batch: DataFrame) -> DataFrame:
        return batch.where(F.size("_rules") == 0).select(*columns)

    def quarantine(batch: DataFrame) -> DataFrame:
        return batch.where(F.size("_rules") > 0).select(*columns, F.col("_rules").alias("rules"))

    writer = _per_batch_writer({"clean": clean, "quarantine": quarantine}, root)
    stored = {f"{root}/clean": {"id": "id"}, f"{root}/quarantine": {"id": "id"}}
    return _start_once_each(stream, lambda b, i: writer(label(b), i), stored, root, keep_state)


# ============================================================ landing jobs


def land_likes(spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_state: bool = False,
               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Land arriving likes once each into ``<run>/clean``; likes of unknown photos or
    accounts go to ``<run>/quarantine``. Returns the clean likes landed so far.
    """
    root = out_dir or new_run_dir(spark, "likes_ingest_stream")
    label = _reference_rules(parent_keys(spark, data_dir, root, {"photo_id": "photos", "account_id": "accounts"}))
    stream = read_stream(spark, data_dir, LIKES, files_per_batch)
    q = _start_landing(stream, label, LIKES.column_names, root, keep_state)
    run_until_caught_up(q)
    return batches(spark, f"{root}/clean", LIKES.schema).select(*LIKES.column_names)


def land_rides(spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_state: bool = False,
               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Land arriving rides once each into ``<run>/clean``; rides with a non-positive
    bill or a missing address, car or rider go to ``<run>/quarantine``."""
    root = out_dir or new_run_dir(spark, "courses_ingest_stream")
    label = _reference_rules(
        parent_keys(spark, data_dir, root, {"from_address_id": "taxi_addresses", "car_id": "cars", "client_id": "riders"}),
        {"bill_positive": F.col("bill") > 0},
    )
    rides = read_stream(spark, data_dir, COURSES, files_per_batch)
    q = _start_landing(rides, label, COURSES.column_names, root, keep_state)
    run_until_caught_up(q)
    return batches(spark, f"{root}/clean", COURSES.schema).select(*COURSES.column_names)


# ======================================================== running counts


def _start_counts(events: DataFrame, keys: list[str], count: Callable[[DataFrame], DataFrame], key: str, schema: str,
                  root: str, keep_state: bool) -> StreamingQuery:
    """Keep the sums that ``count`` takes per ``key`` over the distinct events in a changelog under ``root``."""
    def write(sums: DataFrame, batch_id: int) -> None:
        sums.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    def add(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        fresh = write_table(fresh, f"{root}/seen/batch={batch_id}")
        before = current_rows(spark, root, schema, key, F.col("batch") < batch_id).drop("batch")
        names = [c for c in before.columns if c != key]
        old = before.select(key, *[F.col(c).alias(f"old_{c}") for c in names])
        sums = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"old_{c}", F.lit(0))).cast(before.schema[c].dataType).alias(c)
                for c in names]
        write(count(fresh).join(old, key, "left").select(key, *sums), batch_id)

    if not keep_state:
        return _start_once_each(events, add, {f"{root}/seen": {k: k for k in keys}}, root, keep_state)
    return (
        count(events.dropDuplicates(keys)).writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def engagement_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_state: bool = False,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-photo like and comment counts kept current while both arrive as streams.

    Likes and comments of photos not in ``photos`` (or with NULL photo ids) are
    ignored; copies count once across batches and restarts. Returns the
    current counts for photos with at least one like or comment.
    """
    root = out_dir or new_run_dir(spark, "social_engagement_stream")
    photos = read_table(spark, data_dir, "photos").select(F.col("id").alias("photo_id")).distinct()
    likes = read_stream(spark, data_dir, LIKES, files_per_batch).select(F.lit("like").alias("kind"), "id", "photo_id")
    comments = read_stream(spark, data_dir, COMMENTS, files_per_batch).select(F.lit("comment").alias("kind"), "id", "photo_id")
    events = likes.unionByName(comments).join(photos, "photo_id", "left_semi")

    def per_photo(events: DataFrame) -> DataFrame:
        return events.groupBy("photo_id").agg(
            F.count_if(F.col("kind") == "like").alias("likes_count"),
            F.count_if(F.col("kind") == "comment").alias("comments_count"),
        )

    run_until_caught_up(_start_counts(events, ["kind", "id"], per_photo, "photo_id", ENGAGEMENT_SCHEMA, root, keep_state))
    compact(spark, root, ENGAGEMENT_SCHEMA, "photo_id")
    return current_engagement(spark, root)


ENGAGEMENT_SCHEMA = "photo_id bigint, likes_count bigint, comments_count bigint, batch bigint"


def current_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Current per-photo counts of an engagement stream run under ``root``."""
    return current_rows(spark, root, ENGAGEMENT_SCHEMA, "photo_id").select(
        "photo_id", F.col("likes_count").cast("bigint"), F.col("comments_count").cast("bigint")
    )


def car_billing_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_state: bool = False,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-car distinct ride counts and exact mean bills kept current while rides arrive.

    Only cars present in ``cars`` are counted; copies count once across
    batches and restarts. Returns cars with at least one ride.
    """
    root = out_dir or new_run_dir(spark, "taxi_car_billing_stream")
    cars = read_table(spark, data_dir, "cars").select(F.col("id").alias("car_id")).distinct()
    rides = read_stream(spark, data_dir, COURSES, files_per_batch).select("id", "car_id", "bill")

    def per_car(rides: DataFrame) -> DataFrame:
        return rides.join(cars, "car_id", "left_semi").groupBy("car_id").agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum("bill").alias("total"),
            F.count("bill").alias("billed"),
        )

    run_until_caught_up(_start_counts(rides, ["id"], per_car, "car_id", BILLING_SCHEMA, root, keep_state))
    compact(spark, root, BILLING_SCHEMA, "car_id")
    return current_car_billing(spark, root)


BILLING_SCHEMA = "car_id bigint, rides bigint, total decimal(20,2), billed bigint, batch bigint"


def current_car_billing(spark: SparkSession, root: str) -> DataFrame:
    """Current per-car ride counts and mean bills of a billing stream run under ``root``."""
    return current_rows(spark, root, BILLING_SCHEMA, "car_id").select(
        F.col("car_id").alias("id"),
        F.col("rides").cast("bigint").alias("count_of_courses"),
        rounded_mean("total", "billed").alias("average_bill"),
    )


# ============================================================= enrichment


DETAIL_COLUMNS = ["ride_id", "address", "day_time", "bill", "full_name", "make", "model", "category_name"]


def ride_details_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_state: bool = False,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Enrich each arriving ride with address, rider, car and category details and
    append it once to ``<run>/details``; rides with a missing parent go to
    ``<run>/quarantine``. Returns the details appended so far."""
    root = out_dir or new_run_dir(spark, "taxi_ride_details_stream")
    t = taxi_tables(spark, data_dir)
    rides = read_stream(spark, data_dir, COURSES, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            facts = ride_facts(batch, t["taxi_addresses"], t["riders"], t["cars"], t["categories"])
            details = facts.select(
                F.col("id").alias("ride_id"), "address", day_or_night("start").alias("day_time"), "bill",
                "full_name", "make", "model", "category_name",
            )
            details.write.mode("overwrite").parquet(f"{root}/details/batch={batch_id}")
            found = spark.read.schema("ride_id bigint").parquet(f"{root}/details/batch={batch_id}")
            batch.join(found, batch["id"] == found["ride_id"], "left_anti").write.mode("overwrite").parquet(
                f"{root}/quarantine/batch={batch_id}"
            )
        finally:
            batch.unpersist()

    stored = {f"{root}/details": {"id": "ride_id"}, f"{root}/quarantine": {"id": "id"}}
    run_until_caught_up(_start_once_each(rides, write, stored, root, keep_state))
    return batches(
        spark,
        f"{root}/details",
        "ride_id bigint, address string, day_time string, bill decimal(10,2), full_name string, "
        "make string, model string, category_name string",
    ).select(*DETAIL_COLUMNS)


# ======================================================= integrity summary


BROKEN_SCHEMA = "table_name string, rule_kind string, violating_rows bigint, batch bigint"
ARRIVED_SCHEMA = "table_name string, id bigint, n bigint, batch bigint"


def _key_changes(arrived: DataFrame, before: DataFrame) -> DataFrame:
    """How many more rows share their id, or have none, now that ``arrived`` (table_name, id, n)
    has joined ``before``: a first copy makes two rows count, every further one adds one."""
    def breaking(rows: Column) -> Column:
        return F.when(F.col("id").isNull() | (rows > 1), rows).otherwise(0)

    earlier = before.select(F.col("table_name").alias("_t"), F.col("id").alias("_id"), F.col("n").alias("_n"))
    known = arrived.select("table_name", "id").distinct()
    same = (F.col("_t") == F.col("table_name")) & F.col("_id").eqNullSafe(F.col("id"))
    earlier = earlier.join(known, same, "left_semi").groupBy("_t", "_id").agg(F.sum("_n").alias("_n"))
    old = F.coalesce("_n", F.lit(0))
    return (
        arrived.join(earlier, same, "left")
        .groupBy("table_name")
        .agg(F.sum(breaking(old + F.col("n")) - breaking(old)).alias("violating_rows"))
        .select("table_name", F.lit("key").alias("rule_kind"), "violating_rows")
    )


def integrity_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows breaking each kind of declared rule per social table, kept current while likes
    and comments arrive.

    The other tables are audited once a run. Each micro-batch is judged by itself, except
    that its ids are looked up among those of earlier batches, and its changes are added up
    in ``<run>/summary/batch=<id>``. A replayed batch replaces its own files. References are
    judged against the parents as they stand when a row arrives.
    """
    root = out_dir or new_run_dir(spark, "social_integrity_stream")
    run = f"{root}/_parents/{uuid.uuid4().hex}"
    t = social_tables(spark, data_dir)
    streamed = {"comments": COMMENTS, "likes": LIKES}
    standing = [violations(flag_rules(t[n], spec, t), spec) for n, spec in SOCIAL.items() if n not in streamed]
    base = write_table(summarize_violations(spark, reduce(DataFrame.unionByName, standing), list(SOCIAL)), f"{run}/base")
    parents = {n: write_table(t[n].select("id").distinct(), f"{run}/{n}") for n in ("photos", "accounts")}

    def summary() -> DataFrame:
        changes = batches(spark, f"{root}/changes", BROKEN_SCHEMA).drop("batch")
        return base.unionByName(changes).groupBy("table_name", "rule_kind").agg(
            F.sum("violating_rows").alias("violating_rows"))

    def count(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = write_table(batch.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("n")),
                                  f"{root}/arrived/batch={batch_id}")
            before = batches(spark, f"{root}/arrived", ARRIVED_SCHEMA).where(
                (F.col("batch") < batch_id) & _within_ids_of(batch, "id"))
            broken = [
                violations(flag_rules(batch.where(F.col("table_name") == n).select(*spec.column_names), spec, parents,
                                      kinds=("not_null", "check", "length", "foreign_key")), spec)
                for n, spec in streamed.items()
            ]
            row_rules = summarize_violations(spark, reduce(DataFrame.unionByName, broken), list(streamed))
            write_table(row_rules.unionByName(_key_changes(arrived, before)), f"{root}/changes/batch={batch_id}")
        finally:
            batch.unpersist()
        write_table(summary(), f"{root}/summary/batch={batch_id}")

    rows = [read_stream(spark, data_dir, spec, files_per_batch).withColumn("table_name", F.lit(n))
            for n, spec in streamed.items()]
    query = (
        rows[0].unionByName(rows[1], allowMissingColumns=True).writeStream.foreachBatch(count)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return summary()
