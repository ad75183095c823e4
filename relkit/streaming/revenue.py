"""Revenue kept current while rides are added, corrected and cancelled.

Every event carries a version of its ride, and the highest version counts, so copies
and late originals never undo a change. A micro-batch looks up what its rides counted
before, takes that out of the revenue and puts the new values in. It writes only rows
that changed:

* ``rides``: the last known version of each ride, in hash buckets. A batch reads the
  buckets that its rides fall into.
* ``revenue``: the new values of every day, category and address that changed, and of
  their subtotals, with a snapshot after each run (see :mod:`relkit.streaming.jobs`).

A batch that is replayed reads only earlier ones and replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.store import new_run_dir
from relkit.sources.tables import taxi_tables
from relkit.streaming.jobs import compact, current_rows, run_until_caught_up

BUCKETS = 64
#: What an event says about a ride: the ride as it is from this version on, or that it is cancelled.
EVENT = "id bigint, version bigint, cancelled boolean, start timestamp_ntz, bill decimal(10,2), car_id bigint, from_address_id bigint"
RIDES = f"{EVENT}, bucket int, batch bigint"
REVENUE = ("key struct<level: bigint, day: date, category_name: string, from_address_id: bigint>, rides bigint, "
           "billed bigint, total decimal(20,2), batch bigint")


def revenue_deltas(before: DataFrame, after: DataFrame, kinds: DataFrame) -> DataFrame:
    """What a change of rides adds to each day, category and address, and to the subtotals.

    ``kinds`` has ``car_id`` and ``category_name``; rides of other cars do not count.
    """
    sides = [rides.where("NOT cancelled").withColumn("sign", F.lit(sign)) for rides, sign in ((before, -1), (after, 1))]
    per_car = sides[0].unionByName(sides[1]).groupBy("car_id", F.to_date("start").alias("day"), "from_address_id").agg(
        F.sum("sign").alias("rides"), F.sum(F.when(F.col("bill").isNotNull(), F.col("sign"))).alias("billed"),
        F.sum(F.col("bill") * F.col("sign")).alias("total"),
    )
    return per_car.join(kinds, "car_id").rollup("day", "category_name", "from_address_id").agg(
        F.grouping_id().alias("level"), F.sum("rides").alias("rides"), F.coalesce(F.sum("billed"), F.lit(0)).alias("billed"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)").alias("total"),
    ).select(F.struct("level", "day", "category_name", "from_address_id").alias("key"), "rides", "billed", "total")


def keep_revenue(spark: SparkSession, data_dir: str, events: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Take in all waiting ``events`` (a stream with the columns of :data:`EVENT`) and return the revenue.

    Run it again with the same ``out_dir`` to take in what has come since.
    """
    root = out_dir or new_run_dir(spark, "taxi_revenue_changes_stream")
    t = taxi_tables(spark, data_dir)
    names = t["categories"].select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    kinds = t["cars"].select(F.col("id").alias("car_id"), "category_id").join(names, "category_id").select(
        "car_id", "category_name").distinct()

    def take_in(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("id").agg(F.max_by(F.struct(*[c for c in batch.columns if c != "id"]), "version").alias("v"))
        newest = newest.select("id", "v.*").withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")).persist()
        try:
            buckets = [r.bucket for r in newest.select("bucket").distinct().collect()]
            earlier = F.col("batch") < batch_id
            known = current_rows(spark, f"{root}/rides", RIDES, "id", earlier & F.col("bucket").isin(buckets)).drop("batch")
            old = known.select("id", F.col("version").alias("known_version"))
            advanced = newest.join(old, "id", "left").where("known_version IS NULL OR version > known_version").drop("known_version")
            advanced.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/rides/changes/batch={batch_id}")
            advanced = spark.read.schema(RIDES.replace(", batch bigint", "")).parquet(f"{root}/rides/changes/batch={batch_id}")
            deltas = revenue_deltas(known.join(advanced, "id", "left_semi"), advanced, kinds)
            sums = current_rows(spark, f"{root}/revenue", REVENUE, "key", earlier).select(
                "key", *[F.col(c).alias(f"old_{c}") for c in ("rides", "billed", "total")])
            deltas.join(sums, "key", "left").select(
                "key", *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).cast(kind).alias(c)
                         for c, kind in (("rides", "bigint"), ("billed", "bigint"), ("total", "decimal(20,2)"))]
            ).write.mode("overwrite").parquet(f"{root}/revenue/changes/batch={batch_id}")
        finally:
            newest.unpersist()

    query = (
        events.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    compact(spark, f"{root}/revenue", REVENUE, "key")
    return current_revenue(spark, root)


def current_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rides and bills per day, category and address; per day and category; per day; and in all.

    Columns that a subtotal sums over are NULL.
    """
    rows = current_rows(spark, f"{root}/revenue", REVENUE, "key").where("rides > 0")
    return rows.select("key.day", "key.category_name", "key.from_address_id", "rides",
                       F.when(F.col("billed") > 0, F.col("total")).alias("total_bill"))
