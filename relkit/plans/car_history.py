"""Every version of each car over dated full deliveries.

The history is two growing lists under one folder: versions that a delivery opened
(``opened/delivery=<date>``) and versions that it ended (``ended/delivery=<date>``).
A delivery writes only what changed and never touches earlier files. Its folders are
worked out from the deliveries before it and replaced as a whole, so adding the same
delivery again changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.integrity import repeated_keys
from relkit.sources.schemas import CARS
from relkit.sources.store import list_subfolders, path_exists

VALUES = [c for c in CARS.column_names if c != "id"]
_VERSION = ", ".join(f"{c.name} {c.spark_type.simpleString()}" for c in CARS.columns)
OPENED = f"{_VERSION}, delivery date"
ENDED = "id bigint, valid_from date, delivery date"


def _listed(spark: SparkSession, folder: str, name: str, schema: str, before: datetime.date | None) -> DataFrame:
    path = f"{folder}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("delivery") < F.lit(before))


def car_versions(spark: SparkSession, folder: str, before: datetime.date | None = None) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to`` (NULL while current), from the deliveries before a date."""
    opened = _listed(spark, folder, "opened", OPENED, before).withColumnRenamed("delivery", "valid_from")
    ended = _listed(spark, folder, "ended", ENDED, before).withColumnRenamed("delivery", "valid_to")
    return opened.join(ended, ["id", "valid_from"], "left").select("id", *VALUES, "valid_from", "valid_to")


def cars_on(spark: SparkSession, folder: str, day: datetime.date) -> DataFrame:
    """The cars as the latest delivery up to ``day`` had them."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return car_versions(spark, folder).where(valid).select(*CARS.column_names)


def add_delivery(spark: SparkSession, folder: str, cars: DataFrame, day: datetime.date) -> None:
    """Add a full delivery of cars dated ``day`` to the history under ``folder``.

    Deliveries come in the order of their dates: one older than the newest is refused, as
    is one with a missing or repeated id. A repeated date replaces that delivery.
    """
    newer = [n for n in list_subfolders(spark, f"{folder}/opened") if n > f"delivery={day}"]
    if newer:
        raise ValueError(f"a delivery newer than {day} is already in the history; nothing was written")
    cars = cars.select(*[F.col(c.name).cast(c.spark_type) for c in CARS.columns])
    if not repeated_keys(cars, ["id"]).isEmpty():
        raise ValueError("the delivery has a missing or repeated car id; nothing was written")
    current = car_versions(spark, folder, before=day).where(F.col("valid_to").isNull())
    old = current.select("id", "valid_from", F.struct(*VALUES).alias("old"))
    both = old.join(cars.select("id", F.struct(*VALUES).alias("new")), "id", "full")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    # The list of ended versions comes first: the folder of opened ones says that a delivery is complete.
    changed.where("old IS NOT NULL").select("id", "valid_from").write.mode("overwrite").parquet(f"{folder}/ended/delivery={day}")
    changed.where("new IS NOT NULL").select("id", "new.*").write.mode("overwrite").parquet(f"{folder}/opened/delivery={day}")
