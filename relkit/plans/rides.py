"""Reports on the taxi rides over time: shifts, price guides and demand.

Rides are re-delivered as exact copies with the same id, so each report starts from
distinct rides. No report puts all rides of a car or an address into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.plans.taxi import distinct_rides
from relkit.sources.tables import read_table

#: Rides of one car that start at least this far apart belong to different shifts.
SHIFT_GAP = "2 hours"
#: Rank error allowed to quantile sketches is one in this number.
QUANTILE_ACCURACY = 1000


def car_shifts(courses: DataFrame, gap: str = SHIFT_GAP) -> DataFrame:
    """Each car's rides grouped into shifts, with the start of the ride before each shift.

    A ride joins the shift of the ride before it if it starts less than ``gap`` later.
    Rides are put in order within a car's month only, which has a bounded number of
    seconds to start in; the month's last ride and shift are then carried over to the later months, however many of them have no ride. Rides
    without a start form a shift of their own, without times.
    """
    starts = (
        distinct_rides(courses, "car_id", "start", "bill")
        .groupBy("car_id", "start")
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("bill").alias("total"))
        .withColumn("month", F.date_trunc("month", "start"))
    )

    def opens(previous: Column, start: str = "start") -> Column:
        return F.coalesce(F.col(start) - previous >= F.expr(f"INTERVAL '{gap}'"), F.lit(True))

    in_month = Window.partitionBy("car_id", "month").orderBy("start")
    ordered = starts.withColumn("previous", F.lag("start").over(in_month)).withColumn("nth", F.row_number().over(in_month))
    months = ordered.groupBy("car_id", "month").agg(
        F.min("start").alias("first"), F.max("start").alias("last"),
        F.max(F.when((F.col("nth") > 1) & opens(F.col("previous")), F.col("start"))).alias("opened"),
    )
    # One row per month: the last ride before it, and the shift that was open then.
    by_month = Window.partitionBy("car_id").orderBy("month")
    months = months.withColumn("before", F.lag("last").over(by_month))
    months = months.withColumn("opened", F.coalesce("opened", F.when(opens(F.col("before"), "first"), F.col("first"))))
    months = months.withColumn("shift_before", F.last("opened", True).over(by_month.rowsBetween(Window.unboundedPreceding, -1)))
    carried = months.select(F.col("car_id").alias("_car"), F.col("month").alias("_month"), "before", "shift_before")
    joined = ordered.join(carried, F.col("car_id").eqNullSafe(F.col("_car")) & F.col("month").eqNullSafe(F.col("_month")))
    joined = joined.withColumn("previous", F.coalesce("previous", "before")).withColumn("opens", opens(F.col("previous")))
    shift = F.coalesce(F.last(F.when(F.col("opens"), F.col("start")), True).over(in_month), "shift_before")
    return (
        joined.withColumn("shift_start", shift)
        .groupBy("car_id", "shift_start")
        .agg(
            F.max("start").alias("last_start"), F.sum("rides").alias("rides"),
            F.sum("total").cast("decimal(20,2)").alias("total_bill"),
            F.max(F.when(F.col("opens"), F.col("previous"))).alias("previous_start"),
        )
    )


def car_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts of every car: first and last start, rides, bills and the ride before."""
    return car_shifts(read_table(spark, data_dir, "courses"))


def bill_quantiles(courses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Number of bills, median and 90% mark of each pick-up address.

    The marks are bills of the address, at most ``1 / accuracy`` of the ranks off. Each
    task keeps a sketch of an address, so a busy one costs no more than a quiet one.
    """
    billed = distinct_rides(courses, "from_address_id", "bill").where(F.col("bill").isNotNull())
    marks = F.percentile_approx("bill", [0.5, 0.9], accuracy)
    return billed.groupBy("from_address_id").agg(F.count(F.lit(1)).alias("bills"), marks.alias("marks")).select(
        "from_address_id", "bills", F.col("marks")[0].alias("median_bill"), F.col("marks")[1].alias("p90_bill")
    )


def bill_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90% mark of the bills at every pick-up address."""
    return bill_quantiles(read_table(spark, data_dir, "courses"))


def demand_forecast(courses: DataFrame, addresses: DataFrame, first_day: str = "2024-12-01", days: int = 28) -> DataFrame:
    """Expected rides at every address on each of ``days`` days from ``first_day`` on.

    An address's mean rides per day are multiplied by the weight of the weekday: rides per
    such weekday against rides per day over all addresses. Most addresses have too few
    rides to show a rhythm of their own. Only rides before ``first_day`` count.
    """
    start = F.to_date(F.lit(first_day))
    known = addresses.select(F.col("id").alias("address_id")).distinct()
    past = distinct_rides(courses.withColumnRenamed("from_address_id", "address_id"), "address_id", "start").where(
        F.col("start") < start.cast("timestamp_ntz"))
    per_day = past.join(known, "address_id", "left_semi").groupBy("address_id", F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"))
    span = per_day.agg(F.min("day").alias("from"), F.sum("rides").alias("all_rides"))
    calendar = span.select("all_rides", F.explode(F.sequence("from", F.date_sub(start, 1))).alias("day"))
    weekdays = calendar.groupBy(F.dayofweek("day").alias("weekday"), "all_rides").agg(F.count(F.lit(1)).alias("times"))
    rides = per_day.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("rides").alias("rides"))
    length = F.sum("times").over(Window.partitionBy("all_rides"))
    weights = weekdays.withColumn("length", length).join(rides, "weekday", "left").select(
        "weekday", "length", (F.coalesce("rides", F.lit(0)) / F.col("times") / (F.col("all_rides") / F.col("length"))).alias("weight"))
    ahead = addresses.sparkSession.range(days).select(F.date_add(start, F.col("id").cast("int")).alias("day"))
    ahead = ahead.withColumn("weekday", F.dayofweek("day")).join(weights, "weekday", "left").agg(
        F.collect_list(F.struct("day", F.coalesce(F.col("weight") / F.col("length"), F.lit(0.0)).alias("weight"))).alias("ahead"))
    totals = per_day.groupBy("address_id").agg(F.sum("rides").alias("rides"))
    return known.join(totals, "address_id", "left").select(
        "address_id", F.coalesce("rides", F.lit(0)).alias("rides"), F.inline(ahead.scalar())
    ).select("address_id", "day", (F.col("rides") * F.col("weight")).alias("forecast"))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected rides at every pick-up address for 28 days."""
    return demand_forecast(read_table(spark, data_dir, "courses"), read_table(spark, data_dir, "taxi_addresses"))
