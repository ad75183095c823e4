"""Streams land each row once, across batches and restarts."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relkit.operators.integrity import flag_rules, summarize_violations, violations
from relkit.sources.schemas import SOCIAL
from relkit.sources.tables import social_tables
from relkit.streaming import jobs

TS = datetime(2024, 1, 1, 12, 0)


def _write(spark, path, rows, schema):
    # one file per delivery, so each delivery is one micro-batch
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_restart_counts_copies_once(spark, tmp_path):
    # made-up tables for the test: two photos, likes arriving in two deliveries
    data = tmp_path / "data"
    photos = "id bigint, description string, capture_date timestamp_ntz, views int"
    likes = "id bigint, photo_id bigint, account_id bigint"
    comments = "id bigint, content string, published_on timestamp_ntz, photo_id bigint"
    _write(spark, str(data / "photos.parquet"), [(1, None, TS, 0), (2, None, TS, 0)], photos)
    _write(spark, str(data / "likes.parquet"), [(10, 1, 1), (11, 1, 2), (12, 99, 1)], likes)
    _write(spark, str(data / "comments.parquet"), [(20, "c", TS, 2)], comments)
    out = str(tmp_path / "out")
    first = {r["photo_id"]: (r["likes_count"], r["comments_count"])
             for r in jobs.engagement_counts(spark, str(data), out).collect()}
    assert first == {1: (2, 0), 2: (0, 1)}
    # a second delivery repeats like 10 and adds like 13 for photo 2
    _write(spark, str(data / "likes.parquet"), [(10, 1, 1), (13, 2, 5)], likes)
    again = {r["photo_id"]: (r["likes_count"], r["comments_count"])
             for r in jobs.engagement_counts(spark, str(data), out).collect()}
    assert again == {1: (2, 0), 2: (1, 1)}
    # a restart with nothing new changes nothing
    third = {r["photo_id"]: (r["likes_count"], r["comments_count"])
             for r in jobs.engagement_counts(spark, str(data), out).collect()}
    assert third == again
    from relkit.sources.store import list_subfolders

    snapshots = sorted(int(n.split("=")[1]) for n in list_subfolders(spark, f"{out}/snapshots"))
    assert len(snapshots) == 2 and snapshots[0] < snapshots[1]


def test_landing_quarantines_and_drops_copies(spark, tmp_path):
    data = tmp_path / "data"
    _write(spark, str(data / "photos.parquet"), [(1, None, TS, 0)],
           "id bigint, description string, capture_date timestamp_ntz, views int")
    _write(spark, str(data / "accounts.parquet"), [(1, "u", "p", "e", "F", 1, "j", "ip")],
           "id bigint, username string, password string, email string, gender string, age int, "
           "job_title string, ip string")
    likes = "id bigint, photo_id bigint, account_id bigint"
    _write(spark, str(data / "likes.parquet"), [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 5, 1), (4, None, 1)], likes)
    out = str(tmp_path / "out")
    clean = jobs.land_likes(spark, str(data), out)
    assert sorted(r["id"] for r in clean.collect()) == [1, 2]
    _write(spark, str(data / "likes.parquet"), [(2, 1, 1), (5, 1, 1)], likes)
    clean = jobs.land_likes(spark, str(data), out)
    assert sorted(r["id"] for r in clean.collect()) == [1, 2, 5]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r["id"] for r in quarantine.collect()) == [3, 4]


def test_very_late_rides_land_and_copies_do_not(spark, tmp_path):
    # made-up taxi tables for the test
    data = tmp_path / "data"
    _write(spark, str(data / "taxi_addresses.parquet"), [(1, "A")], "id bigint, name string")
    _write(spark, str(data / "riders.parquet"), [(1, "R", "1")], "id bigint, full_name string, phone_number string")
    _write(spark, str(data / "cars.parquet"), [(1, "M", None, 2000, 1, "A", 1)],
           "id bigint, make string, model string, year int, mileage int, condition string, category_id bigint")
    rides = "id bigint, from_address_id bigint, start timestamp_ntz, bill decimal(10,2), car_id bigint, client_id bigint"

    def day(d):
        return datetime(2024, 1, d, 12, 0)

    _write(spark, str(data / "courses.parquet"), [(1, 1, day(1), None, 1, 1), (2, 1, day(10), None, 1, 1)], rides)
    out = str(tmp_path / "out")
    first = jobs.land_rides(spark, str(data), out)
    assert sorted(r["id"] for r in first.collect()) == [1, 2]
    # second delivery: a copy of ride 1, a new ride 3, and ride 4 that started long before
    _write(spark, str(data / "courses.parquet"),
           [(1, 1, day(1), None, 1, 1), (3, 1, day(10), None, 1, 1), (4, 1, day(2), None, 1, 1)], rides)
    second = jobs.land_rides(spark, str(data), out)
    assert sorted(r["id"] for r in second.collect()) == [1, 2, 3, 4]


def test_counts_survive_a_stop_inside_a_snapshot(spark, sf0001, tmp_path):
    for job in (jobs.car_billing_counts, jobs.engagement_counts):
        out = str(tmp_path / job.__name__)
        want = job(spark, sf0001, out).collect()
        (tmp_path / job.__name__ / "snapshots" / "upto=999").mkdir()  # begun, never completed
        assert sorted(map(tuple, job(spark, sf0001, out).collect()), key=str) == sorted(map(tuple, want), key=str)


def test_stateless_landing_drops_copies_across_batches_and_restarts(spark, tmp_path):
    # made-up tables for the test
    data = tmp_path / "data"
    _write(spark, str(data / "photos.parquet"), [(1, None, TS, 0)],
           "id bigint, description string, capture_date timestamp_ntz, views int")
    _write(spark, str(data / "accounts.parquet"), [(1, "u", "p", "e", "F", 1, "j", "ip")],
           "id bigint, username string, password string, email string, gender string, age int, "
           "job_title string, ip string")
    likes = "id bigint, photo_id bigint, account_id bigint"
    _write(spark, str(data / "likes.parquet"), [(1, 1, 1)] * 50 + [(2, 1, 1), (3, 5, 1)], likes)
    out = str(tmp_path / "out")
    first = jobs.land_likes(spark, str(data), out, keep_state=False)
    assert sorted(r["id"] for r in first.collect()) == [1, 2]
    _write(spark, str(data / "likes.parquet"), [(2, 1, 1), (3, 5, 1), (4, 1, 1)], likes)
    second = jobs.land_likes(spark, str(data), out, keep_state=False)
    assert sorted(r["id"] for r in second.collect()) == [1, 2, 4]
    assert sorted(r["id"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == [3]
    third = jobs.land_likes(spark, str(data), out, keep_state=False)
    assert sorted(r["id"] for r in third.collect()) == [1, 2, 4]


def test_stateless_landing_matches_stateful(spark, sf0001, tmp_path):
    stateful = jobs.land_likes(spark, sf0001, str(tmp_path / "a"))
    stateless = jobs.land_likes(spark, sf0001, str(tmp_path / "b"), keep_state=False)
    assert stateful.exceptAll(stateless).count() == 0 and stateless.exceptAll(stateful).count() == 0


def test_ride_details_and_quarantine_partition_the_rides(spark, sf0001, tmp_path):
    out = str(tmp_path / "details")
    details = jobs.ride_details_stream(spark, sf0001, out)
    quarantined = spark.read.parquet(f"{out}/quarantine").select(F.col("id").alias("ride_id"))
    rides = spark.read.parquet(f"{sf0001}/courses.parquet").select(F.col("id").alias("ride_id")).distinct()
    landed = details.select("ride_id")
    assert landed.join(quarantined, "ride_id").count() == 0
    assert landed.unionByName(quarantined).exceptAll(rides).count() == 0
    assert rides.exceptAll(landed.unionByName(quarantined)).count() == 0


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    # made-up likes, one file each; the last refers to no photo
    data, likes = tmp_path / "data", "id bigint, photo_id bigint, account_id bigint"
    _write(spark, str(data / "photos.parquet"), [(1,)], "id bigint")
    _write(spark, str(data / "accounts.parquet"), [(1,)], "id bigint")
    for i in range(6):
        _write(spark, str(data / "likes.parquet"), [(i, 1 if i < 5 else 2, 1)], likes)
    for size, most in ((64, 1), (2, 3)):
        out = tmp_path / f"out{size}"
        landed = jobs.land_likes(spark, str(data), str(out), files_per_batch=size)
        assert sorted(r.id for r in landed.collect()) == [0, 1, 2, 3, 4]
        assert len(list((out / "clean").glob("batch=*"))) == most


def test_running_summary_of_broken_rules_equals_an_audit_of_the_whole(spark, sf0001, run_dir):
    tables = social_tables(spark, sf0001)
    for name in set(SOCIAL) - {"likes", "comments"}:
        tables[name].write.parquet(f"{run_dir}/{name}.parquet")
    likes, comments = tables["likes"], tables["comments"]
    # made-up deliveries: copies within a batch, in a later one and after a restart, and a like without id
    deliveries = [
        (likes.where("id % 2 = 0"), comments),
        (likes.where("id % 2 = 1 OR id % 5 = 0"), comments.where("id % 7 = 0")),
        (likes.where("id % 5 = 0").union(spark.createDataFrame([(None, 1, 1)], likes.schema)), comments.where("id < 0")),
    ]
    for new_likes, new_comments in deliveries:
        new_likes.write.mode("append").parquet(f"{run_dir}/likes.parquet")
        new_comments.write.mode("append").parquet(f"{run_dir}/comments.parquet")
        got = jobs.integrity_counts(spark, run_dir, f"{run_dir}/out", files_per_batch=1).collect()
        stored = social_tables(spark, run_dir)
        broken = [violations(flag_rules(stored[n], spec, stored), spec) for n, spec in SOCIAL.items()]
        want = summarize_violations(spark, reduce(DataFrame.unionByName, broken), list(SOCIAL)).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_results_are_the_same_with_and_without_state(spark, sf0001, run_dir):
    # made-up deliveries: copies within a batch, in a later one and after a restart, and rows without id
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("likes", "comments", "courses")}
    for name in ("photos", "accounts", "cars", "drivers", "cars_drivers", "riders", "taxi_addresses", "region"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{run_dir}/{name}.parquet")
    streams = (jobs.land_rides, jobs.engagement_counts, jobs.car_billing_counts, jobs.ride_details_stream)
    for condition in ("id % 2 = 0", "id % 2 = 1 OR id % 5 = 0", "id % 5 = 0"):
        for name, rows in tables.items():
            part = rows.where(condition)
            nameless = part.limit(1).withColumn("id", F.lit(None).cast("bigint"))
            part.union(nameless).coalesce(1).write.mode("append").parquet(f"{run_dir}/{name}.parquet")
        for job in streams:
            got, want = (job(spark, run_dir, f"{run_dir}/{job.__name__}_{kept}", keep_state=kept, files_per_batch=1)
                         for kept in (False, True))
            got, want = (rows.where(f"{rows.columns[0]} IS NOT NULL").collect() for rows in (got, want))
            assert want and sorted(map(str, got)) == sorted(map(str, want)), job.__name__
