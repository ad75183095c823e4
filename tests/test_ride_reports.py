"""Price guides, demand, similar names, car history and account ranks against direct calculations."""

import datetime
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from relkit.operators.similar import one_error_apart
from relkit.plans import car_history, rides
from relkit.sources.schemas import CARS, COURSES, TAXI_ADDRESSES


def test_shift_bounds_and_months_without_rides(spark):
    t = datetime.datetime
    starts = [t(2024, 1, 31, 23, 0), t(2024, 2, 1, 0, 59), t(2024, 2, 1, 2, 59), t(2024, 6, 1), t(2024, 6, 1), t(2024, 6, 1, 1)]
    rows = [(i, 1, s, Decimal("1.10") if i != 2 else None, 7, 1) for i, s in enumerate(starts)]
    rows += rows[:2] + [(50, 1, None, None, 7, 1)]
    got = rides.car_shifts(spark.createDataFrame(rows, COURSES.schema)).orderBy("shift_start").collect()
    assert [tuple(r) for r in got] == [
        (7, None, None, 1, None, None),
        (7, starts[0], starts[1], 2, Decimal("2.20"), None),
        (7, starts[2], starts[2], 1, None, starts[1]),
        (7, starts[3], starts[5], 3, Decimal("3.30"), starts[2]),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bill_marks_stay_within_their_error(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    bills = defaultdict(list)
    for r in spark.read.parquet(f"{data}/courses.parquet").select("id", "from_address_id", "bill").distinct().collect():
        if r.bill is not None:
            bills[r.from_address_id].append(r.bill)
    got = rides.bill_quantiles_job(spark, data).collect()
    assert {r.from_address_id for r in got} == set(bills)
    for r in got:
        mine = bills[r.from_address_id]
        assert r.bills == len(mine) and r.median_bill <= r.p90_bill
        for value, q in ((r.median_bill, 0.5), (r.p90_bill, 0.9)):
            assert value in mine
            assert sum(b < value for b in mine) <= (q + 0.01) * len(mine)
            assert sum(b <= value for b in mine) >= (q - 0.01) * len(mine)


def test_forecast_is_as_good_as_the_mean_and_learns_the_week(spark, sf001):
    first = datetime.date(2024, 12, 1)
    got = {(r.address_id, r.day): r.forecast for r in rides.demand_forecast_job(spark, sf001).collect()}
    addresses = {r.id for r in spark.read.parquet(f"{sf001}/taxi_addresses.parquet").select("id").collect()}
    assert set(got) == {(a, first + datetime.timedelta(d)) for a in addresses for d in range(28)}
    days = [(r.from_address_id, r.start.date()) for r in
            spark.read.parquet(f"{sf001}/courses.parquet").select("id", "from_address_id", "start").distinct().collect()]
    real, past = Counter(days), Counter(a for a, d in days if d < first)
    span = (first - min(d for _, d in days)).days
    error = sum((f - real[k]) ** 2 for k, f in got.items())
    of_mean = sum((past[a] / span - real[a, d]) ** 2 for a, d in got)
    assert all(f >= 0 and math.isfinite(f) for f in got.values()) and error <= 1.05 * of_mean


def test_rides_on_one_weekday_only(spark):
    t = datetime.datetime
    courses = spark.createDataFrame([(i, 1, t(2024, 11, 4 + 7 * (i % 3)), None, 1, 1) for i in range(9)], COURSES.schema)
    addresses = spark.createDataFrame([(1, "A"), (2, "B")], TAXI_ADDRESSES.schema)
    got = rides.demand_forecast(courses, addresses).collect()
    assert {r.day.weekday() for r in got if r.forecast > 0} == {0} and len(got) == 56
    assert {r.forecast for r in rides.demand_forecast(courses.limit(0), addresses).collect()} == {0.0}


def one_error(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    swap = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(differ) == 1 or swap


def test_similar_texts_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = {"".join(rng.choice(list("aab é"), int(n))) for n in rng.integers(0, 7, 300)} | {"x" * 200, "x" * 199 + "y", "😀a", "a😀"}
    got = one_error_apart(spark.createDataFrame([(t,) for t in [*texts, None, "aab"]], "text string"))
    assert sorted(map(tuple, got.collect())) == sorted(
        (a, b) for a in texts for b in texts if a.encode() < b.encode() and one_error(a, b))


def test_car_versions_over_deliveries(spark, tmp_path):
    def cars(*rows):
        return spark.createDataFrame([(i, "Opel", None, 2010, 5, c, 1) for i, c in rows], CARS.schema)

    days = [datetime.date(2022 + i, 1, 1) for i in range(3)]
    deliveries = [cars((1, "A"), (2, "A"), (3, None)), cars((1, "B"), (3, None), (4, "A")), cars((1, "B"), (2, "A"), (4, "C"))]
    folder = str(tmp_path / "history")
    for day, delivery in zip(days, deliveries):
        for _ in range(2):  # a repeated delivery changes nothing
            car_history.add_delivery(spark, folder, delivery, day)
    got = {(r.id, r.condition, r.valid_from, r.valid_to) for r in car_history.car_versions(spark, folder).collect()}
    a, b, c = days
    assert got == {(1, "A", a, b), (1, "B", b, None), (2, "A", a, b), (2, "A", c, None), (3, None, a, c), (4, "A", b, c), (4, "C", c, None)}
    for day, delivery in zip(days, deliveries):
        for later in (0, 40):
            assert set(car_history.cars_on(spark, folder, day + datetime.timedelta(later)).collect()) == set(delivery.collect())
    assert car_history.cars_on(spark, folder, datetime.date(2021, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        car_history.add_delivery(spark, folder, deliveries[0], a)
    with pytest.raises(ValueError):
        car_history.add_delivery(spark, folder, cars((1, "A"), (1, "B")), datetime.date(2025, 1, 1))
