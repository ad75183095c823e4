"""Revenue from ride events is that of the final rides, however the events are split."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from relkit.sources.schemas import CARS
from relkit.streaming import revenue

D = datetime.datetime(2024, 3, 1, 23, 0)
#: Invented events of six rides: copies, corrections to another day, car and bill, cancellations, late originals.
EVENTS = [
    (1, 0, False, D, Decimal("4.50"), 1, 7), (2, 0, False, D, None, 1, 7), (3, 0, False, D, Decimal("2.25"), 2, 8),
    (1, 0, False, D, Decimal("4.50"), 1, 7), (1, 1, False, D + datetime.timedelta(1), Decimal("5.00"), 2, 7),
    (4, 1, True, D, Decimal("9.99"), 1, 7), (4, 0, False, D, Decimal("9.99"), 1, 7), (3, 1, True, D, Decimal("2.25"), 2, 8),
    (1, 0, False, D, Decimal("4.50"), 1, 7), (5, 0, False, D, Decimal("1.00"), 99, 8), (6, 0, False, D, Decimal("3.00"), 1, 8),
    (6, 2, False, D, Decimal("8.00"), 1, 8), (6, 1, False, D, Decimal("7.00"), 1, 8),
]
CATEGORY = {1: "AFRICA", 2: "AMERICA"}


def expected():
    last = {}
    for e in sorted(EVENTS, key=lambda e: e[1]):
        last[e[0]] = e
    out = defaultdict(list)
    for _, _, cancelled, start, bill, car, address in last.values():
        if not cancelled and car in CATEGORY:
            key = (start.date(), CATEGORY[car], address)
            for n in range(4):
                out[key[:n] + (None,) * (3 - n)].append(bill)
    return {(*k, len(b), sum(x for x in b if x is not None) if any(x is not None for x in b) else None) for k, b in out.items()}


@pytest.mark.parametrize("sizes", [[13], [3, 4, 6], [1, 5, 1, 6]])
def test_revenue_of_the_final_rides(spark, tmp_path, sizes):
    for name, spec in {"taxi_addresses": "id bigint, name string", "riders": "id bigint", "drivers": "id bigint",
                       "courses": "id bigint", "cars_drivers": "car_id bigint"}.items():
        spark.createDataFrame([], spec).write.parquet(f"{tmp_path}/in/{name}.parquet")
    spark.createDataFrame([(c, "Opel", None, 2010, 5, "A", c) for c in CATEGORY], CARS.schema).write.parquet(f"{tmp_path}/in/cars.parquet")
    spark.createDataFrame([(k - 1, n) for k, n in CATEGORY.items()], "r_regionkey int, r_name string").write.parquet(
        f"{tmp_path}/in/region.parquet")
    at = 0
    for n in sizes:  # one run for each part, from the same checkpoint
        spark.createDataFrame(EVENTS[at : at + n], revenue.EVENT).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events")
        at += n
        events = spark.readStream.schema(revenue.EVENT).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/events")
        got = revenue.keep_revenue(spark, f"{tmp_path}/in", events, f"{tmp_path}/out")
    assert set(map(tuple, got.collect())) == expected()
