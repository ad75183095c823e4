"""Declared table descriptions for the social, taxi and zoo domains.

A :class:`TableSpec` carries everything the declared DDL says about a table:
column types, NOT NULL, text length limits, defaults, the key, UNIQUE
columns, CHECK rules and foreign keys. Spark's Parquet tables enforce none of
these, so the integrity operators read them from here and apply them to whole
tables at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_DEFAULT = object()

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a declared type name such as ``bigint`` or ``decimal(10,2)``."""
    name = name.strip().lower()
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = (int(x) for x in name[len("decimal("):-1].split(","))
        return T.DecimalType(precision, scale)
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class Col:
    """One declared column."""

    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None
    default: object = NO_DEFAULT

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.dtype)

    @property
    def has_default(self) -> bool:
        return self.default is not NO_DEFAULT


@dataclass(frozen=True)
class Check:
    """A CHECK rule. ``predicate`` builds the boolean Column; NULL passes."""

    name: str
    column: str
    predicate: Callable[[], Column]


@dataclass(frozen=True)
class ForeignKey:
    """``column`` references ``parent.parent_column``; deletes and key changes cascade."""

    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """A declared table: columns, key, UNIQUE columns, CHECK rules and foreign keys."""

    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    id_column: str | None = "id"

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, True) for c in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]


def _id(dtype: str = "bigint") -> Col:
    return Col("id", dtype, required=True)


# ---------------------------------------------------------------- social

ACCOUNTS = TableSpec(
    "accounts",
    (
        _id(),
        Col("username", "string", True, 30),
        Col("password", "string", True, 30),
        Col("email", "string", True, 50),
        Col("gender", "string", True, 1),
        Col("age", "int", True),
        Col("job_title", "string", True, 40),
        Col("ip", "string", True, 30),
    ),
    key=("id",),
    unique=("username",),
    checks=(
        Check("gender_in_m_f", "gender", lambda: F.col("gender").isin("M", "F")),
        Check("age_range", "age", lambda: F.col("age").between(0, 2147483647)),
    ),
)

ADDRESSES = TableSpec(
    "addresses",
    (
        _id(),
        Col("street", "string", True, 30),
        Col("town", "string", True, 30),
        Col("country", "string", True, 30),
        Col("account_id", "bigint", True),
    ),
    key=("id",),
    foreign_keys=(ForeignKey("account_id", "accounts"),),
)

PHOTOS = TableSpec(
    "photos",
    (
        _id(),
        Col("description", "string"),
        Col("capture_date", "timestamp_ntz", True),
        Col("views", "int", True, default=0),
    ),
    key=("id",),
    checks=(Check("views_non_negative", "views", lambda: F.col("views") >= 0),),
)

COMMENTS = TableSpec(
    "comments",
    (
        _id(),
        Col("content", "string", True, 255),
        Col("published_on", "timestamp_ntz", True),
        Col("photo_id", "bigint", True),
    ),
    key=("id",),
    foreign_keys=(ForeignKey("photo_id", "photos"),),
)

ACCOUNTS_PHOTOS = TableSpec(
    "accounts_photos",
    (Col("account_id", "bigint", True), Col("photo_id", "bigint", True)),
    key=("account_id", "photo_id"),
    foreign_keys=(
        ForeignKey("account_id", "accounts"),
        ForeignKey("photo_id", "photos"),
    ),
    id_column=None,
)

LIKES = TableSpec(
    "likes",
    (
        _id(),
        Col("photo_id", "bigint", True),
        Col("account_id", "bigint", True),
    ),
    key=("id",),
    foreign_keys=(
        ForeignKey("photo_id", "photos"),
        ForeignKey("account_id", "accounts"),
    ),
)

SOCIAL = {
    s.name: s
    for s in (ACCOUNTS, ADDRESSES, PHOTOS, COMMENTS, ACCOUNTS_PHOTOS, LIKES)
}

# ------------------------------------------------------------------ taxi

TAXI_ADDRESSES = TableSpec(
    "taxi_addresses",
    (_id(), Col("name", "string", True, 100)),
    key=("id",),
)

CATEGORIES = TableSpec(
    "categories",
    (_id(), Col("name", "string", True, 10)),
    key=("id",),
)

RIDERS = TableSpec(
    "riders",
    (
        _id(),
        Col("full_name", "string", True, 50),
        Col("phone_number", "string", True, 20),
    ),
    key=("id",),
)

DRIVERS = TableSpec(
    "drivers",
    (
        _id(),
        Col("first_name", "string", True, 30),
        Col("last_name", "string", True, 30),
        Col("age", "int", True),
        Col("rating", "decimal(3,2)", default="5.5"),
    ),
    key=("id",),
    checks=(Check("driver_age_positive", "age", lambda: F.col("age") > 0),),
)

CARS = TableSpec(
    "cars",
    (
        _id(),
        Col("make", "string", True, 20),
        Col("model", "string", False, 20),
        Col("year", "int", True, default=0),
        Col("mileage", "int", False, default=0),
        Col("condition", "string", True, 1),
        Col("category_id", "bigint", True),
    ),
    key=("id",),
    checks=(
        Check("car_year_positive", "year", lambda: F.col("year") > 0),
        Check("car_mileage_positive", "mileage", lambda: F.col("mileage") > 0),
    ),
    foreign_keys=(ForeignKey("category_id", "categories"),),
)

COURSES = TableSpec(
    "courses",
    (
        _id(),
        Col("from_address_id", "bigint", True),
        Col("start", "timestamp_ntz", True),
        Col("bill", "decimal(10,2)", default="10"),
        Col("car_id", "bigint", True),
        Col("client_id", "bigint", True),
    ),
    key=("id",),
    checks=(Check("bill_positive", "bill", lambda: F.col("bill") > 0),),
    foreign_keys=(
        ForeignKey("from_address_id", "taxi_addresses"),
        ForeignKey("car_id", "cars"),
        ForeignKey("client_id", "riders"),
    ),
)

CARS_DRIVERS = TableSpec(
    "cars_drivers",
    (Col("car_id", "bigint", True), Col("driver_id", "bigint", True)),
    foreign_keys=(
        ForeignKey("car_id", "cars"),
        ForeignKey("driver_id", "drivers"),
    ),
    id_column=None,
)

SEARCH_RESULTS = TableSpec(
    "search_results",
    (
        _id(),
        Col("address_name", "string", False, 50),
        Col("full_name", "string", False, 100),
        Col("level_of_bill", "string", False, 20),
        Col("make", "string", False, 30),
        Col("condition", "string", False, 1),
        Col("category_name", "string", False, 50),
    ),
    key=("id",),
)

# Stored taxi tables, parents before children. Categories are not stored:
# they are built from the shared region table.
TAXI = {
    s.name: s
    for s in (TAXI_ADDRESSES, RIDERS, DRIVERS, CARS, COURSES, CARS_DRIVERS)
}

# ------------------------------------------------------------------- zoo

OWNERS = TableSpec(
    "owners",
    (
        _id("int"),
        Col("name", "string", True, 50),
        Col("phone_number", "string", True, 15),
        Col("address", "string", False, 50),
    ),
    key=("id",),
)

ANIMAL_TYPES = TableSpec(
    "animal_types",
    (_id("int"), Col("animal_type", "string", True, 30)),
    key=("id",),
)

CAGES = TableSpec(
    "cages",
    (_id("int"), Col("animal_type_id", "int", True)),
    key=("id",),
    foreign_keys=(ForeignKey("animal_type_id", "animal_types"),),
)

ANIMALS = TableSpec(
    "animals",
    (
        _id("int"),
        Col("name", "string", True, 30),
        Col("birthdate", "date", True),
        Col("owner_id", "int"),
        Col("animal_type_id", "int", True),
    ),
    key=("id",),
    foreign_keys=(
        ForeignKey("owner_id", "owners"),
        ForeignKey("animal_type_id", "animal_types"),
    ),
)

VOLUNTEERS_DEPARTMENTS = TableSpec(
    "volunteers_departments",
    (_id("int"), Col("department_name", "string", True, 30)),
    key=("id",),
)

VOLUNTEERS = TableSpec(
    "volunteers",
    (
        _id("int"),
        Col("name", "string", True, 50),
        Col("phone_number", "string", True, 15),
        Col("address", "string", False, 50),
        Col("animal_id", "int"),
        Col("department_id", "int", True),
    ),
    key=("id",),
    foreign_keys=(
        ForeignKey("animal_id", "animals"),
        ForeignKey("department_id", "volunteers_departments"),
    ),
)

ANIMALS_CAGES = TableSpec(
    "animals_cages",
    (Col("cage_id", "int", True), Col("animal_id", "int", True)),
    foreign_keys=(
        ForeignKey("cage_id", "cages"),
        ForeignKey("animal_id", "animals"),
    ),
    id_column=None,
)

ZOO = {
    s.name: s
    for s in (
        OWNERS,
        ANIMAL_TYPES,
        CAGES,
        ANIMALS,
        VOLUNTEERS_DEPARTMENTS,
        VOLUNTEERS,
        ANIMALS_CAGES,
    )
}

ALL_SPECS = {**SOCIAL, **TAXI, "categories": CATEGORIES, **ZOO}
