"""The zoo domain's seven tables, derived from the shared source tables.

The zoo has no stored tables of its own. Each table is a projection of one
shared table (customer, region, supplier, part, nation, lineitem), cast to the
declared zoo types. The derivations are pure column expressions, so each table
is one scan of its source with pushed-down filters and pruned columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.schemas import ZOO
from relkit.sources.tables import read_shared

# Animal type names, by region key 0 to 4.
ANIMAL_TYPE_NAMES = "Mammals,Fish,Birds,Reptiles,Insects"
# The one department renamed from its nation name.
EDUCATION_DEPARTMENT = "Education program assistant"
# The name given to every tenth owner, so that owner names repeat.
SHARED_OWNER_NAME = "Shared Name"


def _cast(df: DataFrame, table: str) -> DataFrame:
    spec = ZOO[table]
    return df.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns])


def owners(customer: DataFrame) -> DataFrame:
    """Owners from customers; every tenth owner shares one name."""
    k = F.col("c_custkey")
    return _cast(
        customer.select(
            (k + 1).alias("id"),
            F.when(k % 10 == 9, F.lit(SHARED_OWNER_NAME)).otherwise(F.col("c_name")).alias("name"),
            F.concat(F.lit("555-"), k.cast("string")).alias("phone_number"),
            F.nullif(F.col("c_mktsegment"), F.lit("BUILDING")).alias("address"),
        ),
        "owners",
    )


def animal_types(region: DataFrame) -> DataFrame:
    """The five animal types, one per region."""
    k = F.col("r_regionkey")
    return _cast(
        region.select(
            (k + 1).alias("id"),
            F.split_part(F.lit(ANIMAL_TYPE_NAMES), F.lit(","), (k + 1).cast("int")).alias("animal_type"),
        ),
        "animal_types",
    )


def cages(supplier: DataFrame) -> DataFrame:
    """Cages from suppliers, each for one animal type."""
    k = F.col("s_suppkey")
    return _cast(
        supplier.select((k + 1).alias("id"), (k % 5 + 1).alias("animal_type_id")), "cages"
    )


def animals(part: DataFrame) -> DataFrame:
    """Animals from parts, with spread-out birthdates; every fourth has no owner."""
    k = F.col("p_partkey")
    return _cast(
        part.select(
            (k + 1).alias("id"),
            F.col("p_name").alias("name"),
            F.date_add(F.lit("2012-01-01").cast("date"), (k * 37 % 3650).cast("int")).alias("birthdate"),
            F.when(k % 4 == 0, F.lit(None)).otherwise(F.col("p_size")).alias("owner_id"),
            (k % 5 + 1).alias("animal_type_id"),
        ),
        "animals",
    )


def volunteers_departments(nation: DataFrame) -> DataFrame:
    """Departments from the first eight nations; the first is renamed."""
    k = F.col("n_nationkey")
    return _cast(
        nation.where(k < 8).select(
            (k + 1).alias("id"),
            F.when(k == 0, F.lit(EDUCATION_DEPARTMENT)).otherwise(F.col("n_name")).alias("department_name"),
        ),
        "volunteers_departments",
    )


def volunteers(customer: DataFrame) -> DataFrame:
    """Volunteers from customers, with Sofia and other addresses, some without an animal."""
    k = F.col("c_custkey")
    address = (
        F.when(k % 5 == 0, F.concat(F.lit("Sofia, "), k.cast("string"), F.lit(" Elm")))
        .when(k % 5 == 1, F.lit("East Sofia , 2 Oak"))
        .when(k % 5 == 2, F.lit("Varna, 3 Ash"))
        .when(k % 5 == 3, F.lit("Sofia"))
    )
    return _cast(
        customer.select(
            (k + 1).alias("id"),
            F.concat(F.lit("Volunteer "), F.col("c_nationkey").cast("string")).alias("name"),
            F.concat(F.lit("556-"), k.cast("string")).alias("phone_number"),
            address.alias("address"),
            F.when(k % 6 == 0, F.lit(None)).otherwise(k + 1).alias("animal_id"),
            (k % 8 + 1).alias("department_id"),
        ),
        "volunteers",
    )


def animals_cages(lineitem: DataFrame) -> DataFrame:
    """Animal-cage links from the first line of each order."""
    return _cast(
        lineitem.where(F.col("l_linenumber") == 1).select(
            (F.col("l_suppkey") + 1).alias("cage_id"),
            (F.col("l_partkey") + 1).alias("animal_id"),
        ),
        "animals_cages",
    )


def zoo_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All seven zoo tables as lazy DataFrames over the shared tables."""
    customer = read_shared(spark, data_dir, "customer")
    return {
        "owners": owners(customer),
        "animal_types": animal_types(read_shared(spark, data_dir, "region")),
        "cages": cages(read_shared(spark, data_dir, "supplier")),
        "animals": animals(read_shared(spark, data_dir, "part")),
        "volunteers_departments": volunteers_departments(read_shared(spark, data_dir, "nation")),
        "volunteers": volunteers(customer),
        "animals_cages": animals_cages(read_shared(spark, data_dir, "lineitem")),
    }
