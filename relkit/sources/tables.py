"""Reading the domain tables with their declared schemas.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. A job that only
adds rows leaves the stored table alone: it writes the new rows to
``<run>/<name>.added`` and lists both in ``<run>/<name>.parts``, so that the run
folder can be read like any other data folder. Reads always pass the declared schema, so a file with a drifted type fails loudly instead of
changing the meaning of a report, and column pruning and filters still reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.sources.schemas import ALL_SPECS, SOCIAL, TAXI, TableSpec
from relkit.sources.store import path_exists


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def added_path(run: str, name: str) -> str:
    """Where a run writes the rows that it adds to table ``name``."""
    return f"{run.rstrip('/')}/{name}.added"


def table_parts(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The datasets that together hold table ``name`` of ``data_dir``."""
    listing = f"{data_dir.rstrip('/')}/{name}.parts"
    if path_exists(spark, listing):
        return [row.value for row in spark.read.text(listing).collect()]
    return [table_path(data_dir, name)]


def extend_table(spark: SparkSession, data_dir: str, run: str, name: str, refused: bool = False) -> None:
    """Make ``run`` readable as ``data_dir``'s table ``name`` plus the rows in :func:`added_path`
    (without them when ``refused``). The list of parts is written last and replaced by a rerun."""
    parts = table_parts(spark, data_dir, name) + ([] if refused else [added_path(run, name)])
    listing = spark.createDataFrame([(p,) for p in parts], "value string").coalesce(1)
    listing.write.mode("overwrite").text(f"{run.rstrip('/')}/{name}.parts")


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec | str) -> DataFrame:
    """Read one stored table with its declared schema."""
    if isinstance(spec, str):
        spec = ALL_SPECS[spec]
    return spark.read.schema(spec.schema).parquet(*table_parts(spark, data_dir, spec.name))


def read_shared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shared source tables (region, customer, part, ...)."""
    return spark.read.parquet(table_path(data_dir, name))


def categories_from_region(region: DataFrame) -> DataFrame:
    """Taxi car categories: category k is region row k - 1, named by its first ten characters."""
    return region.select(
        (F.col("r_regionkey").cast("bigint") + 1).alias("id"),
        F.left(F.col("r_name"), F.lit(10)).alias("name"),
    )


def social_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six social tables, read with their declared schemas."""
    return {name: read_table(spark, data_dir, spec) for name, spec in SOCIAL.items()}


def taxi_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six stored taxi tables plus the categories built from region."""
    tables = {name: read_table(spark, data_dir, spec) for name, spec in TAXI.items()}
    tables["categories"] = categories_from_region(read_shared(spark, data_dir, "region"))
    return tables
