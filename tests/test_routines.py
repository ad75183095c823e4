"""SQL-callable routines agree with the batch lookups they mirror."""

from pyspark.sql import functions as F

from relkit.plans import  zoo
from relkit.sources.zoo import zoo_tables


def _args(df, col, extra):
    spark = df.sparkSession
    return df.select(col).distinct().unionByName(spark.createDataFrame([(extra,)], f"{col} string"))


def test_zoo_functions(spark, sf0001):
    t = zoo_tables(spark, sf0001)
    zoo.register_routines(spark, t, prefix="t_zoo")
    depts = _args(t["volunteers_departments"], "department_name", "No such department")
    batch = {r[0]: r[1] for r in zoo.volunteer_counts(t["volunteers"], t["volunteers_departments"], depts).collect()}
    depts.createOrReplaceTempView("t_zoo_depts")
    called = {r[0]: r[1] for r in spark.sql(
        "SELECT department_name, zoo_volunteer_count(department_name) FROM t_zoo_depts").collect()}
    assert called == batch
    names = _args(t["animals"].select(F.col("name").alias("animal_name")), "animal_name", "No such animal")
    batch = {r[0]: r[1] for r in zoo.owner_lookup(t["animals"], t["owners"], names).collect()}
    names.createOrReplaceTempView("t_zoo_names")
    called = {r[0]: r[1] for r in spark.sql("SELECT animal_name, zoo_owner_lookup(animal_name) FROM t_zoo_names").collect()}
    assert called == batch
