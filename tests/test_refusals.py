"""Writes that break declared rules are refused and leave no new table version."""

import pytest
from pyspark.sql import functions as F

from relkit.operators.changes import RuleViolation
from relkit.plans import zoo
from relkit.sources.store import path_exists


def test_volunteer_with_unknown_department_raises(spark, sf0001, run_dir):
    batch = spark.createDataFrame([("Made Up", "0000000000", None, None, 999, 0)],
                                  "name string, phone_number string, address string, animal_id int, "
                                  "department_id int, _pos int")
    with pytest.raises(RuleViolation):
        zoo.add_volunteers(spark, sf0001, batch, [F.col("_pos")], run_dir)
    assert not path_exists(spark, f"{run_dir}/volunteers.parquet")


def test_animal_with_bad_date_raises(spark, sf0001, run_dir):
    batch = spark.createDataFrame([("Made Up", "2021-02-30", None, 1, 0)],
                                  "name string, birthdate string, owner_id int, animal_type_id int, _pos int")
    with pytest.raises(RuleViolation):
        zoo.add_animals(spark, sf0001, batch, [F.col("_pos")], run_dir)
    assert not path_exists(spark, f"{run_dir}/animals.parquet")
