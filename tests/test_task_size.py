"""Work on many ids is spread over the session's shuffle partitions, however well the ids compress."""

from pyspark.sql import functions as F

from relkit.operators.integrity import orphans
from relkit.sources.schemas import SOCIAL


def test_orphan_check_is_not_merged_into_few_tasks(spark, run_dir):
    spark.range(300_000).write.parquet(f"{run_dir}/accounts")
    spark.range(5, 300_005).select(F.col("id").alias("account_id")).write.parquet(f"{run_dir}/likes")
    accounts, likes = (spark.read.parquet(f"{run_dir}/{name}") for name in ("accounts", "likes"))
    key = next(fk for fk in SOCIAL["likes"].foreign_keys if fk.column == "account_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the accounts were too many to broadcast
    try:
        found = orphans(likes, key, accounts, "likes")
        rows, tasks = found.collect(), found.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, rows)) == [("likes", "account_id", 300_000 + i, 1) for i in range(5)]
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
