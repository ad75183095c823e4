"""Dealing documents out to training shards in random order.

An external shuffle in two passes. The first scatters the documents by seeded
hashes: the id and the number of shards decide the shard, and a second hash the
bucket within it, of which each shard has as many as keep a bucket in memory. The
second pass puts each bucket into a canonical order, shuffles it (Fisher-Yates,
seeded by shard and bucket) and writes it. A repeated task writes the same rows.

A shard is the one with the highest hash for the document among all shards. A
further shard therefore only takes documents into itself; none moves between the
shards that were there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.words import fresh_name
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

N_SHARDS = 40
#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 32 << 20
#: Bytes counted for each document besides its text.
ROW_BYTES = 16


def shard_of(id_: Column, n_shards: int, seed: int) -> Column:
    """The shard, from 0, with the highest seeded hash for ``id_``."""
    scored = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), s, id_).alias("score"), s.alias("shard")),
    )
    return F.array_max(scored)["shard"]


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for a missing one, and a fixed part for each row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint")


def write_shards(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n_shards: int = N_SHARDS,
    bucket_bytes: int = BUCKET_BYTES, seed: int = 1, out_dir: str | None = None,
) -> DataFrame:
    """Write all documents in shards under ``out_dir`` and return them with ``shard`` and ``slot``.

    ``slot`` numbers the documents of a shard from 0 without gaps. All columns
    are kept; where ``docs`` has one named ``shard`` or ``slot``, the new column's
    name gets an underscore. Rows that repeat an id, and rows without one, share a
    shard; missing texts count as empty; an empty table gives no rows.
    """
    shard, bucket, place, slot = (fresh_name(docs.columns, x) for x in ("shard", "bucket", "place", "slot"))
    dealt = docs.withColumn(shard, shard_of(F.col(id_col), n_shards, seed))
    size = document_size(F.col(text_col))
    per_shard = {r[0]: r[1] for r in dealt.groupBy(shard).agg(F.sum(size)).collect()}  # a row for each shard
    n_buckets = F.array(*[F.lit(int(per_shard.get(s, 0) // bucket_bytes + 1)) for s in range(n_shards)])
    text_hash = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col))
    scattered = dealt.withColumn(place, text_hash).withColumn(
        bucket, F.pmod(F.col(place), F.get(n_buckets, F.col(shard))).cast("int")
    )

    def shuffled(key, rows):
        rows = rows.sort_by(place)
        order = np.arange(rows.num_rows)
        np.random.default_rng([seed, *(k.as_py() for k in key)]).shuffle(order)
        at = rows.schema.get_field_index(place)
        return rows.take(order).set_column(at, rows.schema.field(at), [np.arange(rows.num_rows)])

    shuffled_rows = scattered.groupBy(shard, bucket).applyInArrow(shuffled, scattered.schema)
    folder = new_run_dir(docs.sparkSession, "shards")
    written = write_table(shuffled_rows, out_dir or f"{folder}/rows")
    counts = written.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias("n_rows"))
    earlier = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(shard, bucket, F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias(slot))
    # One row for each bucket, written so that its size is known before the join is planned.
    return written.join(write_table(before, f"{folder}/before"), [shard, bucket]).select(
        *docs.columns, shard, (F.col(slot) + F.col(place)).alias(slot)
    )


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    docs = read_shared(spark, data_dir, "documents")
    sized = docs.withColumn("size", document_size(F.col("text"))).withColumn(
        "text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    )
    return write_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), N_SHARDS + 1, 1).alias("grown_shard"),
    )
