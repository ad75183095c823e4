"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each set if it is set in over half of the
hashes of its shingles. Two documents are linked if their fingerprints differ in
few bits, and linked documents form groups.

Fingerprints are compared through an inverted index over their eight bytes by
position. Three differing bits touch at most three bytes, so linked fingerprints
share at least five positional bytes and, of one half of their bytes, at least
three. Postings are therefore kept for three bytes of a half together, which makes
them 65,536 times shorter than postings of single bytes. Fingerprints that meet in
a posting have their shared positional bytes tallied; pairs that reach the minimum
are verified bit by bit.

Equal fingerprints are one entry. The members of one posting are linked to one
another without giving out all pairs: a task returns one link for each member at
most. Postings with very many members are split by two more shared bytes, which
linked fingerprints have too.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.components import connected_components
from relkit.llm.words import fresh_name, lower_spaced_words
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Members above which a posting is split by two more bytes.
LONG_POSTING = 2000


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """SimHash of a document; 0 if it has no words. Repeated shingles count each time."""
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed number) of every document."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches):
        for batch in batches:
            bits = [fingerprint(lower_spaced_words(t.as_py()), shingle_words) for t in batch.column(1)]
            numbers = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), numbers], ["id", "fingerprint"])

    return texts.mapInArrow(hashed, f"id {texts.schema[0].dataType.simpleString()}, fingerprint bigint")


def _bytes_at(places: tuple[int, ...]) -> Column:
    """The fingerprint with all bytes but those at ``places`` cleared, and the places in a number."""
    mask = sum(0xFF << (8 * p) for p in places)
    mask -= (mask >> 63) << 64  # as a signed number
    number = sum(1 << p for p in places)
    return F.struct(F.lit(number).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("octets"))


def postings(distinct: DataFrame, long_posting: int = LONG_POSTING) -> DataFrame:
    """The inverted index: every fingerprint under each key of shared bytes (``places``, ``octets``)."""
    threes = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
    index = distinct.select("fingerprint", F.inline(F.array(*[_bytes_at(t) for t in threes])))
    long_keys = index.groupBy("places", "octets").count().where(F.col("count") > long_posting).drop("count")
    finer = F.lit(None)
    for three in threes:
        rest = [p for p in range(8) if p not in three]
        keys = F.array(*[_bytes_at(tuple(sorted(three + two))) for two in combinations(rest, 2)])
        finer = F.when(F.col("places") == sum(1 << p for p in three), keys).otherwise(finer)
    split = index.join(long_keys, ["places", "octets"], "left_semi").select("fingerprint", F.inline(finer)).distinct()
    return index.join(long_keys, ["places", "octets"], "left_anti").select("fingerprint", "places", "octets").unionByName(split)


def spanning_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``n`` members reaches through the links ``a`` - ``b``."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def link_members(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal ``key``, sorted by it: at most one for each fingerprint."""
    n, least_shared = len(key), 8 - max_bits
    first, second, kept = [], [], 0
    here = np.arange(n)
    for apart in range(1, n):
        here = here[here + apart < n]
        here = here[key[here] == key[here + apart]]
        if not len(here):
            break
        differ = prints[here] ^ prints[here + apart]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= least_shared)
        near = near[np.bitwise_count(differ[near]) <= max_bits]
        first.append(here[near])
        second.append(here[near] + apart)
        kept += len(near)
        if kept > 4 * n + 1_000_000:  # as many links as members say the same
            root = spanning_roots(n, np.concatenate(first), np.concatenate(second))
            moved = np.flatnonzero(root != np.arange(n))
            first, second, kept = [moved], [root[moved]], len(moved)
    if not kept:
        return prints[:0], prints[:0]
    root = spanning_roots(n, np.concatenate(first), np.concatenate(second))
    moved = np.flatnonzero(root != np.arange(n))
    return prints[moved], prints[root[moved]]


def links(index: DataFrame, max_bits: int) -> DataFrame:
    """Links between different fingerprints that share a posting and differ in at most ``max_bits`` bits."""
    ordered = index.select(F.xxhash64("places", "octets").alias("key"), "fingerprint").repartition("key")

    def linked(batches):
        rest_key, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            key = np.concatenate((rest_key, batch.column(0).to_numpy()))
            prints = np.concatenate((rest, batch.column(1).to_numpy().view(np.uint64)))
            if not len(key):
                continue
            whole = np.searchsorted(key, key[-1])  # the last posting may go on in the next batch
            rest_key, rest = key[whole:], prints[whole:]
            yield link_batch(key[:whole], prints[:whole])
        yield link_batch(rest_key, rest)

    def link_batch(key, prints):
        pairs = link_members(key, prints, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs], ["a", "b"])

    return ordered.sortWithinPartitions("key").mapInArrow(linked, "a bigint, b bigint")


def group_near_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, long_posting: int = LONG_POSTING,
) -> DataFrame:
    """One row per document: ``id``, its ``fingerprint`` and ``component_id``, the smallest id of its group.

    Missing, empty and blank texts have fingerprint 0 and are linked like any
    other; so are repeated rows. A NULL id takes part but names no group unless
    the whole group has no id. Other columns are ignored. ``max_bits`` may be 0
    to 3: up to there the index misses no link.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    prints = write_table(
        fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words), f"{folder}/fingerprints"
    )
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{folder}/distinct")
    components = connected_components(links(postings(distinct.select("fingerprint"), long_posting), max_bits))
    grouped = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = write_table(grouped.join(smallest, "component").select("fingerprint", "component_id"), f"{folder}/groups")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Rows that repeat an id are told apart, so exactly one row of each group stays.
    """
    row = fresh_name(docs.columns, "row")
    numbered = write_table(
        docs.withColumn(row, F.monotonically_increasing_id()), new_run_dir(docs.sparkSession, "numbered")
    )
    groups = group_near_copies(numbered, id_col=row, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits)
    ids = numbered.select(F.col(row).alias("id"), F.col(id_col).alias("given"))
    kept = groups.join(ids, "id").groupBy("component_id").agg(
        F.min_by("id", F.struct(F.col("given").isNull(), "given", "id")).alias(row)
    )
    return numbered.join(kept, row, "left_semi").drop(row)


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    grouped = group_near_copies(read_shared(spark, data_dir, "documents"))
    return grouped.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
