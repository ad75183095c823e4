"""How much the sources of each language differ in the words they use.

Every source's word counts form a segment tree over the language's word numbers.
Trees are hash-consed: equal counts are one leaf and equal subtrees one node,
whichever sources and places they come from. Two trees are then compared by walking
both at once, level by level, and each pair of nodes that comes up again is only
counted: it is priced once, at its leaves.

The trees are cut at a fixed height into blocks of word numbers. A block of all
sources of a language is one task's work, and a distance is the sum over the blocks.
Shares are whole billionths, so sums are exact in any order.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.words import cut_batches
from relkit.operators.ids import assign_ids
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

#: A word is kept if at least this many documents of the language have it.
MIN_DOCS = 30
#: Added to every count before shares are taken.
SMOOTHING = 5
#: Shares are counted in parts of one billion.
SCALE = 1_000_000_000
#: Words listed for each source.
TOP_TERMS = 50
#: Word numbers of a block, as a power of two.
BLOCK_BITS = 12
#: Distinct words that a task counts before it passes the counts on.
MOST_HELD = 400_000
#: Node pairs that are held at a time when trees are compared.
MOST_PAIRS = 4_000_000

LETTERS = set(string.ascii_lowercase.encode()) | set(range(128, 256))
#: Byte translation: A-Z to lower case, everything but letters and non-ASCII characters to a space.
LETTER_TABLE = bytes(c if c in LETTERS else 32 for c in bytes(range(256)).lower())


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents that have it), counted within tasks."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))

    def counted(batches):
        found, present, held = defaultdict(Counter), defaultdict(Counter), 0

        def given_out():
            for (lang, source), counts in found.items():
                terms, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                docs_with = np.fromiter(map(present[lang, source].__getitem__, terms), np.int64, len(counts))
                same = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(terms, pa.binary()), pa.array(n), pa.array(docs_with)],
                                                 ["lang", "source", "term", "n", "docs"])
            found.clear()
            present.clear()

        for batch in cut_batches(batches, 2, 4_000_000):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts = found[lang, source]
                before = len(counts)
                words = text.translate(LETTER_TABLE).split()
                counts.update(words)
                present[lang, source].update(set(words))
                held += len(counts) - before
                if held > MOST_HELD:
                    yield from given_out()
                    held = 0
        yield from given_out()

    counts = texts.mapInArrow(counted, "lang string, source string, term binary, n bigint, docs bigint")
    return counts.withColumn("term", F.col("term").cast("string"))


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hash-consed trees over the rows of ``counts``, whose width is a power of two.

    Returns the distinct counts, the left and right children of the nodes of every level
    from the lowest up, and the root of each row.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, known, levels = nodes.reshape(counts.shape), len(values), []
    while nodes.shape[1] > 1:
        pairs, above = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // known, pairs % known))
        nodes, known = above.reshape(len(counts), -1), len(pairs)
    return values, levels, nodes[:, 0]


def tree_distances(levels, roots: np.ndarray, shares: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Summed difference of shares between the trees ``first[i]`` and ``second[i]``, for every i.

    ``shares`` has a row for each tree and a column for each distinct count.
    """
    pair = np.arange(len(first))
    a, b, times = roots[first], roots[second], np.ones(len(first), np.int64)
    for left, right in reversed(levels):
        below = int(max(left.max(), right.max())) + 1
        key = np.concatenate([(pair * below + side[a]) * below + side[b] for side in (left, right)])
        key, place = np.unique(key, return_inverse=True)
        merged = np.zeros(len(key), np.int64)
        np.add.at(merged, place, np.concatenate((times, times)))
        pair, a, b, times = key // below**2, key // below % below, key % below, merged
    total = np.zeros(len(first), np.int64)
    np.add.at(total, pair, times * np.abs(shares[first[pair], a] - shares[second[pair], b]))
    return total


def share_table(values: np.ndarray, totals: list[int], kept: int) -> np.ndarray:
    """Every count's share of each total in billionths, plus one; places without a word have none."""
    return np.array([[1 + SCALE * (c + SMOOTHING) // (n + SMOOTHING * kept) if c >= 0 else 0 for c in values.tolist()]
                     for n in totals], np.int64).reshape(len(totals), len(values))


def _compare_block(bits: int):
    """Compare all sources of a language on one block of its word numbers."""
    def compare(counts: pa.Table, groups: pa.Table) -> pa.Table:
        names = sorted(s for s in groups["source"].to_pylist() if s is not None)
        row = {name: i for i, name in enumerate([*names, None])}  # the last row is the whole language
        total = dict(zip(groups["source"].to_pylist(), groups["total"].to_pylist()))
        lang, block, kept = (groups[c][0].as_py() for c in ("lang", "block", "kept"))
        width = max(0, min(1 << bits, kept - (block << bits)))
        table = np.full((len(row), 1 << bits), -1, np.int64)
        table[:, :width] = 0
        rows = np.array([row[s] for s in counts["source"].to_pylist()], np.int64)
        table[rows, counts["at"].to_numpy()] = counts["n"].to_numpy()

        values, levels, roots = shared_trees(table)
        shares = share_table(values, [total[s] for s in row], kept) if kept else np.zeros((len(row), len(values)), np.int64)
        source, item, at, value = [], [], [], []
        first, second = np.triu_indices(len(names), 1)
        step = max(1, MOST_PAIRS >> bits)
        for i in range(0, len(first), step):
            a, b = first[i : i + step], second[i : i + step]
            source += [a, b]
            item += [b, a]
            value += [tree_distances(levels, roots, shares, a, b)] * 2
        source, item = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (source, item))
        pairs = len(source)

        used = np.searchsorted(values, table)
        whole = shares[-1][used[-1]]
        tops = [np.zeros(0, np.int64)]
        for i in range(len(names)):
            more = np.where(table[i] > 0, shares[i][used[i]] - whole, 0)
            top = np.argsort(-more, kind="stable")[:TOP_TERMS]
            top = top[more[top] > 0]
            at.append(top)
            value.append(more[top])
            tops.append(np.full(len(top), i))
        source = np.concatenate([source, *tops]).astype(np.int64)
        place = np.concatenate([np.full(pairs, -1), *at, np.zeros(0, np.int64)]).astype(np.int64)
        others = [names[i] for i in item] + [None] * (len(source) - pairs)
        return pa.table([pa.array([lang] * len(source), pa.string()), pa.array([names[i] for i in source], pa.string()),
                         pa.array(others, pa.string()), pa.array(np.where(place < 0, -1, place + (block << bits))),
                         pa.array(np.concatenate([*value, np.zeros(0, np.int64)]).astype(np.int64))],
                        ["lang", "source", "other", "number", "value"])

    return compare


def compare_sources(docs: DataFrame, *, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, block_bits: int = BLOCK_BITS
                    ) -> DataFrame:
    """How far every source of a language is from each other one, and the words it uses more than the language does.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    has a row for each other source (``item``) with the summed difference of the words'
    shares; part ``term`` has up to ``top_terms`` words whose share is above the language's,
    with the difference. Ranks start at 1 with the largest value; ties go by ``item``.

    Missing texts, languages and sources count as empty ones. Sources without a kept word
    are compared like others, a source alone in its language has no pair, repeated rows
    count each time, and an empty table has no result. Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "divergence")
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    common = counts.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term"))).where(F.col("docs") >= min_docs)
    common = write_table(common.drop("docs"), f"{folder}/counts")
    terms = common.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    terms = write_table(assign_ids(terms, [F.col("lang"), F.col("term")], start=0, id_col="place"), f"{folder}/terms")
    langs = terms.groupBy("lang").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("kept"), F.sum("n").alias("total"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    langs = write_table(groups.select("lang").distinct().join(langs, "lang", "left").fillna(0), f"{folder}/langs")

    numbered = terms.join(langs.select("lang", "first"), "lang").select(
        "lang", "term", "n", (F.col("place") - F.col("first")).alias("number"))
    numbered = write_table(numbered, f"{folder}/numbered")
    whole = numbered.select("lang", F.lit(None).cast("string").alias("source"), "number", "n")
    rows = common.join(numbered.drop("n"), ["lang", "term"]).select("lang", "source", "number", "n").unionByName(whole)
    rows = rows.select("lang", F.shiftright("number", block_bits).alias("block"), "source",
                       F.col("number").bitwiseAND(F.lit((1 << block_bits) - 1)).alias("at"), "n")

    totals = groups.join(common.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    totals = totals.unionByName(langs.select("lang", F.lit(None).cast("string").alias("source"), "total"))
    last = F.shiftright(F.greatest(F.col("kept") - 1, F.lit(0)), block_bits)
    blocks = langs.select("lang", "kept", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    compared = rows.groupBy("lang", "block").cogroup(totals.join(blocks, "lang").groupBy("lang", "block")).applyInArrow(
        _compare_block(block_bits), "lang string, source string, other string, number bigint, value bigint")
    compared = write_table(compared, f"{folder}/compared")

    pairs = compared.where("other IS NOT NULL").groupBy("lang", "source", F.col("other").alias("item")).agg(
        F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    # Word numbers are in the order of the words.
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "number")
    used_more = compared.where("other IS NULL").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    used_more = used_more.join(numbered.select("lang", "number", F.col("term").alias("item")), ["lang", "number"])
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")).unionByName(
        used_more.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of every language and their characteristic words."""
    return compare_sources(read_shared(spark, data_dir, "documents"))
