"""Scoring documents with an n-gram language model in a log-frequency Bloom filter.

Tasks count words and word pairs of the training documents by their 64-bit hashes
and send the counts on in packed arrays, one for each segment of the hash range. The
task that merges a segment knows its exact counts. It quantises them to levels, each
``LEVEL_BASE`` times the one before, and enters every key with level 1, 2, ... up to
its own into the segment's part of the filter. A count is read back by probing the
levels until one is missing; a false positive can only raise it.

The parts are broadcast. Their total size is bounded; past the bound, more keys make
false positives more frequent, not the filter larger. How often a probe for a missing
key succeeds follows from the share of bits that are set, and is given with the
scores. Exact word counts, which the
plain word score needs, are broadcast for the commonest words of each segment; the
others are joined.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.words import WHITE, cut_batches, mixed, span_hashes
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

LEVEL_BASE = 1.5
PROBES = 4
#: Bits for each entry of the filter, before rounding up to a power of two.
ENTRY_BITS = 8
MOST_FILTER_BYTES = 64 << 20
#: Words whose exact counts are broadcast, at most.
MOST_COMMON_WORDS = 4_000_000
#: Weight of the word pair's estimate against that of the word alone.
PAIR_WEIGHT = 0.2
SEGMENT_BYTES = 32 << 20
#: Text that a task counts or scores at a time; counting larger chunks sends fewer rows on.
COUNT_BYTES = 6 << 20
SCORE_BYTES = 2 << 20

_WORDS, _PAIRS = 0, 1


#: Stands for the end of a text among the hashes of its words.
END = mixed(np.array([257], np.uint64))[0]


def token_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, an end after each text, and where each text starts."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    white = WHITE[data]
    edges = np.flatnonzero(white[:-1] != white[1:]) + 1  # where words begin and end, in turn
    starts = edges[::2]
    words = span_hashes(data, starts, edges[1::2])
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return np.insert(words, ends, END), np.append(0, ends[:-1]) + np.arange(len(texts))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; a text's first word follows an end."""
    before = np.concatenate((np.array([END], np.uint64), tokens[:-1]))
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """Quantised counts, from 1."""
    return np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64) + 1


def level_counts(n: int = 128) -> np.ndarray:
    """The count that each level stands for: the geometric middle of its range; 0 for level 0."""
    edges = LEVEL_BASE ** np.arange(n, dtype=float)
    return np.concatenate(([0.0], np.sqrt(np.ceil(edges - 1e-9) * np.maximum(np.ceil(edges), np.ceil(edges * LEVEL_BASE - 1e-9) - 1))))


def _spread(keys: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    """A hash of each key at a level, from which its probes are derived."""
    return mixed(keys + np.asarray(level, np.uint64) * np.uint64(0xD1342543DE82EF95))


def _bits(spread: np.ndarray) -> list[np.ndarray]:
    """The bits, 0 to 63, that the probes look at within one word of the filter."""
    return [(spread >> np.uint64(58 - 6 * probe)) & np.uint64(63) for probe in range(PROBES)]


def filter_part(keys: np.ndarray, counts: np.ndarray, most_bytes: int) -> np.ndarray:
    """A Bloom filter that holds every key with all levels up to its count's.

    All probes for a key at one level fall into the same 64-bit word.
    """
    levels = levels_of(counts)
    wanted = max(64, int(ENTRY_BITS * levels.sum()))
    size = min(1 << (wanted - 1).bit_length(), 1 << ((8 * most_bytes).bit_length() - 1))
    part = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        spread = _spread(keys[levels >= level], level)
        word = (spread & np.uint64(size // 64 - 1)) << np.uint64(6)
        for bit in _bits(spread):
            part[word | bit] = True
    return np.packbits(part, bitorder="little")


class CountFilter:
    """The parts of the filter, side by side."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.words = bits.view("<u8")
        self.first, self.mask = ((np.cumsum(sizes) - sizes) // 8).astype(np.uint64), (sizes // 8 - 1).astype(np.uint64)
        self.shift = np.uint64(64 - (len(sizes) - 1).bit_length()) if len(sizes) > 1 else None

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of every key: the levels are probed until one is missing."""
        part = (keys >> self.shift).astype(np.int64) if self.shift is not None else np.zeros(len(keys), np.int64)
        first, mask = self.first[part], self.mask[part]
        levels, open_, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(open_):
            level += 1
            spread = _spread(keys[open_], level)
            probes = reduce(np.bitwise_or, (np.uint64(1) << bit for bit in _bits(spread)))
            open_ = open_[self.words[first[open_] + (spread & mask[open_])] & probes == probes]
            levels[open_] = level
        return level_counts()[np.minimum(levels, 127)]


def filter_error(bits: np.ndarray) -> float:
    """How often a probe for a key at a level that it does not have succeeds."""
    return float(((np.bitwise_count(bits.view("<u8")) / 64) ** PROBES).mean())


def count_tokens(docs: DataFrame, n_segments: int) -> DataFrame:
    """Packed counts of words and word pairs: for each chunk of text, ``segment``, ``kind``, ``keys`` and ``counts``."""
    shift = 64 - (n_segments - 1).bit_length()

    def counted(batches):
        for chunk in cut_batches(batches, 0, COUNT_BYTES):
            tokens, _ = token_hashes(chunk.column(0).to_pylist())
            for kind, keys in ((_WORDS, tokens), (_PAIRS, pair_hashes(tokens))):
                keys, counts = np.unique(keys, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(1, n_segments, dtype=np.uint64) << np.uint64(shift))
                begins, ends = np.append(0, cuts), np.append(cuts, len(keys))
                used = np.flatnonzero(ends > begins)
                pieces = [slice(a, b) for a, b in zip(begins[used].tolist(), ends[used].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used), pa.array(np.full(len(used), kind)),
                        pa.array([keys[p].tobytes() for p in pieces], pa.binary()),
                        pa.array([counts[p].astype("<u4").tobytes() for p in pieces], pa.binary()),
                    ],
                    ["segment", "kind", "keys", "counts"],
                )

    texts = docs.select(F.col("text").cast("binary"))
    return texts.mapInArrow(counted, "segment bigint, kind bigint, keys binary, counts binary")


def _summed(rows: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    of_kind = [(k, c) for which, k, c in zip(*(rows[n].to_pylist() for n in ("kind", "keys", "counts"))) if which == kind]
    keys = np.frombuffer(b"".join(k for k, _ in of_kind), np.uint64)
    counts = np.frombuffer(b"".join(c for _, c in of_kind), "<u4")
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def merge_segments(counts: DataFrame, n_segments: int) -> DataFrame:
    """One row per segment: its sums, its part of the filter, and exact counts of common and of other words."""
    most_bytes, most_common = MOST_FILTER_BYTES // n_segments, MOST_COMMON_WORDS // n_segments

    def merged(rows):
        words, n = _summed(rows, _WORDS)
        pairs, n_pairs = _summed(rows, _PAIRS)
        part = filter_part(np.concatenate((words, pairs)), np.concatenate((n, n_pairs)), most_bytes)
        common = np.ones(len(n), bool)
        if len(n) > most_common:
            common[np.argpartition(-n, most_common)[most_common:]] = False
        packed = {"words": words[common], "n": n[common], "rare_words": words[~common], "rare_n": n[~common]}
        return pa.Table.from_pylist([{
            "segment": rows["segment"][0].as_py(), "n_distinct": len(n), "n_tokens": int(n.sum()),
            "filter": part.tobytes(), **{k: v.tobytes() for k, v in packed.items()},
        }])

    return counts.groupBy("segment").applyInArrow(
        merged, "segment bigint, n_distinct bigint, n_tokens bigint, filter binary, words binary, n binary, "
        "rare_words binary, rare_n binary",
    )


def _filter_parts(model: DataFrame, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's parts as one array, and the bytes of each; a segment without keys has an empty one."""
    found = dict(model.select("segment", "filter").collect())
    parts = [found.get(i, bytes(8)) for i in range(n_segments)]
    return np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts])


def _exact_counts(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The common words' hashes in order and their counts; one word that never occurs for an empty model."""
    rows = model.orderBy("segment").select("words", "n").collect()
    words, n = (np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate((np.uint64, np.int64)))
    return (words, n) if len(words) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))


def score_documents(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents with a model of those for which ``training`` is true.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability with exact
    word counts and add-one smoothing), ``score`` (the filter's model of word pairs)
    and ``filter_error`` (how often the filter takes a missing key for one seen once). Missing texts are empty; repeated rows count and are scored each; with
    nothing to learn from, every token is equally unlikely.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language_model")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), training.alias("training"))
    learned = texts.where("training")
    size = learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_segments = 1 << max(4, (size // SEGMENT_BYTES).bit_length())
    model = write_table(merge_segments(count_tokens(learned, n_segments), n_segments), f"{folder}/model")
    n_tokens, n_distinct, rare = model.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_distinct"), F.lit(0)),
        F.coalesce(F.sum(F.octet_length("rare_words")), F.lit(0)),
    ).first()
    # Bounded by MOST_FILTER_BYTES and MOST_COMMON_WORDS.
    bits, sizes = _filter_parts(model, n_segments)
    words, exact = _exact_counts(model)
    error = filter_error(bits)
    shared = spark.sparkContext.broadcast((bits, sizes, words, exact))
    del bits, words, exact
    all_weight = float(n_tokens + n_distinct + 1)

    def scored(batches):
        bits, sizes, words, exact = shared.value
        known = CountFilter(bits, sizes)
        for chunk in cut_batches(batches, 1, SCORE_BYTES):
            tokens, starts = token_hashes(chunk.column(1).to_pylist())
            lengths = np.diff(starts, append=len(tokens))
            distinct, which = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(words, distinct), len(words) - 1)
            found = words[at] == distinct
            count = np.where(found, exact[at], 0)
            base = np.log10((count + 1) / all_weight)[which]
            near = known.counts(distinct)
            together = known.counts(pair_hashes(tokens))
            before = np.concatenate((known.counts(np.array([END], np.uint64)), near[which[:-1]]))
            alone = ((near + 1) / all_weight)[which]
            follows = np.minimum(1.0, together / np.maximum(before, 1.0))
            chance = np.log10(PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone)
            others = None
            if rare:  # words to look up among the rare ones
                document = np.repeat(np.arange(len(starts)), lengths)
                open_ = ~found[which]
                hashes, cuts = tokens[open_].view(np.int64), np.searchsorted(document[open_], np.arange(len(starts) + 1))
                others = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes))
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.column(0), pa.array(lengths), pa.array(np.add.reduceat((count > 0)[which].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(chance, starts)),
                    others if others is not None else pa.nulls(len(starts), pa.list_(pa.int64())),
                ],
                ["id", "n_tokens", "n_known", "base_score", "score", "others"],
            )

    result = texts.select("id", F.col("text").cast("binary")).mapInArrow(
        scored, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, "
        "score double, others array<bigint>",
    )
    result = write_table(result.withColumn("row", F.monotonically_increasing_id()), f"{folder}/scores")
    shared.destroy()
    if rare:
        result = _with_rare_words(result, model)
    return result.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score", F.lit(error).alias("filter_error"),
    )


def _with_rare_words(scored: DataFrame, model: DataFrame) -> DataFrame:
    """Add what words outside the broadcast counts contribute; they were taken for unseen."""

    def unpacked(batches):
        for batch in batches:
            for words, n in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(words, np.int64)), pa.array(np.frombuffer(n, np.int64))], ["word", "n"]
                )

    counts = model.select("rare_words", "rare_n").mapInArrow(unpacked, "word bigint, n bigint")
    more = (
        scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
        .join(counts, "word").groupBy("row")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_score"))
    )
    return scored.join(more, "row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("more_known", F.lit(0)),
        "base_score": F.col("base_score") + F.coalesce("more_score", F.lit(0.0)),
    })


def held_out(id_: Column) -> Column:
    """Whether a document is kept from training: about one in seven, by the checksum of its id."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from those not held out."""
    docs = read_shared(spark, data_dir, "documents")
    return score_documents(docs, ~held_out(F.col("doc_id"))).withColumn("held_out", held_out(F.col("doc_id")))
