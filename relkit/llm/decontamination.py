"""Finding and removing benchmark passages in training documents.

The benchmark's texts become phrases: every run of ``window`` consecutive words,
or the whole text if it is shorter. They are written to the shared folder in blocks
that are ready for use. Each task cuts its documents into shards of bounded size,
builds one full-text index over all words of a shard (`relkit.llm.fm_index`) and
searches all phrases in it, block by block. Documents are never shuffled, and a task
holds one shard and one block of phrases at a time, however large either table is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.fm_index import FmIndex
from relkit.llm.shared_files import locate
from relkit.llm.words import PLAIN_TABLE, cut_batches, plain_words
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

WINDOW = 10
SHARD_WORDS = 500_000
BLOCK_BYTES = 4 << 20
#: Symbols of a shard's index: its end, and the gap after each text. Words follow.
END, GAP, FIRST_WORD = range(3)

REPORT = (
    "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: int, end: int>>"
)


BLOCK = "vocabulary array<binary>, lengths binary, phrases binary, owners array<array<string>>"


class PhraseBlock:
    """Phrases of some benchmark texts, as rows of numbers of the words in ``vocabulary``, and the items that have each."""

    def __init__(self, vocabulary: list[bytes], lengths: np.ndarray, phrases: np.ndarray, owners: list[list[str | None]]):
        self.vocabulary, self.lengths, self.phrases, self.owners = vocabulary, lengths, phrases, owners

    @classmethod
    def of(cls, items: Iterable[tuple[str | None, bytes | None]], window: int) -> PhraseBlock:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            codes = [vocabulary.setdefault(w, len(vocabulary)) for w in plain_words(text)]
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                owners.setdefault(tuple(codes[i : i + window]), set()).add(item)
        phrases = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(phrases, owners):
            row[window - len(phrase) :] = phrase
        return cls(list(vocabulary), np.array([len(p) for p in owners], np.int64), phrases, [list(o) for o in owners.values()])

    def in_shard(self, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases whose words all stand in a shard: which, their symbols there, and their lengths."""
        code = np.array([numbers.get(w, -1) for w in self.vocabulary], np.int64)
        used = np.arange(self.phrases.shape[1]) >= self.phrases.shape[1] - self.lengths[:, None]
        symbols = np.where(used, code[self.phrases], 0)
        which = np.flatnonzero((symbols >= 0).all(axis=1))
        return which, symbols[which], self.lengths[which]


def phrase_blocks(folder: str, window: int) -> Iterator[PhraseBlock]:
    """The written phrases, one file and so one block at a time."""
    system, path = locate(folder)
    for part in pads.dataset(path, filesystem=system, format="parquet").get_fragments():
        for row in part.to_table().to_pylist():
            lengths, phrases = (np.frombuffer(row[c], np.int64) for c in ("lengths", "phrases"))
            yield PhraseBlock(row["vocabulary"], lengths, phrases.reshape(-1, window), row["owners"])


def scan_shard(texts: list[bytes | None], blocks: Iterable[PhraseBlock]) -> list[tuple[int, int, list, list]]:
    """Words, hit words, item names and merged word spans [start, end) of each text."""
    words = [plain_words(t) for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))  # a gap after each text
    numbers: dict[bytes, int] = {}
    number = numbers.setdefault
    codes = np.full(starts[-1] + 1, GAP, np.int64)
    codes[-1] = END
    for start, text in zip(starts.tolist(), words):
        codes[start : start + len(text)] = [number(w, len(numbers) + FIRST_WORD) for w in text]
    index = FmIndex(codes, len(numbers) + FIRST_WORD)
    change = np.zeros(starts[-1] + 1, np.int32)
    found: dict[int, set] = {}
    for block in blocks:
        which, symbols, lengths = block.in_shard(numbers)
        if not len(which):
            continue
        phrase, at = index.occurrences(symbols, lengths)
        np.add.at(change, at, 1)
        np.add.at(change, at + lengths[phrase], -1)
        text = np.searchsorted(starts, at, "right") - 1
        for pair in np.unique(text * len(block.owners) + which[phrase]).tolist():
            found.setdefault(pair // len(block.owners), set()).update(block.owners[pair % len(block.owners)])
    hit = np.cumsum(change) > 0
    out = []
    for i, text in enumerate(words):
        if i not in found:
            out.append((len(text), 0, [], []))
            continue
        edge = np.flatnonzero(np.diff(hit[starts[i] : starts[i + 1]].astype(np.int8), prepend=0, append=0))
        spans = edge.reshape(-1, 2)
        items = sorted(x for x in found[i] if x is not None)
        out.append((len(text), int((spans[:, 1] - spans[:, 0]).sum()), items, spans.tolist()))
    return out


def cut_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"\S+", text.translate(PLAIN_TABLE))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _written_phrases(items: DataFrame, item_col: str, item_text_col: str, window: int) -> str:
    """Write the benchmark's phrases in blocks to the shared folder; returns the folder."""
    texts = items.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")
    )
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    folder = new_run_dir(items.sparkSession, "benchmark_phrases")

    def built(batches):
        rows = [pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))]
        if rows:
            block = PhraseBlock.of(rows, window)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.vocabulary], pa.list_(pa.binary())), pa.array([block.lengths.tobytes()]),
                 pa.array([block.phrases.tobytes()]), pa.array([block.owners], pa.list_(pa.list_(pa.string())))],
                ["vocabulary", "lengths", "phrases", "owners"],
            )

    write_table(texts.repartition(size // BLOCK_BYTES + 1).mapInArrow(built, BLOCK), folder)
    return folder


def _scanner(folder: str, column: int, window: int, shard_words: int):
    """Function over Arrow batches that yields each shard with what was found in its texts."""

    def scan(batches):
        only: list[PhraseBlock] | None = None
        for shard in cut_batches(batches, column, 6 * shard_words):  # about six bytes a word
            if only is None:  # one block stays in memory; several are read again for each shard
                blocks = phrase_blocks(folder, window)
                first, second = next(blocks, None), next(blocks, None)
                only = [b for b in (first,) if b] if second is None else []
                several = second is not None
            yield shard, scan_shard(
                shard.column(column).to_pylist(), phrase_blocks(folder, window) if several else only
            )

    return scan


def find_passages(
    docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """One row per document: its words, the words inside benchmark passages, the items and the merged spans.

    Returns ``id_col``, ``n_words``, ``n_hit``, ``items`` (sorted names) and
    ``spans`` (word positions, end exclusive). A missing or empty text has no
    words; repeated rows are reported each; an item without a name marks words
    but is not listed; empty tables give no rows or no hits. Other columns of
    either table are ignored.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    scan = _scanner(_written_phrases(items, item_col, item_text_col, window), 1, window, shard_words)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def report(batches):
        for shard, found in scan(batches):
            n_words, n_hit, names, spans = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [
                    shard.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span),
                ],
                ["id", "n_words", "n_hit", "items", "spans"],
            )

    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(report, f"id {id_type}, {REPORT}").withColumnRenamed("id", id_col)


def remove_passages(
    docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """The same documents and columns, with every benchmark passage cut out of the text.

    Every row stays, also one whose text becomes empty; a missing text stays missing.
    """
    column = docs.columns.index(text_col)
    scan = _scanner(_written_phrases(items, item_col, item_text_col, window), column, window, shard_words)

    def clean(batches):
        for shard, found in scan(batches):
            if any(spans for *_, spans in found):
                texts = shard.column(column)
                cut = [cut_spans(t, f[3]) if f[3] else t for t, f in zip(texts.to_pylist(), found)]
                shard = shard.set_column(column, shard.schema.field(column), pa.array(cut, texts.type))
            yield shard

    binary = docs.withColumn(text_col, F.col(text_col).cast("binary"))
    return binary.mapInArrow(clean, binary.schema).withColumn(text_col, F.col(text_col).cast("string"))


def passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = find_passages(read_shared(spark, data_dir, "documents"), read_shared(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
