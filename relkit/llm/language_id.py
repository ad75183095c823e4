"""Which language a text is in, by cross-parsing it with labelled text.

For every language a suffix automaton is built over a bounded sample of its labelled
texts. A new text is cut into phrases: each is the longest piece that occurs in the
sample. The text's language is the one that needs the fewest phrases for a letter.

The automata are completed into one table: a missing step ends the phrase and starts
the next one at the same letter. Parsing is then one table look-up per byte, done for
many pieces of text and all languages side by side.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relkit.llm.words import cut_batches, fresh_name
from relkit.sources.tables import read_shared

#: Bytes of sample text, shared equally by all languages. The automata's table has at most
#: 2 states for each, so its size is bounded whatever the corpus.
SAMPLE_BYTES = 160_000
#: Characters taken from one labelled text, and the characters that are counted on from each.
EXCERPT_CHARS, USUAL_CHARS = 1000, 100
#: Texts are parsed in pieces of this many bytes.
PIECE_BYTES = 512
UNKNOWN = "und"

ASCII_LETTERS = re.compile(rb"[a-z]")
#: Byte translation of lower-cased text: ASCII characters other than letters to a space.
WORD_TABLE = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def letters_only(text: str | None) -> bytes:
    """The text's words in lower case, one space apart; empty if it has no letter."""
    words = b" ".join((text or "").lower().encode().translate(WORD_TABLE).split())
    if ASCII_LETTERS.search(words) or any(map(str.isalpha, text or "")):
        return words
    return b""


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Steps of the smallest automaton that accepts every piece of ``text``; state 0 is its start."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


class PhraseCounter:
    """Counts the phrases that texts need in each language."""

    def __init__(self, langs: list[str], symbol: np.ndarray, start: np.ndarray, table: np.ndarray):
        self.langs, self.symbol, self.start, self.table = langs, symbol, start, table

    @classmethod
    def learned(cls, samples: dict[str, bytes]) -> PhraseCounter:
        """Build the automata of all languages and join them in one table."""
        seen = sorted(set(b"".join(samples.values())))
        symbol = np.zeros(256, np.int32)  # symbol 0: in no sample
        symbol[seen] = np.arange(1, len(seen) + 1)
        width = len(seen) + 1
        tables, start, base = [np.zeros((0, width), np.int32)], [], 0
        for lang in sorted(samples):
            steps = suffix_automaton(samples[lang])
            at = [(s, c, t) for s, row in enumerate(steps) for c, t in row.items()]
            state, byte, target = np.array(at, np.int64).reshape(-1, 3).T
            # An entry is the next state's row, doubled, plus 1 where a phrase begins.
            table = np.full((len(steps), width), base * width * 2 + 1, np.int64)
            first = state == 0
            table[:, symbol[byte[first]]] = ((base + target[first]) * width * 2) + 1
            table[state[~first], symbol[byte[~first]]] = (base + target[~first]) * width * 2
            tables.append(table.astype(np.int32))
            start.append(base * width)
            base += len(steps)
        return cls(sorted(samples), symbol, np.array(start, np.int32), np.concatenate(tables).ravel())

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Phrases of every text (rows) in every language (columns)."""
        data = self.symbol[np.frombuffer(b"".join(texts), np.uint8)]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        pieces = -(-sizes // PIECE_BYTES)
        text = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = (np.cumsum(sizes) - sizes)[text] + nth * PIECE_BYTES
        length = np.minimum(sizes[text] - nth * PIECE_BYTES, PIECE_BYTES)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        state = np.repeat(self.start[:, None], len(text), axis=1)
        phrases = np.zeros(state.shape, np.int32)
        going_on = np.searchsorted(-length, -np.arange(PIECE_BYTES), side="left")  # pieces longer than each place
        for place, n in enumerate(going_on.tolist()):
            if not n:
                break
            step = self.table[state[:, :n] + data[begin[:n] + place]]
            phrases[:, :n] += step & 1
            state[:, :n] = step >> 1
        total = np.zeros((len(texts), len(self.langs)), np.int64)
        np.add.at(total, text, phrases.T)
        return total


def sample_texts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_bytes: int = SAMPLE_BYTES
                 ) -> dict[str, bytes]:
    """Up to ``sample_bytes`` of text over all languages, from different texts chosen by their hashes."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    langs = labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).collect()
    if not langs:
        return {}
    share = max(1, sample_bytes // len(langs))
    wanted = -(-share // USUAL_CHARS)
    # Only keys in the lowest part of the hashes' range are ranked, a few times as many as wanted.
    known = docs.sparkSession.createDataFrame(langs, "lang string, texts bigint")
    low = F.shiftrightunsigned("key", 11) / F.lit(2.0**53) <= F.lit(4.0 * wanted) / F.col("texts")
    keys = labelled.select("lang", "key").join(F.broadcast(known), "lang").where(low).select("lang", "key").distinct()
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.shiftrightunsigned("key", 11), "key"))
    chosen = keys.withColumn("nth", nth).where(F.col("nth") <= wanted)
    spare = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0))
    begin = (F.pmod("key", spare + 1) + 1).cast("int")
    excerpts = labelled.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "key").agg(
        F.min(F.substring("text", begin, F.lit(EXCERPT_CHARS))).alias("text"))
    found: dict[str, list[bytes]] = {}
    for row in excerpts.orderBy("lang", "key").toLocalIterator():
        found.setdefault(row.lang, []).append(letters_only(row.text))
    samples = {lang: b" ".join(filter(None, texts))[:share] for lang, texts in found.items()}
    return {lang: text for lang, text in samples.items() if text}


def predict_languages(docs: DataFrame, training: Column, *, lang_col: str = "lang", text_col: str = "text",
                      sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: by how much the next language needs more phrases).

    Learns from the rows where ``training`` holds and text and language are given. Texts
    that are missing or have no letter are ``und`` with score 0, as are all if there is
    nothing to learn from. Ties go to the language that comes first by code point. Repeated
    texts are learned from once and predicted alike; very long texts are read whole. New
    columns get longer names where ``docs`` has theirs.
    """
    counter = PhraseCounter.learned(sample_texts(docs.where(training), lang_col, text_col, sample_bytes))
    shared = docs.sparkSession.sparkContext.broadcast((counter.langs, counter.symbol, counter.start, counter.table))
    del counter
    at = docs.columns.index(text_col)
    names = []
    for wanted in ("lang_pred", "score"):
        names.append(fresh_name([*docs.columns, *names], wanted))

    def predicted(batches):
        counter = PhraseCounter(*shared.value)
        for batch in cut_batches(batches, at, 4_000_000):
            texts = [letters_only(t) for t in batch.column(at).to_pylist()]
            langs, scores = [None] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t] if counter.langs else []
            if known:
                phrases = counter.count([b" %b " % texts[i] for i in known])  # words have both ends
                best = phrases.argmin(axis=1)
                for i, lang in zip(known, best.tolist()):
                    langs[i] = counter.langs[lang]
                if len(counter.langs) > 1:
                    two = np.partition(phrases, 1, axis=1)[:, :2]
                    scores[known] = 1 - two[:, 0] / two[:, 1]
                else:
                    scores[known] = 1.0
            columns = [pa.array([lang or UNKNOWN for lang in langs], pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    schema = StructType(list(docs.schema))
    for name, kind in zip(names, ("string", "double")):
        schema = schema.add(name, kind)
    return docs.mapInArrow(predicted, schema)


def predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them."""
    docs = read_shared(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), "lang", "text")
    found = predict_languages(rows, ~F.col("held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
