"""Tokenised documents in compressed files that decode in parallel.

Token ids are coded by a range asymmetric numeral system (rANS). Each file has one
frequency table, shared by its blocks. A block's ids are dealt out to many lanes,
each with a coder state of its own, whose output words are interleaved; NumPy steps
all lanes at once. The file's directory has a checkpoint for every block (its
place, its lanes' states and a checksum), so that blocks decode independently.

Documents are sorted by id and each task writes its range in files of bounded
size. Nothing but one file's ids is ever held in memory.
"""

from __future__ import annotations

import io
import os
import re
import string
import sys
import zlib
from collections.abc import Iterator
from itertools import chain, compress
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.shared_files import new_file, open_file
from relkit.llm.words import WHITE, cut_batches, span_hashes
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

END_ID = 2
FILE_IDS = 4 << 20
BLOCK_IDS = 1 << 20
LANES = 2048
#: Files that one task decodes.
FILES_A_TASK = 8
#: The frequencies of a table sum to this power of two.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

#: White space beyond ASCII; texts with it are not cut into pieces.
_OTHER_WHITE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
#: Marks that end a word's token; an apostrophe can begin one together with letters.
_MARKS = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to sum to ``2 ** SCALE_BITS``, with at least 1 for every id that occurs."""
    total = 1 << SCALE_BITS
    scaled = np.where(counts > 0, np.maximum(1, counts * total // max(1, counts.sum())), 0)
    for at in np.argsort(-scaled):
        short = total - scaled.sum()
        scaled[at] += max(short, 1 - scaled[at])
        if scaled.sum() == total:
            break
    return scaled


class Coder:
    """Encodes and decodes blocks of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lane states to start decoding from, and the 32-bit words to read."""
        states, words = np.full(LANES, _LOW), []
        scale, spread = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            row = ids[at : at + LANES]
            frequency, x = self.frequency[row], states[: len(row)]
            full = x >= frequency << spread
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            whole = x // frequency
            states[: len(row)] = (whole << scale) + (x - whole * frequency) + self.start[row]
        return states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, n: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The ``n`` ids of a block."""
        ids, states, read = np.empty(n, np.uint32), states.copy(), 0
        scale, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        for at in range(0, n, LANES):
            x = states[: min(LANES, n - at)]
            slot = x & mask
            row = self.symbol[slot]
            ids[at : at + LANES] = row
            x = self.frequency[row] * (x >> scale) + slot - self.start[row]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[read : read + len(low)]
            read += len(low)
            states[: len(x)] = x
        return ids


def write_token_file(folder: str, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> str:
    """Write documents to a new file: blocks, the frequency table, documents and checkpoints, and their lengths."""
    name, out = new_file(folder, ".tokens")
    frequencies = scaled_frequencies(np.bincount(ids))
    coder, checkpoints = Coder(frequencies), []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS]
        states, words = coder.encode(block)
        checkpoints.append({
            "start": out.tell(), "n_words": len(words), "n_ids": len(block), "states": states.tobytes(),
            "checksum": zlib.crc32(block.astype("<u4")),
        })
        out.write(words.astype("<u4").tobytes())
    parts = [
        zlib.compress(frequencies.astype("<u4").tobytes()),
        *(_table_bytes(t) for t in (
            pa.table({"doc_id": doc_ids, "n_tokens": lengths}), pa.Table.from_pylist(checkpoints)
        )),
    ]
    out.write(b"".join(parts) + np.array([len(p) for p in parts], "<u8").tobytes())
    out.close()
    return name


def _table_bytes(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


class TokenFile:
    """A written file: its documents (``doc_id``, ``n_tokens``) and its blocks."""

    def __init__(self, folder: str, name: str):
        self.file, self.name = open_file(folder, name), name
        end = self.file.size() - 24
        lengths = np.frombuffer(self.file.read_at(24, end), "<u8").astype(int).tolist()
        parts = []
        for length in reversed(lengths):
            end -= length
            parts.append(self.file.read_at(length, end))
        self.checkpoints = pa.ipc.open_stream(parts[0]).read_all().to_pylist()
        self.documents = pa.ipc.open_stream(parts[1]).read_all()
        self.coder = Coder(np.frombuffer(zlib.decompress(parts[2]), "<u4").astype(np.int64))

    def block(self, number: int) -> np.ndarray:
        """The ids of one block, decoded without the others."""
        at = self.checkpoints[number]
        words = np.frombuffer(self.file.read_at(4 * at["n_words"], at["start"]), "<u4")
        ids = self.coder.decode(at["n_ids"], np.frombuffer(at["states"], np.uint64), words)
        if zlib.crc32(ids.astype("<u4")) != at["checksum"]:
            raise ValueError(f"damaged block {number} of {self.name}")
        return ids


def piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin that no token crosses, as a mask over the bytes of all texts.

    A word takes one space before it along. Other white space before a word is a piece
    up to its last character, which is another; at a text's end it is one piece. A
    punctuation mark after a letter begins a piece, so that words are known with and without it.
    """
    white, begins = WHITE[data], np.zeros(len(data), bool)
    begins[1:] = white[1:] != white[:-1]
    words = np.flatnonzero(begins & ~white)
    begins[1:] |= _LETTERS[data[:-1]] & _MARKS[data[1:]]
    begins[text_starts] = True
    words = words[~np.isin(words, text_starts)]
    begins[words - 1] = True
    begins[words[data[words - 1] == ord(" ")]] = False
    return begins


class CachedEncoder:
    """Encodes texts with a byte-level tokenizer, each different piece of text only once.

    Pieces are known by their 64-bit hashes.
    """

    def __init__(self, tokenizer_json: str, end_id: int, most_pieces: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id, self.most_pieces = Tokenizer.from_str(tokenizer_json), end_id, most_pieces
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """Start anew with the end of a text as the only piece, number 0."""
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.counts = np.array([self.end_id], np.uint32), np.ones(1, np.int64)

    def is_whole(self, text: str) -> bool:
        """Whether the text must be encoded in one piece."""
        return any(t in text for t in self.added) or not text.isascii() and bool(_OTHER_WHITE.search(text))

    def encode_pieces(self, pieces: list[bytes], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each has.

        All but those marked ``alone`` are encoded together, with line ends between them.
        """
        lines = b"\n".join([*compress(pieces, ~alone), b""]).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == self.line_end[0])
        others = [e.ids for e in self.tokenizer.encode_batch_fast(
            [p.decode() for p in compress(pieces, alone)], add_special_tokens=False)]
        counts = np.empty(len(pieces), np.int64)
        counts[~alone], counts[alone] = np.diff(ends, prepend=-1) - 1, [len(o) for o in others]
        result = np.empty(counts.sum(), np.uint32)
        of_words = np.repeat(~alone, counts)
        result[of_words], result[~of_words] = np.delete(ids, ends), list(chain.from_iterable(others))
        return result, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each with the end id, and how many each text has.

        The ids are the same as the tokenizer gives for each whole text.
        """
        coded = [t.encode() for t in texts]
        text_ends = np.cumsum([len(c) for c in coded])
        joined = b"".join(coded)
        data = np.frombuffer(joined, np.uint8)
        text_starts = np.append(0, text_ends[:-1])
        begins = piece_starts(data, text_starts[text_starts < text_ends])
        whole = np.array([self.is_whole(t) for t in texts], bool)
        for start, end in zip(text_starts[whole], text_ends[whole]):
            begins[start + 1 : end] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        distinct, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most_pieces:
            self.forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            begin, end = starts[first[new]], np.append(starts[1:], len(data))[first[new]]
            alone = WHITE[data[end - 1]] | np.isin(begin, text_starts[whole])
            ids, counts = self.encode_pieces([joined[a:b] for a, b in zip(begin.tolist(), end.tolist())], alone)
            hashes = np.append(self.hashes, distinct[new])
            order = np.argsort(hashes, kind="stable")
            self.hashes = hashes[order]
            self.numbers = np.append(self.numbers, len(self.counts) + np.arange(len(counts)))[order]
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        numbers = self.numbers[np.searchsorted(self.hashes, distinct)][which]
        text_ends = np.searchsorted(starts, text_ends)
        numbers = np.insert(numbers, text_ends, 0)
        counts = self.counts[numbers]
        before, places = np.append(0, np.cumsum(counts)), np.cumsum(self.counts) - self.counts
        ids = self.ids[np.repeat(places[numbers] - before[:-1], counts) + np.arange(before[-1])]
        return ids, np.diff(before[text_ends + np.arange(1, len(texts) + 1)], prepend=0)


def shared_encoder(tokenizer_json: str, end_id: int) -> CachedEncoder:
    """The encoder of this Python process, which keeps its pieces from task to task.

    It is held by a module made on the spot: functions shipped with a job are new in every task.
    """
    held = vars(sys.modules.setdefault("relkit_task_values", ModuleType("relkit_task_values")))
    wanted = (tokenizer_json, end_id)
    if held.get("encoder_of") != wanted:
        held["encoder"], held["encoder_of"] = CachedEncoder(tokenizer_json, end_id), wanted
    return held["encoder"]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, file_ids: int = FILE_IDS,
) -> DataFrame:
    """Tokenise all documents and write them in ascending id order; returns one row per file.

    ``part`` and ``number`` order the files, ``n_tokens`` counts their ids. Each
    document ends with ``end_id``, also one with a missing or empty text; rows
    without an id come first, repeated rows are all written. An empty table writes
    no file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def written(batches: Iterator[pa.RecordBatch]):
        encoder, number, held = shared_encoder(tokenizer_json, end_id), 0, []
        part = TaskContext.get().partitionId()

        def end_file():
            names, lengths, ids = zip(*held)
            name = write_token_file(folder, pa.concat_arrays(names), np.concatenate(lengths), np.concatenate(ids))
            n_tokens = sum(map(len, ids))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": name, "n_tokens": n_tokens}])

        for some in cut_batches(batches, 1, 2 << 20):
            ids, lengths = encoder.encode(some.column(1).to_pylist())
            if held and sum(len(h[2]) for h in held) + len(ids) > file_ids:
                yield end_file()
                held, number = [], number + 1
            held.append((some.column(0), lengths, ids))
        if held:
            yield end_file()

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = ordered.mapInArrow(written, "part bigint, number bigint, file string, n_tokens bigint")
    return write_table(files, f"{folder}/files")


def read_tokens(files: DataFrame, folder: str, id_type: str) -> DataFrame:
    """Decode all files: each document's id, the ids before it, their number and their CRC-32."""
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))

    def read(batches):
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(folder, name)
                lengths = file.documents["n_tokens"].to_numpy()
                ends = np.cumsum(lengths)
                sums, at, document = np.zeros(len(ends), np.int64), 0, 0
                for number in range(len(file.checkpoints)):
                    ids = file.block(number).astype("<u4")
                    data, start = memoryview(ids).cast("B"), at
                    while at < start + len(ids):
                        stop = min(int(ends[document]), start + len(ids))
                        sums[document] = zlib.crc32(data[4 * (at - start) : 4 * (stop - start)], int(sums[document]))
                        document += stop == ends[document]
                        at = stop
                yield from pa.table({
                    "id": file.documents["doc_id"], "start": before + ends - lengths, "n_tokens": lengths, "ids_crc32": sums,
                }).to_batches()

    n_tasks = -(-files.count() // FILES_A_TASK) or 1
    return placed.repartition(n_tasks).mapInArrow(read, f"id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokens_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back.

    ``tokenizer_dir`` holds the tokenizer's files; by default the environment
    variable TOKENIZER_DIR names it.
    """
    docs = read_shared(spark, data_dir, "documents")
    folder = new_run_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_tokens(docs, folder, tokenizer)
    return read_tokens(files, folder, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("id", "doc_id")
