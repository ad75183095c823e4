"""How texts are cut into words.

Two notions are used. A *plain* word is a run of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased; a *spaced* word is whatever stands
between ASCII white space. Both exist as Spark columns and as functions over
UTF-8 bytes for Python tasks, and both forms give the same words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Whether each byte is ASCII white space.
WHITE = np.isin(np.arange(256), list(string.whitespace.encode()))


def _plain_table() -> bytes:
    """Byte translation: A-Z to lower case, every byte outside a plain word to a space."""
    kept = set((string.digits + string.ascii_lowercase).encode()) | set(range(128, 256))
    return bytes(c if c in kept else 32 for c in bytes(range(256)).lower())


PLAIN_TABLE = _plain_table()


def plain_words(text: bytes | None) -> list[bytes]:
    """Plain words of a UTF-8 text; a missing text has none."""
    return text.translate(PLAIN_TABLE).split() if text else []


def lower_spaced_words(text: bytes | None) -> list[bytes]:
    """Spaced words of a UTF-8 text with A-Z lower-cased; a missing text has none."""
    return text.lower().split() if text else []


def spaced_word_array(text: Column) -> Column:
    """Array of the spaced words of ``text``; empty for a missing text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD), F.lit(0))


def plain_word_array(text: Column) -> Column:
    """Array of the plain words of ``text``; empty for a missing text."""
    ascii_ = bytes(range(128))
    spaced = F.translate(F.coalesce(text, F.lit("")), ascii_.decode(), ascii_.translate(PLAIN_TABLE).decode())
    return F.regexp_extract_all(spaced, F.lit("[^ ]+"), F.lit(0))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fresh_name(columns: list[str], wanted: str) -> str:
    """``wanted``, lengthened until no column has that name in any letter case."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def cut_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts in ``column`` of each piece take about ``most_bytes`` or are one text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans of bytes from ``starts`` to ``ends``.

    A span is taken in eight bytes at a time and mixed in between, so no pattern of
    letters gives two spans one hash.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from every place on
    kept = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
    sizes, at = ends - starts, 0
    hashes, going_on = mixed(sizes.astype(np.uint64)), np.arange(len(starts))
    while len(going_on):
        left = sizes[going_on] - at
        some = eight[starts[going_on] + at] & kept[np.clip(left, 0, 8)]
        hashes[going_on] = mixed(hashes[going_on] * np.uint64(0x9E3779B97F4A7C15) + some)
        at, going_on = at + 8, going_on[left > 8]
    return hashes
