"""Source comparison against direct sums over all words, on odd rows and an empty table."""

import re
from collections import Counter

import numpy as np
import pytest

from relkit.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, rank string"


def expected(rows, min_docs, top):
    texts = [(r[2] or "", r[3] or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r[1] or "")) for r in rows]
    texts = [(lang, source, ["".join(c.lower() if c.isascii() else c for c in w) for w in words]) for lang, source, words in texts]
    out = []
    for lang in {t[0] for t in texts}:
        mine = [t for t in texts if t[0] == lang]
        with_term = Counter(w for _, _, words in mine for w in set(words))
        kept = sorted((w for w, n in with_term.items() if n >= min_docs), key=str.encode)
        sources = sorted({t[1] for t in mine})

        def shares(of):
            count = Counter(w for _, s, words in mine if s in of for w in words)
            total = sum(count[w] for w in kept)
            return count, {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        whole = shares(sources)[1]
        each = {s: shares([s]) for s in sources}
        for s in sources:
            count, p = each[s]
            pairs = [(-sum(abs(p[w] - each[o][1][w]) for w in kept), o.encode(), o) for o in sources if o != s]
            terms = [(whole[w] - p[w], w.encode(), w) for w in kept if count[w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bits", [1, 3, 12])
def test_distances_and_words_match_direct_sums(spark, block_bits, monkeypatch):
    monkeypatch.setattr(divergence, "MOST_HELD", 40)
    rng = np.random.default_rng(3)
    words = ["the", "The", "été", "É", "of", "x1y", "a-b", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(rng.choice(words[i % 5 :], int(rng.integers(0, 30)))), ["en", "de", None][i % 3], f"s{i * i % 4}", "x")
            for i in range(150)]
    # Invented odd rows: missing values, a language without a kept word, repeated rows and a long text.
    rows += [(None, None, None, None, "x"), (1, "", "", "s1", "x"), (2, "rare", "xx", "a", "x"), (3, None, "xx", "b", "x"),
             (3, None, "xx", "b", "x"), (4, "of the " * 30_000, "en", "long", "x"), (5, "lone", "yy", "only", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = divergence.compare_sources(docs, min_docs=5, top_terms=4, block_bits=block_bits)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 4)


def test_no_documents(spark):
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []
