"""Phrase counts against longest matches searched directly; held-out accuracy; odd rows."""

import os

import numpy as np

from relkit.llm import language_id


def longest_match_phrases(text, sample):
    """Phrases of ``text``, parsed in pieces like the counter does."""
    n = 0
    for cut in range(0, len(text), language_id.PIECE_BYTES):
        piece, at = text[cut : cut + language_id.PIECE_BYTES], 0
        while at < len(piece):
            size = 1
            while at + size < len(piece) and piece[at : at + size + 1] in sample:
                size += 1
            at, n = at + size, n + 1
    return n


def test_phrases_are_longest_matches(monkeypatch):
    monkeypatch.setattr(language_id, "PIECE_BYTES", 50)
    rng = np.random.default_rng(4)
    samples = {lang: bytes(rng.choice(list(letters), 400).astype(np.uint8)) for lang, letters in
               (("a", b"abc "), ("b", b"abcd"), ("c", b"x"))}
    texts = [bytes(rng.choice(list(b"abcdexy "), int(n)).astype(np.uint8)) for n in rng.integers(1, 300, 60)]
    got = language_id.PhraseCounter.learned(samples).count(texts)
    assert got.tolist() == [[longest_match_phrases(t, samples[lang]) for lang in "abc"] for t in texts]


def test_letters_only():
    assert language_id.letters_only("  Ünder 12, THE-sea!") == "ünder the sea".encode()
    assert language_id.letters_only("12 … — !") == language_id.letters_only(None) == language_id.letters_only("") == b""


def test_held_out_documents_are_recognised(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    got = language_id.predictions_job(spark, data).where("held_out").join(truth, "doc_id").collect()
    assert len(got) > 200 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == r.lang for r in got) / len(got) > 0.97


def test_odd_rows(spark):
    # Invented rows: missing texts and labels, no letters, repeated rows, a long text, columns with the result's names.
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "der hund und die katze", "de", None), (None, "the dog", None, 1.0),
            (3, None, "en", 1.0), (4, "", "en", 1.0), (5, "12 —", "fr", 1.0), (6, "katze und hund " * 20_000, None, 1.0),
            (6, "katze und hund " * 20_000, None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score double")
    got = language_id.predict_languages(docs, docs.doc_id < 6)
    assert got.columns == [*docs.columns, "lang_pred", "score_"]
    assert sorted((r.doc_id or 0, r.lang_pred, r.score) for r in got.collect()) == [
        (0, "en", 1.0), (1, "en", 0.5), (2, "de", None), (3, "und", 1.0), (4, "und", 1.0), (5, "und", 1.0), (6, "de", 1.0), (6, "de", 1.0)]
    nothing = language_id.predict_languages(docs, docs.doc_id == 6)
    assert {(r.lang_pred, r.score_) for r in nothing.collect()} == {("und", 0.0)}
    assert language_id.predict_languages(docs.limit(0), docs.doc_id > 0).count() == 0
