"""Each operator against a plain brute-force version, on odd rows and on an empty table."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from relkit.llm import (
    components, decontamination, fm_index, html_text, language_model, licenses, mixing, quality, sharding, simhash,
    token_files, warc,
)


def plain(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def ordered(rows):
    return sorted(rows, key=repr)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(1, 4, 500), 0)
    phrases = np.array([[0, 0, 1], [0, 1, 2], [1, 1, 1], [3, 2, 1], [2, 2, 3]])
    lengths = np.array([1, 2, 3, 3, 3])
    which, at = fm_index.FmIndex(text, 4).occurrences(phrases, lengths)
    want = [(p, i) for p, (row, n) in enumerate(zip(phrases, lengths)) for i in range(501 - n)
            if (text[i : i + n] == row[3 - n :]).all()]
    assert sorted(zip(which.tolist(), at.tolist())) == want


def test_passages_match_brute_force(spark, docs, no_docs):
    items = spark.createDataFrame(
        [(1, "two three"), (1, "one"), (2, " ".join(f"w{i}" for i in range(50, 75))), (3, None), (None, "été"), (4, "word word word")],
        "item_id bigint, text string",
    )

    def brute(text):
        words, hit, names = plain(text), set(), set()
        for name, item in items.collect():
            phrase = plain(item)
            for i in range(max(1, len(phrase) - 9) if phrase else 0):
                window = phrase[i : i + 10]
                starts = [s for s in range(len(words)) if words[s : s + len(window)] == window]
                hit.update(s + k for s in starts for k in range(len(window)))
                names |= {str(name)} if starts and name is not None else set()
        return len(words), len(hit), sorted(names)

    small = docs.where("doc_id IS NULL OR doc_id != 6")
    want = [(r.doc_id, *brute(r.text)) for r in small.collect()]
    for shard_words in (20, 500_000):
        found = decontamination.find_passages(small, items, shard_words=shard_words)
        assert ordered((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == ordered(want)
    cleaned = decontamination.remove_passages(docs, items)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert decontamination.find_passages(cleaned.where("doc_id = 6"), items).first().n_hit == 0
    assert decontamination.find_passages(no_docs, items).count() == 0
    assert decontamination.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_licences_match_brute_force(spark, docs, no_docs):
    def brute(text):
        words, places, base, labels, score = plain(text), [], set(), set(), 0.0
        for phrase, label in licenses.PHRASES:
            phrase = phrase.split()
            found = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            places += found
            if found:
                base.add(label)
                score = 1.0
        for notice, label in licenses.NOTICES:
            notice = notice.split()
            pairs = list(zip(notice, notice[1:]))
            on = {}
            for p, pair in enumerate(zip(words, words[1:])):
                for q in (q for q, other in enumerate(pairs) if other == pair):
                    on.setdefault(p - q, set()).add(q)
            best = max((len(set().union(*(on.get(d + k, set()) for k in range(licenses.SLACK + 1)))) for d in on), default=0) / len(pairs)
            if best >= licenses.LEAST_COVERAGE:
                labels.add(label)
                score = max(score, best)
        join = lambda x: ",".join(sorted(x))
        return len(words), len(places), min(places, default=None), max(places, default=None), join(base), join(base | labels), score

    bsd, isc = (licenses.NOTICES[i][0].split() for i in (3, 4))
    # Invented documents around real notices: one word more or less, many missing, a phrase repeated, parts far apart.
    texts = [" ".join([*bsd[:8], "extra", *bsd[8:]]), " ".join(["Before.", *isc[:9], *isc[10:]]), " ".join(bsd[::2]), "the license " * 20,
             " ".join([*bsd[:12], *["x"] * 30, *bsd[12:]]), " ".join(bsd * 2), " ".join(licenses.NOTICES[8][0].split() + isc)]
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(100 + i, t) for i, t in enumerate(texts)]
    got = licenses.licence_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert ordered((r.doc_id, *(r[c] for c in columns)) for r in got) == ordered((i, *brute(t)) for i, t in rows)
    assert {r.doc_id: r.labels for r in got if (r.doc_id or 0) >= 100} == {
        100: "bsd", 101: "isc", 102: "", 103: "", 104: "", 105: "bsd", 106: "cc-by-sa,isc"}
    assert licenses.licence_report(no_docs).count() == 0


def test_quality_counts_match_brute_force(docs, no_docs):
    def brute(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    got = quality.quality_report(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert ordered((r.doc_id, *(r[c] for c in columns)) for r in got) == ordered((r.doc_id, *brute(r.text)) for r in docs.collect())
    assert [r.doc_id for r in got if r.kept] == [9]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [9]
    assert quality.keep_good(no_docs).count() == 0


def test_near_copies_form_the_components_of_all_pairs(spark, docs, no_docs):
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 2**63, 40)]
    prints += [p ^ (1 << int(b)) for p in prints for b in rng.integers(0, 64, 6)]
    prints += [p ^ (5 << int(b)) for p in prints[:100] for b in rng.integers(0, 60, 2)]
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint bigint")
    pairs = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    for long_posting in (2000, 3):
        links = simhash.links(simhash.postings(rows, long_posting), 3)
        found = {r.node % 2**64: r.component % 2**64 for r in components.connected_components(links).collect()}
        groups = {}
        for p in prints:
            groups.setdefault(found.get(p, p), set()).add(root[p])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(root.values()))
    grouped = simhash.group_near_copies(docs)
    assert grouped.count() == docs.count()
    assert {r.component_id for r in grouped.where("fingerprint = 0").collect()} == {1}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == grouped.select("component_id").distinct().count()
    assert simhash.keep_one_of_each_group(no_docs).count() == 0


def test_fingerprint_is_the_majority_of_shingle_bits():
    words = b"a b c d b c d".split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(5)]
    assert simhash.fingerprint(words, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint([], 3) == 0 and simhash.fingerprint([b"x"], 3) == xxhash.xxh64_intdigest(b"x", 42)


def test_mix_meets_its_targets(spark, docs, no_docs):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 60)), "abcd"[int(rng.integers(4)) if i % 3 else 0]) for i in range(4000)]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.plan_mix(many).toPandas()
    sizes = plan.groupby("source")["size"].sum()
    level, weight = {}, dict(zip("abcd", (3, 1, 2, 3)))
    while len(level) < 4:  # fill sources up to twice their size, the least roomy first
        free, left = [s for s in "abcd" if s not in level], 1.5 * sizes.sum() - sum(level.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s: 2.0 * sizes[s] for s in free if share[s] > 2 * sizes[s]}
        level |= full or share
    assert np.allclose(plan.groupby("source")["target"].first()[list("abcd")], [level[s] for s in "abcd"])
    for _, of in plan.groupby("source"):
        assert abs((of["size"] * of["copies"]).sum() / of["target"].iloc[0] - 1) < 0.01
    assert plan["copies"].between(0, 2).all() and abs(plan.groupby("source")["target"].first().sum() / plan["size"].sum() - 1.5) < 1e-9
    assert plan.sort_values("doc_id" if "doc_id" in plan else "id").equals(mixing.plan_mix(many).toPandas().sort_values("id"))
    assert mixing.mix_sources(many).count() == plan["copies"].sum()
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_shards_hold_all_rows_and_grow_in_place(docs, no_docs):
    dealt = sharding.write_shards(docs, n_shards=3, bucket_bytes=50)
    assert dealt.columns == [*docs.columns, "shard", "slot"]
    assert ordered(tuple(r)[:-2] for r in dealt.collect()) == ordered(tuple(r) for r in docs.collect())
    slots = {}
    for r in dealt.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ids = docs.sparkSession.range(500)
    moved = ids.select(sharding.shard_of(ids.id, 5, 1).alias("a"), sharding.shard_of(ids.id, 6, 1).alias("b")).where("a != b")
    assert {r.b for r in moved.collect()} == {5}
    assert sharding.write_shards(no_docs).count() == 0


def test_tokens_round_trip(docs, no_docs):
    from tokenizers import Tokenizer

    from relkit.sources.store import new_run_dir

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, folder = Tokenizer.from_file(path), new_run_dir(docs.sparkSession, "tokens_test")
    files = token_files.write_tokens(docs, folder, path, file_ids=100)
    got = token_files.read_tokens(files, folder, "bigint").orderBy("start").collect()
    start, want = 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    assert token_files.write_tokens(no_docs, folder + "/none", path).count() == 0


def mirrored_words():
    """Two different words that hashes built on powers of one number cannot tell apart."""
    signs = [i.bit_count() % 2 for i in range(4096)]
    return tuple("".join("ab"[s ^ flip] for s in signs) for flip in (0, 1))


def test_mirrored_words_keep_their_own_tokens_and_counts(spark):
    from tokenizers import Tokenizer

    one, other = mirrored_words()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    ids, lengths = token_files.CachedEncoder(tokenizer, 2).encode([one, other])
    want = [[*Tokenizer.from_str(tokenizer).encode(t, add_special_tokens=False).ids, 2] for t in (one, other)]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(w) for w in want]
    docs = spark.createDataFrame([(0, f"{one} x"), (1, one), (2, other)], "doc_id int, text string")
    got = language_model.score_documents(docs, docs.doc_id == 0).collect()
    assert {r.doc_id: r.n_known for r in got} == {0: 3, 1: 2, 2: 1}


def test_word_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "alpha beta gamma delta"), (1, "beta gamma"), (2, "beta alpha")], "doc_id int, text string")
    got = {r.doc_id: r for r in language_model.score_documents(docs, docs.doc_id == 0).collect()}
    assert got[1].base_score == got[2].base_score and got[1].score > got[2].score + 0.1
    assert 0 <= got[0].filter_error < 0.05


@pytest.mark.parametrize("text", ["a  b\n\n c's  ", "\x1c x \x85 y", "  ", "été 12,5!? 　 z", "", "\n\na\n \n b\t\tc  d\n\n", "it's  <|endoftext|> x", "a \xa0 b\u180ec"])
def test_pieces_give_the_tokens_of_the_whole_text(text):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    encoder, want = token_files.CachedEncoder(tokenizer, 2), [*Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids, 2]
    for _ in range(2):
        ids, lengths = encoder.encode([text, "", " x\n", text])
        assert lengths[[0, 1, 3]].tolist() == [len(want), 1, len(want)]
        assert ids[: len(want)].tolist() == ids[-len(want) :].tolist() == want


def test_every_page_comes_back_from_the_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    long_page, other = "<p>" + "x" * 200, "é" * 60
    # Invented pages: missing and repeated ids, one id with two contents, repeated rows, missing texts and URLs.
    rows = [(3, "http://b.example/x?q=1", long_page), (1, "http://a.example/", long_page), (2, None, None), (4, "http://a.example/", "short"),
            (5, "", "short"), (None, "http://a.example/", long_page), (None, "http://a.example/", other), (None, None, other),
            (7, "http://c.example/", "one"), (7, "http://c.example/", "two"), (7, "https://c.example/", "two")]
    rows += [(8, "http://d.example/", other)] * 5 + [(9, "http://d.example/", "y" * 100)] * 3
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, key string")

    def expected(rows):
        for page, _, html in rows:
            data = (html or "").encode()
            same = [p for p, _, h in rows if h == html and p is not None]
            revisit = len(data) >= 100 and bool(same) and page != min(same)
            yield page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", min(same) if revisit else None

    pages.write.parquet(f"{tmp_path}/some/pages.parquet")
    assert ordered(map(tuple, warc.archive_job(spark, f"{tmp_path}/some").collect())) == ordered(expected(rows))
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.archive_job(spark, f"{tmp_path}/none").collect() == []


def test_main_text_leaves_out_the_rest():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-menu"><header>Top</header>
    <nav><ul><li>Menu</ul></nav><div id="cookie-notice">We use cookies</div><article><h1>Head&amp;line</h1><p>First <b>bold
    </b>line<p>Second.<form><input>Name</form><div class="ad">Buy</div></article><section class="comments"><p>Nice!</section>
    <footer>End</footer></body></html>"""
    assert html_text.main_text(page) == "Head&line\nFirst bold line\nSecond."
    prose = "A long enough sentence of plain prose, so that it is dense. " * 3
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(12))
    # Invented pages, each with the text that a reader would mark.
    marked = {
        f"<div class='page has-sidebar'><article><p>{prose}</article></div>": [prose],
        f"<form id='all'><div class='search'><article><p>{prose}<ul><li>a<li>b</ul></article></div></form>": [prose, "a", "b"],
        f"<body><p>{prose} See <span class='related'>this</span> word.</p></body>": [f"{prose} See this word."],
        f"<body><ul>{links}</ul><div><h2>Head</h2><p>{prose}<p>{prose}</div><div><ul>{links}</ul></div></body>": ["Head", prose, prose],
        f"<main><div><ul>{links}</ul></div><div><p>{prose}<p>Short.</div></main><div><p>{prose}</div>": [prose, "Short."],
        f"<form><div><p>{prose}<p>{prose}</div></form>": [prose, prose],
        "<form>Name <input></form>": [],
        f"<article><p>{prose}</article><article class='comment'><p>{prose}</article><div class='comments'><p>{prose}</div>": [prose],
    }
    for page, blocks in marked.items():
        assert html_text.main_text(page) == "\n".join(" ".join(b.split()) for b in blocks), page
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_page_table_keeps_every_row(spark, tmp_path):
    rows = [(1, "u", "<p>One &amp; two"), (1, "u", "<p>One &amp; two"), (None, None, None), (2, "v", ""), (3, "w", "<p>" + "été " * 50_000)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id bigint, url string, html string, text string")
    assert html_text.extract_text(pages).columns == ["page_id", "url", "text"]
    pages.write.parquet(f"{tmp_path}/some/pages.parquet")
    want = [(i, u, t, len(t)) for i, u, t in [(1, "u", "One & two")] * 2 + [(None, None, ""), (2, "v", ""), (3, "w", " ".join(["été"] * 50_000))]]
    assert ordered(map(tuple, html_text.page_text_job(spark, f"{tmp_path}/some").collect())) == ordered(want)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_scores_use_exact_word_counts(docs, no_docs, monkeypatch):
    for common in (4_000_000, 16):
        monkeypatch.setattr(language_model, "MOST_COMMON_WORDS", common)
        training = ~language_model.held_out(docs.doc_id)
        got = language_model.score_documents(docs, training).collect()
        texts = [(r.doc_id, [*(r.text or "").encode().lower().split(), None]) for r in docs.collect()]
        count = Counter(w for i, t in texts if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
        total, distinct = sum(count.values()), len(count)
        want = [(i, len(t), sum(count[w] > 0 for w in t), total,
                 round(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in t), 3)) for i, t in texts]
        assert ordered((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == ordered(want)
        assert all(r.score < 0 for r in got)
    assert language_model.score_documents(no_docs, language_model.held_out(no_docs.doc_id)).count() == 0
