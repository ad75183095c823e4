"""Every column that the jobs return, against plain calculations over odd stored rows."""

import hashlib
import re
import zlib

import pytest
import xxhash

from relkit.llm import decontamination, language_model, mixing, quality, sharding, simhash

#: Invented benchmark items; item 2 is given twice, once in other letters' case.
ITEMS = [("2", "two three FOUR"), ("2", "Two Three"), ("10", "four five"), ("3", "not there"), ("4", None)]


@pytest.fixture(scope="module")
def stored(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ordered(rows):
    return sorted(rows, key=repr)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_passages_name_their_items(spark, docs, stored):
    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        hit, items = set(), set()
        for item, phrase in ITEMS:
            phrase = lowered(phrase).split()
            for at in range(len(words)):
                if phrase and words[at : at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    items.add(item)
        return len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)

    got = decontamination.passages_job(spark, stored).drop("spans")
    assert ordered(map(tuple, got.collect())) == ordered((r.doc_id, *expected(r.text)) for r in docs.collect())


def test_shards_keep_texts_and_grow_only_into_the_new_one(spark, docs, stored):
    got = sharding.shards_job(spark, stored).collect()
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    assert ordered((r.doc_id, r.size, r.text_crc32, r.law) for r in got) == ordered(
        (i, len(t) + 16, zlib.crc32(t), "key") for i, t in texts)
    assert all(0 <= r.shard < 40 and r.grown_shard in (r.shard, 40) for r in got)
    assert len({(r.doc_id, r.shard, r.grown_shard) for r in got}) == len({i for i, _ in texts})
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_near_copies_show_their_fingerprints(spark, docs, stored):
    def fingerprint(text):
        words = lowered(text).encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group.update(dict.fromkeys(merged, merged))
    want = [(i, f"{p:016x}", min((j for j, q in prints if q in group[p] and j is not None), default=None)) for i, p in prints]
    assert ordered(map(tuple, simhash.near_copies_job(spark, stored).collect())) == ordered(want)


def test_quality_verdicts_follow_the_base_rules(spark, docs, stored):
    def failed(text):
        words = spaced(text)
        places = {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at : at + 3]), []).append(at)
        repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(3)}
        return len(words) < 50 or 100 * len(repeated) > 50 * len(words)

    got = quality.quality_job(spark, stored).collect()
    assert ordered((r.doc_id, r.base_failed) for r in got) == ordered((r.doc_id, failed(r.text)) for r in docs.collect())
    assert not any(r.base_failed and r.kept for r in got)


def test_scores_tell_held_out_documents(spark, docs, stored):
    got = language_model.scores_job(spark, stored).collect()
    want = [(r.doc_id, r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in docs.collect()]
    assert {held for _, held in want} == {True, False}
    assert ordered((r.doc_id, r.held_out) for r in got) == ordered(want)


def test_mix_takes_whole_copies_within_limits(spark, docs, stored):
    got = mixing.mix_job(spark, stored).collect()
    sizes = [(r.doc_id, r.source, len(spaced(r.text))) for r in docs.collect()]
    per_source = {}
    for _, source, size in sizes:
        per_source[source] = per_source.get(source, 0) + size
    assert ordered((r.doc_id, r.size, r.source_size) for r in got) == ordered((i, n, per_source[s]) for i, s, n in sizes)

    # Shares by weight; what exceeds twice a source's size goes to the others.
    weight = dict(zip(sorted(per_source, key=lambda s: (s is None, s or "")), (3, 1, 2, 3)))
    total, target, free = 1.5 * sum(per_source.values()), {}, set(per_source)
    while free:
        left, weights = total - sum(target.values()), sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / weights > 2 * per_source[s]}
        target |= {s: 2 * per_source[s] if full else left * weight[s] / weights for s in full or free}
        free -= full or free
    assert {r.source: pytest.approx(r.target) for r in got} == target
    assert all(0 <= r.taken <= 2 * r.size and (not r.size or r.taken % r.size == 0) for r in got)
    assert got and ordered(got) == ordered(mixing.mix_job(spark, stored).collect())
