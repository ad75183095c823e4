"""The manifest against trees built in memory, on odd rows, single groups and an empty table."""

import hashlib
import zlib

import pytest

from relkit.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root and each node's siblings as (is left, digest) from the bottom up."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(members):
            for m in own:
                ways[m] += [(i % 2 == 1, nodes[i ^ 1])] if i ^ 1 < len(nodes) else [None]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for doc_id, text, lang, source, n_chars, _ in rows:
        shown = n_chars
        if doc_id is not None and n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0:
            shown += 1
        leaves = [leaf(doc_id, source, lang, n, text) for n in (n_chars, shown)]
        groups.setdefault(lang, []).append((doc_id, *leaves))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = {g: tree([r[1] for r in groups[g]]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    out = []
    for g, rest in zip(names, above):
        subroot, ways = trees[g]
        for (doc_id, own, shown), way in zip(groups[g], ways):
            steps = way + rest
            for s in steps:
                shown = digest(shown) if s is None else digest(s[1], shown) if s[0] else digest(shown, s[1])
            out.append((doc_id, own, subroot, root, digest(*(s[1] for s in steps if s)), shown, shown == root))
    return out


#: Invented rows: missing values, repeated rows and ids, an empty text and a long one.
ODD = [(None, None, None, None, None, "x"), (3, "", "", "a", 0, "x"), (3, "", "", "a", 0, "x"), (3, "été", "", "a", 3, "x"),
       (5, "w " * 50_000, "de", None, 100_000, "x")]


@pytest.mark.parametrize("apart", [1, 2, 10])
@pytest.mark.parametrize("langs", [["en"], ["en", "de", None, "fr", "é"], [str(i) for i in range(37)]])
def test_manifest_matches_trees_in_memory(spark, tmp_path, monkeypatch, apart, langs):
    rows = [(i, f"text {i}", langs[i * i % len(langs)], "s", i, "x") for i in range(37)]
    rows = rows + ODD if len(langs) == 5 else rows
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    whole = merkle.check_rows
    monkeypatch.setattr(merkle, "check_rows", lambda leaves: whole(leaves, apart=apart))
    got = merkle.manifest_job(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(rows), key=repr)


def test_all_groups_of_one_row_and_no_rows(spark, tmp_path):
    rows = [(i, "t", str(i), "s", i, "x") for i in range(5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/one/documents.parquet")
    assert sorted(map(tuple, merkle.manifest_job(spark, f"{tmp_path}/one").collect())) == sorted(expected(rows))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert merkle.manifest_job(spark, f"{tmp_path}/none").collect() == []
