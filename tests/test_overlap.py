"""Most similar items equal a comparison of all pairs, whatever the tiers."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from relkit.operators.overlap import most_overlapping


def all_pairs(links, top):
    sets = {}
    for item, member in links:
        if item is not None and member is not None:
            sets.setdefault(item, set()).add(member)
    for item, members in sets.items():
        scored = [(-Fraction(len(members & m), len(members | m)), other, len(members & m))
                  for other, m in sets.items() if other != item and members & m]
        for rank, (similarity, other, shared) in enumerate(sorted(scored)[:top], 1):
            yield item, other, rank, shared, float(-similarity)


def found(spark, links, top, folder, **tiers):
    table = spark.createDataFrame(links, "item bigint, member bigint")
    return sorted(map(tuple, most_overlapping(table, top, folder, **tiers).collect()))


def test_busy_members_and_equal_sets(spark, run_dir):
    # Member 0 is in every item, members 1 to 3 in many; items 0 to 19 have no other member.
    links = [(i, 0) for i in range(60)] + [(i, m) for m in (1, 2, 3) for i in range(20, 60) if i % (m + 1) == 0]
    links += [(i, 100 + i // 3) for i in range(30, 60)] + [(7, 0), (None, 0), (5, None), (99, 500)]
    want = sorted(all_pairs(links, 4))
    assert found(spark, links, 4, f"{run_dir}/one") == want
    assert found(spark, links, 4, f"{run_dir}/many", first_tier=2, tier_factor=3) == want


def test_no_links(spark, run_dir):
    assert found(spark, [], 3, run_dir) == []


def test_pairs_that_share_one_member_are_not_listed(spark, run_dir):
    # Items lie on a grid: each has the member of its row and of its column, and two of them share at most one.
    links = [(100 * r + c, m) for r in range(100) for c in range(100) for m in (r, 1000 + c)]
    table = spark.createDataFrame(links, "item bigint, member bigint")
    rows = most_overlapping(table, 3, run_dir).where("item = 4205").collect()
    assert sorted(map(tuple, rows)) == [(4205, 5, 1, 1, 1 / 3), (4205, 105, 2, 1, 1 / 3), (4205, 205, 3, 1, 1 / 3)]
    stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(run_dir).count()
    assert stored <= 3 * len(links)  # there are about a million pairs


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 14), st.integers(0, 12).map(lambda m: m * m // 12)), max_size=70))
def test_any_links(spark, tmp_path_factory, links):
    folder = str(tmp_path_factory.mktemp("overlap"))
    assert found(spark, links, 2, folder, first_tier=2, tier_factor=2) == sorted(all_pairs(links, 2))
