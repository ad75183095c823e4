"""Laws: ids do not depend on partitioning, cascades leave no orphans, deletes partition the input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from relkit.operators.cascade import cascade_delete, edges_from_specs
from relkit.operators.changes import split_where
from relkit.operators.ids import assign_ids
from relkit.sources.schemas import SOCIAL

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10**6)), min_size=1,
                max_size=60, unique_by=lambda t: t[1]),
       st.integers(1, 7), st.integers(-5, 100))
def test_ids_match_a_global_numbering(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "k int, u bigint")
    order = [F.col("k").asc_nulls_last(), F.col("u").asc()]
    got = {r["u"]: r["id"] for r in assign_ids(df, order, start, num_partitions=parts).collect()}
    w = Window.orderBy(*order)
    want = {r["u"]: r["id"] for r in df.select("u", (F.row_number().over(w) + start - 1).alias("id")).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.text(max_size=3))), max_size=40))
def test_delete_partitions_the_input(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, street string")
    kept, deleted = split_where(df, (F.col("id") % 2 == 0) & F.col("street").contains("r"))
    assert kept.count() + deleted.count() == df.count()
    assert kept.intersectAll(deleted).count() == 0


ids = st.integers(1, 8)


@SETTINGS
@given(st.lists(st.tuples(ids, st.one_of(st.none(), ids), st.one_of(st.none(), ids)), max_size=25),
       st.lists(ids, max_size=4))
def test_cascade_leaves_no_child_of_a_deleted_parent(spark, tmp_path_factory, likes, doomed_photos):
    acc = "id bigint, username string, password string, email string, gender string, age int, job_title string, ip string"
    tables = {
        "accounts": spark.createDataFrame([(i, f"u{i}", "p", "e", "F", 1, "j", "ip") for i in range(1, 9)], acc),
        "photos": spark.createDataFrame([(i, None, None, 0) for i in range(1, 9)],
                                        "id bigint, description string, capture_date timestamp_ntz, views int"),
        "likes": spark.createDataFrame(likes, "id bigint, photo_id bigint, account_id bigint"),
    }
    specs = {n: SOCIAL[n] for n in tables}
    out = str(tmp_path_factory.mktemp("cascade"))
    res = cascade_delete(tables, edges_from_specs(specs), {"photos": F.col("id").isin(doomed_photos)}, out)
    left = res.remaining["likes"].collect()
    assert all(r["photo_id"] not in set(doomed_photos) for r in left)
    assert len(left) == sum(1 for r in likes if r[1] not in set(doomed_photos))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.sampled_from("ab"))),
                max_size=30))
def test_repeated_keys_match_brute_force(spark, rows):
    from relkit.operators.integrity import key_versions
    from relkit.sources.schemas import Col, TableSpec

    spec = TableSpec("t", (Col("id", "bigint", True), Col("v", "string")), key=("id",))
    df = spark.createDataFrame(rows, "id bigint, v string")
    got = {(r["id"], r["copies"], r["versions"]) for r in key_versions(df, spec).collect()}
    want = set()
    for key in {r[0] for r in rows}:
        held = [r for r in rows if r[0] == key]
        if len(held) > 1 or key is None:
            want.add((key, len(held), len(set(held))))
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(1, 8)), max_size=30), st.lists(st.integers(1, 8), max_size=6),
       st.lists(st.one_of(st.none(), st.text(alphabet=" abé", max_size=6)), max_size=20))
def test_orphans_and_lengths_match_brute_force(spark, child_keys, parent_keys, texts):
    from relkit.functions import overlong
    from relkit.operators.integrity import missing_parents

    child = spark.createDataFrame([(k,) for k in child_keys], "k bigint")
    parent = spark.createDataFrame([(k,) for k in parent_keys], "id bigint")
    got = {(r["value"], r["rows"]) for r in missing_parents(child, "k", parent).collect()}
    want = {(k, child_keys.count(k)) for k in set(child_keys) if k is not None and k not in parent_keys}
    assert got == want
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = [r[0] for r in df.select(overlong("t", 3)).collect()]
    assert flags == [t is not None and len(t.rstrip(" ")) > 3 for t in texts]
