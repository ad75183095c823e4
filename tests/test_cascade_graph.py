"""Deleting along the declared graph of both domains, against a brute-force fixpoint."""

import pandas as pd
from pyspark.sql import functions as F

from relkit.plans.cascades import GRAPH_EDGES, delete_with_descendants
from relkit.sources.tables import social_tables, taxi_tables

CUTOFF = pd.Timestamp("2023-01-01")


def _brute_force(frames: dict[str, pd.DataFrame], doomed: dict[str, pd.Series]) -> dict[str, int]:
    """Repeat until nothing changes: a row dies if it is a root or references a dead parent key."""
    dead = {t: doomed.get(t, pd.Series(False, index=f.index)).fillna(False).astype(bool) for t, f in frames.items()}
    changed = True
    while changed:
        changed = False
        for e in GRAPH_EDGES:
            if e.parent not in frames or e.child not in frames:
                continue
            keys = set(frames[e.parent].loc[dead[e.parent], e.parent_column].dropna())
            hit = frames[e.child][e.column].isin(keys) & ~dead[e.child]
            if hit.any():
                dead[e.child] = dead[e.child] | hit
                changed = True
    return {t: int((~d).sum()) for t, d in dead.items()}


def test_matches_brute_force(spark, sf0001, run_dir):
    tables = {**social_tables(spark, sf0001), **taxi_tables(spark, sf0001)}
    frames = {t: df.toPandas() for t, df in tables.items()}
    accounts = tables["accounts"].where(F.col("age") > 60).select("id")
    roots = {
        "accounts": accounts,
        "photos": F.col("capture_date") < F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"),
        "categories": F.col("name") == F.lit("ASIA"),
    }
    report = {r["table_name"]: r for r in delete_with_descendants(spark, sf0001, roots, run_dir).collect()}
    doomed = {
        "accounts": frames["accounts"]["age"] > 60,
        "photos": frames["photos"]["capture_date"] < CUTOFF,
        "categories": frames["categories"]["name"] == "ASIA",
    }
    want = _brute_force(frames, doomed)
    assert set(report) == set(want)
    for t, after in want.items():
        assert report[t]["rows_after"] == after, t
        assert report[t]["rows_before"] == len(frames[t]), t
        assert report[t]["rows_deleted"] == len(frames[t]) - after, t
