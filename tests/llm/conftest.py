import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


#: Invented texts with every odd case: missing, empty, blank, repeated, very long and non-English rows.
TEXTS = [
    (1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "One two THREE four five.", "a"),
    (4, "One two THREE four five.", "a"), (5, "one two three four five", None), (None, "été garçon ÀB", "b"),
    (6, "word " * 40_000, "b"), (7, "Released under the MIT License. Apache  License, mit-license", "c"),
    (8, "a b c a b c a b\nx\nx\n#1 $2", "c"), (None, None, "c"), (9, " ".join(f"w{i}" for i in range(300)), "a"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows, with extra columns named like some that the operators add."""
    rows = [(*r, i, "kept") for i, r in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, row int, size string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
