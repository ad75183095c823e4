"""Jobs with Python tasks run where the executors do not have this package."""

import os
import subprocess
import sys

import relkit

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {root!r})  # the driver's path only
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from relkit.llm import decontamination, divergence, html_text, language_id, language_model, merkle, simhash, token_files, warc
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
for job in (decontamination.passages_job, warc.archive_job, html_text.page_text_job, token_files.tokens_job, simhash.near_copies_job,
            language_model.scores_job, language_id.predictions_job, divergence.divergence_job, merkle.manifest_job):
    print(job(spark, {data!r}).count())
"""


def test_executors_do_not_need_the_package():
    root = os.path.dirname(os.path.dirname(os.path.abspath(relkit.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(root=root, data=os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    done = subprocess.run([sys.executable, "-c", script], cwd="/", env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert len(done.stdout.split()) == 9
