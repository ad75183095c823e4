"""The command-line runner finds the jobs and writes a result."""

from relkit.__main__ import NO_GO, main, runnable_jobs


def test_lists_jobs_taking_spark_and_data_dir():
    jobs = runnable_jobs()
    assert "taxi.car_billing_job" in jobs and "audits.integrity_audit" in jobs and "streams.land_likes" in jobs
    assert "social.photo_counts" not in jobs  # needs an arguments DataFrame


def test_runs_a_job_and_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "cars")
    assert main(["taxi.car_list_job", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/cars.parquet").count()


def test_every_runnable_job_describes_itself():
    import inspect

    missing = [name for name, fn in runnable_jobs().items() if not inspect.getdoc(fn)]
    assert missing == []


def test_an_audit_with_broken_rules_fails_the_run(sf0001, tmp_path):
    assert main(["audits.integrity_audit", sf0001, "--out", str(tmp_path / "audit")]) == NO_GO
