"""Run one relkit job from the command line.

    spark-submit relkit/__main__.py <job> <data_dir> [--out <folder>] [--show N]
    python -m relkit --list

``<job>`` is ``<module>.<function>`` for any job of :mod:`relkit.plans` or
:mod:`relkit.streaming.jobs` that takes ``(spark, data_dir)``, for example
``taxi.car_billing_job`` or ``audits.integrity_audit``. The job's result is
written as Parquet to ``--out`` (or shown when no folder is given). Jobs that
change tables also write their new table versions under the session's output
folder (``relkit.output.dir`` or ``spark.checkpoint.dir``). An audit that counts
broken rules ends with exit status 3, so that a scheduler stops what would follow.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from relkit.plans import audits, cascades, ranking, rides, social, taxi, zoo
from relkit.streaming import jobs as streams

#: Exit status of an audit that found broken rules.
NO_GO = 3

MODULES = {"social": social, "taxi": taxi, "zoo": zoo, "audits": audits, "cascades": cascades, "rides": rides,
           "ranking": ranking, "streams": streams}


def runnable_jobs() -> dict[str, object]:
    """Every public function whose required parameters are exactly ``(spark, data_dir)``."""
    found = {}
    for mod_name, mod in MODULES.items():
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = inspect.signature(fn).parameters.values()
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"]:
                found[f"{mod_name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write or show its result."""
    parser = argparse.ArgumentParser(prog="relkit", description="Run one relkit job.")
    parser.add_argument("job", nargs="?", help="module.function, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the runnable jobs")
    args = parser.parse_args(argv)
    jobs = runnable_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n", 1)[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"relkit {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if "violating_rows" in result.columns and not result.where("violating_rows > 0").isEmpty():
        return NO_GO
    return 0


if __name__ == "__main__":
    sys.exit(main())
