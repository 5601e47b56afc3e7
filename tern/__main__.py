"""Run one job from the command line.

    python -m tern JOB DATA_DIR [--output PATH] [--show N] [--local]

``JOB`` is a function name of ``tern.jobs`` (``python -m tern --list`` prints
them).  With ``--output`` the result is written there as Parquet (the folder
must not exist yet); otherwise the first ``--show`` rows are printed.  The
session comes from ``spark-submit`` settings, or with ``--local`` from
``tern.session.local_session``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tern import jobs
from tern.session import local_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tern", description="Run one tern job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    parser.add_argument("--local", action="store_true", help="use a local session")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = local_session() if args.local else SparkSession.builder.appName(f"tern {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
