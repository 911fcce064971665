"""Run one job from the command line and write its result.

    python -m selftrace health.steps_hourly /data/landed --out /data/out/steps --format parquet

The job is named as ``<module>.<function>`` under ``selftrace.jobs``; every job takes
the folder of landed tables.  Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from selftrace.session import get_session
from selftrace.sources.files import FORMATS, write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m selftrace", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. health.steps_hourly")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"selftrace.jobs.{module_name}"), function_name)
    spark = get_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        write_table(result, args.out, args.format)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
