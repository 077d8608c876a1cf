"""Run one job and write its result: ``python -m shopflow MODULE:FUNCTION TABLES_DIR OUT``.

MODULE is a module under ``shopflow`` (for example ``plans.actions_jobs``)
and FUNCTION a job of (spark, tables_dir). The result is written as parquet
to OUT, replacing what was there. Under spark-submit the session comes from
the submit configuration; ``--cluster`` adds the large-cluster settings.
"""

from __future__ import annotations

import argparse
import importlib

from shopflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and write its result."""
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="MODULE:FUNCTION, e.g. plans.actions_jobs:category_top10")
    parser.add_argument("tables_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("out", help="folder to write the result to (parquet, replaced)")
    parser.add_argument("--cluster", action="store_true", help="apply large-cluster settings")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"shopflow.{module_name}"), function_name)
    spark = build_session(cluster=args.cluster)
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
