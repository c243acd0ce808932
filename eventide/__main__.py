"""Run one job and write its result as Parquet.

    spark-submit --py-files eventide.zip eventide/__main__.py plans.shop.order_then_pay /data/tables /data/out
    python -m eventide streaming.netlog.conn_log_pattern_job /data/tables /data/out

The job is named by its module path inside the package and function name; it is called with
``(spark, data_dir)`` and its result is written to ``out_dir``.
"""

from __future__ import annotations

import argparse
import importlib

from eventide.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="eventide", description="Run one eventide job.")
    parser.add_argument("job", help="module path and function, e.g. plans.shop.order_then_pay")
    parser.add_argument("data_dir", help="folder holding the stored tables")
    parser.add_argument("out_dir", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"eventide.{module_name}"), function_name)
    spark = build_session(app_name=f"eventide {args.job}")
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
