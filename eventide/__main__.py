"""Run one job from the command line.

    python -m eventide channel_revenue /data/inputs --out /data/reports/channel_revenue
    spark-submit --py-files eventide.zip eventide/__main__.py channel_revenue /data/inputs --out ...

The job is looked up by name among the plan modules; its result is written
as Parquet to ``--out`` (or shown when no output is given).
"""

from __future__ import annotations

import argparse
import importlib

from eventide.session import build_session

PLAN_MODULES = ("users", "customers", "events", "traffic", "purchases", "governance", "quality", "streams")


def find_job(name: str):
    """The plan function called ``name``."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"eventide.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="eventide", description="Run one eventide job")
    parser.add_argument("job", help="job name, for example user_activity_report")
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored tables when the session has none")
    args = parser.parse_args(argv)

    spark = build_session(f"eventide-{args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
