"""Run one job over a folder of tables: ``python -m eventlake <job> <tables> [--show N] [--out PATH]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from eventlake.session import build_session

_MODULES = (
    "audit_queries", "backfill_queries", "codec_queries", "layer_queries", "monitor_queries",
    "quality_queries", "refine_queries", "repair_queries", "sales_queries", "serving_queries", "stream_queries",
)


def jobs() -> dict:
    """Every job of the plan modules, by name."""
    found = {}
    for short in _MODULES:
        mod = importlib.import_module(f"eventlake.plans.{short}")
        for name, fn in vars(mod).items():
            if (not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == mod.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m eventlake", description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"eventlake-{args.job}")
    try:
        df = known[args.job](spark, args.tables)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
