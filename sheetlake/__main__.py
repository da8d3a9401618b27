"""Run one named query from the command line.

    python -m sheetlake roster.snapshot_diff --root s3a://lake/tables --out s3a://lake/reports/diff
    python -m sheetlake --list

The query is ``<module>.<function>`` under ``sheetlake.plans``. With ``--out`` the
result is written there as Parquet; without it, the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["roster", "quality", "ingest", "lake", "history", "analytics", "streams"]


def available() -> list[str]:
    """Every query as ``module.function``."""
    names = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"sheetlake.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                names.append(f"{module_name}.{name}")
    return sorted(names)


def resolve(query: str):
    """The plan function named ``module.function``."""
    module_name, _, function = query.partition(".")
    if module_name not in PLAN_MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown query {query!r}; see --list")
    module = importlib.import_module(f"sheetlake.plans.{module_name}")
    fn = getattr(module, function, None)
    if fn is None or not inspect.isfunction(fn):
        raise SystemExit(f"unknown query {query!r}; see --list")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sheetlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="module.function under sheetlake.plans")
    parser.add_argument("--root", help="folder holding the lake tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not args.query or not args.root:
        parser.error("a query and --root are required")
    fn = resolve(args.query)
    from sheetlake.session import build_session
    spark = build_session(f"sheetlake {args.query}")
    result = fn(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
