"""Run one named job on a folder of tables and write its result.

    python -m tidepool JOB FOLDER OUTPUT [--format parquet|csv|json] [--master local[*]]
    python -m tidepool --list

JOB is ``module.function`` from ``tidepool.plans`` or ``tidepool.streaming``, for
example ``listening.top_songs_per_age_group`` or ``logs.daily_log_routing``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from tidepool.session import build_session

PACKAGES = ["tidepool.plans", "tidepool.streaming"]


def jobs() -> dict[str, object]:
    """Every public function of the job packages whose first two parameters are
    (spark, folder)."""
    found = {}
    for pkg_name in PACKAGES:
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg_name}.{info.name}")
            for name, fn in inspect.getmembers(mod, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != mod.__name__:
                    continue
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"] and all(
                        p.default is not inspect.Parameter.empty
                        for p in list(inspect.signature(fn).parameters.values())[2:]):
                    found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, FOLDER and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.folder)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
