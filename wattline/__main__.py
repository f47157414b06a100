"""Run one job from the command line.

    python -m wattline JOB FOLDER [--out PATH] [--show N] [--master URL]

FOLDER holds the landed tables as ``<name>.parquet``. With ``--out`` the result
is written there as Parquet (a new folder); otherwise the first ``--show`` rows
are printed. ``python -m wattline --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wattline.plans import (archives, backtest, features, loads, market_quality, market_tables, outages, prices,
                            vendor, weather)
from wattline.session import build_session
from wattline.streaming import market as stream_market
from wattline.streaming import outages as stream_outages

MODULES = (market_tables, market_quality, prices, outages, vendor, weather, archives, features, backtest, loads,
           stream_market, stream_outages)


def jobs() -> dict[str, object]:
    """Every job function: public functions of the plan modules taking (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wattline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    df = table[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
