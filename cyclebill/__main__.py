"""Run one billing job from the command line.

    python -m cyclebill JOB DATA_DIR [--param value ...] [--out PATH] [--show N]

JOB is a job function name from ``cyclebill.plans`` (for example
``generate_bills`` or ``run_billing_day``); parameters are passed as keyword
arguments (``--run-date 2025-06-15`` becomes ``run_date="2025-06-15"``).  The
result is written to ``--out`` as Parquet, or ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import cyclebill.plans as plans
from cyclebill.session import build_session


def find_job(name: str):
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"cyclebill.plans.{mod.name}")
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="cyclebill")
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master")
    args, rest = ap.parse_known_args(argv)
    params = {}
    for i in range(0, len(rest), 2):
        params[rest[i].lstrip("-").replace("-", "_")] = rest[i + 1]
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.data_dir, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
