"""Command line: run one job over a folder of tables and store its result.

    python -m notecast.run JOB DATA_DIR OUT_DIR [--as-of YYYY-MM-DD] [--master URL]
    python -m notecast.run --list

Jobs are the public functions of ``notecast.plans.*_jobs`` taking
``(spark, data_dir, ...)``. The result is written as Parquet to OUT_DIR
(replacing it); ``--as-of`` is passed to jobs that take a run day.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from notecast.plans import (extraction_jobs, forecast_jobs, model_jobs, notes_jobs, storage_jobs,
                            streaming_jobs)

MODULES = [notes_jobs, forecast_jobs, extraction_jobs, storage_jobs, model_jobs, streaming_jobs]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    str(sig.return_annotation) == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="notecast.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in jobs:
        parser.error("give a known JOB, DATA_DIR and OUT_DIR (see --list)")
    from notecast.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    fn = jobs[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.data_dir, **kwargs)
    result.write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
