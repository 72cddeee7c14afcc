"""Run one job from the command line and write its result.

    python -m courtline <job> <base_dir> <out_dir>
    python -m courtline --list

`base_dir` holds the landed tables as `<table>.parquet`. The job's result is
written as Parquet to `<out_dir>/<job>`; jobs that write further tables (CSV
exports, quarantine tables, saved models) write them under `out_dir` too.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import courtline.plans
from courtline.session import get_session


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(courtline.plans.__path__):
        module = importlib.import_module(f"courtline.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[4:]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtline", description="Run a courtline job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--run", help="name of this run: a folder under out_dir for its output, so a job can run again")
    parser.add_argument("--model-dir", help="folder of a saved model, for the jobs that predict")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not (args.base_dir and args.out_dir):
        parser.error(f"need a known job, base_dir and out_dir (jobs: {', '.join(sorted(available))})")
    out_dir = "/".join(p.rstrip("/") for p in (args.out_dir, args.run) if p)
    fn = available[args.job]
    options = {"out_dir": out_dir, "model_dir": args.model_dir}
    kwargs = {k: v for k, v in options.items() if k in inspect.signature(fn).parameters}
    if "model_dir" in kwargs and not args.model_dir:
        parser.error(f"{args.job} needs --model-dir, the out_dir of a player_stat_regression run")
    fn(get_session(args.master), args.base_dir, **kwargs).write.mode("errorifexists").parquet(f"{out_dir}/{args.job}")


if __name__ == "__main__":
    main()
