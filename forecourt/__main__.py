"""Run one named job: ``python -m forecourt JOB DATA_DIR [--out PATH] [--param NAME=VALUE ...]``.

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet (the write fails rather than replace an existing path).
Parameter values are read as Python literals when they parse as one
(numbers, None, quoted text), else taken as text.
"""

from __future__ import annotations

import argparse
import ast

from forecourt.jobs import all_jobs, run
from forecourt.session import build_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forecourt")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(all_jobs()):
            print(name)
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = run(spark, args.job, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
