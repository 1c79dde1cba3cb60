"""Run one job on a table folder: ``python -m marquee JOB ROOT [--out DIR] [--show N]``.

The job's result is written as Parquet to ``--out`` (a new folder) and/or its first rows printed.
Jobs that change tables write those into a new folder under the session's checkpoint folder,
which ``--checkpoint-dir`` sets when the cluster names none. The exit status is 1 when a job refuses
its change because other rows still need what it would delete.
"""

from __future__ import annotations

import argparse
import sys

from marquee.jobs import REFUSING_JOBS, registry
from marquee.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = registry()
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job name (see --list)")
    parser.add_argument("root", help="folder holding the tables as NAME.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints and job outputs, if the session has none")
    if argv is None:
        argv = sys.argv[1:]
    if argv and argv[0] == "--list":
        print("\n".join(sorted(jobs)))
        return 0
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"marquee-{args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    if args.job in REFUSING_JOBS and not result.isEmpty():
        print(f"{args.job}: refused, nothing was changed", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
