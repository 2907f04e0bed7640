"""Command line: run a job over a folder of raw tables.

    python -m shelfline list
    python -m shelfline run <job> <data_dir> [--out PATH]
    python -m shelfline stream <messages> <out_root> [--continuous SECONDS]

``run`` writes the job's whole result as Parquet to ``--out``, or prints it when no
output is given. ``stream`` runs the point-of-sale job over a folder (or file) of
message Parquet files, writing events and dead letters below ``out_root``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfline.plans import batch, stored
from shelfline.session import configure
from shelfline.streaming.pos_ingest import PosStreamPaths, await_all, run_pos_stream


def jobs() -> dict:
    out = {}
    for module in (batch, stored):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the whole result here as Parquet")
    stream = sub.add_parser("stream", help="run the point-of-sale stream job")
    stream.add_argument("messages")
    stream.add_argument("out_root")
    stream.add_argument("--continuous", metavar="SECONDS", type=int,
                        help="keep running with this trigger interval")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = configure(SparkSession.builder.appName("shelfline").getOrCreate())
    if args.command == "run":
        if args.job not in registry:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        df = registry[args.job](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0

    root = args.out_root.rstrip("/")
    paths = PosStreamPaths(source=args.messages, events=f"{root}/raw_stream_pos",
                           dead_letters=f"{root}/pos_dead_letters",
                           checkpoint=f"{root}/_checkpoints/pos")
    continuous = args.continuous is not None
    queries = run_pos_stream(spark, paths, available_now=not continuous,
                             processing_time=f"{args.continuous} seconds" if continuous else None)
    await_all(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
