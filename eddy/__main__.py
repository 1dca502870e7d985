"""Run one job from the command line and write its result as Parquet.

    python -m eddy list
    python -m eddy run sensor_tumbling_min /data/tables /data/out/tumbling [--master local[8]]
    python -m eddy ingest broker:9092 sensors /data/out/sensors /data/checkpoints/sensors

On a cluster, submit this module with ``spark-submit`` (the session then
comes from the submit configuration; ``--master`` is ignored when a session
already exists).
"""

from __future__ import annotations

import argparse
import sys

from eddy.plans import extensions, gateway, history, orders, sensors, streams, tallies, words

_MODULES = [sensors, words, tallies, orders, gateway, streams, extensions, history]


def jobs() -> dict:
    """Every job function of the plan modules, by name: public functions taking (spark, base_dir)."""
    import inspect

    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eddy")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("out", help="output folder (replaced)")
    run.add_argument("--master", default="local[*]")
    ingest = sub.add_parser("ingest", help="land a sensor topic as readings and a quarantine until stopped")
    reformat = sub.add_parser("reformat", help="publish the readings of a sensor topic as text to another until stopped")
    for command, places in ((ingest, ["servers", "topic", "out", "checkpoint"]), (reformat, ["servers", "topic", "target", "checkpoint"])):
        for place in places:
            command.add_argument(place)
        command.add_argument("--from-ms", type=int, help="start at the first records from this time on, in epoch milliseconds")
        command.add_argument("--max-offsets", type=int, help="records of a micro-batch at most")
        command.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.command in ("ingest", "reformat"):
        from eddy.session import build_session
        from eddy.streaming import topics

        spark = build_session(args.master, app_name=f"eddy-{args.command}")
        if args.command == "ingest":
            query = topics.ingest_topic(spark, args.servers, args.topic, args.out, args.checkpoint, args.from_ms, args.max_offsets, processingTime="10 seconds")
        else:
            query = topics.reformat_topic(spark, args.servers, args.topic, args.target, args.checkpoint, args.from_ms, args.max_offsets)
        query.awaitTermination()
        return 0

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m eddy list`")
    from eddy.session import build_session

    spark = build_session(args.master, app_name=f"eddy-{args.job}")
    available[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
