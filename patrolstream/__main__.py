"""Run one job from the command line: ``python -m patrolstream <job> <data_dir> [--out PATH] [--show N]``.

Jobs are the functions of ``patrolstream.plans``; ``--list`` prints their names.
"""

from __future__ import annotations

import argparse
import inspect

from patrolstream.plans import (bayes_queries, cluster_queries, correlation_queries, feature_queries, ingest_queries,
                                learner_queries, log_queries, model_queries, stream_queries, tuning_queries)

MODULES = (bayes_queries, cluster_queries, correlation_queries, feature_queries, ingest_queries, learner_queries,
           log_queries, model_queries, stream_queries, tuning_queries)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="patrolstream")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables, where the cluster names none")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from patrolstream.session import build_session
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    df = available[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
