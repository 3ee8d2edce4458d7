"""Command line: run one named query, or every publishing job, against a panel folder.

    python -m panelworks query period_ranking_gap /data/panel --show 20
    python -m panelworks query coverage_by_year /data/panel --out /shared/reports/coverage_by_year
    python -m panelworks refresh /data/panel /shared/panel-outputs/2024-run

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings
apply); without a master it runs locally.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _query_functions() -> dict:
    from panelworks.plans import audit, clusters, history, index, outputs, snapshot

    found = {}
    for module in (audit, index, snapshot, clusters, history, outputs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[: code.co_argcount] == ("spark", "folder"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelworks")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name")
    q.add_argument("folder", help="folder holding the panel's Parquet tables")
    q.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    q.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    r = sub.add_parser("refresh", help="run every publishing job, resuming a stopped run")
    r.add_argument("folder")
    r.add_argument("out_root", help="shared folder the jobs publish under")
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_query_functions())))
        return
    builder = SparkSession.builder.appName("panelworks")
    spark = builder.getOrCreate()
    if args.command == "query":
        df = _query_functions()[args.name](spark, args.folder)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        from panelworks.plans.jobs import jobs_for

        jobs_for(spark, args.folder, args.out_root).refresh_all().show(truncate=False)


if __name__ == "__main__":
    main()
