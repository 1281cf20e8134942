"""Command line: run one job over a source folder, or publish both clean tables.

    python -m podium list
    python -m podium run medals_by_country --source /data/olympics [--output out/]
    python -m podium publish --source /data/olympics --url jdbc:postgresql://db/olympics \\
        --user etl --password-env DB_PASSWORD --driver org.postgresql.Driver [--mode overwrite]

``run`` shows the rows, or writes them as Parquet when ``--output`` is given
(large outputs should always be written).  Spark settings come from
``spark-submit`` or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from podium.operators import cleaning
from podium.plans import (
    analytics,
    athletes,
    audits,
    people,
    physique,
    pipeline,
    reports,
    spans,
    strength,
    tables,
    titles,
)
from podium.sources import parquet
from podium.sources.jdbc import JdbcTarget

Job = Callable[[SparkSession, str], DataFrame]


PLAN_MODULES = (tables, reports, audits, analytics, athletes, titles, people,
                physique, spans, strength, pipeline)


def jobs() -> dict[str, Job]:
    """Every ``run_*`` job of the plans modules, by name."""
    found: dict[str, Job] = {}
    for module in PLAN_MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return found


def describe(name: str) -> str:
    """First docstring line of a job, or of the table function of the same name."""
    for attr in (f"run_{name}", name):
        for module in (*PLAN_MODULES, cleaning, parquet):
            func = getattr(module, attr, None)
            if callable(func) and func.__doc__:
                return func.__doc__.strip().splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a source folder")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder of the raw Parquet tables")
    run.add_argument("--output", help="write the rows as Parquet here instead of showing them")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    pub = sub.add_parser("publish", help="clean both raw tables and publish them over JDBC")
    pub.add_argument("--source", required=True)
    pub.add_argument("--url", required=True)
    pub.add_argument("--user")
    pub.add_argument("--password-env", help="environment variable holding the password")
    pub.add_argument("--driver")
    pub.add_argument("--mode", choices=["overwrite", "append", "ignore"])
    pub.add_argument("--num-partitions", type=int, help="cap on parallel connections")
    args = parser.parse_args(argv)

    if args.command == "list":
        names = sorted(jobs())
        width = max(len(n) for n in names)
        print("\n".join(f"{n:<{width}}  {describe(n)}" for n in names))
        return 0
    spark = SparkSession.builder.appName(f"podium {args.command}").getOrCreate()
    if args.command == "run":
        table = jobs()
        if args.job not in table:
            parser.error(f"unknown job {args.job!r}; see 'python -m podium list'")
        df = table[args.job](spark, args.source)
        if args.output:
            df.write.parquet(args.output)
        else:
            df.show(args.rows, truncate=False)
        return 0
    password = os.environ.get(args.password_env) if args.password_env else None
    target = JdbcTarget(url=args.url, user=args.user, password=password, driver=args.driver)
    pipeline.etl_publish(spark, args.source, target, mode=args.mode,
                         num_partitions=args.num_partitions).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
