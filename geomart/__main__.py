"""Command line: run a job, a rebuild or ad hoc SQL over a folder of input tables.

    python -m geomart list
    python -m geomart run corroboration_mart --inputs /data/feeds --show 20
    python -m geomart run region_summary --inputs /data/feeds --output /data/out/region_summary
    python -m geomart rebuild --inputs /data/feeds --steps land_incidents,land_detections,silver,gold
    python -m geomart sql "SELECT event_type, count(*) FROM t GROUP BY 1" --inputs /data/feeds --table incident_landed

The Spark session comes from ``spark-submit`` or the environment.  Built and
landed tables live in the lake that ``--lake`` or ``spark.geomart.lake`` names;
without one they last for the session, under its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geomart.jobs import analysis, ingest, lakehouse, marts, places
from geomart.session import LAKE_CONF
from geomart.streaming import landing

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job by name."""
    out: dict[str, Job] = {}
    for module in (marts, places, analysis, ingest, lakehouse, landing):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "inputs")):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geomart", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--inputs", required=True, help="folder of input tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="write the result as Parquet to this new folder instead of printing")
    rebuild = sub.add_parser("rebuild", help="land, rebuild silver and gold")
    rebuild.add_argument("--inputs", required=True)
    rebuild.add_argument("--steps", default="all", help="all, or comma-separated: " + ",".join(lakehouse.STEPS))
    sql = sub.add_parser("sql", help="run SQL with one table bound as t")
    sql.add_argument("query")
    sql.add_argument("--inputs", required=True)
    sql.add_argument("--table", default="incident_landed", help="an input table, or a built one such as silver/events")
    sql.add_argument("--build", help="an earlier build of a built table, as listed by the job table_builds")
    sql.add_argument("--version", type=int, help="an earlier version of a stored table, counted from 0")
    sql.add_argument("--show", type=int, default=20)
    for command in (run, rebuild, sql):
        command.add_argument("--lake", help="root folder of a lake that outlives the session")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName("geomart").getOrCreate()
    if args.lake:
        spark.conf.set(LAKE_CONF, args.lake)
    if args.command == "run":
        table = jobs().get(args.job)
        if table is None:
            parser.error(f"unknown job {args.job!r}; try: python -m geomart list")
        df = table(spark, args.inputs)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "rebuild":
        steps = [s.strip() for s in args.steps.split(",") if s.strip()]
        lakehouse.medallion_rebuild(spark, args.inputs, steps=steps).show(truncate=False)
    elif args.command == "sql":
        found = lakehouse.adhoc_sql(spark, args.inputs, sql=args.query, table=args.table, build=args.build,
                                    version=args.version)
        found.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
