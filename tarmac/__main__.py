"""Command line: run the pipeline, one stage of it, or the dashboard.

    python -m tarmac full-run --exports DIR --root DIR --lake DIR [--database NAME]
    python -m tarmac resume --root DIR --lake DIR [--exports DIR] [--database NAME]
    python -m tarmac add-delivery --exports DIR --root DIR --lake DIR [--database NAME]
    python -m tarmac ingest --exports DIR --root DIR
    python -m tarmac cleanse --root DIR
    python -m tarmac warehouse --root DIR
    python -m tarmac publish --root DIR --lake DIR [--database NAME]
    python -m tarmac dashboard [--database NAME]

Paths are any Hadoop file system URI. The session comes from the environment
(``spark-submit`` settings or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tarmac.plans import deliveries, jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen stage, printing its summary."""
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.split("\n\n")[0])
    parser.add_argument("stage", choices=["full-run", "resume", "add-delivery", "ingest", "cleanse", "warehouse", "publish", "dashboard"])
    parser.add_argument("--exports", help="folder of the export files")
    parser.add_argument("--root", help="folder of the raw, cleansed, archived and warehouse layers")
    parser.add_argument("--lake", help="folder of the published lake")
    parser.add_argument("--database", help="catalog database for the lake tables")
    parser.add_argument("--format", default="delimited", choices=["delimited", "parquet"], help="export format")
    args = parser.parse_args(argv)

    def need(*names: str) -> None:
        missing = [n for n in names if getattr(args, n) is None]
        if missing:
            parser.error(f"{args.stage} needs --{' --'.join(missing)}")

    spark = SparkSession.builder.appName(f"tarmac {args.stage}").getOrCreate()
    if args.stage == "full-run":
        need("exports", "root", "lake")
        result = jobs.full_run(spark, args.exports, args.root, args.lake, args.format, args.database)
    elif args.stage == "resume":
        need("root", "lake")
        result = jobs.resume_run(spark, args.root, args.lake, args.exports, args.format, args.database)
    elif args.stage == "add-delivery":
        need("exports", "root", "lake")
        delivery = deliveries.read_delivery(spark, args.exports, args.root, args.format)
        result = deliveries.add_delivery(spark, delivery, args.root, args.lake, args.database)
    elif args.stage == "ingest":
        need("exports", "root")
        result = jobs.ingest(spark, args.exports, args.root, args.format)
    elif args.stage == "cleanse":
        need("root")
        result = jobs.cleanse(spark, args.root)
    elif args.stage == "warehouse":
        need("root")
        result = jobs.build_warehouse(spark, args.root)
    elif args.stage == "publish":
        need("root", "lake")
        result = jobs.publish(spark, args.root, args.lake, args.database)
    else:
        result = jobs.dashboard(spark, args.database)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
