"""Command line: ``python -m lakepipe <command> ...`` (or ``spark-submit``).

Commands:

  csv-to-parquet  flow CSV file(s) to Snappy Parquet with the 27-column schema
  convert         copy a dataset between formats
  ingest          stream a topic into a versioned table with a checkpoint
  sql             run SQL over Parquet tables given as name=path
  inventory       list objects (key, size, modification time) under a root
"""

from __future__ import annotations

import argparse
import sys


def _session():
    from lakepipe.session import build_session
    return build_session()


def csv_to_parquet(args) -> int:
    from lakepipe.plans.flow import write_parquet
    from lakepipe.sources.flow_csv import read_flow_csv
    spark = _session()
    write_parquet(read_flow_csv(spark, args.csv_file, lossless=args.lossless), args.parquet_output)
    print(f"wrote {spark.read.parquet(args.parquet_output).count()} rows to {args.parquet_output}")
    return 0


def convert(args) -> int:
    from lakepipe.plans.telemetry import convert as copy_dataset
    spark = _session()
    copy_dataset(spark, args.src, args.src_format, args.dst, args.dst_format)
    return 0


def ingest(args) -> int:
    from lakepipe.sources.topics import TopicSource
    from lakepipe.streaming.ingest import IngestTarget, start_ingest
    spark = _session()
    if args.bootstrap_servers:
        source = TopicSource(bootstrap_servers=args.bootstrap_servers, topic=args.topic)
    else:
        source = TopicSource(path=args.topic_path)
    target = IngestTarget(table=args.table, rejected=args.rejected, checkpoint=args.checkpoint)
    query = start_ingest(spark, source, target, trigger=None if args.once else args.trigger)
    query.awaitTermination()
    return 0


def sql(args) -> int:
    from lakepipe.plans.sql import run_sql
    spark = _session()
    tables = {}
    for item in args.table or []:
        name, path = item.split("=", 1)
        tables[name] = spark.read.parquet(path)
    res = run_sql(spark, args.query, tables)
    print(f"state={res.state} rows={res.row_count} columns={res.columns}")
    if res.error:
        print(res.error, file=sys.stderr)
        return 1
    res.rows.show(args.show, truncate=False)
    return 0


def inventory(args) -> int:
    from lakepipe.sources.objects import inventory as list_objects
    from lakepipe.sources.objects import read_object_store
    spark = _session()
    list_objects(read_object_store(spark, args.root)).show(args.show, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakepipe")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("csv-to-parquet", help="flow CSV to Snappy Parquet")
    p.add_argument("--csv-file", required=True, nargs="+")
    p.add_argument("--parquet-output", required=True)
    p.add_argument("--lossless", action="store_true", help="keep uint64 fields as decimal(20,0)")
    p.set_defaults(run=csv_to_parquet)

    p = sub.add_parser("convert", help="copy a dataset between formats")
    p.add_argument("src")
    p.add_argument("src_format")
    p.add_argument("dst")
    p.add_argument("dst_format")
    p.set_defaults(run=convert)

    p = sub.add_parser("ingest", help="stream a topic into a versioned table")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic")
    p.add_argument("--topic-path", help="folder topic of envelope Parquet files")
    p.add_argument("--table", required=True)
    p.add_argument("--rejected", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="30 seconds")
    p.add_argument("--once", action="store_true", help="drain what is available, then stop")
    p.set_defaults(run=ingest)

    p = sub.add_parser("sql", help="run SQL over Parquet tables")
    p.add_argument("--table", action="append", help="name=path")
    p.add_argument("--query", required=True)
    p.add_argument("--show", type=int, default=20)
    p.set_defaults(run=sql)

    p = sub.add_parser("inventory", help="list objects under a root")
    p.add_argument("root")
    p.add_argument("--show", type=int, default=20)
    p.set_defaults(run=inventory)

    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
