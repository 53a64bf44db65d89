"""Command line for scheduled exports: ``spark-submit ringload/cli.py <command> ...``.

Commands:

* ``export-bulk``: load an input folder into a keyed table as sorted,
  size-based files (optionally under a rate cap);
* ``export-batched``: append an input folder through a fixed number of writers;
* ``append``: append an input folder through any output format Spark can
  load, such as a keyed store's connector (``--format``, ``--option name=value``);
* ``compact``: merge a table's loads into one load of winners;
* ``show``: print a table's spec and live row count.

Each export is skipped when the table already holds a completion marker for
the input, so a scheduler may rerun a command safely.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from ringload.plans.export import export_batched, export_batched_to_connector, export_bulk
from ringload.plans.keyed_table import KeyedTable


def _csv(text: str | None) -> tuple[str, ...]:
    return tuple(p.strip() for p in text.split(",") if p.strip()) if text else ()


def _option(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"not name=value: {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringload")
    sub = parser.add_subparsers(dest="command", required=True)

    def table_args(p):
        p.add_argument("--input", required=True, help="input Parquet folder or file")
        p.add_argument("--target", required=True, help="keyed table folder")
        p.add_argument("--keys", required=True, help="key columns, partition key first")
        p.add_argument("--keyspace", default="ks")
        p.add_argument("--table", default="t")
        p.add_argument("--order-by", default="", help="columns deciding the latest write")

    bulk = sub.add_parser("export-bulk")
    table_args(bulk)
    bulk.add_argument("--ttl", type=int, default=None, help="seconds; negative or absent: none")
    bulk.add_argument("--gc-grace", type=int, default=None)
    bulk.add_argument("--write-time", default=None, help="column holding each row's write time")
    bulk.add_argument("--target-mib", type=int, default=256)
    bulk.add_argument("--mbits-per-sec", type=float, default=None)
    bulk.add_argument("--token-ranges", type=int, default=None)
    bulk.add_argument("--nulls", choices=("keep", "error"), default="keep")

    batched = sub.add_parser("export-batched")
    table_args(batched)
    batched.add_argument("--writers", type=int, default=10)

    append = sub.add_parser("append")
    append.add_argument("--input", required=True, help="input Parquet folder or file")
    append.add_argument("--markers", required=True, help="folder for this target's definition and completion markers")
    append.add_argument("--keys", required=True, help="key columns, partition key first")
    append.add_argument("--format", required=True, help="output format by name")
    append.add_argument("--option", action="append", default=[], type=_option, help="name=value, given to the format as it is")
    append.add_argument("--writers", type=int, default=10)
    append.add_argument("--keyspace", default="ks")
    append.add_argument("--table", default="t")

    compact = sub.add_parser("compact")
    compact.add_argument("--target", required=True)

    show = sub.add_parser("show")
    show.add_argument("--target", required=True)
    show.add_argument("--as-of", default=None, help="epoch seconds or ISO time")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    if args.command == "export-bulk":
        res = export_bulk(
            spark, args.input, args.target, keys=_csv(args.keys), keyspace=args.keyspace,
            table=args.table, order_by=_csv(args.order_by), ttl=args.ttl, gc_grace=args.gc_grace,
            write_time=args.write_time, target_mib=args.target_mib,
            mbits_per_sec=args.mbits_per_sec, token_ranges=args.token_ranges, nulls=args.nulls,
        )
        return {"load_id": res.load_id, "skipped": res.skipped, "rows": res.rows}
    if args.command == "export-batched":
        res = export_batched(
            spark, args.input, args.target, keys=_csv(args.keys), keyspace=args.keyspace,
            table=args.table, order_by=_csv(args.order_by), writers=args.writers,
        )
        return {"load_id": res.load_id, "skipped": res.skipped, "rows": res.rows}
    if args.command == "append":
        res = export_batched_to_connector(
            spark, args.input, args.markers, keys=_csv(args.keys), fmt=args.format, options=dict(args.option),
            writers=args.writers, keyspace=args.keyspace, table=args.table,
        )
        spec = KeyedTable(spark, args.markers).spec()
        return {"load_id": res.load_id, "skipped": res.skipped, "create_statement": spec.create_statement}
    kt = KeyedTable(spark, args.target)
    if args.command == "compact":
        res = kt.compact()
        return {"compacted": res is not None, "rows": None if res is None else res.rows}
    as_of = args.as_of
    if as_of is not None and as_of.lstrip("-").isdigit():
        as_of = int(as_of)
    spec = kt.spec()
    if spec is None:
        raise SystemExit(f"no keyed table at {args.target}")
    return {"create_statement": spec.create_statement, "live_rows": kt.read(as_of=as_of).count()}


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ringload-{args.command}").getOrCreate()
    print(json.dumps(run(spark, args)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
