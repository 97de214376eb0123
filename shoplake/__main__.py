"""Command line: run the full refresh, or one job, against a folder of extracts.

    python -m shoplake refresh --source /landing --warehouse /lake --env prd --format csv
    python -m shoplake layer silver --warehouse /lake --env prd
    python -m shoplake job customer_rfm_scores --source /landing --output /reports/rfm
    python -m shoplake jobs
"""

from __future__ import annotations

import argparse
import inspect
import uuid

from .plans import (analytics, bronze, cleaning, exports, headlines, incremental, merges, models, quality, refresh,
                    silver_care, summaries, timelines)
from .session import build_session, run_folder
from .sources.catalog import Warehouse
from .sources.export import export_gold
from .sources.raw import extract_path, load_sources
from .sources.schemas import SOURCE_SCHEMAS
from .streaming import arrivals, unpaid
from .streaming import jobs as streams

STREAMS = {
    "ingest_orders": streams.run_ingest_orders,
    "daily_order_counts": streams.run_daily_order_counts,
    "dedupe_reviews": streams.run_dedupe_reviews,
    "seller_revenue": streams.run_seller_revenue,
    "unpaid_orders": unpaid.run_unpaid_alerts,
    "all_layers": arrivals.run_arrivals,
}
JOB_MODULES = [cleaning, summaries, headlines, analytics, quality, bronze, exports, merges, models, refresh,
               silver_care, incremental, timelines]


def available_jobs() -> dict[str, object]:
    """Every job function taking (spark, source_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the requested refresh, layer, stream or job."""
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="raw extracts -> bronze -> silver -> gold -> CSV exports")
    ref.add_argument("--source", required=True, help="folder holding shop_<name>.<format> extracts")
    ref.add_argument("--warehouse", required=True, help="shared folder for the layer databases")
    ref.add_argument("--env", default="dev", choices=["dev", "prd"])
    ref.add_argument("--format", default="csv", choices=["csv", "parquet"])
    ref.add_argument("--exports", default=None, help="folder for the gold CSV exports")
    ref.add_argument("--run-id", default=None, help="resume this run, skipping its committed steps")
    ref.add_argument("--prefix", default="", help="prefix of the layer database names")
    layer = sub.add_parser("layer", help="run one layer against an existing warehouse")
    layer.add_argument("name", choices=["bronze", "silver", "gold", "export"])
    layer.add_argument("--warehouse", required=True)
    layer.add_argument("--env", default="dev", choices=["dev", "prd"])
    layer.add_argument("--source", default=None, help="extract folder (bronze only)")
    layer.add_argument("--format", default="csv", choices=["csv", "parquet"])
    layer.add_argument("--tables", default=None, help="comma-separated sources to load (bronze only)")
    layer.add_argument("--exports", default=None, help="export folder (export only)")
    layer.add_argument("--prefix", default="", help="prefix of the layer database names")
    stream = sub.add_parser("stream", help="run a streaming job over a landing folder")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True, help="folder where extract files land")
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--env", default="dev", choices=["dev", "prd"])
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress and state")
    stream.add_argument("--format", default="csv", choices=["csv", "parquet"])
    stream.add_argument("--every", default=None, help="keep running, e.g. '1 minute'; default: drain and stop")
    stream.add_argument("--files-per-batch", type=int, default=10)
    stream.add_argument("--prefix", default="", help="prefix of the layer database names")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--source", help="folder holding shop_<name>.<format> extracts")
    job.add_argument("--format", default="parquet", choices=["csv", "parquet"])
    job.add_argument("--warehouse", help="read the bronze tables of this warehouse instead of extracts")
    job.add_argument("--env", default="dev", choices=["dev", "prd"])
    job.add_argument("--prefix", default="", help="prefix of the layer database names")
    job.add_argument("--output", required=True)
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name in sorted(available_jobs()):
            print(name)
        return
    spark = build_session("shoplake")
    if args.command == "refresh":
        warehouse = Warehouse(root=args.warehouse, env=args.env, prefix=args.prefix)
        run_id = args.run_id or uuid.uuid4().hex
        print(f"refresh run {run_id} (pass --run-id {run_id} to resume it)")
        refresh.refresh_all_layers(spark, args.source, warehouse, export_dir=args.exports,
                                   fmt=args.format, run_id=run_id)
    elif args.command == "layer":
        run_layer(spark, args)
    elif args.command == "stream":
        warehouse = Warehouse(root=args.warehouse, env=args.env, prefix=args.prefix)
        setup = streams.StreamSetup(args.landing, warehouse, args.checkpoint,
                                    files_per_batch=args.files_per_batch, fmt=args.format, every=args.every)
        STREAMS[args.name](spark, setup)
    else:
        result = available_jobs()[args.name](spark, job_source(spark, args))
        result.write.mode("overwrite").parquet(args.output)


def job_source(spark, args: argparse.Namespace) -> str:
    """The folder of Parquet extracts that a job reads; CSV extracts and bronze tables are stored as such first."""
    if args.warehouse:
        sources = refresh.bronze_sources(spark, Warehouse(root=args.warehouse, env=args.env, prefix=args.prefix))
    elif not args.source:
        raise SystemExit("a job needs --source or --warehouse")
    elif args.format == "parquet":
        return args.source
    else:
        sources = load_sources(spark, args.source, args.format)
    folder = run_folder(spark, "extracts")
    for name, rows in sources.as_dict().items():
        rows.write.parquet(extract_path(folder, name))
    return folder


def run_layer(spark, args: argparse.Namespace) -> None:
    """One layer of the refresh, reading what the layer before it stored."""
    warehouse = Warehouse(root=args.warehouse, env=args.env, prefix=args.prefix)
    if args.name == "bronze":
        if not args.source:
            raise SystemExit("--source is required for the bronze layer")
        tables = args.tables.split(",") if args.tables else list(SOURCE_SCHEMAS)
        for report in bronze.ingest_all(spark, args.source, warehouse, args.format, tables=tables):
            print(f"{report.table_name}: {report.rows_loaded} rows, {report.load_type} load")
    elif args.name == "silver":
        refresh.build_silver(refresh.bronze_sources(spark, warehouse), warehouse)
    elif args.name == "gold":
        refresh.build_gold(spark, warehouse)
    else:
        export_dir = args.exports or f"{warehouse.root.rstrip('/')}/exports"
        export_gold({t: warehouse.read(spark, "gold", t) for t in refresh.GOLD_TABLES}, export_dir)


if __name__ == "__main__":
    main()
