"""Command-line interface to build, refresh or query a warehouse, or run a job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import get_default_parameters, get_jobs, parse_parameters
from starmart.plans import builds, dimensions, refresh, restatement
from starmart.plans.model import HR, REPORTING_DATE, SALES
from starmart.plans.named_loads import LOADS, run_load
from starmart.session import get_session, tune_shuffle_partitions
from starmart.sources.erp import CATALOG_PREFIX, Erp
from starmart.streaming import hr as hr_streams
from starmart.streaming import sales as sales_streams
from starmart.warehouse.files import Files
from starmart.warehouse.inspection import load_history, reject_counts
from starmart.warehouse.loads import LoadRefused, compact
from starmart.warehouse.store import Warehouse
from starmart.warehouse.views import publish_view, read_view

log = logging.getLogger(__name__)

# Each factory takes the warehouse, the streaming source tables and a callable returning the current ERP snapshot.
_STREAMS = {
    "assignments": lambda warehouse, inbox, get_erp: hr_streams.append_assignments(
        warehouse, inbox.history
    ),
    "employees": lambda warehouse, inbox, get_erp: hr_streams.track_employees(
        warehouse, inbox.employee_updates
    ),
    "dates": lambda warehouse, inbox, get_erp: sales_streams.grow_date_dimension(
        warehouse, inbox.headers
    ),
    "intake": lambda warehouse, inbox, get_erp: sales_streams.monitor_order_intake(
        warehouse, inbox.headers
    ),
    "pairs": lambda warehouse, inbox, get_erp: sales_streams.pair_lines_with_orders(
        warehouse, inbox.headers, inbox.lines
    ),
    "sales": lambda warehouse, inbox, get_erp: sales_streams.upsert_sales(
        warehouse, inbox.lines, lambda: get_erp().headers
    ),
}
_MAINTAINED_TABLES = dict.fromkeys(
    [
        *builds.TABLES,
        *(view.fact for view in refresh.CURRENT_VIEWS.values()),
        *(load.target for load in LOADS.values()),
        dimensions.EMPLOYEE_VERSIONS.log,
        dimensions.PRODUCT_VERSIONS.log,
        restatement.FACT_SALES_CHANGE,
        *hr_streams.TABLES,
        *sales_streams.TABLES,
    ]
).keys()
_APPENDED_TABLES = {
    table.name: table for table in _MAINTAINED_TABLES if table.is_appended
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadRefused as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--source",
        required=True,
        help="folder of the ERP's Parquet tables, or catalog:NAMESPACE",
    )
    target_args = argparse.ArgumentParser(add_help=False)
    target_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    target_args.add_argument(
        "--name", help="prefix of its catalog namespaces; by default the folder's name"
    )
    write_args = argparse.ArgumentParser(
        add_help=False, parents=[source_args, target_args]
    )
    write_args.add_argument(
        "--strict", action="store_true", help="refuse a whole load over one bad row"
    )
    load_args = argparse.ArgumentParser(add_help=False, parents=[write_args])
    load_args.add_argument(
        "--subjects",
        nargs="+",
        choices=[HR, SALES],
        default=[HR, SALES],
        help="the stars to load",
    )
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--match-all-dates",
        action="store_true",
        help="count each line once, under its own dates",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="starmart", description="Star-schema warehousing for ERP data."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    build_cmd = add_command("build", _build, load_args, date_args)
    build_cmd.add_argument(
        "--resume", action="store_true", help="continue an interrupted build"
    )
    build_cmd.add_argument(
        "--open-end",
        type=date.fromisoformat,
        default=REPORTING_DATE,
        help="when open assignments end",
    )
    load_cmd = add_command("load", _load, load_args, date_args)
    load_cmd.add_argument(
        "--reset", action="store_true", help="start from an empty warehouse"
    )
    load_cmd.add_argument(
        "--idempotent",
        action="store_true",
        help="don't add open assignments or null dates again",
    )
    add_command("refresh", _refresh, load_args)
    add_command("apply", _apply, write_args).add_argument(
        "load", choices=list(LOADS), help="the load or merge to run"
    )
    stream_cmd = add_command("stream", _stream, write_args)
    stream_cmd.add_argument(
        "stream", choices=sorted(_STREAMS), help="what to keep current"
    )
    stream_cmd.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of arriving files per ERP table",
    )
    stream_cmd.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes", instead of catching up',
    )
    report_cmd = add_command("report", _report, target_args, output_args)
    report_cmd.add_argument("subject", choices=[HR, SALES], help="the star to read")
    report_cmd.add_argument(
        "--current",
        action="store_true",
        help="read the fact that the refresh command maintains",
    )
    add_command("status", _status, target_args)
    compact_cmd = add_command("compact", _compact, target_args)
    compact_cmd.add_argument(
        "table",
        choices=sorted(_APPENDED_TABLES),
        help="a table that no load is writing to",
    )
    add_command("list", _list)
    run_cmd = add_command("run", _run, source_args, output_args)
    run_cmd.add_argument(
        "job",
        choices=sorted(get_jobs()),
        metavar="job",
        help="a name from the list command",
    )
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _get_spark_session(source: str) -> SparkSession:
    spark = get_session()
    if source.startswith(CATALOG_PREFIX):
        return spark
    fs = Files(spark, source)
    if not fs.exists(source):
        raise SystemExit(f"--source: there is no folder {source}")
    tune_shuffle_partitions(spark, fs.total_size(source))
    return spark


def _open(options: argparse.Namespace) -> tuple[Warehouse, Erp]:
    spark = _get_spark_session(options.source)
    warehouse = Warehouse(spark, options.warehouse, options.name, strict=options.strict)
    return warehouse, Erp.at(spark, options.source)


def _build(options: argparse.Namespace) -> None:
    """Reset the warehouse and rebuild the star schemas through staging tables."""
    warehouse, erp = _open(options)
    builds.build_staged(
        warehouse,
        erp,
        options.subjects,
        resume=options.resume,
        open_end=options.open_end,
        match_all_dates=options.match_all_dates,
    )
    for subject in options.subjects:
        publish_view(warehouse, builds.VIEWS[subject].ignoring_case)


def _load(options: argparse.Namespace) -> None:
    """Incrementally load the star schemas directly from the ERP."""
    warehouse, erp = _open(options)
    if options.reset:
        builds.reset_warehouse(warehouse, erp, options.subjects)
    if HR in options.subjects:
        builds.build_direct_hr(
            warehouse, erp, reset=False, idempotent=options.idempotent
        )
    if SALES in options.subjects:
        builds.build_direct_sales(
            warehouse,
            erp,
            reset=False,
            idempotent=options.idempotent,
            match_all_dates=options.match_all_dates,
        )
    for subject in options.subjects:
        publish_view(warehouse, builds.VIEWS[subject].ignoring_case)


def _refresh(options: argparse.Namespace) -> None:
    """Refresh the current fact tables by merging late-arriving and changed rows."""
    warehouse, erp = _open(options)
    for subject in options.subjects:
        {HR: refresh.refresh_hr, SALES: refresh.refresh_sales}[subject](warehouse, erp)
        for view in (
            refresh.CURRENT_VIEWS[subject],
            refresh.CURRENT_VIEWS[subject].ignoring_case,
        ):
            publish_view(warehouse, view)


def _apply(options: argparse.Namespace) -> None:
    """Run a single load or merge by name, leaving other tables unchanged."""
    spark = _get_spark_session(options.source)
    run_load(
        spark,
        options.load,
        options.source,
        options.warehouse,
        name=options.name,
        strict=options.strict,
    )


def _stream(options: argparse.Namespace) -> None:
    """Ingest new files from an inbox directory, processing each exactly once."""
    # Micro-batches are much smaller than the source, so keep the configured shuffle partition count.
    spark = get_session()
    warehouse = Warehouse(spark, options.warehouse, options.name, strict=options.strict)
    inbox = Erp.from_inbox(spark, options.inbox)
    writer = _STREAMS[options.stream](
        warehouse, inbox, lambda: Erp.at(spark, options.source)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _report(options: argparse.Namespace) -> None:
    """Read the denormalized view of a star schema."""
    warehouse = Warehouse(get_session(), options.warehouse, options.name)
    view = (refresh.CURRENT_VIEWS if options.current else builds.VIEWS)[options.subject]
    if not warehouse.last_load(view.fact).run:
        raise SystemExit(f"{view.fact.name} has not been loaded in {options.warehouse}")
    # Without a persistent catalog, the view must be registered again in each new session.
    if not warehouse.spark.catalog.tableExists(
        warehouse.qualified(view.fact.namespace, view.name)
    ):
        publish_view(warehouse, view)
    _write_or_show(read_view(warehouse, view), options.output)


def _status(options: argparse.Namespace) -> None:
    """Show a warehouse's load history, rejected row counts and stale directories."""
    warehouse = Warehouse(get_session(), options.warehouse, options.name)
    if not any(warehouse.last_load(table).run for table in _MAINTAINED_TABLES):
        raise SystemExit(f"Nothing has been loaded in {options.warehouse}")
    for report in (
        load_history(warehouse, _MAINTAINED_TABLES),
        reject_counts(warehouse, _MAINTAINED_TABLES),
    ):
        report.orderBy(report.columns[:2]).show(report.count(), truncate=False)
    for folder in warehouse.stale_folders(_MAINTAINED_TABLES):
        print(f"stale: {folder}")


def _compact(options: argparse.Namespace) -> None:
    """Compact the small loads of an append-only table into a single load."""
    compact(
        Warehouse(get_session(), options.warehouse, options.name),
        _APPENDED_TABLES[options.table],
    )


def _list(options: argparse.Namespace) -> None:
    """List the available jobs with their parameters and descriptions."""
    for name, job in sorted(get_jobs().items()):
        parameters = "".join(
            f" [{parameter}={default}]"
            for parameter, default in get_default_parameters(job).items()
        )
        print(f"{name}{parameters}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a data quality check, report or other job against the ERP."""
    job = get_jobs()[options.job]
    try:
        parameters = parse_parameters(job, options.set)
    except ValueError as error:
        raise SystemExit(f"--set: {error}") from None
    _write_or_show(
        job(_get_spark_session(options.source), options.source, **parameters),
        options.output,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
