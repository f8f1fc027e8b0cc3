"""Command-line interface to load a warehouse, query it, or run a job on raw tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import loads
from tallyhouse.profiles import Profile
from tallyhouse.quality.inventory import table_inventory
from tallyhouse.quality.profiling import profile_columns
from tallyhouse.session import create_session
from tallyhouse.storage.tables import VersionedTable
from tallyhouse.storage.warehouse import LAYERS, Warehouse

_JOB_PACKAGES = (
    "sources",
    "silver",
    "gold",
    "reports",
    "explore",
    "quality",
    "plans",
    "incremental",
    "streaming",
    "analytics",
)
_REPORT_MODULES = ("periods", "customers", "markets", "products", "headline")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions by name. Each takes a session and a directory of raw tables."""
    return _discover_public_functions(
        f"tallyhouse.{package}.queries" for package in _JOB_PACKAGES
    )


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report functions by name. Each takes a star schema."""
    return _discover_public_functions(
        f"tallyhouse.reports.{module}" for module in _REPORT_MODULES
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and args.root and not _accepts_root(jobs()[args.job]):
        parser.error(f"{args.job} keeps no tables, so it takes no --root")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    if args.command == "compact":
        VersionedTable(spark, args.table).compact()
        return
    if args.command == "run":
        job_kwargs = {"root": args.root} if args.root else {}
        result = jobs()[args.job](spark, args.data, **job_kwargs)
    else:
        result = _run_warehouse_command(
            Warehouse(spark, args.warehouse, args.prefix), args
        )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)


def _accepts_root(job: Callable[..., DataFrame]) -> bool:
    return "root" in inspect.signature(job).parameters


def _run_warehouse_command(
    warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame | None:
    match args.command:
        case "build":
            loads.build_warehouse(
                args.source, warehouse, args.profile, args.materialize, dict(args.file)
            )
        case "load-bronze":
            loads.load_bronze(args.source, warehouse, args.profile, dict(args.file))
        case "load-silver":
            loads.load_silver(warehouse, args.profile)
        case "load-gold":
            loads.load_gold(warehouse, args.materialize)
        case "unused":
            print(*warehouse.unused_folders(), sep="\n")
        case "report":
            return reports()[args.report](loads.open_star(warehouse))
        case "sql":
            warehouse.attach()
            return warehouse.spark.sql(args.query)
        case "inventory":
            return table_inventory(warehouse)
        case "columns":
            return profile_columns(warehouse.table(args.layer, args.table))
        case "audit":
            return warehouse.audit().orderBy(
                "started_at", "table_name", ascending=[False, True]
            )
    return None


def _build_parser() -> argparse.ArgumentParser:
    warehouse, source, profile, storage, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--prefix", default="", help="prefix of its catalog namespaces"
    )
    source.add_argument(
        "--source", required=True, help="folder with one <feed>.csv per feed"
    )
    source.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "PATH"),
        help="another path or pattern for a feed, relative to the source folder",
    )
    profile.add_argument(
        "--profile", type=Profile, choices=Profile, default=Profile.REPAIRING
    )
    storage.add_argument(
        "--materialize", action="store_true", help="store the star as tables"
    )
    output.add_argument("--output", help="new Parquet folder for the whole result")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *parents: argparse.ArgumentParser
    ) -> Callable:
        return subparsers.add_parser(name, help=help_text, parents=parents).add_argument

    add_command("build", "load all three layers", warehouse, source, profile, storage)
    add_command("load-bronze", "refresh the raw tables", warehouse, source, profile)
    add_command("load-silver", "refresh the cleaned tables", warehouse, profile)
    add_command("load-gold", "publish the star", warehouse, storage)
    add_command("inventory", "list the tables and views", warehouse, output)
    add_command("audit", "show past loads, latest first", warehouse, output)
    add_command("unused", "list the folders that no table needs any more", warehouse)
    add_command("jobs", "list the jobs that `run` knows")
    add_argument = add_command("report", "run a report on the star", warehouse, output)
    add_argument("report", choices=reports())
    add_argument = add_command(
        "sql", "query the layers in Spark SQL", warehouse, output
    )
    add_argument("query")
    add_argument = add_command(
        "columns", "describe the columns of a table", warehouse, output
    )
    add_argument("layer", choices=LAYERS)
    add_argument("table")
    add_argument = add_command(
        "compact", "rewrite an incrementally kept table as one sorted base"
    )
    add_argument("table", help="root folder of the table")
    add_argument = add_command("run", "run one job on raw Parquet tables", output)
    add_argument("job", choices=jobs(), metavar="job")
    add_argument(
        "--data", required=True, help="folder with one <table>.parquet per raw table"
    )
    add_argument("--root", help="where a job that stores tables keeps them")
    return parser


def _discover_public_functions(
    modules: Iterable[str],
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
