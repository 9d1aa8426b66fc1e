"""The command line: ``python -m stockstrata <command>``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from stockstrata.jobs.bronze import compact_bronze, run_bronze
from stockstrata.jobs.full_run import LoadOptions, run_all
from stockstrata.jobs.gold import EXPORT_ORDER, REPORTS, layer_row_counts, run_gold
from stockstrata.jobs.intake import archive_files
from stockstrata.jobs.inventory import deduplicate_inventory
from stockstrata.jobs.log_import import import_log_entries, import_run_log
from stockstrata.jobs.migration import import_orders
from stockstrata.jobs.ordering import create_replenishment_orders
from stockstrata.jobs.run_log import NoDataFoundError, log_hourly_fetches
from stockstrata.jobs.silver import MERGE_RULES, run_silver
from stockstrata.jobs.upkeep import compact_small_commits
from stockstrata.offerings import (
    ANALYSES,
    AUDITS,
    HEALTH_REPORTS,
    IMPORTS,
    INVENTORY_CHECKS,
    MODELS,
    STREAMS,
)
from stockstrata.operators.merge import AmbiguousMergeError
from stockstrata.plans.commit_history import merge_metrics
from stockstrata.queries.index import discover_queries
from stockstrata.session import build_session
from stockstrata.sources.exports import export_sorted
from stockstrata.sources.lakehouse import Lakehouse
from stockstrata.sources.landing import LandingFolder
from stockstrata.sources.logs import read_log_files, read_log_stream
from stockstrata.sources.tables import ConcurrentWriteError
from stockstrata.streaming.counts import start_log_error_counts
from stockstrata.streaming.ingest import start_bronze_ingest
from stockstrata.streaming.log_status import start_log_status

# Failures whose message says all there is to know, so that they need no stack trace.
_EXPECTED_ERRORS = (
    NoDataFoundError,
    FileNotFoundError,
    ConcurrentWriteError,
    AmbiguousMergeError,
)


class Commands:
    """One method per command. It returns counts, which are printed as JSON, or rows, which are shown."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        if "lake" in options:
            self.lake = Lakehouse(
                spark,
                options.lake,
                options.schema_prefix,
                dict(options.table),
                options.buckets,
            )
        if "landing" in options:
            self.landing = LandingFolder(spark, options.landing, within=options.within)

    def run(self) -> dict:
        """check that data landed, run Bronze, Silver and Gold, and write alert messages"""
        run = run_all(
            self.lake,
            self.landing,
            LoadOptions(merge_rule=self.options.merge_rule, **self._loading()),
        )
        return {**asdict(run), "send_alert": run.send_alert}

    def bronze(self) -> dict:
        """append the landed files that weren't loaded before"""
        return asdict(run_bronze(self.lake, self.landing.read(), **self._loading()))

    def silver(self) -> dict:
        """refresh products, inventory, low stock and overstock"""
        choices = {
            "reload_rewritten": self.options.reload_rewritten,
            "merge_rule": self.options.merge_rule,
        }
        return asdict(run_silver(self.lake, **choices))

    def gold(self) -> dict:
        """replace the five reports"""
        return {"low_stock_count": run_gold(self.lake)}

    def order(self) -> DataFrame:
        """raise purchase orders for each store's low stock, net of the goods already coming"""
        return create_replenishment_orders(self.lake, self.lake.snapshots.read())

    def verify(self) -> DataFrame:
        """count the rows of Bronze and Silver"""
        return layer_row_counts(self.lake)

    def merges(self) -> DataFrame:
        """show what each merge into the inventory inserted and updated, newest first"""
        return merge_metrics(self.lake.inventory.history()).orderBy(
            "table_version", ascending=False
        )

    def sql(self) -> DataFrame:
        """run a SQL statement on the lakehouse's tables"""
        self.lake.register_tables()
        return self.spark.sql(self.options.statement)

    def export(self) -> DataFrame:
        """write a Gold report, sorted, to a new folder"""
        report = self.options.report
        rows = self.lake.tables[f"gold.{report}"].read()
        return export_sorted(
            rows, self.options.folder, EXPORT_ORDER[report], self.options.format
        )

    def compact(self) -> dict:
        """rewrite Bronze by date, without copies"""
        return {"rows": compact_bronze(self.lake).row_count}

    def tidy(self) -> dict:
        """merge the many small commits of the keyed tables, file lists, logs and quarantines"""
        return {
            "rewritten": compact_small_commits(self.lake, self.options.least_commits)
        }

    def repair(self) -> DataFrame:
        """reduce the inventory to one row per product, and show the rows removed"""
        return deduplicate_inventory(self.lake)

    def obsolete(self) -> dict:
        """list replaced table versions and abandoned drafts, for a retention policy to expire"""
        found = {
            name: table.obsolete_folders() for name, table in self.lake.tables.items()
        }
        return {name: folders for name, folders in found.items() if folders}

    def archive(self) -> dict:
        """keep the landed files under timestamped names"""
        return {
            "archived": archive_files(
                self.lake, self.landing.read(), self.options.folder
            )
        }

    def audit(self) -> DataFrame:
        """examine the files in the landing folder without loading them"""
        return AUDITS[self.options.name](self.lake, self.landing.read())

    def log_fetches(self) -> dict:
        """add a run-log row for each hour's fetch, a failure if it delivered no file"""
        return {"hours": log_hourly_fetches(self.lake, self.landing.read()).row_count}

    def health(self) -> DataFrame:
        """report on the lakehouse's own runs, logs and commits"""
        records, report = HEALTH_REPORTS[self.options.name]
        return report(records(self.lake))

    def import_table(self) -> dict:
        """start Bronze or the inventory from a table that other software has kept"""
        rows = self.spark.read.load(
            self.options.folder, self.options.format, mergeSchema=True
        )
        return {
            "rows": IMPORTS[self.options.name](
                self.lake, rows, self.options.landed_in
            ).row_count
        }

    def import_orders(self) -> dict:
        """start the order table from a Parquet folder of purchase orders"""
        return {
            "rows": import_orders(
                self.lake, self.spark.read.parquet(self.options.folder)
            ).row_count
        }

    def import_runs(self) -> dict:
        """load a scheduler's JSON run log"""
        return {"runs": import_run_log(self.lake, self.options.folder).row_count}

    def import_logs(self) -> dict:
        """parse text logs into the table of log entries"""
        lines = read_log_files(self.spark, self.options.folder or self.lake.log_folder)
        return {"entries": import_log_entries(self.lake, lines).row_count}

    def watch(self) -> dict:
        """load Bronze from the landing folder as a stream"""
        start_bronze_ingest(
            self.lake, self.landing.read_stream(), self.options.every
        ).awaitTermination()
        return {"bronze_version": self.lake.snapshots.version()}

    def watch_logs(self) -> dict:
        """keep the hourly counts of the jobs' warnings and errors current"""
        lines = read_log_stream(self.spark, self.lake.log_folder)
        start_log_error_counts(self.lake, lines, self.options.every).awaitTermination()
        return {"counts_version": self.lake.hourly_log_counts.version()}

    def follow_logs(self) -> DataFrame:
        """keep the status of each log file's last run current while runs append to the files"""
        lines = read_log_stream(self.spark, self.options.folder or self.lake.log_folder)
        start_log_status(self.lake, lines, self.options.every).awaitTermination()
        return self.lake.log_status.read()

    def stream(self) -> dict:
        """keep a table current from the stream of Bronze rows"""
        start = STREAMS[self.options.name]
        start(
            self.lake, self.lake.snapshots.read_stream(), self.options.every
        ).awaitTermination()
        return {"bronze_version": self.lake.snapshots.version()}

    def analyze(self) -> DataFrame:
        """run an analysis on the lakehouse's Bronze table"""
        name = self.options.name
        snapshots = self.lake.snapshots.read()
        if name in INVENTORY_CHECKS:
            return INVENTORY_CHECKS[name](snapshots, self.lake.inventory.read())
        return ANALYSES[name](snapshots)

    def train(self) -> dict:
        """learn a model from Bronze, save it in a new folder, and show its scores"""
        return (
            MODELS[self.options.model]()
            .train(self.lake.snapshots.read(), self.options.folder)
            .scores
        )

    def score(self) -> DataFrame:
        """predict for today's Bronze with a saved model"""
        return MODELS[self.options.model]().score(
            self.lake.snapshots.read(), self.options.folder
        )

    def query(self) -> DataFrame:
        """run a named query on a dataset folder"""
        return discover_queries()[self.options.name](self.spark, self.options.data)

    def _loading(self) -> dict:
        choices = {
            "reload_rewritten": self.options.reload_rewritten,
            "backdate": self.options.backdate,
        }
        return choices | {"typed_fields": dict(self.options.field)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockstrata", description="Stock analytics for retail feeds."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of a result to display",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="list the named queries")

    lake, landing, reloading, loading, merging, pacing, saving, modelling = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    lake.add_argument("--lake", required=True, help="root folder of the tables")
    lake.add_argument(
        "--buckets",
        type=int,
        help="of the tables that are merged into, when they are made or tidied",
    )
    lake.add_argument("--schema-prefix", default="", help="put before the schema names")
    lake.add_argument(
        "--table",
        action="append",
        default=[],
        type=_pair,
        help="as in silver.inventory=retail.stock",
    )
    landing.add_argument(
        "--landing", required=True, help="folder in which the stores' files land"
    )
    landing.add_argument(
        "--within", metavar="GLOB", help="list only this part of the landing folder"
    )
    reloading.add_argument(
        "--reload-rewritten", action="store_true", help="load a path again if rewritten"
    )
    loading.add_argument(
        "--backdate",
        action="store_true",
        help="time rows by their file, not by the run",
    )
    loading.add_argument(
        "--field",
        action="append",
        default=[],
        type=_pair,
        help="a type, as in tags=array<string>",
    )
    merging.add_argument("--merge-rule", choices=MERGE_RULES, default="latest")
    pacing.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    saving.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    modelling.add_argument("model", choices=MODELS)
    modelling.add_argument("folder", help="where the model is saved")

    def add(
        method: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            method.__name__.replace("_", "-"), parents=shared, help=method.__doc__
        )
        command.set_defaults(method=method)
        return command

    add(Commands.run, lake, landing, reloading, loading, merging)
    add(Commands.bronze, lake, landing, reloading, loading)
    add(Commands.silver, lake, reloading, merging)
    for method in (
        Commands.gold,
        Commands.verify,
        Commands.merges,
        Commands.compact,
        Commands.repair,
    ):
        add(method, lake)
    add(Commands.obsolete, lake)
    add(Commands.tidy, lake).add_argument(
        "--least-commits", type=int, default=100, help="leave tables with fewer"
    )
    add(Commands.sql, lake, saving).add_argument("statement")
    add(Commands.analyze, lake, saving).add_argument(
        "name", choices=[*ANALYSES, *INVENTORY_CHECKS]
    )
    add(Commands.audit, lake, landing, saving).add_argument("name", choices=AUDITS)
    add(Commands.health, lake, saving).add_argument("name", choices=HEALTH_REPORTS)
    add(Commands.log_fetches, lake, landing)
    add(Commands.train, lake, modelling)
    add(Commands.score, lake, modelling, saving)
    add(Commands.archive, lake, landing).add_argument("folder")
    add(Commands.import_runs, lake).add_argument("folder")
    add(Commands.import_logs, lake).add_argument(
        "folder", nargs="?", help="by default the jobs' own logs"
    )
    add(Commands.import_orders, lake).add_argument("folder")
    add(Commands.order, lake, saving)
    add(Commands.follow_logs, lake, pacing).add_argument(
        "folder", nargs="?", help="by default the jobs' own logs"
    )
    add(Commands.watch, lake, landing, pacing)
    add(Commands.watch_logs, lake, pacing)
    add(Commands.stream, lake, pacing).add_argument("name", choices=STREAMS)

    migration = add(Commands.import_table, lake)
    migration.add_argument("name", choices=IMPORTS)
    migration.add_argument("folder")
    migration.add_argument(
        "--format", default="parquet", help="any format that the session can read"
    )
    migration.add_argument(
        "--landed-in",
        metavar="URL",
        help="landing folder, as the table's source_file spells it",
    )

    export = add(Commands.export, lake)
    export.add_argument("report", choices=REPORTS)
    export.add_argument("folder")
    export.add_argument("--format", choices=("csv", "json", "parquet"), default="csv")

    query = add(Commands.query, saving)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--data", required=True, help="dataset folder")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s | %(name)s | %(levelname)s | %(message)s")
    logging.getLogger("stockstrata").setLevel(logging.INFO)
    try:
        result = options.method(Commands(spark or build_session(), options))
    except _EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif getattr(options, "output", None):
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)
    return 0


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError("expected <name>=<value>")
    return name, value
