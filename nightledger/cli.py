"""Run jobs from a shell or scheduler. All persistent state is stored under a single home folder."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nightledger.analytics import queries as analytics_queries
from nightledger.history import queries as history_queries
from nightledger.models import queries as model_queries
from nightledger.plans import bronze, product, refresh
from nightledger.plans import queries as plan_queries
from nightledger.plans.clean_store import keeping_clean_tables
from nightledger.plans.entities import ENTITIES, FILE_NAMES, LISTINGS, REVIEWS
from nightledger.plans.gold import PRICING
from nightledger.quality import checks, contract
from nightledger.quality import queries as quality_queries
from nightledger.session import build_session
from nightledger.sources.database import Database
from nightledger.sources.landing import LandingArea
from nightledger.sources.topics import FolderTopics, KafkaTopics, Topics
from nightledger.sources.warehouse import GOLD, LAYERS, SILVER, Warehouse
from nightledger.streaming import jobs, runs
from nightledger.streaming import queries as streaming_queries

PASSWORD_ENV_VAR = "NIGHTLEDGER_JDBC_PASSWORD"

_QUERY_MODULES = (
    plan_queries,
    quality_queries,
    history_queries,
    analytics_queries,
    streaming_queries,
    model_queries,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in the `queries` modules that require only `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _named_date(text: str) -> tuple[str, date]:
    name, _, value = text.partition("=")
    return name, date.fromisoformat(value)


class Commands:
    """CLI handlers, one method per subcommand. A handler may return an exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def daily(self) -> None:
        """Ingest source files through the topics and refresh bronze, silver and gold."""
        stores = self._landing(), self._topics(), self._warehouse()
        self._show(
            refresh.daily_refresh(
                self.options.delivery, *stores, self.options.drop_copies
            )
        )

    def batch(self) -> None:
        """Ingest source files and refresh bronze, silver and gold, bypassing the topics."""
        stores = self._landing(), self._warehouse()
        self._show(
            refresh.batch_refresh(
                self.options.delivery, *stores, self.options.drop_copies
            )
        )

    def rollover(self) -> None:
        """Land a dated snapshot's files and refresh the warehouse from the latest snapshot."""
        deliveries = {self.options.snapshot: self.options.delivery}
        self._show(
            refresh.refresh_latest_snapshot(
                deliveries, self._landing(), self._warehouse()
            )
        )

    def land(self) -> None:
        """Extract source files into the landing area, skipping those already landed."""
        self._show(self._landing().land_snapshot(self.options.delivery, FILE_NAMES))

    def publish(self) -> None:
        """Publish every source record to its topic."""
        entities = [
            entity for entity in ENTITIES if self.options.only in (None, entity.name)
        ]
        self._show(
            bronze.publish_rows(
                self.spark, self.options.delivery, self._topics(), entities
            )
        )

    def consume(self) -> None:
        """Overwrite the bronze tables with the full contents of the topics."""
        self._show(bronze.topics_to_bronze(self._topics(), self._warehouse()))

    def load(self) -> None:
        """Overwrite the bronze tables from the source files, in either the warehouse or a JDBC database."""
        records = bronze.read_delivery(self.spark, self.options.delivery)
        if self.options.jdbc_url:
            self._show(bronze.load_raw_database(self.spark, records, self._database()))
        else:
            self._show(bronze.load_raw_tables(records, self._warehouse()))

    def rebuild(self) -> None:
        """Rebuild silver, gold or both from the stored upstream layer."""
        refresh.refresh(
            self._warehouse(), self.options.layers, drop_copies=self.options.drop_copies
        )
        self._show(
            refresh.compute_control_totals(self._warehouse(), self.options.layers)
        )

    def check(self) -> int:
        """Validate the silver keys and the pricing mart's data contract. Exits with 1 if any check fails."""
        warehouse = self._warehouse()
        table_names = [entity.silver_table for entity in (LISTINGS, REVIEWS)]
        pricing = warehouse.read_layer(GOLD, PRICING.name)
        reports = [
            checks.run_tests(
                {name: warehouse.read_layer(SILVER, name) for name in table_names}
            ).cache(),
            contract.build_contract_report(pricing, contract.PRICING_CONTRACT).cache(),
            contract.check_columns(pricing, contract.PRICING_CONTRACT).cache(),
        ]
        for report in reports:
            self._show(report)
        return (
            0 if all(report.filter("NOT passed").isEmpty() for report in reports) else 1
        )

    def export(self) -> None:
        """Export the pricing mart to CSV, copy the three marts to a database, or both."""
        if not (self.options.csv or self.options.jdbc_url):
            raise SystemExit("export needs --csv or --jdbc-url")
        if self.options.csv:
            product.export_pricing(
                self._warehouse().read_layer(GOLD, PRICING.name), self.options.csv
            )
        if self.options.jdbc_url:
            self._show(product.copy_marts(self._warehouse(), self._database()))

    def stream(self) -> None:
        """Run a streaming job on all available data, or keep it running with --every."""
        self._run_stream(
            self.options.job,
            jobs.TOPIC_JOBS[self.options.job](self._topics(), self._warehouse()),
        )

    def watch(self) -> None:
        """Append typed records from new review files, once or periodically with --every."""
        self._run_stream(
            "review_files", jobs.review_files(self.options.delivery, self._warehouse())
        )

    def compact(self) -> None:
        """Compact a table's small files. Stop any stream writing to the table first."""
        self._warehouse().table(self.options.layer, self.options.table).compact()

    def unused(self) -> None:
        """List the folders of old table versions that can be deleted, one per line."""
        for table in self._warehouse().tables().values():
            for folder in table.unused_folders(
                keep_versions=max(self.options.spare, 0) + 1
            ):
                print(folder)

    def sql(self) -> None:
        """Run a Spark SQL statement against the warehouse tables, e.g. gold.neighbourhood_pricing."""
        self._warehouse().register_views()
        self._deliver(self.spark.sql(self.options.statement))

    def query(self) -> None:
        """Run a job, check, analysis or model against a folder of raw Parquet tables."""
        query = discover_queries()[self.options.name]
        clean_tables_dir = self.options.keep_clean
        with keeping_clean_tables(
            Warehouse(self.spark, clean_tables_dir) if clean_tables_dir else None
        ):
            self._deliver(
                query(self.spark, self.options.data, **dict(self.options.date))
            )

    def _run_stream(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_dir = f"{self.options.home}/checkpoints/{name}"
        if self.options.every:
            runs.start_periodic_query(
                writer, checkpoint_dir, self.options.every
            ).awaitTermination()
        else:
            runs.run_available_now(writer, checkpoint_dir)

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.options.home}/warehouse")

    def _landing(self) -> LandingArea:
        return LandingArea(self.spark, f"{self.options.home}/landing")

    def _topics(self) -> Topics:
        home = self.options.home
        bootstrap_servers = self.options.kafka
        if bootstrap_servers:
            return KafkaTopics(
                self.spark,
                bootstrap_servers,
                f"{home}/receipts",
                self.options.topic_prefix,
            )
        return FolderTopics(self.spark, f"{home}/topics")

    def _database(self) -> Database:
        credentials = {
            "user": self.options.jdbc_user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        return Database(
            self.options.jdbc_url,
            {name: value for name, value in credentials.items() if value},
        )

    def _show(self, df: DataFrame) -> None:
        df.show(self.options.show, truncate=False)

    def _deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            self._show(df)


_ARGUMENTS = {
    "--home": {
        "required": True,
        "help": "folder of the landing area, topics, warehouse and stream checkpoints",
    },
    "--delivery": {
        "required": True,
        "help": "folder with the snapshot's CSV files, plain or gzipped, at any depth",
    },
    "--snapshot": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the date of the delivered snapshot",
    },
    "--spare": {
        "type": int,
        "default": 1,
        "help": "replaced copies per table that readers may still be using",
    },
    "--drop-copies": {
        "action": "store_true",
        "help": "remove exact copies from silver",
    },
    "--layers": {"nargs": "+", "choices": (SILVER, GOLD), "default": (SILVER, GOLD)},
    "--only": {
        "choices": [entity.name for entity in ENTITIES],
        "help": "one kind of file instead of all three",
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "bootstrap servers; without them, topics are folders under the home",
    },
    "--topic-prefix": {"default": "", "help": "what Kafka topic names start with"},
    "--jdbc-url": {"help": "a relational database"},
    "--jdbc-user": {"help": f"its password is read from {PASSWORD_ENV_VAR}"},
    "--csv": {"metavar": "FILE", "help": "replaces an earlier export"},
    "--every": {"metavar": "INTERVAL", "help": "such as '1 minute'"},
    "--data": {
        "required": True,
        "help": "folder of raw tables, each stored as NAME.parquet",
    },
    "--keep-clean": {
        "metavar": "FOLDER",
        "help": "store the clean tables here, and reuse them while they are current",
    },
    "--date": {
        "type": _named_date,
        "action": "append",
        "default": [],
        "help": "such as snapshot_date=2025-12-09",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result to this new Parquet folder instead of printing it",
    },
    "job": {"choices": sorted(jobs.TOPIC_JOBS)},
    "layer": {"choices": LAYERS},
    "table": {},
    "statement": {},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
}
_TOPIC_ARGUMENTS = ("--home", "--kafka", "--topic-prefix")
_JDBC_ARGUMENTS = ("--jdbc-url", "--jdbc-user")
_COMMAND_ARGUMENTS = {
    Commands.daily: (*_TOPIC_ARGUMENTS, "--delivery", "--drop-copies"),
    Commands.batch: ("--home", "--delivery", "--drop-copies"),
    Commands.rollover: ("--home", "--delivery", "--snapshot"),
    Commands.land: ("--home", "--delivery"),
    Commands.publish: (*_TOPIC_ARGUMENTS, "--delivery", "--only"),
    Commands.consume: _TOPIC_ARGUMENTS,
    Commands.load: ("--home", "--delivery", *_JDBC_ARGUMENTS),
    Commands.rebuild: ("--home", "--layers", "--drop-copies"),
    Commands.check: ("--home",),
    Commands.export: ("--home", "--csv", *_JDBC_ARGUMENTS),
    Commands.stream: ("job", *_TOPIC_ARGUMENTS, "--every"),
    Commands.watch: ("--home", "--delivery", "--every"),
    Commands.compact: ("layer", "table", "--home"),
    Commands.unused: ("--home", "--spare"),
    Commands.sql: ("statement", "--home", "--output"),
    Commands.query: ("name", "--data", "--keep-clean", "--date", "--output"),
}


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or all local cores"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMAND_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_argument_parser().parse_args(argv)
    return options.command(Commands(build_session(options.master), options)) or 0
