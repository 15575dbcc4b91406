"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from lakesmelt.functions.csv_text import CsvSyntax
from lakesmelt.functions.text import MISSING_VALUE_MARKERS
from lakesmelt.operators.ranking import preview_rows
from lakesmelt.plans.customers.job import CustomerJob
from lakesmelt.plans.customers.layers import gold_table, silver_table
from lakesmelt.plans.customers.updates import apply_updates, read_updates
from lakesmelt.plans.imports import ImportRules, import_csv
from lakesmelt.plans.weather.jobs import RawZone, WeatherJobs
from lakesmelt.plans.weather.loads import ingest_days, issue_day_table
from lakesmelt.plans.weather.parameter_tables import refresh_parameter_tables
from lakesmelt.queries.registry import all_queries
from lakesmelt.session import build_session
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import open_files, read_csv
from lakesmelt.sources.forecast_files import WEATHER_DIALECT
from lakesmelt.sources.forecast_names import FeedNamingScheme
from lakesmelt.sources.topics import FileTopic, KafkaTopic, Topic
from lakesmelt.streaming.events import consume_messages
from lakesmelt.streaming.forecasts import ingest_new_csv_files
from lakesmelt.tables.catalog import SESSION_CATALOG, build_table_inventory
from lakesmelt.tables.compaction import compact
from lakesmelt.tables.publishing import publish_namespace
from lakesmelt.tables.table import Table
from lakesmelt.tables.warehouse import register_warehouse

_KAFKA_SCHEME = "kafka://"
_TOPIC_HELP = f"a folder, or {_KAFKA_SCHEME}SERVERS/TOPIC"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakesmelt").setLevel(logging.INFO)
    if options.command is _queries:
        _queries()
    elif spark := SparkSession.getActiveSession():
        options.command(spark, options)
    else:
        spark = build_session(master=options.master, settings=dict(options.conf))
        if options.command is not _query:
            register_warehouse(spark, _namespace_prefix(spark, options))
        options.command(spark, options)


def _namespace_prefix(spark: SparkSession, options: argparse.Namespace) -> str:
    """Return the prefix shared by all namespaces the command may use."""
    if "target" in options or "prefix" in options:
        return getattr(options, "prefix", "")
    namespace = (
        Table(spark, options.table).namespace
        if "table" in options
        else options.namespace
    )
    return namespace.lower().removeprefix(f"{SESSION_CATALOG}.")


def _build_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    if not options.topic.startswith(_KAFKA_SCHEME):
        return FileTopic(spark, options.topic)
    producer_options = (
        {"retries": options.retries, "timeout_seconds": options.timeout}
        if "retries" in options
        else {}
    )
    return KafkaTopic(
        spark,
        *options.topic.removeprefix(_KAFKA_SCHEME).split("/", 1),
        **producer_options,
    )


def _build_csv_dialect(options: argparse.Namespace) -> CsvDialect:
    null_markers = (
        MISSING_VALUE_MARKERS if options.missing is None else tuple(options.missing)
    )
    syntax = CsvSyntax(options.quote, options.escape, options.comment)
    return CsvDialect(
        options.separator,
        options.encoding,
        null_markers,
        syntax,
        options.trim,
        options.infinities,
    )


def _build_feed_names(options: argparse.Namespace) -> FeedNamingScheme:
    return FeedNamingScheme(options.file_prefix, options.issue_time)


def _build_weather_jobs(
    spark: SparkSession, options: argparse.Namespace
) -> WeatherJobs:
    return WeatherJobs(
        spark,
        options.namespace,
        options.separator,
        _build_feed_names(options),
        allow_empty=options.allow_empty,
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV files into a bronze table."""
    rules = ImportRules(
        dict(options.type),
        drop_if_exists=options.drop_if_exists,
        allow_empty=options.allow_empty,
    )
    report = import_csv(
        options.paths, Table(spark, options.table), _build_csv_dialect(options), rules
    )
    if report.unreadable_files or report.overlong_records:
        report.left_out.show(truncate=False)


def _customers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the customer tables and announce it. The same run id resumes a run that stopped."""
    job = CustomerJob(
        spark, options.source, options.namespace, _build_topic(spark, options)
    )
    job.resume(options.run_id, options.logical_date, options.interval_start)


def _updates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge an export of changed customers into the stored silver and gold tables."""
    tables = silver_table(spark, options.namespace), gold_table(
        spark, options.namespace
    )
    apply_updates(read_updates(spark, options.source), *tables)


def _points(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the location tables."""
    WeatherJobs(spark, options.namespace, options.separator).refresh_points(
        options.source
    )


def _forecasts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the forecast tables. The locations must be stored already."""
    _build_weather_jobs(spark, options).refresh_forecasts(
        options.source, options.day, options.parameter
    )


def _parameters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh one bronze and one silver table per parameter from forecast files of any name."""
    files = open_files(spark, options.paths, _build_csv_dialect(options))
    catalogue = read_csv(spark, options.catalogue, files.dialect)
    refresh_parameter_tables(
        files,
        catalogue,
        options.namespace,
        dict(options.type),
        allow_empty=options.allow_empty,
    )


def _weather(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the catalogue, location and forecast tables and announce it."""
    run_args = options.run_id, options.logical_date, options.interval_start
    _build_weather_jobs(spark, options).refresh_all(
        RawZone(options.source), _build_topic(spark, options), *run_args
    )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the forecast files that the catalogue expects on some days, by default yesterday."""
    catalogue = read_csv(spark, RawZone(options.source).parameters, WEATHER_DIALECT)
    days = options.day or [date.today() - timedelta(days=1)]
    ingest_days(
        issue_day_table(spark, options.table),
        options.source,
        catalogue,
        days,
        _build_feed_names(options),
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the forecast files that no earlier run has loaded."""
    ingest_new_csv_files(
        options.source,
        Table(spark, options.table),
        options.progress,
        _build_feed_names(options),
    ).report()


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the topic's new messages to a typed table."""
    consume_messages(
        _build_topic(spark, options).stream(), options.namespace, options.progress
    ).report()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of a table."""
    compact(Table.from_catalog(spark, options.table))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create or replace all tables of a namespace in another catalog or namespace, and check the copies."""
    publish_namespace(spark, options.namespace, options.catalog, options.target)


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the namespaces and their tables."""
    build_table_inventory(spark, options.prefix).show(options.rows, truncate=False)


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the schema, the row count and the first rows of a table."""
    table = Table(spark, options.table)
    table.report()
    preview_rows(table.read(), count=options.rows).show(options.rows, truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a data folder, and show its result or save it as Parquet."""
    result = all_queries()[options.name].run(spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _queries() -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.summary}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_KEY_VALUE_OPTIONS = {"type": _parse_key_value, "action": "append", "default": []}
_ARGUMENTS = {
    "paths": {"nargs": "+", "help": "CSV files or folders"},
    "source": {"help": "the file or folder in the raw zone"},
    "name": {"metavar": "name", "help": "one of those that 'queries' lists"},
    "data_dir": {"help": "a folder with one NAME.parquet per input table"},
    "--table": {"required": True, "help": "NAMESPACE.TABLE"},
    "--namespace": {"required": True, "help": "created if it is missing"},
    "--topic": {"required": True, "help": _TOPIC_HELP},
    "--progress": {
        "required": True,
        "help": "the folder that records what has been read",
    },
    "--run-id": {"required": True},
    "--logical-date": {
        "type": _parse_utc_time,
        "help": "the time that the run stands for; UTC unless stated",
    },
    "--interval-start": {
        "type": _parse_utc_time,
        "help": "stands in for the logical date if there is none",
    },
    "--retries": {
        "type": int,
        "default": KafkaTopic.retries,
        "help": "of a send to Kafka; default: %(default)s",
    },
    "--timeout": {
        "type": float,
        "default": KafkaTopic.timeout_seconds,
        "help": "of a request to Kafka, in seconds",
    },
    "--file-prefix": {
        "help": "what forecast file names have before their time of issue"
    },
    "--issue-time": {
        "metavar": "HHMM",
        "help": "the time of day in forecast file names",
    },
    "--catalogue": {
        "required": True,
        "help": "a CSV file whose first column lists the parameters",
    },
    "--catalog": {
        "default": SESSION_CATALOG,
        "help": "the catalog to write to; default: the session's own",
    },
    "--target": {
        "required": True,
        "help": "the namespace to write to; created if it is missing",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "replace the rows even by a load with nothing usable",
    },
    "--missing": {
        "action": "append",
        "metavar": "WORD",
        "help": f"may be repeated; default: {MISSING_VALUE_MARKERS}",
    },
    "--quote": {"default": CsvSyntax.quote, "help": "default: %(default)s"},
    "--escape": {
        "help": "what stands before a quote inside a field; default: another quote"
    },
    "--comment": {"help": "lines that start with this character are skipped"},
    "--trim": {
        "action": "store_true",
        "help": "remove the outer spaces of every field",
    },
    "--infinities": {
        "action": "store_true",
        "help": "let a column fixed as double hold inf and Infinity",
    },
    "--separator": {
        "default": WEATHER_DIALECT.separator,
        "help": "default: %(default)s",
    },
    "--encoding": {"default": "utf-8", "help": "default: %(default)s"},
    "--type": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "COLUMN=TYPE",
        "help": "fix a column's type instead of inferring it",
    },
    "--drop-if-exists": {
        "action": "store_true",
        "help": "let the table follow changed columns",
    },
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "a day of issue; may be repeated",
    },
    "--parameter": {"action": "append", "help": "may be repeated; default: all"},
    "--prefix": {"default": "", "help": "only namespaces that start like this"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--output": {"help": "a new folder for the whole result"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakesmelt", description="Bronze, silver and gold data jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
        **_KEY_VALUE_OPTIONS,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Callable,
        *arguments: str,
        required: Sequence[str] = (),
        **defaults: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            extra_kwargs = (
                {"choices": list(all_queries())} if argument == "name" else {}
            )
            extra_kwargs |= {"required": True} if argument in required else {}
            subparser.add_argument(argument, **_ARGUMENTS[argument], **extra_kwargs)
        subparser.set_defaults(command=command, **defaults)

    event_args = (
        "--topic",
        "--run-id",
        "--logical-date",
        "--interval-start",
        "--retries",
        "--timeout",
    )
    filename_args = ("--file-prefix", "--issue-time")
    weather_args = (
        "source",
        "--namespace",
        *filename_args,
        "--separator",
        "--allow-empty",
    )
    syntax_args = ("--separator", "--encoding", "--quote", "--escape", "--comment")
    csv_args = (
        *syntax_args,
        "--missing",
        "--trim",
        "--infinities",
        "--type",
        "--allow-empty",
    )
    add_command(
        "import",
        _import,
        "paths",
        "--table",
        *csv_args,
        "--drop-if-exists",
        separator=",",
    )
    add_command("customers", _customers, "source", "--namespace", *event_args)
    add_command("updates", _updates, "source", "--namespace")
    add_command("points", _points, "source", "--namespace", "--separator")
    add_command("forecasts", _forecasts, *weather_args, "--day", "--parameter")
    add_command(
        "parameters",
        _parameters,
        "paths",
        "--namespace",
        "--catalogue",
        *csv_args,
        encoding=WEATHER_DIALECT.encoding,
    )
    add_command("weather", _weather, *weather_args, *event_args)
    add_command(
        "fetch",
        _fetch,
        "source",
        "--table",
        *filename_args,
        "--day",
        required=filename_args,
    )
    add_command("sync", _sync, "source", "--table", *filename_args, "--progress")
    add_command("publish", _publish, "--namespace", "--catalog", "--target")
    add_command("consume", _consume, "--topic", "--namespace", "--progress")
    add_command("compact", _compact, "--table")
    add_command("inventory", _inventory, "--prefix", "--rows")
    add_command("preview", _preview, "--table", "--rows")
    add_command("query", _query, "name", "data_dir", "--rows", "--output")
    add_command("queries", _queries)
    return parser
