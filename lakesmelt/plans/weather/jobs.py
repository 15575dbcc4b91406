"""Weather jobs that fully refresh the catalogue, locations and forecasts from CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.operators.cleaning import parse_time_column
from lakesmelt.plans.events import FinishedRun, publish_run_completion
from lakesmelt.plans.imports import (
    ImportReport,
    ImportRules,
    NothingToLoad,
    import_csv,
    import_files,
)
from lakesmelt.plans.weather.forecasts import denormalise
from lakesmelt.plans.weather.loads import issue_day_table
from lakesmelt.plans.weather.points import (
    EAST,
    NORTH,
    POINT_KEYS,
    POINT_TYPES,
    clean_points,
)
from lakesmelt.session import PARQUET_SPLIT_BYTES, tune_for_text_loads
from lakesmelt.sources.forecast_files import (
    FORECAST_TYPES,
    WEATHER_DIALECT,
    issue_columns,
    list_landed_files,
    open_named_files,
    report_skipped_files,
    rename_value_column,
)
from lakesmelt.sources.forecast_names import FeedNamingScheme
from lakesmelt.sources.topics import Topic
from lakesmelt.tables.table import Table, TableReport, as_read

POINT_FLOW_ID = "point_refresh"
FORECAST_FLOW_ID = "forecast_refresh"

# Each layer holds the whole feed. Sorting and this codec halve its size on disk, so halve the split size to match.
_LAYER_CODEC = "zstd"
_LAYER_SPLIT_BYTES = PARQUET_SPLIT_BYTES // 2


class MissingLayerError(LookupError):
    """Raised when a required upstream table does not exist yet."""


@dataclass(frozen=True)
class RawZone:
    """Location of the raw weather data: two fixed files and the daily forecast folders."""

    folder: str
    points_file: str = "points.csv"
    parameters_file: str = "parameters.csv"

    @property
    def points(self) -> str:
        """The path of the location file."""
        return f"{self.folder}/{self.points_file}"

    @property
    def parameters(self) -> str:
        """The path of the parameter catalogue."""
        return f"{self.folder}/{self.parameters_file}"


@dataclass(frozen=True)
class ForecastRefreshResult:
    """Per-layer reports of a forecast refresh, and the files skipped because of unrecognised names."""

    bronze: ImportReport
    silver: TableReport
    gold: TableReport
    skipped_files: list[str]


class WeatherJobs:
    """Refreshes the six weather tables of ``namespace`` from Latin-1 files with the given ``separator``.

    ``feed`` is the naming scheme of the forecast files. A refresh with no input raises ``NothingToLoad``
    before changing any table, unless ``allow_empty`` is set, in which case it writes empty tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        separator: str = WEATHER_DIALECT.separator,
        feed: FeedNamingScheme = FeedNamingScheme(),
        *,
        allow_empty: bool = False,
    ):
        self.spark = spark
        self.feed = feed
        self.allow_empty = allow_empty
        self.dialect = replace(WEATHER_DIALECT, separator=separator)
        self.parameters_bronze = Table(spark, f"{namespace}.parameters_bronze")
        self.points_bronze = Table(spark, f"{namespace}.points_bronze")
        self.points_silver = Table(spark, f"{namespace}.points_silver")
        self.forecast_bronze = issue_day_table(
            spark, f"{namespace}.forecast_bronze", _LAYER_CODEC
        )
        self.forecast_silver = issue_day_table(
            spark, f"{namespace}.forecast_silver", _LAYER_CODEC
        )
        self.forecast_gold = issue_day_table(
            spark, f"{namespace}.forecast_gold", _LAYER_CODEC
        )

    def refresh_parameters(self, path: str) -> TableReport:
        """Load the parameter catalogue, recreating the table to pick up schema changes."""
        rules = ImportRules(drop_if_exists=True, allow_empty=self.allow_empty)
        return import_csv(path, self.parameters_bronze, self.dialect, rules).table

    def refresh_points(self, path: str) -> list[TableReport]:
        """Load the location file into bronze, and from there into silver with geometry."""
        rules = ImportRules(
            POINT_TYPES, [*POINT_KEYS, EAST, NORTH], allow_empty=self.allow_empty
        )
        bronze_report = import_csv(path, self.points_bronze, self.dialect, rules)
        return [
            bronze_report.table,
            self.points_silver.overwrite(clean_points(self.points_bronze.read())),
        ]

    def refresh_forecasts(
        self,
        raw_folder: str,
        days: Sequence[date] | None = None,
        parameters: Sequence[str] | None = None,
    ) -> ForecastRefreshResult:
        """Load the files for ``days`` and ``parameters`` (all by default) into bronze, silver and gold.

        The bronze schema evolves with the files, while the silver and gold schemas stay fixed.
        """
        return self._load_forecasts(
            raw_folder, *self._find_forecasts(raw_folder, days, parameters)
        )

    def gold_rows(self) -> DataFrame:
        """Join the two silver tables. Raises ``MissingLayerError`` if either does not exist."""
        missing_tables = [
            table.name
            for table in (self.forecast_silver, self.points_silver)
            if not table.exists()
        ]
        if missing_tables:
            raise MissingLayerError(
                f"{self.forecast_gold.name} needs {' and '.join(missing_tables)}"
            )
        forecasts_df = self.forecast_silver.read_in_small_splits(_LAYER_SPLIT_BYTES)
        return denormalise(
            forecasts_df, self.points_silver.read(), self.forecast_gold.partition_by
        )

    def refresh_gold(self) -> TableReport:
        """Overwrite the gold table with the result of ``gold_rows``."""
        return self.forecast_gold.overwrite(self.gold_rows(), as_read)

    def run_forecasts(
        self,
        raw_folder: str,
        topic: Topic,
        run_id: str,
        logical_date: datetime | None = None,
        interval_start: datetime | None = None,
    ) -> ForecastRefreshResult:
        """Refresh the forecast tables from all files, and publish a completion event once gold is written."""
        result = self.refresh_forecasts(raw_folder)
        self._announce(topic, FORECAST_FLOW_ID, run_id, logical_date, interval_start)
        return result

    def refresh_all(
        self,
        raw_zone: RawZone,
        topic: Topic,
        run_id: str,
        logical_date: datetime | None = None,
        interval_start: datetime | None = None,
    ) -> list[TableReport]:
        """Refresh all six tables in dependency order, publishing completion events for locations, then forecasts."""
        file_lists = self._find_forecasts(raw_zone.folder)
        reports = [
            self.refresh_parameters(raw_zone.parameters),
            *self.refresh_points(raw_zone.points),
        ]
        self._announce(topic, POINT_FLOW_ID, run_id, logical_date, interval_start)
        forecast_result = self._load_forecasts(raw_zone.folder, *file_lists)
        self._announce(topic, FORECAST_FLOW_ID, run_id, logical_date, interval_start)
        return [
            *reports,
            forecast_result.bronze.table,
            forecast_result.silver,
            forecast_result.gold,
        ]

    def _find_forecasts(
        self,
        raw_folder: str,
        days: Sequence[date] | None = None,
        parameters: Sequence[str] | None = None,
    ) -> tuple[list[str], list[str]]:
        """Return the file names to load and those skipped for not matching the naming scheme."""
        landed_files = list_landed_files(self.spark, raw_folder, days)
        skipped_files = report_skipped_files(landed_files, self.feed)
        param_by_file = {
            name: param
            for name in landed_files
            if (param := self.feed.parameter_of(name))
        }
        selected_files = [
            name
            for name, param in param_by_file.items()
            if parameters is None or param in parameters
        ]
        if not selected_files and not self.allow_empty:
            raise NothingToLoad(
                f"{raw_folder} has no file to load; {len(skipped_files)} were skipped for their names"
            )
        return selected_files, skipped_files

    def _load_forecasts(
        self, raw_folder: str, filenames: list[str], skipped_files: list[str]
    ) -> ForecastRefreshResult:
        """Load the given forecast files into bronze, silver and gold.

        Each file holds one issue, so rows are already grouped by day and reach silver without a shuffle. Lineage
        columns make bronze rows wide, so they are written unsorted. Silver is sorted by point within each partition,
        which reduces file and shuffle sizes. Small splits let each task sort in memory.
        """
        session = tune_for_text_loads(self.spark)
        files = rename_value_column(
            open_named_files(session, raw_folder, filenames, self.dialect)
        )
        rules = ImportRules(
            FORECAST_TYPES,
            list(FORECAST_TYPES),
            drop_if_exists=True,
            allow_empty=self.allow_empty,
        )
        issue_cols = issue_columns(self.spark, raw_folder, self.feed)
        bronze_report = import_files(
            files, self.forecast_bronze, rules, issue_cols, as_read
        )
        bronze_df = self.forecast_bronze.read_in_small_splits(
            _LAYER_SPLIT_BYTES
        ).select(*issue_cols, *FORECAST_TYPES)
        sort_cols = [
            *self.forecast_silver.partition_by,
            *POINT_KEYS,
            "parameter",
            "date",
        ]
        parsed_df = parse_time_column(bronze_df, "Date", "date")
        silver_report = self.forecast_silver.overwrite(
            parsed_df, lambda df: df.sortWithinPartitions(*sort_cols)
        )
        return ForecastRefreshResult(
            bronze_report, silver_report, self.refresh_gold(), skipped_files
        )

    def _announce(
        self, topic: Topic, flow_id: str, run_id: str, *timestamps: datetime | None
    ) -> None:
        tables_by_flow = {
            POINT_FLOW_ID: (self.points_bronze.name, self.points_silver.name, None),
            FORECAST_FLOW_ID: (
                self.forecast_bronze.name,
                self.forecast_silver.name,
                self.forecast_gold.name,
            ),
        }
        publish_run_completion(
            self.spark,
            topic,
            FinishedRun(flow_id, run_id, *tables_by_flow[flow_id], *timestamps),
        )


def count_incomplete_rows(tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and its null counts for ``date`` and ``geometry``, where those columns exist."""

    def count_rows_and_nulls(table: Table) -> DataFrame:
        df = table.read()
        null_counts = [
            (
                F.count_if(F.col(column_name).isNull())
                if column_name in df.columns
                else F.lit(None)
            )
            .cast("bigint")
            .alias(f"null_{column_name}_rows")
            for column_name in ("date", "geometry")
        ]
        table_name = F.lit(table.name.rpartition(".")[2]).alias("table_name")
        return df.agg(table_name, F.count("*").alias("row_count"), *null_counts)

    return reduce(DataFrame.unionByName, map(count_rows_and_nulls, tables))
