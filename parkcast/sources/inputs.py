"""Read input tables from data directories.

Each table is `<name>.parquet`, `<name>.csv` (with a header) or `<name>.json` (JSON Lines), either
a single file or a directory of files. The two raw line tables can also be read from source files:
`gamelogs/*.txt` and `csv/<namespace>/<table>/*.csv`. Targets can be read from forecast documents in
`today_forecast.json`, with one document per line or per file.

A job's output directory is also a valid data directory: its stored games, weather, readings and
forecasts serve as the corresponding input tables. Given several directories, each table is read
from the first one that contains it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.streaming import DataStreamReader

from parkcast.errors import InputError
from parkcast.files import Folder
from parkcast.operators import documents
from parkcast.operators.stations import parse_valid_readings
from parkcast.schemas import INPUT_TABLES, to_ddl
from parkcast.session import checkpoint
from parkcast.sinks.tables import StoredTable
from parkcast.sinks.workspace import Workspace
from parkcast.sources import text_files

# Single-park CSV files may omit ids. They get this site id and generated row ids.
DEFAULT_SITE_ID = 1
_ROW_ID_COLUMNS = ("game_id", "line_no", "target_id")
_FORMATS = ("parquet", "csv", "json")
# Relative paths for the tables that can be read from raw files.
_RAW_PATHS = {
    "gamelog_lines": "gamelogs",
    "csv_lines": "csv",
    "forecast_targets": "today_forecast.json",
}
# Source table for each derived table, used when the derived table isn't materialized.
_DERIVED_FROM = {"readings": "station_observations"}


class Inputs:
    """Reader for the tables under `data_dir`. Reading a missing table raises `InputError`."""

    def __init__(self, spark: SparkSession, data_dir: str | Sequence[str]):
        self.spark = spark
        paths = data_dir if isinstance(data_dir, list | tuple) else [data_dir]
        self.folders = [Folder(spark, path) for path in paths]

    def parks(self) -> DataFrame:
        """Read the ballparks table, with one row per park."""
        return self.read("ballparks")

    def games(self) -> DataFrame:
        """Read the loaded game records."""
        return self.read("gamestats")

    def weather(self, as_stored: bool = False) -> DataFrame:
        """Read daily weather, which is repeated for every game scheduled that day."""
        return self.read("gameday_weather", as_stored)

    def history(self) -> tuple[DataFrame, DataFrame]:
        """Read the games and weather tables."""
        return self.games(), self.weather()

    def schedule(self) -> DataFrame:
        """Read each park's game dates as strings."""
        return self.read("game_dates")

    def targets(self) -> DataFrame:
        """Read the published forecasts to match against historical data."""
        return self.read("forecast_targets")

    def archive(self) -> DataFrame:
        """Read raw responses from the daily weather archive."""
        return self._for_parsing("archive_responses")

    def observations(self) -> DataFrame:
        """Read raw weather station responses."""
        return self._for_parsing("station_observations")

    def readings(self) -> DataFrame:
        """Parse valid observations, or read the `stream_reading_ingest` log if it is found first."""
        source_type, source = self._locate("readings")
        if source_type == "stored":
            return source.read().drop("body", "day")
        return parse_valid_readings(self.observations())

    def refreshes(self) -> DataFrame:
        """Read raw half-day and hourly forecast responses."""
        return self._for_parsing("forecast_refreshes")

    def log_lines(self) -> DataFrame:
        """Read headerless game logs as numbered lines."""
        source_type, path = self._locate("gamelog_lines")
        if source_type == "raw":
            return text_files.read_lines(self.spark, path, "*.txt")
        return self._for_parsing("gamelog_lines")

    def csv_lines(self) -> DataFrame:
        """Read CSV files as numbered lines, each with its table name."""
        source_type, path = self._locate("csv_lines")
        if source_type == "raw":
            return text_files.read_csv_folders(self.spark, path)
        return self._for_parsing("csv_lines")

    def read(self, table_name: str, as_stored: bool = False) -> DataFrame:
        """Read a table with its declared schema or, if `as_stored`, the columns in its files."""
        source_type, source = self._locate(table_name)
        schema = INPUT_TABLES[table_name]
        if table_name == "forecast_targets" and source_type not in _FORMATS:
            return self._targets_in(source)
        if source_type == "stored":
            df = source.read().drop("action")
        elif source_type == "csv":
            df = text_files.read_csv(self.spark, source, schema)
            if "site_id" in schema and "site_id" not in df.columns:
                df = df.select(
                    lit(DEFAULT_SITE_ID).cast("bigint").alias("site_id"), "*"
                )
        elif source_type == "parquet" and as_stored:
            return self.spark.read.parquet(source)
        else:
            return self.spark.read.load(source, source_type, to_ddl(schema))
        return df if as_stored else _conform_to_schema(df, table_name)

    def fingerprint(self, *table_names: str) -> tuple:
        """Return a value that changes when a file in these tables is added, removed or rewritten."""
        sources = [self._locate(table_name)[1] for table_name in table_names]
        paths = [source for source in sources if isinstance(source, str)]
        versions = (
            source.versions()[0].folder.path
            for source in sources
            if source not in paths
        )
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files.agg(digest).first()[0], *versions

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet or JSON table of raw text as a file stream."""
        file_format, path = self._locate(table_name, ("parquet", "json"))
        reader = self._stream_reader(files_per_batch)
        # A glob pattern lets the path match either a single file or a directory.
        pattern = f"{path.rpartition('/')[0]}/{{{table_name}.{file_format}}}"
        return self._for_parsing(
            table_name,
            reader.load(pattern, file_format, to_ddl(INPUT_TABLES[table_name])),
        )

    def log_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read game log lines as a stream. Lines from raw files have no `line_no` yet."""
        source_type, path = self._locate("gamelog_lines")
        if source_type == "raw":
            return text_files.read_lines_with_splits(
                self._stream_reader(files_per_batch), path, "*.txt"
            )
        return self.stream("gamelog_lines", files_per_batch)

    def _targets_in(self, source: str | StoredTable) -> DataFrame:
        """Extract targets from forecast documents, checkpointing to keep generated ids stable."""
        if isinstance(source, StoredTable):
            forecasts = source.read()
        else:
            forecasts = text_files.read_json(
                self.spark, source, documents.today_forecast_schema()
            )
        targets = documents.extract_targets(forecasts).fillna(
            {"site_id": DEFAULT_SITE_ID}
        )
        return checkpoint(_conform_to_schema(targets, "forecast_targets"))

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        # By default, Spark skips files more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _for_parsing(
        self, table_name: str, stream: DataFrame | None = None
    ) -> DataFrame:
        """Repartition a table so that parsing a few highly compressed files still uses all cores.

        Tables that already have enough partitions are unchanged, so large ones are never shuffled.
        """
        static_df = self.read(table_name)
        df = static_df if stream is None else stream
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if static_df.rdd.getNumPartitions() < parallelism
            else df
        )

    def _locate(
        self, table_name: str, formats: Sequence[str] = _FORMATS
    ) -> tuple[str, str | StoredTable]:
        """Return the source type (a file format, `raw` or `stored`) and the path or stored table."""
        source_name = _DERIVED_FROM.get(table_name, table_name)
        candidate_paths = {"raw": _RAW_PATHS.get(table_name)} | {
            fmt: f"{source_name}.{fmt}" for fmt in formats
        }
        for folder in self.folders:
            for source_type, relative_path in candidate_paths.items():
                if relative_path and folder.has(relative_path):
                    return source_type, (folder / relative_path).path
            for table in _find_candidate_tables(
                table_name, Workspace(self.spark, folder.path)
            ):
                if table.exists():
                    return "stored", table
        searched_paths = ", ".join(folder.path for folder in self.folders)
        raise InputError(
            f"{searched_paths} has no table {source_name} as {' or '.join(formats)}"
        )


def _find_candidate_tables(table_name: str, workspace: Workspace) -> list[StoredTable]:
    """List output tables usable as this input, in priority order: merged, loaded, single-season."""
    return {
        "gamestats": [
            workspace.table("games"),
            workspace.table("raw/gamestats"),
            workspace.screened("logged_games"),
        ],
        "gameday_weather": [
            workspace.table("daily_weather"),
            workspace.table("raw/gameday_weather"),
            workspace.table("enriched_weather"),
        ],
        "forecast_targets": [workspace.documents("today_forecast")],
        "readings": [workspace.screened("polled_observations")],
    }.get(table_name, [])


def with_declared_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Add any missing columns of the declared schema. Row ids are generated; the rest are null."""
    row_id = monotonically_increasing_id() + 1
    missing_columns = {
        column: row_id if column in _ROW_ID_COLUMNS else lit(None).cast(data_type)
        for column, data_type in INPUT_TABLES[table_name].items()
        if column not in df.columns
    }
    return df.withColumns(missing_columns)


def _conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    return with_declared_columns(df, table_name).select(*INPUT_TABLES[table_name])
