"""The jobs' input tables, each opened lazily on first access."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pingrid import schemas
from pingrid.execution import run_concurrently
from pingrid.files import Folder
from pingrid.functions.time import Span
from pingrid.sources.mapped import Source, SourceError

SCHEMAS = {
    "request_logs": schemas.REQUESTS,
    "response_logs": schemas.RESPONSES,
    "session_activities": schemas.SESSIONS,
    "submissions": schemas.SUBMISSIONS,
    "surveys": schemas.SURVEYS,
    "admin_areas": schemas.AREAS,
    "area_geoms": schemas.SHAPES,
    "api_types": schemas.ENDPOINTS,
    "report_segments": schemas.SEGMENTS,
    "stored_hits": schemas.HITS,
    "stored_submissions": schemas.LOCATED_SUBMISSIONS,
    "run_ledger": schemas.LEDGER,
}

# Event time column of each log table. These tables grow without bound.
EVENT_TIME_COLUMNS = {
    "request_logs": "created_at",
    "response_logs": "created_at",
    "session_activities": "created_at",
    "submissions": "server_created_at",
}

# Columns that older or simpler deployments do not have.
OPTIONAL_COLUMNS = {
    "admin_areas": ("to_date",),
    "area_geoms": ("aa_order", "to_date"),
    "stored_hits": ("created_at",),
    "stored_submissions": tuple(schemas.LOCATED_SUBMISSIONS),
}


def folder_sources(base_path: str) -> dict[str, Source]:
    """Build the sources for a directory that stores each table as ``<name>.parquet``."""
    return {
        name: Source(path=f"{base_path.rstrip('/')}/{name}.parquet") for name in SCHEMAS
    }


class Inputs:
    """Source tables by name. Files are listed once per table, so a run sees a single snapshot."""

    def __init__(self, spark: SparkSession, sources: Mapping[str, Source]) -> None:
        self.spark = spark
        self._sources = sources
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, base_path: str) -> "Inputs":
        """Create inputs from a directory that stores each table as ``<name>.parquet``."""
        return cls(spark, folder_sources(base_path))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.latest(name)
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Open several tables, listing their files concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def latest(self, name: str) -> DataFrame:
        """Read a fresh snapshot of the table, as long-running streams require."""
        return self.source(name).read(
            self.spark, SCHEMAS[name], OPTIONAL_COLUMNS.get(name, ())
        )

    def around(self, name: str, span: Span | None) -> DataFrame:
        """Read a log table, pruned to the days that overlap ``span`` if partitioned by date."""
        source = self.source(name)
        if span and source.day_column:
            return source.read(self.spark, SCHEMAS[name], around=span)
        return self[name]

    def in_ranges(self, name: str, ranges: Sequence[Span]) -> DataFrame:
        """Read consecutive time ranges of a log table, pushing each down as a separate read."""
        return self.source(name).read_ranges(
            self.spark, SCHEMAS[name], EVENT_TIME_COLUMNS[name], ranges
        )

    def logs(self) -> dict[str, DataFrame]:
        """Read all available log tables, including the columns that no job uses."""
        available_logs = (
            name for name in EVENT_TIME_COLUMNS if self.if_present(name) is not None
        )
        return {
            name: self.source(name).read_whole(self.spark, SCHEMAS[name])
            for name in available_logs
        }

    def if_present(self, name: str) -> DataFrame | None:
        """Return the table, or None if it is not configured or does not exist yet."""
        source = self._sources.get(name)
        if source is None:
            return None
        if source.path:
            exists = Folder(self.spark, source.path).exists()
        elif source.table and source.format != "jdbc":
            exists = self.spark.catalog.tableExists(source.table)
        else:
            exists = True
        return self[name] if exists else None

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream of incoming files."""
        return self.source(name).read_stream(self.spark, SCHEMAS[name], files_per_batch)

    def source(self, name: str) -> Source:
        """Return the source configuration of a table."""
        if name not in self._sources:
            raise SourceError(f"No source is configured for {name}")
        return self._sources[name]
