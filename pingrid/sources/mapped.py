"""A source table and the mapping from its columns to canonical column names (roles)."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from pingrid.files import Folder
from pingrid.functions.time import MICROSECOND, Calendar, Span, extent
from pingrid.schemas import Schema, to_ddl

_IDENTIFIER_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"
QUALIFIED_NAME_PATTERN = rf"{_IDENTIFIER_PATTERN}(\.{_IDENTIFIER_PATTERN})*"

# This column can be string or binary, and keeps its source type.
_GEOMETRY_COLUMN = "geom"

# Number of concurrent database reads, unless the source overrides it.
DEFAULT_CONNECTIONS = 8

# Largest possible offset between two time zones.
_MAX_TIMEZONE_DIFF_HOURS = 26

# Strings that are safe to single-quote without escaping in any SQL dialect.
_PLAIN_TEXT_PATTERN = re.compile(r"[\w ./:-]*", re.ASCII)


class SourceError(ValueError):
    """Raised when a source is misconfigured or is missing required columns."""


def _validate_name(name: object, pattern: str, kind: str) -> None:
    if not (isinstance(name, str) and re.fullmatch(pattern, name)):
        raise SourceError(f"Malformed {kind} name: {name!r}")


@dataclass(frozen=True)
class Source:
    """A data source backed by files at ``path``, a ``table`` or a ``query``.

    Tables and queries are resolved by Spark or, with the ``jdbc`` format, by a database. In both
    cases, predicates on time, endpoint and ID are pushed down to the source. ``columns`` maps
    canonical column names to source column names; unmapped columns use their canonical names.
    ``options`` are passed to Spark's reader and may contain credentials. ``declared_types`` states
    that the files already have the canonical types, so schema inference is skipped and no files
    need to exist.

    For a log partitioned by event date, ``day_column`` is the partition column, and a load lists
    and reads only the partitions it needs. A JDBC log, or any other log with ``connections`` set,
    is read in time ranges of about ``piece_rows`` rows, ``connections`` ranges at a time.
    ``zone`` is the time zone of the date partitions and of database timestamps. When the database
    selects rows by this log's timestamps, the range is padded by ``clock_margin_hours`` on each
    side. The default covers any time zone mismatch.
    """

    path: str | None = None
    table: str | None = None
    query: str | None = None
    format: str = "parquet"
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    declared_types: bool = False
    day_column: str | None = None
    zone: str = "UTC"
    connections: int | None = None
    piece_rows: int | None = None
    clock_margin_hours: float = _MAX_TIMEZONE_DIFF_HOURS

    def __post_init__(self) -> None:
        if sum(map(bool, (self.path, self.table, self.query))) != 1:
            raise SourceError(
                "A source needs exactly one of a path, a table and a query"
            )
        if self.table:
            _validate_name(self.table, QUALIFIED_NAME_PATTERN, "table")
        for name in (
            *self.columns,
            *self.columns.values(),
            *filter(None, [self.day_column]),
        ):
            _validate_name(name, _IDENTIFIER_PATTERN, "column")
        if any(
            size is not None and size < 1
            for size in (self.connections, self.piece_rows)
        ):
            raise SourceError("connections and piece_rows are at least 1")
        if self.clock_margin_hours < 0:
            raise SourceError("clock_margin_hours cannot be negative")
        Calendar(self.zone)

    @property
    def is_plain_files(self) -> bool:
        """Whether the source consists only of independently readable files at ``path``."""
        return bool(self.path) and self.format in (
            "avro",
            "csv",
            "json",
            "orc",
            "parquet",
        )

    @property
    def parallel_reads(self) -> int | None:
        """Number of time ranges read concurrently, or None if Spark partitions the read itself."""
        is_partitioned = self.format != "jdbc" or "partitioncolumn" in map(
            str.lower, self.options
        )
        return self.connections or (None if is_partitioned else DEFAULT_CONNECTIONS)

    def shares_database(self, other: "Source") -> bool:
        """Return whether both sources share a JDBC URL and user, allowing join pushdown."""
        same_login = all(
            self.options.get(k) == other.options.get(k) for k in ("url", "user")
        )
        return self.format == other.format == "jdbc" and same_login

    def read(
        self,
        spark: SparkSession,
        schema: Schema,
        optional_columns: Collection[str] = (),
        around: Span | None = None,
    ) -> DataFrame:
        """Read the source with the column order and types of ``schema``.

        Missing ``optional_columns`` are omitted. If the source has a ``day_column``, only the
        partitions that overlap the ``around`` span are read.
        """
        return self._as_roles(
            self._rows(spark, schema, around), schema, optional_columns
        )

    def read_whole(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the canonical columns, followed by the remaining source columns unchanged."""
        df = self._rows(spark, schema, None)
        mapped = {name.lower() for name in (*schema, *self.columns.values())}
        return self._as_roles(
            df, schema, (), [c for c in df.columns if c.lower() not in mapped]
        )

    def read_ranges(
        self, spark: SparkSession, schema: Schema, time: str, ranges: Sequence[Span]
    ) -> DataFrame:
        """Read consecutive ranges of the canonical column ``time``, with one read per range."""
        if self.format == "jdbc":
            df = self._fetch(
                spark, self._conditions(self.columns.get(time, time), ranges)
            )
            df = self._as_roles(self._on_days(df, extent(ranges)), schema, ())
        else:
            source_df = self.read(spark, schema, around=extent(ranges))
            df = reduce(
                DataFrame.union, (source_df.filter(span.holds(time)) for span in ranges)
            )
        return df.filter(extent(ranges).holds(time)).coalesce(
            self.parallel_reads or len(ranges)
        )

    def keys_by_range(
        self,
        key: str,
        time: str,
        ranges: Sequence[Span],
        **filters: Collection[str] | None,
    ) -> list[str]:
        """Build one standard SQL query per consecutive range for the keys first seen in it.

        Each key is therefore returned by exactly one query. ``filters`` maps canonical columns to
        their allowed values; a filter applies only if its values are known and need no escaping.
        """
        key, time = (self.columns.get(name, name) for name in (key, time))
        in_lists = {
            self.columns.get(name, name): ", ".join(
                f"'{value}'" for value in sorted(values)
            )
            for name, values in filters.items()
            if values and all(map(_PLAIN_TEXT_PATTERN.fullmatch, values))
        }

        def build_scan_sql(alias: str, start: str, end: str) -> str:
            predicates = [f"{time} >= {start}", f"{time} < {end}"]
            predicates += (
                f"{column} IN ({values})" for column, values in in_lists.items()
            )
            relation = self.table or f"({self.query}\n)"
            return f"{relation} AS {alias} WHERE " + " AND ".join(
                f"{alias}.{p}" for p in predicates
            )

        margin = timedelta(hours=self.clock_margin_hours)
        full_span = extent(ranges)
        starts = (span.start for span in ranges[1:])
        bounds = self._clock_times(
            [full_span.start - margin, *starts, full_span.end + margin]
        )
        return [
            f"SELECT own.{key} FROM {build_scan_sql('own', start, end)} AND NOT EXISTS "
            f"(SELECT 1 FROM {build_scan_sql('earlier', bounds[0], start)} AND earlier.{key} = own.{key})"
            for start, end in pairwise(bounds)
        ]

    def read_keys(
        self, spark: SparkSession, schema: Schema, key: str, key_queries: Sequence[str]
    ) -> DataFrame:
        """Read the rows whose canonical column ``key`` matches one of the disjoint ``key_queries``.

        Each query is a separate JDBC read, which the database can serve from an index on the key.
        """
        predicates = [
            f"{self.columns.get(key, key)} IN ({query})" for query in key_queries
        ]
        df = self._as_roles(self._fetch(spark, predicates), schema, ())
        return df.coalesce(self.connections or DEFAULT_CONNECTIONS)

    def files(self, spark: SparkSession) -> DataFrame:
        """List each ``file`` at ``path`` without reading it.

        ``stamp`` is a metadata fingerprint that changes when the file is rewritten.
        """
        files_df = spark.read.options(**self.options).load(self.path, "binaryFile")
        fingerprint_fields = "file_path, file_size, unix_millis(file_modification_time)"
        metadata_df = files_df.select("_metadata.*").selectExpr(
            "file_path AS file", f"concat_ws(' ', {fingerprint_fields}) AS stamp"
        )
        return metadata_df.coalesce(spark.sparkContext.defaultParallelism)

    def read_stream(
        self, spark: SparkSession, schema: Schema, files_per_batch: int
    ) -> DataFrame:
        """Stream the files arriving at ``path`` in micro-batches of bounded size."""
        if not self.path:
            raise SourceError(f"A stream needs a path, not {self.table or 'a query'}")
        reader = spark.readStream.schema(self._source_ddl(schema)).format(self.format)
        reader = reader.option("maxFilesPerTrigger", files_per_batch).options(
            **self.options
        )
        return self._as_roles(reader.load(self.path), schema, ())

    @property
    def _relation(self) -> str:
        # Wrapping the query in a subquery makes any DML or DDL statement a syntax error.
        return self.table or f"({self.query}\n) AS given"

    def _rows(
        self, spark: SparkSession, schema: Schema, around: Span | None
    ) -> DataFrame:
        reader = spark.read.options(**self.options)
        if self.format == "jdbc":
            df = reader.format("jdbc").option("dbtable", self._relation).load()
        elif self.query:
            try:
                df = spark.sql(f"SELECT * FROM {self._relation}")
            except AnalysisException as error:
                raise SourceError(f"The source query cannot be run: {error}") from error
        elif self.table:
            df = reader.table(self.table)
        else:
            if self.declared_types or self.format == "json":
                reader = reader.schema(self._source_ddl(schema))
            df = self._load(spark, reader.format(self.format), around)
        return self._on_days(df, around)

    def _fetch(self, spark: SparkSession, predicates: list[str]) -> DataFrame:
        properties = {name: str(value) for name, value in self.options.items()}
        return spark.read.jdbc(
            properties.pop("url"),
            self._relation,
            predicates=predicates,
            properties=properties,
        )

    def _days(self, span: Span) -> list[str]:
        calendar = Calendar(self.zone)
        return [
            str(calendar.date_of(ts)) for ts in (span.start, span.end - MICROSECOND)
        ]

    def _load(
        self, spark: SparkSession, reader: DataFrameReader, around: Span | None
    ) -> DataFrame:
        """Load only the relevant partition paths, since Spark lists every file before pruning."""
        if around and self.day_column:
            first, last = (f"{self.day_column}={day}" for day in self._days(around))
            if partitions := Folder(spark, self.path).names(
                f"{self.day_column}=????-??-??"
            ):
                # If no partition matches, use the latest for its schema; its rows are filtered out.
                selected = [p for p in partitions if first <= p <= last] or partitions[
                    -1:
                ]
                paths = [f"{self.path}/{partition}" for partition in selected]
                return reader.option("basePath", self.path).load(paths)
        return reader.load(self.path)

    def _on_days(self, df: DataFrame, around: Span | None) -> DataFrame:
        if not (around and self.day_column):
            return df
        if self.day_column.lower() not in map(str.lower, df.columns):
            if self.path and not df.inputFiles():
                return df
            raise SourceError(
                f"There is no day column {self.day_column!r} among {df.columns}"
            )
        date_expr, (first, last) = f"date(`{self.day_column}`)", self._days(around)
        return df.filter(
            f"{date_expr} >= DATE '{first}' AND {date_expr} <= DATE '{last}'"
        )

    def _clock_times(self, timestamps: Iterable[datetime]) -> list[str]:
        """Return sorted, distinct standard SQL timestamp literals in the database's time zone."""
        tz = Calendar(self.zone).timezone
        return sorted(
            {
                f"TIMESTAMP '{ts.astimezone(tz):%Y-%m-%d %H:%M:%S.%f}'"
                for ts in timestamps
            }
        )

    def _conditions(self, column: str, ranges: Sequence[Span]) -> list[str]:
        """Build a standard SQL predicate for each range.

        The first and last are open-ended, and Spark adds the outer bounds to every read. Each row
        thus matches exactly one predicate, whichever time zone the database uses for the bounds.
        """
        bounds = self._clock_times(span.start for span in ranges[1:])
        if not bounds:
            return [f"{column} IS NOT NULL"]
        inner = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        )
        return [f"{column} < {bounds[0]}", *inner, f"{column} >= {bounds[-1]}"]

    def _source_ddl(self, schema: Schema) -> str:
        return to_ddl(
            {self.columns.get(name, name): dtype for name, dtype in schema.items()}
        )

    def _as_roles(
        self,
        df: DataFrame,
        schema: Schema,
        optional_columns: Collection[str],
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        source_label = self.path or self.table or "The source query"
        if unknown := sorted(set(self.columns) - set(schema)):
            raise SourceError(
                f"{source_label}: unknown roles {unknown}; the roles are {list(schema)}"
            )
        source_types = {name.lower(): dtype for name, dtype in df.dtypes}
        select_exprs = []
        for canonical_name, dtype in schema.items():
            name = self.columns.get(canonical_name, canonical_name)
            if (
                canonical_name == _GEOMETRY_COLUMN
                and source_types.get(name.lower()) == "binary"
            ):
                select_exprs.append(f"`{name}` AS `{canonical_name}`")
            elif name.lower() in source_types:
                select_exprs.append(f"CAST(`{name}` AS {dtype}) AS `{canonical_name}`")
            elif (
                canonical_name in self.columns or canonical_name not in optional_columns
            ):
                raise SourceError(
                    f"{source_label} has no column {name!r} for {canonical_name!r}: {df.columns}"
                )
        return df.selectExpr(*select_exprs, *(f"`{name}`" for name in extra_columns))
