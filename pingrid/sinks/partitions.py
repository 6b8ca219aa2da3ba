"""Partitioned file datasets, appended to and overwritten per partition by Spark's own committer.

Tasks write to a hidden staging directory, and files are committed only after all tasks succeed.
Any tool can therefore read the dataset directly, and a failed write leaves it unchanged. If a job
is killed mid-commit, the next writer completes the commit. Until then, this module reads the
dataset as if the commit had finished.
"""

import secrets
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pingrid.files import Folder
from pingrid.frames import conform_to_schema, create_literal_df
from pingrid.schemas import Schema, to_ddl

# CSV options that preserve line breaks, quotes, backslashes, outer whitespace and microseconds.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}

# Spark's null partition name, and two underscore-prefixed paths that its readers ignore.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DESCRIPTION, _SET_ASIDE = "_LAYOUT", "_set_aside"

# Spark writes this marker to its staging directory once all files of an overwrite are staged.
_STAGING_SUCCESS_GLOB = ".spark-staging-*/_SUCCESS"
_DYNAMIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Prevents concurrent steps from reading partially written layout metadata.
_metadata_lock = Lock()


def get_format_options(file_format: str) -> Mapping[str, str]:
    """Return the Spark reader and writer options for a file format."""
    return LOSSLESS_CSV_OPTIONS if file_format == "csv" else {}


def generate_timestamped_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{secrets.token_hex(4)}"


def _parse_partition_value(subfolder: str) -> str:
    return subfolder.partition("/")[0].partition("=")[2]


@dataclass(frozen=True, eq=False)
class PartitionedDataset:
    """A dataset with Hive-style partitioning on the ``by`` columns, which ``schema`` must include.

    A partition is identified by the string value of the first partition column, and ``rule``
    describes how that value is derived. A directory written with a different rule, an incompatible
    schema or another program is rejected, since partially overwriting it would lose rows.

    With ``one_writer``, an overwrite counts as committed once all its files are staged, even if the
    job dies before moving them into place. The writer must call ``recover`` before every write.
    """

    spark: SparkSession
    path: str
    schema: Schema
    by: Sequence[str]
    rule: str
    format: str = "parquet"
    one_writer: bool = False

    def names(self) -> list[str]:
        """Return the existing partition values, sorted."""
        return sorted(set(map(_parse_partition_value, self._subfolders())))

    def names_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            partition for (partition,) in df.select(self._name).distinct().collect()
        ]

    def among(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self._name.isin(list(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in the others."""
        self._check_description()
        paths_by_base = defaultdict(list)
        for subfolder, base_path in self._subfolders().items():
            if partitions is None or _parse_partition_value(subfolder) in partitions:
                paths_by_base[base_path].append(f"{base_path}/{subfolder}")
        if not paths_by_base:
            return create_literal_df(self.spark, [], self.schema)
        return reduce(
            DataFrame.union, (self._scan(*item) for item in paths_by_base.items())
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. Concurrent appends are not supported."""
        # With the default attempt id, files left by a killed job would also be committed.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").save(self.path)

    def overwrite(
        self, df: DataFrame, replace_partitions: Collection[str] = ()
    ) -> None:
        """Dynamically overwrite the partition directories in ``df``, which may be read from them.

        ``replace_partitions`` are replaced in full. Their subdirectories that receive no rows are
        moved to a hidden backup directory, so an empty input never deletes the only copy of data.
        """
        subpartition_glob = "/*=*" * (len(self.by) - 1)
        file_glob = (
            f"{self.by[0]}={{{','.join(replace_partitions)}}}{subpartition_glob}/part-*"
        )
        old_files = set(self._folder.names(file_glob)) if replace_partitions else set()
        self._writer(df).options(**_DYNAMIC_OVERWRITE_OPTIONS).mode("overwrite").save(
            self.path
        )
        if old_files:
            backup_dir = generate_timestamped_name()
            stale_files = old_files.intersection(self._folder.names(file_glob))
            for subfolder in {file.rpartition("/")[0] for file in stale_files}:
                self._folder.move(subfolder, f"{_SET_ASIDE}/{backup_dir}/{subfolder}")

    def recover(self) -> None:
        """Complete an overwrite whose job was killed while Spark was committing its partitions.

        Spark deletes a partition directory before moving in the new one, so the staging directory
        may hold the only copy of some rows. Directories replaced here are backed up. Without
        ``one_writer`` this is a no-op, as the staging directory may belong to a running job.
        """
        if pending := self._waiting():
            backup_dir = generate_timestamped_name()
            existing = set(self._folder.names(self._levels))
            for subfolder, staging_dir in pending.items():
                if subfolder in existing:
                    self._folder.move(
                        subfolder, f"{_SET_ASIDE}/{backup_dir}/{subfolder}"
                    )
                self._folder.move(f"{staging_dir}/{subfolder}", subfolder)

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Compact partitions into fewer, larger files without changing their rows."""
        self.recover()
        if self.names():
            self.overwrite(self.read(partitions).hint("rebalance", *self.by))

    def superseded_folders(self) -> list[str]:
        """Return the backup directories created by ``overwrite`` and ``recover``."""
        return [f"{self.path}/{name}" for name in self._folder.names(f"{_SET_ASIDE}/*")]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _levels(self) -> str:
        return "/".join(f"{column}=*" for column in self.by)

    def _waiting(self) -> dict[str, str]:
        """Map each unmoved partition path of a fully staged overwrite to its staging directory."""
        success_markers = (
            self._folder.names(_STAGING_SUCCESS_GLOB) if self.one_writer else []
        )
        return {
            staged_path.removeprefix(f"{staging_dir}/"): staging_dir
            for staging_dir in (marker.partition("/")[0] for marker in success_markers)
            for staged_path in self._folder.names(f"{staging_dir}/{self._levels}")
        }

    def _subfolders(self) -> dict[str, str]:
        """Map each current partition directory to its base path, preferring staged versions."""
        pending = {
            name: f"{self.path}/{staging_dir}"
            for name, staging_dir in self._waiting().items()
        }
        committed = self._folder.names(self._levels if pending else f"{self.by[0]}=*")
        return dict.fromkeys(committed, self.path) | pending

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.options(
            basePath=base_path, **get_format_options(self.format)
        )
        return (
            reader.schema(to_ddl(self.schema))
            .load(paths, self.format)
            .select(*self.schema)
        )

    @property
    def _name(self) -> Column:
        return coalesce(col(self.by[0]).cast("string"), lit(_NULL_PARTITION))

    @property
    def _description(self) -> list[str]:
        return [f"{self.by[0]}: {self.rule}", *map(" ".join, self.schema.items())]

    def _check_description(self, *, renew: bool = False) -> None:
        with _metadata_lock:
            stored_layout = self._folder.lines(_DESCRIPTION)
            if missing := [
                line for line in stored_layout if line not in self._description
            ]:
                raise ValueError(
                    f"{self.path} may gain columns, but it was written with {missing}"
                )
            if not stored_layout and self._folder.names("[^._]*"):
                raise ValueError(
                    f"{self.path} holds files that were not written as this table"
                )
            if renew and stored_layout != self._description:
                self._folder.write_lines(_DESCRIPTION, self._description)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._check_description(renew=True)
        writer = df.write.partitionBy(*self.by)
        return writer.format(self.format).options(**get_format_options(self.format))


class Journal:
    """A small table with one partition per ``entry``. Supports concurrent writers."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark, self.schema = spark, schema
        storage_schema = {**schema, "entry": "string"}
        self._files = PartitionedDataset(
            spark, path, storage_schema, ["entry"], "one per write"
        )

    def entries(self) -> list[str]:
        """Return the sorted entry names. Auto-generated names sort chronologically."""
        return self._files.names()

    def read(self, *, with_entry: bool = False) -> DataFrame:
        """Read the rows of all entries."""
        return self._files.read().select(*self.schema, *["entry"] * with_entry)

    def add(
        self, rows: DataFrame | Sequence[Mapping], entry: str | None = None
    ) -> None:
        """Atomically write a DataFrame or a few records, replacing any entry with the same name."""
        if not isinstance(rows, DataFrame):
            rows = create_literal_df(self.spark, rows, self.schema)
        entry_df = conform_to_schema(rows, self.schema).withColumn(
            "entry", lit(entry or generate_timestamped_name())
        )
        self._files.overwrite(entry_df)
