"""Versioned Parquet tables, stored as one numbered directory per version.

Every write goes to a new directory, which is committed once Spark writes its ``_SUCCESS`` marker.
A job that fails mid-write therefore leaves the table unchanged and is safe to retry. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vidalens.files import Files, escape_glob

logger = logging.getLogger(__name__)

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/v(?P<version>[0-9]+)-[0-9a-f]+)/_SUCCESS"
)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


class VersionedTable:
    """A Parquet table stored in ``<root>/v<number>-<attempt>`` directories.

    Use ``read_latest`` for snapshots, ``read_all`` for appended batches, and
    ``read_latest_partitions`` when versions overwrite individual partitions. The directories
    avoid Hive-style partition names, so reading the root directly fails instead of combining all
    snapshots. A table with no committed versions reads as empty if a schema is given, and
    otherwise cannot be read.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str | None = None
    ) -> None:
        self._spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, self.root)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: list[str] = []

    def _folders(self) -> dict[int, str]:
        markers = self._files.glob(f"{escape_glob(self.root)}/v*/_SUCCESS")
        matches = filter(None, map(_SUCCESS_MARKER_PATTERN.fullmatch, markers))
        return {int(match["version"]): match["folder"] for match in matches}

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._folders())

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return version in self._folders()

    def latest(self) -> int | None:
        """Return the highest committed version, or None if there is none."""
        return max(self._folders(), default=None)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> int:
        """Write a version, by default the next one. Skip the write if it is already committed."""
        committed_versions = self._folders()
        if version is None:
            version = max(committed_versions, default=-1) + 1
        if version not in committed_versions:
            version_dir = f"{self.root}/v{version:06}-{uuid4().hex[:8]}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.options(**options).parquet(
                version_dir, partitionBy=list(partition_by) or None
            )
            self._schema = df.schema
            self._written.append(version_dir)
            logger.info("saved %s", version_dir)
        return version

    def retire(self, keep: int) -> None:
        """Delete snapshots written by this instance, except the latest ``keep`` (at least one)."""
        while len(self._written) > max(keep, 1):
            self._files.remove(self._written.pop(0))

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            if self._schema is None:
                raise FileNotFoundError(f"no finished table in {self.root}")
            return empty_dataframe(self._spark, self._schema)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*map(escape_glob, paths))

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given committed versions."""
        version_dirs = self._folders()
        return self._scan([version_dirs[version] for version in versions])

    def read_latest(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read(self.versions()[-1:])

    def read_all(self) -> DataFrame:
        """Read all appended batches."""
        return self._scan(self._folders().values())

    def _partition_folders(self) -> dict[int, dict[str, str]]:
        def list_partitions(version_dir: str) -> dict[str, str]:
            paths = self._files.glob(f"{escape_glob(version_dir)}/*=*")
            return {path.rpartition("/")[2]: path for path in paths}

        return {
            version: list_partitions(path)
            for version, path in sorted(self._folders().items())
        }

    def read_latest_partitions(self) -> DataFrame:
        """Read the latest version of each partition, without the partition column."""
        return self._scan(reduce(or_, self._partition_folders().values(), {}).values())

    def read_partition_history(
        self, name: str
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield a pair for each version that contains the partition ``name``.

        Each pair holds all partition names in that version and the requested partition's rows.
        """
        for partitions in self._partition_folders().values():
            if name in partitions:
                yield list(partitions), self._scan([partitions[name]])


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Atomically replace the table at ``root`` and return the saved snapshot."""
    table = VersionedTable(df.sparkSession, root)
    return table.read([table.write(df, partition_by=partition_by)])


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest snapshot published at ``root``."""
    return VersionedTable(spark, root).read_latest()
