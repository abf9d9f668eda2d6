"""A catalog-registered Parquet table, with writes that are safe to retry after an interruption."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from marketlake.sources import files

# Marker column for data already partitioned by date into tasks of bounded size. It is written without a shuffle.
BLOCK = "_block"

# Per-table locks that keep an application's threads from reading a table while its catalog entry is being recreated.
_CATALOG_LOCKS: dict[str, RLock] = defaultdict(RLock)


def collect_distinct_dates(df: DataFrame, column: str = "ingestion_date") -> list[date]:
    """Return a column's distinct dates, sorted. Safe to collect, as the date range bounds the result size."""
    return sorted(
        day
        for (day,) in df.select(col(column).try_cast("date")).distinct().collect()
        if day
    )


def filter_by_dates(
    df: DataFrame, dates: Collection[date], column: str = "ingestion_date"
) -> DataFrame:
    """Filter to the given dates with a predicate that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return df.filter(f"{column} IN ({date_literals})" if dates else "false")


def mark_prepartitioned(df: DataFrame) -> DataFrame:
    """Mark a DataFrame whose source files each span few dates, so that it is written without a shuffle."""
    return df.withColumn(BLOCK, lit(0))


class TableVersion(NamedTuple):
    """Metadata for a table version: its storage slot (one of two folders), its schema and the writer's remark."""

    slot: int
    columns: str
    remark: str
    token: str

    @classmethod
    def of(cls, df: DataFrame, slot: int = 0, remark: str = "") -> TableVersion:
        schema_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in df.dtypes if name != BLOCK
        )
        return cls(slot, schema_ddl, remark, uuid.uuid4().hex)


class LostRowsError(RuntimeError):
    """Raised when the row count read back from a table differs from the number of rows just written."""


@dataclass(frozen=True)
class Table:
    """The table ``<database>.<name>``, stored under ``<folder>/<name>`` and partitioned by ``date_column``.

    A metadata file records the current version. The catalog is synced from that file, so every session
    can find the table and a rebuild takes effect atomically. Every write creates the table if it doesn't exist.
    Like any plain Parquet table, it doesn't support concurrent writers.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    date_column: str | None = "ingestion_date"

    @property
    def identifier(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def path(self) -> str:
        """The storage location of the current version."""
        return self._path_of(self.version())

    def note(self, suffix: str) -> str:
        """Return the path of this table's metadata file with the given suffix."""
        return f"{self.folder}/_notes/{self.name}.{suffix}"

    def version(self) -> TableVersion | None:
        """Return the current version, or None if the table hasn't been written."""
        return next(iter(self._versions()), None)

    def exists(self) -> bool:
        """Return whether the table exists, registering its current version in the session's catalog if needed."""
        catalog = self.spark.catalog
        with _CATALOG_LOCKS[self.identifier]:
            if not (version := self.version()):
                return False
            is_registered = catalog.tableExists(self.identifier)
            if (
                not is_registered
                or catalog.getTable(self.identifier).description != version.token
            ):
                self._register(version)
        return True

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered by date. Dates with a pending rewrite are read from staging."""
        df = self._published()
        if rewrite := self._unfinished_rewrite():
            staged_df, staged_dates = rewrite
            df = filter_by_dates(
                df, set(self._partitions()) - set(staged_dates), self.date_column
            ).unionByName(staged_df)
        return df if dates is None else filter_by_dates(df, dates, self.date_column)

    def dates(self) -> list[date]:
        """Return the sorted partition dates from the catalog and any pending rewrite. Partitions may be empty."""
        rewrite = self._unfinished_rewrite()
        return sorted({*self._partitions(), *(rewrite[1] if rewrite else ())})

    def discover_dates(self) -> None:
        """Register date partitions added by an application that uses a separate catalog."""
        self.spark.catalog.recoverPartitions(self.identifier)

    def replace(self, df: DataFrame, remark: str = "") -> None:
        """Replace all rows and the schema. Readers see the old version until the new one is complete.

        The new version overwrites the previous one, and the current version is retained for :meth:`roll_back`.
        """
        self.switch_to(self.write_aside(df, remark))

    def write_aside(self, df: DataFrame, remark: str = "") -> TableVersion:
        """Stage a new version without exposing it to readers. This is the first phase of :meth:`replace`."""
        self.finish_rewrite()
        versions = self._versions()
        if len(versions) > 1:
            self._record(versions[0])
        new_version = TableVersion.of(
            df, 1 - versions[0].slot if versions else 0, remark
        )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self._path_of(new_version))
        return new_version

    def switch_to(self, new_version: TableVersion) -> None:
        """Commit the most recently staged version as current. This is the second phase of :meth:`replace`."""
        self._record(
            new_version,
            *[
                version
                for version in self._versions()
                if version.slot != new_version.slot
            ],
        )

    def roll_back(self) -> None:
        """Restore the version from before the last :meth:`replace`. A second call undoes the rollback."""
        self.finish_rewrite()
        if len(versions := self._versions()) < 2:
            raise LookupError(f"table {self.identifier} has no earlier version")
        self._record(*reversed(versions))

    def append(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Append rows. Partitions for ``dates`` are registered first, so even a partial write is readable."""
        self.finish_rewrite()
        self._create_for(df)
        self._add_partitions(dates)
        self._writer(df).mode("append").saveAsTable(self.identifier)

    def append_missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        dates: Collection[date] | None = None,
    ) -> None:
        """Append only rows whose key isn't already in the table, making the load idempotent.

        Each key must belong to a single date. Only the dates in ``df`` are scanned; pass them if known.
        """
        self.finish_rewrite()
        if self.exists():
            dates = (
                collect_distinct_dates(df, self.date_column) if dates is None else dates
            )
            # An interrupted load may have written a new partition's files without registering it in the catalog.
            self._add_partitions(dates)
            df = df.drop(BLOCK).join(
                self.read(dates).select(*key_columns), list(key_columns), "left_anti"
            )
        self.append(df)

    def overwrite_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite only the partitions in ``dates`` that have rows in ``df`` (dynamic partition overwrite).

        Use this for data that a rerun can recompute from other tables. Otherwise use :meth:`rewrite_dates`.
        """
        self._create_for(df)
        self._add_partitions(dates)
        writer = self._writer(df, self.spark.table(self.identifier).columns)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )
        self.spark.catalog.refreshTable(self.identifier)

    def empty_dates(self, dates: Collection[date]) -> None:
        """Truncate the partitions for the given dates."""
        for day in sorted(set(dates).intersection(self._partitions() if dates else ())):
            nulls = ", ".join(
                "null"
                for name in self.spark.table(self.identifier).columns
                if name != self.date_column
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.identifier} {self._partition(day)} SELECT {nulls} WHERE false"
            )

    def rewrite_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Replace all rows for ``dates`` with ``df``, which may be derived from this table.

        Spark replaces a partition by deleting it and then moving the new files in, so an interruption in
        between would lose it. The rows are therefore staged first, and a manifest records their location
        until every partition has been replaced. Call :meth:`finish_rewrite` before reading rows to rewrite.
        """
        df = self._by_date(df)
        self._create_for(df)
        with files.working_folder(
            self.spark, f"{self.folder}/_staging", self.name
        ) as folder:
            staging_path = f"{folder}/rows"
            files.parquet_writer(df).save(staging_path)
            manifest = {
                "rows": staging_path,
                "dates": [day.isoformat() for day in dates],
            }
            files.write_text(self.spark, self.note("rewrite"), json.dumps(manifest))
            self._publish(
                self.spark.read.schema(df.schema).parquet(staging_path), dates
            )

    def finish_rewrite(self) -> None:
        """Complete any pending rewrite staged by an earlier run."""
        if rewrite := self._unfinished_rewrite():
            self._publish(*rewrite)

    def _unfinished_rewrite(self) -> tuple[DataFrame, list[date]] | None:
        if not (text := files.read_text(self.spark, self.note("rewrite"))):
            return None
        manifest = json.loads(text)
        return self.spark.read.parquet(manifest["rows"]), [
            date.fromisoformat(day) for day in manifest["dates"]
        ]

    def _publish(self, staged_df: DataFrame, dates: Collection[date]) -> None:
        counts = dict(
            staged_df.groupBy(col(self.date_column).cast("date")).count().collect()
        )
        self.overwrite_dates(mark_prepartitioned(staged_df), counts)
        self.empty_dates(set(dates) - set(counts))
        if (
            row_count := filter_by_dates(
                self._published(), dates, self.date_column
            ).count()
        ) != sum(counts.values()):
            raise LostRowsError(
                f"{self.identifier} shows {row_count} rows where {sum(counts.values())} were written"
            )
        files.write_text(self.spark, self.note("rewrite"), "")

    def _published(self) -> DataFrame:
        with _CATALOG_LOCKS[self.identifier]:
            if not self.exists():
                raise LookupError(f"table {self.identifier} hasn't been written yet")
            self.spark.catalog.refreshTable(self.identifier)
            return self.spark.table(self.identifier)

    def _partitions(self) -> list[date]:
        partitions = (
            self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
            if self.exists()
            else []
        )
        return [date.fromisoformat(row[0].partition("=")[2]) for row in partitions]

    def _versions(self) -> list[TableVersion]:
        """Return the current version, followed by the previous one if it is still retained."""
        return [
            TableVersion(*fields)
            for fields in json.loads(
                files.read_text(self.spark, self.note("versions")) or "[]"
            )
        ]

    def _record(self, *versions: TableVersion) -> None:
        files.write_text(self.spark, self.note("versions"), json.dumps(versions))
        self.exists()

    def _path_of(self, version: TableVersion | None) -> str:
        return f"{self.folder}/{self.name}/v{version.slot if version else 0}"

    def _create_for(self, df: DataFrame) -> None:
        if not self.exists():
            self._record(TableVersion.of(df))

    def _register(self, version: TableVersion) -> None:
        """Recreate the catalog entry for ``version``. The table is external, so dropping it deletes no files."""
        path, sql = self._path_of(version), self.spark.sql
        files.ensure_folder(self.spark, path)
        partition_clause = (
            f"PARTITIONED BY ({self.date_column})" if self.date_column else ""
        )
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {_location_clause(self.folder)}"
        )
        sql(f"DROP TABLE IF EXISTS {self.identifier}")
        # Appends use the table's options, not the writer's.
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in files.COMPRESSION.items()
        )
        table_clauses = f"OPTIONS ({options}) {partition_clause} {_location_clause(path)} COMMENT '{version.token}'"
        sql(
            f"CREATE TABLE {self.identifier} ({version.columns}) USING parquet {table_clauses}"
        )
        if self.date_column:
            self.discover_dates()

    def _add_partitions(self, dates: Collection[date]) -> None:
        if dates and (
            specs := " ".join(
                map(self._partition, sorted(set(dates).difference(self._partitions())))
            )
        ):
            self.spark.sql(f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {specs}")

    def _partition(self, day: date) -> str:
        return f"PARTITION ({self.date_column} = '{day.isoformat()}')"

    def _writer(
        self, df: DataFrame, columns: Sequence[str] = ("*",)
    ) -> DataFrameWriter:
        writer = files.parquet_writer(self._by_date(df, columns))
        return writer.partitionBy(self.date_column) if self.date_column else writer

    def _by_date(self, df: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
        projected_df = df.select(*columns).drop(BLOCK)
        if not self.date_column or BLOCK in df.columns:
            return projected_df
        # Rebalancing writes one file for a small partition and splits a skewed one across many tasks.
        return projected_df.hint("rebalance", col(self.date_column))


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
