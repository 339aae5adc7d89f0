"""Manifest-based table storage that commits job outputs atomically.

A job writes each table to a new directory, ``<location>/<table>/<commit>-<token>``, and commits by
creating a small manifest in ``<location>/_commits`` that lists every table's directories. Readers
use the latest manifest. As a result, an interrupted job changes nothing and can be rerun safely, readers
never see a partial load, and a retry of a completed run is detected by its run ID.

Nothing is overwritten or deleted. Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raillake.operators.dedup import keep_first
from raillake.operators.joins import lookup, union_all
from raillake.runtime import new_scratch_folder, run_concurrently
from raillake.sources.delimited import read_written_csv, write_csv
from raillake.sources.files import Files

# Tiered compaction: directories are merged once this many contain the same number of appends. This keeps
# both the directory count per table and the number of rewrites per row logarithmic.
FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class ManifestEntry:
    """Manifest metadata for one table."""

    folders: dict[str, int]
    """The table's directories, oldest first, mapped to the number of appends each contains."""
    columns: str | None = None
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)


class Snapshot:
    """A view of a store's tables as of a single commit."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        number: int,
        entries: dict[str, ManifestEntry],
    ):
        self.spark = spark
        self.location = location
        self.number = number
        self.entries = entries

    def __contains__(self, table: str) -> bool:
        return table in self.entries

    def folder(self, table: str) -> str:
        """Return the latest directory of a table, export or model."""
        return self._paths(self._entry(table))[-1]

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by a semi join with ``matching``.

        ``matching`` contains a subset of the key columns. An upserted table is filtered before it is
        deduplicated to the latest row per key, so unmatched rows are never shuffled.
        """
        return self._rows(self._entry(table), matching)

    def _entry(self, table: str) -> ManifestEntry:
        if table not in self.entries:
            raise FileNotFoundError(
                f"Nothing named {table!r} is published in {self.location}"
            )
        return self.entries[table]

    def _paths(self, entry: ManifestEntry) -> list[str]:
        return [f"{self.location}/{folder}" for folder in entry.folders]

    def _rows(
        self, entry: ManifestEntry, matching: DataFrame | None = None
    ) -> DataFrame:
        schema, paths = entry.columns, self._paths(entry)
        needs_dedup = bool(entry.key) and len(paths) > 1
        if entry.file_format == "csv":
            df = read_written_csv(self.spark, paths, schema)
        elif needs_dedup:
            df = union_all(
                self.spark.read.schema(schema)
                .parquet(path)
                .withColumn("_age", F.lit(age))
                for age, path in enumerate(reversed(paths))
            )
        else:
            df = self.spark.read.schema(schema).parquet(*paths)
        if matching is not None:
            df = lookup(df, matching.distinct(), matching.columns, "semi").selectExpr(
                df.columns
            )
        return keep_first(df, entry.key, ["_age"]).drop("_age") if needs_dedup else df


class Commit(Snapshot):
    """A pending snapshot that can read its own writes. Other readers see them only once it is published.

    Each write method returns the rows it wrote, read back from storage.
    """

    def new_folder(self, name: str) -> str:
        """Reserve a directory for files that replace ``name``, such as a model."""
        self.entries[name] = ManifestEntry({self._fresh(name): 1}, file_format="files")
        return self.folder(name)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the contents of a Parquet table with ``df``."""
        self.entries[table] = self._write(table, df)
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables, writing them concurrently."""
        writes = [partial(self.replace, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def export_csv(self, table: str, df: DataFrame) -> DataFrame:
        """Replace ``table`` with ``df``, written as a directory of CSV files with headers."""
        self.entries[table] = ManifestEntry(
            {self._fresh(table): 1}, _to_schema_ddl(df), "csv"
        )
        write_csv(df, self.folder(table))
        return self.read(table)

    def append(self, table: str, df: DataFrame, merge: bool = True) -> DataFrame:
        """Append rows to a table, creating it if needed. ``merge=False`` disables compaction of existing files."""
        return self.upsert(table, df, key=(), merge=merge)

    def upsert(
        self, table: str, df: DataFrame, key: Sequence[str], merge: bool = True
    ) -> DataFrame:
        """Upsert rows into a table, replacing existing rows that have the same ``key``."""
        if table in self and self.entries[table].columns != _to_schema_ddl(df):
            raise ValueError(
                f"{table} holds {self.entries[table].columns}, not {_to_schema_ddl(df)}"
            )
        new_entry = self._write(table, df)
        existing_folders = self.entries[table].folders if table in self else {}
        combined_entry = replace(
            new_entry, folders={**existing_folders, **new_entry.folders}, key=list(key)
        )
        self.entries[table] = (
            self._merged(table, combined_entry) if merge else combined_entry
        )
        return self._rows(new_entry)

    def _fresh(self, table: str) -> str:
        return f"{table}/{self.number:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, table: str, df: DataFrame, appends: int = 1) -> ManifestEntry:
        entry = ManifestEntry({self._fresh(table): appends}, _to_schema_ddl(df))
        df.write.parquet(*self._paths(entry))
        return entry

    def _merged(self, table: str, entry: ManifestEntry) -> ManifestEntry:
        folders = list(entry.folders.items())
        older_folders = dict(folders[:-FOLDERS_PER_MERGE])
        to_compact = dict(folders[-FOLDERS_PER_MERGE:])
        if len(to_compact) < FOLDERS_PER_MERGE or len(set(to_compact.values())) > 1:
            return entry
        df = self._rows(replace(entry, folders=to_compact))
        compacted_entry = self._write(table, df, appends=sum(to_compact.values()))
        return self._merged(
            table, replace(entry, folders={**older_folders, **compacted_entry.folders})
        )


class Store:
    """A versioned table store at ``location``, or in a new scratch directory if none is given."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/")
            if location
            else new_scratch_folder(spark, "store")
        )
        self._files = Files(spark, self.location)

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the latest commit. Later commits do not affect it."""
        number = self._newest()
        tables = self._manifest(number)["tables"] if number else {}
        return Snapshot(
            self.spark,
            self.location,
            number,
            {name: ManifestEntry(**entry) for name, entry in tables.items()},
        )

    def read(self, table: str) -> DataFrame:
        """Read a table's current rows."""
        return self.snapshot().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own commit and return it, read back from storage."""
        with self.commit() as commit:
            return commit.replace(table, df)

    def has_run(self, run_id: str) -> bool:
        """Return whether a commit with this run ID has been published."""
        commit_numbers = map(int, self._files.names(self._claims(run_id)))
        return any(
            self._exists(number) and self._manifest(number)["run_id"] == run_id
            for number in commit_numbers
        )

    @contextmanager
    def commit(self, run_id: str | None = None) -> Iterator[Commit]:
        """Stage writes and publish them atomically if the block exits without an error."""
        base = self.snapshot()
        commit = Commit(self.spark, self.location, base.number + 1, dict(base.entries))
        yield commit
        if self._exists(commit.number):
            raise RuntimeError(f"Another job wrote to {self.location} during this run.")
        if run_id:
            self._files.make_folder(f"{self._claims(run_id)}/{commit.number}")
        manifest = {
            "run_id": run_id,
            "tables": {name: asdict(entry) for name, entry in commit.entries.items()},
        }
        self._files.create_text(
            self._manifest_path(commit.number), json.dumps(manifest, indent=1)
        )

    def unused_folders(self) -> list[str]:
        """List directories left by superseded versions and interrupted runs, for an operator to archive or delete."""
        current = self.snapshot()
        return [
            f"{self.location}/{table}/{name}"
            for table, entry in current.entries.items()
            for name in self._files.names(f"{self.location}/{table}")
            if f"{table}/{name}" not in entry.folders
            and name < f"{current.number + 1:08d}"
        ]

    def _claims(self, run_id: str) -> str:
        """Return the directory where a run records its commit number before publishing."""
        return f"{self.location}/_runs/{quote(run_id, safe='')}"

    def _manifest_path(self, number: int) -> str:
        return f"{self.location}/_commits/{number:08d}.json"

    def _exists(self, number: int) -> bool:
        return self._files.exists(self._manifest_path(number))

    def _manifest(self, number: int) -> dict:
        return json.loads(self._files.read_text(self._manifest_path(number)))

    def _newest(self) -> int:
        """Binary search for the latest commit number. Commits are sequential from 1; streams make too many to list."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._exists(number)
        )


def _to_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
