"""Parquet tables with atomic commits.

Plain Parquet cannot overwrite a table that is being read or append to several tables atomically.
Each write therefore goes to a new folder, and a small versioned manifest in ``_commits`` lists the
folders of each table, along with the cursors of the jobs that wrote them. A job that stops before
committing leaves only orphaned folders that readers never see. Data written by earlier runs is
never deleted.

A store supports one writer at a time. A commit fails if its version already exists.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructField, StructType

from brokerlake.operators.lineage import scratch_folder
from brokerlake.session import run_concurrently
from brokerlake.sources import files

# When a table or partition exceeds this many folders, the smaller half are compacted into one.
MAX_FOLDERS = 32

# Most of a table's bytes are hexadecimal ids, which Snappy cannot compress.
_COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class Snapshot:
    """The tables and job progress of a store as of its latest commit. Older commit files are not needed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        latest_commit = files.last_matching_name(spark, f"{root}/_commits/*.json")
        self.version = int(latest_commit.removesuffix(".json")) if latest_commit else 0
        state = {"tables": {}, "progress": {}}
        if self.version:
            state = json.loads(files.read_text(spark, self._commit_file(self.version)))
        self.progress: dict[str, Any] = state["progress"]
        self._tables: dict[str, dict] = state["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def schema(self, table: str) -> StructType:
        """Return the schema that the table was written with."""
        return StructType.fromJson(self._entry(table)["schema"])

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Map each partition to its folders. Empty for a missing table; unpartitioned tables use the key ``""``."""
        partition_folders = self._tables[table]["partitions"] if table in self else {}
        return {
            part: list(folders)
            for part, folders in partition_folders.items()
            if folders
        }

    def folders(self, table: str, parts: Collection[str] | None = None) -> list[str]:
        """Return the table's data folders, optionally limited to the given partitions."""
        selected = (
            folders
            for part, folders in self.partitions(table).items()
            if parts is None or part in parts
        )
        return [folder for folders in selected for folder in folders]

    def read(
        self,
        table: str,
        hidden: Iterable[StructField] = (),
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, or only the partitions in ``parts``, isolated from later commits.

        ``hidden`` selects extra columns that are stored in data files but not in the table schema.
        They are null for rows written without them.
        """
        schema = StructType([*self.schema(table), *hidden])
        folders = self.folders(table, parts)
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.createDataFrame([], schema).limit(0)

    def plain_paths(self, table: str) -> list[str]:
        """List the unmanaged ``<table>.parquet`` added to the root without a commit, if it exists."""
        path = f"{self.root}/{table}.parquet"
        return [path] if files.exists(self.spark, path) else []

    def unused_folders(self) -> list[str]:
        """List orphaned folders from superseded or aborted writes, safe to delete once no job is running."""
        referenced_folders = {
            folder for table in self._tables for folder in self.folders(table)
        }
        all_folders = files.glob_paths(
            self.spark, f"{self.root}/*/{{write=*,part=*/write=*}}"
        )
        return sorted(set(all_folders) - referenced_folders)

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise MissingTableError(f"There is no table {table} in {self.root}.")
        return self._tables[table]

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after the commit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._initial_state = self._state()
        self.written: list[str] = []

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        self.adopt(table, [self._write(f"{self.root}/{table}", df)], df.schema)
        return self.read(table)

    def append(self, table: str, df: DataFrame, hidden: Sequence[str] = ()) -> None:
        """Append ``df`` to the table, creating it if needed. Schema evolution is not supported."""
        visible_schema = df.drop(*hidden).schema
        if table not in self:
            self.adopt(table, self.plain_paths(table), visible_schema)
        table_schema = self.schema(table)
        if {field.simpleString() for field in visible_schema} == {
            field.simpleString() for field in table_schema
        }:
            folder = self._write(
                f"{self.root}/{table}", df.select(*table_schema.names, *hidden)
            )
            self._entry(table)["partitions"][""].append(folder)
            self.repack(table)
        elif not df.isEmpty():
            raise ValueError(
                f"{table} holds {table_schema.simpleString()}, not {visible_schema.simpleString()}."
            )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        jobs = {table: partial(self.replace, table, df) for table, df in tables.items()}
        return run_concurrently(self.spark, jobs)

    def append_all(
        self, tables: Mapping[str, DataFrame], hidden: Sequence[str] = ()
    ) -> None:
        """Append to several tables concurrently."""
        jobs = {
            table: partial(self.append, table, df, hidden)
            for table, df in tables.items()
        }
        run_concurrently(self.spark, jobs)

    def add_to_partitions(
        self,
        table: str,
        df: DataFrame,
        hidden: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> dict[str, str]:
        """Append ``df`` partitioned by its ``part`` column and return the new folder for each partition."""
        table_path = f"{self.root}/{table}"
        write_id = self._new_write()
        # Spark would optimize a plain literal out of the sort, then re-sort by the partition columns alone.
        tagged_df = df.withColumn("write", explode(array(lit(write_id))))
        sorted_df = tagged_df.sortWithinPartitions("part", "write", *sort_by)
        sorted_df.write.parquet(table_path, "append", ["part", "write"], _COMPRESSION)
        if table not in self:
            self.adopt(table, [], df.drop("part", *hidden).schema)
        new_folders = {
            unquote(folder.split("/")[-2].removeprefix("part=")): folder
            for folder in files.glob_paths(
                self.spark, f"{table_path}/part=*/write={write_id}"
            )
        }
        for part, folder in new_folders.items():
            self._entry(table)["partitions"].setdefault(part, []).append(folder)
        return new_folders

    def retire(self, table: str, parts: Iterable[str]) -> None:
        """Drop partitions from the table metadata without deleting their files."""
        for part in self.partitions(table).keys() & set(parts):
            del self._entry(table)["partitions"][part]

    def repack(self, table: str, sort_by: Sequence[str] = ()) -> None:
        """Compact the small folders left by frequent writes. Large folders are not rewritten."""
        for part, folders in self._entry(table)["partitions"].items():
            if len(folders) > MAX_FOLDERS:
                folders.sort(key=partial(files.size, self.spark), reverse=True)
                small_files_df = self.spark.read.parquet(
                    *folders[MAX_FOLDERS // 2 :], mergeSchema=True
                )
                parent = (
                    folders[0].rpartition("/")[0] if part else f"{self.root}/{table}"
                )
                rebalanced_df = small_files_df.hint("rebalance")
                compacted_df = (
                    rebalanced_df.sortWithinPartitions(*sort_by)
                    if sort_by
                    else rebalanced_df
                )
                folders[MAX_FOLDERS // 2 :] = [self._write(parent, compacted_df)]

    def adopt(self, table: str, paths: Iterable[str], schema: StructType) -> None:
        """Register existing Parquet files as the table's full contents, without copying or modifying them."""
        folders = [files.qualify_path(self.spark, path) for path in paths]
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "partitions": {"": folders},
        }

    def commit(self) -> None:
        """Atomically commit all writes and ``progress``. No-op if nothing changed."""
        if self._state() != self._initial_state:
            files.create_text_atomically(
                self.spark, self._commit_file(self.version + 1), self._state()
            )

    def _state(self) -> str:
        return json.dumps(
            {"tables": self._tables, "progress": self.progress}, sort_keys=True
        )

    def _new_write(self) -> str:
        return f"{self.version + 1:010d}-{uuid4().hex[:12]}"

    def _write(self, parent: str, df: DataFrame) -> str:
        folder = f"{parent}/write={self._new_write()}"
        df.write.parquet(folder, compression=_COMPRESSION)
        self.written.append(folder)
        return folder


class TableStore:
    """A set of tables stored under ``root``, which defaults to a new folder in the shared scratch location."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root or scratch_folder(spark, "tables"))
        self._written: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return a consistent view of the store as of the latest commit."""
        return Snapshot(self.spark, self.root)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        transaction = Transaction(self.spark, self.root)
        yield transaction
        transaction.commit()
        self._written.update(transaction.written)

    def remove_own_unused(self, tables: Iterable[str]) -> None:
        """Delete superseded versions of unpartitioned ``tables`` that were written by this instance.

        Older snapshots can no longer read them. Externally written files and other runs' folders are kept.
        """
        table_prefixes = tuple(f"{self.root}/{table}/" for table in tables)
        unused_folders = set(self.snapshot().unused_folders())
        for folder in sorted(self._written):
            if folder in unused_folders and folder.startswith(table_prefixes):
                files.remove_own_folder(self.spark, folder)

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.snapshot().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` in a single commit and return the stored data."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)
