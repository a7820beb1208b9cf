"""Merge-on-read upserts into a partitioned table, at a cost that scales with the batch size.

New and changed rows are appended as new files, and a small tombstone table records the rows they replace.
Unless the batch is much larger than the table, only the stored rows that it may change are shuffled. A
partition is compacted once it has enough stale rows to justify the rewrite.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    first,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from brokerlake.operators.bloom import filter_possible_matches, flag_possible_matches
from brokerlake.operators.joins import (
    fits_broadcast,
    cluster_within_partitions,
    join_null_safe,
    estimate_row_bytes,
)
from brokerlake.operators.lineage import materialize
from brokerlake.operators.sizing import bounded_tasks, rows_per_task
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.store import Snapshot, Transaction

STALE_FRACTION = 0.25

# At or above this batch-to-table row ratio, a Bloom filter on the batch's keys costs more than it saves.
_BLOOM_FILTER_RATIO = 2

# Batch rows are counted per hash bucket to detect key skew without shuffling the rows themselves.
_BUCKETS = 1024

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _BatchStats:
    """A batch's row count, estimated task memory per row in bytes, and skewed key buckets (``crowded``)."""

    rows: int
    row_memory: int
    crowded: list[int]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, using null-safe key equality.

    ``partition`` returns a low-cardinality string partition value, such as the month. ``combine``
    aggregates a key's stored and incoming rows, distinguished by ``is_stored``, into a struct of the
    non-key columns. Files include the key hash and are sorted by it, unless ``cluster_by`` specifies
    sort columns that compress better. ``alike`` lists low-cardinality columns used to cluster
    a large batch for better shuffle compression.
    """

    name: str
    keys: Sequence[str]
    partition: Callable[[], Column]
    combine: Callable[[], Column]
    cluster_by: Sequence[str] = ()
    alike: Sequence[str] = ()

    @property
    def versions(self) -> str:
        """Name of the table of all row versions, each tagged with the ``version`` of the merge that wrote it."""
        return f"{self.name}_versions"

    @property
    def replaced(self) -> str:
        """Name of the tombstone table, which holds the keys and versions of replaced or deleted rows."""
        return f"{self.name}_replaced"

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self._current(snapshot, self._versions(snapshot)).drop(
            "key_hash", "version"
        )

    def row_counts(self, snapshot: Snapshot) -> dict[str, int]:
        """Return the current row count per partition, using only commit metadata."""
        return {
            part: count
            for part, count in snapshot.progress.get(f"rows: {self.name}", {}).items()
            if count
        }

    def upsert(
        self,
        transaction: Transaction,
        batch: DataFrame,
        enrich: Transform = lambda df: df,
        stale_fraction: float = STALE_FRACTION,
    ) -> set[str]:
        """Merge a batch and return the partitions that changed. The batch is read more than once.

        ``enrich`` adds the table's remaining columns and is applied only to new and changed rows. A
        partition is compacted when its stale rows exceed ``stale_fraction`` of its current rows.
        """
        version = transaction.progress.get(f"version: {self.name}", 0) + 1
        stats = self._measure(batch)
        stored_count = sum(self.row_counts(transaction).values())
        with bounded_tasks(
            batch.sparkSession,
            stats.rows + min(stats.rows, stored_count),
            stats.row_memory,
        ):
            candidates = self._with_stored(
                transaction,
                batch,
                is_screened=stats.rows < _BLOOM_FILTER_RATIO * stored_count,
            )
            merged = union_by_name(
                self._changes(subset) for subset in self._deal(candidates, stats)
            )
            changes = enrich(merged).withColumns(
                {"key_hash": self._key_hash(), "version": lit(version).cast("long")}
            )
            new_paths = self._add(
                transaction,
                changes,
                ["replaces"],
                stats.rows <= rows_per_task(batch.sparkSession),
            )
        if not new_paths:
            return set()

        transaction.progress[f"version: {self.name}"] = version
        written = transaction.spark.read.schema(changes.schema).parquet(
            *new_paths.values()
        )
        live_counts = self._counts(transaction, "rows")
        removed_counts = Counter()
        for part, old_part, count in (
            written.groupBy(self.partition(), "replaces.part").count().collect()
        ):
            live_counts[part] = live_counts.get(part, 0) + count
            removed_counts[old_part] += count
        del removed_counts[None]
        tombstones = written.dropna(subset="replaces").select(
            *self.keys, self._key_hash(), "replaces.*"
        )
        self._strike_out(transaction, tombstones, removed_counts, stale_fraction)
        transaction.repack(self.versions, sort_by=self.cluster_by or ["key_hash"])
        return new_paths.keys() | removed_counts.keys()

    def delete(
        self,
        transaction: Transaction,
        condition: Column,
        stale_fraction: float = STALE_FRACTION,
    ) -> DataFrame:
        """Delete the current rows that match ``condition`` and return them."""
        deleted = materialize(
            self._current(transaction, self._versions(transaction).filter(condition))
        )
        tombstones = deleted.select(
            *self.keys, "key_hash", "version", self.partition().alias("part")
        )
        self._strike_out(
            transaction,
            tombstones,
            dict(tombstones.groupBy("part").count().collect()),
            stale_fraction,
        )
        return deleted.drop("key_hash", "version")

    def rewrite(
        self,
        transaction: Transaction,
        partitions: Collection[str],
        transform: Transform = lambda df: df,
    ) -> None:
        """Rewrite partitions with only their current rows. ``transform`` must preserve keys and partition values."""
        if not partitions:
            return
        counts = self.row_counts(transaction)
        with bounded_tasks(
            transaction.spark, sum(counts.get(part, 0) for part in partitions)
        ):
            live_rows = self._current(
                transaction, self._versions(transaction, partitions), partitions
            ).drop("key_hash")
            for table in (self.versions, self.replaced):
                transaction.retire(table, partitions)
            for part in partitions:
                self._counts(transaction, "stale rows").pop(part, None)
            self._add(
                transaction,
                transform(live_rows).withColumn("key_hash", self._key_hash()),
            )

    def _key_hash(self) -> Column:
        return xxhash64(*self.keys).alias("key_hash")

    def _bucket(self) -> Column:
        return pmod(self._key_hash(), lit(_BUCKETS))

    def _measure(self, batch: DataFrame) -> _BatchStats:
        buckets = (
            batch.groupBy(self._bucket())
            .agg(F.count("*"), F.sum(estimate_row_bytes(batch)))
            .collect()
        )
        total_rows = sum(count for _, count, _ in buckets)
        # A task holds each row twice: once to sort by key and once to sort for the output file.
        row_memory = (
            2 * sum(size for *_, size in buckets) // total_rows if total_rows else 1
        )
        skew_threshold = total_rows / _BUCKETS + rows_per_task(
            batch.sparkSession, row_memory
        )
        return _BatchStats(
            total_rows,
            row_memory,
            [bucket for bucket, count, _ in buckets if count > skew_threshold],
        )

    def _versions(
        self, snapshot: Snapshot, partitions: Collection[str] | None = None
    ) -> DataFrame:
        stored = snapshot.read(self.versions, parts=partitions)
        return (
            stored.withColumn("key_hash", self._key_hash())
            if self.cluster_by
            else stored
        )

    def _add(
        self,
        transaction: Transaction,
        df: DataFrame,
        hidden: Sequence[str] = (),
        is_small_batch: bool = False,
    ) -> dict[str, str]:
        """Append rows to their partitions. Only small batches are reshuffled, to avoid writing tiny files."""
        partitioned = (df.drop("key_hash") if self.cluster_by else df).withColumn(
            "part", self.partition()
        )
        if is_small_batch:
            partitioned = partitioned.hint("rebalance", "part")
        return transaction.add_to_partitions(
            self.versions, partitioned, hidden, self.cluster_by or ["key_hash"]
        )

    def _strike_out(
        self,
        transaction: Transaction,
        tombstones: DataFrame,
        removed_counts: Mapping[str, int],
        stale_fraction: float,
    ) -> None:
        """Write tombstones, update per-partition row counts, and compact partitions that exceed ``stale_fraction``."""
        if removed_counts:
            live = self._counts(transaction, "rows")
            stale = self._counts(transaction, "stale rows")
            for part, count in removed_counts.items():
                live[part], stale[part] = live[part] - count, stale.get(part, 0) + count
            transaction.add_to_partitions(
                self.replaced, tombstones.hint("rebalance", "part")
            )
            self.rewrite(
                transaction,
                [
                    part
                    for part in removed_counts
                    if stale[part] > stale_fraction * live[part]
                ],
            )
            transaction.repack(self.replaced)

    def _counts(self, transaction: Transaction, kind: str) -> dict[str, int]:
        """Return the mutable per-partition counts that are committed with the table."""
        return transaction.progress.setdefault(f"{kind}: {self.name}", {})

    def _current(
        self,
        snapshot: Snapshot,
        versions: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Drop tombstoned rows. If the tombstones are too large to broadcast, shuffle only Bloom filter matches."""
        if not snapshot.folders(self.replaced, partitions):
            return versions
        tombstones = snapshot.read(self.replaced, parts=partitions)
        join_keys = [*self.keys, "version"]
        if fits_broadcast(tombstones):
            return join_null_safe(
                versions, broadcast(tombstones), join_keys, "left_anti"
            )
        flagged = flag_possible_matches(
            versions, tombstones, "key_hash", tombstones.count()
        )
        false_positives = join_null_safe(
            flagged.filter("maybe"), tombstones, join_keys, "left_anti"
        )
        return flagged.filter("NOT maybe").unionByName(false_positives).drop("maybe")

    def _with_stored(
        self, transaction: Transaction, batch: DataFrame, is_screened: bool
    ) -> DataFrame:
        """Union the batch with the stored rows it may change, whose version and partition are kept in ``replaces``."""
        candidates = batch.withColumn(
            "replaces", lit(None).cast("struct<version: long, part: string>")
        )
        if transaction.folders(self.versions):
            replaces_col = struct("version", self.partition().alias("part")).alias(
                "replaces"
            )
            versions = self._versions(transaction).select(
                *batch.columns, "key_hash", "version", replaces_col
            )
            if is_screened:
                versions = filter_possible_matches(
                    versions, batch.select(self._key_hash()), "key_hash"
                )
            candidates = candidates.unionByName(
                self._current(transaction, versions).select(*candidates.columns)
            )
        return candidates

    def _deal(self, df: DataFrame, stats: _BatchStats) -> list[DataFrame]:
        """Split rows into subsets with disjoint keys, ready to be grouped by key.

        By default, Spark sorts by key and partially aggregates before the shuffle. That protects against hot
        keys, but few other keys repeat within a task, and rows sorted by random IDs compress poorly.
        In a large batch, only skewed buckets therefore take that path; the rest are shuffled before aggregation.
        """
        if not self.alike or stats.rows <= rows_per_task(
            df.sparkSession, stats.row_memory
        ):
            return [df]
        is_skewed = self._bucket().isin(stats.crowded)
        non_skewed = cluster_within_partitions(
            df.filter(~is_skewed), self.alike
        ).repartition(*self.keys)
        return [non_skewed, df.filter(is_skewed)] if stats.crowded else [non_skewed]

    def _changes(self, df: DataFrame) -> DataFrame:
        """Return new and changed rows, with the previous row's version and partition, if any, in ``replaces``."""
        value_columns = df.drop(*self.keys, "replaces").columns
        merged = (
            df.withColumn("is_stored", isnotnull("replaces"))
            .groupBy(*self.keys)
            .agg(
                self.combine().alias("new"),
                first(
                    when(col("is_stored"), struct(*value_columns)), ignorenulls=True
                ).alias("old"),
                F.max("replaces").alias("replaces"),
            )
        )
        flattened = merged.select(*self.keys, "new.*", "old", "replaces")
        return flattened.filter(~struct(*value_columns).eqNullSafe(col("old"))).select(
            *df.columns
        )
