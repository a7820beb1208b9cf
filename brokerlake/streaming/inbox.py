"""A streaming file source, and a table store sink that commits each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brokerlake.feeds import FEEDS, union_feeds
from brokerlake.operators.lineage import cached
from brokerlake.session import session_settings, shuffle_partitions
from brokerlake.sources import files
from brokerlake.sources.schemas import SCHEMAS
from brokerlake.sources.store import TableStore, Transaction
from brokerlake.sources.upsert import KeyedTable

BatchWriter = Callable[[Transaction, DataFrame], object]

BATCH_BYTES = 16 * 1024**3

# Keep state in RocksDB on executor disks rather than on the heap, and upload only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session's settings when it starts, so queries must start one at a time.
_query_start_lock = Lock()


@dataclass(frozen=True)
class Inbox:
    """A landing directory where new files or subdirectories arrive under ``<table>.parquet/``.

    With a trigger ``interval`` such as ``"1 minute"``, a query keeps running. Without one, it processes
    the available data and stops, resuming from its checkpoint on the next start. ``batch_bytes`` limits
    the input size of a micro-batch; None reads all available data.
    ``state_partitions`` is fixed when a query first starts, and defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    batch_bytes: int | None = BATCH_BYTES
    state_partitions: int | None = None

    def path(self, table: str) -> str:
        """Return the table's landing directory."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table as a stream with its declared schema, even if no files have arrived yet."""
        files.make_folder(self.spark, self.path(table))
        rate_limit = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        # By default, Spark skips files modified more than a week before the newest file.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True, **rate_limit
        )
        return reader.schema(SCHEMAS[table]).parquet(self.path(table))

    def deliveries(self) -> DataFrame:
        """Union the four feeds into one stream."""
        return union_feeds({feed: self.read(feed) for feed in FEEDS})

    def start(
        self,
        name: str,
        stream: DataFrame,
        store: TableStore,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``stream`` to ``write_batch`` exactly once."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(make_idempotent_writer(name, store, write_batch))
        )
        num_partitions = str(self.state_partitions or shuffle_partitions(self.spark))
        settings = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
        with _query_start_lock, session_settings(self.spark, settings):
            return writer.start()


def append_to(table: str) -> BatchWriter:
    """Return a writer that appends each batch to a table."""
    return lambda transaction, batch: transaction.append(table, batch)


def replace_table(table: str) -> BatchWriter:
    """Return a writer that overwrites a table with each batch."""
    return lambda transaction, batch: transaction.replace(table, batch)


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer to cache its batch, so that reading it more than once does not recompute it."""

    def write_cached(transaction: Transaction, batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            write_batch(transaction, cached_batch)

    return write_cached


def upsert_into(table: KeyedTable) -> BatchWriter:
    """Return a writer that upserts each batch into a table."""
    return with_cached_batch(table.upsert)


def make_idempotent_writer(
    name: str, store: TableStore, write_batch: BatchWriter
) -> Callable[[DataFrame, int], None]:
    """Wrap ``write_batch`` to commit the batch ID together with its rows and skip writing replayed batches."""
    progress_key = f"stream: {name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            if batch_id > transaction.progress.get(progress_key, -1):
                write_batch(transaction, batch)
                transaction.progress[progress_key] = batch_id
            else:
                # A replayed batch must still be computed, or Spark's state store would miss its updates.
                batch.write.format("noop").mode("append").save()

    return commit_batch
