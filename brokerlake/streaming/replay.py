"""Replay stored tables through a streaming job to backfill its state and output tables."""

import time
from collections.abc import Callable, Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    pmod,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from brokerlake.feeds import ACCESSED_AT_COL
from brokerlake.functions.parsing import stamp_time
from brokerlake.session import run_concurrently, shuffle_partitions
from brokerlake.sources import files
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_table, table_size
from brokerlake.streaming.inbox import BATCH_BYTES, Inbox

StreamingJob = Callable[[Inbox, TableStore], StreamingQuery]

WAVES = 3

_INPUT_BYTES_PER_STATE_PARTITION = 16 * 1024**2


def load_epoch_seconds() -> Column:
    """Return a raw row's load time in epoch seconds, or null if its timestamp cannot be parsed."""
    return unix_seconds(expr(stamp_time(ACCESSED_AT_COL)))


def waves_by_load_time(raw_df: DataFrame) -> Column:
    """Assign wave numbers by splitting the load time range of ``raw_df`` into equal intervals."""
    timestamps = raw_df.select(ACCESSED_AT_COL).distinct()
    min_time, max_time = timestamps.agg(
        F.min(load_epoch_seconds()), F.max(load_epoch_seconds())
    ).first()
    if min_time is None:
        return lit(0)
    return coalesce(
        floor((load_epoch_seconds() - min_time) * WAVES / (max_time - min_time + 1)),
        lit(0),
    )


def replay(
    source: str,
    store: TableStore,
    tables: Iterable[str],
    job: StreamingJob,
    wave: Column | None = None,
    batch_bytes: int | None = BATCH_BYTES,
    order: Column | None = None,
) -> None:
    """Copy ``tables`` to the store's ``_inbox`` in chunks (waves), running ``job`` after each.

    The job stops after every wave and restarts from its checkpoint, as it does under a
    scheduler. ``wave`` gives each row's zero-based wave number; by default rows are assigned by hash.
    If ``order`` is given, each table's files arrive in that order, and ``wave`` must be consistent with it.
    """
    spark = store.spark
    inputs = {table: read_table(spark, source, table) for table in tables}
    num_partitions = _state_partitions(
        spark, sum(table_size(spark, source, table) for table in inputs)
    )
    inbox = Inbox(
        spark,
        f"{store.root}/_inbox",
        batch_bytes=batch_bytes,
        state_partitions=num_partitions,
    )
    if files.exists(spark, inbox.folder):
        raise FileExistsError(
            f"{store.root} already has an inbox; a replay into it could repeat rows."
        )
    wave = pmod(xxhash64("*"), lit(WAVES)) if wave is None else wave
    staging_dir = f"{store.root}/_waves-{uuid4().hex}"
    writes = {
        table: partial(_write_waves, df, f"{staging_dir}/{table}", wave, order)
        for table, df in inputs.items()
    }
    run_concurrently(spark, writes)
    for wave_number in range(WAVES):
        for table in inputs:
            folder = f"{staging_dir}/{table}/wave={wave_number}"
            if not files.exists(spark, folder):
                # Write empty waves too, or a job with empty inputs would never create its output tables.
                inputs[table].limit(0).write.parquet(folder)
            files.move(spark, folder, f"{inbox.path(table)}/wave-{wave_number}")
        job(inbox, store).awaitTermination()


def _write_waves(
    rows: DataFrame, folder: str, wave: Column, order: Column | None
) -> None:
    """Write all waves in one pass. Streams read files by modification time, so set it to reflect ``order``."""
    spark = rows.sparkSession
    if order is not None:
        rows = rows.repartitionByRange(order, xxhash64(*rows.columns))
    rows.withColumn("wave", wave).write.parquet(folder, partitionBy="wave")
    if order is not None:
        part_files = sorted(
            files.glob_paths(spark, f"{folder}/wave=*/part-*"), key=_task_number
        )
        for mtime_seconds, path in enumerate(
            part_files, start=int(time.time()) - len(part_files)
        ):
            files.set_modification_time(spark, path, mtime_seconds * 1000)


def _task_number(path: str) -> int:
    return int(path.rpartition("/")[2].split("-")[1])


def _state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Return the shuffle partition count, reduced for small inputs: each state partition costs a commit per batch."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes // _INPUT_BYTES_PER_STATE_PARTITION,
    )
    return min(target_partitions, shuffle_partitions(spark))
