"""Scale the number of partitions with the input to keep task sizes bounded.

Spark sizes tasks by compressed bytes. The register's rows are many times larger in a sort or a
hash table than on disk, so with the default partition sizes tasks exceed their memory and spill.
"""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from brokerlake.session import session_settings, shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.brokerlake.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000

TASK_MEMORY_SETTING = "spark.brokerlake.taskMemoryBytes"
_DEFAULT_TASK_MEMORY = 256 * 1024**2

# Each Spark size setting is capped at this many bytes times the target number of rows per task.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 16,
    "spark.sql.files.openCostInBytes": 0.25,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 48,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 64,
}

# Contexts may overlap across threads, so a session's settings are restored only when the last one exits.
_active_contexts: dict[SparkSession, tuple[int, ExitStack]] = {}
_settings_lock = Lock()


def rows_per_task(spark: SparkSession, row_memory: int = 1) -> int:
    """Return the target number of rows per task, given ``row_memory`` bytes of memory per row."""
    max_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    task_memory = int(spark.conf.get(TASK_MEMORY_SETTING, str(_DEFAULT_TASK_MEMORY)))
    return max(min(max_rows, task_memory // row_memory), 1)


@contextmanager
def bounded_tasks(
    spark: SparkSession, rows: int, row_memory: int = 1
) -> Iterator[None]:
    """Temporarily tune scan and shuffle partition sizes for an input with a row count of ``rows``.

    Size settings that are already smaller are preserved. See :func:`rows_per_task` for ``row_memory``.
    """
    with _settings_lock:
        ref_count, exit_stack = _active_contexts.get(spark, (0, ExitStack()))
        exit_stack.enter_context(
            session_settings(spark, _task_settings(spark, rows, row_memory))
        )
        _active_contexts[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, exit_stack = _active_contexts.pop(spark)
            if ref_count > 1:
                _active_contexts[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def _task_settings(spark: SparkSession, rows: int, row_memory: int) -> dict[str, str]:
    task_rows = rows_per_task(spark, row_memory)
    if rows <= task_rows:
        return {}
    settings = {
        key: min(_parse_bytes(spark.conf.get(key)), int(task_rows * size))
        for key, size in _BYTES_PER_ROW.items()
    }
    settings["spark.sql.shuffle.partitions"] = max(
        shuffle_partitions(spark), -(-rows // task_rows)
    )
    settings["spark.sql.adaptive.skewJoin.skewedPartitionFactor"] = 2
    return {key: str(value) for key, value in settings.items()}


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
