"""Reports on the progress log, which has one row per agent processed by a load run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count_distinct,
    greatest,
    lit,
    try_multiply,
    unix_micros,
    when,
)

from brokerlake.functions.times import (
    MICROS_PER_SECOND,
    elapsed_micros,
    floor_divide,
    format_utc_timestamp,
)
from brokerlake.operators.dedup import deduplicate_by_key
from brokerlake.operators.ordering import first_gap, running_totals
from brokerlake.sources.tables import read_table

ITEMS_PER_WRITE = 100


def get_finished_items(fetch_log: DataFrame) -> DataFrame:
    """Return finished items, deduplicated by run and item number. Accepts batch or streaming input."""
    return deduplicate_by_key(
        fetch_log.dropna(subset="finished_at"), ["run_id", "item_number"]
    )


def estimate_completion(fetch_log: DataFrame) -> DataFrame:
    """Compute each finished item's duration, the running mean duration and the run's ETA.

    The ETA uses integer microseconds because a floating-point mean can shift it by a second.
    """
    items = get_finished_items(fetch_log).select(
        "run_id",
        "item_number",
        greatest(col("total_items") - col("item_number"), lit(0)).alias("items_left"),
        unix_micros("finished_at").alias("finish"),
        elapsed_micros("started_at", "finished_at")
        .cast("decimal(20,0)")
        .alias("duration"),
    )
    sum_exprs = {"spent": col("duration"), "done": lit(1)}
    progress = running_totals(items, "run_id", "item_number", sum_exprs)

    remaining_micros = floor_divide(try_multiply("spent", "items_left"), col("done"))
    eta_epoch_seconds = floor_divide(
        col("finish") + remaining_micros, MICROS_PER_SECOND
    )
    return progress.withColumn("end_second", eta_epoch_seconds).select(
        "run_id",
        "item_number",
        bround(col("duration") / MICROS_PER_SECOND, 1)
        .cast("double")
        .alias("last_seconds"),
        (col("spent").cast("double") / col("done") / MICROS_PER_SECOND).alias(
            "mean_seconds"
        ),
        "items_left",
        format_utc_timestamp(col("end_second")).alias("eta"),
    )


def find_restart_points(
    fetch_log: DataFrame, items_per_write: int = ITEMS_PER_WRITE
) -> DataFrame:
    """Find the last item guaranteed to be committed in each run, along with its agent.

    A run commits after every ``items_per_write`` items and on completion. Items after the first
    unfinished or unlogged item may not have been committed.
    """
    finished_item = when(col("finished_at").isNotNull(), col("item_number"))
    runs = fetch_log.groupBy("run_id").agg(
        F.max("total_items").alias("total_items"),
        count_distinct(finished_item).alias("finished_items"),
    )
    gaps = first_gap(
        runs.select("run_id"),
        fetch_log.filter(finished_item.isNotNull()),
        "item_number",
    )

    contiguous_items = col("item_number") - 1
    is_complete = contiguous_items >= col("total_items")
    committed_items = when(is_complete, contiguous_items).otherwise(
        contiguous_items - contiguous_items % items_per_write
    )
    restart_points = runs.join(gaps, "run_id").select(
        *runs.columns,
        contiguous_items.alias("unbroken_items"),
        is_complete.alias("is_complete"),
        committed_items.alias("safe_items"),
    )
    cursors = fetch_log.filter(col("item_number") > 0).select(
        "run_id",
        col("item_number").alias("safe_items"),
        col("registration_number").alias("restart_after"),
    )
    with_cursors = restart_points.join(
        cursors.distinct(), ["run_id", "safe_items"], "left"
    )
    return with_cursors.select(*restart_points.columns, "restart_after")


def running_eta(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each run's completion time after every finished item.

    Returns one row per run and item. ``eta`` assumes that each remaining item takes the run's mean
    duration so far.
    """
    return estimate_completion(read_table(spark, source, "fetch_log"))


def run_restart_points(
    spark: SparkSession, source: str, items_per_write: int = ITEMS_PER_WRITE
) -> DataFrame:
    """Determine where each run should resume, based on the progress log.

    Returns one row per run. Pass ``restart_after`` to the transaction load as its cursor; null means
    restart from the beginning.
    """
    return find_restart_points(read_table(spark, source, "fetch_log"), items_per_write)
