"""Compare two warehouse builds row by row, before the newer one is published."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    xxhash64,
)

from brokerlake.operators.bloom import flag_possible_matches
from brokerlake.operators.lineage import materialize
from brokerlake.operators.sizing import bounded_tasks
from brokerlake.operators.unions import union_by_name
from brokerlake.plans.warehouse import STORED_LAYERS
from brokerlake.session import run_concurrently
from brokerlake.sources.store import Snapshot, TableStore

MODELS = tuple(model for models in STORED_LAYERS.values() for model in models)


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between two tables, with ``old_count`` and ``new_count``.

    Row hashes are counted first, so only a hash is shuffled for unchanged rows.
    """
    row_hash = xxhash64(*old.columns, *map(isnull, old.columns)).alias("row_hash")
    combined = union_by_name(
        df.select("*", row_hash, lit(is_new).alias("is_new"))
        for df, is_new in ((old, False), (new, True))
    )

    def diff_counts(df: DataFrame, *columns: str) -> DataFrame:
        counts = count_if(~col("is_new")).alias("old_count"), count_if("is_new").alias(
            "new_count"
        )
        return df.groupBy(*columns).agg(*counts).filter("old_count != new_count")

    changed_hashes = materialize(diff_counts(combined, "row_hash").select("row_hash"))
    return diff_counts(
        flag_possible_matches(
            combined, changed_hashes, "row_hash", changed_hashes.count()
        ).filter("maybe"),
        *old.columns,
    )


def compare_builds(
    spark: SparkSession, source: str, new_build: str, target: str | None = None
) -> DataFrame:
    """Report the number of rows added to and removed from each model between two builds.

    ``source`` and ``new_build`` are ``build_warehouse`` outputs and are not modified. Differing rows are
    written to ``<model>_differences``. The job fails if a model is missing or its schema has changed.
    """
    builds = Snapshot(spark, source), Snapshot(spark, new_build)
    table_pairs = {model: [build.read(model) for build in builds] for model in MODELS}
    if schema_mismatches := [
        model for model, (old, new) in table_pairs.items() if old.dtypes != new.dtypes
    ]:
        raise ValueError(
            f"The builds disagree on the columns of {', '.join(schema_mismatches)}."
        )
    row_counts = {
        model: [df.count() for df in pair] for model, pair in table_pairs.items()
    }

    def compare_model(model: str) -> DataFrame:
        differences = transaction.replace(
            f"{model}_differences", diff_rows(*table_pairs[model])
        )
        old_rows, new_rows = (lit(count).cast("long") for count in row_counts[model])
        removed_rows = coalesce(
            F.sum(greatest(col("old_count") - col("new_count"), lit(0))), lit(0)
        )
        return differences.select(
            lit(model).alias("model"),
            old_rows.alias("old_rows"),
            new_rows.alias("new_rows"),
            (old_rows - removed_rows).alias("unchanged_rows"),
            removed_rows.alias("removed_rows"),
            (new_rows - old_rows + removed_rows).alias("added_rows"),
        )

    with TableStore(spark, target).transaction() as transaction, bounded_tasks(
        spark, max(map(sum, row_counts.values()))
    ):
        return union_by_name(
            run_concurrently(
                spark, {model: partial(compare_model, model) for model in MODELS}
            ).values()
        )
