"""DataFrame helpers for passing input columns through an operator and joining its results back."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from brokerlake.operators.joins import broadcast_if_small
from brokerlake.operators.lineage import advance, materialize
from brokerlake.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def to_working_rows(docs: DataFrame) -> DataFrame:
    """Rename the input columns to reserved names and add ``doc_id``, a non-null ``text`` and ``key``.

    Rows with the same ID and text share a ``key``, which is a valid join key even when the ID is null.
    """
    passthrough_names = [
        _passthrough_column_name(position) for position in range(len(docs.columns))
    ]
    name_mapping = dict(zip((name.lower() for name in docs.columns), passthrough_names))
    if missing := {"doc_id", "text"} - name_mapping.keys():
        raise ValueError(f"The documents lack the columns {sorted(missing)}.")
    doc_id = col(name_mapping["doc_id"]).alias("doc_id")
    text = coalesce(col(name_mapping["text"]).cast("string"), lit(""))
    key = struct(doc_id, xxhash64(text).alias("text_hash"))
    return docs.toDF(*passthrough_names).select(
        "*", doc_id, text.alias("text"), key.alias("key")
    )


def to_result_rows(
    docs: DataFrame, working_df: DataFrame, *names: str, **columns: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``working_df``, replacing or appending the given result columns."""
    results = {name: col(name) for name in names} | columns
    input_names = [name.lower() for name in docs.columns]
    new_columns = {
        name: column for name, column in results.items() if name not in input_names
    }
    exprs = [
        *(
            results.get(name, col(_passthrough_column_name(i)))
            for i, name in enumerate(input_names)
        ),
        *new_columns.values(),
    ]
    # Rename in a second step so expressions cannot resolve to an output column named like a working column.
    return working_df.select(
        *(expr.alias(f"_output_{i}") for i, expr in enumerate(exprs))
    ).toDF(*docs.columns, *new_columns)


def _passthrough_column_name(position: int) -> str:
    return f"_input_{position}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, evaluating the struct once per row.

    Spark inlines a plain projection into the filters and lambdas that reference it. Using a generator
    prevents that inlining.
    """
    return df.select("*", inline(array(struct_col)))


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how often they are referenced."""
    return with_struct_fields(
        df, struct(*(column.alias(name) for name, column in columns.items()))
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, cleaning up the shuffle files of that step."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_step(
    df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``step(df)`` and delete the step's intermediate tables, including ``df`` if it is one."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return advance(df, step)


def join_results(
    df: DataFrame, results_df: DataFrame, on: str | list[str] = "key", how: str = "left"
) -> DataFrame:
    """Join the narrow ``results_df`` to ``df``.

    Results below the broadcast threshold are broadcast to avoid shuffling ``df``. Larger results use a
    shuffle join, where Spark splits skewed partitions.
    """
    return df.join(broadcast_if_small(stored(results_df)), on, how)
