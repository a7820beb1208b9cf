"""Remove boilerplate lines repeated across many documents, such as menus, banners and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    posexplode,
    size,
    split,
    when,
)

from brokerlake.llm.expressions import lower_ascii, hash128, drop_positions
from brokerlake.llm.frames import (
    join_results,
    to_result_rows,
    stored,
    with_computed_columns,
    to_working_rows,
)

_WHITE_SPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (the text with common lines removed).

    Lines are normalized by trimming whitespace and lowercasing A-Z. A normalized line with at least
    ``min_length`` characters that occurs in at least ``min_documents`` documents is removed from all of them.

    Document frequency counts distinct ``doc_id`` values, treating all null IDs as one document. A null or
    empty text counts as one empty line. If every line is removed, ``kept_text`` is empty.

    Only hashes and positions are aggregated and joined, so a line found in every document is not a hot key.
    """
    working_df = to_working_rows(docs)
    line_hashes = stored(_hash_lines(working_df, min_length))
    doc_counts = (
        line_hashes.select("line_hash", "key.doc_id")
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    common_hashes = doc_counts.filter(col("count") >= min_documents).select("line_hash")
    dropped_positions = (
        join_results(line_hashes, common_hashes, "line_hash", "left_semi")
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )
    cleaned_text = array_join(drop_positions(_split_lines(), col("dropped")), "\n")
    return to_result_rows(
        docs,
        join_results(working_df, dropped_positions),
        n_lines=size(_split_lines()).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
        kept_text=when(isnull("dropped"), col("text")).otherwise(cleaned_text),
    )


def strip_common_lines(docs: DataFrame, **options) -> DataFrame:
    """Replace ``text`` with the cleaned text from :func:`drop_common_lines`, updating ``n_chars`` if present.

    All rows are retained, even if their text ends up empty. Null texts become empty strings.
    """
    updates = {"text": col("kept_text"), "n_chars": length("kept_text").cast("long")}
    input_names = {name.lower() for name in docs.columns}
    deduplicated = drop_common_lines(to_working_rows(docs), **options)
    return to_result_rows(
        docs,
        deduplicated,
        **{name: value for name, value in updates.items() if name in input_names}
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    lines = df.select("key", posexplode(_split_lines()).alias("position", "line"))
    trimmed = with_computed_columns(lines, trimmed=btrim("line", lit(_WHITE_SPACE)))
    eligible = trimmed.filter(length("trimmed") >= min_length)
    return eligible.select(
        "key", "position", hash128(lower_ascii(col("trimmed"))).alias("line_hash")
    )
