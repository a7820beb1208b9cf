"""Learn words that indicate toxic text and count them for use in the quality rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    size,
    struct,
    transform,
    xxhash64,
)

from brokerlake.llm.expressions import regex_find_all
from brokerlake.llm.frames import with_computed_columns

MAX_FLAGGED_WORDS = 2000

_MIN_SUPPORT = 5
_MIN_ODDS = 9
_MAX_WORD_LENGTH = 40


def learn_flagged_words(
    examples: DataFrame, max_words: int = MAX_FLAGGED_WORDS
) -> tuple[str, ...]:
    """Learn the words that indicate toxicity from labeled ``examples`` (``text``, ``toxic``).

    A word's support is its document frequency in toxic examples, capped at its number of distinct contexts
    in them so that duplicates of one text do not get ordinary words flagged. Support must be at least five,
    and at least nine times the word's document frequency in non-toxic examples. Returns the top
    ``max_words`` words by descending support. Examples with a null label are ignored.
    """
    words = col("words")

    def with_context_hash(word: Column, position: Column) -> Column:
        context_hash = xxhash64(get(words, position - 1), get(words, position + 1))
        return struct(word.alias("word"), context_hash.alias("neighbours"))

    tokenized = with_computed_columns(
        examples.select("text", "toxic").dropna(), words=_extract_words(col("text"))
    )
    doc_counts = (
        tokenized.select("toxic", explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(
            count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("harmless")
        )
    )
    context_counts = (
        tokenized.filter("toxic")
        .select(inline(transform(words, with_context_hash)))
        .distinct()
        .groupBy("word")
        .count()
    )
    support = least("toxic", "count")
    candidates = doc_counts.join(context_counts, "word").filter(
        (support >= _MIN_SUPPORT)
        & (support >= col("harmless") * _MIN_ODDS)
        & (length("word") <= _MAX_WORD_LENGTH)
    )
    return tuple(
        row.word
        for row in candidates.orderBy(support.desc(), "word").limit(max_words).collect()
    )


def count_flagged_words(text: Column, flagged_words: Sequence[str]) -> Column:
    """Count the distinct ``flagged_words`` in a text, ignoring its case and punctuation."""
    if not flagged_words:
        return lit(0)
    return size(
        array_distinct(
            F.filter(_extract_words(text), lambda word: word.isin(*flagged_words))
        )
    )


def _extract_words(text: Column) -> Column:
    return regex_find_all(lower(text), r"\p{L}+")
