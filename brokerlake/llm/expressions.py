"""Column expressions for strings and arrays. All run in subquadratic time on long texts."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# Word patterns: tokens delimited by ASCII whitespace, and runs of digits, a-z and non-ASCII characters.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use the much faster built-in ``lower``."""
    is_ascii = F.length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def regex_find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(stop: Column, step: Column | int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, which is empty if ``stop`` is not positive."""
    indices = sequence(lit(0), stop - 1, lit(step))
    return when(stop > 0, indices).otherwise(array().cast("array<int>"))


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        return transform(
            index_range(size(values), block_size),
            lambda i: F.slice(values, i + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(transform(blocks, lambda block: total(block)), lit(0).cast("long")),
            lambda block_offsets: transform(
                blocks,
                lambda block, i: F.slice(scan(block, block_offsets[i]), 2, size(block)),
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_blocks))


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based ``positions``."""
    return let(
        items,
        lambda values: transform(
            array_except(index_range(size(values)), positions), lambda i: values[i]
        ),
    )


def hash128(value: Column) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible across trillions of values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint (``start``, ``end``) spans."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        run_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: merge_sorted(sorted_starts, sorted_ends)
        ),
    )


def map_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the one-based start and the length of each gap before, between and after sorted spans."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(
        starts,
        ends,
        lambda start, end: func((start + 1).cast("int"), (end - start).cast("int")),
    )
