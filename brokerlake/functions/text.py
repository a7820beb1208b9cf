"""ASCII-only text normalisation that keeps accented letters distinct."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, translate, trim


def ascii_lower(text: Column | str) -> Column:
    """Convert A-Z to lowercase."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to uppercase."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalize_spaces(text: Column | str) -> Column:
    """Trim surrounding spaces and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), " {2,}", " ")


def digits_only(text: Column | str) -> Column:
    """Remove all characters except 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def descending_sort_key(text: Column | str) -> Column:
    """Build a key that reverses the sort order of non-null strings.

    Struct fields always compare in ascending order. With this key as a field, a single ``min`` can
    select the greatest string and break ties by the smallest values of the other fields.
    """
    inverted_hex = translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210")
    # The terminator is greater than any hex digit, so a prefix sorts after strings that extend it.
    return concat(inverted_hex, lit("G"))
