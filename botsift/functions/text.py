"""Text tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
)

# A token is a maximal run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _lowercase(text: Column) -> Column:
    return lower(coalesce(text, lit("")))


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, treating null as empty."""
    return regexp_extract_all(_lowercase(text), lit(TOKEN_PATTERN), 0)


def has_tokens(text: Column) -> Column:
    """Return whether ``tokenize`` would produce at least one token."""
    return _lowercase(text).rlike(TOKEN_PATTERN)


def last_items(items: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(items, greatest(size(items) - count + 1, lit(1)), lit(count))
