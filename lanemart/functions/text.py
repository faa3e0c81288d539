"""String normalization helpers and predicates for feed columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, when

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text`` for case-insensitive name comparison."""
    return lower(trimmed(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def has_text(text: Column) -> Column:
    """Return true if ``text`` is neither null nor empty; never null."""
    return text.isNotNull() & (text != "")
