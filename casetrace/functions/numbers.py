"""The loader's integer conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, digits, and an optional fraction.
LOADER_INTEGER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def loader_integer(text: Column) -> Column:
    """Integer value of loader text, rounding fractions half away from zero.

    NULL when the text is NULL, malformed or outside the bigint range.
    """
    return F.when(
        text.rlike(LOADER_INTEGER_PATTERN),
        text.try_cast("decimal(38,0)").try_cast("bigint"),
    )


def is_loader_integer(text: Column) -> Column:
    """True when the loader accepts the text for an integer field (NULL is accepted)."""
    return text.isNull() | loader_integer(text).isNotNull()
