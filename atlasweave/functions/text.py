"""Text normalisation used by every level table and report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(col: Column | str) -> Column:
    """Trim U+0020 spaces at both ends, then lower-case by the Unicode default mapping.

    NULL stays NULL and an all-space value becomes ''. Tabs and no-break spaces are kept,
    accents stay. Idempotent: normalising twice changes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def empty_to_null(col: Column | str) -> Column:
    """'' becomes NULL; everything else is unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def null_to_empty(col: Column | str) -> Column:
    """NULL becomes ''; everything else is unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))
