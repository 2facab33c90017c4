"""Predicates the reports share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status text that records a death, compared exactly.
DEAD_STATUS = "Muerte"


def is_deceased(status: Column | str = "status", died_at: Column | str = "died_at") -> Column:
    """Deceased: status is exactly 'Muerte' or a death date is recorded.

    Written as a plain OR so a filter on it reaches the Parquet scan. It is
    NULL only when the status is NULL and there is no death date, which a
    filter or ``when`` treats as not deceased; wrap it in ``coalesce(..., False)``
    where a strict boolean is needed.
    """
    status_c = F.col(status) if isinstance(status, str) else status
    died_c = F.col(died_at) if isinstance(died_at, str) else died_at
    return (status_c == F.lit(DEAD_STATUS)) | died_c.isNotNull()
