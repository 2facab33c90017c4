"""Date text of the case files: d/M/yyyy with an optional ' H:mm'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of 1-2 digits, a 4-digit year, then optionally a space, an hour
# of 1-2 digits and a 2-digit minute.
CASE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2})?\z"


def _timestamp(text: Column) -> Column:
    """NULL unless the text has the file format and names a real date and time.

    One anchored match validates the shape; one split at '/', ' ' and ':' then
    yields day, month, year, hour and minute.
    """
    parts = F.split(text, "[/ :]")

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    return F.when(
        text.rlike(CASE_DATE_PATTERN),
        F.try_make_timestamp_ntz(
            part(2),
            part(1),
            part(0),
            F.coalesce(part(3), F.lit(0)),
            F.coalesce(part(4), F.lit(0)),
            F.lit(0),
        ),
    )


def is_case_date(text: Column) -> Column:
    """True when non-NULL text names a real calendar date and time in the file format."""
    return _timestamp(text).isNotNull()


def parse_case_date(text: Column, strict: bool = True) -> Column:
    """Timestamp without zone for case-file date text; a date alone means 00:00.

    NULL text gives NULL. With ``strict`` any other unparsable text fails the job,
    as the model build must not silently lose a date; run the date validation
    report first to list such values.
    """
    ts = _timestamp(text)
    if not strict:
        return ts
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(ts, F.raise_error(F.concat(F.lit("invalid case date: "), text)).cast("timestamp_ntz"))
    )
