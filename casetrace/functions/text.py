"""Text clean-up applied to a raw line before it is split into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def record_text(line: Column) -> Column:
    """The record a raw line carries: one trailing CR and one leading BOM removed."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")
