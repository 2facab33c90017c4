"""Column expressions shared by the jobs; all are built-in Spark functions."""

from casetrace.functions.dates import is_case_date, parse_case_date
from casetrace.functions.numbers import is_loader_integer, loader_integer
from casetrace.functions.predicates import is_deceased
from casetrace.functions.text import record_text

__all__ = [
    "is_case_date",
    "parse_case_date",
    "is_loader_integer",
    "loader_integer",
    "is_deceased",
    "record_text",
]
