"""The bulk loader's record rules, as column expressions over case lines.

A raw line becomes a record once one trailing CR and one leading BOM are
removed. It is split at every ';' (no quoting) and its first 23 pieces bind to
the staging fields by position; empty or missing pieces are NULL. A record is
rejected when an integer field does not convert or a field is over its
character limit (headers are rejected this way), otherwise discarded when all
23 fields are NULL, otherwise loaded - unless its file has more than 50
rejects, in which case the whole file loads nothing.

Every rule is a per-row expression, so classification is one narrow,
code-generated stage. Only the per-file reject budget needs an exchange, and
that is a partial aggregate of one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrace.functions import is_loader_integer, loader_integer, record_text
from casetrace.schema import (
    DATE_FIELDS,
    FIELD_COUNT,
    FIELD_NAMES,
    INTEGER_FIELDS,
    MAX_REJECTS_PER_FILE,
    STAGING_FIELDS,
)

NOT_INTEGER = "not_integer"
TOO_LONG = "too_long"


def _pieces(line: Column) -> Column:
    return F.split(record_text(line), ";", -1)


def split_fields(case_lines: DataFrame) -> DataFrame:
    """(file_name, line_no, field_count, fields): every line split into 23 positional fields."""
    pieces = F.col("_pieces")
    return case_lines.select("file_name", "line_no", _pieces(F.col("line")).alias("_pieces")).select(
        "file_name",
        "line_no",
        F.size(pieces).cast("long").alias("field_count"),
        F.array(*[F.nullif(F.get(pieces, i), F.lit("")) for i in range(FIELD_COUNT)]).alias(
            "fields"
        ),
    )


def _field_failure(name: str, limit: int) -> Column:
    field = F.col(name)
    reason = F.when(F.length(field) > limit, F.lit(TOO_LONG))
    if name in INTEGER_FIELDS:
        reason = F.when(~is_loader_integer(field), F.lit(NOT_INTEGER)).otherwise(reason)
    return reason


def classify_records(case_lines: DataFrame) -> DataFrame:
    """Case lines with their 23 text fields and the loader's verdict.

    Adds ``reject_column`` and ``reject_reason`` (NULL unless rejected) and
    ``discarded`` (all fields NULL and not rejected). Fields stay text here.
    Each field's test is computed once into an array and the first failure is
    taken by position, which keeps the generated code small.
    """
    pieces = F.col("_pieces")
    # The fields come out of a one-row generator: later filters on the verdict
    # then stop above it instead of re-deriving all 23 fields inside the filter.
    with_fields = case_lines.select(
        "file_name", "line_no", "line", _pieces(F.col("line")).alias("_pieces")
    ).select(
        "file_name",
        "line_no",
        "line",
        F.inline(
            F.array(
                F.struct(
                    *[
                        F.nullif(F.get(pieces, i), F.lit("")).alias(name)
                        for i, name in enumerate(FIELD_NAMES)
                    ]
                )
            )
        ),
    )
    fails = F.col("_fails")
    failures = with_fields.withColumn(
        "_fails", F.array(*[_field_failure(name, limit) for name, limit in STAGING_FIELDS])
    )
    # coalesce keeps the first non-NULL by position: the first failing field.
    reject_reason = F.coalesce(*[fails[i] for i in range(FIELD_COUNT)])
    reject_column = F.coalesce(
        *[F.when(fails[i].isNotNull(), F.lit(name)) for i, name in enumerate(FIELD_NAMES)]
    )
    return failures.select(
        "file_name",
        "line_no",
        "line",
        *FIELD_NAMES,
        reject_column.alias("reject_column"),
        reject_reason.alias("reject_reason"),
        (
            reject_reason.isNull() & F.coalesce(*[F.col(n) for n in FIELD_NAMES]).isNull()
        ).alias("discarded"),
    )


def file_load_summary(classified: DataFrame, max_rejects: int = MAX_REJECTS_PER_FILE) -> DataFrame:
    """Per file: lines_read, loaded, rejected, discarded and over_budget.

    A partial aggregate: each task sends one row per file it saw, so even a file
    holding a third of all lines costs one small exchange.
    """
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("discarded")).alias("discarded"),
    )
    over = F.col("rejected") > F.lit(max_rejects)
    return counts.select(
        "file_name",
        "lines_read",
        F.when(over, F.lit(0).cast("long"))
        .otherwise(F.col("lines_read") - F.col("rejected") - F.col("discarded"))
        .alias("loaded"),
        "rejected",
        "discarded",
        over.alias("over_budget"),
    )


def files_within_budget(classified: DataFrame, max_rejects: int = MAX_REJECTS_PER_FILE) -> DataFrame:
    """One row per file whose rejects stay within the budget."""
    return (
        classified.groupBy("file_name")
        .agg(F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
        .filter(F.col("rejected") <= F.lit(max_rejects))
        .select("file_name")
    )


def accepted_records(classified: DataFrame, max_rejects: int = MAX_REJECTS_PER_FILE) -> DataFrame:
    """Classified records that load: not rejected, not discarded, file within budget.

    The budget is a left-semi join against one row per file. Adaptive execution
    broadcasts that side when its measured size is small and otherwise uses a
    sort-merge join with skewed files split across tasks.
    """
    good = classified.filter(F.col("reject_reason").isNull() & ~F.col("discarded"))
    return good.join(files_within_budget(classified, max_rejects), "file_name", "left_semi")


def staged_rows(accepted: DataFrame) -> DataFrame:
    """The staging layout: file_name, line_no and the 23 fields, integers converted."""
    return accepted.select(
        "file_name",
        "line_no",
        *[
            (loader_integer(F.col(n)) if n in INTEGER_FIELDS else F.col(n)).alias(n)
            for n in FIELD_NAMES
        ],
    )


def stage_case_lines(case_lines: DataFrame, max_rejects: int = MAX_REJECTS_PER_FILE) -> DataFrame:
    """Staged records from raw case lines: the bulk load as one lazy plan."""
    return staged_rows(accepted_records(classify_records(case_lines), max_rejects))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Every rejected record with the first failing column and the reason."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "file_name",
        "line_no",
        "line",
        F.col("reject_column").alias("column_name"),
        F.col("reject_reason").alias("reason"),
    )


def discarded_lines(classified: DataFrame) -> DataFrame:
    """Every discarded record: not rejected and all 23 fields empty."""
    return classified.filter(F.col("discarded")).select("file_name", "line_no", "line")


def repeated_lines(accepted: DataFrame) -> DataFrame:
    """Loaded record texts that occur more than once, with copies, files and the first file."""
    return (
        accepted.select("file_name", record_text(F.col("line")).alias("line"))
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min("file_name").alias("first_file"),
        )
        .filter(F.col("copies") > 1)
    )


def date_fields_long(staged: DataFrame) -> DataFrame:
    """Staged date fields as (file_name, line_no, column_name, value), NULLs dropped."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in DATE_FIELDS]
    )
    return (
        staged.select("file_name", "line_no", F.inline(pairs))
        .filter(F.col("value").isNotNull())
    )
