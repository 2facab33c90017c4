"""Column layouts of the staging table and the nine model tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Positional fields of one case record, in file order (field 1 first), with the
# loader's character limit for each.
STAGING_FIELDS: list[tuple[str, int]] = [
    ("victim_first_name", 100),
    ("victim_last_name", 100),
    ("victim_address", 200),
    ("first_suspected_at", 100),
    ("confirmed_at", 100),
    ("died_at", 100),
    ("status", 100),
    ("associate_first_name", 100),
    ("associate_last_name", 100),
    ("met_at", 100),
    ("contact_type", 100),
    ("contact_started_at", 100),
    ("contact_ended_at", 100),
    ("hospital_name", 100),
    ("hospital_address", 200),
    ("location_address", 200),
    ("arrived_at", 100),
    ("departed_at", 100),
    ("treatment_name", 100),
    ("general_effectiveness", 100),
    ("treatment_started_at", 100),
    ("treatment_ended_at", 100),
    ("effectiveness", 100),
]
FIELD_NAMES: list[str] = [name for name, _ in STAGING_FIELDS]
FIELD_COUNT = len(STAGING_FIELDS)

# Fields the loader converts to integers; every other field stays text.
INTEGER_FIELDS: tuple[str, ...] = ("general_effectiveness", "effectiveness")

# Fields holding date text ("d/M/yyyy" with an optional " H:mm").
DATE_FIELDS: tuple[str, ...] = (
    "first_suspected_at",
    "confirmed_at",
    "died_at",
    "met_at",
    "contact_started_at",
    "contact_ended_at",
    "arrived_at",
    "departed_at",
    "treatment_started_at",
    "treatment_ended_at",
)

# A file with more rejected records than this loads nothing.
MAX_REJECTS_PER_FILE = 50

CASE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

STAGING_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(name, T.LongType() if name in INTEGER_FIELDS else T.StringType())
        for name in FIELD_NAMES
    ]
)

_TS = T.TimestampNTZType()
_S = T.StringType()
_L = T.LongType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


MODEL_SCHEMAS: dict[str, T.StructType] = {
    "victims": _struct(
        ("victim_id", _L), ("first_name", _S), ("last_name", _S), ("address", _S),
        ("first_suspected_at", _TS), ("confirmed_at", _TS), ("died_at", _TS), ("status", _S),
    ),
    "associates": _struct(("associate_id", _L), ("first_name", _S), ("last_name", _S)),
    "hospitals": _struct(("hospital_id", _L), ("hospital_name", _S), ("hospital_address", _S)),
    "locations": _struct(("location_id", _L), ("location_address", _S)),
    "treatments": _struct(
        ("treatment_id", _L), ("treatment_name", _S), ("general_effectiveness", _L)
    ),
    "contacts": _struct(
        ("contact_id", _L), ("victim_id", _L), ("associate_id", _L), ("started_at", _TS),
        ("ended_at", _TS), ("met_at", _TS), ("contact_type", _S),
    ),
    "admissions": _struct(("admission_id", _L), ("hospital_id", _L), ("victim_id", _L)),
    "visits": _struct(
        ("visit_id", _L), ("location_id", _L), ("victim_id", _L), ("arrived_at", _TS),
        ("departed_at", _TS),
    ),
    "applications": _struct(
        ("application_id", _L), ("treatment_id", _L), ("victim_id", _L), ("started_at", _TS),
        ("ended_at", _TS), ("effectiveness", _L),
    ),
}

ENTITY_TABLES: tuple[str, ...] = ("victims", "associates", "hospitals", "locations", "treatments")
LINK_TABLES: tuple[str, ...] = ("contacts", "admissions", "visits", "applications")
MODEL_TABLES: tuple[str, ...] = ENTITY_TABLES + LINK_TABLES


def key_of(table: str) -> str:
    """The primary key of a model table: its first column."""
    return MODEL_SCHEMAS[table].fieldNames()[0]


# Foreign keys as (link table, column, parent table); each refers to the parent's key.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("contacts", "victim_id", "victims"),
    ("contacts", "associate_id", "associates"),
    ("admissions", "hospital_id", "hospitals"),
    ("admissions", "victim_id", "victims"),
    ("visits", "location_id", "locations"),
    ("visits", "victim_id", "victims"),
    ("applications", "treatment_id", "treatments"),
    ("applications", "victim_id", "victims"),
)

# The column whose non-NULL rows the post-load audit counts for each entity.
ENTITY_NAME_COLUMNS: dict[str, str] = {
    "victims": "first_name",
    "associates": "first_name",
    "hospitals": "hospital_name",
    "locations": "location_address",
    "treatments": "treatment_name",
}
