"""Declared schemas of the extracts. All columns are nullable so that data quality checks can report nulls."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    return StructType(
        [*(base or []), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


MORTGAGES = _build_schema(
    mortgage_id=LongType(),
    firm_alias=StringType(),
    mortgage_type=StringType(),
    mortgage_state=StringType(),
    mortgage_expiry_date=DateType(),
    mortgage_closed_date=DateType(),
)
APPLICANTS = _build_schema(
    applicant_id=LongType(),
    applicant_mortgage_id=LongType(),
    applicant_consumer_id=LongType(),
)
CONSUMER_EVENTS = _build_schema(
    event_id=LongType(),
    event_consumer_id=LongType(),
    event_mortgage_id=LongType(),
    event_alias=StringType(),
    event_created_date=TimestampNTZType(),
)

# The three tables of a full extract. The first column of each is its primary key.
SOURCE_SCHEMAS = {
    "mortgages": MORTGAGES,
    "applicants": APPLICANTS,
    "consumer_events": CONSUMER_EVENTS,
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "mortgage_updates": _build_schema(MORTGAGES, extract_date=DateType()),
    "applicant_updates": _build_schema(
        APPLICANTS, is_removed=BooleanType(), extract_date=DateType()
    ),
    "event_updates": _build_schema(CONSUMER_EVENTS, extract_date=DateType()),
    "extract_lines": _build_schema(
        line_id=LongType(), source_name=StringType(), line_text=StringType()
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def require_schema(
    table_name: str, actual_schema: StructType, exact_types: bool
) -> None:
    """Raise ``SchemaError`` if a declared column is missing or, with ``exact_types``, has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table_name]
        if field.name not in actual_types
        or (exact_types and actual_types[field.name] != field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
