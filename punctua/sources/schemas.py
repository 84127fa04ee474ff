"""Warehouse table definitions and minimum schema validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from punctua.functions.punctuality import VARIANCE


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an unsupported type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's default name, columns and expected column types.

    The monthly reports need only the ``required`` columns. Jobs that track trips, vehicles or
    loads also use ``optional`` ones. Any other column passes through unchanged.
    """

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """All required and optional columns, mapped to their types."""
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for readers without schema inference."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


FACTS = TableSchema(
    "fact_timepoint_adherence",
    required={
        "date_key": "bigint",
        "pattern_key": "bigint",
        "user_key": "bigint",
        "route_key": "bigint",
        VARIANCE: "int",
    },
    optional={
        "adherence_key": "bigint",
        "trip_key": "bigint",
        "vehicle_key": "bigint",
        "timepoint_key": "bigint",
        "stop_sequence": "int",
        "scheduled_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
)
DATES = TableSchema(
    "dim_date",
    required={"date_key": "bigint", "calendar_date": "date"},
    optional={"day_type": "string"},
)
USERS = TableSchema(
    "dim_user",
    required={
        "user_key": "bigint",
        "logon_id": "string",
        "user_report_label": "string",
    },
)
PATTERNS = TableSchema(
    "dim_pattern",
    required={"pattern_key": "bigint", "deadhead_ind": "int"},
    optional={
        "pattern_label": "string",
        "direction_name": "string",
        "loaded_at": "timestamp_ntz",
    },
)
ROUTES = TableSchema(
    "dim_route", required={"route_key": "bigint", "route_farebox_id": "int"}
)
CORRECTIONS = TableSchema(
    "adherence_corrections",
    required={
        "correction_key": "bigint",
        "adherence_key": "bigint",
        "change_type": "string",
        "user_key": "bigint",
        VARIANCE: "int",
        "corrected_at": "timestamp_ntz",
    },
)
EXPORT_LINES = TableSchema(
    "adherence_export_lines",
    required={"file_name": "string", "line_no": "bigint", "raw_text": "string"},
)

STAR_TABLES = (FACTS, DATES, USERS, PATTERNS, ROUTES)
OPERATOR_TABLES = (FACTS, DATES, USERS, PATTERNS)
ROUTE_TABLES = (FACTS, DATES, PATTERNS, ROUTES)

# Large fact columns that no job reads.
SPATIAL_COLUMNS = ("coordinate_list", "timepoint_geom")
# Fact columns that describe the event itself, excluding where and when it was recorded.
READING_COLUMNS = (
    "adherence_key",
    "date_key",
    "pattern_key",
    "user_key",
    "route_key",
    VARIANCE,
)

# Columns used in calculations. The rest are only compared or displayed, so any type is accepted.
_ALLOWED_TYPES = {
    "date_key": (NumericType,),
    "pattern_key": (NumericType,),
    "user_key": (NumericType,),
    "route_key": (NumericType,),
    VARIANCE: (NumericType,),
    "deadhead_ind": (NumericType, BooleanType),
    "calendar_date": (DateType, TimestampType, TimestampNTZType),
}


def column_names_match(left: str, right: str) -> bool:
    """Compare column names ignoring case and underscores, so ``LogonID`` matches ``logon_id``."""
    return left.replace("_", "").lower() == right.replace("_", "").lower()


def _get_type_conversion(column: StructField, expected_type: str) -> Column | None:
    """Return the expression that normalizes a column, or ``None`` if no conversion is needed."""
    value = col(column.name)
    data_type = column.dataType
    if column.name == VARIANCE and isinstance(data_type, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    if isinstance(data_type, (BooleanType, TimestampType, TimestampNTZType)):
        return (
            None
            if data_type.simpleString() == expected_type
            else value.cast(expected_type)
        )
    return None


def require_columns(df: DataFrame, table: TableSchema, *extra_cols: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has the table's required columns and ``extra_cols``."""
    missing = [
        name for name in (*table.required, *extra_cols) if name not in df.columns
    ]
    if missing:
        raise SchemaError(f"{table.name} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    """Validate ``df`` against a table's minimum schema and normalize column names and types.

    Known columns are renamed to snake case and spatial columns are pruned. A boolean deadhead
    flag is cast to 0 or 1, a NaN variance becomes null, a calendar timestamp is truncated to a
    date, and time-zone-aware timestamps are converted to the session's local time.
    """
    source_cols = df.columns
    for source_name, canonical_name in product(
        source_cols, (*table.columns, *SPATIAL_COLUMNS)
    ):
        if (
            column_names_match(source_name, canonical_name)
            and canonical_name in SPATIAL_COLUMNS
        ):
            df = df.drop(source_name)
        elif (
            column_names_match(source_name, canonical_name)
            and canonical_name not in source_cols
        ):
            df = df.withColumnRenamed(source_name, canonical_name)
    require_columns(df, table)

    conversions = {}
    for column in df.schema:
        if column.name not in table.columns:
            continue
        if not isinstance(column.dataType, _ALLOWED_TYPES.get(column.name, DataType)):
            type_name = column.dataType.simpleString()
            raise SchemaError(
                f"{table.name}.{column.name} cannot be of type {type_name}"
            )
        converted = _get_type_conversion(column, table.columns[column.name])
        if converted is not None:
            conversions[column.name] = converted
    return df.withColumns(conversions) if conversions else df
