"""CSV serialization using column expressions.

Spark's CSV writer cannot quote strings while leaving numbers and the null marker unquoted, so
report lines are built here instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when
from pyspark.sql.types import StringType, StructField

from punctua.rules import Dialect

# The null marker for each dialect, and the characters that require quoting in the minimal dialect.
NULL_TEXT = {Dialect.QUOTED: "NA", Dialect.MINIMAL: ""}
NEEDS_QUOTES = '[,"\r\n]'


def _format_field(field: StructField, dialect: Dialect) -> Column:
    text = col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        if dialect == Dialect.QUOTED:
            text = quoted
        else:
            text = when((text == "") | text.rlike(NEEDS_QUOTES), quoted).otherwise(text)
    return coalesce(text, lit(NULL_TEXT[dialect]))


def csv_record(fields: Iterable[StructField], dialect: Dialect) -> Column:
    """Serialize the given fields as a CSV record without a line terminator."""
    return concat_ws(",", *[_format_field(field, Dialect(dialect)) for field in fields])


def csv_header(column_names: Iterable[str], dialect: Dialect) -> str:
    """Build the header row, quoting column names according to the dialect."""
    return ",".join(
        (
            '"' + name.replace('"', '""') + '"'
            if Dialect(dialect) == Dialect.QUOTED or re.search(NEEDS_QUOTES, name)
            else name
        )
        for name in column_names
    )
