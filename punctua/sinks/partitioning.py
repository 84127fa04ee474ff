"""Partition expressions for stored tables, chosen so that a batch touches few partitions."""

# For append-only tables, or those whose updates span the table. The partition holds many files.
SINGLE_PARTITION = "'all'"


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions a date or timestamp by month, as ``yyyyMM``."""
    return f"year({column}) * 100 + month({column})"


def by_day(column: str) -> str:
    """Return a SQL expression that partitions a date or timestamp by day, as ``yyyyMMdd``."""
    return f"({partition_by_month(column)}) * 100L + day({column})"
