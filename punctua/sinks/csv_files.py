"""Read and write monthly CSV reports and exports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    to_json,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from punctua.folder import Folder
from punctua.functions.csv_text import NULL_TEXT, csv_header, csv_record
from punctua.periods import Month
from punctua.rules import Dialect
from punctua.scratch import keep
from punctua.sinks.publishing import open_output, publish, publish_each, publish_file
from punctua.sinks.splicing import splice

# The column that names each row's target export in ``write_named_exports``.
EXPORT_NAME_COL = "export_name"

# Options that make Spark's CSV writer produce the minimal dialect. Unless the comment character
# is disabled, it also quotes a first field that starts with "#".
_MINIMAL_QUOTING_OPTIONS = {
    "header": True,
    "escape": '"',
    "comment": "\0",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READER_OPTIONS = {"escape": '"', "multiLine": True, "lineSep": "\n"}
_SINGLE_FILE_OPTIONS = {"maxRecordsPerFile": 0, "compression": "none"}


@dataclass(frozen=True)
class ReportLayout:
    """A report file's title, column-to-header mapping and sort columns."""

    title: str
    headings: Mapping[str, str]
    order: Sequence[str]

    def file_name(self, month: Month) -> str:
        """Return the report's file name for ``month``."""
        return f"{month.stamp}_{self.title}.csv"


def _part_sort_key(name: str) -> tuple[int, int]:
    """Parse the task number and per-task file index from a part file name."""
    task_id, file_index = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()
    return int(task_id), int(file_index)


def _list_part_files(folder: Folder, parts: str) -> list[str]:
    return [
        f"{parts}/{name}" for name in sorted(folder.children(parts), key=_part_sort_key)
    ]


def _merge_part_files(
    spark: SparkSession, folder: Folder, parts: str, header: str
) -> str:
    """Concatenate a header and a directory of part files into a single file."""
    part_files = _list_part_files(folder, parts)
    merged_file = f"{parts}.whole"
    if folder.is_mounted and len(part_files) > 1:
        folder.write(f"{parts}.header", header)
        splice(spark, folder, [f"{parts}.header", *part_files], merged_file)
    else:
        folder.write(merged_file, header, part_files)
    return merged_file


def write_reports(
    df: DataFrame,
    months: Sequence[Month],
    layout: ReportLayout,
    dialect: Dialect,
    output: str | None,
) -> list[str]:
    """Write one sorted CSV file per month, split on ``df.month_stamp``, and return the paths.

    Executors sort and encode range partitions in parallel. On mounted storage they also concatenate
    the part files; on other storage, or for a single part, the data streams through the driver. A
    month without rows produces a header-only file.
    """
    spark = df.sparkSession
    folder = open_output(spark, output)
    header = csv_header(layout.headings.values(), dialect) + "\n"
    record = csv_record([df.schema[name] for name in layout.headings], dialect)
    sorted_df = df.orderBy("month_stamp", *map(asc_nulls_last, layout.order))

    paths = []
    with folder.drafts() as staging_dir:
        writer = sorted_df.select("month_stamp", record).write.partitionBy(
            "month_stamp"
        )
        writer.text(
            folder.path(f"{staging_dir}/parts"), compression="none", lineSep="\n"
        )
        for month in months:
            staged_file = _merge_part_files(
                spark, folder, f"{staging_dir}/parts/month_stamp={month.stamp}", header
            )
            paths.append(publish_file(folder, staged_file, layout.file_name(month)))
    return paths


def _string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


def read_reports(
    spark: SparkSession, paths: Sequence[str], layout: ReportLayout, dialect: Dialect
) -> DataFrame:
    """Read the data rows of published reports: ``month_stamp``, then every field as a string.

    Spark's reader removes quotes before it checks for the null marker, so a string equal to the
    dialect's marker is also read as null.
    """
    reader = spark.read.options(
        **_READER_OPTIONS, nullValue=NULL_TEXT[Dialect(dialect)]
    )
    header_matches = [
        col(name).eqNullSafe(heading) for name, heading in layout.headings.items()
    ]
    month_stamp = regexp_extract(
        "_metadata.file_path", rf".*/(\d+)_{layout.title}\.csv", 1
    )
    return (
        reader.csv(list(paths), _string_schema(layout.headings))
        .filter(~reduce(and_, header_matches))
        .select(month_stamp.alias("month_stamp"), *layout.headings)
    )


def _to_csv_compatible(df: DataFrame) -> DataFrame:
    """Convert types that CSV does not support to strings: binary to hex, nested values to JSON."""
    converted = {}
    for field in df.schema:
        if isinstance(field.dataType, BinaryType):
            converted[field.name] = F.hex(f"`{field.name}`")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            converted[field.name] = to_json(f"`{field.name}`")
    return df.withColumns(converted) if converted else df


def write_export(df: DataFrame, month: Month, title: str, output: str | None) -> str:
    """Write row-level data as a month-prefixed directory of minimally quoted CSV; return its path.

    Export size scales with the fact table, so every task writes its own file, each with a header.
    """
    folder = open_output(df.sparkSession, output)
    name = f"{month.stamp}_{title}"
    with folder.drafts() as staging_dir:
        _to_csv_compatible(df).write.options(**_MINIMAL_QUOTING_OPTIONS).csv(
            folder.path(f"{staging_dir}/{name}")
        )
        return publish(folder, f"{staging_dir}/{name}", name)


def _copy_on_executors(
    spark: SparkSession, folder: Folder, name: str, new_name: str
) -> None:
    """Copy a text file on the executors. Every line must end in a line feed, as in all exports."""
    if folder.is_mounted:
        splice(spark, folder, [name], new_name)
        return
    lines = spark.read.text(folder.path(name), lineSep="\n").select(
        "value",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    sorted_lines = lines.repartition(1).sortWithinPartitions(
        "file_block_start", "place"
    )
    writer = sorted_lines.select("value").write.options(**_SINGLE_FILE_OPTIONS)
    writer.text(folder.path(f"{new_name}.parts"), lineSep="\n")
    (part_file,) = _list_part_files(folder, f"{new_name}.parts")
    folder.rename(part_file, new_name)


def _stage_export_file(df: DataFrame, folder: Folder, staging_dir: str) -> str:
    def write_parts(partitioned_df: DataFrame, name: str) -> list[str]:
        partitioned_df.write.options(
            **_MINIMAL_QUOTING_OPTIONS, **_SINGLE_FILE_OPTIONS
        ).csv(folder.path(f"{staging_dir}/{name}"))
        return _list_part_files(folder, f"{staging_dir}/{name}")

    parts = write_parts(
        df.hint("rebalance") if folder.is_mounted else df.repartition(1), "parts"
    )
    if len(parts) == 1:
        return parts[0]
    (header,) = write_parts(df.limit(0), "header")
    splice(df.sparkSession, folder, parts, f"{staging_dir}/whole", folder.size(header))
    return f"{staging_dir}/whole"


def write_export_file(
    df: DataFrame, month: Month, title: str, output: str | None
) -> str:
    """Write an export like ``write_export``, but as a single file published with one rename.

    On mounted storage, tasks encode the rows and write the file in parallel, scaling with its size.
    Other storage allows only one writer per file, so the rows stream through one task. Neither the
    rows nor the previous version of the file pass through the driver.
    """
    spark = df.sparkSession
    folder = open_output(spark, output)
    with folder.drafts() as staging_dir:
        staged_file = _stage_export_file(_to_csv_compatible(df), folder, staging_dir)
        name = f"{month.stamp}_{title}"
        return publish_file(
            folder, staged_file, name, partial(_copy_on_executors, spark)
        )


def write_named_exports(
    df: DataFrame, output: str | None, *metrics: Column
) -> DataFrame:
    """Write a directory like ``write_export``'s for each ``export_name``, and return a manifest.

    Names may contain ASCII letters, digits, ``_``, ``-`` and ``.``. The manifest has one row per
    export, with ``metrics`` aggregated over the records as read back. It is materialized before
    anything is published, and tells the executors which directories to rename.
    """
    spark = df.sparkSession
    folder = open_output(spark, output)
    with folder.drafts() as staging_dir:
        parts = f"{staging_dir}/parts"
        writer = (
            _to_csv_compatible(df)
            .hint("rebalance", EXPORT_NAME_COL)
            .write.partitionBy(EXPORT_NAME_COL)
        )
        writer.options(**_MINIMAL_QUOTING_OPTIONS).csv(folder.path(parts))
        records = read_exports(spark, [folder.path(parts)], df.columns)
        manifest = keep(records.groupBy(EXPORT_NAME_COL).agg(*metrics))
        staged_path = concat(lit(f"{parts}/{EXPORT_NAME_COL}="), EXPORT_NAME_COL)
        publish_each(
            folder, manifest.select(staged_path, EXPORT_NAME_COL).toDF("draft", "name")
        )
    return manifest


def read_exports(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read exports with the given column names and every field as a string."""
    return spark.read.options(**_READER_OPTIONS).csv(
        list(paths), _string_schema(columns), header=True
    )
