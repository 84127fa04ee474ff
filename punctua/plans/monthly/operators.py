"""Monthly operator reports: departure counts, club membership and per-operator drill-downs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    translate,
)

from punctua import defaults
from punctua.concurrency import run_concurrently
from punctua.functions.csv_text import csv_record
from punctua.functions.punctuality import (
    CLASSES,
    class_indicators,
    format_percent,
    safe_ratio,
    club_totals,
)
from punctua.operators.counts import count_by_operator, count_classes
from punctua.operators.departures import (
    get_dated_departures,
    read_departures,
    drop_null_rows,
    to_departures,
)
from punctua.operators.lookups import (
    MONTH_NO_COL,
    OPERATOR_KEYS,
    with_dates,
    with_month_stamp,
    with_operators,
)
from punctua.operators.ordering import with_running_totals
from punctua.operators.versions import upsert
from punctua.periods import Month, Period
from punctua.plans.monthly.layouts import CLUB_LAYOUT, DETAIL_TITLE, OPERATORS_LAYOUT
from punctua.rules import STANDARD_CLUB, ClubRule, Dialect, Unmatched
from punctua.scratch import checkpoint, keep, new_scratch_path
from punctua.sinks.csv_files import (
    EXPORT_NAME_COL,
    write_export,
    write_named_exports,
    write_reports,
)
from punctua.sinks.publishing import open_output, publish_table
from punctua.sources.pushdown import collect_keys_if_small, build_in_predicate
from punctua.sources.schemas import FACTS, OPERATOR_TABLES
from punctua.sources.warehouse import Source, Warehouse

EXPORT_MANIFEST_DIR = "_exports"


def count_by_operator_month(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Count departures by punctuality class for each ``month_stamp`` and operator."""
    warehouse.check(*OPERATOR_TABLES)
    departures = get_dated_departures(warehouse, period)
    return with_month_stamp(
        count_by_operator(departures, warehouse.users, MONTH_NO_COL)
    )


def compare_operators(
    warehouse: Warehouse,
    facts: DataFrame,
    revised_facts: DataFrame,
    prefix: str,
    club: ClubRule,
) -> DataFrame:
    """Compare each operator's counts and club membership between original and revised facts.

    Columns computed from ``revised_facts`` are prefixed with ``prefix``.
    """
    combined_facts = facts.select(*FACTS.required, lit(False).alias("revised")).union(
        revised_facts.select(*FACTS.required, lit(True))
    )
    user_counts = count_classes(
        to_departures(combined_facts, warehouse.patterns), "user_key", "revised"
    )
    return (
        with_operators(user_counts, warehouse.users)
        .groupBy(*OPERATOR_KEYS)
        .agg(*club_totals(~col("revised")), *club_totals(col("revised"), prefix))
        .withColumn("in_club", club.admits())
        .withColumn(f"{prefix}in_club", club.admits(prefix))
    )


def build_club_report(
    operator_counts: DataFrame, month: Month, club: ClubRule
) -> DataFrame:
    """Filter a month's operator counts to club members and add the report columns."""
    return operator_counts.filter(club.admits()).withColumns(
        {"on_time_pct": format_percent(safe_ratio()), "month_stamp": lit(month.stamp)}
    )


def build_detail_report(
    month_departures: DataFrame, warehouse: Warehouse, labels: Sequence[str]
) -> DataFrame:
    """Return departures for the given operator labels, with dates and class indicators.

    Labels must match exactly. If ``labels`` is empty, all non-null labels are included.
    """
    matching_users = drop_null_rows(warehouse.users, "user_report_label")
    if labels:
        matching_users = matching_users.filter(col("user_report_label").isin(*labels))
    user_keys = collect_keys_if_small(matching_users, "user_key")
    if user_keys is not None:
        month_departures = month_departures.filter(
            build_in_predicate("user_key", user_keys)
        )
    operator_departures = with_operators(
        month_departures, matching_users, Unmatched.DROP
    )
    dated_departures = with_dates(
        operator_departures, warehouse.dates, columns=["calendar_date"]
    )
    return dated_departures.withColumns(class_indicators())


def detail_title(label: Column) -> Column:
    """Build a unique, filesystem-safe drill-down file name for a label, without the month prefix.

    The label's first ASCII letters keep the name human-readable. A hash of the full label avoids
    collisions between labels that differ only in case, spacing, accents or first name.
    """
    letters = regexp_extract(label, "[A-Za-z]{1,20}", 0)
    # Avoid ``lower``, which takes a second to build the Unicode case tables on first use.
    surname = translate(letters, ascii_uppercase, ascii_lowercase)
    digest = substring(sha2(label, 256), 1, 24)
    return concat(lit(f"{DETAIL_TITLE}_"), surname, lit("_"), digest, lit(".csv"))


def get_title_for_label(spark: SparkSession, label: str) -> str:
    """Evaluate ``detail_title`` for a single label."""
    return spark.sql("VALUES (1)").select(detail_title(lit(label))).head()[0]


def operator_report(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    unmatched: Unmatched = Unmatched.KEEP,
) -> DataFrame:
    """Return each operator's early, on-time and late counts and on-time share for a month."""
    warehouse = Warehouse.open(spark, source)
    warehouse.check(*OPERATOR_TABLES)
    counts = count_by_operator(
        read_departures(warehouse, month), warehouse.users, unmatched=unmatched
    )
    return counts.withColumn("on_time_share", safe_ratio())


def ninety_percent_club(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    club: ClubRule = STANDARD_CLUB,
    unmatched: Unmatched = Unmatched.KEEP,
    dialect: Dialect = Dialect.QUOTED,
    output: str | None = None,
) -> DataFrame:
    """Return the operators who qualify for the club in a month, and write them to CSV.

    ``row_no`` is the position in the file, sorted by label then logon, in byte order, nulls last.
    """
    operator_counts = operator_report(spark, source, month=month, unmatched=unmatched)
    members = checkpoint(build_club_report(operator_counts, month, club))
    sort_order = [asc_nulls_last(name) for name in CLUB_LAYOUT.order]
    numbered_members, _ = run_concurrently(
        spark,
        lambda: with_running_totals(
            members, ["month_stamp"], sort_order, {"row_no": lit(1)}
        ),
        lambda: write_reports(members, [month], CLUB_LAYOUT, dialect, output),
    )
    return numbered_members.select("row_no", *CLUB_LAYOUT.headings)


def operator_detail(
    spark: SparkSession,
    source: Source,
    *,
    label: str = defaults.DRILL_DOWN_LABEL,
    month: Month = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Export all of one operator's departures in a month for manual review.

    The label must match exactly, and all logons with that label are included. All fact and pattern
    columns are exported, including those outside the library's schemas. The export is a folder of
    CSV files with headers, named after the label so it never overwrites another operator's export.
    """
    warehouse = Warehouse.open(spark, source)
    folder = open_output(spark, output)
    report = checkpoint(
        build_detail_report(read_departures(warehouse, month), warehouse, [label])
    )
    write_export(
        report.hint("rebalance"),
        month,
        get_title_for_label(spark, label),
        folder.location,
    )
    return report


def operator_detail_files(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    labels: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Write a separate drill-down export per operator for a month and return the manifest.

    If ``labels`` is empty, every label with departures is exported, each to the same folder that
    ``operator_detail`` uses. Counts are read back from the written files. The manifest is also
    upserted into the ``_exports/<month>`` table, which retains entries from earlier runs.
    """
    warehouse = Warehouse.open(spark, source)
    folder = open_output(spark, output)
    report = build_detail_report(read_departures(warehouse, month), warehouse, labels)
    export_name = concat(
        lit(f"{month}_"), detail_title(col("user_report_label"))
    ).alias(EXPORT_NAME_COL)
    counts = write_named_exports(
        report.select("*", export_name),
        folder.location,
        count("*").alias("departures"),
        *[count_if(col(flag) == "1").alias(flag) for flag in CLASSES],
    )
    label_lookup = warehouse.users.select("user_report_label", export_name).distinct()
    manifest = keep(
        label_lookup.join(counts, EXPORT_NAME_COL).select(
            "user_report_label", *counts.columns
        )
    )

    manifest_folder = open_output(spark, folder.path(EXPORT_MANIFEST_DIR))
    merged_manifest = manifest
    if manifest_folder.exists(month.stamp):
        merged_manifest = upsert(
            spark.read.parquet(manifest_folder.path(month.stamp)),
            manifest,
            [EXPORT_NAME_COL],
        )
    publish_table(merged_manifest, manifest_folder.location, month.stamp)
    return manifest


def operator_csv_dialects(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write all operators' counts for every month in both CSV dialects.

    Each dialect is written to its own subfolder of ``output``. Returns the CSV records as written.
    """
    counts = checkpoint(count_by_operator_month(Warehouse.open(spark, source)))
    months = [
        Month.parse(year_month)
        for year_month in counts.agg(collect_set("month_stamp")).first()[0]
    ]
    output = output or new_scratch_path(spark)
    fields = [counts.schema[name] for name in OPERATORS_LAYOUT.headings]

    def write_dialect(dialect: Dialect) -> None:
        write_reports(
            counts, months, OPERATORS_LAYOUT, dialect, f"{output}/{dialect.value}"
        )

    def build_record(dialect: Dialect) -> Column:
        csv_line = csv_record(fields, dialect).alias("csv_record")
        return struct(lit(dialect.value).alias("dialect"), "month_stamp", csv_line)

    run_concurrently(spark, *[partial(write_dialect, dialect) for dialect in Dialect])
    return counts.select(inline(array(*map(build_record, Dialect))))
