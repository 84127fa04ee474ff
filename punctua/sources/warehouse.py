"""Access warehouse tables as lazily opened, schema-validated DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from punctua.concurrency import run_concurrently
from punctua.folder import Folder
from punctua.periods import Period
from punctua.scratch import materialize
from punctua.sinks.fact_tables import read_day_partitions
from punctua.sinks.stored_table import StoredTable
from punctua.sources import schemas
from punctua.sources.pushdown import collect_keys_if_small, build_in_predicate
from punctua.sources.schemas import TableSchema, conform_to_schema, require_columns

CATALOG_PREFIX = "catalog:"
STORED_PREFIX = "stored:"


class Warehouse:
    """Storage-independent access to the star schema and its two feeds.

    ``read_fn`` returns the DataFrame for a ``TableSchema``. ``names`` maps default table names to
    the ones this warehouse uses; a ``stored:`` prefix marks the location of a ``StoredTable``.
    Each table is opened and validated on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_fn: Callable[[TableSchema], DataFrame],
        names: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._read = read_fn
        self._names = dict(names or {})
        self._opened: dict[str, DataFrame] = {}
        self._stored: dict[str, StoredTable] = {}

    @staticmethod
    def open(
        spark: SparkSession, source: Source, names: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Open a folder of Parquet tables or ``catalog:<database>``; a warehouse is used as is."""
        if isinstance(source, Warehouse):
            return source
        if str(source).startswith(CATALOG_PREFIX):
            return CatalogWarehouse(spark, source.removeprefix(CATALOG_PREFIX), names)
        return FolderWarehouse(spark, source, names)

    @staticmethod
    def holding(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Warehouse:
        """Create a warehouse from already normalized DataFrames, keyed by default table name."""
        warehouse = Warehouse(spark, lambda table: tables[table.name])
        warehouse._opened.update(tables)
        return warehouse

    def replacing(self, table: TableSchema, df: DataFrame) -> Warehouse:
        """Return a copy with one table replaced by ``df``, e.g. an extract or corrected facts."""
        return Warehouse(
            self.spark,
            lambda requested: df if requested is table else self.table(requested),
        )

    def with_stored(self, table: TableSchema, location: str) -> Warehouse:
        """Return a copy that reads ``table`` from the ``StoredTable`` at ``location``."""
        return Warehouse(
            self.spark, self.table, {table.name: f"{STORED_PREFIX}{location}"}
        )

    def name_of(self, table: TableSchema) -> str:
        """Return the table's configured name, falling back to its default name."""
        return self._names.get(table.name, table.name)

    def table(self, table: TableSchema) -> DataFrame:
        """Return the normalized table. Raises ``SchemaError`` if schema validation fails."""
        if table.name not in self._opened:
            stored_table = self._stored_table(table)
            df = (
                read_day_partitions(stored_table) if stored_table else self._read(table)
            )
            self._opened[table.name] = conform_to_schema(df, table)
        return self._opened[table.name]

    def _stored_table(self, table: TableSchema) -> StoredTable | None:
        name = self.name_of(table)
        if name.startswith(STORED_PREFIX) and name not in self._stored:
            self._stored[name] = StoredTable(
                self.spark, name.removeprefix(STORED_PREFIX)
            )
        return self._stored.get(name)

    def pinned(self, table: TableSchema) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later loads."""
        return materialize(self.table(table))

    def refresh(self) -> None:
        """Clear the cache of opened tables so that the next access reads the latest data."""
        self._opened.clear()
        self._stored.clear()

    def check(self, *tables: TableSchema) -> None:
        """Eagerly validate the schemas of the given tables in parallel."""
        unopened = [table for table in tables if table.name not in self._opened]
        run_concurrently(
            self.spark, *[partial(self._check, table) for table in unopened]
        )

    def _check(self, table: TableSchema) -> None:
        if stored_table := self._stored_table(table):
            conform_to_schema(stored_table.read(partitions=()), table)
        else:
            self._check_own(table)

    def _check_own(self, table: TableSchema) -> None:
        self.table(table)

    @property
    def dates(self) -> DataFrame:
        """The date dimension. Its surrogate key does not encode the date."""
        return self.table(schemas.DATES)

    @property
    def users(self) -> DataFrame:
        """The user (staff) dimension. A person may have several keys, and keys are not unique."""
        return self.table(schemas.USERS)

    @property
    def patterns(self) -> DataFrame:
        """The stop pattern dimension. Each pattern is flagged as in service or deadhead."""
        return self.table(schemas.PATTERNS)

    @property
    def routes(self) -> DataFrame:
        """The route dimension. Several keys may share the same public route number."""
        return self.table(schemas.ROUTES)

    def facts(self, period: Period | None = None) -> DataFrame:
        """Return the fact table, optionally filtered to service days within ``period``."""
        if period is None:
            return self.table(schemas.FACTS)
        self.check(schemas.FACTS, schemas.DATES)
        dates_df = self.dates.filter(period.holds())
        date_keys = collect_keys_if_small(dates_df, "date_key")
        if date_keys is None:
            return (
                self.facts()
                .join(dates_df, "date_key", "semi")
                .select(self.facts().columns)
            )
        if stored_table := self._stored_table(schemas.FACTS):
            facts_df = conform_to_schema(
                read_day_partitions(stored_table, date_keys), schemas.FACTS
            )
            return facts_df.filter(build_in_predicate("date_key", date_keys))
        return self._facts_of_days(date_keys)

    def _facts_of_days(self, date_keys: Collection[int]) -> DataFrame:
        return self.facts().filter(build_in_predicate("date_key", date_keys))

    def stream(self, table: TableSchema, max_files: int, *extra_cols: str) -> DataFrame:
        """Read a table's required columns and ``extra_cols`` as a normalized stream.

        Reads at most ``max_files`` files per batch. Raises ``SchemaError`` if a column is missing.
        """
        # By default Spark ignores new files more than a week older than the latest one it has seen.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files, maxFileAge="36500d"
        )
        df = conform_to_schema(self._read_stream(reader, table), table)
        require_columns(df, table, *extra_cols)
        return df.select(*dict.fromkeys([*table.required, *extra_cols]))

    def _read_stream(self, reader: DataStreamReader, table: TableSchema) -> DataFrame:
        raise TypeError(
            "only a warehouse in a folder or a catalog can be read as a stream"
        )


class FolderWarehouse(Warehouse):
    """A folder-backed warehouse where each table is a ``<name>.parquet`` file or directory."""

    def __init__(
        self, spark: SparkSession, location: str, names: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark, self._read_files, names)
        self._location = location

    def pinned(self, table: TableSchema) -> DataFrame:
        """Return a snapshot of the table. Its file listing is fixed on open, so no copy is needed."""
        return self.table(table)

    def _read_files(self, table: TableSchema) -> DataFrame:
        return self.spark.read.parquet(
            f"{self._location}/{self.name_of(table)}.parquet"
        )

    def _read_stream(self, reader: DataStreamReader, table: TableSchema) -> DataFrame:
        folder = Folder(self.spark, self._location)
        name = f"{self.name_of(table)}.parquet"
        # Applying the default schema to files that differ from it would read columns as null.
        schema = self._read_files(table).schema if folder.children(name) else table.ddl
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = folder.path(f"{{{name}}}" if folder.is_file(name) else name)
        return reader.schema(schema).parquet(path)


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a database in the Spark session catalog."""

    def __init__(
        self, spark: SparkSession, database: str, names: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(
            spark, lambda table: spark.table(self._qualified(table)), names
        )
        self._database = database

    def _qualified(self, table: TableSchema) -> str:
        return f"{self._database}.{self.name_of(table)}"

    def _read_stream(self, reader: DataStreamReader, table: TableSchema) -> DataFrame:
        return reader.table(self._qualified(table))


Source = str | Warehouse
