"""Warehouse backends for the star schema: a JDBC database or tables in the lake."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillflow.filesystem import Folder
from tillflow.operators.joins import lookup_join
from tillflow.schemas import Columns, select_columns
from tillflow.sources.lake import AppendTable, Lake
from tillflow.workspace import cached

SETTINGS_PREFIX = "spark.tillflow.warehouse."
DEFAULT_SCHEMA = "pizza_sales"

_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table and its constraints. ``foreign_keys`` maps a column to its dimension."""

    name: str
    columns: Columns
    primary_key: str | None = None
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


class Warehouse(Protocol):
    """A set of relational tables that can be read, appended to and deleted from."""

    def read(self, table: TableSpec) -> DataFrame:
        """Read all rows of the table."""

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append the rows atomically, writing each exactly once."""

    def delete(self, table: TableSpec, key: str, keys_df: DataFrame) -> None:
        """Atomically delete all rows whose integer ``key`` appears in ``keys_df``."""


@dataclass(frozen=True)
class LakeWarehouse:
    """Warehouse tables stored in the lake, for serving the star schema from files.

    Deletes do not rewrite files. Deleted keys are stored as permanent tombstones alongside the
    table and filtered out on read.
    """

    lake: Lake

    def _stored(self, table: TableSpec) -> AppendTable:
        return AppendTable(self.lake, "warehouse", table.name, table.columns)

    def _deleted(self, table: TableSpec, key: str) -> AppendTable:
        return AppendTable(
            self.lake, "warehouse", f"deleted/{table.name}/{key}", {key: "bigint"}
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table, excluding deleted rows."""
        df = self._stored(table).read()
        for key in Folder(self.lake.spark, self._deleted(table, "").path).names():
            df = lookup_join(df, self._deleted(table, key).read(), key, "left_anti")
        return df.select(*table.columns)

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append the rows in a single commit."""
        self._stored(table).append(df)

    def delete(self, table: TableSpec, key: str, keys_df: DataFrame) -> None:
        """Soft-delete the rows whose ``key`` appears in ``keys_df`` in a single commit."""
        self._deleted(table, key).append(keys_df)


@dataclass(frozen=True)
class JdbcWarehouse:
    """A PostgreSQL or Derby schema whose tables declare the constraints in their ``TableSpec``.

    ``properties``, such as user and password, are passed to every connection. ``connections``
    limits how many tasks read or write one table concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = DEFAULT_SCHEMA
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 10_000

    def create(self, tables: list[TableSpec]) -> None:
        """Create the schema if needed, then any missing tables in the order given."""
        with self._statement() as statement:
            metadata = statement.getConnection().getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            if not metadata.getSchemas(None, normalize_case(self.schema)).next():
                statement.execute(f"CREATE SCHEMA {self.schema}")
            for table in tables:
                matches = metadata.getTables(
                    None, normalize_case(self.schema), normalize_case(table.name), None
                )
                if not matches.next():
                    statement.execute(self.create_statement(table))

    def create_statement(self, table: TableSpec) -> str:
        """Build the ``CREATE TABLE`` statement for a table, including its constraints."""
        text_type = "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"
        sql_types = {"string": text_type, "timestamp_ntz": "TIMESTAMP"}
        clauses = []
        for name, dtype in table.columns.items():
            clause = f'"{name}" {sql_types.get(dtype, dtype.upper())}'
            if name == table.primary_key:
                clause += " PRIMARY KEY"
            if name in table.required:
                clause += " NOT NULL"
            if name in table.foreign_keys:
                clause += f" REFERENCES {self.schema}.{table.foreign_keys[name]}"
            clauses.append(clause)
        return f"CREATE TABLE {self.schema}.{table.name} ({', '.join(clauses)})"

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table in parallel, partitioned by its first key modulo ``connections``.

        Range partitions would be mostly empty for keys such as ``yyyyMMdd``. Filters are pushed
        down to the database.
        """
        predicates = None
        if key := table.primary_key or next(iter(table.foreign_keys), None):
            bucket_expr = f'ABS(MOD(COALESCE("{key}", 0), {self.connections}))'
            predicates = [
                f"{bucket_expr} = {bucket}" for bucket in range(self.connections)
            ]
        options = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_size),
        }
        target = f"{self.schema}.{table.name}"
        return self.spark.read.jdbc(
            self.url, target, predicates=predicates, properties=options
        )

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append the rows atomically, writing each exactly once."""
        column_list = ", ".join(f'"{name}"' for name in table.columns)
        with self._staged(df, table.columns) as staging:
            target = f"{self.schema}.{table.name}"
            self._execute(
                f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staging}"
            )

    def delete(self, table: TableSpec, key: str, keys_df: DataFrame) -> None:
        """Delete the rows whose ``key`` appears in ``keys_df`` in a single statement."""
        with self._staged(keys_df, select_columns(table.columns, key)) as staging:
            target = f"{self.schema}.{table.name}"
            self._execute(
                f'DELETE FROM {target} WHERE "{key}" IN (SELECT "{key}" FROM {staging})'
            )

    @contextmanager
    def _staged(self, df: DataFrame, columns: Columns) -> Iterator[str]:
        """Yield the name of a staging table containing each row exactly once; drop it on exit.

        Spark commits JDBC writes per task, so a task that is lost after committing writes its rows
        twice. Staging is therefore retried with a new table if the row count does not match.
        """
        with cached(df.select(*columns)) as projected_df:
            expected_count = projected_df.count()
            for _ in range(_MAX_ATTEMPTS):
                staging = TableSpec(f"staging_{uuid.uuid4().hex}", columns)
                name = f"{self.schema}.{staging.name}"
                self._execute(self.create_statement(staging))
                try:
                    options = self._options(name, batchsize=self.batch_size)
                    projected_df.write.save(format="jdbc", mode="append", **options)
                    if self._count(name) == expected_count:
                        yield name
                        return
                finally:
                    self._execute(f"DROP TABLE {name}")
        raise RuntimeError(f"could not stage exactly {expected_count} rows")

    def _options(self, table: str, **overrides: object) -> dict[str, object]:
        base_options = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
        return {**self.properties, **base_options, **overrides}

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection.createStatement()

    def _execute(self, sql: str) -> None:
        with self._statement() as statement:
            statement.execute(sql)

    def _count(self, table: str) -> int:
        with self._statement() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)


def get_configured_warehouse(spark: SparkSession) -> JdbcWarehouse | None:
    """Return the warehouse at ``spark.tillflow.warehouse.url``, or ``None`` if that is unset.

    The settings ``schema``, ``user`` and ``password`` under the same prefix are optional.
    """
    settings = {
        name: value
        for name in ("url", "schema", "user", "password")
        if (value := spark.conf.get(SETTINGS_PREFIX + name, None))
    }
    if "url" not in settings:
        return None
    url = settings.pop("url")
    schema = settings.pop("schema", DEFAULT_SCHEMA)
    return JdbcWarehouse(spark, url, schema, settings)


def open_warehouse(lake: Lake, tables: list[TableSpec]) -> Warehouse:
    """Open the configured database and create missing tables, or fall back to a lake warehouse."""
    database = get_configured_warehouse(lake.spark)
    if database is None:
        return LakeWarehouse(lake)
    database.create(tables)
    return database
