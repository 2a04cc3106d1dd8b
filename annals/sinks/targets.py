"""Catalog table targets that overwrite periods atomically, so readers never see a partial write."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.datasets import PERIOD_COLUMN
from annals.functions.conversions import identifier_sql
from annals.sinks.catalog import (
    SESSION_CATALOG,
    UnsupportedCatalog,
    added_columns,
    check_name,
    columns_sql,
    publish,
    warehouse_folder,
)
from annals.sinks.table import Table

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def in_periods(periods: Collection[date | None]) -> Column:
    condition = F.col(PERIOD_COLUMN).isin([period for period in periods if period])
    return condition | F.col(PERIOD_COLUMN).isNull() if None in periods else condition


class Target(ABC):
    """A target table identified by ``catalog.schema.table``. The table may not exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._identifier = identifier_sql(name)

    def read(self) -> DataFrame | None:
        """Read the table, or return None if it does not exist in the catalog."""
        return (
            self.spark.table(self._identifier)
            if self.spark.catalog.tableExists(self._identifier)
            else None
        )

    @abstractmethod
    def replace(self, rows: DataFrame, periods: Collection[date | None]) -> None:
        """Overwrite the given periods with ``rows``, creating the schema, table and columns as needed."""

    @abstractmethod
    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the entire table, including its schema, with ``rows``."""


class FolderTarget(Target):
    """A file-backed ``Table`` registered in the session catalog."""

    def __init__(self, table: Table, name: str):
        super().__init__(table.spark, name)
        check_name(table, name)
        self.table = table

    def read(self) -> DataFrame | None:
        # The files are the source of truth: the catalog entry may be lost, or a run may have stopped before publishing.
        self.table.finish_rewrite()
        return publish(self.table, self.name) if self.table.exists() else None

    def replace(self, rows: DataFrame, periods: Collection[date | None]) -> None:
        if periods:
            self.table.replace_periods(rows, periods)
        else:
            self.table.grow_schema(rows.schema)
        publish(self.table, self.name)

    def rebuild(self, rows: DataFrame) -> None:
        self.table.rewrite(rows)
        publish(self.table, self.name)


class ManagedTarget(Target):
    """A managed table in a catalog that supports atomic overwrite by filter."""

    partitioning = f"PARTITIONED BY ({PERIOD_COLUMN})"

    def replace(self, rows: DataFrame, periods: Collection[date | None]) -> None:
        existing_df = self.read()
        if existing_df is None:
            self._create(self._identifier, rows.schema)
        elif new_columns := added_columns(existing_df.schema, rows.schema):
            self.spark.sql(
                f"ALTER TABLE {self._identifier} ADD COLUMNS ({columns_sql(new_columns)})"
            )
        if periods:
            self._overwrite(rows, periods)

    def rebuild(self, rows: DataFrame) -> None:
        rows.writeTo(self._identifier).partitionedBy(F.col(PERIOD_COLUMN)).replace()

    def _overwrite(self, rows: DataFrame, periods: Collection[date | None]) -> None:
        rows.writeTo(self._identifier).overwrite(in_periods(periods))

    def _create(self, identifier: str, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier_sql(self.name.rpartition('.')[0])}"
        )
        self.spark.sql(
            f"CREATE TABLE {identifier} ({columns_sql(schema)}) {self.partitioning}"
        )


class DatabaseTarget(ManagedTarget):
    """A table in Spark's JDBC catalog, which only supports appends and commits each task separately.

    Executors write to a staging table in parallel, then a single database transaction replaces the periods.
    """

    partitioning = ""

    def read(self) -> DataFrame | None:
        """Read the table with one partition per year, or return None if it does not exist."""
        if (table_df := super().read()) is None:
            return None
        # Disable aggregate pushdown: unbounded strings are stored as CLOBs, which many databases cannot group by.
        reader = self.spark.read.option("pushDownAggregate", "false")
        min_period, max_period = (
            table_df.agg(F.min(PERIOD_COLUMN), F.max(PERIOD_COLUMN)).first()
            if PERIOD_COLUMN in table_df.columns
            else (None, None)
        )
        if min_period != max_period:
            bounds = {
                "lowerBound": f"{min_period.year:04d}-07-01",
                "upperBound": f"{max_period.year + 1:04d}-07-01",
            }
            reader = reader.options(
                partitionColumn=PERIOD_COLUMN,
                numPartitions=max_period.year - min_period.year + 1,
                **bounds,
            )
        return reader.table(self._identifier)

    def rebuild(self, rows: DataFrame) -> None:
        with self._staged(rows) as staging_table:
            self.spark.sql(f"DROP TABLE {self._identifier}")
            self._create(self._identifier, rows.schema)
            self._swap_in(staging_table, rows.columns, ())

    def _overwrite(self, rows: DataFrame, periods: Collection[date | None]) -> None:
        with self._staged(rows) as staging_table:
            self._swap_in(staging_table, rows.columns, periods)

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        staging_table = f"{self.name}_staged_{uuid.uuid4().hex[:8]}"
        self._create(identifier_sql(staging_table), rows.schema)
        try:
            rows.writeTo(identifier_sql(staging_table)).append()
            # Compare row counts: a task lost after committing is retried, which would insert duplicates.
            if (
                staged_count := self.spark.table(identifier_sql(staging_table)).count()
            ) != (expected_count := rows.count()):
                raise RuntimeError(
                    f"{expected_count} rows were sent for {self.name}, but {staged_count} arrived"
                )
            yield staging_table
        finally:
            self.spark.sql(f"DROP TABLE {identifier_sql(staging_table)}")

    def _swap_in(
        self, staging_table: str, columns: list[str], periods: Collection[date | None]
    ) -> None:
        jvm = self.spark._jvm
        prefix = f"spark.sql.catalog.{self.name.partition('.')[0]}."
        options = {
            key[len(prefix) :]: value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(options["url"])
        quote = dialect.quoteIdentifier
        source, target = (
            ".".join(map(quote, name.split(".")[1:]))
            for name in (staging_table, self.name)
        )
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options["url"], target, jvm.PythonUtils.toScalaMap(options)
        )
        with closing(
            dialect.createConnectionFactory(jdbc_options).apply(-1)
        ) as connection:

            def execute(sql: str, period: date | None = None) -> None:
                with closing(connection.prepareStatement(sql)) as statement:
                    if period:
                        statement.setDate(
                            1, jvm.java.sql.Date.valueOf(period.isoformat())
                        )
                    statement.executeUpdate()

            connection.setAutoCommit(False)
            try:
                for period in periods:
                    execute(
                        f"DELETE FROM {target} WHERE {quote(PERIOD_COLUMN)} {'= ?' if period else 'IS NULL'}",
                        period,
                    )
                column_list = ", ".join(map(quote, columns))
                execute(
                    f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
                )
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def resolve_target(
    spark: SparkSession, name: str, warehouse: str | None = None
) -> Target:
    """Resolve a three-part table name to a target. ``warehouse`` is the location for session catalog tables.

    Raises ``UnsupportedCatalog`` if the catalog is not configured, is unreachable or does not support tables.
    """
    catalog = name.partition(".")[0]
    if catalog.lower() == SESSION_CATALOG:
        return FolderTarget(
            Table(spark, warehouse_folder(spark, name, warehouse)), name
        )
    plugin = spark.conf.get(f"spark.sql.catalog.{catalog}", None)
    if plugin is None:
        raise UnsupportedCatalog(f"The session has no catalog named {catalog}")
    try:
        spark.sql(f"SHOW SCHEMAS IN {identifier_sql(catalog)}")
    except (PySparkException, Py4JJavaError) as error:
        raise UnsupportedCatalog(f"The catalog {catalog} cannot take tables") from error
    return (DatabaseTarget if plugin == _JDBC_CATALOG else ManagedTarget)(spark, name)
