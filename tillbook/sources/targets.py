"""Output targets for result tables: a directory of Parquet tables or a JDBC database."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    lit,
    regexp_count,
    regexp_replace,
    substring,
)
from pyspark.sql.types import StructType, VarcharType

from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.workspace import materialize, release

PASSWORD_VARIABLE = "DB_PASSWORD"
WRITE_ATTEMPTS = 3


class TargetError(RuntimeError):
    """Raised when a target cannot be used as requested. The message is user-facing."""


@dataclass(frozen=True)
class FolderTarget:
    """A target that stores each result as a Parquet table under a base directory."""

    folder: str

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        df.write.parquet(f"{self.folder}/{name}", mode="overwrite")

    def replace_all(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(spark, lambda name: self.replace(name, tables[name]), tables)

    def declare(self, spark: SparkSession, name: str, schema: StructType) -> None:
        """Do nothing, since Parquet files store their own schema."""

    def refill(self, name: str, df: DataFrame, schema: StructType) -> None:
        """Overwrite the table with rows conformed to ``schema``, creating it if needed."""
        self.replace(name, conform_to_schema(df, schema))

    def read(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a published table. ``split_by`` is ignored because Spark partitions Parquet reads automatically."""
        path = f"{self.folder}/{name}"
        if not files.is_write_complete(spark, path):
            raise TargetError(
                f"Result table {name} is missing from {self.folder}, or was not written to its end."
            )
        return spark.read.parquet(path)


@dataclass(frozen=True)
class DatabaseTarget:
    """A JDBC target that reads and writes tables using at most ``max_connections`` connections.

    ``jdbc_class`` is the JDBC driver class name. Spark requires it when the driver JAR is submitted with the job.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8
    jdbc_class: str | None = None

    def __post_init__(self) -> None:
        if self.max_connections < 1:
            raise TargetError("A database target needs at least one connection.")

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop the table and recreate it from the DataFrame."""
        self._write(name, df)

    def replace_all(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables sequentially to stay within the connection limit."""
        for name, df in tables.items():
            self.replace(name, df)

    def declare(self, spark: SparkSession, name: str, schema: StructType) -> None:
        """Create the table if it does not exist. Otherwise, validate its column names against ``schema``."""
        existing = self.columns(spark, name)
        if existing is None:
            columns_ddl = ", ".join(
                f"{self._quoted(c.name)} {c.dataType.simpleString()}" for c in schema
            )
            self.execute(spark, f"CREATE TABLE {name} ({columns_ddl})")
        elif sorted(existing) != sorted(schema.names):
            raise TargetError(
                f"Table {name} has the columns {', '.join(existing)}, not {', '.join(schema.names)}."
            )

    def refill(self, name: str, df: DataFrame, schema: StructType) -> None:
        """Replace the table's rows while preserving its definition.

        Rows are loaded into a staging table, then copied to the target in a single transaction. Readers never see a
        partial load, and the existing data is preserved if the database rejects a row.
        """
        spark = df.sparkSession
        staging_table = f"staged_{uuid.uuid4().hex}"
        self.declare(spark, name, schema)
        db_column_names = {
            column.lower(): column for column in self.read(spark, name).columns
        }
        column_list = ", ".join(
            self._quoted(db_column_names[column]) for column in schema.names
        )
        try:
            self._write(
                staging_table,
                conform_to_schema(
                    df, schema, counts_utf16_units=self.url.startswith("jdbc:derby:")
                ),
            )
            self.execute(
                spark,
                f"DELETE FROM {name}",
                f"INSERT INTO {name} ({column_list}) SELECT * FROM {staging_table}",
            )
        finally:
            if self.columns(spark, staging_table):
                self.execute(spark, f"DROP TABLE {staging_table}")

    def columns(self, spark: SparkSession, name: str) -> dict[str, str] | None:
        """Return a mapping of lowercase column names to SQL types, or None if the table does not exist."""
        with self._connection(spark) as connection:
            try:
                metadata = (
                    connection.createStatement()
                    .executeQuery(f"SELECT * FROM {name} WHERE 1 = 0")
                    .getMetaData()
                )
            except Py4JJavaError:
                return None
            positions = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i).lower(): _sql_type(metadata, i)
                for i in positions
            }

    def count(self, spark: SparkSession, name: str) -> int:
        """Return the table's row count."""
        return self._ask(spark, f"SELECT COUNT(*) AS n_rows FROM {name}")[0]

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._connection(spark) as connection:
            for statement in statements:
                try:
                    connection.createStatement().execute(statement)
                except Py4JJavaError as error:
                    cause = error.java_exception.getMessage()
                    raise TargetError(
                        f"The database refused {statement}: {cause}"
                    ) from error
            connection.commit()

    def read(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, partitioning the JDBC read on the integer column ``split_by`` if it exists."""
        reader = spark.read.format("jdbc").options(**self._options(name))
        try:
            df = reader.load()
        except Exception as error:
            cause = "\n".join(str(error).splitlines()[:2])
            raise TargetError(
                f"Result table {name} is missing or cannot be read: {cause}"
            ) from error
        if split_by not in df.columns:
            return df
        column = self._quoted(split_by)
        lower_bound, upper_bound = self._ask(
            spark,
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {name}",
        )
        if lower_bound is None:
            return df
        return reader.options(
            partitionColumn=split_by, lowerBound=lower_bound, upperBound=upper_bound
        ).load()

    def _write(self, name: str, df: DataFrame) -> None:
        """Overwrite the table and verify its row count.

        The DataFrame is materialized first so that a failing query leaves the existing table intact. A task that
        fails just after committing is retried and inserts duplicates, so the load is retried on a count mismatch.
        """
        materialized_df = materialize(df)
        expected_count = materialized_df.count()
        for _ in range(WRITE_ATTEMPTS):
            self._load(name, materialized_df)
            if self.count(df.sparkSession, name) == expected_count:
                release(materialized_df)
                return
        raise TargetError(
            f"Table {name} does not hold the {expected_count} rows that were written to it."
        )

    def _load(self, name: str, df: DataFrame) -> None:
        writer = (
            df.repartition(self.max_connections).write.format("jdbc").mode("overwrite")
        )
        writer.options(**self._options(name)).save()

    def _ask(self, spark: SparkSession, query: str) -> Row:
        """Push a single-row aggregate query down to the database to avoid fetching the table over one connection."""
        return (
            spark.read.format("jdbc")
            .options(**self._options(f"({query}) answer"))
            .load()
            .first()
        )

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a raw JDBC connection for operations Spark does not support. Uncommitted changes are rolled back."""
        if self.jdbc_class:
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.jdbc_class
            )
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(
                self.url, self.user, self.password
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _quoted(self, column: str) -> str:
        return (
            f"`{column}`"
            if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else f'"{column}"'
        )

    def _options(self, table: str) -> dict[str, str | int]:
        optional_settings = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        connection_options = {
            key: value for key, value in optional_settings.items() if value
        }
        tuning_options = {
            "numPartitions": self.max_connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {
            "url": self.url,
            "dbtable": table,
            **tuning_options,
            **connection_options,
        }


Target = FolderTarget | DatabaseTarget


def open_target(
    location: str,
    user: str | None = None,
    max_connections: int = 8,
    jdbc_class: str | None = None,
) -> Target:
    """Return a database target for a ``jdbc:`` URL, otherwise a folder target.

    A database target requires the ``DB_PASSWORD`` environment variable.
    """
    if not location.startswith("jdbc:"):
        return FolderTarget(location)
    password = os.environ.get(PASSWORD_VARIABLE)
    if not password:
        raise TargetError(
            f"Set the environment variable {PASSWORD_VARIABLE} to use a database target."
        )
    return DatabaseTarget(location, user, password, max_connections, jdbc_class)


def conform_to_schema(
    df: DataFrame, schema: StructType, counts_utf16_units: bool = False
) -> DataFrame:
    """Cast to ``schema`` without dropping rows: long strings are truncated and numeric overflows become null.

    Lengths are measured in characters. Set ``counts_utf16_units`` for databases that measure them in UTF-16
    code units, where a supplementary character such as an emoji counts as two.
    """

    def truncate_string(name: str, max_length: int) -> Column:
        text = substring(name, 1, max_length)
        if not counts_utf16_units:
            return text
        # Build a mask with one symbol per UTF-16 code unit, where a dot marks the last unit of each character.
        code_unit_mask = regexp_replace(
            regexp_replace(text, r"[\x{0}-\x{FFFF}]", "."), "[^.]", "-."
        )
        return left(
            text, regexp_count(substring(code_unit_mask, 1, max_length), lit("[.]"))
        )

    return df.select(
        [
            (
                truncate_string(column.name, column.dataType.length).alias(column.name)
                if isinstance(column.dataType, VarcharType)
                else col(column.name).try_cast(column.dataType)
            )
            for column in schema
        ]
    )


def _sql_type(metadata: JavaObject, position: int) -> str:
    """Return a column's standard SQL type name from JDBC metadata."""
    name = metadata.getColumnTypeName(position).upper()
    precision = metadata.getPrecision(position)
    if name in ("CHAR", "VARCHAR"):
        return f"{name}({precision})"
    if name in ("DECIMAL", "NUMERIC"):
        return f"DECIMAL({precision},{metadata.getScale(position)})"
    return "INTEGER" if name == "INT" else name
