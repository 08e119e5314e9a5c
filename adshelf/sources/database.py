"""JDBC access to the serving database, which holds one table of published lists per model."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.functions.dates import DateLike, as_date
from adshelf.operators.frames import union_with_label
from adshelf.schemas import (
    INT,
    LIST_SIZE,
    MODEL_TABLE,
    MODELS,
    validate_model,
    extend_schema,
)
from adshelf.session import map_concurrently, is_local
from adshelf.sources.tables import create_empty_df

URL_SETTING = "spark.adshelf.jdbc.url"
CREDENTIAL_ENV_VARS = {"user": "ADSHELF_DB_USER", "password": "ADSHELF_DB_PASSWORD"}

JDBC_BATCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3
READ_SLICES = 256
STORED_COLUMNS = extend_schema(MODEL_TABLE, read_slice=INT)

# The JDBC type codes of LONGVARCHAR, CLOB and NCLOB, which many databases can neither compare nor index.
LARGE_TEXT_TYPES = (-1, 2005, 2011)


def get_credentials() -> dict[str, str]:
    """Return the JDBC user and password from environment variables, omitting any that are unset."""
    return {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


@dataclass(frozen=True)
class RankingDatabase:
    """JDBC client for the ``top_product`` and ``top_ctr`` tables, whose names take an optional ``prefix``.

    Each table has the columns ``advertiser_id, date, product_reco, rank``. ``properties`` holds the JDBC user and
    password. ``connections`` is the number of tasks that read or write a table in parallel. ``text_type`` overrides the
    SQL type of the ID columns in new tables, which defaults to the database's unbounded text type. New tables also get
    a ``read_slice`` column that partitions reads evenly regardless of skew; tables without it are partitioned by rank.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    text_type: str | None = None
    prefix: str = ""

    def create_tables(self) -> None:
        """Create any missing tables, indexed on ``date`` and, if its type allows, ``advertiser_id``."""
        for table in map(self._table, MODELS):
            if self._exists(table):
                continue
            self._create(table)
            types = self._column_types(table)
            index_keys = (
                name
                for name in ("date", "advertiser_id")
                if types[name] not in LARGE_TEXT_TYPES
            )
            with self._transaction() as statement:
                statement.execute(
                    f"CREATE INDEX {table}_lookup ON {table} ({_quote_columns(statement, *index_keys)})"
                )

    def read(self) -> DataFrame:
        """Union both tables with a ``model`` column. Filters are pushed down, except on large text columns."""

        def read_table(table: str) -> DataFrame:
            types = self._column_types(table)
            partitioning = (
                ("read_slice", 0, READ_SLICES)
                if "read_slice" in types
                else ("rank", 1, LIST_SIZE + 1)
            )
            reader = self.spark.read.options(
                **self.properties, fetchsize=JDBC_BATCH_SIZE
            )
            # Spark only pushes down filters on plain columns, so a no-op expression prevents predicate pushdown.
            large_text_columns = {
                name: F.concat(name, F.lit(""))
                for name in types
                if types[name] in LARGE_TEXT_TYPES
            }
            return reader.jdbc(
                self.url, table, *partitioning, self.connections
            ).withColumns(large_text_columns)

        return union_with_label(
            "model",
            {
                model: read_table(self._table(model)).select(*MODEL_TABLE.names)
                for model in MODELS
            },
        )

    def dates(self, model: str, start_date: DateLike, end_date: DateLike) -> set[date]:
        """Return the distinct dates in a model's table within the inclusive range. Only the dates are fetched."""
        with self._transaction() as statement:
            date_column = _quote_columns(statement, "date")
            dates = set()
            result = statement.executeQuery(
                f"SELECT DISTINCT {date_column} FROM {self._table(model)} "
                f"WHERE {date_column} BETWEEN {_date_literal(start_date)} AND {_date_literal(end_date)}"
            )
            while result.next():
                dates.add(as_date(result.getDate(1).toString()))
            return dates

    def bulk_load(self, published_df: DataFrame) -> None:
        """Load directly into the empty tables. Tasks commit independently, so run this before the tables are read."""
        if any(self._count(self._table(model)) for model in MODELS):
            raise ValueError("the tables hold rows already; use append")
        map_concurrently(
            self.spark,
            lambda model: self._fill(
                self._table(model), _select_model_rows(published_df, model)
            ),
            MODELS,
        )

    def append(
        self,
        published_df: DataFrame,
        replace_dates: Sequence[DateLike] = (),
        models: Sequence[str] = MODELS,
    ) -> None:
        """Atomically delete ``replace_dates`` from the tables of ``models`` and append their new rows.

        Executors load one staging table per model, then a single database transaction copies the rows to the targets.
        """
        with self._staging_tables(models) as staging:
            map_concurrently(
                self.spark,
                lambda model: self._fill(
                    staging[model], _select_model_rows(published_df, model)
                ),
                staging,
            )
            schemas = {
                model: self._column_types(self._table(model)) for model in staging
            }
            with self._transaction() as statement:
                for model, staging_table in staging.items():
                    table, date_column = self._table(model), _quote_columns(
                        statement, "date"
                    )
                    columns = _quote_columns(
                        statement,
                        *(
                            name
                            for name in STORED_COLUMNS.names
                            if name in schemas[model]
                        ),
                    )
                    for replace_date in replace_dates:
                        statement.execute(
                            f"DELETE FROM {table} WHERE {date_column} = {_date_literal(replace_date)}"
                        )
                    statement.execute(
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                    )

    def _table(self, model: str) -> str:
        return f"{self.prefix}{validate_model(model)}"

    def _exists(self, table: str) -> bool:
        with self._transaction() as statement:
            connection = statement.getConnection()
            scope = (connection.getCatalog(), connection.getSchema())
            variants = (table, table.upper(), table.lower())
            return any(
                connection.getMetaData().getTables(*scope, name, None).next()
                for name in variants
            )

    def _column_types(self, table: str) -> dict[str, int]:
        with self._transaction() as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            indices = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(index).lower(): metadata.getColumnType(index)
                for index in indices
            }

    @contextmanager
    def _staging_tables(self, models: Sequence[str]) -> Iterator[dict[str, str]]:
        created_tables = {}
        try:
            for model in dict.fromkeys(models):
                table = f"staged_{uuid.uuid4().hex}"
                self._create(table)
                created_tables[model] = table
            yield created_tables
        finally:
            for table in created_tables.values():
                self._execute(f"DROP TABLE {table}")

    def _create(self, table: str) -> None:
        writer = create_empty_df(self.spark, STORED_COLUMNS).write.options(
            **self.properties
        )
        if self.text_type:
            writer.option(
                "createTableColumnTypes",
                f"advertiser_id {self.text_type}, product_reco {self.text_type}",
            )
        writer.jdbc(self.url, table, "errorifexists")

    def _fill(self, table: str, df: DataFrame) -> None:
        """Load an empty table and verify the row count, since a task retried after its commit inserts duplicates."""
        expected_count = df.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            self._insert(table, df)
            if self._count(table) == expected_count:
                return
            self._execute(f"DELETE FROM {table}")
        raise RuntimeError(f"could not write exactly {expected_count} rows to {table}")

    def _insert(self, table: str, df: DataFrame) -> None:
        read_slice = (F.monotonically_increasing_id() % READ_SLICES).cast("int")
        sliced_df = df.repartition(self.connections).withColumn(
            "read_slice", read_slice
        )
        sliced_df.write.options(**self.properties, batchsize=JDBC_BATCH_SIZE).jdbc(
            self.url, table, "append"
        )

    def _count(self, table: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on exit and rolls back on any error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class EmbeddedDatabase(RankingDatabase):
    """A Derby database embedded in the Spark process, for local-mode sessions. Requires no server."""

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, searchable: bool = False
    ) -> "EmbeddedDatabase":
        """Open or create the database in ``folder``, or in memory if ``folder`` is not on the local file system.

        Derby cannot compare unbounded text, so lookups filter by date in the database and by advertiser in Spark. With
        ``searchable``, the advertiser filter is also pushed down, but IDs longer than 32,672 characters are rejected.
        """
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot reach an in-process database; use the JDBC URL of a shared one"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        location = urlsplit(folder)
        subprotocol = "directory" if location.scheme in ("", "file") else "memory"
        url = f"jdbc:derby:{subprotocol}:{location.path};create=true"
        database = cls(spark, url, text_type="VARCHAR(32672)" if searchable else None)
        database.create_tables()
        database._execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
        )
        return database

    def _create(self, table: str) -> None:
        super()._create(table)
        # Derby loads twice as fast with table-level locking as with row-level locking.
        self._execute(f"ALTER TABLE {table} LOCKSIZE TABLE")


def create_scratch_database(spark: SparkSession, folder: str) -> RankingDatabase:
    """Create both ranking tables, empty, in the database configured by ``spark.adshelf.jdbc.url``.

    A unique prefix isolates them from the serving tables. If no URL is configured, they are created in an embedded
    database in ``folder``.
    """
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        return EmbeddedDatabase.create(spark, folder)
    database = RankingDatabase(
        spark, url, get_credentials(), prefix=f"run_{uuid.uuid4().hex[:12]}_"
    )
    database.create_tables()
    return database


def _quote_columns(statement: JavaObject, *columns: str) -> str:
    quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
    return ", ".join(f"{quote}{name}{quote}" for name in columns)


def _date_literal(day: DateLike) -> str:
    return f"{{d '{as_date(day)}'}}"


def _select_model_rows(published_df: DataFrame, model: str) -> DataFrame:
    return published_df.where(F.col("model") == model).select(*MODEL_TABLE.names)
