"""Read and write tables in a relational database over JDBC."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.operators.groups import get_max_values
from furlong.schemas import TABLE_SCHEMAS
from furlong.session import is_local

# Prefix of the session settings that configure the connection: url, user, password and driver.
SETTING_PREFIX = "spark.furlong.jdbc."

# Later loads must fit in the VARCHAR columns created by the first load.
MIN_TEXT_WIDTH = 2000


class Database:
    """A JDBC database accessed by at most ``connections`` concurrent tasks."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections

    def load(
        self, tables: Mapping[str, DataFrame], days: Iterable[date], replace: bool
    ) -> None:
        """Insert the rows for ``days``, using one transaction per day across all ``tables``.

        With ``replace``, each day's existing rows are deleted first. Missing tables are created
        with ``id`` as the primary key. Tasks write to staging tables in parallel, regardless of
        skew between days. The database then inserts each day from staging, so the day becomes
        visible atomically and task retries add no duplicates.
        """
        day_filter = f"WHERE {self._quote('current_day')} = ?"
        statements = []
        with ExitStack() as cleanup:
            for table, rows in tables.items():
                staging = f"{table}_{uuid.uuid4().hex[:8]}"
                string_columns = [
                    name for name, data_type in rows.dtypes if data_type == "string"
                ]
                options = (
                    {"createTableColumnTypes": self._text_types(rows, string_columns)}
                    if string_columns
                    else {}
                )
                # Spark binds null strings as CLOBs, which some databases reject for a VARCHAR
                # column, so the staging table's unique name is used as a null sentinel.
                select_exprs = {name: self._quote(name) for name in rows.columns}
                select_exprs |= {
                    name: f"NULLIF({select_exprs[name]}, '{staging}')"
                    for name in string_columns
                }
                if not self.has(table):
                    self._create(table, rows.fillna({"id": 0}).limit(0), options)
                    self._execute(
                        f"ALTER TABLE {table} ADD PRIMARY KEY ({self._quote('id')})"
                    )
                cleanup.callback(self._drop, staging)
                self._create(staging, rows.fillna(staging), options)
                statements += [f"DELETE FROM {table} {day_filter}"] if replace else []
                statements.append(
                    f"INSERT INTO {table} ({', '.join(map(self._quote, select_exprs))}) "
                    f"SELECT DISTINCT {', '.join(select_exprs.values())} FROM {staging} {day_filter}"
                )
            self._commit_per_day(statements, days)

    def has(self, table: str) -> bool:
        """Return whether a table exists. Lookup errors are raised, not treated as ``False``."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            result = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return any(
                result.getString("TABLE_NAME") == name for _ in iter(result.next, False)
            )

    def greatest(self, table: str, column: str) -> int:
        """Return the maximum value of a column, or 0 if the table is empty or does not exist."""
        if not self.has(table):
            return 0
        with closing(self._connect()) as connection:
            query = f"SELECT MAX({self._quote(column)}) FROM {table}"
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table in parallel by id range, applying ``schema`` or its declared schema."""
        id_column = self._quote("id")
        bounds_query = f"(SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {table}) id_range"
        min_id, max_id = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        ).first()
        rows = self.spark.read.jdbc(
            self.url,
            table,
            "id",
            min_id or 0,
            max_id or 0,
            self.connections,
            properties=self.properties,
        )
        return rows.to(schema or TABLE_SCHEMAS[table])

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _connect(self):
        java = self.spark._jvm.java
        if driver := self.properties.get("driver"):
            datasources = self.spark._jvm.org.apache.spark.sql.execution.datasources
            datasources.jdbc.DriverRegistry.register(driver)
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _execute(self, statement: str) -> None:
        with closing(self._connect()) as connection:
            connection.createStatement().execute(statement)

    def _drop(self, staging: str) -> None:
        if self.has(staging):
            self._execute(f"DROP TABLE {staging}")

    def _text_types(self, rows: DataFrame, string_columns: Sequence[str]) -> str:
        """Return VARCHAR definitions wide enough for ``rows``, since CLOBs cannot be compared."""
        lengths = rows.select(
            *[F.octet_length(name).alias(name) for name in string_columns]
        )
        widths = zip(
            string_columns, get_max_values(lengths, *string_columns), strict=True
        )
        return ", ".join(
            f"{name} VARCHAR({max(width, MIN_TEXT_WIDTH)})" for name, width in widths
        )

    def _create(self, table: str, rows: DataFrame, options: Mapping[str, str]) -> None:
        """Create a table from ``rows`` and index it by day."""
        writer = rows.write.options(numPartitions=self.connections, **options)
        writer.jdbc(self.url, table, "errorifexists", self.properties)
        self._execute(
            f"CREATE INDEX {table}_day ON {table} ({self._quote('current_day')})"
        )

    def _commit_per_day(self, statements: Sequence[str], days: Iterable[date]) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                prepared = [
                    connection.prepareStatement(statement) for statement in statements
                ]
                for day in sorted(days):
                    for statement in prepared:
                        statement.setDate(1, day)
                        statement.executeUpdate()
                    connection.commit()
            finally:
                connection.rollback()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory database for a local session, and drop it on exit.

    It uses the Derby library bundled with Spark, needs no server and opens no port. Other
    processes cannot access it, so it is only suitable for trial runs.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:furlong_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the session settings, falling back to an embedded one."""
    keys = ("url", "user", "password", "driver")
    settings = {key: spark.conf.get(SETTING_PREFIX + key, None) for key in keys}
    if url := settings.pop("url"):
        yield Database(
            spark, url, {key: value for key, value in settings.items() if value}
        )
    else:
        with embedded_database(spark) as database:
            yield database
