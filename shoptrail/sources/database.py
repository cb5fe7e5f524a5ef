"""JDBC storage for analysis tasks and their results.

Settings, all under `spark.shoptrail.jdbc.`: `url`, `user`, `password`, `batchSize` (rows per
insert batch) and `connections` (maximum concurrent connections per table).
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.runtime import runs_on_one_machine
from shoptrail.sources.results import RESULT_TABLES
from shoptrail.sources.schemas import TASK_SCHEMA, to_ddl

_JDBC_CONF_PREFIX = "spark.shoptrail.jdbc."
_TABLE_SCHEMAS = {**RESULT_TABLES, "analysis_task": TASK_SCHEMA}
# The only table with an unbounded row count per task, and so the only one that needs parallel connections.
# It persists `row_id` so reads can be partitioned evenly regardless of data distribution.
_LARGE_TABLE = "session_detail"

# Fallback when no URL is set: Spark's bundled Derby, in memory and visible only to this process.
_EMBEDDED_URL = "jdbc:derby:memory:shoptrail;create=true"


class JdbcResultStore:
    """A JDBC-backed `ResultStore` that also stores the `analysis_task` table.

    Executors batch-insert into a staging table in parallel, then a single transaction replaces the
    tasks' rows, so readers never see a partial write. Values are passed as bind parameters; only
    schema identifiers and integers are interpolated into SQL.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._url = spark.conf.get(
            _JDBC_CONF_PREFIX + "url", None
        ) or _get_embedded_url(spark)
        credentials = {
            key: spark.conf.get(_JDBC_CONF_PREFIX + key, None)
            for key in ("user", "password")
        }
        self._login = {
            key: value for key, value in credentials.items() if value is not None
        }
        batch_size = spark.conf.get(_JDBC_CONF_PREFIX + "batchSize", "1000")
        self._properties = {
            **self._login,
            "batchsize": batch_size,
            "fetchsize": batch_size,
        }
        self._connections = int(spark.conf.get(_JDBC_CONF_PREFIX + "connections", "8"))
        self._quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._url
        ).quoteIdentifier

    def replace(self, table: str, task_ids: Sequence[int], df: DataFrame) -> None:
        if task_ids:
            with self._staged(table, df) as staging_table:
                self._swap(table, staging_table, self._of_tasks(task_ids))

    def store_tasks(self, tasks: DataFrame) -> None:
        """Upsert `tasks` into `analysis_task`. In the embedded database, replace the whole table."""
        key = self._quote("task_id")
        with self._staged("analysis_task", tasks) as staging_table:
            delete_predicate = (
                "1 = 1"
                if self._url == _EMBEDDED_URL
                else f"{key} IN (SELECT {key} FROM {staging_table})"
            )
            self._swap("analysis_task", staging_table, delete_predicate)

    def read(self, table: str, task_ids: Sequence[int]) -> DataFrame:
        if not task_ids:
            return self._spark.createDataFrame([], to_ddl(_TABLE_SCHEMAS[table]))
        predicates = [self._of_tasks(task_ids)]
        if table == _LARGE_TABLE:
            partition_expr = f"MOD({self._quote('row_id')}, {self._connections})"
            predicates = [
                f"{predicates[0]} AND {partition_expr} = {index}"
                for index in range(self._connections)
            ]
        df = self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._properties
        )
        return df.select(*_TABLE_SCHEMAS[table])

    def _of_tasks(self, task_ids: Sequence[int]) -> str:
        return f"{self._quote('task_id')} IN ({', '.join(f'{task_id:d}' for task_id in task_ids)})"

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Write `df` to a staging table, yield its name and drop it on exit. Creates `table` if it is missing."""
        df = df.select(*_TABLE_SCHEMAS[table])
        num_connections = self._connections if table == _LARGE_TABLE else 1
        staging_df = df.repartition(num_connections).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        self._write(
            staging_df.select(*_get_stored_columns(table)).limit(0), table, "ignore"
        )
        self._write(staging_df.limit(0), staging_table, "error")
        try:
            self._write(staging_df, staging_table, "append")
            # If an executor is lost just after committing, the task retry inserts its partition again.
            while self._has_repeats(staging_table):
                self._write(staging_df, staging_table, "overwrite")
            yield staging_table
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self._url, table, mode, self._properties)

    def _has_repeats(self, staging_table: str) -> bool:
        with self._transaction() as statement:
            result = statement.executeQuery(
                f"SELECT COUNT(*) - COUNT(DISTINCT {self._quote('row_id')}) FROM {staging_table}"
            )
            return result.next() and result.getLong(1) > 0

    def _swap(self, table: str, staging_table: str, delete_predicate: str) -> None:
        columns = ", ".join(map(self._quote, _get_stored_columns(table)))
        with self._transaction() as statement:
            statement.executeUpdate(f"DELETE FROM {table} WHERE {delete_predicate}")
            statement.executeUpdate(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self._spark._jvm.java
        credentials = java.util.Properties()
        credentials.putAll(self._login)
        with closing(
            java.sql.DriverManager.getConnection(self._url, credentials)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _get_stored_columns(table: str) -> list[str]:
    return [*_TABLE_SCHEMAS[table], *(["row_id"] if table == _LARGE_TABLE else [])]


def _get_embedded_url(spark: SparkSession) -> str:
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {_JDBC_CONF_PREFIX}url to a database that every executor can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return _EMBEDDED_URL
