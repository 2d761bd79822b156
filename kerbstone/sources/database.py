"""Atomic table loads into a SQL database over JDBC."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kerbstone.functions.columns import float_columns, quote_identifier
from kerbstone.functions.numbers import finite_or_null
from kerbstone.operators.execution import run_concurrently
from kerbstone.operators.scratch import Scratch
from kerbstone.session import default_settings
from kerbstone.sources.paths import hadoop_path
from kerbstone.workspace import new_scratch_path, is_local_mode

DATABASE_SETTINGS_PREFIX = "spark.kerbstone.database."
JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
MAX_LOAD_ATTEMPTS = 3
SLICE_COLUMN = "load_slice"
# PostgreSQL truncates identifiers to 63 bytes, the lowest limit among common databases.
MAX_IDENTIFIER_BYTES = 63

log = logging.getLogger(__name__)


class Database:
    """A database schema, registered as a Spark JDBC catalog so that Spark handles the SQL dialect.

    ``properties`` are JDBC options such as ``user`` and ``password``. At most ``connections`` tasks
    access a table concurrently, and each transaction writes at most ``slice_rows`` rows. Table names are
    unquoted, case-insensitive SQL identifiers.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        slice_rows: int = 500_000,
    ):
        options = {
            "url": url,
            "batchsize": "10000",
            "fetchsize": "10000",
            **(properties or {}),
        }
        self._spark = spark
        self._connections = connections
        self._slice_rows = slice_rows
        self._catalog = f"database_{uuid.uuid4().hex}"
        self._schema = schema
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        prefix = f"spark.sql.catalog.{self._catalog}"
        settings = {
            prefix: JDBC_CATALOG,
            **{f"{prefix}.{option}": value for option, value in options.items()},
        }
        # The session caches a catalog on first use, so the password does not need to stay in the config.
        with default_settings(spark, settings):
            self.tables()

    def tables(self) -> dict[str, str]:
        """Return a mapping from lowercase table name to the name stored in the database."""
        listing = self._spark.sql(
            f"SHOW TABLES IN {self._catalog}.{quote_identifier(self._schema)}"
        )
        return {row.tableName.lower(): row.tableName for row in listing.collect()}

    def load_if_absent(self, df: DataFrame, table: str) -> bool:
        """Create and load ``table`` unless it already exists. Return whether it was created.

        Rows are split into slices in parallel, then loaded into a staging table with one transaction per slice.
        Row counts detect slices that failed or were committed twice by a retried task, and those are reloaded. The
        staging table is renamed only when all counts match, so an interrupted load never leaves a partial table that
        a retry would skip. NaN and infinity are stored as null, and column names go through ``sanitize_column_names``.
        """
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", table):
            raise ValueError(f"{table!r} is not a plain SQL name")
        if table.lower() in self.tables():
            return False
        sanitized = df.toDF(*sanitize_column_names(df.columns))
        sanitized = sanitized.withColumns(
            {name: finite_or_null(name) for name in float_columns(sanitized)}
        )
        staging_table = self._qualified(staging_name := f"loading_{uuid.uuid4().hex}")
        with Scratch(self._spark) as scratch:
            slices_dir = scratch.path()
            sanitized.write.option("maxRecordsPerFile", self._slice_rows).parquet(
                slices_dir
            )
            slices_df = self._spark.read.schema(sanitized.schema).parquet(slices_dir)
            try:
                slices_df.limit(0).withColumn(SLICE_COLUMN, lit(0)).writeTo(
                    staging_table
                ).create()
                self._load_slices(slices_df, staging_name)
                self._spark.sql(
                    f"ALTER TABLE {staging_table} DROP COLUMN {SLICE_COLUMN}"
                )
                self._spark.sql(
                    f"ALTER TABLE {staging_table} RENAME TO {quote_identifier(self._schema)}.{table}"
                )
            finally:
                self._spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        return True

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, range-partitioning the read on the integer column ``split_by`` if one is given."""
        qualified_name = self._qualified(self.tables().get(table.lower(), table))
        # Disable aggregate pushdown because a database may sum integers in 32 bits and overflow.
        options = {"pushDownAggregate": False}
        if split_by:
            min_value, max_value = (
                self._spark.table(qualified_name)
                .agg(F.min(split_by), F.max(split_by))
                .first()
            )
            if min_value is not None:
                num_partitions = min(self._connections, max_value - min_value + 1)
                options.update(
                    partitionColumn=split_by,
                    lowerBound=min_value,
                    upperBound=max_value + 1,
                    numPartitions=num_partitions,
                )
        return self._spark.read.options(**options).table(qualified_name)

    def _load_slices(self, slices_df: DataFrame, staging_name: str) -> None:
        staging_table = self._qualified(staging_name)
        files = sorted(slices_df.inputFiles())
        expected_counts = {}

        def load_slice(slice_id: int) -> Exception | None:
            df = (
                self._spark.read.schema(slices_df.schema)
                .parquet(files[slice_id])
                .coalesce(1)
            )
            expected_counts[slice_id] = df.count()
            try:
                df.withColumn(SLICE_COLUMN, lit(slice_id)).writeTo(
                    staging_table
                ).append()
            except (Py4JJavaError, PySparkException) as error:
                return error
            return None

        pending = list(range(len(files)))
        for _ in range(MAX_LOAD_ATTEMPTS):
            load_tasks = [partial(load_slice, slice_id) for slice_id in pending]
            errors = run_concurrently(
                self._spark, *load_tasks, at_most=self._connections
            )
            loaded_counts = dict(
                self._spark.table(staging_table).groupBy(SLICE_COLUMN).count().collect()
            )
            pending = [
                slice_id
                for slice_id in pending
                if loaded_counts.get(slice_id, 0) != expected_counts[slice_id]
            ]
            if not pending:
                return
            log.warning(
                "%d of %d slices did not arrive exactly once", len(pending), len(files)
            )
            self._delete_slices(staging_name, pending)
        raise RuntimeError(
            f"Slices {pending} failed {MAX_LOAD_ATTEMPTS} times"
        ) from next(filter(None, errors), None)

    def _delete_slices(self, staging_name: str, slice_ids: Sequence[int]) -> None:
        """Delete slices through a read's ``sessionInitStatement``, since Spark cannot delete over JDBC."""
        quote = self._dialect.quoteIdentifier
        table = f"{quote(self._schema)}.{quote(staging_name)}"
        id_list = ", ".join(map(str, slice_ids))
        statement = f"DELETE FROM {table} WHERE {quote(SLICE_COLUMN)} IN ({id_list})"
        reader = self._spark.read.option("sessionInitStatement", statement)
        reader.table(self._qualified(staging_name)).select(SLICE_COLUMN).first()

    def _qualified(self, table_name: str) -> str:
        return f"{self._catalog}.{quote_identifier(self._schema)}.{quote_identifier(table_name)}"


def sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Return column names that are valid and unique in any database. Names that already qualify are unchanged.

    Special characters become underscores, long names are truncated, and case-insensitive collisions get a numeric suffix.
    """
    sanitized, used_names = [], {SLICE_COLUMN}
    for name in names:
        base = re.sub(r"[^\w +()/-]", "_", name)
        suffix = 1
        candidate = _truncate_to_bytes(base, MAX_IDENTIFIER_BYTES)
        while candidate.upper().casefold() in used_names:
            suffix += 1
            candidate = f"{_truncate_to_bytes(base, MAX_IDENTIFIER_BYTES - len(str(suffix)) - 1)}_{suffix}"
        used_names.add(candidate.upper().casefold())
        sanitized.append(candidate)
    return sanitized


def _truncate_to_bytes(name: str, max_bytes: int) -> str:
    return name.encode()[:max_bytes].decode(errors="ignore").strip()


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.kerbstone.database.*``, or None if there is none.

    ``url`` is required, ``schema`` and ``connections`` are optional, and the rest are JDBC options.
    """
    settings = {
        name.removeprefix(DATABASE_SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(DATABASE_SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    url = settings.pop("url")
    schema = settings.pop("schema", "public")
    connections = settings.pop("connections", 8)
    return Database(spark, url, schema, settings, int(connections))


def open_database(
    spark: SparkSession, override: Database | None = None, folder: str | None = None
) -> AbstractContextManager[Database]:
    """Open ``override`` if given, otherwise the configured database, falling back to an embedded one in ``folder``."""
    database = override or get_configured_database(spark)
    return nullcontext(database) if database else embedded_database(spark, folder)


@contextmanager
def embedded_database(
    spark: SparkSession, folder: str | None = None
) -> Iterator[Database]:
    """Open the embedded Derby database in ``folder``, or create a new one. It runs in the Spark process, with no server.

    Intended for local experiments and tests. Other processes cannot access it, so it does not work on a cluster.
    """
    file_system, path = hadoop_path(
        spark, folder or new_scratch_path(spark, "database")
    )
    if not is_local_mode(spark) or file_system.getScheme() != "file":
        raise RuntimeError(
            f"Set {DATABASE_SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    local_path = file_system.makeQualified(path).toUri().getPath()
    log.info(
        "No %surl is set; using an embedded database in %s",
        DATABASE_SETTINGS_PREFIX,
        local_path,
    )
    java = spark._jvm.java
    # Prevent Derby from writing its log to the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{local_path}.log"
    )
    file_system.mkdirs(path.getParent())
    url = f"jdbc:derby:{local_path}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, "APP", connections=4)
    finally:
        # Derby reports a clean shutdown as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
