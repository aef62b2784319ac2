"""Parallel JDBC reads and writes of SQL database tables."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import IntegralType

from botsift.errors import BotsiftError
from botsift.sources.tables import SORT_COLUMNS, sort_keys
from botsift.storage import is_local

URL_SETTING = "spark.botsift.jdbc.url"
ROWS_PER_BATCH = 10_000
_LOAD_ATTEMPTS = 3

# An oversized key range is split into this many subranges and recounted.
_STEPS = 16


@dataclass(frozen=True)
class Database:
    """A JDBC database client that uses at most ``connections`` connections per table.

    ``options`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    ``predicates`` optionally maps table names to SQL predicates, one per read partition.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def write(self, name: str, rows: DataFrame) -> None:
        """Drop the table, recreate it with the schema of ``rows`` and insert them.

        If an executor is lost just after committing, Spark retries its task and inserts duplicates.
        The row count is therefore verified after the load, which is retried on a mismatch.
        """
        expected_count = rows.count()
        for _ in range(_LOAD_ATTEMPTS):
            self._insert(name, rows, "overwrite")
            if self._aggregate(name, ["COUNT(*)"])[0] == expected_count:
                return
        raise BotsiftError(
            f"table {name} does not hold the {expected_count} rows that were loaded"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, partitioned by its ``predicates`` or else by balanced integer key ranges."""
        return self._scan(
            _quote_identifier(name),
            list(self.predicates.get(name) or self._ranges(name)),
        )

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {"fetchsize": str(ROWS_PER_BATCH), **self.options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates or None, properties=properties
        )

    def _aggregate(self, name: str, aggregates: Sequence[str]) -> Row:
        select_list = ", ".join(
            f"{expr} AS value_{i}" for i, expr in enumerate(aggregates)
        )
        return self._scan(
            f"(SELECT {select_list} FROM {_quote_identifier(name)}) summary"
        ).first()

    def _integer_columns(
        self, name: str
    ) -> tuple[int, list[tuple[str, int, int, int]]]:
        """Return the row count and each integer column's (quoted name, min, max, non-null count).

        Columns are sorted by value range, widest first. All-null columns are omitted.
        """
        schema = self._scan(_quote_identifier(name)).schema
        columns = [
            _quote_identifier(c.name)
            for c in schema
            if isinstance(c.dataType, IntegralType)
        ]
        aggregates = [
            f"{func}({column})"
            for column in columns
            for func in ("MIN", "MAX", "COUNT")
        ]
        num_rows, *values = self._aggregate(name, ["COUNT(*)", *aggregates])
        column_stats = zip(
            columns, values[0::3], values[1::3], map(int, values[2::3]), strict=True
        )
        non_null_stats = [stats for stats in column_stats if stats[3]]
        return int(num_rows), sorted(
            non_null_stats, key=lambda stats: stats[1] - stats[2]
        )

    def _ranges(self, name: str) -> list[str]:
        """Build range partition predicates, choosing an integer column that keeps skew low."""
        num_rows, column_stats = self._integer_columns(name)
        best_predicates, best_max_size = [], math.inf
        for column, min_value, max_value, count in column_stats:
            cumulative_counts = self._quantiles(
                name, column, {min_value: 0, max_value + 1: count}
            )
            # Rows with a null key go in the first partition.
            partition_sizes = [
                b - a
                for a, b in pairwise(
                    [count - num_rows, *cumulative_counts.values(), count]
                )
            ]
            if cumulative_counts and max(partition_sizes) < best_max_size:
                first = f"{column} < {min(cumulative_counts)} OR {column} IS NULL"
                middle = [
                    f"{column} >= {a} AND {column} < {b}"
                    for a, b in pairwise(cumulative_counts)
                ]
                best_predicates = [
                    first,
                    *middle,
                    f"{column} >= {max(cumulative_counts)}",
                ]
                best_max_size = max(partition_sizes)
            if best_max_size <= 1.5 * num_rows / self.connections:
                break
        return best_predicates

    def _quantiles(
        self, name: str, column: str, cumulative_counts: dict[int, int]
    ) -> dict[int, int]:
        """Return ascending approximate quantile bounds, each mapped to the row count below it.

        ``cumulative_counts`` initially holds the column's lower and exclusive upper bounds.
        Counting is pushed down to the database, so no keys are transferred to Spark.
        """
        total = max(cumulative_counts.values())
        target_ranks = [
            total * i / self.connections for i in range(1, self.connections)
        ]
        while (
            new_bounds := {
                start + (end - start) * step // _STEPS
                for start, end in pairwise(sorted(cumulative_counts))
                if cumulative_counts[end] - cumulative_counts[start]
                > total / self.connections / 8
                and any(
                    cumulative_counts[start] < rank < cumulative_counts[end]
                    for rank in target_ranks
                )
                for step in range(_STEPS)
            }
            - cumulative_counts.keys()
        ):
            count_exprs = [
                f"COUNT(CASE WHEN {column} < {bound} THEN 1 END)"
                for bound in new_bounds
            ]
            cumulative_counts |= zip(
                new_bounds, map(int, self._aggregate(name, count_exprs)), strict=True
            )
        bounds = {
            min(
                (abs(count - rank), bound) for bound, count in cumulative_counts.items()
            )[1]
            for rank in target_ranks
        }
        return {
            bound: cumulative_counts[bound]
            for bound in sorted(bounds)
            if 0 < cumulative_counts[bound] < total
        }

    def _create_options(self, rows: DataFrame) -> str:
        return ""

    def _insert(self, name: str, rows: DataFrame, mode: str) -> None:
        rows.write.format("jdbc").mode(mode).options(
            url=self.url,
            dbtable=_quote_identifier(name),
            numPartitions=self.connections,
            batchsize=ROWS_PER_BATCH,
            createTableOptions=self._create_options(rows),
        ).options(**self.options).save()


@dataclass(frozen=True)
class SortedDatabase(Database):
    """A database with append-only tables, such as a column store.

    ``table_options`` is appended to each CREATE TABLE statement, with its ``{order}`` placeholder
    replaced by the sort key columns.
    """

    table_options: str = ""

    def write(self, name: str, rows: DataFrame) -> None:
        """Create the table if it does not exist, then append the rows exactly once.

        Tasks write to a staging table. After its row count is verified, a single INSERT ... SELECT
        copies the rows to the target table.
        """
        staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
        keys = sort_keys(rows)
        column_list = ", ".join(map(_quote_identifier, rows.columns))
        for table in (name, staging_table):
            self._insert(table, rows.limit(0), "append")
        try:
            super().write(
                staging_table, rows.sortWithinPartitions(keys) if keys else rows
            )
            select_query = (
                f"SELECT {column_list} FROM {_quote_identifier(staging_table)}"
            )
            self._execute(
                f"INSERT INTO {_quote_identifier(name)} ({column_list}) {select_query}"
            )
        finally:
            self._execute(f"DROP TABLE {_quote_identifier(staging_table)}")

    def _create_options(self, rows: DataFrame) -> str:
        sort_columns = [
            _quote_identifier(column)
            for column in SORT_COLUMNS
            if column in rows.columns
        ]
        return self.table_options.replace("{order}", ", ".join(sort_columns))

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for testing. Requires a local-mode session."""
    if not is_local(spark):
        raise BotsiftError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:botsift{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def configured_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Return a context manager for the database at ``URL_SETTING``, or an embedded one if unset."""
    url = spark.conf.get(URL_SETTING, None)
    return nullcontext(Database(spark, url)) if url else embedded_database(spark)
