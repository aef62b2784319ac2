"""Read and write Parquet tables: inputs, results and sorted append-only tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, raise_error, when

from botsift import schemas, storage
from botsift.operators.skew import sort_balanced

SORT_COLUMNS = ("dialog_id", "message", "ID")


def sort_keys(rows: DataFrame) -> list[Column]:
    """Return the ``SORT_COLUMNS`` present in ``rows``, casting ``message`` to sort numerically."""
    names = [name for name in SORT_COLUMNS if name in rows.columns]
    return [
        col(name).try_cast("double") if name == "message" else col(name)
        for name in names
    ]


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``. It may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_optional_table(
    spark: SparkSession, base_dir: str | None, name: str
) -> DataFrame | None:
    """Read an input table, or return None if ``base_dir`` is unset or the table does not exist."""
    if base_dir and storage.exists(spark, table_path(base_dir, name)):
        return read_table(spark, base_dir, name)
    return None


def overwrite_parquet(rows: DataFrame, path: str) -> int:
    """Overwrite the table at any file system URI and return its row count, in a single pass."""
    observation = Observation()
    storage.get_overwrite_writer(
        rows.observe(observation, count("*").alias("rows")), path
    ).parquet(path)
    return observation.get["rows"]


class TableStore(Protocol):
    """A storage backend for named tables: a directory, a database or a document store."""

    spark: SparkSession

    def write(self, name: str, rows: DataFrame) -> object:
        """Write rows to the named table, overwriting or appending depending on the backend."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named table."""


@dataclass(frozen=True)
class ParquetTableStore:
    """A store of named Parquet tables that are overwritten on each write."""

    spark: SparkSession
    folder: str

    def write(self, name: str, rows: DataFrame) -> int:
        """Overwrite a table and return its row count."""
        return overwrite_parquet(rows, table_path(self.folder, name))

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its files."""
        return self.spark.read.parquet(table_path(self.folder, name))

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so that ``rows`` is computed only once."""
        path = table_path(self.folder, name)
        storage.get_overwrite_writer(rows, path).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def get_results_store(spark: SparkSession, output_dir: str | None) -> ParquetTableStore:
    """Return a store in ``output_dir``, or in a scratch directory if none is given."""
    return ParquetTableStore(
        spark, output_dir or storage.new_scratch_path(spark, "results")
    )


@dataclass(frozen=True)
class SortedParquetTableStore:
    """A store of append-only Parquet tables, with each file sorted for range queries."""

    spark: SparkSession
    folder: str

    def write(self, name: str, rows: DataFrame) -> None:
        """Append rows, creating the table with their schema if it does not exist.

        Later loads may add columns. Existing columns keep their stored types, and the load fails
        if a value cannot be cast losslessly.
        """
        path = table_path(self.folder, name)
        if storage.glob_paths(self.spark, f"{path}/part-00000*"):
            rows = _cast_to_stored_types(rows, self.read(name))
        if keys := {f"_key_{i}": key for i, key in enumerate(sort_keys(rows))}:
            rows = sort_balanced(rows.withColumns(keys), list(keys)).drop(*keys)
        rows.write.mode("append").parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read a table, merging the schemas of all its loads."""
        return self.spark.read.parquet(table_path(self.folder, name), mergeSchema=True)


def quote_identifier(column: str) -> str:
    """Quote a column name so that it can safely contain dots and backticks."""
    return "`" + column.replace("`", "``") + "`"


def _cast_to_stored_types(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    stored_types = dict(stored_df.dtypes)
    casts = {}
    for name, source_type in rows.dtypes:
        target_type = stored_types.get(name, source_type)
        if target_type != source_type:
            value = col(quote_identifier(name))
            is_lossless = (
                value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
            )
            cast_error = raise_error(
                lit(f"column {name} holds a value that is no {target_type}")
            )
            casts[name] = when(is_lossless, value.try_cast(target_type)).otherwise(
                cast_error
            )
    return rows.withColumns(casts) if casts else rows
