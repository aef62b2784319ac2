"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from botsift.operators.skew import salted_join
from botsift.session import limit_batch_bytes
from botsift.storage import estimate_size_bytes, materialize

BROADCAST_BYTES_SETTING = "spark.botsift.maxBroadcastBytes"

_HASH_TABLE_BYTES_PER_ROW = 48
_SMALLEST_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class MaterializedTable:
    """A scratch table with its row count and uncompressed size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast size limit."""
        limit = self.rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(32 << 20))
        return self.size <= int(limit)


def _value_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8)
    return coalesce(octet_length(value), lit(0)).cast("long") + 8


def materialize_with_stats(rows: DataFrame, purpose: str) -> MaterializedTable:
    """Materialize ``rows`` to shared scratch storage, collecting count and size in one pass."""
    observation = Observation()
    row_bytes = sum(map(_value_bytes, rows.schema), lit(_HASH_TABLE_BYTES_PER_ROW))
    observed_df = rows.observe(
        observation, F.count("*").alias("count"), F.sum(row_bytes).alias("size")
    )
    materialized_df = materialize(observed_df, purpose)
    return MaterializedTable(
        materialized_df, observation.get["count"], observation.get["size"] or 0
    )


def lookup_join(
    rows: DataFrame,
    table: MaterializedTable,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    skewed: bool = False
) -> DataFrame:
    """Join ``table`` to ``rows`` with a broadcast join if it fits, otherwise a shuffle join.

    With ``skewed``, the shuffle join salts the hot keys in ``rows``.
    """
    if table.fits_broadcast:
        return rows.join(broadcast(table.rows), list(join_keys), how)
    if skewed:
        return salted_join(rows, table.rows, join_keys, how)
    return rows.join(table.rows, list(join_keys), how)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition the input if it is too small for its scan to use every core."""
    parallelism = get_parallelism(rows.sparkSession)
    is_small = estimate_size_bytes(rows) < parallelism * _SMALLEST_SPLIT_BYTES
    return rows.repartition(parallelism) if is_small else rows


def prepare_for_python_workers(rows: DataFrame) -> DataFrame:
    """Apply ``repartition_small_input`` and limit the size of batches sent to Python workers.

    Several copies of each batch (64 MB by default) are held off-heap, so the batch size is lowered
    unless the session has set it explicitly.
    """
    limit_batch_bytes(rows.sparkSession)
    return repartition_small_input(rows)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``new_columns``, replacing fields of the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in retained_names),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as a cheap approximation of the token count."""
    return regexp_count(or_empty(text), lit(r"\S+")).cast("long")
