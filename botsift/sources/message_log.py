"""The persisted message log, shared by the batch merge and the streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from botsift import schemas
from botsift.sources.tables import read_optional_table
from botsift.sources.versioned import VersionedTable


def open_log(
    spark: SparkSession, base_dir: str, data_dir: str | None = None
) -> VersionedTable:
    """Open the log under ``base_dir``, seeded from ``message_log`` in ``data_dir`` if it exists.

    New rows also record the ``request_no`` of their originating request.
    """
    initial_df = read_optional_table(spark, data_dir, "message_log")
    if initial_df is not None:
        initial_df = initial_df.withColumn("request_no", lit(None).cast("bigint"))
    schema = f"{schemas.TABLES['message_log']}, request_no bigint"
    return VersionedTable(
        spark, f"{base_dir}/message_log", schema, ("id",), initial_df, grows=True
    )
