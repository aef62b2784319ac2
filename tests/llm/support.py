"""Helpers to generate synthetic text and check whether a job runs Python on the executors."""

import random
from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

DOCUMENTS_SCHEMA = "doc_id long, text string"


def words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def generate_text(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(count, seed, alphabet))


def capture_physical_plans(job: Callable[[], DataFrame]) -> str:
    """Return the physical plans of a job's result and its intermediate Parquet writes."""
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_parquet):
        dfs.append(job())
    return "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
