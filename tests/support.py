"""Helpers for building small tables and comparing results."""

import io
import json
import math
import uuid
import zipfile
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsift import schemas
from botsift.session import create_local_dataframe
from botsift.sources.versioned import VersionedTable


@cache
def _connect_duckdb(data: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    return pa.table(_connect_duckdb(str(data)).sql(query))


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)

    def normalize_value(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            math.inf if math.isnan(value) else value for value in floats
        ]

    return sorted((tuple(map(normalize_value, row)) for row in result), key=sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results are equal as multisets, within a floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(_is_close(*pair, tolerance) for pair in pairs), (
            actual_row,
            expected_row,
        )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data, query: str) -> None:
    """Assert that a result has the same column names and rows as a DuckDB query."""
    expected = run_sql(data, query)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def create_input_df(spark, table: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_local_dataframe(spark, rows, schemas.TABLES[table])


def append_input_files(folder, **tables) -> str:
    """Append one Parquet file to each named table in ``folder``, from tuples or an Arrow table."""
    for name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[name]))
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            rows = pa.Table.from_pylist(records, schema)
        table_path = Path(folder) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_sample_table(data: str, name: str) -> pa.Table:
    """Read the named sample table as an Arrow table."""
    return pq.read_table(f"{data}/{name}.parquet")


def fail_after_write(monkeypatch, table: str, run_stream) -> None:
    """Inject a failure after a write to ``table``, before the stream commits the micro-batch."""
    original_write = VersionedTable.write

    def write_then_fail(self, *args):
        original_write(self, *args)
        if self.folder.endswith(f"/{table}"):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "write", write_then_fail)
        run_stream()


def make_timestamp(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on 2025-03-01."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_uuid(number: int) -> str:
    """Return a deterministic version-4 UUID that sorts by ``number``."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number, version=4))


def body(message: int, text="hello there", dialog: int = 1, participant=0) -> str:
    """Build the JSON body of a synthetic scoring request."""
    ids = {"dialog_id": make_uuid(dialog), "id": make_uuid(message)}
    return json.dumps({"text": text, **ids, "participant_index": participant})


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive from the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def count_terms(text: str, ngram_range=(1, 2)) -> Counter:
    """Count the word n-grams in a text using plain Python."""
    words = [
        word for word in regex.split(r"[^\p{L}\p{N}_]", text.lower()) if len(word) > 1
    ]
    return Counter(
        " ".join(words[start : start + length])
        for length in range(ngram_range[0], ngram_range[1] + 1)
        for start in range(len(words) - length + 1)
    )


def compute_reference_probability(
    text: str, weights: dict[str, tuple[float, float]], ngram_range=(1, 2)
) -> float:
    """Compute a linear model's probability in plain Python from ``{term: (idf, coef)}``."""
    counts = count_terms(text, ngram_range)
    tfidf = {
        term: count * weights[term][0]
        for term, count in counts.items()
        if term in weights
    }
    dot = sum(value * weights[term][1] for term, value in tfidf.items())
    margin = weights.get("(intercept)", (0, 0))[1] + dot / (
        math.hypot(*tfidf.values()) or 1
    )
    return 1 / (1 + math.exp(-margin))
