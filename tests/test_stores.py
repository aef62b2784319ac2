"""Round-trip tests for tables, collections, databases and submissions."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from botsift import storage
from botsift.errors import BotsiftError
from botsift.session import create_local_dataframe
from botsift.sources import versioned
from botsift.sources.database import Database, SortedDatabase, embedded_database
from botsift.sources.tables import SortedParquetTableStore, overwrite_parquet
from botsift.sources.versioned import VersionedTable
from tests.support import assert_same_rows, create_input_df

# Synthetic values that are often lost or altered in file and database round trips.
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "007",
    'a,"b"',
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash",
    "я😀",
    "#1",
]


@pytest.fixture
def messages(spark):
    rows = [
        (f"d{n // 4}", "train", n, n or None, text, text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return create_input_df(spark, "dialog_messages", rows[::-1] * 2)


def test_overwrite_parquet_replaces_data_and_returns_row_count(
    spark, messages, tmp_path
):
    assert overwrite_parquet(messages, tmp_path.as_uri()) == 20
    assert overwrite_parquet(messages.filter("pos < 0"), tmp_path.as_uri()) == 0
    assert spark.read.parquet(str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_overwrite_parquet_refuses_to_replace_unrelated_files(messages, tmp_path, name):
    (tmp_path / name).write_text("precious")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(BotsiftError):
            overwrite_parquet(messages, str(path))
    assert (tmp_path / name).read_text() == "precious"


def test_sorted_table_appends_sorted_files(spark, messages, tmp_path, any_group_size):
    store = SortedParquetTableStore(spark, str(tmp_path))
    store.write("m", messages)
    initial_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    store.write("m", messages)
    assert_same_rows(store.read("m"), messages.union(messages))
    assert all(path.read_bytes() == content for path, content in initial_files.items())
    for path in tmp_path.rglob("part-*"):
        sort_keys = [
            (row["dialog_id"], row["message"] or 0)
            for row in pq.read_table(path).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_sorted_table_preserves_column_types(spark, tmp_path):
    store = SortedParquetTableStore(spark, str(tmp_path))
    store.write("m", create_local_dataframe(spark, [(1,)], "n bigint"))
    store.write(
        "m", create_local_dataframe(spark, [("2", "new")], "n string, note string")
    )
    with pytest.raises(Exception, match="no bigint"):
        store.write("m", create_local_dataframe(spark, [("03",)], "n string"))
    assert_same_rows(store.read("m"), [(1, None), (2, "new")])


def test_database_supports_overwrite_append_and_parallel_reads(spark, messages):
    with embedded_database(spark) as database:
        for _ in range(2):
            database.write("replaced", messages)
            SortedDatabase(spark, database.url).write("appended", messages)
        assert_same_rows(database.read("replaced"), messages)
        assert_same_rows(database.read("appended"), messages.union(messages))
        assert database.read("replaced").rdd.getNumPartitions() == database.connections


def test_partitioned_read_of_external_table_includes_null_keys(spark):
    df = create_local_dataframe(
        spark, [(None, 0), (5, 1), (900, None), (-7, 1)], "n int, flag int"
    )
    with embedded_database(spark) as database:
        df.write.jdbc(database.url, '"foreign"')
        assert_same_rows(database.read("foreign"), df)
        assert database.read("foreign").rdd.getNumPartitions() > 1


def test_load_is_retried_after_duplicate_inserts(spark, messages, monkeypatch):
    original_insert = Database._insert
    attempt_dfs = iter([messages.union(messages), messages])
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda db, table_name, _, mode: original_insert(
            db, table_name, next(attempt_dfs), mode
        ),
    )
    with embedded_database(spark) as database:
        database.write("m", messages)
        assert_same_rows(database.read("m"), messages)


def test_retried_append_adds_no_duplicates_or_extra_columns(
    spark, messages, monkeypatch
):
    df = messages.withColumn("load_slot", lit(7))
    original_insert = Database._insert
    duplicated_batches = []

    def duplicate_first_insert(database, table_name, batch_df, mode):
        if mode == "overwrite" and not duplicated_batches:
            duplicated_batches.append(batch_df := batch_df.union(batch_df))
        original_insert(database, table_name, batch_df, mode)

    monkeypatch.setattr(Database, "_insert", duplicate_first_insert)
    with embedded_database(spark) as database:
        SortedDatabase(spark, database.url).write("m", df)
        assert_same_rows(spark.read.jdbc(database.url, '"m"'), df)
        user_tables_query = (
            "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
        )
        assert duplicated_batches and spark.read.jdbc(
            database.url, user_tables_query
        ).collect() == [("m",)]


def test_skewed_external_table_is_read_in_balanced_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr(
        "if(id < 3900, id, id * id * 999) AS n", "id % 2 AS odd"
    )
    with embedded_database(spark) as database:
        skewed_df.write.jdbc(database.url, '"foreign"')
        assert_same_rows(database.read("foreign"), skewed_df)
        partition_sizes = (
            database.read("foreign").groupBy(spark_partition_id()).count().collect()
        )
        assert (
            len(partition_sizes) == 8
            and max(row["count"] for row in partition_sizes) < 600
        )
        db_with_predicates = Database(
            spark, database.url, predicates={"foreign": ['"odd" = 0', '"odd" = 1']}
        )
        assert db_with_predicates.read("foreign").rdd.getNumPartitions() == 2


KEY_VALUE_SCHEMA = "key string, value int"


def test_versioned_table_upserts_over_initial_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_PENDING_UPSERTS", 3)
    initial_df = create_local_dataframe(
        spark, [("kept", 0), ("a", 0)], KEY_VALUE_SCHEMA
    )
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",), initial_df)
    expected = {"kept": 0, "a": 0}
    for value, key in enumerate("abacaba", start=1):
        table.write(create_local_dataframe(spark, [(key, value)], KEY_VALUE_SCHEMA))
        expected[key] = value
        assert_same_rows(
            VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",)).read(),
            expected.items(),
        )
    assert len(list(tmp_path.glob("*/*_full_*"))) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    table.write(create_local_dataframe(spark, [("0", 9)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "int(7 / (7 - id)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(failing_df)
    assert_same_rows(table.read(), [("0", 9)])


def test_labelled_write_is_idempotent_across_commit_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_COMMITS_PER_PAGE", 2)
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for label in ("one", "two", "two"):
        table.write(
            create_local_dataframe(spark, [(label, 1)], KEY_VALUE_SCHEMA), label
        )
    assert_same_rows(table.read(), [("one", 1), ("two", 1)])
    assert_same_rows(table.read(before="two"), [("one", 1)])


def test_replayed_write_is_skipped_after_intervening_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_COMMITS_PER_PAGE", 2)
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    labels = ["a-0", "b-0", "b-1", "", "b-2"]
    for label in (*labels, "a-0"):
        table.write(
            create_local_dataframe(spark, [(label, 1)], KEY_VALUE_SCHEMA), label
        )
    assert_same_rows(table.read(), [(label, 1) for label in labels])


def test_compaction_interval_increases_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_PENDING_UPSERTS", 2)
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, grows=True)
    for value in range(18):
        table.write(create_local_dataframe(spark, [("a", value)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", value) for value in range(18)])
    assert [int(path.name[:10]) for path in sorted(tmp_path.glob("*/*_full_*"))] == [
        5,
        9,
        17,
    ]


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "_shared_folder", lambda _: str(tmp_path))
    Path(tmp_path, "not ours").touch()
    storage.materialize(spark.range(3), "outside")
    paths_before = set(tmp_path.rglob("*"))
    with storage.scratch_scope(spark):
        assert (
            str(tmp_path)
            in storage.materialize(spark.range(3), "inside").inputFiles()[0]
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_embedded_database_and_local_scratch_dir_are_rejected_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(BotsiftError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(cluster_session, "anything")
    with pytest.raises(BotsiftError, match="embedded"), embedded_database(
        cluster_session
    ):
        pass
