"""Dataset ingestion: inspecting raw files, loading bundles into stores and taking snapshots."""

import logging
import operator
from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    inline,
    length,
    lit,
    regexp_extract,
    sort_array,
    split,
    substring_index,
)

from botsift.errors import BotsiftError
from botsift.functions.numeric import total
from botsift.functions.parsing import as_integer, as_number, decode_utf8
from botsift.operators.labels import has_consensus, labels_from_records
from botsift.schemas import DATASET_FILES, DIALOG_TABLES, ROW_COUNTS, SPEAKER_KEYS
from botsift.session import map_concurrently, union_all
from botsift.settings import Consensus
from botsift.sources import datasets
from botsift.sources.archives import member_report, unpack
from botsift.sources.collections import CollectionFolder, DocumentStore
from botsift.sources.corpus import BundleCorpus, Corpus, SnapshotCorpus, TableCorpus
from botsift.sources.csv_files import read_csv_files
from botsift.sources.database import Database, SortedDatabase
from botsift.sources.dialog_json import (
    messages_of_document,
    read_dialog_files,
    with_message_columns,
)
from botsift.sources.files import read_files, read_folder, read_paths, write_folder
from botsift.sources.tables import (
    ParquetTableStore,
    SortedParquetTableStore,
    TableStore,
    get_results_store,
)
from botsift.storage import materialize

logger = logging.getLogger(__name__)

TARGETS = ("objects", "sorted", "collections")
STORES = (*TARGETS, "sql")
_SIZE_COLUMNS = ("num_rows", "num_dialogs", "text_chars")


def _read_bundles(spark: SparkSession, data: str) -> DataFrame:
    return datasets.files_matching(
        read_files(spark, data, "bundles"), datasets.BUNDLE_PATH_PATTERN
    )


def _read_object_files(
    spark: SparkSession, data: str, name: str = "[^/]*"
) -> DataFrame:
    return datasets.files_matching(
        read_files(spark, data, "objects"), rf"^objects/[^/]*/{name}\z"
    )


def _report_rejections(
    records: DataFrame, results: ParquetTableStore, name: str
) -> None:
    num_rejected = results.write(name, datasets.rejection_records(records))
    if num_rejected:
        logger.warning(
            "%d inputs were set aside; see %s in %s", num_rejected, name, results.folder
        )


def _compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    return datasets.compute_table_stats(
        {(name,): df for name, df in tables.items()}, ["table_name"]
    )


def archive_scan(spark: SparkSession, data: str) -> DataFrame:
    """Report which of the five expected files each bundle contains."""
    return member_report(_read_bundles(spark, data), list(DATASET_FILES.values()))


def bundle_status(spark: SparkSession, data: str) -> DataFrame:
    """Report each bundle's validation status and rejection reason without writing anything."""
    return datasets.status_records(
        datasets.read_bundles(_read_bundles(spark, data), tables=()).records
    )


def dialog_json_scan(spark: SparkSession, data: str) -> DataFrame:
    """Return one row per message from the readable dialog files in all bundles, valid or not."""
    file_names = [DATASET_FILES[table] for table in DIALOG_TABLES]
    messages = unpack(_read_bundles(spark, data), file_names).select(
        "path",
        substring_index("member", ".", 1).alias("dataset"),
        inline(messages_of_document(decode_utf8(col("content")))),
    )
    return with_message_columns(messages)


def json_auto_scan(
    spark: SparkSession,
    data: str | None,
    out: str | None = None,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Return one row per message from the unbundled dialog files, detecting each file's layout.

    If given, ``paths`` are read instead of the files in ``data``. Files that match neither layout
    are listed in ``unreadable_files`` under ``out``.
    """
    files = (
        read_paths(spark, paths)[0]
        if paths
        else _read_object_files(spark, data, r"[^/]*\.json")
    )
    dialogs = materialize(read_dialog_files(files), "dialogs")
    unreadable_files = dialogs.filter(col("layout").isNull()).select("path")
    get_results_store(spark, out).write("unreadable_files", unreadable_files)
    return with_message_columns(dialogs)


def csv_scan(spark: SparkSession, data: str) -> DataFrame:
    """Parse the unbundled label, request and submission CSVs by header, one row per record."""
    fields = col("fields")
    return read_csv_files(_read_object_files(spark, data, r"[^/]*\.csv")).select(
        "path",
        "record_no",
        fields["ID"].alias("id"),
        fields["dialog_id"].alias("dialog_id"),
        as_integer(fields["participant_index"]).alias("participant_index"),
        as_number(fields["is_bot"]).alias("is_bot"),
    )


def consensus_filter(
    spark: SparkSession, data: str, consensus: Consensus = Consensus()
) -> DataFrame:
    """Return labels from the unbundled label files that meet the vote and agreement thresholds."""
    records = read_csv_files(_read_object_files(spark, data, r"ytrain\.csv"))
    labels = labels_from_records(records, consensus).filter(has_consensus(consensus))
    return labels.select(
        "path", *SPEAKER_KEYS, "is_bot", col("n_votes").alias("votes"), "agreement"
    )


def validate_bundle_records(
    data: str,
    results: ParquetTableStore,
    tables: tuple[str, ...] = tuple(DATASET_FILES),
) -> DataFrame:
    """Unpack the bundles once, listing the invalid ones with a reason in ``rejected_bundles``."""
    records = datasets.read_bundles(_read_bundles(results.spark, data), tables).records
    _report_rejections(records, results, "rejected_bundles")
    return records


def _resolve_targets(target: str, choices: Sequence[str]) -> Sequence[str]:
    if target not in (*choices, "all"):
        raise ValueError(f"target must be 'all' or one of {choices}, not {target!r}")
    return choices if target == "all" else (target,)


def _load_objects(
    members: DataFrame, results: ParquetTableStore
) -> dict[tuple[str, str], DataFrame]:
    object_path = concat_ws(
        "/", datasets.encode_folder_name(col("path")), "member"
    ).alias("path")
    write_folder(members.select(object_path, "content"), f"{results.folder}/objects")
    stored_records = datasets.parse_object_records(
        read_folder(results.spark, results.folder, "objects")
    )
    records = stored_records.withColumn(
        "path", datasets.decode_folder_name(split("path", "/")[1])
    )
    tables = datasets.to_tables(datasets.materialize_records(records), typed=False)
    return {("objects", name): df for name, df in tables.items()}


def _load_tables(
    records: DataFrame, stores: Mapping[str, TableStore]
) -> dict[tuple[str, str], DataFrame]:
    tables = datasets.to_tables(records, typed=False) if stores else {}

    def load_table(table_key: tuple[str, str]) -> DataFrame:
        store, name = stores[table_key[0]], table_key[1]
        store.write(name, tables[name])
        # Document collections do not store field types, so read them with an explicit schema.
        is_schemaless = isinstance(store, CollectionFolder)
        return (
            store.read(name, tables[name].schema) if is_schemaless else store.read(name)
        )

    table_keys = [(target, name) for name in tables for target in stores]
    return dict(
        zip(
            table_keys,
            map_concurrently(records.sparkSession, load_table, table_keys),
            strict=True,
        )
    )


def _load(
    members: DataFrame,
    records: DataFrame,
    targets: Sequence[str],
    results: ParquetTableStore,
    database: Database | None = None,
) -> Mapping[tuple[str, str], DataFrame]:
    """Load the targets concurrently and return the tables read back from each."""
    spark = results.spark
    stores = {
        "sorted": SortedParquetTableStore(spark, f"{results.folder}/sorted"),
        "collections": CollectionFolder(spark, f"{results.folder}/collections"),
        "sql": database,
    }
    target_stores = {
        target: store for target, store in stores.items() if target in targets
    }
    load_tasks = [partial(_load_tables, records, target_stores)]
    if "objects" in targets:
        load_tasks.append(partial(_load_objects, members, results))
    return ChainMap(*map_concurrently(spark, operator.call, load_tasks))


def dataset_load(
    spark: SparkSession, data: str, out: str | None = None, target: str = "all"
) -> DataFrame:
    """Load the valid bundles into one or all targets under ``out`` and return table statistics.

    ``objects`` stores the members unchanged, in one folder per bundle; ``sorted`` appends to sorted
    Parquet tables; ``collections`` overwrites document collections. Fields are stored as raw
    strings. Invalid bundles are listed in ``rejected_bundles``. A failed write fails the job.
    """
    targets = _resolve_targets(target, TARGETS)
    results = get_results_store(spark, out)
    bundles = datasets.read_bundles(_read_bundles(spark, data))
    _report_rejections(bundles.records, results, "rejected_bundles")
    bundle_name = regexp_extract("path", r"(?s)^bundles/(.*)\.zip\z", 1)
    tables = _load(
        bundles.members.withColumn("path", bundle_name),
        bundles.records,
        targets,
        results,
    )
    return datasets.compute_table_stats(tables, ["target", "table_name"]).drop(
        "null_cells"
    )


def _compute_dataset_stats(snapshot: ParquetTableStore) -> DataFrame:
    corpus = SnapshotCorpus(snapshot)
    metric_dfs = [corpus.examples().select("path", lit(1).alias("usable_labels"))]
    for name, count_col in ROW_COUNTS.items():
        text_length = length("text") if name in DIALOG_TABLES else lit(0)
        table = corpus.table(name, "text")
        metric_dfs.append(
            table.select(
                "path", lit(1).alias(count_col), text_length.alias("text_chars")
            )
        )
    metric_cols = (*ROW_COUNTS.values(), "text_chars", "usable_labels")
    return (
        union_all(metric_dfs)
        .groupBy("path")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )


def dataset_roundtrip(
    spark: SparkSession,
    paths: Sequence[str],
    out: str,
    target: str = "all",
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load datasets into one or all four stores, snapshot each store and return statistics.

    Every match of ``paths`` is a zip, or a folder with the five files at its root. The stores are
    the ``dataset_load`` targets plus 'sql': the database at the JDBC ``url``, with its user and
    password in ``options``. Writes ``rejected_inputs`` and ``snapshots/<store>`` under ``out``. The
    result has row, character and usable label counts for every dataset in every snapshot.
    """
    targets = _resolve_targets(target, STORES)
    results = ParquetTableStore(spark, out)
    if "sql" in targets and not url:
        raise BotsiftError("the store 'sql' needs the url of a database")
    zip_files, unbundled_files = read_paths(spark, paths)
    bundles = datasets.read_bundles(zip_files)
    file_name = substring_index("path", "/", -1)
    records = union_all(
        [
            bundles.records,
            datasets.materialize_records(
                datasets.parse_object_records(unbundled_files)
            ),
        ]
    )
    _report_rejections(records, results, "rejected_inputs")

    unbundled_files = unbundled_files.filter(file_name.isin(*DATASET_FILES.values()))
    members = unbundled_files.select(
        datasets.dataset_from_path(col("path")), file_name, "content"
    )
    database = Database(spark, url, options=options or {})
    tables = _load(bundles.members.union(members), records, targets, results, database)

    def take_snapshot(store: str) -> DataFrame:
        snapshot = ParquetTableStore(spark, f"{out}/snapshots/{store}")
        _write_snapshot({name: tables[store, name] for name in DATASET_FILES}, snapshot)
        return _compute_dataset_stats(snapshot).select(lit(store).alias("store"), "*")

    return union_all(map_concurrently(spark, take_snapshot, targets))


def load_into_store(store: TableStore, data: str, out: str | None = None) -> DataFrame:
    """Write the five tables from the valid bundles to a store and return its table statistics."""
    records = validate_bundle_records(data, get_results_store(store.spark, out))
    tables = {name: df for (_, name), df in _load_tables(records, {"": store}).items()}
    return _compute_table_stats(tables).select("table_name", *_SIZE_COLUMNS)


def dataset_load_sql(
    spark: SparkSession,
    data: str,
    url: str,
    out: str | None = None,
    connections: int = 8,
    options: Mapping[str, str] | None = None,
    append: bool = False,
    table_options: str = "",
) -> DataFrame:
    """Overwrite the five tables in the database at a JDBC URL with data from the valid bundles.

    ``options`` hold the user, password and other connection settings. With ``append``, rows are
    appended in key order instead, and missing tables are created with ``table_options``, such as
    'ENGINE = MergeTree ORDER BY ({order})'.
    """
    store_factory = (
        partial(SortedDatabase, table_options=table_options) if append else Database
    )
    return load_into_store(
        store_factory(spark, url, connections, options or {}), data, out
    )


def dataset_load_documents(
    spark: SparkSession, data: str, uri: str, database: str, out: str | None = None
) -> DataFrame:
    """Overwrite five collections in a live document store with data from the valid bundles."""
    return load_into_store(DocumentStore.at(spark, uri, database), data, out)


def _read_store(store: TableStore) -> dict[str, DataFrame]:
    tables = map_concurrently(store.spark, store.read, DATASET_FILES)
    return dict(zip(DATASET_FILES, tables, strict=True))


def _write_snapshot(
    tables: Mapping[str, DataFrame], results: ParquetTableStore
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        logger.info(
            "%s: %d rows in %s", name, results.write(name, tables[name]), results.folder
        )
        return results.read(name)

    return dict(
        zip(tables, map_concurrently(results.spark, write_table, tables), strict=True)
    )


def snapshot_from_objects(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Overwrite five Parquet tables under ``out`` with the unbundled files from all batches.

    Dialog files that cannot be read are listed in ``unreadable_files``.
    """
    results = get_results_store(spark, out)
    records = datasets.materialize_records(
        datasets.parse_object_records(_read_object_files(spark, data))
    )
    _report_rejections(records, results, "unreadable_files")
    snapshot_tables = _write_snapshot(datasets.to_tables(records, typed=True), results)
    return _compute_table_stats(snapshot_tables).select("table_name", *_SIZE_COLUMNS)


def snapshot_from_collections(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Overwrite five Parquet tables under ``out`` with the exported collections, without ``_id``.

    Lines that are not JSON objects are quarantined in ``unreadable_lines``.
    """
    results = get_results_store(spark, out)
    exports = read_files(spark, data, "collections")
    records = datasets.materialize_records(datasets.parse_exported_records(exports))
    _report_rejections(records, results, "unreadable_lines")
    snapshot_tables = _write_snapshot(datasets.to_tables(records, typed=True), results)
    field_names = union_all(
        datasets.field_names(df).withColumn("table_name", lit(name))
        for name, df in snapshot_tables.items()
    )
    column_names = array_join(sort_array(collect_list("name")), ",").alias(
        "column_names"
    )
    stats = _compute_table_stats(snapshot_tables).select("table_name", *_SIZE_COLUMNS)
    return stats.join(
        field_names.groupBy("table_name").agg(column_names), "table_name", "left"
    ).fillna("")


def snapshot_from_store(store: TableStore, out: str | None = None) -> DataFrame:
    """Overwrite five Parquet tables under ``out`` with data from a database or document store."""
    return _compute_table_stats(
        _write_snapshot(_read_store(store), get_results_store(store.spark, out))
    )


def snapshot_from_sql(
    spark: SparkSession,
    url: str,
    out: str,
    connections: int = 8,
    options: Mapping[str, str] | None = None,
    predicates: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Overwrite five Parquet tables under ``out`` with data from the database at a JDBC URL.

    ``options`` hold the user, password and other connection settings. Reads are partitioned into
    equal ranges of an integer column, unless ``predicates`` defines the table's partitions.
    """
    database = Database(spark, url, connections, options or {}, predicates or {})
    return snapshot_from_store(database, out)


def snapshot_from_documents(
    spark: SparkSession, uri: str, database: str, out: str
) -> DataFrame:
    """Overwrite five Parquet tables under ``out`` with the collections of a live document store."""
    return snapshot_from_store(DocumentStore.at(spark, uri, database), out)


def open_corpus(source: str, data: str, results: ParquetTableStore) -> Corpus:
    """Open the corpus in ``data``, stored as 'bundles', flat 'tables' or a 'snapshot'."""
    spark = results.spark
    if source == "bundles":
        return BundleCorpus(validate_bundle_records(data, results))
    if source == "tables":
        return TableCorpus(spark, data)
    if source == "snapshot":
        return SnapshotCorpus(ParquetTableStore(spark, data))
    raise ValueError(
        f"source must be 'bundles', 'tables' or 'snapshot', not {source!r}"
    )
