"""Read the five tables of a dataset from bundles, standalone files or collection exports.

Each reader produces *records*: rows with their source ``path``, their ``table_name``, and a string
map of their ``fields``. Flattened messages also have ``dialog_id`` and ``pos``, and CSV records have
``record_no``. A row with a null table name is a *status record*, which reports a ``status`` for its
file. Records are parsed in one pass without a schema; ``to_tables`` infers it afterwards.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline_outer,
    isnotnull,
    json_object_keys,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    map_filter,
    min_by,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    substr,
    substring_index,
    to_json,
    unhex,
    when,
)

from botsift.functions.numeric import total
from botsift.functions.parsing import decode_utf8, evaluate_once, json_object
from botsift.operators.labels import (
    AGREEMENT_COLUMNS,
    LABEL_COLUMNS,
    VOTE_COLUMNS,
    label_columns,
)
from botsift.schemas import CSV_TABLES, DATASET_FILES, DIALOG_TABLES
from botsift.session import create_local_dataframe, union_all
from botsift.sources import archives
from botsift.sources.csv_files import read_csv_files
from botsift.sources.dialog_json import messages_of_document, read_dialog_files
from botsift.sources.files import explode_lines
from botsift.sources.tables import quote_identifier
from botsift.storage import materialize

BUNDLE_PATH_PATTERN = r"^bundles/[^/]*\.zip\z"
LOADED = "loaded"

# Cap the field columns per table to stay within database limits. Less frequent fields overflow into
# a single JSON column.
MAX_FIELD_COLUMNS = 900
OTHER_FIELDS = "other_fields"

# Bundle statuses, most severe first.
_STATUSES = ["unreadable", "incomplete", "bad_json", LOADED]

# Text fields stay strings even if every value looks numeric. Known fields are those jobs depend on.
_TEXT_FIELDS = ("dialog_id", "ID", "text", "participant_index")
_KNOWN_FIELDS = (*_TEXT_FIELDS, "message", "is_bot", *VOTE_COLUMNS, *AGREEMENT_COLUMNS)


def files_matching(files: DataFrame, pattern: str) -> DataFrame:
    """Return the files whose path matches a regular expression."""
    return files.filter(col("path").rlike(pattern))


def dataset_from_path(path: Column) -> Column:
    """Derive the dataset from a record's path: its bundle or its file's parent directory."""
    return regexp_replace(path, rf"/({'|'.join(DATASET_FILES)})\.(csv|jsonl?)\z", "")


@dataclass(frozen=True)
class Bundles:
    """The raw ``members`` and parsed ``records`` of the valid bundles.

    ``records`` also includes a status record for every bundle, valid or not: 'unreadable',
    'incomplete', 'bad_json' or 'loaded'.
    """

    members: DataFrame
    records: DataFrame


def _parse_members(members: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Parse the requested tables into records, adding a status record per invalid dialog file."""
    table = substring_index("member", ".", 1)
    is_requested = table.isin(*tables)
    messages = col("messages")
    documents = members.filter(table.isin(*DIALOG_TABLES)).withColumn(
        "messages", evaluate_once(messages_of_document(decode_utf8(col("content"))))
    )
    documents = documents.filter(
        messages.isNull() | (is_requested & (size(messages) > 0))
    )
    documents = documents.withColumn("table_name", when(messages.isNotNull(), table))
    csv_files = members.filter(is_requested & table.isin(*CSV_TABLES)).withColumn(
        "table_name", table
    )
    dialogs = documents.select("path", "table_name", inline_outer(messages))
    return union_all(
        [dialogs, read_csv_files(csv_files.select("path", "table_name", "content"))]
    )


def read_bundles(
    zip_files: DataFrame, tables: Sequence[str] = tuple(DATASET_FILES)
) -> Bundles:
    """Unzip bundles once, parse each member once and independently, and exclude invalid bundles."""
    unpacked = archives.unpack(zip_files, list(DATASET_FILES.values()))
    members = materialize(unpacked.hint("rebalance", "path", "member"), "members")
    parsed = materialize_records(_parse_members(members, tables))

    status_map = {archives.OK: LOADED, archives.MISSING: "incomplete"}
    member_statuses = members.select("path", "status").replace(
        status_map, subset="status"
    )
    member_statuses = member_statuses.union(
        status_records(parsed).select("path", lit("bad_json"))
    )
    worst_status = min_by("status", array_position(lit(_STATUSES), col("status")))
    statuses = materialize(
        member_statuses.groupBy("path").agg(worst_status.alias("status")), "statuses"
    )
    invalid_bundles = statuses.filter(col("status") != LOADED)
    records = parsed.filter(isnotnull("table_name")).join(
        invalid_bundles, "path", "left_anti"
    )
    valid_members = members.drop("status").join(invalid_bundles, "path", "left_anti")
    return Bundles(valid_members, union_all([records, statuses]))


def encode_folder_name(name: Column) -> Column:
    """Convert a dataset name to one path segment, hex-encoding names Hadoop would hide or reject."""
    is_safe = name.rlike(r"^[^._%:/][^:/]*\z")
    return when(is_safe, name).otherwise(concat(lit("%"), F.hex(name)))


def decode_folder_name(folder: Column) -> Column:
    """Decode a name produced by ``encode_folder_name``."""
    decoded = unhex(substr(folder, lit(2))).cast("string")
    return when(folder.startswith("%"), decoded).otherwise(folder)


def _table_name_from_path() -> Column:
    return regexp_extract("path", r"/(\w+)\.\w+\z", 1)


def parse_object_records(files: DataFrame) -> DataFrame:
    """Parse standalone files named after tables, adding status records for unreadable files."""

    def filter_table_files(tables: Sequence[str], extension: str) -> DataFrame:
        return files_matching(files, rf"/({'|'.join(tables)})\.{extension}\z")

    is_unreadable = col("layout").isNull()
    has_fields = col("fields").isNotNull()
    dialogs = read_dialog_files(filter_table_files(DIALOG_TABLES, "json")).filter(
        has_fields | is_unreadable
    )
    dialogs = dialogs.withColumn("status", when(is_unreadable, "unreadable")).drop(
        "layout"
    )
    records = union_all(
        [dialogs, read_csv_files(filter_table_files(CSV_TABLES, "csv"))]
    )
    return records.withColumn("table_name", when(has_fields, _table_name_from_path()))


def parse_exported_records(files: DataFrame) -> DataFrame:
    """Parse the documents in ``collections/<batch>/<table>.jsonl``, dropping their ``_id``.

    Each malformed line becomes a status record with its ``line_no`` and the raw ``line``.
    """
    exports = files_matching(
        files, rf"^collections/[^/]*/({'|'.join(DATASET_FILES)})\.jsonl\z"
    )
    text = ltrim(make_valid_utf8(col("content").cast("string")), lit("\ufeff"))
    lines = explode_lines(exports.select("path", text.alias("text")))
    parsed = lines.withColumn("document", evaluate_once(json_object(col("line"))))
    is_unreadable = col("document").isNull()
    return parsed.select(
        "path",
        when(~is_unreadable, _table_name_from_path()).alias("table_name"),
        map_filter("document", lambda name, _: name != "_id").alias("fields"),
        when(is_unreadable, "unreadable").alias("status"),
        when(is_unreadable, col("line_no")).alias("line_no"),
        when(is_unreadable, col("line")).alias("line"),
    )


def materialize_records(records: DataFrame) -> DataFrame:
    """Materialize records to a scratch table, partitioned by table name for partition pruning."""
    return materialize(records, "records", partition_by="table_name")


def filter_by_table(records: DataFrame, table: str) -> DataFrame:
    """Return the records that belong to ``table``."""
    return records.filter(col("table_name") == table)


def status_records(records: DataFrame) -> DataFrame:
    """Return only the status records, without the data columns."""
    status_df = records.filter(col("table_name").isNull())
    return status_df.drop("table_name", "dialog_id", "pos", "record_no", "fields")


def rejection_records(records: DataFrame) -> DataFrame:
    """Return the status records for inputs that failed to load."""
    return status_records(records).filter(col("status") != LOADED)


def _discover_fields(records: DataFrame) -> list[Row]:
    """Infer each table's fields and their lossless types, ranking known and frequent ones first."""
    value = col("value")
    is_integer = value.rlike(r"^(0|-?[1-9][0-9]{0,14})\z")
    double_value = when(value.rlike(r"^-?[0-9]+\.[0-9]+\z"), value.try_cast("double"))
    value_type = (
        when(value.isNull(), lit(None))
        .when(col("name").isin(*_TEXT_FIELDS), "string")
        .when(is_integer, "bigint")
        .when(double_value.cast("string") == value, "double")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("string")
    )
    field_values = records.select(
        "table_name", explode("fields").alias("name", "value")
    )
    type_counts = field_values.groupBy(
        "table_name", "name", value_type.alias("kind")
    ).count()
    common_type = (
        when(count("kind") == 1, F.max("kind")).otherwise("string").alias("kind")
    )
    fields = type_counts.groupBy("table_name", "name").agg(
        common_type, F.sum("count").alias("count")
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        ~col("name").isin(*_KNOWN_FIELDS), desc("count"), "name"
    )
    # Collect one field beyond the limit so the caller can detect overflow.
    ranked = fields.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= MAX_FIELD_COLUMNS + 1).collect()


def _expand_fields(
    records: DataFrame, base_columns: Mapping[str, Column], types: Mapping[str, str]
) -> DataFrame:
    used_names = {*base_columns, OTHER_FIELDS}
    columns = [value.alias(name) for name, value in base_columns.items()]
    for name in sorted(
        types, key=lambda name: (name not in _TEXT_FIELDS, name.swapcase())
    ):
        if name == "dialog_id" and name in base_columns:
            continue
        # Spark column names are case-insensitive, so append underscores to resolve collisions.
        column_name = name or "_"
        while column_name.lower() in used_names:
            column_name += "_"
        used_names.add(column_name.lower())
        value = col("fields")[name].cast(types[name])
        columns.append(value.alias(column_name, metadata={"field": name}))
    return records.select(columns)


def to_tables(records: DataFrame, typed: bool) -> dict[str, DataFrame]:
    """Build the five flat tables, each with the union of its records' fields.

    Values are not cleaned. With ``typed``, columns are cast only where the cast is lossless. Tables
    that later loads append to must not be typed, since those loads may contain any value. Labels
    also record which vote and agreement columns their source file had. ``records`` is scanned
    repeatedly, so pass it through ``materialize_records`` first.
    """
    all_fields, tables = _discover_fields(records), {}
    for table in DATASET_FILES:
        fields = [field for field in all_fields if field.table_name == table]
        types = {
            f.name: f.kind if typed else "string"
            for f in fields
            if f.rank <= MAX_FIELD_COLUMNS
        }
        position_columns = (
            ("dialog_id", "pos") if table in DIALOG_TABLES else ("record_no",)
        )
        base_columns = {
            name: col(name)
            for name in ("path", *position_columns)
            if name in records.columns
        }
        if table == "ytrain":
            base_columns[LABEL_COLUMNS] = label_columns(col("fields"))
        if len(fields) > len(types):
            base_columns[OTHER_FIELDS] = _other_fields(list(types))
        tables[table] = _expand_fields(
            filter_by_table(records, table), base_columns, types
        )
    return tables


def _other_fields(expanded_fields: list[str]) -> Column:
    return to_json(map_filter("fields", lambda name, _: ~name.isin(expanded_fields)))


def field_names(df: DataFrame) -> DataFrame:
    """Return the distinct ``name`` of every source field in a table built by ``to_tables``."""
    expanded_fields = [
        (column.metadata["field"],)
        for column in df.schema
        if "field" in column.metadata
    ]
    names_df = create_local_dataframe(df.sparkSession, expanded_fields, "name string")
    if OTHER_FIELDS not in df.columns:
        return names_df
    return names_df.union(df.select(explode(json_object_keys(OTHER_FIELDS))).distinct())


def compute_table_stats(
    tables: Mapping[tuple[str, ...], DataFrame], group_by: Sequence[str]
) -> DataFrame:
    """Count each table's rows, distinct dialogs, text characters and null cells in a single job.

    ``tables`` is keyed by tuples of values for the ``group_by`` columns.
    """

    def compute_row_stats(table_key: tuple[str, ...], df: DataFrame) -> DataFrame:
        def get_string_column(column: str) -> Column:
            return (col(column) if column in df.columns else lit(None)).cast("string")

        null_flags = [col(quote_identifier(column)).isNull() for column in df.columns]
        return df.select(
            *[
                lit(value).alias(column)
                for column, value in zip(group_by, table_key, strict=True)
            ],
            lit(1).alias("row"),
            get_string_column("dialog_id").alias("dialog_id"),
            length(get_string_column("text")).alias("chars"),
            size(array_remove(array(*null_flags), False)).alias("nulls"),
        )

    stats_dfs = [compute_row_stats(table_key, df) for table_key, df in tables.items()]
    keys_df = create_local_dataframe(
        stats_dfs[0].sparkSession,
        tables,
        ", ".join(f"{key} string" for key in group_by),
    )
    return (
        union_all([*stats_dfs, keys_df.coalesce(1)])
        .groupBy(*group_by)
        .agg(
            count("row").alias("num_rows"),
            count_distinct("dialog_id").alias("num_dialogs"),
            total("chars").alias("text_chars"),
            total("nulls").alias("null_cells"),
        )
    )
