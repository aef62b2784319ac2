"""Parse a file-based run store into tables.

The input has one row per file, with its ``path`` relative to the store root and its ``content``::

    EXPERIMENT/meta.yaml
    EXPERIMENT/RUN/meta.yaml
    EXPERIMENT/RUN/{params,tags,metrics}/KEY
    models/NAME/version-N/meta.yaml
    models/NAME/aliases/ALIAS

Anything else, such as logged models and the trash directory, is ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    try_element_at,
    when,
)

from botsift.functions.numeric import from_epoch_millis
from botsift.functions.parsing import (
    DECIMAL,
    INTEGER,
    as_integer,
    is_non_blank,
    with_value,
)

RUN_KEYS = ["experiment_id", "run_id"]

_RUN_FOLDER = r"(?s)^([0-9]+)/([0-9a-f]{32})/"
_EXPERIMENT_META = r"^([0-9]+)/meta\.yaml\z"
_VERSION_META = r"^models/([^/]+)/version-([1-9][0-9]*)/meta\.yaml\z"
_ALIAS_FILE = r"^models/([^/]+)/aliases/([^/]+)\z"


def _select_by_path(files: DataFrame, pattern: str, *group_names: str) -> DataFrame:
    """Filter files by path and extract the pattern's capture groups as ``group_names`` columns."""
    groups = [
        regexp_extract("path", pattern, i).alias(name)
        for i, name in enumerate(group_names, 1)
    ]
    text = col("content").cast("string").alias("content")
    return files.filter(col("path").rlike(pattern)).select("path", *groups, text)


def _meta_value(key: str) -> Column:
    """Extract and unquote the value of ``key`` in a meta file. An unquoted ``null`` becomes null."""

    def parse_scalar(value: Column) -> Column:
        unquoted = replace(
            substr(value, lit(2), length(value) - 2), lit("''"), lit("'")
        )
        return when(value.rlike(r"(?s)^'.*'\z"), unquoted).when(value != "null", value)

    matches = regexp_extract_all("content", lit(rf"(?dm)^{key}: (.*?)\r?$"), 1)
    return with_value(try_element_at(matches, lit(-1)), parse_scalar).alias(key)


def _meta_timestamp(key: str) -> Column:
    return from_epoch_millis(as_integer(_meta_value(key), "bigint")).alias(key)


def _run_meta_files(files: DataFrame) -> DataFrame:
    return _select_by_path(files, _RUN_FOLDER + r"meta\.yaml\z", *RUN_KEYS)


def _run_files(files: DataFrame, *kinds: str) -> DataFrame:
    return _select_by_path(
        files, _RUN_FOLDER + rf"({'|'.join(kinds)})s/(.+)\z", *RUN_KEYS, "kind", "entry"
    )


def _filter_known_runs(df: DataFrame, files: DataFrame) -> DataFrame:
    return df.join(_run_meta_files(files), RUN_KEYS, "left_semi")


def _run_headers(files: DataFrame) -> DataFrame:
    experiments = _select_by_path(files, _EXPERIMENT_META, "experiment_id").select(
        "experiment_id", _meta_value("name").alias("experiment_name")
    )
    headers = _run_meta_files(files).select(
        *RUN_KEYS,
        _meta_value("run_name"),
        as_integer(_meta_value("status")).alias("status"),
        _meta_value("lifecycle_stage"),
        _meta_value("artifact_uri"),
        _meta_timestamp("start_time"),
        _meta_timestamp("end_time"),
    )
    joined_df = headers.join(experiments, "experiment_id", "left")
    return joined_df.select(
        *RUN_KEYS, "experiment_name", *headers.drop(*RUN_KEYS).columns
    )


def run_overview(files: DataFrame) -> DataFrame:
    """Return one row per run, including unfinished runs, with its param and metric counts."""
    counts = (
        _run_files(files, "param", "metric")
        .groupBy(RUN_KEYS)
        .agg(
            count_if(col("kind") == "param").alias("num_params"),
            count_if(col("kind") == "metric").alias("num_metrics"),
        )
    )
    return (
        _run_headers(files)
        .join(counts, RUN_KEYS, "left")
        .fillna(0, ["num_params", "num_metrics"])
    )


def run_entries(files: DataFrame) -> DataFrame:
    """Return one row per run param or tag, with the raw file content as its ``value``."""
    entries = _filter_known_runs(_run_files(files, "param", "tag"), files)
    return entries.select(*RUN_KEYS, "kind", "entry", col("content").alias("value"))


def runs(files: DataFrame) -> DataFrame:
    """Build the run table, deduplicating on ``run_id`` by keeping the experiment ID that sorts last."""

    def collect_entry_map(kind: str) -> Column:
        entry = when(col("kind") == kind, struct("entry", "content"))
        return map_from_entries(sort_array(collect_list(entry))).alias(f"{kind}s")

    entry_maps = (
        _run_files(files, "param", "tag")
        .groupBy(RUN_KEYS)
        .agg(collect_entry_map("param"), collect_entry_map("tag"))
    )
    row_num = row_number().over(
        Window.partitionBy("run_id").orderBy(desc("experiment_id"))
    )
    headers = (
        _run_headers(files)
        .withColumn("copy", row_num)
        .filter(col("copy") == 1)
        .drop("copy")
    )
    empty_map = create_map().cast("map<string,string>")
    return headers.join(entry_maps, RUN_KEYS, "left").withColumns(
        {name: coalesce(name, empty_map) for name in ("params", "tags")}
    )


def _metric_lines(files: DataFrame) -> DataFrame:
    metric_files = _filter_known_runs(_run_files(files, "metric"), files)
    lines = metric_files.select(
        "path", "run_id", "entry", explode(split("content", r"\r?\n")).alias("line")
    )
    is_well_formed = col("line").rlike(rf"^{INTEGER} (?:{DECIMAL}|nan) {INTEGER}\z")
    fields = when(is_well_formed, split("line", " "))
    points = lines.filter(is_non_blank(col("line"))).withColumns(
        {
            "metric": col("entry"),
            "value": fields[1].try_cast("double"),
            "logged_at": from_epoch_millis(fields[0].try_cast("bigint")),
            "step": fields[2].try_cast("bigint"),
        }
    )
    return points.withColumn(
        "good", col("logged_at").isNotNull() & col("step").isNotNull()
    )


def metric_points(files: DataFrame) -> DataFrame:
    """Parse the distinct metric points from history files with ``millis value step`` lines."""
    points = _metric_lines(files).filter("good")
    return points.select("run_id", "metric", "value", "logged_at", "step").distinct()


def malformed_metric_lines(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``line`` of each line that ``metric_points`` cannot parse."""
    return _metric_lines(files).filter(~col("good")).select("path", "line")


def versions(files: DataFrame) -> DataFrame:
    """Build the model version table."""
    return (
        _select_by_path(files, _VERSION_META, "name", "version")
        .select(
            "name",
            as_integer(col("version"), "bigint").alias("version"),
            _meta_value("run_id"),
            _meta_value("current_stage"),
            _meta_value("source"),
            _meta_timestamp("creation_timestamp").alias("created_at"),
        )
        .dropna(subset="version")
    )


def aliases(files: DataFrame) -> DataFrame:
    """Build the alias table from alias files that contain an integer, including dangling aliases."""
    version = as_integer(regexp_replace("content", r"^\s+|\s+\z", ""), "bigint")
    alias_files = _select_by_path(files, _ALIAS_FILE, "name", "alias")
    return alias_files.select("name", "alias", version.alias("version")).dropna(
        subset="version"
    )


def versions_with_aliases(files: DataFrame) -> DataFrame:
    """Return each model version with its ``aliases`` as a sorted, comma-separated string."""
    alias_list = array_join(sort_array(collect_list("alias")), ",").alias("aliases")
    aliases_by_version = aliases(files).groupBy("name", "version").agg(alias_list)
    return (
        versions(files)
        .join(aliases_by_version, ["name", "version"], "left")
        .fillna({"aliases": ""})
    )
