"""DuckDB SQL equivalents of the run store readers and run reports in ``tracking``."""

from botsift.plans.common_sql import try_cast_integer

_RUN = "[0-9]+/[0-9a-f]{32}"

_FILES = "SELECT *, string_split(path, '/') AS part FROM tracking_files"


def _meta_value(key: str) -> str:
    lines = f"list_filter(string_split(content, chr(10)), lambda l: starts_with(l, '{key}: '))"
    value = f"{lines}[-1][{len(key) + 3}:]"
    return f"""CASE WHEN regexp_full_match({value}, '''.*''')
        THEN replace({value}[2:-2], '''''', '''') ELSE nullif({value}, 'null') END"""


def _meta_timestamp(key: str) -> str:
    return (
        f"epoch_ms({try_cast_integer(_meta_value(key), 'BIGINT')}) AT TIME ZONE 'UTC'"
    )


_RUN_FILES = f"""
SELECT part[1] AS experiment_id, part[2] AS run_id, part[3][:-2] AS kind,
       array_to_string(part[4:], '/') AS entry, content AS value
FROM ({_FILES}) WHERE regexp_full_match(path, '(?s){_RUN}/(params|tags|metrics)/.+')
AND part[1] || '/' || part[2] || '/meta.yaml' IN (SELECT path FROM tracking_files)
"""

STORED_RUNS = rf"""
WITH names AS (SELECT path, {_meta_value("name")} AS name FROM tracking_files),
counts AS (
    SELECT experiment_id, run_id, count(*) FILTER (kind = 'param') AS num_params,
           count(*) FILTER (kind = 'metric') AS num_metrics
    FROM ({_RUN_FILES}) GROUP BY ALL)
SELECT part[1] AS experiment_id, part[2] AS run_id, name AS experiment_name,
       {_meta_value("run_name")} AS run_name, {try_cast_integer(_meta_value("status"))} AS status,
       {_meta_value("lifecycle_stage")} AS lifecycle_stage, {_meta_value("artifact_uri")} AS artifact_uri,
       {_meta_timestamp("start_time")} AS start_time, {_meta_timestamp("end_time")} AS end_time,
       coalesce(num_params, 0) AS num_params, coalesce(num_metrics, 0) AS num_metrics
FROM ({_FILES}) f LEFT JOIN names ON names.path = part[1] || '/meta.yaml'
LEFT JOIN counts ON counts.experiment_id = part[1] AND counts.run_id = part[2]
WHERE regexp_full_match(f.path, '{_RUN}/meta\.yaml')
"""

STORED_PARAMS = f"SELECT * FROM ({_RUN_FILES}) WHERE kind <> 'metric'"

STORED_METRICS = rf"""
SELECT DISTINCT run_id, entry AS metric, split_part(line, ' ', 2)::DOUBLE AS value,
       epoch_ms(split_part(line, ' ', 1)::BIGINT) AT TIME ZONE 'UTC' AS logged_at,
       split_part(line, ' ', 3)::BIGINT AS step
FROM (SELECT run_id, entry, unnest(string_split(value, chr(10))) AS line
      FROM ({_RUN_FILES}) WHERE kind = 'metric')
WHERE regexp_full_match(line, '[+-]?\d+ ([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan) [+-]?\d+')
"""

_STORED_ALIASES = f"""
SELECT * FROM (
    SELECT part[2] AS name, part[4] AS alias,
           {try_cast_integer("trim(content, ' ' || chr(9) || chr(10) || chr(13))", "BIGINT")} AS version
    FROM ({_FILES}) WHERE regexp_full_match(path, 'models/[^/]+/aliases/[^/]+'))
WHERE version IS NOT NULL
"""

STORED_VERSIONS = rf"""
WITH versions AS (
    SELECT part[2] AS name, part[3][9:]::BIGINT AS version, {_meta_value("run_id")} AS run_id,
           {_meta_value("current_stage")} AS current_stage, {_meta_value("source")} AS source,
           {_meta_timestamp("creation_timestamp")} AS created_at
    FROM ({_FILES}) WHERE regexp_full_match(path, 'models/[^/]+/version-[1-9]\d*/meta\.yaml'))
SELECT versions.*, coalesce(string_agg(alias, ',' ORDER BY alias), '') AS aliases
FROM versions LEFT JOIN ({_STORED_ALIASES}) USING (name, version) GROUP BY ALL
"""


def _import_counts(table: str, source_query: str, keys: str) -> str:
    return f"""
    SELECT *, rows_before + inserted AS rows_after FROM (
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
               (SELECT count(*) FROM (
                   SELECT {keys} FROM ({source_query}) EXCEPT SELECT {keys} FROM {table}
               )) AS inserted,
               (SELECT count(*) FROM (
                   SELECT {keys} FROM ({source_query}) INTERSECT SELECT {keys} FROM {table}
               )) AS matched)
    """


IMPORT_COUNTS = " UNION ALL ".join(
    [
        _import_counts("experiment_runs", STORED_RUNS, "run_id"),
        _import_counts(
            "run_metrics", STORED_METRICS, "run_id, metric, value, logged_at, step"
        ),
        _import_counts("model_versions", STORED_VERSIONS, "name, version"),
        _import_counts("model_aliases", _STORED_ALIASES, "name, alias"),
    ]
)

LATEST_METRICS = """
SELECT run_id, metric, value, step, logged_at,
       count(*) OVER (PARTITION BY run_id, metric) AS num_points
FROM (SELECT DISTINCT * FROM run_metrics)
QUALIFY row_number() OVER (
    PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, value DESC) = 1
"""

CANDIDATE_RUNS = f"""
SELECT r.*, params['model_class'] AS model_class, value AS val_logloss
FROM experiment_runs r
LEFT JOIN ({LATEST_METRICS}) m ON m.run_id = r.run_id AND metric = 'val_logloss'
WHERE lifecycle_stage = 'active' AND params['model_class'] IS NOT NULL
"""

ORDER_BY_BEST_RUN = "ORDER BY val_logloss NULLS LAST, start_time DESC, run_id"

LEADERBOARD = f"""
SELECT experiment_id, model_class,
       (row_number() OVER (PARTITION BY experiment_id, model_class {ORDER_BY_BEST_RUN}))::INTEGER AS place,
       run_id, run_name, start_time, val_logloss
FROM ({CANDIDATE_RUNS}) QUALIFY place <= 20
"""

SETTINGS_REPORT = f"""
SELECT experiment_id, model_class, params['num_estimates'] AS num_estimates,
       params['consent_threshold'] AS consent_threshold,
       count(*) AS num_runs, count(*) FILTER (status = 3) AS num_finished,
       min(val_logloss) FILTER (NOT isnan(val_logloss)) AS best_val_logloss,
       avg(val_logloss) FILTER (NOT isnan(val_logloss)) AS mean_val_logloss,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (status = 3) AS mean_seconds
FROM ({CANDIDATE_RUNS}) WHERE num_estimates IS NOT NULL AND consent_threshold IS NOT NULL GROUP BY ALL
"""
