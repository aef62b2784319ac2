"""DuckDB SQL fragments shared by the reference queries for the reports.

The queries implement each definition directly on a single node, materializing the documents and
pairs that the Spark jobs avoid building. They share no code with those jobs.
"""


def try_cast_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that casts a string to an integer, or to null if it is not a valid integer."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST(trim({expr}) AS {data_type}) END"
    )


def terms(text_col: str) -> str:
    """Return SQL that extracts the list of unigrams and bigrams from a text column."""
    tokens = rf"regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{N}}_]{{2,}}')"
    bigrams = f"list_transform(list_zip({tokens}, {tokens}[2:], true), lambda p: p[1] || ' ' || p[2])"
    return f"list_concat({tokens}, {bigrams})"


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def scored(input_query: str, text_col: str, sources_query: str) -> str:
    """Return SQL that scores each row with each model, adding ``margin`` and probability ``p``."""
    return f"""
    WITH cases AS MATERIALIZED ({input_query}),
    models AS (
        SELECT source, coalesce(sum(coef) FILTER (term = '(intercept)'), 0) AS intercept
        FROM model_weights WHERE source IN (SELECT source FROM ({sources_query})) GROUP BY source),
    listed AS MATERIALIZED (
        SELECT md5(content) AS digest, {terms("content")} AS terms
        FROM (SELECT DISTINCT {text_col} AS content FROM cases)),
    counted AS (
        SELECT digest, term, count(*) AS n FROM (SELECT digest, unnest(terms) AS term FROM listed)
        GROUP BY digest, term),
    products AS (
        SELECT digest, source, sum(n * idf * coef) / nullif(sqrt(sum((n * idf) ^ 2)), 0) AS dot
        FROM counted JOIN model_weights USING (term) SEMI JOIN models USING (source)
        GROUP BY digest, source)
    SELECT paired.*, intercept + coalesce(dot, 0) AS margin, 1 / (1 + exp(-margin)) AS p
    FROM (SELECT *, unnest((SELECT list(source) FROM models)) AS source FROM cases) paired
    JOIN models ON models.source = paired.source
    LEFT JOIN products ON products.source = paired.source AND digest = md5(paired.{text_col})
    """


def alias_version_query(alias: str) -> str:
    """Return SQL that resolves an alias of the logistic regression model to its version."""
    return f"""
    SELECT * FROM model_versions JOIN model_aliases USING (name, version)
    WHERE name = 'model-logreg' AND alias = '{alias}'
    """


ALL_MODELS = "SELECT DISTINCT source FROM model_weights"
