"""Vocabulary selection from term counts, and TF-IDF weighting of documents."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    inline,
    lit,
    size,
    split,
)

from botsift.errors import UntrainableError
from botsift.functions.sparse import SparseRows
from botsift.operators.documents import Documents, drop_intercept
from botsift.operators.skew import top_rows
from botsift.schemas import INTERCEPT
from botsift.session import map_concurrently
from botsift.settings import Features
from botsift.storage import materialize


def _select_terms(
    term_stats: DataFrame, weight_col: str, features: Features
) -> pa.Table:
    corpus_stats = term_stats.select(
        "term",
        col(f"{weight_col}_documents").alias("doc_freq"),
        col(f"{weight_col}_occurrences").alias("total_count"),
    )
    in_ngram_range = size(split("term", " ")).between(*features.ngram_range)
    is_eligible = (col("doc_freq") >= max(features.min_df, 1)) & in_ngram_range
    # Every document contains the intercept term, so keep its row to get the document count.
    candidates = corpus_stats.filter(is_eligible | (col("term") == INTERCEPT))
    order = [col("term") != INTERCEPT, desc("total_count"), "term"]
    top_terms = top_rows(candidates, order, features.max_features + 1).toArrow()
    is_intercept = pc.equal(top_terms["term"], INTERCEPT)
    terms = top_terms.filter(pc.invert(is_intercept)).sort_by("term")
    if terms.num_rows == 0:
        raise UntrainableError(
            f"no term occurs in {features.min_df} or more training documents"
        )
    num_documents = top_terms.filter(is_intercept)["doc_freq"][0].as_py()
    idf = np.log((1 + num_documents) / (1 + terms["doc_freq"].to_numpy())) + 1
    indexed = terms.add_column(
        1, "term_index", pa.array(np.arange(len(idf), dtype=np.int32))
    )
    return indexed.append_column("idf", pa.array(idf))


def fit_vocabularies(
    counts: DataFrame, corpora: Sequence[tuple[str, Features]]
) -> list[pa.Table]:
    """Fit one vocabulary per corpus in a single pass over the term counts.

    Each corpus names a weight column in ``counts``: the number of times it includes each document.
    Its vocabulary holds the most frequent terms that meet ``min_df``, with ties broken by term:
    ``term``, ``term_index`` (alphabetical), ``doc_freq``, ``total_count`` and smoothed ``idf``.
    ``Features.max_features`` bounds its size, so it is collected to the driver as an Arrow table.
    """
    agg_exprs = []
    for weight_col in dict(corpora):
        agg_exprs.append(F.sum(weight_col).alias(f"{weight_col}_documents"))
        agg_exprs.append(
            F.sum(col(weight_col) * col("term_count")).alias(
                f"{weight_col}_occurrences"
            )
        )
    max_doc_freq = greatest(
        lit(0), *[f"{weight_col}_documents" for weight_col in dict(corpora)]
    )
    meets_min_df = max_doc_freq >= min(features.min_df for _, features in corpora)
    term_stats = counts.groupBy("term").agg(*agg_exprs).filter(meets_min_df)
    if len(corpora) > 1:
        term_stats = materialize(term_stats, "terms")
    return map_concurrently(
        counts.sparkSession, lambda corpus: _select_terms(term_stats, *corpus), corpora
    )


def tfidf_weights(documents: Documents, vocabulary: pa.Table) -> DataFrame:
    """Return the L2-normalized TF-IDF ``weight`` of each in-vocabulary term in each document."""
    terms = vocabulary["term"].combine_chunks()
    idf = vocabulary["idf"].to_numpy()

    def compute_tfidf(entry_lists: pa.Array) -> pa.Array:
        vectors = SparseRows.from_entries(entry_lists).tfidf(idf)
        return vectors.as_lists(
            term=terms.take(vectors.columns),
            term_index=vectors.columns,
            weight=vectors.values,
        )

    tfidf_udf = arrow_udf(
        compute_tfidf, "array<struct<term: string, term_index: int, weight: double>>"
    )
    return documents.vectors(terms).select(
        *documents.keys, inline(tfidf_udf("entries"))
    )


def _merge_counters(tables: list[pa.Table], counters: int) -> pa.Table:
    """Sum the counts per term and keep at most ``counters`` terms (Misra and Gries, 1982)."""
    term_col, *sum_cols = tables[0].column_names
    grouped = pa.concat_tables(tables, promote_options="default").group_by(
        term_col, use_threads=False
    )
    summed = grouped.aggregate([(name, "sum") for name in sum_cols]).rename_columns(
        [term_col, *sum_cols]
    )
    if summed.num_rows <= counters:
        return summed
    residuals = summed["credit"].to_numpy()
    residuals = residuals - np.partition(residuals, -counters - 1)[-counters - 1]
    return (
        summed.drop_columns("credit")
        .append_column("credit", [residuals])
        .filter(residuals > 0)
    )


def _frequent_terms(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's frequent terms, plus a null-term row counting evicted occurrences."""
    buffer, total_count = [], 0
    for batch in batches:
        buffer.append(pa.table(batch.append_column("credit", batch["total_count"])))
        total_count += batch["total_count"].to_numpy().sum()
        if sum(table.num_rows for table in buffer) > 3 * counters:
            buffer = [_merge_counters(buffer, counters)]
    if buffer:
        sketch = _merge_counters(buffer, counters).drop_columns("credit")
        evicted_count = total_count - sketch["total_count"].to_numpy().sum()
        yield from sketch.to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"total_count": evicted_count}], sketch.schema
        )


def approximate_vocabulary(
    counts: DataFrame,
    weight_col: str,
    features: Features = Features(),
    counters: int = 1_000_000,
) -> DataFrame:
    """Build an approximate vocabulary, shuffling at most ``counters`` terms per task.

    The long tail of rare bigrams, which dominates an exact count, is pruned within each task.
    Estimates never overcount, and undercount by at most total occurrences divided by ``counters``.
    """

    def sum_by_term(df: DataFrame) -> DataFrame:
        agg_exprs = [F.sum(name).alias(name) for name in ("total_count", "doc_freq")]
        return df.groupBy("term").agg(*agg_exprs)

    def select_top_terms(df: DataFrame) -> DataFrame:
        return top_rows(df, [desc("total_count"), "term"], features.max_features)

    weighted = drop_intercept(counts).select(
        "term",
        (col(weight_col) * col("term_count")).alias("total_count"),
        col(weight_col).cast("bigint").alias("doc_freq"),
    )
    schema = "term string, total_count bigint, doc_freq bigint"
    sketches = weighted.mapInArrow(partial(_frequent_terms, counters=counters), schema)
    estimates = materialize(sum_by_term(sketches), "terms")
    meets_min_df = col("doc_freq") >= features.min_df
    candidates = estimates.filter(meets_min_df)
    if not estimates.filter(col("term").isNull() & (col("total_count") > 0)).isEmpty():
        # Recount top terms below min_df: a term may be frequent in one long document while its
        # counts from other documents were evicted.
        terms_to_recount = broadcast(select_top_terms(estimates.filter(~meets_min_df)))
        recounted = sum_by_term(weighted.join(terms_to_recount, "term", "left_semi"))
        candidates = candidates.union(recounted.filter(meets_min_df))
    return select_top_terms(candidates).toDF(
        "term", "approx_total_count", "approx_doc_freq"
    )
