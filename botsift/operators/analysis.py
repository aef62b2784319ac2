"""Length and punctuation statistics of labelled dialogs.

The statistics are defined over the join of messages and labels on the speaker keys. That join is
never computed: both sides are pre-aggregated per speaker and the sums multiplied, so only a few
values are shuffled per dialog, regardless of its size.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    length,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from botsift.functions.numeric import correlation, total
from botsift.operators.labels import class_indicators
from botsift.operators.messages import filter_valid_participants
from botsift.operators.quantiles import approximate_percentiles
from botsift.operators.skew import salted_join
from botsift.schemas import SPEAKER_KEYS

# A message counts as punctuated if it contains any of these marks.
PUNCTUATION = (",", ".")

# A dialog is long when it has more labelled messages than this.
LONG_DIALOG_THRESHOLD = 5

# Variances computed from sums are treated as rounding noise below this threshold.
_VARIANCE_TOLERANCE = 1e-14

_SUM_COLUMNS = ("num_messages", "num_chars", "num_punctuated")


def attach_labels(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each message to every label of its speaker."""
    return salted_join(
        filter_valid_participants(messages),
        labels.select(*SPEAKER_KEYS, "is_bot"),
        SPEAKER_KEYS,
    )


def speaker_totals(
    messages: DataFrame,
    labels: DataFrame,
    keys: Sequence[str] = SPEAKER_KEYS,
    copies: Column | int = 1,
) -> DataFrame:
    """Aggregate message and label totals for each participant present in either input.

    Each row of ``labels`` counts as ``copies`` identical labels.
    """
    text = col("text")
    is_punctuated = reduce(operator.or_, [text.contains(mark) for mark in PUNCTUATION])
    message_counts = filter_valid_participants(messages).select(
        *keys,
        lit(1).alias("num_rows"),
        text.isNotNull().cast("int").alias("num_messages"),
        length(text).alias("num_chars"),
        is_punctuated.cast("int").alias("num_punctuated"),
    )
    label_counts = labels.select(*keys, "is_bot", lit(copies).alias("num_labels"))
    class_counts = {
        name: flag * col("num_labels") for name, flag in class_indicators().items()
    }
    combined = message_counts.unionByName(
        label_counts.withColumns(class_counts), allowMissingColumns=True
    )
    sum_columns = ("num_rows", *_SUM_COLUMNS, "num_labels", "bots", "humans")
    return (
        combined.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *[total(name).alias(name) for name in sum_columns],
            F.min("is_bot").alias("lowest_label"),
            F.max("is_bot").alias("has_bot"),
        )
    )


def dialog_totals(
    messages: DataFrame,
    labels: DataFrame,
    dialog_keys: Sequence[str] = ("dialog_id",),
    copies: Column | int = 1,
) -> DataFrame:
    """Compute the per-dialog totals for ``dialog_stats``. Totals can be merged across batches."""
    speakers = speaker_totals(
        messages, labels, (*dialog_keys, "participant_index"), copies
    )
    matched = speakers.filter((col("num_rows") > 0) & (col("num_labels") > 0))
    weighted = matched.withColumns(
        {name: col(name) * col("num_labels") for name in _SUM_COLUMNS}
    )
    return merge_totals(weighted, dialog_keys)


def merge_totals(
    totals: DataFrame, dialog_keys: Sequence[str] = ("dialog_id",)
) -> DataFrame:
    """Merge partial totals into one row per dialog."""
    sums = [total(name).alias(name) for name in _SUM_COLUMNS]
    return totals.groupBy(*dialog_keys).agg(*sums, F.max("has_bot").alias("has_bot"))


def stats_from_totals(
    totals: DataFrame, dialog_keys: Sequence[str] = ("dialog_id",)
) -> DataFrame:
    """Compute each dialog's statistics from its totals."""
    return totals.select(
        *dialog_keys,
        "num_chars",
        try_divide("num_chars", "num_messages").alias("mean_chars"),
        try_divide("num_punctuated", "num_messages").alias("mean_punct"),
        "num_messages",
        "has_bot",
        (col("num_messages") > LONG_DIALOG_THRESHOLD).alias("is_long"),
    )


def dialog_stats(
    messages: DataFrame, labels: DataFrame, dialog_keys: Sequence[str] = ("dialog_id",)
) -> DataFrame:
    """Compute length, punctuation and bot presence per labelled dialog, not counting null texts."""
    return stats_from_totals(dialog_totals(messages, labels, dialog_keys), dialog_keys)


def long_dialogs(stats: DataFrame, threshold: int = LONG_DIALOG_THRESHOLD) -> DataFrame:
    """Filter to dialogs with more than ``threshold`` messages."""
    return stats.filter(col("num_messages") > threshold)


def _summary_measures() -> list[Column]:
    return [
        count("num_messages").alias("num_dialogs"),
        total("has_bot").alias("num_bot_dialogs"),
        count_if(col("has_bot") == 0).alias("num_human_dialogs"),
        avg("num_chars").alias("avg_dialog_length"),
        avg("mean_chars").alias("avg_text_length"),
        avg("num_messages").alias("avg_num_messages"),
        correlation(col("mean_punct"), col("has_bot")).alias("punctuation_is_bot_corr"),
    ]


def summarize(stats: DataFrame, threshold: int = LONG_DIALOG_THRESHOLD) -> DataFrame:
    """Aggregate long dialogs into one row: counts, mean lengths and punctuation-bot correlation."""
    return long_dialogs(stats, threshold).agg(*_summary_measures())


def summary_sums(stats: DataFrame, sign: int = 1) -> DataFrame:
    """Return each long dialog's contribution to the summary sums, negated if ``sign`` is -1.

    Values are cast to decimal so that retracting a dialog leaves no rounding error.
    """
    has_bot = col("has_bot")
    punct = when(isnotnull("has_bot"), col("mean_punct"))
    terms = {
        "dialogs": lit(1),
        "humans": (has_bot == 0).cast("int"),
        **{name: col(name) for name in ("num_chars", "mean_chars", "num_messages")},
        **{"n": isnotnull(has_bot).cast("int"), "x": punct, "y": has_bot},
        **{"xx": punct * punct, "xy": punct * has_bot, "yy": F.pow(has_bot, 2)},
    }
    decimal_terms = [
        zeroifnull(sign * term).cast("decimal(38, 18)") for term in terms.values()
    ]
    return long_dialogs(stats).select(decimal_terms).toDF(*terms)


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """Compute the same result as ``summarize`` from one row of aggregated ``summary_sums``."""

    def mean(sum_col: str, count_col: str = "dialogs") -> Column:
        return try_divide(col(sum_col).cast("double"), col(count_col).cast("double"))

    def covariance(left: str, right: str) -> Column:
        return mean(left + right, "n") - mean(left, "n") * mean(right, "n")

    variances = covariance("x", "x"), covariance("y", "y")
    scale = when(
        least(*variances) > _VARIANCE_TOLERANCE, sqrt(variances[0] * variances[1])
    )
    return sums.select(
        col("dialogs").cast("bigint").alias("num_dialogs"),
        col("y").cast("bigint").alias("num_bot_dialogs"),
        col("humans").cast("bigint").alias("num_human_dialogs"),
        mean("num_chars").alias("avg_dialog_length"),
        mean("mean_chars").alias("avg_text_length"),
        mean("num_messages").alias("avg_num_messages"),
        (covariance("x", "y") / scale).alias("punctuation_is_bot_corr"),
    )


def _summarize_groups(stats: DataFrame, groups: DataFrame) -> DataFrame:
    # A row of nulls per group adds nothing to any measure, but keeps empty groups in the result.
    padded = stats.unionByName(groups, allowMissingColumns=True)
    return padded.groupBy(*groups.columns).agg(*_summary_measures())


def summarize_by_length(stats: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Summarize the dialogs longer than each of ``thresholds``, in one pass."""
    threshold = explode(lit(sorted(set(thresholds)))).alias("more_than")
    filtered = stats.select("*", threshold).filter(
        col("num_messages") > col("more_than")
    )
    return _summarize_groups(
        filtered, stats.sparkSession.range(0, 1, 1, 1).select(threshold)
    )


def summarize_by_scope(stats: DataFrame, scopes: DataFrame) -> DataFrame:
    """Summarize each ``scope`` in ``scopes``, and add an overall row with the scope 'all'."""
    overall = lit("all").alias("scope")
    exploded = long_dialogs(stats).withColumn("scope", explode(array("scope", overall)))
    all_scopes = scopes.unionByName(
        stats.sparkSession.range(0, 1, 1, 1).select(overall)
    )
    return _summarize_groups(exploded, all_scopes)


def label_coverage(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Count speakers by label status, showing where the label join drops or duplicates rows."""
    status = (
        when(col("num_labels") == 0, "unlabelled")
        .when(col("num_rows") == 0, "silent")
        .when(col("lowest_label") != col("has_bot"), "conflicting")
        .when(col("num_labels") > 1, "repeated")
        .otherwise("single")
    )
    return (
        speaker_totals(messages, labels)
        .groupBy(status.alias("status"))
        .agg(
            count("*").alias("num_speakers"),
            F.sum("num_rows").alias("num_messages"),
            F.sum("num_labels").alias("num_labels"),
            F.sum(col("num_rows") * col("num_labels")).alias("joined_rows"),
        )
    )


def class_profile(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute mean message count, length and punctuation per class, weighting labels equally."""
    classes = array(
        struct(lit(1).alias("is_bot"), col("bots").alias("weight")),
        struct(lit(0).alias("is_bot"), col("humans").alias("weight")),
    )
    speakers = speaker_totals(messages, labels).filter(col("num_rows") > 0)
    weighted = speakers.select(*_SUM_COLUMNS, inline(classes)).filter(col("weight") > 0)

    def weighted_mean(value: Column) -> Column:
        weight = when(value.isNotNull(), col("weight"))
        return try_divide(F.sum(value * weight), F.sum(weight))

    return weighted.groupBy("is_bot").agg(
        F.sum("weight").alias("num_speakers"),
        weighted_mean(col("num_messages")).alias("avg_num_messages"),
        weighted_mean(try_divide("num_chars", "num_messages")).alias("avg_text_length"),
        weighted_mean(try_divide("num_punctuated", "num_messages")).alias("avg_punct"),
    )


def length_percentiles(stats: DataFrame) -> DataFrame:
    """Estimate length percentiles of long dialogs. Unlike means, these are robust to outliers."""
    measures = ("num_messages", "num_chars", "mean_chars")
    sizes = [col(name).cast("double").alias(name) for name in measures]
    dialogs = (
        long_dialogs(stats).filter(col("has_bot").isNotNull()).select("has_bot", *sizes)
    )
    values = dialogs.unpivot("has_bot", list(measures), "measure", "value")
    percentiles = approximate_percentiles(values, ["has_bot", "measure"], "value")
    return percentiles.withColumnsRenamed(
        {"num_rows": "num_dialogs", "value": "approx_value"}
    )
