"""Classification metrics over model predictions.

Each prediction row has an ``is_bot_probability`` and the number of ``bots`` and ``humans`` with it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from botsift.functions.numeric import is_flagged, cross_entropy, total
from botsift.schemas import PROBABILITY_COL
from botsift.settings import BOT_THRESHOLD
from botsift.storage import materialize

METRICS = ("num_dialogs", "logloss", "accuracy", "roc_auc", "f1")

# Probabilities that are equal when rounded to this many decimals are treated as ties.
TIE_DECIMALS = 9

# Scores are ranked within equal-width buckets, limiting a window partition to 100,000 rows.
_NUM_SCORE_BUCKETS = 10_000


def quantize_probability(probability: Column, decimals: int = TIE_DECIMALS) -> Column:
    """Scale a probability by ``10**decimals`` and round it to the nearest integer."""
    return floor(probability * 10**decimals + 0.5)


def log_loss_sum(probability: Column) -> Column:
    """Return a row's total cross-entropy, weighted by its class counts."""
    return col("bots") * cross_entropy(probability) + col("humans") * cross_entropy(
        1 - probability
    )


def _has_both_classes() -> Column:
    return (col("bots") > 0) & (col("humans") > 0)


def _accuracy() -> Column:
    num_correct = col("tp") + col("humans") - col("fp")
    return try_divide(num_correct, col("bots") + col("humans")).alias("accuracy")


def _f1() -> Column:
    f1 = 2 * col("tp") / (col("tp") + col("fp") + col("bots"))
    return when(_has_both_classes(), f1).otherwise(0.0).alias("f1")


def _auc_from_pairs(pairs_col: str) -> Column:
    pair_fraction = col(pairs_col) / col("bots") / col("humans")
    return when(_has_both_classes(), pair_fraction).otherwise(0.0)


def _count_concordant_pairs(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate score levels per group, counting concordant bot-human pairs in ``won``.

    Ties count as half a pair. Pairs are counted first within each score bucket and then across
    buckets, so both window partitions are bounded regardless of the input size.
    """
    sums = [
        F.sum(name).alias(name)
        for name in levels.columns
        if name not in (*keys, "level")
    ]

    def aggregate_pairs(
        df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        humans_below = zeroifnull(F.sum("humans").over(window)).cast("double")
        df = df.withColumn("won", col("won") + col("bots") * humans_below)
        return df.groupBy(*group_cols).agg(*sums, F.sum("won").alias("won"))

    score_bucket = floor(col("level") * _NUM_SCORE_BUCKETS / 10**TIE_DECIMALS)
    with_ties = levels.withColumns(
        {"won": col("bots") * 0.5 * col("humans"), "range": score_bucket}
    )
    return aggregate_pairs(
        aggregate_pairs(with_ties, [*keys, "range"], "level"), keys, "range"
    )


def classification_report(
    predictions: DataFrame, keys: Sequence[str], threshold: float = BOT_THRESHOLD
) -> DataFrame:
    """Compute sample count, log loss, accuracy, exact ROC AUC and F1 per group in one pass.

    ROC AUC and F1 are 0.0 for a group with a single class. ``num_dialogs`` is the sample count.
    """
    probability = col(PROBABILITY_COL)
    flagged = is_flagged(probability, threshold)
    levels = predictions.groupBy(
        *keys, quantize_probability(probability).alias("level")
    ).agg(
        F.sum("bots").alias("bots"),
        F.sum("humans").alias("humans"),
        total(when(flagged, col("bots"))).alias("tp"),
        total(when(flagged, col("humans"))).alias("fp"),
        F.sum(log_loss_sum(probability)).alias("loss"),
    )
    num_samples = col("bots") + col("humans")
    return (
        _count_concordant_pairs(levels, keys)
        .filter(num_samples > 0)
        .select(
            *keys,
            num_samples.alias("num_dialogs"),
            (col("loss") / num_samples).alias("logloss"),
            _accuracy(),
            _auc_from_pairs("won").alias("roc_auc"),
            _f1(),
        )
    )


def with_class_subsets(predictions: DataFrame) -> DataFrame:
    """Explode each row into the overall ``subset`` 'all' and the class subsets 'bot' and 'human'."""
    subset = col("subset")
    return predictions.withColumn(
        "subset", explode(lit(["all", "bot", "human"]))
    ).withColumns(
        {
            "bots": when(subset != "human", col("bots")).otherwise(0),
            "humans": when(subset != "bot", col("humans")).otherwise(0),
        }
    )


def approximate_roc_auc(
    predictions: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.002,
    anchor: Column | float = 0.0,
) -> DataFrame:
    """Return ``bots``, ``humans`` and ``approx_roc_auc`` per group, with error at most ``tolerance``.

    Scores are aggregated into bins of width 1/10,000 to keep the shuffle small. Only pairs in a bin
    with distinct scores can be misranked. If the error bound exceeds ``tolerance``, an exact second
    pass runs. To make that rare, set ``anchor`` to a common probability, which gets its own bin.
    """
    exact_level = quantize_probability(col(PROBABILITY_COL))
    scaled_offset = (col(PROBABILITY_COL) - anchor) * _NUM_SCORE_BUCKETS
    has_distinct_scores = F.min(exact_level) < F.max(exact_level)
    error_bound = when(
        has_distinct_scores, F.sum("bots") * 0.5 * F.sum("humans")
    ).otherwise(0.0)
    for level in (floor(scaled_offset) + ceil(scaled_offset), exact_level):
        levels = predictions.groupBy(*keys, level.alias("level")).agg(
            F.sum("bots").alias("bots"),
            F.sum("humans").alias("humans"),
            error_bound.alias("doubtful"),
        )
        pair_counts = materialize(_count_concordant_pairs(levels, keys), "auc")
        if pair_counts.filter(_auc_from_pairs("doubtful") > tolerance).isEmpty():
            break
    return pair_counts.select(
        *keys, "bots", "humans", _auc_from_pairs("won").alias("approx_roc_auc")
    )


def threshold_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 at every whole-percent threshold."""
    probability = col(PROBABILITY_COL)
    rounded_pct = quantize_probability(probability, 2)
    max_threshold_met = when(probability >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    binned = predictions.select(
        max_threshold_met.alias("threshold_pct"), "bots", "humans"
    )
    all_thresholds = predictions.sparkSession.range(0, 101, 1, 1).toDF("threshold_pct")
    counts = (
        binned.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(total("bots").alias("bots"), total("humans").alias("humans"))
    )
    # Unpartitioned windows are safe here: there are exactly 101 rows.
    cumulative_window = Window.orderBy(desc("threshold_pct"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        col("threshold_pct").cast("int"),
        F.sum("bots").over(cumulative_window).alias("tp"),
        F.sum("humans").over(cumulative_window).alias("fp"),
        F.sum("bots").over(full_window).alias("bots"),
        F.sum("humans").over(full_window).alias("humans"),
    ).select(
        "threshold_pct",
        "tp",
        "fp",
        (col("bots") - col("tp")).alias("fn"),
        (col("humans") - col("fp")).alias("tn"),
        _accuracy(),
        _f1(),
    )


def calibration_table(
    predictions: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed bot rate per group and ``score_bin``."""
    probability = col(PROBABILITY_COL)
    num_samples = col("bots") + col("humans")
    score_bin = least(floor(probability * bins), lit(bins - 1)).cast("int")
    return predictions.groupBy(*keys, score_bin.alias("score_bin")).agg(
        F.sum(num_samples).alias("num_rows"),
        (F.sum(num_samples * probability) / F.sum(num_samples)).alias(
            "mean_probability"
        ),
        (F.sum("bots") / F.sum(num_samples)).alias("bot_rate"),
    )
