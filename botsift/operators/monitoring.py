"""Monitoring reports for logged and live traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    max_by,
    try_divide,
    when,
    xxhash64,
)

from botsift.functions.numeric import is_flagged, total, utc_day, utc_hour
from botsift.functions.terms import Passage
from botsift.models.classifier import Model
from botsift.operators.metrics import quantize_probability
from botsift.operators.quantiles import approximate_percentiles
from botsift.operators.scoring import score_documents, score_texts, weights_table
from botsift.schemas import INTERCEPT, LOG_ORDER, PROBABILITY_COL

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def _with_day(log: DataFrame) -> DataFrame:
    return log.withColumn("day", utc_day(col("created_at")))


def verdicts(log: DataFrame, model: Model) -> DataFrame:
    """Count the participants flagged as bots in each dialog and identify the most likely bot."""
    speakers = score_documents(log, model, order=LOG_ORDER)
    probability = col(PROBABILITY_COL)
    # Rank by highest probability, breaking ties by lowest 32-bit participant index.
    rank_key = quantize_probability(probability) * 2**32 - col("participant_index")
    return speakers.groupBy("dialog_id").agg(
        F.sum("num_messages").alias("num_messages"),
        count("*").alias("num_participants"),
        count_if(is_flagged(probability)).alias("num_bots"),
        max_by("participant_index", rank_key).alias("suspect_index"),
        max_by(probability, rank_key).alias("suspect_probability"),
    )


def daily_disagreement(log: DataFrame, champion: Model, challenger: Model) -> DataFrame:
    """Compute daily disagreement between two models scoring the same messages."""
    scored = score_texts(
        score_texts(_with_day(log), champion, "champion"), challenger, "challenger"
    )
    champion_score = col("champion")
    challenger_score = col("challenger")
    return scored.groupBy("day").agg(
        count("*").alias("num_messages"),
        count_if(is_flagged(champion_score)).alias("champion_flagged"),
        count_if(is_flagged(challenger_score)).alias("challenger_flagged"),
        count_if(is_flagged(champion_score) != is_flagged(challenger_score)).alias(
            "disagreements"
        ),
        avg(F.abs(champion_score - challenger_score)).alias("mean_gap"),
        F.max(F.abs(champion_score - challenger_score)).alias("max_gap"),
    )


def daily_coverage(log: DataFrame, model: Model) -> DataFrame:
    """Compute daily vocabulary coverage and count messages with no in-vocabulary terms."""
    terms = inline_outer(Passage.of_text().bag(model.ngram_range))
    occurrences = when(col("term") != INTERCEPT, col("term_count"))
    messages = (
        _with_day(log)
        .select("day", "id", terms)
        .join(weights_table(log.sparkSession, model), "term", "left")
        .groupBy("day", "id")
        .agg(
            total(occurrences).alias("num_terms"),
            total(when(col("idf").isNotNull(), occurrences)).alias("known_terms"),
        )
    )
    return messages.groupBy("day").agg(
        count("*").alias("num_messages"),
        count_if(col("known_terms") == 0).alias("blind_messages"),
        F.sum("num_terms").alias("num_terms"),
        F.sum("known_terms").alias("known_terms"),
        try_divide(F.sum("known_terms"), F.sum("num_terms")).alias("coverage"),
    )


def daily_distinct_counts(log: DataFrame) -> DataFrame:
    """Estimate distinct dialogs and texts per day, plus cumulative distinct texts."""
    # Sketches skip empty strings, so hash first to include them in the count.
    daily_sketches = (
        _with_day(log)
        .groupBy("day")
        .agg(
            count("*").alias("num_messages"),
            hll_sketch_agg(xxhash64("dialog_id"), _SKETCH_BITS).alias("dialogs"),
            hll_sketch_agg(xxhash64("text"), _SKETCH_BITS).alias("texts"),
        )
    )
    # An unpartitioned window is safe here: there is one row per calendar day.
    cumulative_sketch = hll_union_agg("texts").over(Window.orderBy("day"))
    return daily_sketches.select(
        "day",
        "num_messages",
        hll_sketch_estimate("dialogs").alias("approx_dialogs"),
        hll_sketch_estimate("texts").alias("approx_texts"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_texts_to_date"),
    )


def daily_score_percentiles(log: DataFrame, model: Model) -> DataFrame:
    """Compute approximate daily percentiles of per-message bot probabilities."""
    percentiles = approximate_percentiles(
        score_texts(_with_day(log), model), ["day"], PROBABILITY_COL
    )
    return percentiles.withColumnsRenamed(
        {"num_rows": "num_messages", "value": "approx_probability"}
    )


def hourly_totals(validated: DataFrame, model: Model) -> DataFrame:
    """Aggregate validated requests by arrival hour into totals that are additive across batches."""
    is_valid = col("reason").isNull()
    probability = when(is_valid, col(PROBABILITY_COL))
    return (
        score_texts(validated.select("received_at", "reason", "text"), model)
        .groupBy(utc_hour(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("num_requests"),
            count_if(~is_valid).alias("num_rejected"),
            count_if(is_flagged(probability)).alias("num_flagged"),
            total(probability).alias("probability_sum"),
        )
    )


def hourly_rates(totals: DataFrame) -> DataFrame:
    """Add the bot rate and mean probability of valid requests to the ``hourly_totals`` output."""
    num_valid = col("num_requests") - col("num_rejected")
    return totals.withColumns(
        {
            "bot_rate": try_divide("num_flagged", num_valid),
            "mean_probability": try_divide("probability_sum", num_valid),
        }
    )
