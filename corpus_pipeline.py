"""Pipeline that turns raw documents into training shards.

Each stage takes a session, the previous stage's output and the data directory. Every stage but the
last only filters rows, preserving any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from botsift.llm import decontamination, language, mixing, near_duplicates, sharding
from botsift.llm.frames import unpack_row, pack_row
from botsift.llm.queries import MIXTURE_WEIGHTS, NUM_SHARDS, mixture_levels, read
from botsift.storage import materialize

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
RECIPE = mixing.MixtureConfig(MIXTURE_WEIGHTS, share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not match any language in the corpus."""
    model = language.fit_languages(docs)
    predictions = language.identify_languages(docs.select(pack_row(), "text"), model)
    return unpack_row(predictions.filter(~col("rejected")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's five-word shingles."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, matching the target weights as closely as the sources allow."""
    packed_df = docs.select(pack_row(), "doc_id", "text", "lang", "source")
    return unpack_row(mixing.sample_mixture(packed_df, mixture_levels(), RECIPE))


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to evenly sized shards, adding ``size``, ``shard`` and ``slot`` columns."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
