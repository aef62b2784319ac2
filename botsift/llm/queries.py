"""Queries that run each corpus operator on the tables of a data directory with default settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from botsift.llm import (
    chat_template,
    decontamination,
    language,
    main_text,
    mixing,
    near_duplicates,
    reply_trees,
    sharding,
    token_counts,
    top_k,
    url_filter,
)
from botsift.llm.frames import or_empty
from botsift.sources.tables import table_path

NUM_SHARDS = 40
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    url_filter.Rule(url_filter.BLOCK, "net", "/"),
    url_filter.Rule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.Rule(url_filter.ALLOW, "org", "/fr/"),
)

# The default mixture. Unlisted sources map to the web domain, and unlisted nodes have weight 1.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
MIXTURE_WEIGHTS = {
    ("web",): 5,
    ("books",): 2,
    ("news",): 3,
    (mixing.ANY, "en"): 3,
    ("web", mixing.ANY, "src0"): 4,
}


def read(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data, table_name))


def mixture_levels() -> list[Column]:
    """Return column expressions for a document's domain, language and source."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return [
        coalesce(*domain_cases, lit("web")).alias("domain"),
        col("lang"),
        col("source"),
    ]


def nearest_embeddings(
    spark: SparkSession, data: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbors of each vector whose id is a multiple of ``query_stride``.

    Self-matches are excluded. Components are rounded down to multiples of 1/256, so scores are
    integers and ties are exact.
    """
    weights = top_k.quantize(col("embedding"), 256).alias("weights")
    vectors = read(spark, data, "embeddings").select(col("vec_id").alias("id"), weights)
    queries = vectors.filter(col("id") % query_stride == 0)
    return top_k.search(queries, vectors, k).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = main_text.extract_main_text(read(spark, data, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def shard_manifest(
    spark: SparkSession, data: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard assignment, with a checksum for verifying its text.

    ``law`` is the balancing criterion, here ``bytes``. Bin packing does not guarantee where a row
    would go if a shard were added, so ``grown_shard`` is null.
    """
    docs = read(spark, data, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, num_shards).select(
        "doc_id",
        "size",
        crc32(or_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentence_token_counts(
    spark: SparkSession, data: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens in each document and in each of its sentences.

    ``tokenizer`` defaults to the byte-level BPE vocabulary in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read(spark, data, "documents")
    counts = token_counts.count_tokens(
        docs, token_counts.split_sentences("text"), tokenizer
    )
    return counts.select("doc_id", "n_tokens", "sections")


def near_duplicate_documents(spark: SparkSession, data: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over word bigrams."""
    config = near_duplicates.SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_duplicates.near_duplicate_groups(read(spark, data, "documents"), config)


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Classify each page by the default URL rules, falling back to templates of likely spam."""
    is_spam = url_filter.looks_like_spam("url", "html")
    classified = url_filter.classify_urls(
        read(spark, data, "pages"), is_spam, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as chats, parse them back and hash the result.

    The digests verify that every turn round-trips and the loss mask covers only assistant text.
    """
    template = chat_template.ChatTemplate()
    paths = reply_trees.conversation_paths(turns)
    parsed = chat_template.format_paths(paths, template).select(
        col("tree_id").alias("conv_id"),
        template.read_turns(col("formatted")).alias("turns"),
        template.read_trained(col("formatted"), col("loss_spans")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, data, "documents").withColumn("held_out", held_out)
    model = language.fit_languages(docs.filter(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def training_mixture(spark: SparkSession, data: str) -> DataFrame:
    """Resample the corpus to the default weights at its original size, using at most two epochs."""
    config = mixing.MixtureConfig(MIXTURE_WEIGHTS, share=1.0, max_epochs=2)
    sampled = mixing.sample_mixture(
        read(spark, data, "documents"), mixture_levels(), config
    )
    return sampled.select("doc_id", *mixture_levels(), "epoch", "n_tokens")


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """For each benchmark item, find documents containing at least 80% of its five-word shingles."""
    docs = read(spark, data, "documents")
    return decontamination.find_leaks(docs, read(spark, data, "benchmark"))
