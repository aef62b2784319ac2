"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so the metric is containment:
the fraction of the item's shingles found in the document. Only items are sketched, using their
min-hashes, and a document probes those sketches with all of its hashes up to an upper bound.

Items are partitioned by size, in powers of two. A partition's sketches are longer than the number
of shingles its largest item may be missing, so a contained item always matches. Each partition also
sets a minimum document size and a maximum hash value for pruning. Candidates are then verified
against the actual shingles. Everything runs in Spark SQL.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from botsift.functions.parsing import with_value
from botsift.llm.frames import (
    lookup_join,
    or_empty,
    repartition_small_input,
    materialize_with_stats,
)
from botsift.llm.sieve import bloom_filter_join
from botsift.storage import materialize

# Min-hashes beyond those an item may be missing. Requiring this many hits reduces false positives.
_SPARE_HASHES = 2


def _split_words(text_col: str) -> Column:
    return regexp_extract_all(lower(or_empty(text_col)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _word_ngrams(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each n-gram of ``width`` words."""
    first_words = F.slice(words, 1, greatest(size(words) - width + 1, lit(0)))
    return transform(
        first_words,
        lambda _, i: combine(*(words[i + offset] for offset in range(width))),
    )


def _item_shingles(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return distinct (item, shingle) rows with the item's ``size`` and ``needed`` match count."""
    words = col("words")
    ngrams = when(size(words) < width, array(words)).otherwise(
        _word_ngrams(words, width, array)
    )
    shingle_sets = (
        items.select("item", "words")
        .distinct()
        .withColumn("set", array_distinct(ngrams))
    )
    shingles = shingle_sets.select(
        "item", size("set").alias("size"), explode("set").alias("words")
    )
    return shingles.select(
        "item",
        "size",
        ceil(col("size") * lit(threshold).cast("decimal(10, 9)")).alias("needed"),
        size(words).alias("width"),
        ceil(log2("size")).alias("octave"),
        _join_words(words).alias("shingle"),
        # Hashing an array equals hashing its elements in order, as is done for document n-grams.
        xxhash64(words).alias("hash"),
    )


def _minhash_sketches(shingles: DataFrame) -> DataFrame:
    """Build each item's MinHash sketch, with the minimum ``hits`` that containment guarantees.

    Rare shingles are ranked first so that a common prefix does not match every item.
    """
    max_missing = col("size") - col("needed")
    sketch_length = (F.max(max_missing) + _SPARE_HASHES).alias("length")
    # Small enough to broadcast: one row per width and power-of-two size bucket.
    sketch_lengths = broadcast(shingles.groupBy("width", "octave").agg(sketch_length))
    hash_counts = shingles.groupBy("hash").agg(count("*").alias("sharing"))
    rank = row_number().over(Window.partitionBy("item").orderBy("sharing", "hash"))
    return (
        lookup_join(
            shingles,
            materialize_with_stats(hash_counts, "sharing"),
            ["hash"],
            skewed=True,
        )
        .withColumn("place", rank)
        .join(sketch_lengths, ["width", "octave"])
        .filter(col("place") <= col("length"))
        .withColumn("hits", least("length", "size") - max_missing)
        .select("hash", "item", "hits", "width", "octave", "needed")
    )


def _probe_hashes(words: Column, width: int, partitions: Sequence[Row]) -> Column:
    """Return a document's hashes up to the maximum hash of partitions it is long enough to match."""
    num_shingles = size(words) - width + 1
    upper_bounds = (
        when(num_shingles >= p.needed, p.ceiling)
        for p in partitions
        if p.width == width
    )
    return with_value(
        array_max(array(*upper_bounds)),
        lambda max_hash: F.filter(
            _word_ngrams(words, width, xxhash64), lambda value: value <= max_hash
        ),
    )


def _explode_by_width(
    docs: DataFrame, widths: Sequence[int], extract: Callable, output_col: str
) -> DataFrame:
    """Apply ``extract`` to each document's words at every width and explode the results."""
    values = with_value(
        _split_words("text"), lambda words: concat(*(extract(words, n) for n in widths))
    )
    return docs.select("doc_id", explode(values).alias(output_col))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_item_words: int = 3,
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for every leak.

    A document (``doc_id, text``) leaks an item (``item_id, text``) if it contains at least
    ``threshold`` of the item's distinct shingles anywhere in its text. The result is exact. Words
    are runs of letters and digits, so matching ignores case, punctuation and spacing.

    An item shorter than a shingle must match in full. Items with fewer than ``min_item_words``
    words, including null or empty ones, are too short to indicate contamination and are skipped.
    Documents with a null text or ID never match, while a null ``item_id`` is reported as null.
    Items with identical words are each reported, duplicate rows count once, and rows that share a
    ``doc_id`` form one document. Other columns are ignored. If either table is empty, so is the
    result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must lie in (0, 1]")
    docs = docs.select("doc_id", "text").filter(isnotnull("doc_id"))
    items = benchmark.select("item_id", _split_words("text").alias("words"))
    items = items.filter(size("words") >= max(1, min_item_words))
    items = items.withColumn("item", xxhash64("words"))
    shingles = materialize(
        _item_shingles(items, shingle_words, threshold), "item-shingles"
    )
    sketches = materialize_with_stats(_minhash_sketches(shingles), "item-sketches")
    bounds = F.min("needed").alias("needed"), F.max("hash").alias("ceiling")
    partitions = sketches.rows.groupBy("width", "octave").agg(*bounds).collect()
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]

    probes = _explode_by_width(
        repartition_small_input(docs),
        widths,
        lambda words, n: _probe_hashes(words, n, partitions),
        "hash",
    )
    matches = bloom_filter_join(probes, sketches, ["hash"], skewed=True).groupBy(
        "doc_id", "item", "hits"
    )
    matches = matches.agg(count_distinct("hash").alias("found")).filter(
        col("found") >= col("hits")
    )
    candidates = materialize_with_stats(matches.select("doc_id", "item"), "candidates")

    candidate_docs = bloom_filter_join(docs, candidates, ["doc_id"], "left_semi")
    doc_shingles = _explode_by_width(
        candidate_docs,
        widths,
        lambda words, n: _word_ngrams(words, n, _join_words),
        "shingle",
    )
    item_shingles = shingles.join(candidates.rows.select("item").distinct(), "item")
    item_shingles = materialize_with_stats(
        item_shingles.select("item", "shingle", "size", "needed"), "sought"
    )
    doc_shingles = bloom_filter_join(
        doc_shingles, item_shingles, ["shingle"], "left_semi", skewed=True
    ).distinct()
    pair_shingles = lookup_join(candidates.rows, item_shingles, ["item"], skewed=True)
    shared = pair_shingles.join(doc_shingles, ["doc_id", "shingle"]).groupBy(
        "doc_id", "item", "size", "needed"
    )
    leaks = materialize(shared.count().filter(col("count") >= col("needed")), "leaks")

    item_ids = materialize_with_stats(
        items.select("item", "item_id").distinct(), "item-names"
    )
    return lookup_join(leaks, item_ids, ["item"], skewed=True).select(
        "doc_id",
        "item_id",
        col("count").alias("shared_shingles"),
        col("size").cast("long").alias("item_shingles"),
        (col("count") / col("size")).alias("containment"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    contaminated_ids = materialize_with_stats(
        find_leaks(docs, benchmark, **kwargs).select("doc_id").distinct(), "leaking"
    )
    return bloom_filter_join(docs, contaminated_ids, ["doc_id"], "left_anti").to(
        docs.schema
    )
