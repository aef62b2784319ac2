"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits a few centroids per language, and a text is assigned the language of the centroid with
the highest cosine similarity. Short texts score low against every centroid, so the rejection
threshold is relative to the expected similarity for that language and text length.

Texts that share many shingles with others, such as near-duplicates, are flagged as *repeated*.
Regardless of their number, they neither displace non-repeated texts from a language's training
sample nor determine its expected similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from botsift.llm.batches import (
    as_lists,
    flatten_lists,
    lengths_to_offsets,
    run_starts,
    to_numpy,
)
from botsift.llm.frames import (
    MaterializedTable,
    get_parallelism,
    prepare_for_python_workers,
    lookup_join,
    materialize_with_stats,
    unpack_row,
    pack_row,
)
from botsift.storage import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_CHARS_AT_A_TIME = 1 << 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_FEATURE_BITS = 16
# Limit on parameters across all centroids (64 MB). With many languages, fewer features are used.
_MAX_MODEL_PARAMETERS = 1 << 24
_KMEANS_STEPS = 8
# Oversampling margin, so that even small samples reach their target size despite random variation.
_EXTRA_SAMPLES = 50
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_SIZE = 32
# A shingle (passage) is common if it occurs in at least this many examples. A text is repeated if
# at least this fraction of its sketch is common.
_MIN_COMMON_PASSAGE_COUNT = 10
_MIN_REPEATED_FRACTION = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, their language labels, and the IDF weights used to vectorize text.

    ``centroids`` has a row per feature and a column per centroid. ``usual[i]`` holds text lengths
    and the median cosine similarity at each length for the language of centroid ``i``.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    usual: list[tuple[list[float], list[float]]]


def _normalize_text(text: Column) -> Column:
    """Return the lowercased words with one space around each, or null if there are no letters."""
    padded = concat(lit(" "), lower(text), lit(" "))
    normalized = regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
    return when(text.rlike(r"\p{L}"), normalized)


def _count_ngrams(text: str, feature_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full text's hashed n-grams and their sublinear term frequencies, 1 + ln(count)."""
    partial_counts = []
    for start in range(0, len(text), _CHARS_AT_A_TIME):
        chunk = text[start : start + _CHARS_AT_A_TIME + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        ngrams = [code_points * _GOLDEN_RATIO]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append((ngrams[-1][:-1] ^ code_points[shift:]) * _GOLDEN_RATIO)
        hashes = np.concatenate([ngram[:_CHARS_AT_A_TIME] for ngram in ngrams])
        partial_counts.append(
            np.unique(hashes >> np.uint32(32 - feature_bits), return_counts=True)
        )
    features, counts = partial_counts[0]
    if len(partial_counts) > 1:
        totals = sum(
            np.bincount(*part, minlength=1 << feature_bits) for part in partial_counts
        )
        features = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return features.astype(np.int32), 1 + np.log(counts.astype(np.float32))


def _minhash_sketch(text: str) -> np.ndarray:
    """Return a bottom-k MinHash sketch of the full text's 16-character shingles.

    Near-duplicates share most of their hashes.
    """
    min_hashes = np.zeros(0, np.uint64)
    for start in range(0, max(1, len(text) - 15), _CHARS_AT_A_TIME):
        chunk = text[start : start + _CHARS_AT_A_TIME + 15].ljust(16)
        hashes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32) * _GOLDEN_RATIO_64
        for width in (1, 2, 4, 8):
            left = hashes[:-width]
            hashes = (
                (left ^ left >> np.uint64(32)) + hashes[width:]
            ) * _GOLDEN_RATIO_64
        hashes = np.sort(np.concatenate([min_hashes, hashes]))
        min_hashes = hashes[run_starts(hashes)][:_SKETCH_SIZE]
    return min_hashes.astype(np.int64)


def _common_passages(sketches: np.ndarray) -> set[int]:
    shingles, counts = np.unique(np.concatenate(sketches), return_counts=True)
    return set(shingles[counts >= _MIN_COMMON_PASSAGE_COUNT].tolist())


def _is_repeated(sketch: np.ndarray, common_shingles: set[int]) -> bool:
    return len(
        common_shingles.intersection(sketch.tolist())
    ) >= _MIN_REPEATED_FRACTION * len(sketch)


def _vectorize(
    batches: Iterator[pa.RecordBatch], feature_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngram_counts = [
            _count_ngrams(text.as_py(), feature_bits) for text in batch["letters"]
        ]
        sizes = np.array([len(features) for features, _ in ngram_counts])
        vectors = batch.drop_columns("letters")
        for name, arrays in zip(
            ("features", "counts"), zip(*ngram_counts, strict=True), strict=True
        ):
            vectors = vectors.append_column(
                name, as_lists(sizes, np.concatenate(arrays))
            )
        sketches = [_minhash_sketch(text.as_py()) for text in batch["letters"]]
        yield vectors.append_column("sketch", pa.array(sketches, pa.list_(pa.int64())))


def _cluster_language(examples: pa.Table, idf: np.ndarray, clusters: int) -> pa.Table:
    """Run spherical k-means on one language's examples and return one row per centroid."""
    examples = examples.sort_by("draw")
    sizes, features = flatten_lists(examples["features"])
    features, offsets = to_numpy(features), lengths_to_offsets(sizes)[:-1]
    weights = to_numpy(flatten_lists(examples["counts"])[1]) * idf[features]
    weights /= np.repeat(np.sqrt(np.add.reduceat(weights**2, offsets)), sizes)

    sketches = to_numpy(examples["sketch"])
    common_shingles = _common_passages(sketches)
    non_repeated = np.array(
        [not _is_repeated(sketch, common_shingles) for sketch in sketches]
    )
    non_repeated |= not non_repeated.any()

    # Initialize all repeated texts in one cluster, leaving the rest for non-repeated texts.
    nearest = np.where(non_repeated, non_repeated.cumsum() % clusters, 0)
    for _ in range(_KMEANS_STEPS):
        _, assignments, cluster_sizes = np.unique(
            nearest, return_inverse=True, return_counts=True
        )
        cluster_masks = (
            np.repeat(assignments == cluster, sizes)
            for cluster in range(len(cluster_sizes))
        )
        sums = np.float32(
            [
                np.bincount(features[mask], weights[mask], len(idf))
                for mask in cluster_masks
            ]
        )
        dot_products = np.stack(
            [np.add.reduceat(total[features] * weights, offsets) for total in sums], 1
        )
        # Leave-one-out similarity: exclude each example from its own cluster's centroid.
        is_member = assignments[:, None] == np.arange(len(cluster_sizes))
        squared_norms = (sums**2).sum(axis=1) - is_member * (2 * dot_products - 1)
        similarities = (dot_products - is_member) / np.sqrt(
            np.maximum(squared_norms, 1)
        )
        nearest = (dot_products / np.linalg.norm(sums, axis=1)).argmax(axis=1)
        if np.array_equal(nearest, assignments):
            break

    lengths = to_numpy(examples["length"])[non_repeated]
    max_similarities = similarities[non_repeated].max(axis=1).clip(0)
    length_buckets = np.log2(lengths).astype(int)
    bucket_masks = [length_buckets == bucket for bucket in np.unique(length_buckets)]
    language_stats = {
        "lang": examples["lang"][0].as_py(),
        "lengths": [float(np.median(lengths[mask])) for mask in bucket_masks],
        "cosines": [float(np.median(max_similarities[mask])) for mask in bucket_masks],
    }
    cluster_weights = np.bincount(
        assignments[non_repeated], minlength=len(cluster_sizes)
    ).clip(1)
    rows = zip(
        cluster_sizes.tolist(),
        cluster_weights.tolist(),
        map(np.ndarray.tobytes, sums),
        strict=True,
    )
    return pa.Table.from_pylist(
        [
            {**language_stats, "members": size, "votes": weight, "total": total}
            for size, weight, total in rows
        ]
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assemble(clusters: list, idf: np.ndarray) -> LanguageModel:
    """Build the model, dropping mislabelled clusters but always keeping each language's largest.

    A cluster is mislabelled if it is closest to another language's mean vector. Each mean weights
    its clusters by their number of non-repeated members.
    """
    clusters = sorted(clusters, key=lambda cluster: (cluster.lang, -cluster.members))
    labels = np.array([cluster.lang for cluster in clusters], dtype=object)
    _, first_indices, language_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    sums = np.stack([np.frombuffer(cluster.total, np.float32) for cluster in clusters])
    weights = np.float32([[cluster.votes / cluster.members] for cluster in clusters])
    means = _unit(np.add.reduceat(sums * weights, first_indices))
    matches_label = (sums @ means.T).argmax(axis=1) == language_ids
    retained_indices = np.union1d(first_indices, np.flatnonzero(matches_label))
    similarity_curves = [
        (clusters[i].lengths, clusters[i].cosines) for i in retained_indices
    ]
    return LanguageModel(
        list(labels[retained_indices]),
        _unit(sums[retained_indices]).T.copy(),
        idf,
        similarity_curves,
    )


def _count_texts(texts_df: DataFrame) -> MaterializedTable:
    distinct_count = count_distinct(xxhash64("text")).alias("count")
    return materialize_with_stats(
        texts_df.groupBy("lang", "repeated").agg(distinct_count), "language-sizes"
    )


def _sample_examples(
    texts_df: DataFrame, text_counts: MaterializedTable, wanted: int, feature_bits: int
) -> DataFrame:
    """Sample and vectorize ``wanted`` texts per language, alternating non-repeated and repeated."""
    # Pre-filter on the hash to reduce the number of texts shuffled.
    keyed_df = lookup_join(texts_df, text_counts, ["lang", "repeated"])
    keyed_df = keyed_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    candidates_df = keyed_df.filter(
        col("draw") * col("count") <= 1.5 * wanted + _EXTRA_SAMPLES
    )
    sample_window = Window.partitionBy("lang").orderBy("draw", "text")
    repeated_count = count_if("repeated").over(sample_window)
    stratum_rank = when(col("repeated"), repeated_count).otherwise(
        row_number().over(sample_window) - repeated_count
    )
    sample_rank = row_number().over(
        Window.partitionBy("lang").orderBy("turn", "repeated")
    )
    sample_df = (
        candidates_df.distinct()
        .withColumn("turn", stratum_rank)
        .withColumn("place", sample_rank)
        .filter(col("place") <= wanted)
        .repartition(get_parallelism(texts_df.sparkSession))
        .select(
            "lang", "repeated", "draw", _normalize_text(col("text")).alias("letters")
        )
        .withColumn("length", length("letters"))
    )
    schema = (
        "lang string, repeated boolean, draw double, length int, "
        "features array<int>, counts array<float>, sketch array<long>"
    )
    return materialize(
        sample_df.mapInArrow(lambda batches: _vectorize(batches, feature_bits), schema),
        "sample",
    )


def _find_dominant_passages(vectors_df: DataFrame, wanted: int) -> dict[str, list[int]]:
    """Return the common shingles of each full sample whose unflagged texts are mostly repeated."""

    def find_dominant_shingles(examples: pa.Table) -> pa.Table:
        sketches = to_numpy(examples["sketch"])[~to_numpy(examples["repeated"])]
        common_shingles = _common_passages(sketches) if len(sketches) else set()
        repeated_count = sum(
            _is_repeated(sketch, common_shingles) for sketch in sketches
        )
        needs_resampling = len(examples) == wanted and 2 * repeated_count > len(
            sketches
        )
        shingles = pa.array(
            [list(common_shingles) if needs_resampling else None], pa.list_(pa.int64())
        )
        return pa.table({"lang": examples["lang"][:1], "passages": shingles})

    by_language = vectors_df.select("lang", "repeated", "sketch").groupBy("lang")
    shingles_df = by_language.applyInArrow(
        find_dominant_shingles, "lang string, passages array<long>"
    )
    return dict(shingles_df.dropna().collect())


def _mark_repeated(
    texts_df: DataFrame, common_shingles: dict[str, set[int]]
) -> DataFrame:
    broadcast_shingles = texts_df.sparkSession.sparkContext.broadcast(common_shingles)

    @arrow_udf("boolean")
    def is_repeated(languages: pa.Array, normalized_texts: pa.Array) -> pa.Array:
        rows = zip(languages.to_pylist(), normalized_texts, strict=True)
        flags = [
            _is_repeated(_minhash_sketch(text.as_py()), broadcast_shingles.value[lang])
            for lang, text in rows
        ]
        return pa.array(flags, pa.bool_())

    # Mark the UDF nondeterministic so that joining on its result does not evaluate it twice.
    repeated = is_repeated.asNondeterministic()("lang", _normalize_text(col("text")))
    return prepare_for_python_workers(texts_df).withColumn("repeated", repeated)


def fit_languages(
    labelled_df: DataFrame,
    *,
    examples_per_language: int = 2_000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    Each language is fitted on a deterministic sample of ``examples_per_language`` untruncated
    texts, or on all its texts if it has fewer. Rows with a null language or no letters are ignored,
    and exact duplicates count once. A sample dominated by near-duplicates is resampled with half
    of it reserved for other texts. If no rows are usable, the model has no languages.
    """
    is_usable = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    labelled_df = labelled_df.select(
        "lang", "text", lit(False).alias("repeated")
    ).filter(is_usable)
    text_counts = _count_texts(labelled_df)
    max_features = _MAX_MODEL_PARAMETERS // max(
        1, text_counts.count * centroids_per_language
    )
    feature_bits = min(_FEATURE_BITS, max(1, max_features.bit_length() - 1))

    vectors_df, common_shingles = (
        _sample_examples(labelled_df, text_counts, examples_per_language, feature_bits),
        {},
    )
    # Each pass flags about half or more of the remaining unflagged texts of a resampled language.
    while dominant_shingles := _find_dominant_passages(
        vectors_df, examples_per_language
    ):
        common_shingles = {
            lang: {*common_shingles.get(lang, ()), *shingles}
            for lang, shingles in dominant_shingles.items()
        }
        needs_resampling = col("lang").isin(list(dominant_shingles))
        flagged_df = _mark_repeated(
            labelled_df.filter(needs_resampling), common_shingles
        )
        resampled_df = _sample_examples(
            flagged_df, _count_texts(flagged_df), examples_per_language, feature_bits
        )
        vectors_df = vectors_df.filter(~needs_resampling).union(resampled_df)

    features_df = vectors_df.select(explode("features").alias("feature"))
    feature_counts = features_df.groupBy("feature").count().toArrow()
    doc_frequency = np.zeros(1 << feature_bits, np.float32)
    doc_frequency[to_numpy(feature_counts["feature"])] = to_numpy(
        feature_counts["count"]
    )
    # Every example contains the n-gram " ", so the maximum document frequency is the example count.
    idf = np.log((1 + doc_frequency.max()) / (1 + doc_frequency)) + 1
    clusters_df = (
        vectors_df.repartition(max(1, 4 * text_counts.count), "lang")
        .groupBy("lang")
        .applyInArrow(
            lambda examples: _cluster_language(examples, idf, centroids_per_language),
            "lang string, lengths array<double>, cosines array<double>, "
            "members long, votes long, total binary",
        )
    )
    if cluster_rows := clusters_df.collect():
        return _assemble(cluster_rows, idf)
    return LanguageModel([], np.zeros((len(idf), 0), np.float32), idf, [])


def _predict_language(
    normalized_text: str | None, model: LanguageModel, min_closeness: float
) -> tuple[str, float, bool]:
    if normalized_text is None or not model.languages:
        return UNDETERMINED, 0.0, normalized_text is None
    features, weights = _count_ngrams(normalized_text, len(model.idf).bit_length() - 1)
    weights *= model.idf.take(features)
    similarities = (
        weights @ model.centroids.take(features, axis=0) / np.sqrt(weights @ weights)
    )
    nearest = similarities.argmax()
    lengths, median_similarities = model.usual[nearest]
    # For texts shorter than the shortest examples, similarity scales with sqrt(length).
    expected_score = (
        np.interp(len(normalized_text), lengths, median_similarities)
        * min(1, len(normalized_text) / lengths[0]) ** 0.5
    )
    score = min(1.0, float(similarities[nearest]))
    return model.languages[nearest], score, bool(score < min_closeness * expected_score)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, min_closeness: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full ``text``.

    ``score`` is the cosine similarity to the nearest centroid. Ties go to the language that sorts
    first. A text is ``rejected`` if its score is below ``min_closeness`` times the expected score,
    but its nearest language is still reported. Text that is null or has no letters is labelled
    ``und``, scores 0 and is rejected. A model with no languages also predicts ``und``, but does not
    reject text that contains letters.

    Duplicate rows are preserved. Input columns with the same names as the outputs are replaced.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(vars(model))
    fields = [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("rejected", pa.bool_()),
    ]

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        predictions = [
            _predict_language(text.as_py(), local_model, min_closeness)
            for text in texts
        ]
        return pa.array(predictions, pa.struct(fields))

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    prediction = classify.asNondeterministic()(_normalize_text(col("text")))
    predictions_df = prepare_for_python_workers(docs_df).select(
        pack_row(), prediction.alias("answer")
    )
    return unpack_row(
        predictions_df, **{name: col("answer")[name] for name, _ in fields}
    )
