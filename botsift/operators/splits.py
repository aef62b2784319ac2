"""Train/validation splits, cross-validation folds and class weights for labelled examples."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sign,
    struct,
    try_divide,
    when,
    xxhash64,
)

from botsift.operators.ordering import (
    Ordering,
    transform_ordered_groups,
    number_rows_in_groups,
)
from botsift.operators.skew import split_groups
from botsift.schemas import SPEAKER_KEYS
from botsift.settings import SEED

# Target holdout size, clamped between these minimum and maximum fractions of the data.
HOLDOUT_ROWS = 100
HOLDOUT_SHARES = (0.1, 0.3)


def holdout_columns(num_rows: Column) -> dict[str, Column]:
    """Return ``val_fraction``, ``val_rows`` and ``train_rows`` for a dataset of the given size."""
    min_fraction, max_fraction = HOLDOUT_SHARES
    target_fraction = HOLDOUT_ROWS / greatest(num_rows, lit(HOLDOUT_ROWS))
    fraction = greatest(least(target_fraction, lit(max_fraction)), lit(min_fraction))
    val_rows = ceil(fraction * num_rows)
    return {
        "val_fraction": fraction,
        "val_rows": val_rows,
        "train_rows": num_rows - val_rows,
    }


def subset_sizes(examples: DataFrame, subsets: Sequence[Column]) -> DataFrame:
    """Compute class and holdout sizes for each subset, indexed by ``place``, in a single pass."""
    counts = [
        struct(
            count_if(in_subset).alias("num_rows"),
            count_if(in_subset & (col("is_bot") == 1)).alias("num_bots"),
        )
        for in_subset in subsets
    ]
    sizes = examples.agg(array(*counts).alias("sizes"))
    exploded = sizes.select(posexplode("sizes").alias("place", "size")).select(
        "place", "size.*"
    )
    return exploded.withColumns(holdout_columns(col("num_rows")))


def split_plan(examples: DataFrame) -> DataFrame:
    """Return one row with the holdout size and whether the split can be stratified."""
    sizes = subset_sizes(examples, [lit(True)])
    num_classes = sign("num_bots") + sign(col("num_rows") - col("num_bots"))
    return sizes.select(
        "num_rows",
        num_classes.cast("bigint").alias("num_classes"),
        "val_fraction",
        "val_rows",
        "train_rows",
        (num_classes > 1).alias("stratified"),
    )


def _class_holdout_size(size) -> Column:
    # With two classes, the largest remainder method reduces to rounding to the nearest integer.
    val_bots = (2 * size.val_rows * size.num_bots + size.num_rows) // max(
        2 * size.num_rows, 1
    )
    return when(col("is_bot") == 1, val_bots).otherwise(size.val_rows - val_bots)


def stratified_splits(
    examples: DataFrame,
    subsets: Mapping[str, Column] | None = None,
    keys: Sequence[str] = SPEAKER_KEYS,
    seed: int = SEED,
) -> DataFrame:
    """Add a column per subset that is 'train' or 'val' for its rows, and null for all other rows.

    Defaults to a single ``split`` column over all rows. Holdouts have exact sizes and class
    proportions. Rows are sampled in content hash order, so the split is deterministic regardless of
    file layout or task retries. ``examples`` is scanned multiple times.
    """
    subsets = subsets or {"split": lit(True)}
    *sizes, totals = sorted(
        subset_sizes(examples, [*subsets.values(), lit(True)]).collect()
    )
    key_cols = [*keys, "is_bot"]
    other_cols = [column for column in examples.columns if column not in key_cols]
    key_groups = split_groups(examples, key_cols, num_rows=totals.num_rows)
    numbered = number_rows_in_groups(key_groups, other_cols or key_cols, "_copy")
    hashed = numbered.withColumn("_draw", xxhash64(lit(seed), *key_cols, "_copy"))

    def rank_within_subsets(df: DataFrame, ordering: Ordering) -> DataFrame:
        indicators = {
            name: when(in_subset, 1).otherwise(0) for name, in_subset in subsets.items()
        }
        return ordering.running_sums(df, indicators)

    class_groups = split_groups(hashed, ["is_bot"], num_rows=totals.num_rows)
    ranked = transform_ordered_groups(
        class_groups, ["_draw", *keys, "_copy"], rank_within_subsets
    )
    split_cols = {
        name: when(
            in_subset,
            when(col(name) <= _class_holdout_size(size), "val").otherwise("train"),
        )
        for (name, in_subset), size in zip(subsets.items(), sizes, strict=True)
    }
    return ranked.withColumns(split_cols).drop("_copy", "_draw")


def assign_fold(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Return a zero-based fold index by hashing the keys, so rows with equal keys share a fold."""
    return pmod(xxhash64(lit(seed), *keys), lit(num_folds)).cast("int")


@dataclass(frozen=True)
class ClassSizes:
    """Row counts per class in a training set."""

    bots: int
    humans: int

    @property
    def rows(self) -> int:
        """The total row count."""
        return self.bots + self.humans

    def balanced_weight(self) -> Column:
        """Return sample weights that give each class the same total and sum to the row count."""
        num_classes = (self.bots > 0) + (self.humans > 0)
        class_size = when(col("is_bot") == 1, float(self.bots)).otherwise(
            float(self.humans)
        )
        return try_divide(lit(self.rows), num_classes * class_size)


def class_sizes(examples: DataFrame, subsets: Sequence[Column]) -> list[ClassSizes]:
    """Return the class sizes for each subset of the examples."""
    sizes = sorted(subset_sizes(examples, subsets).collect())
    return [ClassSizes(size.num_bots, size.num_rows - size.num_bots) for size in sizes]


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the bot and human classes."""
    (sizes,) = class_sizes(examples, [lit(True)])
    return examples.withColumn("weight", sizes.balanced_weight())
