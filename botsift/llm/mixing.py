"""Sample a corpus to target mixture weights over a hierarchy such as domain, language and source.

Each node's token budget is allocated to its children by weight. A child that cannot fill its
allocation is capped at its capacity, and the shortfall is redistributed to its siblings. It passes
to the parent's siblings only when all the children are exhausted.

Each leaf is treated as a sequence of epochs, each in its own seeded order, and contributes the
prefix of that sequence that fills its budget. The cutoff is found with a histogram, so no leaf is
fully sorted and the texts are only filtered. Everything runs in Spark SQL.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from botsift.llm.frames import (
    MaterializedTable,
    lookup_join,
    materialize_with_stats,
    unpack_row,
    pack_row,
    word_count,
)
from botsift.storage import materialize

ANY = "*"

_SAMPLE_KEY_RANGE = 2**62


@dataclass(frozen=True)
class MixtureConfig:
    """Token budget and sampling weights for a corpus mixture.

    ``weights`` maps a node's path, such as ``("web", "en")``, to its weight among its siblings.
    ``ANY`` is a wildcard. The matching path with the fewest wildcards takes precedence, and
    unmatched nodes have weight 1. The budget is ``total_tokens`` if set, otherwise ``share`` times
    the corpus token count. No leaf is read more than ``max_epochs`` times, even if that leaves the
    budget unmet.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def __post_init__(self):
        values = [
            *self.weights.values(),
            self.total_tokens or 0,
            self.share,
            self.max_epochs,
        ]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, budget and epochs must be finite and not negative"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` values of ``path``."""
        weight = lit(1.0)
        patterns = (pattern for pattern in self.weights if len(pattern) == depth)
        for pattern in sorted(patterns, key=lambda pattern: -pattern.count(ANY)):
            is_match = lit(True)
            for level, value in enumerate(pattern):
                if value != ANY:
                    is_match &= path[level].eqNullSafe(value)
            weight = when(is_match, float(self.weights[pattern])).otherwise(weight)
        return weight


def _allocate_budget(nodes_df: DataFrame) -> DataFrame:
    """Split each ``parent_budget`` by weight, capping each node at its capacity (water-filling).

    Siblings are ordered by capacity per unit of weight, and each is tried as the first unsaturated
    node. The highest resulting allocation per unit of weight is the one that uses the full budget.
    """
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    descending_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    preceding_capacity = F.sum("capacity").over(ascending_window) - col("capacity")
    tokens_per_weight = (col("parent_budget") - preceding_capacity) / F.sum(
        "weight"
    ).over(descending_window)
    allocation = least("capacity", F.max("level").over(sibling_window) * col("weight"))
    # Round the running total so that the integer budgets still sum to the parent's budget.
    running_total = F.round(F.sum("amount").over(ascending_window)).cast("long")
    budget = least(
        "capacity", col("reached") - lag("reached", 1, 0).over(ascending_window)
    )
    nodes_df = nodes_df.withColumn("level", tokens_per_weight).withColumn(
        "amount", allocation
    )
    return nodes_df.withColumn("reached", running_total).select(
        "path", budget.alias("budget")
    )


def leaf_budgets(leaves_df: DataFrame, depth: int, config: MixtureConfig) -> DataFrame:
    """Add a ``budget`` to each leaf, given its ``tokens`` and its ``path`` of ``depth`` values."""
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.share * (leaves_df.agg(F.sum("tokens")).first()[0] or 0)
        )
    path, levels = col("path"), range(1, depth + 1)
    eligible_df = leaves_df.withColumn(
        "capacity", floor(col("tokens") * config.max_epochs)
    )
    eligible_df = eligible_df.filter(
        array_min(array(*(config.weight(path, d) for d in levels))) > 0
    )

    budgets_df = None
    for level in levels:
        nodes_df = eligible_df.groupBy(F.slice(path, 1, level).alias("path"))
        nodes_df = nodes_df.agg(F.sum("capacity").alias("capacity")).withColumns(
            {
                "parent": F.slice(path, 1, level - 1),
                "weight": config.weight(path, level),
            }
        )
        if budgets_df is None:
            budgets_df = _allocate_budget(
                nodes_df.withColumn("parent_budget", lit(total_budget))
            )
        else:
            budgets_df = _allocate_budget(
                nodes_df.join(budgets_df.toDF("parent", "parent_budget"), "parent")
            )
    return leaves_df.join(budgets_df, "path", "left").fillna(0, "budget")


def _with_sample_key(
    df: DataFrame, sampling_plan: MaterializedTable, seed: int
) -> DataFrame:
    """Join each leaf's sampling plan and add ``draw``, the sample key for the last, partial epoch."""
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "epochs", "doc_id"), 2)
    return lookup_join(df, sampling_plan, ["path"], skewed=True).withColumn(
        "draw", sample_key
    )


def _sampling_cutoffs(keyed_df: DataFrame) -> DataFrame:
    """For each leaf, find the sample key below which its rows fill the budget ``remainder``."""
    bin_width = (_SAMPLE_KEY_RANGE / ceil(sqrt("docs"))).cast("long")
    keyed_df = keyed_df.withColumn("bin", col("draw") - col("draw") % bin_width)
    token_sum = F.sum("tokens").alias("tokens")
    leaf_window = Window.partitionBy("path")

    bins_df = keyed_df.groupBy("path", "remainder", "bin").agg(token_sum)
    remaining_tokens = (
        col("remainder")
        - F.sum("tokens").over(leaf_window.orderBy("bin"))
        + col("tokens")
    )
    cutoff_bins = bins_df.withColumn("left", remaining_tokens).filter(
        col("left").between(1, col("tokens"))
    )
    cutoff_bins = materialize_with_stats(
        cutoff_bins.select("path", "bin", "left"), "last-bins"
    )

    candidates_df = (
        lookup_join(keyed_df, cutoff_bins, ["path", "bin"])
        .groupBy("path", "left", "draw")
        .agg(token_sum)
    )
    midpoint = F.sum("tokens").over(leaf_window.orderBy("draw")) - col("tokens") / 2
    candidates_df = candidates_df.withColumn(
        "beyond", when(midpoint > col("left"), col("draw"))
    )
    return candidates_df.groupBy("path").agg(
        coalesce(F.min("beyond"), F.max("draw") + 1).alias("cutoff")
    )


def sample_mixture(
    docs_df: DataFrame,
    levels: Sequence[Column | str],
    config: MixtureConfig,
    token_count: Column | None = None,
) -> DataFrame:
    """Return the sampled rows with ``n_tokens``, once per zero-based ``epoch`` they appear in.

    ``levels`` define each row's path from root to leaf, and ``doc_id`` determines its position in
    each epoch. ``token_count`` defaults to the word count of ``text``. The row at the cutoff is
    included in full if at least half of it fits, so each leaf meets its budget to within half a
    document.

    Null is treated as a regular path value. Null or empty text has zero tokens and is sampled like
    any other row, but a leaf with no tokens produces no rows. Rows in a leaf that share an id,
    including duplicate rows and null ids, are included or excluded together. Empty input produces
    empty output. Input columns with the same names as the outputs are replaced.
    """
    if not levels:
        raise ValueError("the tree needs at least one level")
    token_count = (
        word_count("text")
        if token_count is None
        else greatest(token_count.cast("long"), lit(0))
    )
    level_columns = (
        col(level) if isinstance(level, str) else level for level in levels
    )
    path = array(*(column.cast("string") for column in level_columns))
    keyed_df = docs_df.select(
        pack_row(), "doc_id", path.alias("path"), token_count.alias("tokens")
    )

    token_counts_df = materialize(keyed_df.drop("row"), "token-counts")
    leaves_df = token_counts_df.groupBy("path").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("docs")
    )
    budgets_df = leaf_budgets(
        materialize(leaves_df, "leaves"), len(levels), config
    ).filter("budget > 0")
    epoch_exprs = "budget div tokens AS epochs", "budget % tokens AS remainder"
    sampling_plan = materialize_with_stats(
        budgets_df.selectExpr("path", "docs", *epoch_exprs), "budgets"
    )
    cutoffs_df = _sampling_cutoffs(
        _with_sample_key(token_counts_df, sampling_plan, config.seed)
    )
    sampling_plan = materialize_with_stats(
        sampling_plan.rows.join(cutoffs_df, "path", "left").fillna(0, "cutoff"),
        "prefixes",
    )

    epoch_count = col("epochs") + (col("draw") < col("cutoff")).cast("int")
    sampled_df = _with_sample_key(keyed_df, sampling_plan, config.seed).filter(
        epoch_count > 0
    )
    sampled_df = sampled_df.withColumn(
        "epoch", explode(sequence(lit(0), epoch_count.cast("int") - 1))
    )
    return unpack_row(sampled_df, n_tokens=col("tokens"), epoch=col("epoch"))
