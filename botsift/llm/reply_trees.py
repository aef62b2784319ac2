"""Select the top-scoring root-to-leaf paths of reply trees using pointer-jumping self-joins.

Each message is joined to its ancestors 1, 2, 4, ... steps away to compute its depth and path score.
Leaves are ranked by that score. Applying the same joins in reverse expands each selected leaf into
its path. A depth of d takes 2 log d joins over ids and numbers only. The texts are shuffled once,
at the end, directly to the task that formats them. Everything runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    row_number,
    struct,
    zeroifnull,
)

from botsift.llm.frames import or_empty
from botsift.operators.ordering import Ordering, transform_ordered_groups
from botsift.operators.skew import SplitGroups, salted_join, split_groups
from botsift.session import union_all
from botsift.storage import materialize

_MESSAGE_KEYS = ["tree_id", "message_id"]
_STEP_COLUMNS = ["tree_id", "branch", "path_score", "position", "message_id"]
_MAX_TURN = 2**63 - 1


def _max_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum row for each key, comparing non-key columns from left to right."""
    max_row = F.max(struct(*df.drop(*keys).columns)).alias("greatest")
    return df.groupBy(*keys).agg(max_row).select(*keys, "greatest.*")


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build tables of ``tree_id, message_id, up, depth, total``; level k points 2^k ancestors up.

    ``up`` is null once a message has reached its root, and later levels omit that message.
    """
    base_level = messages.select(
        "tree_id", "message_id", "parent_id", lit(1).cast("long"), "score"
    )
    levels = [base_level.toDF("tree_id", "message_id", "up", "depth", "total")]
    prev_count = None
    # In a tree, every iteration resolves at least one message. No progress means only cycles remain.
    while (count := (unresolved := levels[-1].filter(isnotnull("up"))).count()) not in (
        0,
        prev_count,
    ):
        prev_count = count
        ancestors = (
            _rooted_messages(levels)
            .union(unresolved)
            .toDF("tree_id", "up", "next", "above", "earned")
        )
        next_level = salted_join(
            unresolved, ancestors, ["tree_id", "up"], "left"
        ).select(
            "tree_id",
            "message_id",
            col("next").alias("up"),
            (col("depth") + zeroifnull("above")).alias("depth"),
            (col("total") + zeroifnull("earned")).alias("total"),
        )
        levels.append(materialize(next_level, "ancestors"))
    return levels


def _rooted_messages(levels: list[DataFrame]) -> DataFrame:
    return union_all(level.filter(isnull("up")) for level in levels)


def _expand_ancestors(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add a row for each ancestor of each leaf, using power-of-two jumps (binary lifting)."""
    steps = leaves
    path_cols = leaves.drop("message_id", "position").columns
    for power, level in reversed(list(enumerate(levels[:-1]))):
        jumps = level.filter(isnotnull("up")).select(*_MESSAGE_KEYS, "up")
        current = struct("message_id", "position")
        ancestor_position = col("position") - 2**power
        ancestor = struct(
            col("up").alias("message_id"), ancestor_position.alias("position")
        )
        steps = steps.join(jumps, _MESSAGE_KEYS, "left")
        steps = steps.select(*path_cols, inline(array(current, ancestor))).filter(
            col("position") >= 0
        )
    return steps


def _best_steps(links: DataFrame, branches: int) -> DataFrame:
    """Return the messages on the best paths, given ``tree_id, message_id, score, parent_id``."""
    links = materialize(_max_row_per_key(links, _MESSAGE_KEYS), "links")
    levels = _build_ancestor_levels(links)
    parents = links.select("tree_id", "parent_id").distinct().toDF(*_MESSAGE_KEYS)
    leaves = _rooted_messages(levels).join(parents, _MESSAGE_KEYS, "left_anti")

    mean_score = col("total") / col("depth")
    rank_window = Window.partitionBy("tree_id").orderBy(
        mean_score.desc(), desc("depth"), "message_id"
    )
    top_leaves = leaves.withColumn("branch", row_number().over(rank_window))
    top_leaves = top_leaves.filter(col("branch") <= branches).select(
        *_MESSAGE_KEYS,
        "branch",
        mean_score.alias("path_score"),
        (col("depth") - 1).alias("position"),
    )
    return _expand_ancestors(top_leaves, levels)


def _join_message_contents(steps: DataFrame, trees: SplitGroups) -> DataFrame:
    """Join each step to the rows of its message, leaving the result partitioned by tree.

    A plain join would partition by message, and formatting would then shuffle the texts again. Hot
    trees are first filtered to the messages on a selected path by an evenly distributed semi join.
    """
    contents = trees.ordinary
    if trees.hot is not None:
        steps = materialize(steps, "steps")
        contents = contents.unionByName(
            trees.hot.join(steps, _MESSAGE_KEYS, "left_semi")
        )
    positions = steps.select(
        *_MESSAGE_KEYS, struct("branch", "path_score", "position").alias("place")
    )
    combined = union_all([contents, positions]).repartition("tree_id")
    message_positions = collect_list("place").over(Window.partitionBy(*_MESSAGE_KEYS))
    with_positions = combined.withColumn("visits", message_positions).filter(
        isnull("place")
    )
    return with_positions.select(*contents.columns, inline("visits"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per turn on the top ``branches`` paths of each tree.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are
    ignored. The result has ``tree_id, branch, path_score, position, message_id, role, text``, with
    branches numbered from 1 and positions from 0. A path's score is the mean of its messages'
    scores. Ties go to the longer path, then to the smaller leaf id.

    A message whose parent is null or missing is a root. Null and NaN scores are treated as 0. Rows
    with a null tree or message id, and messages that lead into a cycle, are dropped. Rows that
    share an id are deduplicated, keeping the highest score. Empty input gives empty output.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    df = messages.select(
        *_MESSAGE_KEYS, score.alias("score"), "parent_id", "role", "text"
    )
    df = df.dropna(subset=_MESSAGE_KEYS)
    steps = _best_steps(df.drop("role", "text"), branches)
    trees = split_groups(df, ["tree_id"], text="text")
    if trees.hot is not None:
        trees = replace(trees, hot=_max_row_per_key(trees.hot, _MESSAGE_KEYS))
    return _max_row_per_key(_join_message_contents(steps, trees), _STEP_COLUMNS).select(
        *_STEP_COLUMNS, "role", "text"
    )


def _link_to_previous_turn(turns: DataFrame, ordering: Ordering) -> DataFrame:
    """Return one link per distinct turn number, with the previous turn number as its parent."""
    with_ids = turns.withColumn("own", array(col("message_id").cast("string")))
    parent = get("previous", 0).cast("long").alias("parent_id")
    links = ordering.preceding_items(with_ids, "own", 1, "previous")
    links = links.select(*_MESSAGE_KEYS, lit(0.0).alias("score"), parent)
    return links.filter(~col("parent_id").eqNullSafe(col("message_id")))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Convert linear conversations of ``conv_id, turn, role, text`` to the ``best_paths`` format.

    Rows with the same turn share one tree node but are all retained, ordered by role and then text.
    Null turns sort last, and a null role or text becomes an empty string. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and empty input gives empty output.
    """
    df = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").alias("tree_id"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("message_id"),
        *(or_empty(name).alias(name) for name in ("role", "text")),
    )
    turn_numbers = split_groups(df.select(*_MESSAGE_KEYS), ["tree_id"])
    steps = _best_steps(
        transform_ordered_groups(turn_numbers, ["message_id"], _link_to_previous_turn),
        branches=1,
    )
    messages = _join_message_contents(steps, split_groups(df, ["tree_id"], text="text"))
    path_window = Window.partitionBy("tree_id", "branch").orderBy(
        "position", "role", "text"
    )
    position = row_number().over(path_window).cast("long") - 1
    return messages.withColumn("position", position).select(
        *_STEP_COLUMNS, "role", "text"
    )
