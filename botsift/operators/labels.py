"""Parse labels and filter them by annotator consensus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    col,
    concat_ws,
    create_map,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    split,
    when,
)

from botsift.functions.numeric import at_least
from botsift.functions.parsing import as_integer, as_number
from botsift.operators.skew import salted_join
from botsift.schemas import SPEAKER_KEYS
from botsift.settings import Consensus

# Column aliases that label files use for vote count and majority share, in order of precedence.
VOTE_COLUMNS = ("num_estimates", "n_votes", "votes_count")
AGREEMENT_COLUMNS = ("consent", "agreement", "consensus", "majority_share")

# For labels loaded from several files, this column lists the aliases in each row's source file.
LABEL_COLUMNS = "label_columns"


def _first_present_field(names: Sequence[str], default: object) -> Column:
    fields = col("fields")
    value = lit(str(default))
    for name in reversed(names):
        value = when(map_contains_key(fields, name), fields[name]).otherwise(value)
    return value


def labels_from_records(
    records: DataFrame, consensus: Consensus = Consensus()
) -> DataFrame:
    """Parse each record's ``fields`` map of source file columns into typed label columns.

    Uses the first recognized vote and agreement columns in the file, even if the value is empty.
    Labels without an agreement column are treated as unanimous.
    """
    fields = col("fields")
    default_votes = (
        max(consensus.min_votes, 1) if consensus.missing_votes == "pass" else 1
    )
    return records.withColumns(
        {
            "dialog_id": fields["dialog_id"],
            "participant_index": as_integer(fields["participant_index"]),
            "is_bot": as_integer(fields["is_bot"]),
            "n_votes": as_integer(_first_present_field(VOTE_COLUMNS, default_votes)),
            "agreement": as_number(_first_present_field(AGREEMENT_COLUMNS, 1.0)),
        }
    ).drop("fields")


def label_columns(fields: Column) -> Column:
    """Build the ``LABEL_COLUMNS`` value for a label record."""
    known_cols = lit([*VOTE_COLUMNS, *AGREEMENT_COLUMNS])
    return array_join(array_intersect(known_cols, map_keys(fields)), ",")


def labels_from_table(
    table: DataFrame,
    consensus: Consensus = Consensus(),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Normalize a label table's vote and agreement columns to the standard schema.

    If the table has ``LABEL_COLUMNS``, each row is parsed using only its source file's columns.
    ``passthrough_cols`` are preserved unchanged.
    """
    base_cols = (*SPEAKER_KEYS, "is_bot")
    names = [
        name
        for name in (*base_cols, *VOTE_COLUMNS, *AGREEMENT_COLUMNS)
        if name in table.columns
    ]
    map_args = (arg for name in names for arg in (lit(name), col(name).cast("string")))
    fields = create_map(*map_args).cast("map<string,string>")
    if LABEL_COLUMNS in table.columns:
        source_cols = split(concat_ws(",", lit(list(base_cols)), LABEL_COLUMNS), ",")
        fields = map_filter(fields, lambda name, _: array_contains(source_cols, name))
    return labels_from_records(
        table.select(*passthrough_cols, fields.alias("fields")), consensus
    )


def has_consensus(consensus: Consensus) -> Column:
    """Check whether a label meets the vote and agreement thresholds. Null and NaN never pass."""
    has_enough_votes = col("n_votes") >= consensus.min_votes
    return has_enough_votes & at_least(col("agreement"), consensus.min_agreement)


def usable_labels(labels: DataFrame, consensus: Consensus = Consensus()) -> DataFrame:
    """Filter to labels usable for training: those with a 0/1 class and sufficient consensus."""
    return labels.filter(col("is_bot").isin(0, 1) & has_consensus(consensus))


def class_indicators() -> dict[str, Column]:
    """One-hot encode ``is_bot`` as summable ``bots`` and ``humans`` columns."""
    return {
        "bots": (col("is_bot") == 1).cast("bigint"),
        "humans": (col("is_bot") == 0).cast("bigint"),
    }


def class_counts(labels: DataFrame, keys: Sequence[str] = SPEAKER_KEYS) -> DataFrame:
    """Count the bot and human labels for each speaker.

    Joining these counts instead of the raw labels avoids fan-out from duplicate labels.
    """
    counts = [
        F.sum(indicator).alias(name) for name, indicator in class_indicators().items()
    ]
    return labels.filter(col("is_bot").isin(0, 1)).groupBy(*keys).agg(*counts)


def of_speakers(
    labels: DataFrame, messages: DataFrame, keys: Sequence[str] = SPEAKER_KEYS
) -> DataFrame:
    """Filter labels to participants with at least one message."""
    return salted_join(labels, messages.select(*keys).distinct(), keys, "left_semi")
