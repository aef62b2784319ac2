"""Format conversations as training text with a loss mask, and parse them back, in Spark SQL."""

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from botsift.functions.parsing import with_value
from botsift.llm.frames import or_empty

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Turn format: ``opening``, the role, ``divider``, the text, ``closing`` and a newline.

    In roles and texts, backslashes and the three markers are escaped as ``\0`` to ``\3``, so
    content cannot inject a turn and the original can always be recovered.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = self._controls[1:]
        if any(marker.rfind("<") != 0 or _ESCAPE in marker for marker in markers):
            raise ValueError("a marker starts with its only '<' and has no backslash")
        if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
            raise ValueError("no marker may start with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.divider, self.closing

    def escape(self, text: Column) -> Column:
        """Replace backslashes and template markers with escape sequences."""
        for code, control in enumerate(self._controls):
            text = replace(text, lit(control), lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore backslashes and template markers. Inverse of ``escape``."""
        for code, control in reversed(list(enumerate(self._controls))):
            text = replace(text, lit(f"{_ESCAPE}{code}"), lit(control))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.divider, 1)
            text = substring_index(
                substring_index(turn, self.divider, -1), self.closing, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.opening}\E"), ""), parse_turn
        )

    def read_trained(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the text covered by the loss spans, concatenated and unescaped."""

        def extract_spans(encoded: Column) -> Column:
            return transform(
                loss_spans,
                lambda span: substring(encoded, span["byte_start"] + 1, span["bytes"]),
            ).cast("array<string>")

        return self.unescape(
            array_join(with_value(formatted.cast("binary"), extract_spans), "")
        )


def format_paths(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each path from ``reply_trees.best_paths`` as one conversation.

    Returns ``tree_id, branch, path_score, formatted, loss_spans``. The spans cover exactly the
    texts of the trained role. They are zero-based, with ``start`` and ``chars`` in code points and
    ``byte_start`` and ``bytes`` in UTF-8 bytes.

    A null role or text is treated as empty. A conversation without the trained role has no spans.
    Nothing is truncated, but each conversation is a single string, which Spark limits to 2 GB.
    """
    path_keys = ["tree_id", "branch", "path_score"]
    role = template.escape(or_empty("role"))
    formatted_turns = turns.select(
        *path_keys,
        "position",
        (col("role") == template.trained_role).alias("trained"),
        concat(lit(template.opening), role, lit(template.divider)).alias("head"),
        template.escape(or_empty("text")).alias("body"),
    ).withColumn("turn", concat("head", "body", lit(f"{template.closing}\n")))

    def get_body_offset(length_func) -> Column:
        turn_end = F.sum(length_func("turn")).over(
            Window.partitionBy(*path_keys).orderBy("position")
        )
        return (turn_end - length_func("turn") + length_func("head")).cast("int")

    span = struct(
        get_body_offset(length).alias("start"),
        length("body").alias("chars"),
        get_body_offset(octet_length).alias("byte_start"),
        octet_length("body").alias("bytes"),
    )
    ordered_turns = sort_array(collect_list(struct("position", "turn")))["turn"]
    spans = sort_array(collect_list(when(col("trained"), col("span"))))
    by_path = formatted_turns.withColumn("span", span).groupBy(*path_keys)
    return by_path.agg(
        array_join(ordered_turns, "").alias("formatted"), spans.alias("loss_spans")
    )
