"""Tests for reply trees and the chat template, using synthetic turns."""

import hashlib
import math
import random

import pytest
from pyspark.sql.functions import col, lit

from botsift.llm.chat_template import ChatTemplate, format_paths
from botsift.llm.queries import conversation_digests
from botsift.llm.reply_trees import best_paths, conversation_paths
from botsift.session import create_local_dataframe
from tests.support import assert_same_rows

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_conversations(messages, max_branches):
    rows = []
    for tree_id in {message[0] for message in messages}:
        nodes = {message[1]: message for message in messages if message[0] == tree_id}
        paths = []
        for leaf in nodes.keys() - {message[2] for message in nodes.values()}:
            path = [leaf]
            while nodes[path[0]][2] in nodes:
                path.insert(0, nodes[path[0]][2])
            paths.append(
                (
                    -sum(nodes[node_id][5] for node_id in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for branch, (neg_score, _, _, path) in enumerate(
            sorted(paths)[:max_branches], 1
        ):
            rows += [
                (tree_id, branch, -neg_score, pos, i, *nodes[i][3:5])
                for pos, i in enumerate(path)
            ]
    return rows


def test_best_paths_match_brute_force(spark, any_group_size):
    rng = random.Random(5)
    messages = [
        (
            tree_id,
            i,
            rng.randint(max(-1, i - lookback), i - 1),
            "user",
            f"{tree_id}{i}",
            rng.randint(0, 2),
        )
        for tree_id, lookback in enumerate((1, 2, 4, 40))
        for i in range(13 + 8 * tree_id)
    ]
    paths_df = best_paths(
        create_local_dataframe(spark, messages, MESSAGES_SCHEMA), branches=3
    )
    assert_same_rows(paths_df, brute_force_conversations(messages, 3))


def test_handles_cycles_nulls_duplicates_and_column_name_collisions(
    spark, any_group_size
):
    messages = [
        (1, 1, None, "user", "question", None),
        (1, 2, 1, "assistant", "worse", math.nan),
        (1, 3, 1, "assistant", "better", 4.0),
        (1, 3, 1, "assistant", "better", 4.0),
        (1, None, 3, "user", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "into the cycle", 1.0),
        (3, 1, 1, "user", "its own parent", 1.0),
        (4, 1, None, None, None, 1.0),
    ]
    messages_df = create_local_dataframe(spark, messages, MESSAGES_SCHEMA).withColumns(
        {"up": lit(1), "branch": lit(7)}
    )
    chat = "<turn>user<text>question</turn>\n<turn>assistant<text>better</turn>\n"
    span = (chat.index("better"), 6) * 2
    assert sorted(format_paths(best_paths(messages_df)).collect()) == [
        (1, 1, 2.0, chat, [span]),
        (4, 1, 1.0, "<turn><text></turn>\n", []),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|say|>", "<|end|>")]
)
def test_template_prevents_marker_injection_and_round_trips(spark, template):
    rng = random.Random(6)
    markers = [template.opening, template.divider, template.closing]
    fragments = [*markers, *(marker[:-1] for marker in markers), *"\\\\0123<>\né😀"]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(80)
    ]
    turns = [
        (i, 1, 0.0, pos, *turn)
        for i, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    schema = "tree_id long, branch int, path_score double, position long, role string, text string"
    text = col("formatted")
    spans = col("loss_spans")
    formatted_df = format_paths(
        create_local_dataframe(spark, turns, schema).repartition(3), template
    ).withColumns(
        {
            "turns": template.read_turns(text),
            "trained": template.read_trained(text, spans),
        }
    )
    for row in formatted_df.collect():
        chat = chats[row.tree_id]
        assert row.turns == chat
        assert row.trained == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert [row.formatted.count(marker) for marker in markers] == [4, 4, 4]
        for char_start, n_chars, byte_start, n_bytes in row.loss_spans:
            span_bytes = row.formatted.encode()[byte_start : byte_start + n_bytes]
            assert (
                row.formatted[char_start : char_start + n_chars].encode() == span_bytes
            )


def test_rejects_ambiguous_markers():
    for markers in (
        ("###", "<b>", "<c>"),
        ("<a", "<ab", "<c>"),
        ("<a>", "<b\\>", "<c>"),
    ):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)


def test_digests_handle_edge_cases_and_long_conversations(spark):
    chats = {
        1: [
            (0, "user", None),
            (5, None, ""),
            (7, "assistant", "a"),
            (7, "assistant", "a"),
        ],
        2: [
            (1, "assistant", "é😀"),
            (1, "user", "tied"),
            (None, "assistant", "\\" * 300_000),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(1_500)
        ],
    }
    turns_df = create_local_dataframe(
        spark,
        [(i, *turn) for i, chat in chats.items() for turn in chat[::-1]],
        TURNS_SCHEMA,
    )

    def compute_digests(chat):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in chat)
        loss_text = "".join(text for _, role, text in chat if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(chat), transcript_hash, len(loss_text), loss_hash

    expected = [(i, *compute_digests(chat)) for i, chat in chats.items()]
    assert_same_rows(conversation_digests(turns_df).drop("formatted_chars"), expected)
    assert conversation_digests(turns_df.limit(0)).collect() == []


def test_skewed_conversation_keeps_all_tied_turns_in_order(spark, hot_groups):
    chat = [
        (-4, "a"),
        (0, "b"),
        (0, "b"),
        (0, "b"),
        (0, "c"),
        (9, "d"),
        (None, "e"),
        (None, "f"),
    ]
    rows = [(1, turn, "user", text) for turn, text in chat[::-1]] + [
        (None, 0, "user", "nowhere")
    ]
    paths_df = conversation_paths(
        create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumn("place", lit(1))
    )
    assert_same_rows(paths_df.select("position", "text"), list(enumerate("abbbcdef")))


def test_formatting_adds_no_shuffle_after_fetching_texts(spark):
    messages_df = create_local_dataframe(
        spark, [(1, 1, None, "user", "hello", 1.0)], MESSAGES_SCHEMA
    )
    turns_df = create_local_dataframe(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA)
    for paths_df in (best_paths(messages_df), conversation_paths(turns_df)):
        plan = format_paths(paths_df)._jdf.queryExecution().executedPlan().toString()
        plan_above_scan = plan[: plan.index("LocalTableScan")]
        assert plan_above_scan.count("Exchange") == 1
