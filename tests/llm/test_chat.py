"""Tests for reply trees and the chat template. All conversations are synthetic."""

import random
from itertools import product

from pyspark.sql.functions import col

from crosstally.llm import chat_template
from crosstally.llm.reply_trees import (
    best_paths,
    format_logs,
    format_paths,
    format_reply_trees,
)
from tests import event_log
from tests.compare import assert_rows_equal
from tests.rows import NAN, apply_column_function, table

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, score double, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_turn_texts(conversations):
    return conversations.select(
        "conv_id", "branch", chat_template.parse(col("text"))["text"]
    )


def test_escape_covers_all_control_tokens_and_round_trips(spark):
    fragments = ["", "<", "\\", "turn>", "/turn>", "<says>", "$1\n"]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    escaped = apply_column_function(spark, "string", chat_template.escape, texts)
    assert not any(
        token in text for text in escaped for token in ("<turn>", "<says>", "</turn>")
    )
    assert (
        apply_column_function(spark, "string", chat_template.unescape, escaped) == texts
    )
    assert apply_column_function(
        spark, "string", chat_template.escape, ["a<b> \\n"]
    ) == ["a<b> \\n"]


def test_top_branches_match_brute_force_ranking(spark):
    rng, rows, expected = random.Random(3), [], []
    for conv_id in range(6):
        paths, scores = {0: [0]}, [rng.randint(0, 3) for _ in range(40)]
        for msg_id in range(1, 7 * conv_id + 1):
            paths[msg_id] = [*paths[rng.randrange(max(0, msg_id - 3), msg_id)], msg_id]
        parents = {msg_id: [None, *path][-2] for msg_id, path in paths.items()}
        rows += [(conv_id, m, parents[m], scores[m], "user", str(m)) for m in paths]
        branches = sorted(
            (path for leaf, path in paths.items() if leaf not in parents.values()),
            key=lambda path: (
                -sum(scores[m] for m in path) / len(path),
                -len(path),
                path[-1],
            ),
        )
        expected += [
            (conv_id, rank, [*map(str, path)])
            for rank, path in enumerate(branches[:3], 1)
        ]
    assert_rows_equal(
        parse_turn_texts(
            format_reply_trees(table(spark, MESSAGES_SCHEMA, rows), branches=3)
        ),
        expected,
    )


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    edges = [
        (1, 99, NAN),
        (2, 1, None),
        (3, 4, 9.0),
        (4, 3, 9.0),
        (5, 4, 9.0),
        (6, 6, 9.0),
    ]
    rows = [
        (None, *edge, "user", str(edge[0])) for edge in [*edges, (None, None, -1.0)]
    ]
    actual = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows), branches=9)
    assert_rows_equal(
        parse_turn_texts(actual), [(None, 1, ["1", "2"]), (None, 2, ["None"])]
    )


def test_pruning_large_trees_does_not_change_output(spark):
    def make_tree(conv_id, size):
        return [
            (conv_id, m, m // 2 or None, m % 3, "user", str(m)) for m in range(1, size)
        ]

    messages = table(
        spark,
        MESSAGES_SCHEMA,
        [*make_tree(None, 12) * 2, *make_tree(1, 20), *make_tree(2, 4)],
    )
    paths = best_paths(messages, 2)
    pruned = format_paths(paths, messages, "user", tree_rows=5)
    assert pruned.count() == 6
    assert_rows_equal(pruned, format_paths(paths, messages, "user"))


def test_deep_thread_does_not_cause_reprocessing_of_shallow_threads(spark):
    shallow = [
        (c, m, m - 1 if m else None, 0, "user", "a")
        for c in range(2000)
        for m in (0, 1)
    ]
    deep = [(-1, m, m - 1 if m else None, 0, "user", "a") for m in range(70)]
    messages = table(spark, MESSAGES_SCHEMA, shallow + deep)
    with event_log.recorded(spark) as metrics:
        assert best_paths(messages, 1).count() == len(shallow) + len(deep)
    assert metrics.rows_written < 4 * len(shallow)


def test_format_logs_keeps_all_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (None, "assistant", "😀</turn>"),
        (5, "user", None),
        (5, None, "x"),
        (-1, "user", "hi"),
    ]
    turns_df = table(spark, TURNS_SCHEMA, [(1, *turn) for turn in [*turns, turns[0]]])
    with event_log.recorded(spark) as metrics:
        (actual,) = chat_template.with_loss_text(format_logs(turns_df)).collect()
    prompt = (
        "<turn>user<says>hi</turn>\n<turn><says>x</turn>\n<turn>user<says></turn>\n"
    )
    assert actual.text == prompt + "<turn>assistant<says>😀<\\/turn></turn>\n" * 2
    assert [actual.text[start:stop] for start, stop in actual.loss_spans] == [
        "😀<\\/turn>"
    ] * 2
    assert actual.loss_text == "😀</turn>" * 2
    assert not [node for node in metrics.nodes if "Python" in node or "Arrow" in node]


def test_long_conversation_round_trips(spark):
    texts = [
        "é😀<turn>\n" * 5000 if turn == 7 else "ü" * (turn % 50) for turn in range(3000)
    ]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    formatted = chat_template.with_loss_text(
        format_logs(table(spark, TURNS_SCHEMA, rows))
    )
    turns, loss_text = formatted.select(
        chat_template.parse(col("text")), "loss_text"
    ).first()
    assert turns == [row[2:] for row in rows]
    assert loss_text == "".join(texts[1::2])
