"""All messages in these tests are synthetic."""

import random
from collections import defaultdict
from itertools import product
from unittest import mock

from pyspark.sql import functions as F

from forgelens.llm import quotations
from forgelens.llm.chat import (
    format_conversations,
    resolve_replies,
    traverse_reply_trees,
)
from forgelens.scratch import Scratch
from tests.llm.support import index_by_id, table
from tests.support import to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_strip_quotations_removes_quotes_and_attributions_but_preserves_code(spark):
    expected = {
        "On Monday, Sam wrote:\r\n> > deep\r\n > shallow\r\n\r\nmine\r\n": "mine",
        "  indented\n>one\nbetween a > b\n>>two": "  indented\nbetween a > b",
        "```\n>>> 1 + 1\n```\n> quoted": "```\n>>> 1 + 1\n```",
        "Then I wrote:\nnothing": "Then I wrote:\nnothing",
        "> " * 20_000 + "deep\nend" + " " * 50_000 + "x": "end" + " " * 50_000 + "x",
        "> only": "",
        None: "",
    }
    texts_df = table(spark, [(text,) for text in expected], "text string")
    lines_df = texts_df.withColumn(
        "lines", quotations.parse_quote_levels(F.col("text"))
    )
    assert (
        dict(
            lines_df.select(
                "text", quotations.strip_quotations(F.col("lines"))
            ).collect()
        )
        == expected
    )


def test_resolves_parent_message_from_quoted_text(spark):
    texts = [
        "Which colour should the\nshed have? Tell me soon.",
        "Unrelated news.",
        "> WHICH colour should\n> the shed have\n\nGreen, I think.",
        "> > Which colour should the shed have? Tell me soon.\n> Green, I think.\nAgreed.",
        "> Unrelated news.\n> Tell me soon.\nBoth seen.",
        "> Words of nobody.\n>> Tell me soon.\nFrom the inner level.",
        "> Said only later.\nToo early.",
        "Said only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 9, "user", "> Unrelated news.\nAnother conversation."))
    rows_by_turn = index_by_id(
        resolve_replies(table(spark, rows, TURNS_SCHEMA)), "turn"
    )
    columns = ("reply_to", "depth", "position", "n_quoted", "n_linked")
    assert {
        turn: tuple(row[name] for name in columns) for turn, row in rows_by_turn.items()
    } == {
        0: (None, 0, 0, 0, 0),
        2: (0, 1, 1, 3, 1),
        3: (2, 2, 2, 4, 3),
        5: (0, 1, 3, 2, 1),
        1: (None, 0, 4, 0, 0),
        4: (1, 1, 5, 2, 2),
        6: (None, 0, 6, 1, 0),
        7: (None, 0, 7, 0, 0),
        9: (None, 0, 0, 1, 0),
    }


def test_traverses_deep_wide_and_random_trees_depth_first_without_python_udfs(spark):
    rng = random.Random(1)
    parent_selectors = [
        lambda turn: turn - 1,
        lambda turn: 0,
        lambda turn: rng.randrange(-1, turn),
    ]
    rows, expected = [], []
    for conv_id, select_parent in enumerate(parent_selectors):
        children = defaultdict(list)
        for turn in range(140):
            parent = select_parent(turn) if turn else -1
            children[parent].append(turn)
            quote = f"> point {parent}\n" if parent >= 0 else ""
            rows.append((conv_id, turn, "user", f"{quote}Point {turn}."))
        stack = [(turn, 0) for turn in children[-1]]
        for position in range(140):
            turn, depth = stack.pop(0)
            stack[:0] = [(child, depth + 1) for child in children[turn]]
            expected.append((conv_id, turn, f"Point {turn}.", depth, position))
    rng.shuffle(rows)

    with mock.patch.object(
        Scratch, "save", autospec=True, side_effect=Scratch.save
    ) as save_spy:
        resolved_df = resolve_replies(table(spark, rows, TURNS_SCHEMA))
    assert to_multiset(
        resolved_df.select("conv_id", "turn", "text", "depth", "position")
    ) == to_multiset(expected)
    plans = [
        str(call.args[1]._jdf.queryExecution().optimizedPlan())
        for call in save_spy.mock_calls
    ]
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )

    parts_df = format_conversations(resolved_df, "%s:%s ", part_messages=50).orderBy(
        "conv_id", "part"
    )
    assert [len(part.messages) for part in parts_df.collect()] == [50, 50, 40] * 3
    transcript = "".join(part.text for part in parts_df.collect())
    assert transcript == "".join(f"user:{row[2]} " for row in expected)


def test_long_conversation_spans_blocks_and_later_iterations_skip_short_conversations(
    spark,
):
    reply_ids = [20_000 * n for n in range(1, 16)]
    long_conv_rows = [(0, 0, -1), *((0, message, 0) for message in reply_ids)]
    short_conv_rows = [(n, 1_000_000 + n, -1) for n in range(1, 200)]
    nodes_df = table(
        spark,
        long_conv_rows + short_conv_rows,
        "conversation long, message long, parent long",
    )
    with Scratch(spark) as scratch:
        with mock.patch.object(scratch, "save", wraps=scratch.save) as save_spy:
            actual = traverse_reply_trees(nodes_df, scratch, row_messages=0).collect()
        assert {call.args[0].count() for call in save_spy.mock_calls[2:]} == {
            2 * len(long_conv_rows)
        }
    expected = [
        (0, 0, 0),
        *((message, position, 1) for position, message in enumerate(reply_ids, 1)),
    ]
    assert to_multiset(actual) == to_multiset(
        expected + [(message, 0, 0) for _, message, _ in short_conv_rows]
    )


def test_in_row_and_distributed_traversals_match_recursive_dfs(spark):
    def traverse_depth_first(parent, depth):
        for message in children[parent]:
            yield message, depth
            yield from traverse_depth_first(message, depth + 1)

    rng, nodes, expected = random.Random(2), [], []
    for conversation, (size, select_parent) in enumerate(
        product((1, 8, 9, 30), (max, min, rng.choice))
    ):
        children, candidate_parents = defaultdict(list), [-1]
        for message in range(100 * conversation, 100 * conversation + size):
            nodes.append(
                (conversation, message, parent := select_parent(candidate_parents))
            )
            children[parent].append(message)
            candidate_parents.append(message)
        expected += [
            (message, pos, depth)
            for pos, (message, depth) in enumerate(traverse_depth_first(-1, 0))
        ]
    nodes = table(spark, nodes, "conversation long, message long, parent long")
    with Scratch(spark) as scratch, mock.patch.object(
        scratch, "save", wraps=scratch.save
    ) as save_spy:
        assert to_multiset(
            traverse_reply_trees(nodes, scratch, row_messages=8)
        ) == to_multiset(expected)
        assert save_spy.mock_calls[1].args[0].count() == 2 * 3 * (9 + 30)
        plans = [
            call.args[0]._jdf.queryExecution().optimizedPlan()
            for call in save_spy.mock_calls
        ]
    assert not any(
        keyword in str(plan)
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_handles_nulls_ties_duplicate_rows_long_texts_and_column_name_collisions(spark):
    long_text = "\n".join(f"Line {n}." for n in range(20_000))
    rows = [(None, None, None, "> Line 19999.\nLast."), (None, 5, "user", long_text)]
    rows += [(1, 0, "user", "Same.")] * 2 + [(1, 1, "bot", None)]
    messages_df = table(spark, rows, TURNS_SCHEMA).withColumns(
        {"message": F.lit(1), "depth": F.lit("x")}
    )
    parts = index_by_id(format_conversations(resolve_replies(messages_df)), "conv_id")
    assert (
        parts[None].text == f"<|user|>\n{long_text}<|end|>\n<|unknown|>\nLast.<|end|>\n"
    )
    assert [(message.turn, message.reply_to) for message in parts[None].messages] == [
        (5, None),
        (None, 5),
    ]
    assert parts[1].text == "<|user|>\nSame.<|end|>\n" * 2 + "<|bot|>\n<|end|>\n"


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(resolve_replies(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
