"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.rows import (
    get_executed_plan,
    create_df,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tickloom.llm.chat import ChatTemplate, format_conversations, format_reply_trees
from tickloom.llm.queries import chat_digests

MESSAGE_SCHEMA = (
    "tree_id INT, message_id INT, parent_id INT, score DOUBLE, role STRING, text STRING"
)
TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def collect_branches(messages, max_branches: int) -> dict[tuple, list[str]]:
    formatted = format_reply_trees(messages, max_branches).withColumn(
        "turns", ChatTemplate().read_turns(col("text"))
    )
    return {
        (row.tree_id, row.branch): [turn.text for turn in row.turns]
        for row in formatted.collect()
    }


def test_top_branches_match_brute_force(spark):
    rng, messages, expected = random.Random(0), [], {}
    for tree_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (17, 1), (40, 3), (60, 60), (16, 1)]
    ):
        parents = [None] + [
            rng.randrange(max(0, node - lookback), node) for node in range(1, size)
        ]
        scores = [float(rng.randint(-1, 1)) for _ in parents]
        messages += [
            (tree_id, node, parents[node], scores[node], "user", str(node))
            for node in range(size)
        ]
        paths = []
        for node, parent in enumerate(parents):
            paths.append([node] if parent is None else [*paths[parent], node])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (-sum(scores[node] for node in path), -len(path), path[-1])
        )
        expected |= {
            (tree_id, branch): list(map(str, path))
            for branch, path in enumerate(leaf_paths[:3], 1)
        }
    rng.shuffle(messages)
    assert collect_branches(create_df(spark, messages, MESSAGE_SCHEMA), 3) == expected


def test_handles_malformed_trees(spark):
    orphans = [(1, 1, 99, None, "user", "orphan"), (1, 2, 1, float("nan"), None, None)]
    orphans += [(1, 3, None, 1.0, "user", "root")]
    cycles = [
        (2, 1, 2, 0.0, "user", "a"),
        (2, 2, 1, 0.0, "user", "b"),
        (2, 3, 2, 0.0, "user", "c"),
    ]
    cycles += [(2, 4, 4, 0.0, "user", "itself")]
    duplicates = [(None, 1, None, 0.0, "user", "q")] * 2 + [
        (None, 2, 1, 0.0, "user", text) for text in "yx"
    ]
    messages = create_df(
        spark,
        [*orphans, *cycles, *duplicates, (3, None, None, 0.0, "user", "no id")],
        MESSAGE_SCHEMA,
    )
    actual = collect_branches(
        with_clashing_columns(messages, "position", "ancestor"), 2
    )
    assert actual == {(1, 1): ["root"], (1, 2): ["orphan", ""], (None, 1): ["q", "x"]}


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(1)
    markers = [template.turn_start, template.role_end, template.turn_end]
    parts = [
        part for marker in markers for part in (marker, marker[:2], marker[1:])
    ] + ["\\", "\n", "😀", "$1"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(199)] + [
        "é\\" * 200_000
    ]
    roles = rng.choices(["user", "assistant", *markers], k=200)
    turns = [(index // 4, index, roles[index], texts[index]) for index in range(200)]
    formatted = format_conversations(create_df(spark, turns, TURN_SCHEMA), template)
    text, spans = col("text"), col("loss_spans")
    parsed_columns = {
        "turns": template.read_turns(text),
        "loss": template.read_loss(text, spans),
    }
    rows = formatted.withColumns(parsed_columns).collect()
    assert len(rows) == 50
    for row in rows:
        expected_turns = [
            (role, text) for conv_id, _, role, text in turns if conv_id == row.tree_id
        ]
        assert [tuple(turn) for turn in row.turns] == expected_turns
        assert row.loss == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert [row.text.count(marker) for marker in markers] == [4, 4, 4]
        for span in row.loss_spans:
            span_bytes = row.text.encode()[span.byte_start :][: span.byte_length]
            assert row.text[span.start :][: span.length] == span_bytes.decode()


def test_digests_handle_edge_case_turns_without_python_udfs(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 7, "user", None),
        (1, 2, "assistant", "é"),
        (1, 2, "assistant", "é"),
    ]
    digests = chat_digests(
        with_clashing_columns(
            create_df(spark, [*turns, (1, 2, None, "tie")], TURN_SCHEMA),
            "tree_id",
            "score",
        )
    )
    transcript = "\ntie\nassistant\né\nassistant\né\nuser\n\nassistant\nlast\n"
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "éélast")
    ]
    assert collect_sorted_tuples(digests) == [
        (1, 5, hashes[0], 6, hashes[1], len(transcript) + 5 * 15)
    ]
    assert "Python" not in get_executed_plan(
        digests
    ) and "Arrow" not in get_executed_plan(digests)


def test_tied_turns_sort_by_full_text_with_null_conversation_id(spark):
    texts = ["the same opening " * 5 + suffix for suffix in "abcdef"]
    formatted = format_conversations(
        create_df(
            spark, [(None, 1, "user", text) for text in reversed(texts)], TURN_SCHEMA
        )
    )
    assert collect_sorted_tuples(
        formatted.select("tree_id", ChatTemplate().read_turns(col("text"))["text"])
    ) == [(None, texts)]


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(create_df(spark, [], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<c>"), ("<a>", "\n", "<c>"), ("[[a", "<b>", "<c>")]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
