"""Format reply trees as training conversations with a loss mask, using only DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tickloom.llm.reply_trees import best_paths, node_key


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as `turn_start`, role, `role_end`, text, `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
    each marker, as in ``<\/s>``. This prevents a text from injecting another turn and is fully reversible.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        markers = astuple(self)
        reserved = {marker[:1] for marker in markers} | {"\\"}
        overlaps = sum(
            other.startswith(marker) for marker in markers for other in markers
        ) > len(markers)
        if overlaps or any(
            len(marker) < 2 or marker[0] == "\\" or reserved & set(marker[1:])
            for marker in markers
        ):
            raise ValueError(
                "markers need two characters, no backslash, and must be unable to overlap"
            )

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in astuple(self):
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.role_end))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_loss(self, formatted: Column, spans: Column) -> Column:
        """Return an array of the unescaped texts covered by the loss spans."""

        def extract_spans(data: Column) -> Column:
            return transform(
                spans,
                lambda span: substring(data, span.byte_start + 1, span.byte_length),
            )

        # Wrap the binary cast in an array so it is evaluated once rather than for every span.
        parts = transform(array(formatted.cast("binary")), extract_spans)[0]
        return transform(parts, lambda part: self.unescape(part.cast("string")))


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Return one conversation (tree_id, branch, leaf_id, score, text, loss_spans) per path from `best_paths`.

    Messages also need ``role`` and ``text``, of any length, with nulls treated as empty strings. Duplicate ids
    keep the smallest (role, text). ``loss_spans`` covers the escaped text of every `trained_role` turn,
    excluding markers. Each span is zero-based, with ``start`` and ``length`` in code points and ``byte_start`` and
    ``byte_length`` in UTF-8 bytes. Trees may be of any size, but each path must fit in a single string.
    Empty input returns an empty DataFrame, and other columns are ignored regardless of their names.
    """
    texts = messages.select(
        node_key().alias("node"),
        expr("struct(nvl(role, '') role, nvl(text, '') text) AS said"),
    )
    turns = best_paths(messages, branches).join(
        texts.groupBy("node").agg(F.min("said").alias("said")), "node"
    )
    return _format_paths(
        turns.select("*", _tree_key("node.tree")), template, trained_role
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format linear conversations from (conv_id, turn, role, text) rows, with output as in `format_reply_trees`.

    Every row is a turn, including duplicates, and turn numbers may have gaps. Null turn numbers sort last, and ties
    are broken by role, then text. Each conversation is a single path that ends up in one string, so its texts
    go directly to the task that formats it and are shuffled only once.
    """
    turn_sql = "struct(turn IS NULL AS unnumbered, turn, nvl(role, '') AS role, nvl(text, '') AS text) AS said"
    by_tree = turns.select(_tree_key("conv_id"), expr(turn_sql)).groupBy("tree")
    message_ids = by_tree.count().selectExpr(
        "tree.id AS tree_id", "explode(sequence(1, int(count))) AS message_id"
    )
    replies = message_ids.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )
    steps = collect_list(
        struct("node.id", "branch", "leaf_id", "score", "position")
    ).alias("steps")
    paths = best_paths(replies).groupBy(_tree_key("node.tree")).agg(steps)
    texts = by_tree.agg(sort_array(collect_list("said")).alias("texts"))
    path_turns = transform(
        "steps", lambda step: step.withField("said", element_at("texts", step["id"]))
    )
    return _format_paths(
        paths.join(texts, "tree").select("tree", inline(path_turns)),
        template,
        trained_role,
    )


def _tree_key(id_column: str) -> Column:
    """Wrap the tree id in a struct to make a null-safe join key."""
    return struct(col(id_column).alias("id")).alias("tree")


def _format_paths(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Concatenate each path's turns and compute loss spans. Input already partitioned by ``tree`` is not shuffled."""
    path_keys = ["tree", "branch", "leaf_id", "score"]
    turns = turns.select(
        *path_keys,
        "position",
        template.header(col("said.role")).alias("header"),
        template.escape(col("said.text")).alias("body"),
        (col("said.role") == trained_role).alias("trained"),
    )
    turn_text = concat("header", "body", lit(template.turn_end))
    prior_turns = (
        Window.partitionBy("tree", "branch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_span(length_fn, prefix: str) -> list[Column]:
        start = coalesce(
            F.sum(length_fn(turn_text)).over(prior_turns), lit(0)
        ) + length_fn("header")
        return [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]

    span = when(
        col("trained"),
        struct(*build_span(length, ""), *build_span(octet_length, "byte_")),
    )
    rendered = turns.select(
        *path_keys,
        struct("position", turn_text.alias("text"), span.alias("span")).alias("turn"),
    )
    conversations = rendered.groupBy(*path_keys).agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    output_exprs = [
        "array_join(turns.text, '') AS text",
        "array_compact(turns.span) AS loss_spans",
    ]
    return conversations.selectExpr(
        "tree.id AS tree_id", "branch", "leaf_id", "score", *output_exprs
    )
