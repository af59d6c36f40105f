"""Format conversations for training in Spark SQL, with turn markers, reversible escaping and a loss mask.

A conversation is a root-to-leaf path of a reply tree. A flat list of turns is a tree with a single branch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName, as_column
from tritally.llm.reply_trees import select_best_paths, node_key


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: `begin`, then `role_start`, the role, `role_end`, the text and `turn_end` for each turn.

    These markers and the `reserved` strings are control strings. In roles and texts, they are escaped by inserting a
    backslash after the first character, and existing backslashes are doubled. This is lossless and prevents marker
    injection. The loss mask includes the texts of `learnt_roles`, plus their `turn_end` if `learn_turn_end` is set.
    """

    begin: str = "<s>"
    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<unk>", "[INST]", "[/INST]")
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self):
        controls = self.control_strings
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "Control strings have to differ, and to have two or more characters but no backslash."
            )
        for left, right in product(controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[start:]) for start in range(1, len(left))
            ):
                raise ValueError(
                    f"{left!r} and {right!r} overlap, so a text could complete one of them."
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """Strings that appear in a formatted conversation only where the template inserts them."""
        return self.begin, self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: ColumnOrName) -> Column:
        """Escape control strings in `text`. They cannot overlap, so literal replacements work in any order."""
        escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.control_strings:
            escaped = F.replace(
                escaped, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return escaped

    @staticmethod
    def unescape(text: ColumnOrName) -> Column:
        """Invert `escape`. Also works on concatenated escaped texts."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.role_end, 1), self.role_start, -1
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Concatenate the text within a formatted conversation's loss spans, without separators or unescaping."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substring(data, span.start + 1, span.end - span.start),
        )

    # Wrap the text in a single-element array so it is cast to binary once rather than once per span.
    parts = F.transform(F.array(as_column(formatted).cast("binary")), extract_spans)[0]
    return F.array_join(parts.cast("array<string>"), "")


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), num_branches: int = 1
) -> DataFrame:
    """Format each tree's top `num_branches` paths, ranked by `select_best_paths`, as one conversation per path.

    `messages` has `tree_id`, `message_id`, `parent_id`, `score`, `role` and `text`. The result has `tree_id`, `branch`,
    `leaf_id`, `score`, the formatted `text`, and `loss_spans`: the `start` and `end` UTF-8 byte offsets of each turn
    included in the loss.

    Null roles and texts become empty strings, and long ones are not truncated. Rows with duplicate ids are kept as
    separate turns, ordered by role and text. Other columns are ignored, and empty input produces no rows. Trees can be
    any size, but each path must fit in one row; use `format_in_parts` for longer paths.
    """
    return _format_paths(_best_path_messages(messages, num_branches), template).drop(
        "part"
    )


def format_in_parts(
    messages: DataFrame,
    messages_per_part: int,
    template: ChatTemplate = ChatTemplate(),
    num_branches: int = 1,
) -> DataFrame:
    """Format paths like `format_reply_trees`, with one row per `messages_per_part` messages and a zero-based `part`.

    Concatenating a path's parts in order gives its conversation; `loss_spans` are relative to the start of each part.
    Message positions are computed by self-joins, so parts can be formatted in separate tasks, even when one thread
    holds a large share of all messages. Edge cases are handled as in `format_reply_trees`.
    """
    if messages_per_part < 1:
        raise ValueError("A part has at least one message.")
    return _format_paths(
        _best_path_messages(messages, num_branches),
        template,
        F.expr(f"position DIV {messages_per_part}"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `text` and `loss_spans`, keeping every turn.

    Each turn is a reply to the previous one, regardless of gaps in numbering. Null turns sort last, and null ids form
    one conversation. Other edge cases are handled as in `format_reply_trees`.
    """
    messages = turns.selectExpr(
        "conv_id AS tree_id", "turn AS message_id", "role", "text"
    )
    previous_id = F.lag("message_id").over(
        Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("message_id"))
    )
    edges_df = (
        messages.select("tree_id", "message_id")
        .distinct()
        .withColumns({"parent_id": previous_id, "score": F.lit(0)})
    )
    path_steps_df = select_best_paths(edges_df).selectExpr(
        "node.*", "struct(* EXCEPT (node)) AS step"
    )
    # Each tree is aggregated into one row anyway, so co-locate texts and path steps by tree to shuffle texts only once.
    partitioned_df = (
        _select_message_contents(messages)
        .unionByName(path_steps_df, allowMissingColumns=True)
        .repartition("tree_id")
    )
    path_messages_df = partitioned_df.withColumn(
        "step", F.max("step").over(Window.partitionBy("tree_id", "message_id"))
    )
    formatted_df = _format_paths(
        path_messages_df.where("text IS NOT NULL").select(
            "tree_id", "role", "text", "step.*"
        ),
        template,
    )
    return formatted_df.selectExpr("tree_id AS conv_id", "text", "loss_spans")


def _select_message_contents(messages: DataFrame) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return messages.select("tree_id", "message_id", role, text)


def _best_path_messages(messages: DataFrame, num_branches: int) -> DataFrame:
    return select_best_paths(messages, num_branches).join(
        _select_message_contents(messages).withColumn("node", node_key()), "node"
    )


def _format_paths(
    path_messages_df: DataFrame, template: ChatTemplate, part: Column | int = 0
) -> DataFrame:
    """Format one row per path and `part`, given `select_best_paths` rows joined to `_select_message_contents`."""
    path_messages_df = path_messages_df.withColumn("part", F.lit(part))
    prefix = F.when(F.col("part") == 0, template.begin).otherwise("")
    header = F.concat(
        F.lit(template.role_start), template.escape("role"), F.lit(template.role_end)
    )
    body = F.concat(template.escape("text"), F.lit(template.turn_end))
    turn_window = Window.partitionBy("tree_id", "branch", "part").orderBy(
        "position", "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_end_offset = F.octet_length(prefix) + F.sum(
        F.octet_length(header) + F.octet_length(body)
    ).over(cumulative_window)
    rendered_df = path_messages_df.withColumn("turn_end", turn_end_offset).withColumns(
        {"header": header, "body": body}
    )

    excluded_bytes = 0 if template.learn_turn_end else len(template.turn_end.encode())
    span = F.expr(
        f"struct(turn_end - octet_length(body) AS start, turn_end - {excluded_bytes} AS end)"
    )
    turns = F.expr(
        "sort_array(collect_list(struct(turn_end, header || body AS turn))).turn"
    )
    return (
        rendered_df.groupBy("tree_id", "branch", "part", "leaf", "score")
        .agg(
            F.concat(prefix, F.array_join(turns, "")).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role").isin(*template.learnt_roles), span))
            ).alias("loss_spans"),
        )
        .selectExpr(
            "tree_id",
            "branch",
            "part",
            "leaf.message_id AS leaf_id",
            "score",
            "text",
            "loss_spans",
        )
    )
