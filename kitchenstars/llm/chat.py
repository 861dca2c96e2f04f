"""Format conversations as training text with a loss mask, using built-in Spark SQL expressions."""

from __future__ import annotations

import re
from codecs import BOM_UTF32_BE
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from kitchenstars.llm.reply_trees import select_best_branches

TARGET_ROLE = "assistant"
BRANCH_COLUMNS = ("tree_id", "leaf_id", "branch", "branch_score")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``role_start``, role, ``role_end``, text, ``turn_end``.

    Control tokens inside a role or text are escaped with a backslash after their first character.
    Tokens that already have backslashes there get one more. This prevents turn injection, is
    reversible, and leaves all other text unchanged.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        heads = {token[:1] for token in tokens}
        tails = [token[1:] for token in tokens]
        has_prefix_conflict = any(a.startswith(b) for a, b in permutations(tokens, 2))
        if (
            has_prefix_conflict
            or not all(tails)
            or heads & set("".join(tails))
            or "\\" in "".join(tokens)
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash, none may start with"
                " another, and their first characters may occur nowhere else in them"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text, treating null as an empty string."""
        return regexp_replace(coalesce(text, lit("")), self._head(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, rf"({self._head()})\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, self.role_end, 1)
            role = substr(header, lit(len(self.role_start) + 1))
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_learned(self, formatted: Column, loss_mask: Column) -> Column:
        """Extract, unescape and concatenate the text covered by the loss mask.

        Spans are sliced from a fixed-width UTF-32 copy. With UTF-8, each span would need a scan from
        the start of the text, which is quadratic in the conversation length.
        """

        def extract_spans(utf32_bytes: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = substr(
                    utf32_bytes, 4 * span.start + 1, 4 * (span.end - span.start)
                )
                # The decoder strips one leading BOM, so prepend one to preserve any in the text.
                return self.unescape(
                    decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")
                )

            return array_join(transform(loss_mask, extract_span), "")

        # Bind the UTF-32 copy to a lambda argument so it is encoded once rather than per span.
        return transform(array(encode(formatted, "UTF-32")), extract_spans)[0]

    def _head(self) -> str:
        """Build a regex matching the first character of a control token, escaped or not."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in astuple(self)
        )


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top ``max_branches`` paths of each reply tree, one conversation per path.

    See ``select_best_branches`` for the input schema, ranking, and handling of null or duplicate
    ids. The result has the branch columns, the rendered text in ``formatted``, and ``loss_mask``:
    the zero-based ``start`` and exclusive ``end`` character offsets of each assistant message. Null
    roles and texts become empty strings, and nothing is truncated. Empty input yields no rows.
    """
    header = concat(
        lit(template.role_start), template.escape(col("role")), lit(template.role_end)
    )
    running_window = Window.partitionBy(*BRANCH_COLUMNS[:3]).orderBy("turn")
    end = F.sum(length("written")).over(running_window) - len(template.turn_end)
    span = struct((col("end") - length("text")).alias("start"), "end")
    turn = struct(
        "turn", "written", when(col("role") == TARGET_ROLE, span).alias("span")
    )
    return (
        select_best_branches(messages, max_branches)
        .withColumn("text", template.escape(col("text")))
        .withColumn("written", concat(header, "text", lit(template.turn_end)))
        .withColumn("end", end)
        .groupBy(*BRANCH_COLUMNS)
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            *BRANCH_COLUMNS,
            array_join("turns.written", "").alias("formatted"),
            array_compact("turns.span").alias("loss_mask"),
        )
    )


def summarize_formatted_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for reconciling formatted conversations with their source.

    These are derived only from ``formatted`` and ``loss_mask``. ``turns_sha256`` hashes every role
    and text, each followed by a newline, and ``loss_sha256`` hashes the text covered by the mask.
    """
    parsed = conversations.select(
        "tree_id",
        template.read_turns(col("formatted")).alias("turns"),
        template.read_learned(col("formatted"), col("loss_mask")).alias("learned"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
