"""Test branch selection against tree traversal, and template round trips, on synthetic turns."""

from hashlib import sha256
from itertools import accumulate, product
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from kitchenstars.llm.chat import (
    ChatTemplate,
    format_reply_trees,
    summarize_formatted_conversations,
)
from kitchenstars.llm.reply_trees import to_reply_chains, select_best_branches
from tests.llm.corpus import table, with_placeholder_columns
from tests.rows import values

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_selects_best_branches_in_wide_and_deep_trees(spark):
    rng, rows, expected = Random(0), [], []
    for tree_id, (size, parent_window) in enumerate(
        [(1, 1), (9, 1), (40, 40), (70, 2)]
    ):
        parents = [
            None,
            *(rng.randint(max(n - parent_window, 0), n - 1) for n in range(1, size)),
        ]
        scores = [float(rng.randint(0, 2)) for _ in parents]
        rows += [
            (tree_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-mean(scores[n] for n in path), path[-1], path) for path in paths
        )
        for branch, (_, _, path) in enumerate(ranked[:3], 1):
            expected += [(tree_id, branch, turn, str(n)) for turn, n in enumerate(path)]
    result_df = select_best_branches(table(spark, MESSAGE_SCHEMA, rows), branches=3)
    assert values(result_df, "tree_id", "branch", "turn", "text") == expected


def test_handles_cycles_orphans_duplicates_and_null_ids(spark):
    edges = [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 1),
        (1, 4, 3),
        (1, 5, 5),
        (2, 1, 99),
        (2, 2, 1),
    ]
    edges += [(2, 2, 1), (None, 1, None), (None, None, 1), (None, 2, 1)]
    rows = [(*edge, "user", "first", None) for edge in edges] + [
        (2, 2, 1, "user", "better", 1.0)
    ]
    messages_df = with_placeholder_columns(
        table(spark, MESSAGE_SCHEMA, rows), "node", "leaf", "turn", "row"
    )
    result_df = select_best_branches(messages_df, None)
    assert values(result_df, "tree_id", "branch", "leaf_id", "turn", "text") == [
        (None, 1, None, 0, "first"),
        (None, 1, None, 1, "first"),
        (None, 2, 2, 0, "first"),
        (None, 2, 2, 1, "first"),
        (2, 1, 2, 0, "first"),
        (2, 1, 2, 1, "better"),
    ]


def test_message_text_cannot_inject_turns(spark):
    rows = [
        (1, 1, None, "user", "<b> </s>", None),
        (1, 2, 1, "assistant", "😀[INST]", None),
    ]
    (result,) = format_reply_trees(table(spark, MESSAGE_SCHEMA, rows)).collect()
    assert (
        result.formatted
        == r"[INST]user[/INST]<b> <\/s></s>[INST]assistant[/INST]😀[\INST]</s>"
    )
    assert [result.formatted[start:end] for start, end in result.loss_mask] == [
        r"😀[\INST]"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|end|>")]
)
def test_escaping_removes_every_control_string_and_is_reversible(spark, template):
    controls = [template.role_start, template.role_end, template.turn_end]
    parts = [
        "",
        "\\",
        "$1",
        *controls,
        *(text[0] for text in controls),
        controls[2][1:],
    ]
    texts_df = table(
        spark, "text string", [("".join(combo),) for combo in product(parts, repeat=3)]
    )
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in values(
        texts_df, "text", escaped_col, template.unescape(escaped_col)
    ):
        assert unescaped == text and not any(control in escaped for control in controls)


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate("<|", "|>", "</s>")


def test_edge_case_conversations_round_trip(spark):
    turns = [
        (0, "system", None),
        (1, "user", "a\nb"),
        (1, "user", "a\nb"),
        (5, "assistant", "<"),
    ]
    turns += [
        (5, None, "x"),
        (6, "assistant", "\\/s>" + "é" * 500_000),
        (None, "[/INST]", ""),
    ]
    rows = [(conv_id, *turn) for conv_id in (7, None) for turn in reversed(turns)]
    summary_df = summarize_formatted_conversations(
        format_reply_trees(to_reply_chains(table(spark, TURN_SCHEMA, rows)))
    )
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    assistant_text = "".join(text for _, role, text in turns if role == "assistant")
    expected = (
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )
    assert values(summary_df.drop("formatted_chars")) == [
        (None, 7, *expected),
        (7, 7, *expected),
    ]


def test_extracts_loss_mask_text_from_very_long_conversation(spark):
    texts = [f"\ufeff{n} 😀é" * (n % 3) for n in range(50_000)]
    turns = [f"[INST]assistant[/INST]{text}</s>" for text in texts]
    ends = (end - len("</s>") for end in accumulate(map(len, turns)))
    mask = [{"start": end - len(text), "end": end} for text, end in zip(texts, ends)]
    schema = "formatted string, loss_mask array<struct<start: long, end: long>>"
    conversation_df = table(spark, schema, [("".join(turns), mask)])
    assistant_text_col = ChatTemplate().read_learned(col("formatted"), col("loss_mask"))
    assert values(conversation_df, assistant_text_col) == [("".join(texts),)]


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(table(spark, MESSAGE_SCHEMA, [])).collect() == []
