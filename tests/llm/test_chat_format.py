"""Tests for chat formatting. All conversations and attachments are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col

from stockpot.llm import chat_format
from stockpot.llm.chat_format import (
    PART,
    format_conversations,
    read_spans,
    read_turns,
    text_parts,
)
from tests.llm.support import assert_runs_in_the_jvm, with_extra_columns
from tests.support import create_df, collect_as_dicts, to_sorted_rows

TURN_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART}>"


def create_text_turns_df(spark, rows: list[tuple]):
    turns_df = create_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumn("parts", text_parts(col("text")))


def parse_formatted_chats(formatted_df):
    text_col = col("formatted")
    return formatted_df.withColumns(
        {
            "turns": read_turns(text_col),
            "trained": read_spans(text_col, col("loss_spans")),
        }
    )


def test_media_parts_become_ordered_placeholders_excluded_from_loss(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "Is this 🍋 an <|image|>?"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
    ]
    audio_part = {"type": "audio", "uri": "no.wav", "seconds": 0.5}
    assistant_parts = [{"text": "No."}, audio_part, {"text": "A cat."}]
    turns_df = create_df(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        TURN_SCHEMA,
    )
    (row,) = collect_as_dicts(parse_formatted_chats(format_conversations(turns_df)))
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|><|image|>\nIs this 🍋 an <\\|image|>?\n<|document|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>No.\n<|audio|>\nA cat.<|im_end|>\n"
    )
    attachment_tokens = [
        (attachment["uri"], attachment["tokens"]) for attachment in row["attachments"]
    ]
    assert attachment_tokens == [("cat.png", 3), ("cats.pdf", 512), ("no.wav", 13)]
    for attachment in row["attachments"]:
        assert row["formatted"].startswith(
            f"<|{attachment['type']}|>", attachment["start"]
        )
    assert row["attachment_tokens"] == 528 and row["trained"] == ["No.", "A cat."]


def test_attachments_with_missing_or_invalid_sizes_count_as_one_token(spark):
    parts = [
        None,
        {"type": "image"},
        {"type": "image", "width": -99, "height": -99},
        {"type": "audio", "seconds": float("inf")},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document", "pages": 2**31 - 1},
        {"type": "<|video|>"},
    ]
    turns_df = create_df(
        spark,
        [(1, 0, "user", parts), (1, 1, None, None), (1, 2, "user", [])],
        TURN_SCHEMA,
    )
    (row,) = collect_as_dicts(format_conversations(turns_df))
    assert [attachment["tokens"] for attachment in row["attachments"]] == [1] * 6
    assert row["n_turns"] == 3 and "video" not in row["formatted"]


def test_escapes_special_tokens_in_text_and_role(spark, rng):
    special_tokens = [chat_format.START, chat_format.SEPARATOR, chat_format.END]
    fragments = [*special_tokens, "<", "|", "\\", "<\\|", "\n", "$1", "é", "assistant"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            i // 5,
            i,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(250)
    ]
    rows.append((50, 0, "assistant", "<" + "\\" * 200_000 + "|" + "long " * 200_000))
    for row in collect_as_dicts(
        parse_formatted_chats(
            format_conversations(create_text_turns_df(spark, rows[::-1]))
        )
    ):
        expected_turns = [turn[2:] for turn in rows if turn[0] == row["conv_id"]]
        assert [
            (turn["role"], turn["content"]) for turn in row["turns"]
        ] == expected_turns
        assert row["trained"] == [
            text for role, text in expected_turns if role == "assistant" and text
        ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [(None, 1, "user", "b"), (None, None, "user", "z"), (None, 1, None, None)]
    turns_df = create_text_turns_df(
        spark, [*rows, (None, 1, "user", "a"), (None, 1, "user", "a")]
    )
    turns_df = with_extra_columns(turns_df, "segment section pieces turns formatted")
    formatted_df = format_conversations(turns_df)
    result_df = parse_formatted_chats(formatted_df).select(
        "conv_id", "segment", "turns.content"
    )
    assert to_sorted_rows(result_df) == [
        (None, None, ["z"]),
        (None, 0, ["", "a", "a", "b"]),
    ]


def test_segments_concatenate_to_full_conversation(spark):
    turns_df = create_text_turns_df(
        spark, [(1, i, "assistant", str(i)) for i in range(25)]
    )
    ((full_text,),) = to_sorted_rows(format_conversations(turns_df), "formatted")
    segments = to_sorted_rows(
        format_conversations(turns_df, turns_per_segment=10), "segment", "formatted"
    )
    assert len(segments) == 3 and "".join(text for _, text in segments) == full_text


def test_enforces_turn_limit_with_null_and_duplicate_turn_numbers(
    spark, many_partitions, capsys
):
    rows = [(None, i % 2, "assistant", str(i % 40)) for i in range(95)]
    rows += [(1, None, "user", "same")] * 35 + [
        (1, None, "user", "last"),
        (1, 0, "user", "first"),
    ]
    turns_df = create_text_turns_df(spark, rows)
    segmented_df = format_conversations(turns_df, turns_per_segment=10)
    sections = to_sorted_rows(
        segmented_df, "conv_id", "segment", "section", "n_turns", "formatted"
    )
    assert len(sections) == 10 + 4 + 1 and max(row[3] for row in sections) == 10
    for *key, full_text in to_sorted_rows(
        format_conversations(turns_df), "conv_id", "segment", "formatted"
    ):
        assert "".join(row[4] for row in sections if list(row[:2]) == key) == full_text
    assert_runs_in_the_jvm(segmented_df, capsys)


def test_train_on_end_includes_end_token_in_loss(spark):
    turns_df = create_text_turns_df(
        spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    )
    result_df = parse_formatted_chats(format_conversations(turns_df, train_on_end=True))
    assert to_sorted_rows(result_df, "trained") == [(["b", chat_format.END],)]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    assert format_conversations(create_text_turns_df(spark, [])).isEmpty()
    assert_runs_in_the_jvm(
        format_conversations(create_text_turns_df(spark, [(1, 0, "user", "a")])), capsys
    )
