"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabweave.llm import chat
from tabweave.llm.chat_template import (
    TURN_END,
    TURN_START,
    TurnRenderer,
    ImagePart,
    TextPart,
    parse_turns,
)
from tabweave.sources.tables import read_table, create_small_table
from tests.llm.corpora import add_conflicting_columns
from tests.support import physical_plan, disable_partition_coalescing

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*"<|\\>\r\n%a", "%0A", TURN_START, TURN_END, "<|image|>"])
).map("".join)
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


def format_test_turns(spark, tokenizer, rows):
    turns_df = create_small_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    turns_df = add_conflicting_columns(
        turns_df, "formatted", "section", "n_tokens"
    ).withColumn("parts", chat.text_parts(F.col("text")))
    return chat.format_turns(turns_df, tokenizer)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXTS, st.lists(ADVERSARIAL_TEXTS, max_size=3)),
        max_size=3,
    )
)
def test_role_and_text_cannot_inject_special_tokens(turns):
    formatted = ""
    for role, texts in turns:
        renderer = TurnRenderer(role)
        for text in texts:
            TextPart(text).accept(renderer)
        formatted += renderer.finish()
    assert formatted.count("<|") == 2 * len(turns)
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_offsets_are_correct_for_turn_with_many_parts():
    renderer = TurnRenderer("user")
    caption = "🙂\r\n" * 30
    for part in [TextPart(caption), ImagePart("frame.png", 1, 1)] * 50_000:
        part.accept(renderer)
    text = renderer.finish()
    assert [text[start:stop] for start, stop in renderer.text_spans] == [
        caption
    ] * 50_000
    assert (
        sum(
            text.startswith("<|image|>", attachment.start)
            for attachment in renderer.attachments
        )
        == 50_000
    )


def test_parse_turns_rejects_unterminated_turn():
    with pytest.raises(ValueError, match="whole turns"):
        list(parse_turns(f"{TURN_START}user\nhello"))


def test_attachments_become_placeholders_in_order(spark, tokenizer, library_encoding):
    user_parts = [
        {"type": "text", "text": "Sée "},
        {"type": "image", "uri": "a.png", "width": 900, "height": 448},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        None,
        {"type": "video", "uri": "c.mp4"},
    ]
    assistant_parts = [
        {"text": "Here"},
        {"type": "document", "uri": "d.pdf", "pages": 3},
    ]
    assistant_parts += [{"text": "<|image|>"}, {"type": "image"}]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "assistant", None),
    ]
    turns_df = create_small_table(
        spark, rows, f"conv_id bigint, turn int, role string, parts {PARTS_SCHEMA}"
    )
    (result,) = chat.concat_turns(chat.format_turns(turns_df, tokenizer)).collect()

    assert result.formatted == (
        "<|im_start|>user\nSée <|image|><|audio|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant\nHere<|document|><\\|image|><|image|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    expected_attachments = [
        ("a.png", 768),
        ("b.wav", 63),
        ("c.mp4", 1),
        ("d.pdf", 3072),
        (None, 256),
    ]
    assert [
        (attachment.uri, attachment.tokens) for attachment in result.attachments
    ] == expected_attachments
    assert all(
        result.formatted.startswith(f"<|{attachment.kind}|>", attachment.start)
        for attachment in result.attachments
    )
    assert [result.formatted[start:stop] for start, stop in result.loss_spans] == [
        "Here",
        "<\\|image|>",
    ]
    plain_texts = [
        "user\n",
        "Sée ",
        "assistant\n",
        "Here",
        "<\\|image|>",
        "assistant\n",
        *"\n\n\n",
    ]
    text_tokens = sum(
        len(library_encoding.encode_ordinary(text)) for text in plain_texts
    )
    assert result.n_tokens == text_tokens + 6 + sum(
        tokens for _, tokens in expected_attachments
    )


def test_edge_case_rows_round_trip_with_single_shuffle(spark, tokenizer):
    long_text = "many words " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 0, "assistant", "🙂<|")] * 2 + [
        (None, 0, "assistant", long_text),
        (None, 1, "user", ""),
    ]
    digests_df = chat.conversation_digests(format_test_turns(spark, tokenizer, rows))
    assert physical_plan(digests_df).count("Exchange") == 1
    plain_text = "assistant\n🙂<|\n" * 2 + "user\na\nuser\nb\n\n\nassistant\nlast\n"
    assert {row[:5] for row in digests_df.collect()} == {
        (1, 6, sha256(plain_text), 10, sha256("🙂<|🙂<|last")),
        (
            None,
            2,
            sha256(f"assistant\n{long_text}\nuser\n\n"),
            len(long_text),
            sha256(long_text),
        ),
    }
    assert (
        chat.conversation_digests(format_test_turns(spark, tokenizer, [])).count() == 0
    )


def test_sample_conversation_digests_match_reference(
    spark, tokenizer, library_encoding, tiny_data_dir
):
    rows = sorted(read_table(spark, tiny_data_dir, "conversations").collect())
    expected = []
    for conv_id, turns in groupby(rows, lambda turn: turn.conv_id):
        turns = [(f"{turn.role}\n", turn.text) for turn in turns]
        plain_text = "".join(f"{header}{text}\n" for header, text in turns)
        loss_text = "".join(text for header, text in turns if header == "assistant\n")
        n_chars = len(plain_text) + len(turns) * len(TURN_START + TURN_END)
        n_tokens = 3 * len(turns) + sum(
            len(library_encoding.encode_ordinary(part))
            for turn in turns
            for part in turn
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(plain_text),
                len(loss_text),
                sha256(loss_text),
                n_chars,
                n_tokens,
                0,
            )
        )
    assert (
        sorted(
            chat.conversation_digests(
                format_test_turns(spark, tokenizer, rows)
            ).collect()
        )
        == expected
    )


def test_large_conversation_is_split_across_tasks_and_segments(spark, tokenizer):
    turns_df = format_test_turns(
        spark,
        tokenizer,
        [(1, turn, "assistant", str(turn)) for turn in range(-100, 2900)],
    )
    with disable_partition_coalescing(spark):
        segments_df = chat.concat_turns(
            turns_df, turns_per_section=200, max_segment_chars=2000
        )
        segments = sorted(
            segments_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert (
        len({row.task for row in segments}) > 3
        and max(len(row.formatted) for row in segments) < 2100
    )
    loss_texts = [
        row.formatted[start:stop] for row in segments for start, stop in row.loss_spans
    ]
    assert loss_texts == list(map(str, range(-100, 2900)))
