"""Tests for chat formatting, verified by decoding the output tokens. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.llm import queries, queries_sql
from plumbline.llm.bpe import BytePairCodec
from plumbline.llm.chat import (
    ChatFormatter,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.corpus import run_corpus_sql, create_test_df, generate_prose
from tests.results import assert_rows_equal, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
adversarial_fragments = st.sampled_from([*ChatTemplate().markers(), *"\\<[]>/sé\n"])
adversarial_texts = st.lists(adversarial_fragments, max_size=8).map("".join)


@pytest.fixture(scope="module")
def chat():
    return ChatFormatter(BytePairCodec.load())


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        ),
        min_size=1,
    )
)
def test_text_cannot_inject_special_tokens(chat, turns):
    ids, loss_mask, _ = chat.splice([chat.segments(*turn) for turn in turns])
    assert list(chat.turns(np.insert(ids, 0, chat.reserved_ids["<s>"]))) == turns
    assert chat.unescaped(ids[loss_mask]) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert not any(
        marker in chat.escape(text) for _, text in turns for marker in chat.reserved_ids
    )


def test_loss_mask_can_include_closing_marker(chat):
    formatter = ChatFormatter(chat.codec, ChatTemplate(learn_to_stop=True))
    ids, loss_mask, _ = formatter.splice(
        [formatter.segments("user", "Hi"), formatter.segments("assistant", "Hello")]
    )
    assert formatter.spell(ids[loss_mask]) == "Hello</s>"
    with pytest.raises(ValueError, match="own opener"):
        ChatFormatter(
            chat.codec,
            ChatTemplate(roles={"user": ("<a>", "<b>"), "assistant": ("<a>", "<c>")}),
        )


def test_formats_conversation_with_expected_text_ids_and_mask(spark, chat):
    turns_df = create_test_df(
        spark, TURNS_SCHEMA, [(1, 5, "assistant", "Hello"), (1, 2, "user", "</s>")]
    )
    [(_, part, is_last, text, ids, loss_mask)] = collect_rows(
        format_conversations(turns_df, chat)
    )
    assert (part, is_last, text) == (0, True, r"<s>[INST]<\/s>[/INST][REPLY]Hello</s>")
    assert ids == [
        50_256,
        50_259,
        *chat.codec.encode(r"<\/s>"),
        50_260,
        50_261,
        15_496,
        50_262,
    ]
    assert loss_mask == [token_id == 15_496 for token_id in ids]


@pytest.mark.parametrize("task_bytes", [0, 1_000, 10**9])
def test_edge_case_conversations_round_trip_in_deterministic_order(
    spark, chat, task_bytes
):
    long_text = generate_prose(1, 60_000)
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, None, None),
        ],
        *[(2, 0, "assistant", "twice")] * 2,
        *[
            (None, 0, "tool", ""),
            (None, 1, "assistant", long_text),
            (None, 2, "assistant", "\\"),
        ],
    ]
    formatted_df = format_conversations(
        create_test_df(spark, TURNS_SCHEMA, rows), chat, task_bytes=task_bytes
    )
    assert_rows_equal(
        compute_conversation_digests(formatted_df, chat).drop("formatted_chars"),
        [
            (
                1,
                *compute_digests(
                    [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
                ),
            ),
            (2, *compute_digests([("assistant", "twice")] * 2)),
            (
                None,
                *compute_digests(
                    [("tool", ""), ("assistant", long_text), ("assistant", "\\")]
                ),
            ),
        ],
    )


def test_empty_input_returns_no_conversations(spark, chat):
    assert_rows_equal(
        compute_conversation_digests(
            format_conversations(create_test_df(spark, TURNS_SCHEMA, []), chat), chat
        ),
        [],
    )


def test_large_conversation_split_is_independent_of_partitioning(
    spark, chat, configure
):
    turns = [
        (("user", "assistant")[turn % 2], generate_prose(turn, 8))
        for turn in range(600)
    ]
    turns_df = create_test_df(
        spark,
        TURNS_SCHEMA,
        Random(1).sample([(7, n * 10**9, *turn) for n, turn in enumerate(turns)], 600),
    )
    formatted_df = format_conversations(turns_df, chat, part_tokens=500)
    assert_rows_equal(
        compute_conversation_digests(formatted_df, chat).drop("formatted_chars"),
        [(7, *compute_digests(turns))],
    )
    part_rows = collect_rows(formatted_df)
    assert len(part_rows) > 20 and max(len(row[4]) for row in part_rows) < 550
    assert [row[1] for row in part_rows if row[2]] == [len(part_rows) - 1]
    configure("spark.sql.shuffle.partitions", 7)
    repartitioned_df = format_conversations(
        turns_df, chat, part_tokens=500, task_bytes=1_000
    )
    assert_rows_equal(repartitioned_df, part_rows)
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() > 1


def test_concatenated_sequence_is_independent_of_part_size(spark, chat):
    turns_df = create_test_df(
        spark,
        TURNS_SCHEMA,
        [
            (7, n, ("user", "assistant")[n % 2], generate_prose(n, n % 9))
            for n in range(200)
        ],
    )
    results = []
    for part_tokens in (1, 100, 10**9):
        formatted_df = format_conversations(turns_df, chat, part_tokens)
        *_, texts, ids, loss_masks = zip(*sorted(collect_rows(formatted_df)))
        digests = collect_rows(compute_conversation_digests(formatted_df, chat))
        results.append(("".join(texts), sum(ids, []), sum(loss_masks, []), digests))
    assert results[0] == results[1] == results[2] and results[0][0].count("<s>") == 1


def test_sample_conversation_digests_match_reference_sql(spark, tiny_data):
    digests_df = queries.audit_chats(
        queries.read_corpus(spark, tiny_data, "conversations")
    )
    assert_rows_equal(
        digests_df.drop("formatted_chars"),
        collect_rows(run_corpus_sql(queries_sql.CHAT_DIGESTS, tiny_data)),
    )
