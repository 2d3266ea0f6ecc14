"""Round-trip tests for the chat format, using synthetic conversations."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closeout.llm.chat import ChatTemplate, digest_chats, format_chats
from tests.llm.corpora import sort_rows, collect_sorted, table

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "[INST]",
    "[",
    "<",
    "\\",
    "/s>",
    "INST]",
    "[/ROLE]",
    "é🙂",
    " ",
    "\n",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def template(vocabulary):
    return ChatTemplate(vocabulary)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_markers_use_reserved_ids_and_loss_mask_covers_only_replies(
    spark, template, vocabulary
):
    turns_df = table(
        spark, SCHEMA, [(1, 1, "assistant", "No </s>"), (1, 0, "user", "Say [INST]")]
    )
    (chat,) = format_chats(turns_df, template).collect()
    ids = np.array(chat.input_ids)
    mask = np.array(chat.loss_mask)
    assert chat.formatted == r"<s>[INST]Say [\INST][/INST][REPLY]No <\/s></s>"
    assert (ids >= len(vocabulary)).sum() == 5
    assert vocabulary.decode(ids[mask]) == r"No <\/s>"
    mask_with_closers = ChatTemplate(vocabulary, train_closers=True).loss_mask(ids)
    assert np.flatnonzero(mask_with_closers != mask).tolist() == [len(ids) - 1]


def test_input_ids_and_loss_mask_match_manual_encoding(spark, template, tokenizer):
    messages = [
        ("system", "Be brief"),
        ("user", "Héllo 🙂"),
        ("assistant", " Hi\n"),
        ("user", ""),
        ("assistant", "Bye"),
    ] * 3
    marker_ids = {
        marker: len(template.vocabulary) + index
        for index, marker in enumerate(template.markers)
    }
    expected = [(marker_ids["<s>"], False)]
    for role, text in messages:
        opener, closer = (
            (marker_ids[marker], False) for marker in template.wrappers[role]
        )
        expected += [
            opener,
            *((token, role == "assistant") for token in tokenizer.encode(text).ids),
            closer,
        ]
    turns_df = table(
        spark, SCHEMA, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    parts = sorted(format_chats(turns_df, template, turns_per_part=4).collect())
    assert [
        pair for part in parts for pair in zip(part.input_ids, part.loss_mask)
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT | st.text(),
        ),
        min_size=1,
    )
)
def test_arbitrary_turns_round_trip_through_token_ids(template, messages):
    turns = [{"role": role, "text": text} for role, text in messages]
    ids = template.assemble(turns, True)
    assert template.read_turns(ids) == turns
    assert template.read_masked(ids, template.loss_mask(ids)) == "".join(
        t for role, t in messages if role == "assistant"
    )
    assert not any(
        marker in text
        for _, text in template.segments(ids)
        for marker in template.markers
    )


def test_edge_case_and_long_conversations_round_trip_across_parts(
    spark, template, no_broadcasts
):
    long_turns = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(50)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (1, None)
        for turn, message in enumerate(long_turns)
    ]
    rows += [
        (2, None, "tool", "last"),
        (2, 0, "user", None),
        (2, 1, None, "who"),
        (3, 0, "assistant", "é " * 600_000),
    ]
    rows += [
        (2, 2, "assistant", "b"),
        (2, 2, "assistant", "a"),
        (2, 2, "assistant", "a"),
    ]
    edge_case_turns = [
        ("user", ""),
        ("", "who"),
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", "b"),
        ("tool", "last"),
    ]
    expected = []
    for conv_id, turns in {
        1: long_turns,
        None: long_turns,
        2: edge_case_turns,
        3: [("assistant", "é " * 600_000)],
    }.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(transcript), len(replies), digest(replies))
        )

    formatted_df = format_chats(table(spark, SCHEMA, rows), template, turns_per_part=4)
    assert (
        formatted_df.filter("conv_id = 1").count()
        == formatted_df.filter("conv_id IS NULL").count()
        == 13
    )
    columns = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    assert collect_sorted(digest_chats(formatted_df, template), *columns) == sort_rows(
        expected
    )


def test_empty_input_returns_no_conversations(spark, template):
    assert (
        digest_chats(format_chats(table(spark, SCHEMA, []), template), template).count()
        == 0
    )


def test_rejects_markers_that_cannot_be_escaped(vocabulary):
    with pytest.raises(ValueError):
        ChatTemplate(vocabulary, begin="<<s>")
