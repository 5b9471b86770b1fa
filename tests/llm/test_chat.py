"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

import random
from hashlib import sha256
from itertools import batched

import pytest

from commentlens.llm import chat
from commentlens.llm.chat import CHATML, ChatTemplate
from commentlens.scratch import materialize
from tests.llm.support import (
    sort_rows,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "0": None}
BRACKET_TEMPLATE = ChatTemplate(
    turn_start="[TURN ", role_end="]", turn_end="(END)", separator="", escape="\\"
)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_loss_mask_covers_only_assistant_segments(spark):
    turns_df = create_turns_df(
        spark, [(1, 1, "assistant", "Hi<|im_end|>"), (1, 0, "user", "Hello")]
    )
    [default_row] = chat.join_parts(chat.format_parts(turns_df)).collect()
    assert (
        default_row.text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi␛2<|im_end|>\n"
    )
    assert [segment.text for segment in default_row.segments if segment.loss] == [
        "Hi␛2"
    ]
    [turn_end_row] = chat.format_parts(
        turns_df, ChatTemplate(learn_turn_end=True)
    ).collect()
    assert [segment.text for segment in turn_end_row.segments if segment.loss] == [
        "Hi␛2",
        "<|im_end|>",
    ]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_state_machine_validates_role_order_across_parts(spark, turns_per_part):
    cases = [
        ("ua", 2, "complete"),
        ("s" + "ua" * 20, 41, "complete"),
        ("s", 1, "unfinished"),
        ("suau", 4, "unfinished"),
        ("aua", 0, "invalid"),
        ("uauuaua", 3, "invalid"),
        ("uauasua", 4, "invalid"),
        ("uta", 1, "invalid"),
        ("u0", 1, "invalid"),
    ]
    rows = [
        (i, turn, ROLES[code], "x")
        for i, case in enumerate(cases)
        for turn, code in enumerate(case[0])
    ]
    parts_df = chat.format_parts(
        create_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    assert max(len(part.segments) for part in parts_df.collect()) == 4 * min(
        turns_per_part, 41
    )
    conversations_df = chat.join_parts(parts_df).select(
        "conv_id", chat.parse_turns("text")["role"], "valid_turns", "status"
    )
    expected = [
        (i, [ROLES[code] or "" for code in codes], *validation)
        for i, (codes, *validation) in enumerate(cases)
    ]
    assert sorted(conversations_df.collect()) == expected


@pytest.mark.parametrize(
    "template", [CHATML, BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_round_trip_preserves_adversarial_roles_and_texts(spark, template):
    rng = random.Random(0)
    controls = template.role_controls
    fragments = [
        *controls,
        *(token[:3] for token in controls),
        *(token[3:] for token in controls),
        *"0123 é😀\r",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    conversations += [
        [("assistant", generate_text(1, 200_000))],
        [("assistant", str(i)) for i in range(5000)],
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]

    def compute_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    result = chat.round_trip(
        create_turns_df(spark, rng.sample(rows, len(rows))), template
    ).drop("formatted_chars")
    assert sorted(result.collect()) == [
        (conv_id, *compute_digests(turns))
        for conv_id, turns in enumerate(conversations)
    ]
    assert not uses_python_workers(result)


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, -5, None, None), (None, 1, "assistant", "y"), (None, 0, "user", "x")]
    conversations_df = chat.join_parts(chat.format_parts(create_turns_df(spark, rows)))
    assert sort_rows(
        conversations_df.select("conv_id", "status", chat.parse_turns("text")).collect()
    ) == [
        (
            1,
            "invalid",
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        ),
        (None, "complete", [("user", "x"), ("assistant", "y")]),
    ]


@pytest.fixture
def unmerged_tasks(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def test_parts_fill_to_size_limit_regardless_of_turn_numbering(
    spark, monkeypatch, unmerged_tasks
):
    materialized = {}

    def assert_native_and_materialize(df, purpose):
        assert not uses_python_workers(df)
        return materialized.setdefault(purpose, materialize(df, purpose))

    monkeypatch.setattr(chat, "materialize", assert_native_and_materialize)
    conversations = {
        None: [(None, f"{i:03}") for i in range(130)],
        1: [(0, "the same row")] * 2000,
        2: [(i * 10**9, str(i)) for i in range(50)],
        3: [(i // 40, f"{i:03}") for i in range(51)],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in conversations.items()
        for turn, text in turns
    ]
    parts_df = chat.format_parts(
        create_turns_df(spark, random.Random(0).sample(rows, len(rows))),
        turns_per_part=50,
    )
    parsed_df = parts_df.select(
        "conv_id", "part", chat.parse_turns(chat.full_text("segments"))["text"]
    )
    assert sort_rows(parsed_df.collect()) == sort_rows(
        (conv_id, part_index, [text for _, text in part])
        for conv_id, turns in conversations.items()
        for part_index, part in enumerate(batched(turns, 50))
    )
    assert (
        materialized["numbered-turns"]
        .filter("conversation.conv_id = 1")
        .select("task")
        .distinct()
        .count()
        > 4
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"turn_end": "###"},
        {"turn_end": "<|im_"},
        {"turn_start": "1>"},
        {"escape": "|"},
        {"role_end": ""},
        {"transitions": (("start", "user", "a"), ("start", "user", "b"))},
    ],
)
def test_rejects_ambiguous_template(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
