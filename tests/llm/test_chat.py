"""Tests for chat formatting. All conversations are synthetic, including turn injection attempts."""

import random
import re
from itertools import product
from math import ceil

import pytest
from pyspark.sql.functions import array_join

from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, records
from txnrisk.llm.chat import ChatTemplate, format_conversations
from txnrisk.llm.plans import read_corpus_table

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


@pytest.fixture
def formatted(spark):
    """Provide a function mapping turn rows to per-conversation (status, segments, parsed turns)."""

    def format_rows(rows, template=ChatTemplate(), **options) -> dict:
        turns_df = make_df(
            spark, [dict(zip(TURN_SCHEMA, row)) for row in rows], TURN_SCHEMA
        ).repartition(3)
        parts_df = format_conversations(turns_df, template, **options).withColumn(
            "turns", template.parse(array_join("segments.text", ""))
        )
        results = {}
        for part in sorted(records(parts_df), key=lambda part: part["part"]):
            status, segments, parsed = results.setdefault(
                part["conv_id"], (part["status"], [], [])
            )
            assert part["status"] == status
            segments += [(*segment.values(),) for segment in part["segments"]]
            parsed += [(*turn.values(),) for turn in part["turns"]]
        return results

    return format_rows


def test_formats_short_conversation(formatted):
    status, segments, _ = formatted(
        [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    )[1]
    assert status == "complete"
    assert "".join(text for text, _ in segments) == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [text for text, loss in segments if loss] == ["Hello"]


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_status_and_loss_mask_for_all_role_orders_up_to_five_turns(
    formatted, part_turns
):
    role_orders = [
        "".join(roles) for size in range(1, 6) for roles in product(ROLES, repeat=size)
    ]
    rows = [
        (conv_id, turn, ROLES[role], str(turn))
        for conv_id, order in enumerate(role_orders)
        for turn, role in enumerate(order)
    ]
    results = formatted(
        rows, ChatTemplate(train_out_of_order=False), part_turns=part_turns
    )
    for conv_id, order in enumerate(role_orders):
        valid_prefix = re.match("s?(u(a[ut])*a?)?", order)[0]
        status_if_valid = "complete" if order.endswith("a") else "unfinished"
        status, segments, _ = results[conv_id]
        assert status == (status_if_valid if valid_prefix == order else "out_of_order")
        expected_loss_texts = [
            str(turn) for turn, role in enumerate(valid_prefix) if role == "a"
        ]
        assert [text for text, loss in segments if loss] == expected_loss_texts


def test_text_and_role_cannot_inject_special_tokens(formatted):
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<",
        "|im_end|>",
        "\\",
        "\n",
        "$1",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)]
    turns = [
        *zip(texts[::2], texts[1::2]),
        *(("user", text) for text in EDGE_CASE_TEXTS[1:]),
    ]
    turns.append(("assistant", generate_text(0, 200_000)))
    _, segments, parsed = formatted(
        [(1, *index, *turn) for *index, turn in enumerate(turns)]
    )[1]
    assert parsed == turns
    rendered = "".join(text for text, _ in segments)
    assert [rendered.count(token) for token in fragments[:3]] == [
        len(turns),
        len(turns),
        0,
    ]


def test_handles_nulls_ties_and_duplicate_rows(formatted):
    rows = [(1, None, "user", "last"), *[(1, 0, "user", text) for text in "baa"]]
    rows += [
        (1, -3, None, None),
        (None, 0, "user", "x"),
        (None, 5000, "assistant", None),
    ]
    actual = {
        conv_id: (status, turns)
        for conv_id, (status, _, turns) in formatted(rows).items()
    }
    assert actual == {
        1: (
            "out_of_order",
            [("", ""), *(("user", text) for text in ("a", "a", "b", "last"))],
        ),
        None: ("complete", [("user", "x"), ("assistant", "")]),
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_splits_into_fixed_size_parts_regardless_of_turn_numbering(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    conversations = {
        None: [(0, "user", f"tied {i:03d}") for i in range(150)],
        1: [(None, "user", f"unnumbered {i:03d}") for i in range(21)],
        2: [
            (0, "system", "first"),
            *[(1, "user", "copy")] * 70,
            (2, "assistant", "last"),
        ],
        3: [(10**9 * i, ROLES["ua"[i % 2]], "sparse") for i in range(68)],
        4: [(10**9 * i, ROLES["ua"[i % 2]], "just fits") for i in range(4)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = make_df(
        spark, [dict(zip(TURN_SCHEMA, row)) for row in rows], TURN_SCHEMA
    ).repartition(3)
    parsed = ChatTemplate().parse(array_join("segments.text", "")).alias("turns")
    parts_df = (
        format_conversations(turns_df, part_turns=4)
        .select("*", parsed)
        .drop("segments")
    )
    expected = [
        {
            "conv_id": conv_id,
            "part": start // 4,
            "n_parts": ceil(len(turns) / 4),
            "status": "complete" if conv_id in (3, 4) else "out_of_order",
            "turns": [
                {"role": role, "text": text}
                for _, role, text in turns[start : start + 4]
            ],
        }
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 4)
    ]
    assert records(parts_df.sort("conv_id", "part")) == expected


def test_typical_conversations_use_one_shuffle_and_no_join(spark, sample_dir):
    parts_df = format_conversations(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    plan = parts_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_supports_custom_template(formatted):
    template = ChatTemplate(
        turn_start="[turn]",
        turn_end="[end]",
        turn_order={"waiting": {"caller": "called"}, "called": {"agent": "waiting"}},
        final_states=("waiting",),
        trained_roles=("agent",),
        train_on_turn_end=True,
    )
    status, segments, _ = formatted(
        [(1, 0, "caller", "?"), (1, 1, "agent", "[end]")], template
    )[1]
    assert (status, [text for text, loss in segments if loss]) == (
        "complete",
        ["[\\end]", "[end]"],
    )


@pytest.mark.parametrize(
    "setting", [{"turn_end": "###"}, {"final_states": ("nowhere",)}]
)
def test_rejects_ambiguous_or_incomplete_template(setting):
    with pytest.raises(ValueError):
        ChatTemplate(**setting)
