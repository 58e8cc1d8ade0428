"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import json
import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import assert_preserves_extra_columns, make_docs_df
from txrisk.llm.chat_format import ChatTemplate, format_chats, audit_formatted_chats
from txrisk.llm.chat_layouts import canonical_turns, turn_records
from txrisk.llm.tables import TABLES

RECORDS_SCHEMA = "conv_id bigint, turn bigint, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [
    {"role": "user", "content": "Q"},
    {"role": "assistant", "content": [{"text": "A"}, {"image": 1}]},
]


def test_converts_each_layout_to_canonical_turns(spark):
    sharegpt_turns = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    turns_with_context = [("user", "Q\n\nC"), ("assistant", "A")]
    cases = [
        ({"messages": MESSAGES, "meta": {"tags": [1]}}, "messages", EXCHANGE),
        ({"conversations": sharegpt_turns}, "conversations", EXCHANGE),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_response",
            turns_with_context,
        ),
        (
            {"prompt": "Q", "completion": "A", "messages": None},
            "prompt_completion",
            EXCHANGE,
        ),
        ({"completion": "A", "prompt": "Q"}, "prompt_completion", EXCHANGE),
        (
            {"system": "S", "question": "Q", "answer": "A"},
            "question_answer",
            [("system", "S"), *EXCHANGE],
        ),
        ({"role": "human", "text": 5}, "turn", [("human", "5")]),
        ({"messages": [{"role": "user"}, None]}, "messages", [("user", ""), ("", "")]),
        *(
            (unknown, None, None)
            for unknown in ({"prompt": "Q"}, {"messages": []}, {}, [1], "text", None)
        ),
    ]
    records = [*(json.dumps(record) for record, *_ in cases), "{broken", None]
    rows = (
        canonical_turns(
            make_docs_df(spark, enumerate(records), "no int, record string")
        )
        .orderBy("no")
        .collect()
    )
    actual = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]
    assert actual == [*(case[1:] for case in cases), (None, None), (None, None)]
    assert rows[4].fingerprint == rows[5].fingerprint != rows[6].fingerprint


def test_builds_text_and_loss_mask_from_mixed_layouts(spark):
    records = [
        (1, 1, json.dumps({"prompt": "é<turn>", "completion": "a\\b</turn>"})),
        (1, 2, "?"),
        (2, 0, None),
    ]
    records.append((1, 0, json.dumps({"role": "system", "text": "S"})))
    first, second = (
        format_chats(make_docs_df(spark, records, RECORDS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert first.text.splitlines() == [
        *("<turn>system", "S</turn>"),
        *("<turn>user", r"é<\turn></turn>"),
        *("<turn>assistant", r"a\\b<\/turn></turn>"),
    ]
    assert [first.text.encode()[start:end] for start, end in first.loss_spans] == [
        rb"a\\b<\/turn>"
    ]
    assert (first.part, first.n_turns, first.n_unmapped) == (0, 3, 1)
    assert tuple(second) == (2, 0, "", 0, 1, [])


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (row for row in rows if row[0] == conv_id),
            key=lambda row: (row[1] is None, row[1] or 0),
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for *_, role, text in turns
        )
        assistant_text = "".join(
            text or "" for *_, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1], 0


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")], ids=str
)
def test_round_trips_adversarial_texts_and_skewed_conversations(
    spark, as_if_huge, template
):
    rng = random.Random(15)
    fragments = [
        template.opening,
        template.closing,
        template.closing[:-1],
        *'\\\\\n\r<>/$1"\0é🙂',
        "assistant\n",
    ]

    def make_fuzz_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", None, make_fuzz_text(4)]),
            rng.choice([make_fuzz_text(12), None]),
        )
        for conv_id in [*range(40), None]
        for turn in range(-1, 150 if conv_id == 7 else rng.randrange(1, 6))
    ]
    rows += [
        rows[0],
        rows[0],
        (3, None, "assistant", "last"),
        (50, 0, "assistant", "long \\" * 100_000),
    ]
    conversations_df = make_docs_df(
        spark, rng.sample(rows, len(rows)), TABLES["conversations"]
    )
    formatted_df = format_chats(
        turn_records(conversations_df), template, part_bytes=1000
    )

    assert_same_rows(
        audit_formatted_chats(formatted_df, template).drop("formatted_chars"),
        expected_digests(rows),
    )
    parts = formatted_df.collect()
    assert all(
        row.text.count(template.opening)
        == row.text.count(template.closing)
        == row.n_turns
        for row in parts
    )
    assert max(len(row.text) for row in parts if row.conv_id == 7) < 1300
    assert "Python" not in formatted_df._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    "markers",
    [("###", "</s>"), ("<a>", "<a>"), ("<a\\>", "<b>"), ("", "<b>"), ("[", "]")],
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_handles_empty_input_and_extra_columns(spark):
    records_df = make_docs_df(
        spark,
        [(1, 0, json.dumps({"messages": MESSAGES})), (2, None, None)],
        RECORDS_SCHEMA,
    )
    assert audit_formatted_chats(format_chats(records_df.limit(0))).count() == 0
    assert_same_rows(
        format_chats(records_df.selectExpr("*", "1 AS text", "2 AS at", "3 AS turns")),
        format_chats(records_df),
    )
    assert_preserves_extra_columns(canonical_turns, records_df)
