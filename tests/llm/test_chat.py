"""All chat turns in these tests are synthetic."""

import json
import random

from pyspark.sql import functions as F

from aerolag.llm.chat_format import (
    CONTROL_STRINGS,
    audit_chats,
    format_chats,
    parse_turns,
)
from aerolag.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    MessageTurns,
    with_canonical_turns,
    find_unknown_layouts,
)
from tests.llm.corpora import table

SCHEMA = "conv_id long, part long, record string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def make_records(spark, *payloads):
    return table(
        spark,
        [(conv_id, 0, json.dumps(payload)) for conv_id, payload in enumerate(payloads)],
        SCHEMA,
    )


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_each_layout_maps_to_canonical_turns(spark):
    speaker_turns = [
        {"from": "human", "value": "Hi"},
        {"value": "Hello", "from": "gpt"},
    ]
    cases = [
        (
            {**messages(EXCHANGE), "prompt": "Hi", "meta": {"role": "x"}},
            "messages",
            EXCHANGE,
        ),
        ({"conversations": speaker_turns}, "speakers", EXCHANGE),
        ({"completion": "Hello", "prompt": "Hi", "system": ""}, "completion", EXCHANGE),
        (
            {"system": "Be kind", "prompt": "Hi", "response": "Hello"},
            "response",
            [("system", "Be kind"), *EXCHANGE],
        ),
        (
            {"question": "Hi", "answer": 42},
            "question",
            [("user", "Hi"), ("assistant", "42")],
        ),
        (
            {"instruction": "Do", "input": "1", "output": None},
            "instruction",
            [("user", "Do\n\n1"), ("assistant", "")],
        ),
        ({"role": None, "text": "Hi"}, "single_turn", [("", "Hi")]),
        ({"prompt": "Hi"}, None, None),
        ([1, 2], None, None),
    ]
    mapped = with_canonical_turns(
        make_records(spark, *(payload for payload, *_ in cases))
    ).orderBy("conv_id")
    assert mapped.select("layout", "turns").collect() == [
        (layout, turns) for _, layout, turns in cases
    ]


def test_unknown_layout_is_reported_until_declared(spark):
    records = make_records(
        spark, {"log": {"lines": [{"by": {"name": "bot"}, "said": "Hello"}]}}
    )
    assert find_unknown_layouts(records).collect() == [
        (["log", "log.lines", "log.lines.by", "log.lines.said"], 1)
    ]
    layouts = [
        *LAYOUTS,
        Layout(
            "log", [MessageTurns("log.lines", "by.name", "said", {"bot": "assistant"})]
        ),
    ]
    assert with_canonical_turns(records, layouts).first().turns == [
        ("assistant", "Hello")
    ]


def test_turns_round_trip_and_loss_spans_cover_only_assistant_turns(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<|>\\/s[\n\r é🛫", "</s>\n<|user|>\n", "$1"]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_string()]), random_string())
            for _ in range(i % 6 + 1)
        ]
        for i in range(400)
    ]
    chats += [
        [("assistant", "é" * 1_000_000)],
        [("assistant", str(i)) for i in range(5000)],
    ]
    examples = format_chats(make_records(spark, *map(messages, chats)))
    examples = examples.withColumn("turns", parse_turns(F.col("formatted"))).join(
        audit_chats(examples), "conv_id"
    )
    rows = examples.orderBy("conv_id").collect()
    assert [row.turns for row in rows] == chats
    for row, chat in zip(rows, chats):
        assistant_texts = [text for role, text in chat if role == "assistant"]
        span_texts = [
            row.formatted[span.start : span.start + span.length]
            for span in row.loss_spans
        ]
        assert [text.replace("\\", "") for text in span_texts] == [
            text.replace("\\", "") for text in assistant_texts
        ]
        assert not any(
            control in text for text in span_texts for control in CONTROL_STRINGS
        )
        assert (row.n_turns, row.loss_chars) == (
            len(chat),
            len("".join(assistant_texts)),
        )


def test_orders_edge_case_records_deterministically_and_counts_unparsed_records(spark):
    def user_record(text):
        return json.dumps({"role": "user", "text": text})

    rows = [
        (1, None, user_record("last")),
        (1, 2, user_record("b")),
        (1, 2, user_record("a")),
        (1, 2, user_record("a")),
        (1, 0, '{"cut'),
    ]
    examples = format_chats(
        table(spark, [*rows, (2, 0, None), (None, 0, user_record(None))], SCHEMA)
    )
    parsed = examples.select(
        "conv_id",
        parse_turns(F.col("formatted"))["text"],
        "loss_spans",
        "unread_records",
    )
    expected = [
        (None, [""], [], 0),
        (1, ["a", "a", "b", "last"], [], 1),
        (2, [], [], 1),
    ]
    assert parsed.orderBy("conv_id").collect() == expected


def test_empty_input_returns_no_examples(spark):
    assert audit_chats(format_chats(table(spark, [], SCHEMA))).count() == 0


def test_extracts_text_from_multipart_content(spark):
    # Synthetic turns. The last turn's content is a string that only looks like a JSON array.
    parts = [
        {"type": "text", "text": "Look."},
        {"type": "image", "file": "wing.png"},
        "What is it?",
    ]
    messages = [
        {"role": "user", "content": content} for content in (parts, [], '["a wing"]')
    ]
    records = spark.createDataFrame(
        [(json.dumps({"messages": messages}),)], "record string"
    )
    assert [turn.text for turn in with_canonical_turns(records).first().turns] == [
        "Look.\n\nWhat is it?",
        "",
        '["a wing"]',
    ]
