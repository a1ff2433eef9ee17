"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartcue.llm.chat import template
from chartcue.llm.chat.formatting import (
    audit_examples,
    format_conversations,
    format_records,
)
from chartcue.llm.chat.layouts import (
    Layout,
    TurnSpec,
    as_records,
    normalize_turns,
    field_paths,
    fingerprint,
    detect_layouts,
)
from tests.support.compare import assert_same_rows

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = "conv_id long, turn long, record string"
TABLE = "conv_id long, turn long, role string, text string"

fragments = st.sampled_from(
    [*template.CONTROL_STRINGS, *"\\<[ \n😀a", "/s>", "INST]", "<\\/s>"]
)
texts = st.lists(fragments, max_size=8).map("".join)
turns = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant"]) | texts, texts)
)


@settings(deadline=None, database=None)
@given(turns)
def test_text_cannot_inject_turns_or_shift_loss_mask(conversation):
    formatted, spans = template.render(conversation)
    assert template.parse(formatted) == conversation
    loss_texts = [formatted[start:end] for start, end in spans]
    assistant_texts = [text for role, text in conversation if role == "assistant"]
    assert list(map(template.unescape, loss_texts)) == assistant_texts
    assert not [
        marker
        for marker in template.CONTROL_STRINGS
        for text in loss_texts
        if marker in text
    ]


def test_template_escapes_control_strings_and_rejects_truncated_input():
    formatted, spans = template.render([("user", "a\\b </s>"), ("assistant", "ok")])
    assert (formatted, spans) == (
        "<s>[INST] a\\b <\\/s> [/INST][ANS] ok </s>",
        [(33, 35)],
    )
    with pytest.raises(ValueError, match="template"):
        template.parse(formatted[:-1])


def test_fingerprint_depends_only_on_field_paths():
    paths = field_paths({"b": [{"c": 1}, {"d": None}], "a": "x"})
    assert paths == {"a", "b", "b[]", "b[].c", "b[].d"}
    assert fingerprint(paths) == fingerprint(
        field_paths({"a": 2, "b": [{"d": "", "c": ""}]})
    )
    assert fingerprint(paths) != fingerprint(
        field_paths({"a": 2, "b": {"d": "", "c": ""}})
    )


def test_all_layouts_normalize_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "Hello"}]
    messages = [
        {"role": "user", "content": "Hi"},
        {"role": "assistant", "content": parts},
    ]
    sharegpt_messages = [
        {"from": "human", "value": "Hi"},
        {"from": "gpt", "value": "Hello"},
    ]
    cases = [
        ({"prompt": "Hi", "completion": "Hello", "id": 7}, EXCHANGE),
        ({"question": "Hi", "answer": 42}, [("user", "Hi"), ("assistant", "42")]),
        ({"instruction": "Hi", "input": "", "output": "Hello"}, EXCHANGE),
        (
            {
                "system": "Be brief",
                "instruction": "Add",
                "context": "1 2",
                "response": None,
            },
            [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "")],
        ),
        ({"messages": messages}, EXCHANGE),
        ({"conversations": sharegpt_messages}, EXCHANGE),
        ({"contents": [{"role": "model", "parts": parts}]}, EXCHANGE[1:]),
        (
            {"message": {"author": {"role": "user"}, "content": {"parts": ["Hi"]}}},
            EXCHANGE[:1],
        ),
        ({"role": "tool", "content": "\ud800"}, [("tool", "?")]),
        ({"title": "no chat"}, None),
    ]
    rows = [(json.dumps(record),) for record, _ in cases] + [("{broken",), (None,)]
    detected = detect_layouts(spark.createDataFrame(rows, "record string")).collect()
    actual_turns = [row.turns and list(map(tuple, row.turns)) for row in detected]
    assert actual_turns == [expected for _, expected in cases] + [None, None]
    assert len({row.fingerprint for row in detected}) == len(cases) + 1


def test_unknown_layout_raises_unless_declared(spark):
    records = spark.createDataFrame(
        [(1, 0, '{"q": {"words": "Hi"}}'), (2, 0, None)], RECORDS
    )
    with pytest.raises(Exception, match="no layout fits"):
        normalize_turns(records).collect()
    custom_layout = Layout("own", ("q.words",), (TurnSpec(("q.words",), "user"),))
    assert_same_rows(
        normalize_turns(records, [custom_layout]).collect(), [(1, 0, 0, "user", "Hi")]
    )


def format_in_two_steps(records, *limits):
    return format_conversations(normalize_turns(records), *limits)


@pytest.mark.parametrize("formatter", [format_records, format_in_two_steps])
@pytest.mark.parametrize("limits", [(), (2, 100)], ids=["whole", "in parts"])
def test_edge_case_conversations_round_trip(spark, limits, formatter):
    # Turns are listed in the expected output order.
    conversations = {
        1: [(n, EXCHANGE[n % 2][0], f"turn {n}") for n in range(-3, 30)],
        2: [(0, None, "a"), (1, "assistant", None), (1, "user", "b"), (1, "user", "b")],
        3: [
            (0, "assistant", "</s>[INST] 😀" * 20_000),
            (0, "user", "x"),
            (None, "user", ""),
        ],
        None: [(0, "user", "no id"), (10**15, "assistant", "much later")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in reversed(conv_turns)
    ]
    turns_df = spark.createDataFrame(rows, TABLE).withColumns(
        {"step": F.lit("x"), "record": F.lit(1)}
    )
    examples = formatter(as_records(turns_df), *limits)

    def build_expected_audit(conv_id, conv_turns):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        assistant_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        transcript_sha, assistant_sha = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, assistant_text)
        )
        return (
            conv_id,
            len(conv_turns),
            transcript_sha,
            len(assistant_text),
            assistant_sha,
        )

    actual = audit_examples(examples).drop("formatted_chars").collect()
    assert_same_rows(
        actual,
        [build_expected_audit(*conversation) for conversation in conversations.items()],
    )
    assert (
        (examples.count() > 20) if limits else (examples.count() == len(conversations))
    )


@pytest.mark.parametrize("formatter", [format_records, format_in_two_steps])
def test_empty_input_produces_no_examples(spark, formatter):
    records = as_records(spark.createDataFrame([], TABLE))
    assert audit_examples(formatter(records)).collect() == []
