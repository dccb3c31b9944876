"""Tests for the chat template compiler and conversation formatting round trips.

All chat turns are synthetic.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from revmill.llm.chat import (
    STANDARD_CONTROLS,
    ControlStrings,
    compute_conversation_digests,
    format_conversations,
)
from revmill.llm.chat_template import ChatTemplate, Constant, Field, TemplateError
from tests.llm.support import documents
from tests.support import create_df, sort_rows, collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "🙂!"},
]
FRAGMENTS = [
    *STANDARD_CONTROLS.strings,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "INST]",
    "\n",
    "é🙂",
    "$0 %s",
]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def generate_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ upper(m.role) + ':' + trim(m['content']) }}",
            "SYSTEM:Be brief.USER:HiASSISTANT:🙂!",
        ),
        (
            "{{ loop.index - 1 }}/{{ loop.length }}{{ '' if loop.last else ',' }}",
            "0/3,1/3,2/3",
        ),
        (
            "{% if loop.first %}a{% elif loop.index % 2 == 0 %}b{% else %}c{% endif %}",
            "abc",
        ),
        (
            "{% if m.role in ['user', 'tool'] or not length(m.content) < 5 %}x{% endif %}",
            "xx",
        ),
        (" {#- remark -#} \n {{- '.' }} ", ". . . "),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert ChatTemplate(wrap_in_message_loop(body)).render(MESSAGES) == (expected, [])


def test_constants_are_folded():
    source = (
        "{{ a + 'b' }}{% if n > 1 %}c{% else %}d{% endif %}"
        + wrap_in_message_loop("<{{ a }}>{{ m.role }}")
    )
    template = ChatTemplate(source, {"a": "A", "n": 2})
    assert template.tree == ((Constant("Abc"),), (Constant("<A>"), Field("role")), ())


def test_partial_renders_match_full_render_and_mark_generation_spans():
    body = "{% if loop.index > 1 %}{% generation %}{{ m.content }}{% endgeneration %}{% endif %}|"
    template = ChatTemplate(f"({wrap_in_message_loop(body)})")
    assert template.render(MESSAGES) == ("(|Hi|🙂!|)", [(2, 4), (5, 7)])
    assert template.render(MESSAGES[:2], 0, 3) == ("(|Hi|", [(2, 4)])
    assert template.render(MESSAGES[2:], 2, 3) == ("🙂!|)", [(0, 2)])


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.role.upper() }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ [x for x in messages] }}"),
        wrap_in_message_loop("{{ 'a' * 999999999 }}"),
        wrap_in_message_loop("{{ '%999999999s' % 'a' }}"),
        wrap_in_message_loop("{{ }}"),
        wrap_in_message_loop("{{ m.role"),
        wrap_in_message_loop("{% if m.role %}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.role }}",
        "no loop",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def test_control_string_escaping_round_trips(spark):
    rng = random.Random(7)
    texts_df = create_df(
        spark, [(generate_edge_case_text(rng),) for _ in range(3_000)], "text string"
    )
    escaped_df = texts_df.withColumn("escaped", STANDARD_CONTROLS.escape("text"))
    restored_df = escaped_df.withColumn(
        "restored", STANDARD_CONTROLS.unescape("escaped")
    )
    for text, escaped, restored in restored_df.collect():
        assert restored == text
        assert not any(control in escaped for control in STANDARD_CONTROLS.strings)


@pytest.mark.parametrize("strings", [(), ("<",), ("<<SYS>>",), ("<a\\b>",)])
def test_rejects_control_strings_that_cannot_round_trip(strings):
    with pytest.raises(ValueError):
        ControlStrings(strings)


def test_formats_conversation_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "no</s>"), (1, 0, "user", "C:\\dir")]
    (actual,) = collect_sorted_rows(
        format_conversations(create_df(spark, rows, TURN_SCHEMA)), "text", "loss_spans"
    )
    text = "<s><|turn|>user<|says|>C:\\dir</s><|turn|>assistant<|says|>no<\\/s></s>"
    assert actual == (text, [(text.index("no"), len(text) - 4)])


@pytest.mark.parametrize("part_turns", [4, 1_000])
def test_conversations_round_trip_exactly(splitting, part_turns):
    rng = random.Random(8)
    roles = ["user", "assistant", "assistant", "system", None, "tool<|says|>\n"]
    rows = [
        (rng.choice([0] * 20 + [None, *range(40)]), rng.choice([None, *range(30)]))
        + (rng.choice(roles), generate_edge_case_text(rng) or None)
        for _ in range(400)
    ]
    rows += [*rows[:20], (41, 0, "assistant", "long " * 100_000)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        expected.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))

    turns_df = documents(splitting, rows, TURN_SCHEMA).withColumns(
        {"part": lit(9), "key": lit(9)}
    )
    digests_df = compute_conversation_digests(
        format_conversations(turns_df, part_turns=part_turns)
    )
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == sort_rows(
        expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(create_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
