"""Unit tests for the template compiler and round-trip tests for chat formatting. All turns are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platepick.llm.chat import (
    INSTRUCTION_FORMAT,
    audit_conversations,
    format_conversations,
)
from platepick.llm.templates import (
    Constant,
    Emit,
    For,
    Name,
    TemplateError,
    compile_template,
    fold,
    parse,
)
from tests.llm.corpus import sorted_rows, make_prose, table, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "🍜?"},
]
TEXT_FRAGMENTS = [
    *INSTRUCTION_FORMAT.control_strings,
    "\\",
    "<",
    "/s>",
    "[",
    "INST]",
    " ",
    "\n",
    "</S>",
    "{{ 1 }}",
    "🍜",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("a { b } {# note #}{{ '}}' ~ 1 ~ none }}", "a { b } }}1"),
        ("a \n{{- 1 + 2 % 2 - -3 -}}\n b", "a4b"),
        ("{{ '<' + messages[0].content | trim | upper + '>' }}", "<HI>"),
        (
            "{{ messages[-1]['role'] }}{{ messages[7].role }}{{ messages | length }}",
            "assistant2",
        ),
        (
            "{% for m in messages %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2",
        ),
        (
            "{% if 1 > 2 %}a{% elif 'H' in messages[0].content and (0 or 3) == 3 %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set x = 1 %}{% for m in messages %}{% set x = x + 1 %}{{ x }}{% endfor %}{{ x }}",
            "221",
        ),
        (
            "{{ messages.__class__ }}{{ messages[0].content.__len__ }}{{ messages[0].items }}",
            "",
        ),
    ],
)
def test_templates_render(source, text):
    assert compile_template(source, {})(MESSAGES) == (text, [])


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('x') }}",
        "{{ __builtins__ }}",
        "{{ messages | eval }}",
        "{{ 'a' * 999999999 }}",
        "{{ '%999999999d' % 1 }}",
        "{% import os %}",
        "{% if true %}",
        "{% endfor %}",
        "{{ 'a }}",
        "{{ }}",
        "{% set eos = 1 %}",
        "{% for m in messages %}{% endfor %}{{ m }}",
    ],
)
def test_rejects_malformed_or_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"eos": "."})


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ a | upper }}-{% if b %}{{ missing }}{% else %}{{ 1 + 1 }}{% endif %}"
    source += "{% for m in messages %}<{{ a ~ m ~ '' }}{% endfor %}"
    loop = For("m", Name("messages"), [Emit(Constant("<x")), Emit(Name("m"))])
    assert repr(fold(parse(source), {"a": "x", "b": False})) == repr(
        [Emit(Constant("X-2")), loop]
    )


def test_renders_optional_generation_prompt_with_code_point_spans():
    prompt_format = replace(
        INSTRUCTION_FORMAT,
        constants={**INSTRUCTION_FORMAT.constants, "add_generation_prompt": True},
    )
    rendered = compile_template(prompt_format.template, prompt_format.constants)(
        MESSAGES
    )
    assert rendered == ("<s>[INST]  Hi  [/INST][ANSWER]🍜?</s>[ANSWER]", [(30, 32)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
def test_escaping_prevents_control_token_injection(turns):
    chat = INSTRUCTION_FORMAT
    messages = [
        {"role": chat.escape(role), "content": chat.escape(text)}
        for role, text in turns
    ]
    assert not any(
        control in message["content"]
        for message in messages
        for control in chat.control_strings
    )
    assert (
        chat.turns(compile_template(chat.template, chat.constants)(messages)[0])
        == turns
    )


def expected_audits(rows: list[tuple]) -> list[tuple]:
    normalized = sorted(
        (str(conv_id), turn is None, turn, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    audits = []
    for conv_id, conv_rows in groupby(normalized, lambda row: row[-1]):
        turns = [row[3:5] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        audits.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return audits


def test_edge_case_and_oversized_conversations_round_trip(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], make_prose(turn, 9) + "</s>\\")
        for turn in range(900, 0, -1)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, None, "tool", None),
        (2, 5, None, ""),
        (2, 0, "user", "a"),
    ]
    rows += [
        (None, 1, "assistant", make_prose(1, 40_000)),
        (None, 0, "system", "🍜"),
        (3, 0, "assistant", None),
    ]
    turns = with_conflicting_columns(
        table(spark, TURN_SCHEMA, rows), "key", "part", "message", "content"
    )
    formatted = format_conversations(turns, part_bytes=10_000)
    assert formatted.filter("conv_id = 1 AND length(text) < 10000").count() > 10
    assert sorted_rows(
        row[:5] for row in audit_conversations(formatted).collect()
    ) == sorted_rows(expected_audits(rows))


@pytest.mark.parametrize(
    ("template", "is_cut"),
    [
        (INSTRUCTION_FORMAT.template, True),
        (
            "{% set n = messages | length %}<{% for m in messages %}{{ '^' if loop.first }}{{ loop.index0 }}/{{ n }}"
            "{{ messages[0].content ~ messages[-2].content ~ messages[99].role }}"
            "{% generation %}{{ m.content }}{% endgeneration %}{{ ',' if not loop.last }}{% endfor %}"
            "{{ messages[1].content }}>",
            True,
        ),
        (
            "{% for m in messages %}{{ messages[loop.index0 - 1].content }}{% endfor %}",
            False,
        ),
        (
            "{% for m in messages %}{{ m.role }}{% endfor %}{% for m in messages %}{{ m.content }}{% endfor %}",
            False,
        ),
        (
            "{% generation %}{% for m in messages %}{{ m.content }}{% endfor %}{% endgeneration %}",
            False,
        ),
    ],
    ids=["instruction", "fixed places", "turn before", "two loops", "one span"],
)
def test_concatenated_parts_match_full_conversation(spark, template, is_cut):
    chat = replace(INSTRUCTION_FORMAT, template=template)
    turn_counts = {1: 40, None: 25, 2: 2}
    # Synthetic turns.
    rows = [
        (
            conv_id,
            turn,
            ["user", "assistant"][turn % 2],
            make_prose(turn + num_turns, 5) + "🍜</s>",
        )
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    formatted = format_conversations(
        table(spark, TURN_SCHEMA, rows[::-1]), chat, part_bytes=1000
    ).collect()
    for conv_id in turn_counts:
        parts, text, spans = (
            sorted(
                (row for row in formatted if row.conv_id == conv_id),
                key=lambda row: row.part,
            ),
            "",
            [],
        )
        for part in parts:
            spans += [
                (len(text) + start, len(text) + end) for start, end in part.loss_spans
            ]
            text += part.text
        messages = [
            {"role": row[2], "content": chat.escape(row[3])}
            for row in rows
            if row[0] == conv_id
        ]
        assert (text, spans) == compile_template(template, chat.constants)(messages)
        assert (len(parts) > 1) == (is_cut and conv_id != 2)


def test_handles_empty_input(spark):
    assert (
        audit_conversations(format_conversations(table(spark, TURN_SCHEMA, []))).count()
        == 0
    )


@pytest.mark.parametrize(
    "source",
    [
        "{% set a = 'x' %}" + "{% set a = a ~ a %}" * 60,
        "{% set a = messages %}" + "{% set a = a + a %}" * 60,
        "{% for a in '0123456789' %}" * 20 + "{% endfor %}" * 20,
        "{% for a in '0123456789' %}" * 4 + "x" * 1000 + "{% endfor %}" * 4,
        "{{ " + "(" * 5000 + "1" + ")" * 5000 + " }}",
        r"{{ '\N{no such name}' }}",
    ],
    ids=["text", "list", "loops", "output", "nesting", "escape"],
)
def test_raises_on_resource_limit_or_invalid_escape(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})([{"role": "user", "content": ""}])


def test_render_budget_scales_with_message_size():
    render = compile_template(
        "{% for message in messages %}{{ message.content | upper }}{% endfor %}", {}
    )
    assert render([{"role": "user", "content": "x" * 5_000_000}])[0] == "X" * 5_000_000


def test_replaces_invalid_utf8_bytes(spark):
    # A synthetic turn with deliberately invalid UTF-8.
    turns = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, string(X'72FF') AS role, string(X'61C362') AS text"
    )
    assert (
        format_conversations(turns).first().text
        == "<s>[ROLE]r\ufffd[/ROLE]a\ufffdb</s>"
    )
