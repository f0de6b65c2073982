"""Tests for the template language and conversation round trips. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltrail.llm.chat_format import (
    INSTRUCT,
    ChatTemplate,
    conversation_digests,
    format_conversations,
    unescape,
)
from celltrail.llm.template_compiler import (
    STANDARD_FILTERS,
    compile_template,
    fold_constants,
)
from celltrail.llm.template_syntax import (
    Body,
    Constant,
    Name,
    Output,
    TemplateError,
    parse,
)
from tests.llm.support import stored
from tests.support import collect_rows, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *INSTRUCT.controls.values(),
    *"\\[]<>/s\n😀",
    "INST]",
    "{{ begin }}",
]


def compute_digests(rows) -> Counter:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    digests = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[
            conv_id,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        ] += 1
    return digests


@pytest.mark.parametrize(
    ("source", "output"),
    [
        ("a {{ name | upper }}{# no #} {{ missing }}{{ '}}\\n' }}", "a BO }}\n"),
        ("a \n {{- 1 + 7 % 4 - -1 -}} \n b", "a5b"),
        (
            "{% if n > 2 %}x{% elif n in [1, 2] and not none %}y{% else %}z{% endif %}",
            "y",
        ),
        ("{{ 'a' if n == 1 else none or name ~ n }}{{ 'b' if false }}", "Bo2"),
        (
            "{% for c in name %}{{ loop.index }}{{ c }}{{ '.' if loop.last }}{% endfor %}",
            "1B2o.",
        ),
        (
            "{% set n = name[-1] %}{% for c in [1] %}{% set n = c %}{% endfor %}{{ n }}",
            "o",
        ),
        ("{{ user.name | replace('A', 'E') }}{{ user['age'] | default('?') }}", "El?"),
    ],
)
def test_template_renders_expected_output(source, output):
    fragments = compile_template(source)(name="Bo", n=2, user={"name": "Al"})
    assert "".join(text for text, _ in fragments) == output


def test_constant_folding():
    source = "a{% if end | length > 1 %}{{ end ~ 1 + '!' }}{% else %}{{ never }}{% endif %}b{{ x }}"
    folded = fold_constants(parse(source, STANDARD_FILTERS), {"end": "</s>"})
    assert folded == Body((Output(Constant("a</s>1!b")), Output(Name("x"))))


@pytest.mark.parametrize(
    "source",
    [
        "{{ name.__class__ }}",
        "{{ name.upper() }}",
        "{{ open('file') }}",
        "{{ name | eval }}",
        "{{ name * 999999999 }}",
        "{% import 'os' %}",
        "{% if name %}",
        "{% endfor %}",
        "{{ name",
        "{{ [1, }}",
        "{{ [name] }}",
        "{% set end = 1 %}",
    ],
)
def test_rejects_invalid_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        list(compile_template(source, {"end": "</s>"})(name="Bo"))


@settings(database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_strings(text):
    escaped = INSTRUCT.escape(text)
    assert unescape(escaped) == text
    assert not any(control in escaped for control in INSTRUCT.controls.values())


def test_formats_text_and_loss_mask_for_single_conversation(spark):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 1, "user", "[INST]"),
        (1, 0, "system", "Hi"),
    ]
    ((*_, is_whole, text, mask),) = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows)
    ).collect()
    assert (
        text == r"<s>[ROLE]system[SAYS]Hi[/ROLE][INST][\INST][/INST][REPLY]😀<\/s></s>"
    )
    assert is_whole and [text[start:end] for start, end in mask] == [r"😀<\/s>"]


def test_formatted_conversations_round_trip(spark, small_tables):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", "[SAYS]", "", None]
    rows = stored(small_tables, "conversations", "conv_id", "turn", "role", "text")
    for _ in range(3_000):
        conv_id = rng.choice([None, -5, rng.randrange(300)])
        turn = rng.choice([None, *range(9)])
        text = rng.choice(
            [None, "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(9)))]
        )
        rows.append((conv_id, turn, rng.choice(roles), text))
    rows += [*rows[:20], (400, 0, "assistant", "long\\" * 200_000)]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS block"
    )
    formatted_df = format_conversations(turns_df, block_turns=4, part_chars=500)
    assert formatted_df.filter("conv_id = -5").count() > 20
    assert collect_rows(
        conversation_digests(formatted_df).drop("formatted_chars")
    ) == compute_digests(rows)


def test_long_conversation_renders_consistently_across_tasks(spark):
    loop_body = (
        "{{ '(' if loop.first }}{{ loop.index }}{{ m.text }}{{ ')' if loop.last }}"
    )
    template = ChatTemplate(
        f"head{{% for m in messages %}}{loop_body}{{% endfor %}}tail", {}
    )
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 3 * i, "user", ",") for i in range(2_000)]
    )
    parts = sorted(format_conversations(turns_df, template).collect())
    assert len(parts) == 6
    expected_body = "".join(f"{i}," for i in range(1, 2_001))
    assert "".join(part.text for part in parts) == f"head({expected_body})tail"


def test_rejects_template_that_iterates_messages_twice(spark):
    template = ChatTemplate("{% for m in messages %}{{ m.text }}{% endfor %}" * 2, {})
    with pytest.raises(Exception, match="only once"):
        format_conversations(
            make_df(spark, TURNS_SCHEMA, [(1, 1, "user", "a")]), template
        ).collect()
