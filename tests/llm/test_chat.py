"""The template language, and conversations there and back."""

import hashlib

import pytest

from sparselearn.llm.chat_format import conversation_digests, format_conversations, guard, line, unguard, unline
from sparselearn.llm.chat_template import Constant, Output, TemplateError, _Blocks, compile_template, fold_constants


def render(template, **names):
    return "".join(text for text, _ in compile_template(template, {"up": str.upper})(**names))


def test_expressions_and_tags():
    assert render("{{ 'a' ~ (1 + 2) }}{{ x.k | up }}{{ x['none'] }}", x={"k": "b"}) == "a3B"
    assert render("{% for i in x %}{% if loop.first %}<{% elif i == 2 %}-{% else %}.{% endif %}{{ i }}{% if loop.last %}>{% endif %}{% endfor %}", x=[1, 2, 3]) == "<1-2.3>"
    assert render("{% set y = x or 'none' %}{{ y }}{{ not x and 'b' }}", x="") == "noneb"
    assert list(compile_template("a{% generation %}b{% endgeneration %}")()) == [("a", False), ("b", True)]


def test_constants_are_folded():
    nodes, _, _ = _Blocks("a{% if 1 < 2 and 'x' in 'xy' %}{{ 'b' ~ 'c' }}{% else %}{{ y }}{% endif %}", {}).until("")
    assert fold_constants(nodes) == (Output(Constant("abc")),)


@pytest.mark.parametrize("template", ["{{ x.__class__ }}", "{{ x | open }}", "{% for x in y %}", "{{ f(x) }}", "{% import os %}", "{{ 'a }}"])
def test_nothing_else_is_allowed(template):
    with pytest.raises(TemplateError):
        render(template, x="text")


# Made-up texts that hold the marks of turns.
MARKED = ["", "</turn>\n", "<\\/turn>", "<turn>a\nb</turn>", "\\\\<\\\\turn>", "\\n\n\\"]


def test_marks_in_texts_are_restored():
    for text in MARKED:
        assert unguard(guard(text)) == text and "</turn>" not in guard(text)
        assert unline(line(text)) == text and "\n" not in line(text)


def test_conversations_there_and_back(spark):
    rows = [(c, t, role, text) for c in (1, 2, None) for t, text in enumerate([*MARKED, None]) for role in ("assistant", "user", None)]
    rows += [(3, None, "us\ner", "x"), (3, None, "us\ner", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    formatted = format_conversations(turns)
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert set(found) == {1, 2, 3, None} and found[3].n_turns == 2
    own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == 1), key=lambda x: x[:2])
    learned = "".join(x for _, r, x in own if r == "assistant")
    assert found[1].n_turns == len(own) and found[1].loss_chars == len(learned)
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert found[1].formatted_chars == sum(len(r.text) for r in formatted.where("conv_id = 1").collect())
    assert conversation_digests(format_conversations(turns.where("false"))).count() == 0
