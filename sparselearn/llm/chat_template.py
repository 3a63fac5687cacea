"""A small, sandboxed template language for chat formats.

A template is text with ``{{ expression }}`` and these tags::

    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}

``generation`` marks what a model shall learn to write.  Expressions have
strings, integers, ``true``, ``false``, ``none``, names, ``value.key``,
``value['key']``, ``==``, ``!=``, ``<``, ``>``, ``in``, ``and``, ``or``, ``not``,
``+``, ``~`` (joins as text), parentheses and ``value | filter``.  A key is looked
up in mappings only, never among Python attributes, and nothing can be called
but the given filters.  Inside a loop, ``loop.first``, ``loop.last`` and
``loop.index`` are known.

``compile_template`` parses a template into a syntax tree, works out the constant
parts, and turns the rest into Python closures that produce pieces of output one
by one.  A loop takes its items one by one too, so a conversation needn't fit in
memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Filters = Mapping[str, Callable[[Any], Any]]
#: A piece of output, and whether the model shall learn to write it.
Piece = tuple[str, bool]


class TemplateError(ValueError):
    """The template is malformed or asks for something that isn't there."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of other expressions; lazy ones get closures."""

    function: Callable
    arguments: tuple
    lazy: bool = False


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Assign:
    name: str
    value: Any


@dataclass(frozen=True)
class Choice:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Learned:
    body: tuple


MARKS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(
    r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>\w+)|(?P<sign>==|!=|[<>+~|.\[\]()=]))"""
)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
WORDS = {"true": True, "false": False, "none": None}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _key(value: Any, key: Any) -> Any:
    if not isinstance(value, Mapping):
        raise TemplateError(f"no keys in {type(value).__name__}")
    return value.get(key)


COMPARE = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    ">": lambda a, b: a > b,
    "in": lambda a, b: a in b,
}
JOIN = {"+": lambda a, b: a + b, "~": lambda a, b: _text(a) + _text(b)}


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, filters: Filters):
        self.source, self.filters, self.tokens = source, filters, []
        at, source = 0, source.rstrip()
        while at < len(source):
            if not (found := TOKENS.match(source, at)):
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source!r}")

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError(f"a name is missing in {self.source!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> Any:
        value = self.either()
        if self.tokens:
            raise TemplateError(f"{self.tokens[0][1]!r} is too much in {self.source!r}")
        return value

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = Apply(lambda a, b: a() or b(), (left, self.both()), lazy=True)
        return left

    def both(self) -> Any:
        left = self.negated()
        while self.take("and"):
            left = Apply(lambda a, b: a() and b(), (left, self.negated()), lazy=True)
        return left

    def negated(self) -> Any:
        if self.take("not"):
            return Apply(lambda a: not a, (self.negated(),))
        left = self.joined()
        while sign := self.take(*COMPARE):
            left = Apply(COMPARE[sign], (left, self.joined()))
        return left

    def joined(self) -> Any:
        left = self.filtered()
        while sign := self.take(*JOIN):
            left = Apply(JOIN[sign], (left, self.filtered()))
        return left

    def filtered(self) -> Any:
        value = self.single()
        while True:
            if self.take("|"):
                if (name := self.name()) not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                value = Apply(self.filters[name], (value,))
            elif self.take("."):
                value = Apply(_key, (value, Constant(self.name())))
            elif self.take("["):
                value = Apply(_key, (value, self.either()))
                self.need("]")
            else:
                return value

    def single(self) -> Any:
        if self.take("("):
            value = self.either()
            self.need(")")
            return value
        if not self.tokens:
            raise TemplateError(f"{self.source!r} ends too early")
        kind, token = self.tokens.pop(0)
        if kind == "text":
            return Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        if kind == "number":
            return Constant(int(token))
        if kind == "name":
            return Constant(WORDS[token]) if token in WORDS else Name(token)
        raise TemplateError(f"{token!r} is out of place in {self.source!r}")


class _Blocks:
    """Recursive descent over the text and tags of a template."""

    def __init__(self, template: str, filters: Filters):
        self.parts, self.filters = MARKS.split(template)[::-1], filters

    def until(self, *ends: str) -> tuple[tuple, str, str]:
        """Nodes up to a tag named in ``ends``; that tag and what it says."""
        nodes: list = []
        while self.parts:
            part = self.parts.pop()
            if part.startswith("{{"):
                nodes.append(Output(_Expression(part[2:-2], self.filters).whole()))
            elif part.startswith("{%"):
                tag, _, rest = part[2:-2].strip().partition(" ")
                if tag in ends:
                    return tuple(nodes), tag, rest
                nodes.append(self.tag(tag, rest))
            elif part:
                nodes.append(Output(Constant(part)))
        if "" not in ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return tuple(nodes), "", ""

    def tag(self, tag: str, rest: str) -> Any:
        said = _Expression(rest, self.filters)
        if tag == "for":
            name = said.name()
            said.need("in")
            return Loop(name, said.whole(), self.until("endfor")[0])
        if tag == "set":
            name = said.name()
            said.need("=")
            return Assign(name, said.whole())
        if tag == "generation":
            return Learned(self.until("endgeneration")[0])
        if tag in ("if", "elif"):
            test = said.whole()
            then, end, more = self.until("elif", "else", "endif")
            other = (self.tag("elif", more),) if end == "elif" else ()
            if end == "else":
                other = self.until("endif")[0]
            return Choice(test, then, other)
        raise TemplateError(f"unknown tag {tag!r}")


def _fold(node: Any) -> Any:
    """The expression with its constant parts worked out."""
    if not isinstance(node, Apply):
        return node
    arguments = tuple(map(_fold, node.arguments))
    if all(isinstance(a, Constant) for a in arguments):
        values = [(lambda v=a.value: v) if node.lazy else a.value for a in arguments]
        return Constant(node.function(*values))
    return Apply(node.function, arguments, node.lazy)


def fold_constants(nodes: Iterable) -> tuple:
    """The same template with constants worked out, joined and decided."""
    done: list = []
    for node in nodes:
        if isinstance(node, Choice):
            test = _fold(node.test)
            then, other = fold_constants(node.then), fold_constants(node.other)
            new = (then if test.value else other) if isinstance(test, Constant) else (Choice(test, then, other),)
        elif isinstance(node, Loop):
            new = (Loop(node.name, _fold(node.items), fold_constants(node.body)),)
        elif isinstance(node, Learned):
            new = (Learned(fold_constants(node.body)),)
        else:
            value = _fold(node.value)
            new = (Assign(node.name, value) if isinstance(node, Assign) else Output(value),)
        for item in new:
            last = done[-1] if done else None
            if all(isinstance(x, Output) and isinstance(x.value, Constant) for x in (last, item)):
                done[-1] = Output(Constant(_text(last.value.value) + _text(item.value.value)))
            else:
                done.append(item)
    return tuple(done)


def _value(node: Any) -> Callable[[dict], Any]:
    if isinstance(node, Constant):
        return lambda known, value=node.value: value
    if isinstance(node, Name):
        return lambda known, name=node.name: known.get(name)
    function, arguments = node.function, tuple(map(_value, node.arguments))
    if node.lazy:
        return lambda known: function(*((lambda a=a: a(known)) for a in arguments))
    return lambda known: function(*(a(known) for a in arguments))


def _marked(items: Iterable) -> Iterator[tuple[Any, dict]]:
    """Each item with what ``loop`` says of it; reads one item ahead."""
    rest, index, nothing = iter(items), 1, object()
    item = next(rest, nothing)
    while item is not nothing:
        following = next(rest, nothing)
        yield item, {"index": index, "first": index == 1, "last": following is nothing}
        item, index = following, index + 1


def _render(nodes: tuple) -> Callable[[dict, bool], Iterator[Piece]]:
    """A closure that yields the pieces of ``nodes`` for the names known."""

    def step(node: Any) -> Callable[[dict, bool], Iterator[Piece]]:
        if isinstance(node, Output):
            value = _value(node.value)
            return lambda known, learned: iter(((_text(value(known)), learned),))
        if isinstance(node, Learned):
            body = _render(node.body)
            return lambda known, learned: body(known, True)
        if isinstance(node, Choice):
            test, then, other = _value(node.test), _render(node.then), _render(node.other)
            return lambda known, learned: (then if test(known) else other)(known, learned)
        if isinstance(node, Assign):
            value = _value(node.value)

            def assign(known: dict, learned: bool) -> Iterator[Piece]:
                known[node.name] = value(known)
                return iter(())

            return assign
        items, body = _value(node.items), _render(node.body)

        def loop(known: dict, learned: bool) -> Iterator[Piece]:
            for item, said in _marked(items(known) or ()):
                yield from body({**known, node.name: item, "loop": said}, learned)

        return loop

    steps = tuple(map(step, nodes))

    def run(known: dict, learned: bool) -> Iterator[Piece]:
        for one in steps:
            yield from one(known, learned)

    return run


def compile_template(template: str, filters: Filters | None = None) -> Callable[..., Iterator[Piece]]:
    """A function of the template's names that yields its output in pieces."""
    nodes, _, _ = _Blocks(template, filters or {}).until("")
    render = _render(fold_constants(nodes))
    return lambda **names: (piece for piece in render(names, False) if piece[0])
