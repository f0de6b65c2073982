"""Parser and syntax tree for chat templates: a small, sandboxed subset of Jinja.

    {{ value }}    {# comment #}    {% set name = value %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for item in items %} ... {% endfor %}     with loop.index, .index0, .first and .last
    {% generation %} ... {% endgeneration %}     text the model is trained to generate

A hyphen just inside a tag strips the whitespace on that side. Expressions are strings, integers,
lists, `true`, `false`, `none` and variables, with `a.b`, `a[b]`, `a | filter(b)`, `% + - ~`,
comparisons, `in`, `not`, `and`, `or` and `a if b else c`.

A template can access only the data and filters passed to it: there are no function calls, no Python
attribute access, no imports, and no loops except over that data.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or attempts an operation the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, filter or lookup, evaluated as a pure function of its arguments."""

    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or statement. Only the selected branch is evaluated."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Output:
    value: "Node"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Node"


@dataclass(frozen=True)
class Loop:
    name: str
    items: "Node"
    body: "Node"


@dataclass(frozen=True)
class Generation:
    body: "Node"


@dataclass(frozen=True)
class Body:
    steps: tuple["Node", ...]


Node = (
    Constant | Name | Apply | Conditional | Output | Assign | Loop | Generation | Body
)


def as_text(value: object) -> str:
    """Render a string or integer as text, and `None` as an empty string."""
    if not isinstance(value, str | int | None):
        raise TemplateError("only strings, integers and none can be printed")
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, str | tuple) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    raise TemplateError(f"cannot look up {key!r} in a {type(container).__name__}")


def _modulo(number: object, divisor: object) -> int:
    return operator.index(number) % operator.index(divisor)


def _make_list(*items: object) -> tuple:
    return items


_LITERALS = {"true": True, "false": False, "none": None}
#: Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, items: item in items,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: as_text(left) + as_text(right)},
    {"%": _modulo},
)
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{(?:{_STRING_PATTERN}|[^'\"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'\"])*?%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_EOF = "the end"


def _tokenize(source: str) -> Iterator[str | Constant]:
    """Yield literal text as `Constant` nodes, and each tag's delimiters and tokens as strings."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"{unclosed[0]} is never closed")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield Constant(text.rstrip() if tag[2:3] == "-" else text)
        if tag[:2] in ("{{", "{%"):
            tag_content = tag[2:-2].removeprefix("-").removesuffix("-")
            yield from (tag[:2], *_TOKEN_PATTERN.findall(tag_content), tag[-2:])
    yield from (_EOF, _EOF)


class _Parser:
    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self._ahead = deque(_tokenize(source))
        self._filters = filters

    def accept(self, *tokens: str) -> bool:
        if matched := all(self._ahead[i] == token for i, token in enumerate(tokens)):
            for _ in tokens:
                self._ahead.popleft()
        return matched

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self.accept(token):
                raise TemplateError(
                    f"expected {' '.join(tokens)}, found {self._ahead[0]}"
                )

    def name(self) -> str:
        if not (
            isinstance(token := self._ahead.popleft(), str) and token.isidentifier()
        ):
            raise TemplateError(f"expected a name or value, found {token}")
        return token

    def body(self, *end_tokens: str) -> Body:
        statements = tuple(iter(self.step, None))
        self.expect(*end_tokens)
        return Body(statements)

    def step(self) -> Node | None:
        if isinstance(self._ahead[0], Constant):
            return Output(self._ahead.popleft())
        if self.accept("{{"):
            return Output(self.value("}}"))
        if self.accept("{%", "if"):
            return self.branches()
        if self.accept("{%", "for"):
            name = self.name()
            self.expect("in")
            return Loop(name, self.value("%}"), self.body("{%", "endfor", "%}"))
        if self.accept("{%", "set"):
            name = self.name()
            self.expect("=")
            return Assign(name, self.value("%}"))
        if self.accept("{%", "generation", "%}"):
            return Generation(self.body("{%", "endgeneration", "%}"))
        return None

    def branches(self) -> Conditional:
        test, then = self.value("%}"), self.body()
        if self.accept("{%", "elif"):
            return Conditional(test, then, self.branches())
        self.accept("{%", "else", "%}")
        return Conditional(test, then, self.body("{%", "endif", "%}"))

    def value(self, *end_tokens: str) -> Node:
        node = self.either()
        if self.accept("if"):
            test = self.either()
            node = Conditional(
                test, node, self.value() if self.accept("else") else Constant(None)
            )
        self.expect(*end_tokens)
        return node

    def either(self) -> Node:
        left = self.both()
        return Conditional(left, left, self.either()) if self.accept("or") else left

    def both(self) -> Node:
        left = self.negation()
        return Conditional(left, self.both(), left) if self.accept("and") else left

    def negation(self) -> Node:
        return (
            Apply(operator.not_, (self.negation(),))
            if self.accept("not")
            else self.operation(0)
        )

    def operation(self, precedence: int) -> Node:
        if precedence == len(_OPERATORS):
            return self.selection()
        node = self.operation(precedence + 1)
        while self._ahead[0] in _OPERATORS[precedence]:
            function = _OPERATORS[precedence][self._ahead.popleft()]
            node = Apply(function, (node, self.operation(precedence + 1)))
        return node

    def selection(self) -> Node:
        node = self.atom()
        while True:
            if self.accept("."):
                node = Apply(_get_item, (node, Constant(self.name())))
            elif self.accept("["):
                node = Apply(_get_item, (node, self.value("]")))
            elif self.accept("|"):
                if (name := self.name()) not in self._filters:
                    raise TemplateError(f"there is no filter {name}")
                filter_args = self.values(")") if self.accept("(") else ()
                node = Apply(self._filters[name], (node, *filter_args))
            else:
                return node

    def values(self, end_token: str) -> tuple[Node, ...]:
        nodes = []
        while not self.accept(end_token):
            if nodes:
                self.expect(",")
            nodes.append(self.value())
        return tuple(nodes)

    def atom(self) -> Node:
        if self.accept("("):
            return self.value(")")
        if self.accept("["):
            return Apply(_make_list, self.values("]"))
        if self.accept("-"):
            return Apply(operator.neg, (self.atom(),))
        if re.fullmatch(
            rf"{_STRING_PATTERN}|0|[1-9][0-9]*", str(self._ahead[0]), re.DOTALL
        ):
            return Constant(
                ast.literal_eval(self._ahead.popleft().replace("\n", r"\n"))
            )
        name = self.name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)


def parse(source: str, filters: Mapping[str, Callable]) -> Body:
    """Parse a template into a syntax tree, allowing only the given filters."""
    return _Parser(source, filters).body(_EOF)
