"""A small sandboxed template language for chats, compiled to Python closures.

Text is copied; ``{{ value }}`` writes a value, escaped. Statements are ``{% for x in xs %}``, ``{% if a %}``,
``{% elif b %}``, ``{% else %}`` and ``{% generation %}``, which marks what a model should learn to write; each
ends with its ``{% end... %}``. Values are names, ``name.key``, strings, numbers, ``true``, ``false``, ``none``,
``a == b``, ``a != b``, ``not``, ``and``, ``or``, ``a ~ b`` (joined texts) and parentheses. Keys are looked up in
dictionaries alone, so a template can't reach Python objects. In a loop, ``loop.first``, ``loop.last`` and
``loop.index`` are known.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

Scope = dict[str, Any]
#: A piece of output and whether a model should learn it; ``None`` marks a turn's end, where output may be cut.
Piece = tuple[str, bool] | None
Renderer = Callable[[Scope], Iterator[Piece]]

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#.*?#\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[().~]))""")


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Lookup:
    name: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class Operation:
    operator: str
    values: tuple[Any, ...]


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Condition:
    value: Any
    then: tuple[Any, ...]
    otherwise: tuple[Any, ...]


@dataclass(frozen=True)
class Loop:
    name: str
    values: Any
    body: tuple[Any, ...]


@dataclass(frozen=True)
class Generation:
    body: tuple[Any, ...]


_OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: _as_text(a) + _as_text(b),
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


class _Values:
    """Reads one expression; every level of binding is a method."""

    def __init__(self, source: str) -> None:
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            token = _TOKENS.match(source, at)
            if not token:
                raise ValueError(f"can't read {source[at:]!r} in a template")
            self.tokens.append(token.group(token.lastindex))
            at = token.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and (not wanted or self.tokens[0] in wanted) else None

    def whole(self) -> Any:
        value = self.binary(("or",), ("and",), ("==", "!="), ("~",))
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0]!r} in {self.source!r}")
        return value

    def binary(self, operators: tuple[str, ...], *tighter: tuple[str, ...]) -> Any:
        below = (lambda: self.binary(*tighter)) if tighter else self.single
        value = below()
        while operator := self.take(*operators):
            value = fold(Operation(operator, (value, below())))
        return value

    def single(self) -> Any:
        if self.take("not"):
            return fold(Operation("not", (self.single(),)))
        if self.take("("):
            value = self.binary(("or",), ("and",), ("==", "!="), ("~",))
            if not self.take(")"):
                raise ValueError(f"missing ) in {self.source!r}")
            return value
        token = self.take()
        if token is None or not re.match(r"""["'\w]""", token):
            raise ValueError(f"a value is missing in {self.source!r}")
        if token[0] in "\"'":
            return Constant(token[1:-1])
        if token.isdigit():
            return Constant(int(token))
        if token.lower() in ("true", "false", "none"):
            return Constant({"true": True, "false": False, "none": None}[token.lower()])
        keys = []
        while self.take("."):
            keys.append(self.take() or "")
        return Lookup(token, tuple(keys))


def fold(node: Operation) -> Operation | Constant:
    """An operation on constants becomes its result."""
    if all(isinstance(v, Constant) for v in node.values):
        return Constant(_OPERATORS[node.operator](*(v.value for v in node.values)))
    return node


def parse(source: str) -> tuple[Any, ...]:
    """The syntax tree of a template, with constants folded and neighbouring texts joined."""
    parts: list[tuple[str, str]] = []
    at = 0
    for match in _PARTS.finditer(source):
        parts.append(("text", source[at : match.start()]))
        at = match.end()
        if match[1] is not None:
            parts.append(("value", match[1]))
        elif match[2] is not None:
            parts.append(("statement", match[2].strip()))
    parts.append(("text", source[at:]))
    tree, end = _body(parts)
    if end:
        raise ValueError(f"unexpected {end!r} in a template")
    return tree


def _body(parts: list[tuple[str, str]]) -> tuple[tuple[Any, ...], str]:
    """Nodes up to the statement that ends or divides the body, and that statement."""
    nodes: list[Any] = []

    def add(*found: Any) -> None:
        for node in found:
            if isinstance(node, Text) and nodes and isinstance(nodes[-1], Text):
                nodes[-1] = Text(nodes[-1].text + node.text)
            elif node != Text(""):
                nodes.append(node)

    while parts:
        kind, content = parts.pop(0)
        if kind == "text":
            add(Text(content))
        elif kind == "value":
            value = _Values(content).whole()
            add(Text(_as_text(value.value)) if isinstance(value, Constant) else Output(value))
        elif content.startswith("for "):
            loop = re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", content, re.DOTALL)
            body, end = _body(parts)
            if not loop or end != "endfor":
                raise ValueError(f"can't read {content!r} or its end")
            add(Loop(loop[1], _Values(loop[2]).whole(), body))
        elif content.startswith("if "):
            add(*_condition(content[3:], parts))
        elif content == "generation":
            body, end = _body(parts)
            if end != "endgeneration":
                raise ValueError("generation isn't ended")
            add(Generation(body))
        else:
            return tuple(nodes), content
    return tuple(nodes), ""


def _condition(test: str, parts: list[tuple[str, str]]) -> tuple[Any, ...]:
    value = _Values(test).whole()
    then, end = _body(parts)
    otherwise: tuple[Any, ...] = ()
    if end.startswith("elif "):
        otherwise = _condition(end[5:], parts)
    else:
        if end == "else":
            otherwise, end = _body(parts)
        if end != "endif":
            raise ValueError("if isn't ended")
    if isinstance(value, Constant):
        return then if value.value else otherwise
    return (Condition(value, then, otherwise),)


def _value(node: Any) -> Callable[[Scope], Any]:
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Lookup):

        def look_up(scope: Scope) -> Any:
            value = scope.get(node.name)
            for key in node.keys:
                value = value.get(key) if isinstance(value, dict) else None
            return value

        return look_up
    if node.operator in ("and", "or"):
        left, right = map(_value, node.values)
        return (lambda scope: left(scope) and right(scope)) if node.operator == "and" else (lambda scope: left(scope) or right(scope))
    operation, values = _OPERATORS[node.operator], [_value(v) for v in node.values]
    return lambda scope: operation(*(value(scope) for value in values))


def _renderer(nodes: tuple[Any, ...], escape: Callable[[str], str], learn: bool) -> Renderer:
    steps: list[Renderer] = [_step(node, escape, learn) for node in nodes]

    def render(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


def _step(node: Any, escape: Callable[[str], str], learn: bool) -> Renderer:
    if isinstance(node, Text):
        return lambda scope: iter(((node.text, learn),))
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: iter(((escape(_as_text(value(scope))), learn),))
    if isinstance(node, Generation):
        return _renderer(node.body, escape, True)
    if isinstance(node, Condition):
        test, then, otherwise = _value(node.value), _renderer(node.then, escape, learn), _renderer(node.otherwise, escape, learn)
        return lambda scope: then(scope) if test(scope) else otherwise(scope)
    values, body = _value(node.values), _renderer(node.body, escape, learn)

    def loop(scope: Scope) -> Iterator[Piece]:
        rest = iter(values(scope) or ())
        item, index = next(rest, rest), 1
        while item is not rest:
            following = next(rest, rest)
            known = {"first": index == 1, "last": following is rest, "index": index}
            yield from body(scope | {node.name: item, "loop": known})
            yield None
            item, index = following, index + 1

    return loop


def compile_template(source: str, escape: Callable[[str], str]) -> Callable[[Iterable[dict[str, Any]]], Iterator[Piece]]:
    """A function that renders ``messages``, an iterable that is read once, piece by piece."""
    render = _renderer(parse(source), escape, False)
    return lambda messages: render({"messages": messages})
