"""A small template language for chat formats, compiled to Python closures.

    {{ expression }}                          insert a value
    {% for x in list %} ... {% endfor %}      with loop.first, loop.last and loop.index
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}  text that a model should learn
    {# comment #}

A minus inside an opening or closing mark (``{%-``, ``-}}``) drops the white space
before or behind it.

Expressions have strings, integers, ``true``, ``false``, ``none``, names,
``a.b`` and ``a['b']``, ``value | filter``, ``+``, ``==``, ``!=``, ``not``,
``and`` and ``or``. Templates are safe to take from others: they can read the
mappings they are given and call the named filters, and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

# A part ends with the mark that it began with: ``{{ }}``, ``{% %}`` or ``{# #}``.
_PART = re.compile(r"\{(?:(?P<kind>[%#])|\{)(?P<before>-?)(?P<inside>.*?)(?P<after>-?)(?(kind)(?P=kind)|\})\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()\[\]]))""")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}

Scope = Mapping[str, Any]
# Rendered text and whether it is to be learned; None marks the end of a loop's turn.
Segment = tuple[str, bool] | None
Render = Callable[[Scope, bool], Iterator[Segment]]


class TemplateError(ValueError):
    """The template is not well formed, or asks for something that is not there."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree: its kind, its own value and its children."""

    kind: str
    value: Any = None
    parts: tuple = ()


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, Any]] = []
        place, source = 0, source.strip()
        while place < len(source):
            match = _TOKEN.match(source, place)
            if not match:
                raise TemplateError(f"unexpected {source[place:place + 10]!r} in {source!r}")
            string, number, name, sign = match.groups()
            if string:
                text = re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), string[1:-1], flags=re.S)
                self.tokens.append(("const", text))
            elif number:
                self.tokens.append(("const", int(number)))
            elif name in _CONSTANTS:
                self.tokens.append(("const", _CONSTANTS[name]))
            else:
                self.tokens.append(("name", name) if name else ("sign", sign))
            place = match.end()
        self.source = source

    def take(self, *wanted: str) -> str | None:
        """The next token's text if it is one of the wanted words or signs."""
        if self.tokens and self.tokens[0][0] != "const" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def need(self, kind: str) -> Any:
        if not self.tokens or self.tokens[0][0] != kind:
            raise TemplateError(f"{kind} expected in {self.source!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.inverse()
        while self.take("and"):
            node = Node("and", None, (node, self.inverse()))
        return node

    def inverse(self) -> Node:
        return Node("not", None, (self.inverse(),)) if self.take("not") else self.comparison()

    def comparison(self) -> Node:
        node = self.addition()
        while sign := self.take("==", "!="):
            node = Node(sign, None, (node, self.addition()))
        return node

    def addition(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.item()
        while self.take("|"):
            node = Node("filter", self.need("name"), (node,))
        return node

    def item(self) -> Node:
        if self.take("("):
            node = self.either()
            self._close(")")
        elif self.tokens and self.tokens[0][0] == "name":
            node = Node("name", self.need("name"))
        else:
            node = Node("const", self.need("const"))
        while sign := self.take(".", "["):
            if sign == ".":
                node = Node("get", None, (node, Node("const", self.need("name"))))
            else:
                node = Node("get", None, (node, self.either()))
                self._close("]")
        return node

    def _close(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"{sign} expected in {self.source!r}")


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts, place, trim = [], 0, False
    for match in _PART.finditer(source):
        text = source[place:match.start()]
        text = text.lstrip() if trim else text
        parts.append(("text", text.rstrip() if match["before"] else text))
        if match["kind"] != "#":
            parts.append(("tag" if match["kind"] else "value", match["inside"].strip()))
        place, trim = match.end(), bool(match["after"])
    parts.append(("text", source[place:].lstrip() if trim else source[place:]))
    node, end = _block(parts, ())
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return node


def _block(parts: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Node, str]:
    """Parse up to one of the tags ``ends``; returns the block and that tag."""
    nodes = []
    while parts:
        kind, source = parts.pop(0)
        if kind == "text":
            nodes.append(Node("const", source))
            continue
        if kind == "value":
            nodes.append(_Expression(source).whole())
            continue
        word, _, rest = source.partition(" ")
        if word in ends:
            return Node("block", None, tuple(nodes)), source
        if word == "for":
            match = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.S)
            if not match:
                raise TemplateError(f"for needs 'name in list', not {rest!r}")
            body, _ = _block(parts, ("endfor",))
            nodes.append(Node("for", match[1], (_Expression(match[2]).whole(), body)))
        elif word == "if":
            nodes.append(_condition(parts, rest))
        elif word == "generation":
            body, _ = _block(parts, ("endgeneration",))
            nodes.append(Node("generation", None, (body,)))
        else:
            raise TemplateError(f"unexpected {source!r}")
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return Node("block", None, tuple(nodes)), ""


def _condition(parts: list[tuple[str, str]], test: str) -> Node:
    body, end = _block(parts, ("elif", "else", "endif"))
    other = Node("block")
    if end.startswith("elif"):
        other = _condition(parts, end[4:])
    elif end == "else":
        other, _ = _block(parts, ("endif",))
    return Node("if", None, (_Expression(test).whole(), body, other))


def _get(value: Any, key: Any) -> Any:
    if not isinstance(value, Mapping):
        raise TemplateError(f"{key!r} asked of something that is not a mapping")
    return value.get(key)


_OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}
_TREE = {"block", "for", "if", "generation"}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: Node, filters: Mapping[str, Callable] = {}) -> Node:
    """The tree with constant parts evaluated, dead branches dropped and neighbouring texts joined."""
    parts = tuple(fold(p, filters) for p in node.parts)
    node = Node(node.kind, node.value, parts)
    if node.kind == "if" and parts[0].kind == "const":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"no filter {node.value!r}")
    if node.kind == "block":
        flat: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "const" and flat and flat[-1].kind == "const":
                flat[-1] = Node("const", _text(flat[-1].value) + _text(part.value))
            elif part.kind != "const" or _text(part.value):
                flat.append(part)
        return Node("block", None, tuple(flat))
    if parts and node.kind not in _TREE | {"get"} and all(p.kind == "const" for p in parts):
        return Node("const", _evaluator(node, filters)({}))
    return node


def _evaluator(node: Node, filters: Mapping[str, Callable]) -> Callable[[Scope], Any]:
    """A closure that computes an expression."""
    parts = [_evaluator(p, filters) for p in node.parts]
    if node.kind == "const":
        return lambda scope, value=node.value: value
    if node.kind == "name":
        return lambda scope, name=node.value: scope.get(name)
    if node.kind == "get":
        return lambda scope: _get(parts[0](scope), parts[1](scope))
    call = filters[node.value] if node.kind == "filter" else _OPERATIONS[node.kind]
    if len(parts) == 1:
        return lambda scope: call(parts[0](scope))
    if node.kind in ("and", "or"):
        stop = node.kind == "or"
        return lambda scope: a if bool(a := parts[0](scope)) == stop else parts[1](scope)
    return lambda scope: call(parts[0](scope), parts[1](scope))


def _with_last(items: Any) -> Iterator[tuple[Any, bool]]:
    """Each item and whether it is the last, reading one ahead."""
    items = iter(items)
    for now in items:
        for after in items:
            yield now, False
            now = after
        yield now, True


def _renderer(node: Node, filters: Mapping[str, Callable]) -> Render:
    """A closure that yields a part's text."""
    if node.kind == "block":
        bodies = [_renderer(p, filters) for p in node.parts]

        def block(scope: Scope, learned: bool) -> Iterator[Segment]:
            for body in bodies:
                yield from body(scope, learned)
        return block
    if node.kind == "for":
        items, body, name = _evaluator(node.parts[0], filters), _renderer(node.parts[1], filters), node.value

        def loop(scope: Scope, learned: bool) -> Iterator[Segment]:
            for index, (item, last) in enumerate(_with_last(items(scope) or ())):
                state = {"first": not index, "last": last, "index": index + 1}
                yield from body({**scope, name: item, "loop": state}, learned)
                yield None
        return loop
    if node.kind == "if":
        test = _evaluator(node.parts[0], filters)
        yes, no = (_renderer(p, filters) for p in node.parts[1:])
        return lambda scope, learned: (yes if test(scope) else no)(scope, learned)
    if node.kind == "generation":
        inner = _renderer(node.parts[0], filters)
        return lambda scope, learned: inner(scope, True)
    value = _evaluator(node, filters)

    def insert(scope: Scope, learned: bool) -> Iterator[Segment]:
        yield _text(value(scope)), learned
    return insert


def compile_template(source: str, filters: Mapping[str, Callable] = {}) -> Callable[[Scope], Iterator[Segment]]:
    """A function that renders the template for a scope, lazily.

    It yields ``(text, learned)``, and ``None`` after each turn of a loop; lists
    may be iterators, of which it reads one item ahead.
    """
    render = _renderer(fold(parse(source), filters), filters)
    return lambda scope: render(scope, False)
