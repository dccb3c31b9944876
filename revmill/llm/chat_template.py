"""Chat template compiler: parses source to a syntax tree, folds constants and emits closures.

A template is text with ``{{ expression }}``, ``{# comment #}`` and these statements::

    {% for message in messages %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

A template has exactly one loop, at the top level, so a long conversation can be rendered in parts.
``generation`` marks the text that a model is trained on. A ``-`` inside a tag delimiter strips the
whitespace on that side. Expressions use Python syntax. They can access only the template's
constants, ``MESSAGE_FIELDS``, ``LOOP_FIELDS``, ``OPERATORS`` and ``FUNCTIONS``. Anything else is
rejected at compile time, and nothing is passed to ``eval``.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

MESSAGE_FIELDS = ("role", "content")
LOOP_FIELDS = ("index", "first", "last", "length")
FUNCTIONS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}

TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
LOOP_HEADER_PATTERN = re.compile(r"(\w+)\s+in\s+messages")


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: Any


@dataclass(frozen=True)
class Field:
    """A field of the current message or of the loop."""

    name: str


@dataclass(frozen=True)
class Call:
    """An operator or function with its arguments."""

    function: Callable[..., Any]
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Branch:
    """An ``if`` statement."""

    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class Generation:
    """Statements whose output is under the loss mask."""

    body: Body


Expression = Constant | Field | Call
Body = tuple[Expression | Branch | Generation, ...]
Scope = Mapping[str, Any]


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its generation spans, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class ChatTemplate:
    """A compiled template. ``tree`` holds the folded statements before, in and after the loop."""

    def __init__(self, source: str, constants: Scope | None = None) -> None:
        self.tree = tuple(map(_fold_constants, _parse(source, constants or {})))
        self._opening, self._turn, self._closing = map(_compile_body, self.tree)

    def render(
        self, messages: Sequence[Scope], skipped: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render messages and return the text and its generation spans.

        ``messages`` starts at offset ``skipped`` in a conversation of ``total`` messages.
        Concatenating the rendered parts gives the same text as rendering the whole conversation.
        """
        total = len(messages) if total is None else total
        output = RenderBuffer()
        if not skipped:
            self._opening({}, output)
        for index, message in enumerate(messages, skipped + 1):
            loop = {
                "index": index,
                "first": index == 1,
                "last": index == total,
                "length": total,
            }
            self._turn({**message, **loop}, output)
        if skipped + len(messages) == total:
            self._closing({}, output)
        return "".join(output.pieces), output.spans


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize the source into ``(kind, argument)`` pairs. A statement's kind is its keyword."""
    parts = ["", *TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2], strict=False):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed tag in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "<text>", text.rstrip() if tag[2:3] == "-" else text
        tag_content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "<output>", tag_content
        elif tag.startswith("{%"):
            keyword = re.match(r"\w*", tag_content)[0]
            yield keyword, tag_content.removeprefix(keyword).strip()
    yield "<end>", ""


def _parse(source: str, constants: Scope) -> tuple[Body, Body, Body]:
    tokens = _tokens(source)
    symbols = {name: Constant(value) for name, value in constants.items()}
    prologue, _, header = _parse_body(tokens, symbols, "for")
    if not (loop_match := LOOP_HEADER_PATTERN.fullmatch(header)):
        raise TemplateError(f"a loop must run over messages, not {header!r}")
    fields = {f"{loop_match[1]}.{name}": Field(name) for name in MESSAGE_FIELDS}
    fields |= {f"loop.{name}": Field(name) for name in LOOP_FIELDS}
    loop_body, _, _ = _parse_body(tokens, symbols | fields, "endfor")
    epilogue, _, _ = _parse_body(tokens, symbols, "<end>")
    return prologue, loop_body, epilogue


def _parse_body(
    tokens: Iterator[tuple[str, str]],
    symbols: Mapping[str, Expression],
    *terminators: str,
) -> tuple[Body, str, str]:
    """Parse up to a terminator and return the statements with that token's kind and argument."""
    body = []
    while True:
        kind, argument = next(tokens)
        if kind in terminators:
            return tuple(body), kind, argument
        if kind == "<text>":
            body.append(Constant(argument))
        elif kind == "<output>":
            body.append(_parse_expression(argument, symbols))
        elif kind == "if":
            body.append(_parse_branch(argument, tokens, symbols))
        elif kind == "generation":
            body.append(Generation(_parse_body(tokens, symbols, "endgeneration")[0]))
        else:
            raise TemplateError(
                f"found {kind!r} where {' or '.join(terminators)} was expected"
            )


def _parse_branch(
    test: str, tokens: Iterator[tuple[str, str]], symbols: Mapping[str, Expression]
) -> Branch:
    then, terminator, argument = _parse_body(tokens, symbols, "elif", "else", "endif")
    otherwise: Body = ()
    if terminator == "elif":
        otherwise = (_parse_branch(argument, tokens, symbols),)
    elif terminator == "else":
        otherwise = _parse_body(tokens, symbols, "endif")[0]
    return Branch(_parse_expression(test, symbols), then, otherwise)


def _parse_expression(source: str, symbols: Mapping[str, Expression]) -> Expression:
    def build_call(function: Callable[..., Any], *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(convert, arguments)))

    def convert(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in symbols:
                return symbols[name]
            case ast.Attribute(ast.Name(obj_name), name) | ast.Subscript(
                ast.Name(obj_name), ast.Constant(name)
            ) if (f"{obj_name}.{name}" in symbols):
                return symbols[f"{obj_name}.{name}"]
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                if type(op) in OPERATORS:
                    return build_call(OPERATORS[type(op)], left, right)
            case ast.BoolOp(op, operands):
                combine = all if isinstance(op, ast.And) else any
                return build_call(lambda *values: combine(values), *operands)
            case ast.UnaryOp(ast.Not(), operand):
                return build_call(operator.not_, operand)
            case ast.IfExp(test, then, otherwise):
                return build_call(
                    lambda cond, x, y: x if cond else y, test, then, otherwise
                )
            case ast.List(items) | ast.Tuple(items):
                return build_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return build_call(FUNCTIONS[name], argument)
        raise TemplateError(f"{ast.unparse(node)!r} is not available in a template")

    try:
        return convert(ast.parse(f"({source})" if source else "", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source!r} is not an expression") from error


def _fold_constants(body: Body) -> Body:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded = []
    for statement in (part for original in body for part in _fold_statement(original)):
        if not isinstance(statement, Constant):
            folded.append(statement)
        elif folded and isinstance(folded[-1], Constant):
            folded[-1] = Constant(f"{folded[-1].value}{statement.value}")
        elif statement.value != "":
            folded.append(Constant(str(statement.value)))
    return tuple(folded)


def _fold_statement(statement: Expression | Branch | Generation) -> Body:
    match statement:
        case Generation(body):
            return (Generation(_fold_constants(body)),)
        case Branch(test, then, otherwise):
            if isinstance(test := _fold_expression(test), Constant):
                return _fold_constants(then if test.value else otherwise)
            return (Branch(test, _fold_constants(then), _fold_constants(otherwise)),)
    return (_fold_expression(statement),)


def _fold_expression(expression: Expression) -> Expression:
    if not isinstance(expression, Call):
        return expression
    call = Call(expression.function, tuple(map(_fold_expression, expression.arguments)))
    if not all(isinstance(argument, Constant) for argument in call.arguments):
        return call
    try:
        return Constant(_compile_expression(call)({}))
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"a constant expression fails: {error}") from error


def _compile_expression(expression: Expression) -> Callable[[Scope], Any]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Field(name):
            return operator.itemgetter(name)
    function = expression.function
    arguments = list(map(_compile_expression, expression.arguments))
    return lambda scope: function(*[argument(scope) for argument in arguments])


def _compile_body(body: Body) -> Callable[[Scope, RenderBuffer], None]:
    steps = list(map(_compile_statement, body))

    def render(scope: Scope, output: RenderBuffer) -> None:
        for step in steps:
            step(scope, output)

    return render


def _compile_statement(
    statement: Expression | Branch | Generation,
) -> Callable[[Scope, RenderBuffer], None]:
    if isinstance(statement, Branch):
        condition = _compile_expression(statement.test)
        then = _compile_body(statement.then)
        otherwise = _compile_body(statement.otherwise)
        return lambda scope, output: (then if condition(scope) else otherwise)(
            scope, output
        )

    if isinstance(statement, Generation):
        render_body = _compile_body(statement.body)

        def render_generation(scope: Scope, output: RenderBuffer) -> None:
            start = output.length
            n_prior_spans = len(output.spans)
            render_body(scope, output)
            output.spans[n_prior_spans:] = (
                [(start, output.length)] if output.length > start else []
            )

        return render_generation

    evaluate = _compile_expression(statement)

    def render_expression(scope: Scope, output: RenderBuffer) -> None:
        output.pieces.append(text := str(evaluate(scope)))
        output.length += len(text)

    return render_expression
