"""Compiler for chat templates written in a small, sandboxed, Jinja-like language.

Templates support ``{{ value }}``, ``{# comment #}``, ``{% if %}``, ``{% elif %}``, ``{% else %}``
and ``{% generation %}``, which marks text included in the training loss. A ``-`` inside a tag
delimiter strips whitespace on that side. Each template has exactly one top-level loop,
``{% for message in messages %}``, whose body may use ``TURN_FIELDS``. The body cannot access other
turns, so any slice of a conversation can be rendered independently.

Expressions support literals, caller-supplied constants, ``+``, ``-``, ``%``, comparisons, ``in``,
``and``, ``or``, ``not``, ``a if test else b`` and the filters ``trim``, ``upper``, ``lower``,
``capitalize`` and ``length``. Anything else fails to compile, and ``eval`` is never called.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

TURN_FIELDS = {
    "message": ("role", "content"),
    "loop": ("index", "index0", "first", "last", "length"),
}

_QUOTED = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
_TAG_OPEN_PATTERN = re.compile(r"\{([{%#])(-?)")
# Keyed by a tag's second character. Matches the body, closing delimiter and whitespace to strip.
_TAG_BODY_PATTERNS = {
    "{": re.compile(rf"""((?:{_QUOTED}|[^"'])*?)(?:-\}}\}}\s*|\}}\}})"""),
    "%": re.compile(rf"""((?:{_QUOTED}|[^"'])*?)(?:-%\}}\s*|%\}})"""),
    "#": re.compile(r"(.*?)(?:-#\}\s*|#\})", re.DOTALL),
}
_BLOCK_ENDS = {"elif", "else", "endif", "endgeneration", "for", "endfor"}
_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    operands: tuple


@dataclass(frozen=True)
class Conditional:
    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order, included in the loss mask if ``is_generated``."""

    parts: tuple
    is_generated: bool = False


@dataclass
class Output:
    """Rendered text and the code point ranges included in the loss mask."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)


Renderer = Callable[[Mapping[str, object], Output], None]


@dataclass(frozen=True)
class CompiledTemplate:
    """Renderers for the sections before, inside and after the message loop."""

    opening: Renderer
    turn: Renderer
    closing: Renderer


def compile_template(source: str, **constants: object) -> CompiledTemplate:
    """Parse a template, apply constant folding with ``constants``, and compile it to closures."""
    return CompiledTemplate(
        *(_compile_renderer(fold(tree)) for tree in parse(source, constants))
    )


def parse(source: str, constants: Mapping[str, object]) -> tuple[Block, Block, Block]:
    """Return the syntax trees for the sections before, inside and after the message loop."""
    tokens = _tokenize(source)
    all_constants = {"true": True, "false": False, "none": None, **constants}
    scope = {name: Constant(value) for name, value in all_constants.items()}
    fields = [
        f"{namespace}.{name}"
        for namespace, members in TURN_FIELDS.items()
        for name in members
    ]
    opening, _, loop_header = _parse_block(tokens, scope, {"for"})
    if loop_header.split() != ["message", "in", "messages"]:
        raise TemplateError("the loop must be 'for message in messages'")
    turn, _, _ = _parse_block(
        tokens, scope | {name: Field(name) for name in fields}, {"endfor"}
    )
    closing, _, _ = _parse_block(tokens, scope, {"<end>"})
    return opening, turn, closing


def fold(node):
    """Fold constant expressions, eliminate dead branches and merge adjacent text."""
    match node:
        case Apply(function, operands):
            operands = tuple(map(fold, operands))
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(function, operands)
            try:
                return Constant(function(*(operand.value for operand in operands)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Block(parts, is_generated):
            merged = []
            for part in map(fold, parts):
                is_plain_block = isinstance(part, Block) and not part.is_generated
                for child in part.parts if is_plain_block else [part]:
                    if (
                        isinstance(child, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        child = Constant(f"{merged.pop().value}{child.value}")
                    merged.append(child)
            return Block(tuple(merged), is_generated)
    return node


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, text) tokens. For statements, the kind is the keyword."""
    pos = 0
    while open_match := _TAG_OPEN_PATTERN.search(source, pos):
        tag_type, strip_marker = open_match.groups()
        text = source[pos : open_match.start()]
        if text := text.rstrip() if strip_marker else text:
            yield "<text>", text
        if not (
            body_match := _TAG_BODY_PATTERNS[tag_type].match(source, open_match.end())
        ):
            raise TemplateError("a tag is not closed")
        if tag_type == "{":
            yield "<value>", body_match[1]
        elif tag_type == "%":
            yield re.match(r"\s*(\w*)(.*)", body_match[1], re.DOTALL).groups()
        pos = body_match.end()
    if source[pos:]:
        yield "<text>", source[pos:]
    yield "<end>", ""


def _parse_block(
    tokens: Iterator, scope: dict, terminators: set[str]
) -> tuple[Block, str, str]:
    """Parse up to a terminator and return the block with the terminator's kind and text."""
    parts = []
    while True:
        kind, text = next(tokens)
        if kind in terminators:
            return Block(tuple(parts)), kind, text
        if kind == "<text>":
            parts.append(Constant(text))
        elif kind == "<value>":
            parts.append(_parse_expression(text, scope))
        elif kind == "if":
            parts.append(_parse_conditional(tokens, scope, text))
        elif kind == "generation":
            parts.append(
                Block(_parse_block(tokens, scope, {"endgeneration"})[0].parts, True)
            )
        elif kind in _BLOCK_ENDS or kind == "<end>":
            raise TemplateError(
                f"expected {' or '.join(sorted(terminators))} but found {kind}"
            )
        else:
            raise TemplateError(f"unknown statement: {kind}{text}")


def _parse_conditional(tokens: Iterator, scope: dict, test: str) -> Conditional:
    then, terminator, text = _parse_block(tokens, scope, {"elif", "else", "endif"})
    if terminator == "elif":
        otherwise = _parse_conditional(tokens, scope, text)
    else:
        otherwise = (
            _parse_block(tokens, scope, {"endif"})[0]
            if terminator == "else"
            else Block(())
        )
    return Conditional(_parse_expression(test, scope), then, otherwise)


def _parse_expression(text: str, scope: dict):
    """Parse an expression with Python's parser, accepting only allowlisted AST nodes."""

    def convert(node: ast.AST):
        match node:
            case ast.Constant(str() | int() | None as value):
                return Constant(value)
            case ast.Name(name) if name in scope:
                return scope[name]
            case ast.Attribute(ast.Name(namespace), name) | ast.Subscript(
                ast.Name(namespace), ast.Constant(name)
            ) if (f"{namespace}.{name}" in scope):
                return scope[f"{namespace}.{name}"]
            case ast.List(items) | ast.Tuple(items):
                return build_apply(lambda *values: values, *items)
            case ast.BinOp(value, ast.MatMult(), ast.Name(name)) if name in _FILTERS:
                return build_apply(_FILTERS[name], value)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_apply(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_apply(_OPERATORS[type(op)], operand)
            case ast.BoolOp(op, [first, *others]):
                first = convert(first)
                rest = convert(ast.BoolOp(op, others) if others[1:] else others[0])
                return Conditional(
                    first, *((rest, first) if type(op) is ast.And else (first, rest))
                )
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
        raise TemplateError(f"not allowed here: {ast.unparse(node)}")

    def build_apply(function: Callable, *operands: ast.AST) -> Apply:
        return Apply(function, tuple(map(convert, operands)))

    # Rewrite | as @ so that filters have higher precedence than addition.
    rewritten = re.sub(rf"({_QUOTED})|\|", lambda m: m[1] or "@", text)
    try:
        return convert(ast.parse(f"({rewritten})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read: {text.strip()}") from error


def _compile_evaluator(node) -> Callable[[Mapping[str, object]], object]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.itemgetter(name)
        case Apply(function, operands):
            evaluators = list(map(_compile_evaluator, operands))
            return lambda turn: function(*[evaluate(turn) for evaluate in evaluators])
    test, then, otherwise = map(
        _compile_evaluator, (node.test, node.then, node.otherwise)
    )
    return lambda turn: then(turn) if test(turn) else otherwise(turn)


def _compile_renderer(node, in_loss_span: bool = False) -> Renderer:
    match node:
        case Block(parts, is_generated):
            renderers = [
                _compile_renderer(part, in_loss_span or is_generated) for part in parts
            ]
            opens_span = is_generated and not in_loss_span

            def render_block(turn, output):
                start = output.length
                for render in renderers:
                    render(turn, output)
                if opens_span:
                    output.loss_spans.append((start, output.length))

            return render_block
        case Conditional(test, then, otherwise):
            predicate = _compile_evaluator(test)
            if_true = _compile_renderer(then, in_loss_span)
            if_false = _compile_renderer(otherwise, in_loss_span)
            return lambda turn, output: (if_true if predicate(turn) else if_false)(
                turn, output
            )
    evaluate = _compile_evaluator(node)

    def render_value(turn, output):
        output.pieces.append(text := str(evaluate(turn)))
        output.length += len(text)

    return render_value
