"""A small chat template language, compiled to Python closures.

Supports the Jinja subset that chat templates use: ``{{ value }}``, ``{# comment #}``, ``{% if %}`` with ``elif``
and ``else``, ``{% for %}`` with ``loop.index0``, ``loop.first`` and ``loop.last``, ``{% set %}``, and a ``-`` at either
end of a tag to strip adjacent whitespace. ``{% generation %}`` marks the text the model is trained to generate.

A template is parsed into an AST and constant-folded, then each remaining node is compiled to a closure. Templates
are sandboxed by construction: ``a.b`` is a key lookup, never attribute access, there are no function calls, and only
the operators and filters listed here are available. If value size, output size or loop iterations exceed a limit
based on the size of the messages, rendering fails before it can exhaust an executor's resources.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from platepick.errors import InvalidArgumentError

# Value size, output size and loop iterations are each capped at a base limit plus an amount per message character.
BASE_RENDER_LIMIT = 1 << 20
RENDER_LIMIT_PER_CHARACTER = 64

# Internal scope keys. They are not valid identifiers, so templates cannot reference them.
_RENDER_LIMIT_KEY = "the allowance"
_PART_MESSAGES_KEY = "the messages to write"


class TemplateError(InvalidArgumentError):
    """Raised when a template is malformed or performs an invalid operation on its values."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    arguments: tuple["Expression", ...]


class Conditional(NamedTuple):
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


class Emit(NamedTuple):
    value: "Expression"


class Set(NamedTuple):
    name: str
    value: "Expression"


class If(NamedTuple):
    test: "Expression"
    then: "Body"
    otherwise: "Body"


class For(NamedTuple):
    name: str
    items: "Expression"
    body: "Body"


class Generation(NamedTuple):
    body: "Body"


Expression = Constant | Name | Apply | Conditional
Statement = Emit | Set | If | For | Generation
Body = list[Statement]
Scope = dict[str, Any]


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _concatenate(first: Any, second: Any) -> str:
    return _as_text(first) + _as_text(second)


def _look_up(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    in_range = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_range else None


# Binary operators, from lowest to highest precedence.
_OPERATORS = [
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, container: item in container,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": _concatenate},
    {"%": lambda number, divisor: operator.index(number) % divisor},
]
_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_LITERALS = {"true": True, "false": False, "none": None}

_STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG = re.compile(
    rf"(?P<text>(?:[^{{]|\{{(?![{{%#]))+)|\{{#.*?#\}}"
    rf"|\{{\{{-?(?P<value>(?:{_STRING}|[^'\"])*?)-?\}}\}}|\{{%-?(?P<block>(?:{_STRING}|[^'\"])*?)-?%\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S")
_END_OF_TAG = "end of tag"


def _tokenize(source: str) -> list[str]:
    """Split a template into a flat token list, converting literal text and ``{{ }}`` to ``emit`` statements."""
    tokens, pos = [], 0
    while pos < len(source):
        if not (tag := _TAG.match(source, pos)):
            raise TemplateError(f"the tag at character {pos} is not closed")
        if (text := tag["text"]) is not None:
            text = (
                text.lstrip()
                if source.endswith(("-}}", "-%}", "-#}"), 0, pos)
                else text
            )
            text = (
                text.rstrip()
                if source.startswith(("{{-", "{%-", "{#-"), tag.end())
                else text
            )
            tokens += ["emit", repr(text), _END_OF_TAG]
        elif tag["value"] is not None:
            tokens += ["emit", *_TOKEN.findall(tag["value"]), _END_OF_TAG]
        elif tag["block"] is not None:
            tokens += [*_TOKEN.findall(tag["block"]), _END_OF_TAG]
        pos = tag.end()
    return tokens


class _Parser:
    """Recursive descent parser for a single template."""

    END = "end of template"

    def __init__(self, source: str):
        self._ahead = [self.END, *reversed(_tokenize(source))]

    def _take(self, *expected: str) -> str | None:
        return self._ahead.pop() if self._ahead[-1] in expected else None

    def _expect(self, *expected: str) -> str:
        if not (token := self._take(*expected)):
            raise TemplateError(
                f"expected {' or '.join(expected)}, found {self._ahead[-1]}"
            )
        return token

    def _name(self) -> str:
        if not self._ahead[-1].isidentifier():
            raise TemplateError(f"expected a name or a value, found {self._ahead[-1]}")
        return self._ahead.pop()

    def body(self, *end_tokens: str) -> Body:
        """Parse statements until one of ``end_tokens`` is reached, without consuming it."""
        statements = []
        while self._ahead[-1] not in end_tokens:
            statements.append(
                self._statement(
                    self._expect("emit", "set", "if", "for", "generation", *end_tokens)
                )
            )
            self._expect(_END_OF_TAG)
        return statements

    def _block(self, *end_tokens: str) -> tuple[Body, str]:
        self._expect(_END_OF_TAG)
        return self.body(*end_tokens), self._expect(*end_tokens)

    def _statement(self, keyword: str) -> Statement:
        if keyword == "emit":
            return Emit(self._expression())
        if keyword == "generation":
            return Generation(self._block("endgeneration")[0])
        if keyword == "if":
            test = self._expression()
            then, end_token = self._block("elif", "else", "endif")
            if end_token == "elif":
                return If(test, then, [self._statement("if")])
            return If(
                test, then, self._block("endif")[0] if end_token == "else" else []
            )
        name = self._name()
        self._expect("=" if keyword == "set" else "in")
        value = self._expression()
        return (
            Set(name, value)
            if keyword == "set"
            else For(name, value, self._block("endfor")[0])
        )

    def _expression(self) -> Expression:
        value = self._either()
        if self._take("if"):
            return Conditional(
                self._either(),
                value,
                self._expression() if self._take("else") else Constant(None),
            )
        return value

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, left, self._either()) if self._take("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), left) if self._take("and") else left

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self._take("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Expression:
        if precedence == len(_OPERATORS):
            return self._suffixed()
        value = self._binary(precedence + 1)
        while symbol := self._take(*_OPERATORS[precedence]):
            value = Apply(
                _OPERATORS[precedence][symbol], (value, self._binary(precedence + 1))
            )
        return value

    def _suffixed(self) -> Expression:
        value = self._atom()
        while symbol := self._take(".", "[", "|"):
            if symbol == "|":
                value = Apply(_FILTERS[self._expect(*_FILTERS)], (value,))
            else:
                value = Apply(
                    _look_up,
                    (
                        value,
                        (
                            Constant(self._name())
                            if symbol == "."
                            else self._enclosed("]")
                        ),
                    ),
                )
        return value

    def _enclosed(self, end_token: str) -> Expression:
        value = self._expression()
        self._expect(end_token)
        return value

    def _atom(self) -> Expression:
        if self._take("("):
            return self._enclosed(")")
        if self._take("-"):
            return Apply(operator.neg, (self._suffixed(),))
        if re.fullmatch(rf"{_STRING}|0|[1-9][0-9]*", self._ahead[-1]):
            return Constant(ast.literal_eval(self._ahead.pop()))
        name = self._name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)


def parse(source: str) -> Body:
    """Parse a template into an AST."""
    try:
        return _Parser(source).body(_Parser.END)
    except (SyntaxError, RecursionError) as error:
        raise TemplateError(
            f"the template has a bad escape or is nested too deeply: {error}"
        ) from error


def _call(function: Callable, arguments: list) -> Any:
    try:
        return function(*arguments)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(str(error)) from error


def _fold_expression(node: Expression, constants: Mapping[str, Any]) -> Expression:
    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(
                    _call(function, [argument.value for argument in arguments])
                )
            return Apply(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_expression(test, constants), Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(
                test,
                _fold_expression(then, constants),
                _fold_expression(otherwise, constants),
            )
    return node


def _fold_statement(node: Statement, constants: Mapping[str, Any]) -> Body:
    match node:
        case Set(name, _) | For(name, _, _) if name in constants:
            raise TemplateError(f"{name} is a constant")
        case Emit(Apply(function, operands)) if function is _concatenate:
            return fold([Emit(operand) for operand in operands], constants)
        case Emit(value) | Set(_, value):
            return [node._replace(value=_fold_expression(value, constants))]
        case If(test, then, otherwise):
            if isinstance(test := _fold_expression(test, constants), Constant):
                return fold(then if test.value else otherwise, constants)
            return [If(test, fold(then, constants), fold(otherwise, constants))]
        case For(name, items, body):
            return [
                For(name, _fold_expression(items, constants), fold(body, constants))
            ]
    return [Generation(fold(node.body, constants))]


def fold(body: Body, constants: Mapping[str, Any]) -> Body:
    """Fold constant expressions using ``constants``, remove dead branches and merge adjacent literal text."""
    folded = []
    for node in (
        result for statement in body for result in _fold_statement(statement, constants)
    ):
        match folded[-1:], node:
            case _, Emit(Constant("" | None)):
                pass
            case [Emit(Constant(first))], Emit(Constant(second)):
                folded[-1] = Emit(Constant(_concatenate(first, second)))
            case _:
                folded.append(node)
    return folded


@dataclass
class _Output:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    loop_turns: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


class _LoopSlice(NamedTuple):
    """A slice of loop ``items``, starting at index ``first`` in a list of length ``total``."""

    items: list
    first: int
    total: int


_Step = Callable[[Scope, _Output], None]


def _check_render_limit(amount: int, scope: Scope) -> None:
    if amount > scope[_RENDER_LIMIT_KEY]:
        raise TemplateError(
            f"the template needs over {scope[_RENDER_LIMIT_KEY]} characters or turns of loops"
        )


def _check_value_size(value: Any, scope: Scope) -> Any:
    if isinstance(value, str | list):
        _check_render_limit(len(value), scope)
    return value


def _compile_expression(
    node: Expression, bound_names: set[str]
) -> Callable[[Scope], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            if name not in bound_names:
                raise TemplateError(f"{name} is not defined")
            return lambda scope: scope.get(name)
        case Apply(function, arguments):
            arguments = [
                _compile_expression(argument, bound_names) for argument in arguments
            ]
            return lambda scope: _check_value_size(
                _call(function, [argument(scope) for argument in arguments]), scope
            )
    test, then, otherwise = (_compile_expression(child, bound_names) for child in node)
    return lambda scope: then(scope) if test(scope) else otherwise(scope)


def _compile_emit(value: Callable[[Scope], Any]) -> _Step:
    def emit(scope: Scope, output: _Output) -> None:
        output.parts.append(text := _as_text(value(scope)))
        output.length += len(text)
        _check_render_limit(output.length, scope)

    return emit


def _compile_loop(name: str, items: Callable[[Scope], Any], body: _Step) -> _Step:
    def run_loop(scope: Scope, output: _Output) -> None:
        if isinstance(value := items(scope), _LoopSlice):
            loop_items, start_index, total = value
        else:
            loop_items = _call(list, [value or []])
            start_index, total = 0, len(loop_items)
        output.loop_turns += len(loop_items)
        _check_render_limit(output.loop_turns, scope)
        for index, item in enumerate(loop_items, start_index):
            loop_vars = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == total - 1,
            }
            body({**scope, name: item, "loop": loop_vars}, output)

    return run_loop


def _compile_generation(body: _Step) -> _Step:
    def record_generation_span(scope: Scope, output: _Output) -> None:
        start = output.length
        first_inner_span = len(output.generated)
        body(scope, output)
        output.generated[first_inner_span:] = [(start, output.length)]

    return record_generation_span


def _compile_statement(node: Statement, bound_names: set[str]) -> _Step:
    match node:
        case Emit(value):
            return _compile_emit(_compile_expression(value, bound_names))
        case Set(name, value):
            value = _compile_expression(value, bound_names)
            bound_names.add(name)
            return lambda scope, output: scope.update({name: value(scope)})
        case If(test, then, otherwise):
            test = _compile_expression(test, bound_names)
            branches = [_compile_body(body, bound_names) for body in (then, otherwise)]
            return lambda scope, output: branches[not test(scope)](scope, output)
        case For(name, items, body):
            return _compile_loop(
                name,
                _compile_expression(items, bound_names),
                _compile_body(body, bound_names | {name, "loop"}),
            )
    return _compile_generation(_compile_body(node.body, bound_names))


def _compile_body(body: Body, bound_names: set[str]) -> _Step:
    steps = [_compile_statement(node, bound_names) for node in body]

    def run_steps(scope: Scope, output: _Output) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else run_steps


def _split_at_message_loop(body: Body) -> tuple[Body, Body, Body]:
    """Split ``body`` into (before, loop, after) at the first top-level loop over ``messages``."""
    for index, node in enumerate(body):
        if (
            isinstance(node, For)
            and isinstance(node.items, Name)
            and node.items.name == "messages"
        ):
            return body[:index], [node], body[index + 1 :]
    return body, [], []


def _iter_message_indices(node: Any) -> Iterator[int | None]:
    """Yield each constant index into ``messages``, and None for any other use except taking its length."""
    match node:
        case Constant():
            pass
        case Apply(function, (Name("messages"), Constant(int(index)))) if (
            function is _look_up
        ):
            yield int(index)
        case Apply(function, (Name("messages"),)) if function is len:
            pass
        case Name("messages") | Set("messages", _) | For("messages", _, _):
            yield None
        case list() | tuple():
            for child in node:
                yield from _iter_message_indices(child)


def get_required_message_indices(
    source: str, constants: Mapping[str, Any]
) -> list[int] | None:
    """Return the message indices every ``ConversationPart`` needs, as in ``messages[0]`` or ``messages[-1]``.

    Return None if the template needs the whole conversation at once, either because it is not built around a single
    loop over the messages or because it computes message indices at render time.
    """
    before, loop, after = _split_at_message_loop(fold(parse(source), constants))
    indices = set(
        _iter_message_indices(
            [before, [node._replace(items=Constant(None)) for node in loop], after]
        )
    )
    return sorted(indices) if loop and None not in indices else None


class ConversationPart(NamedTuple):
    """Context for rendering one part of a conversation.

    ``first`` is the index of the part's first message, ``total`` is the conversation's message count, and ``at`` maps
    the indices from ``get_required_message_indices`` to their messages.
    """

    first: int
    total: int
    at: Mapping[int, dict[str, str]]


class _SparseMessages(dict):
    """Proxy for a conversation that reports its full length but holds only the messages at selected indices."""

    def __init__(self, part: ConversationPart):
        super().__init__(part.at)
        self._total = part.total

    def __len__(self) -> int:
        return self._total


Renderer = Callable[..., tuple[str, list[tuple[int, int]]]]


def compile_template(source: str, constants: Mapping[str, Any]) -> Renderer:
    """Compile a function that renders ``messages`` to text and (start, end) generation spans in code points.

    If ``get_required_message_indices`` is not None for the template, a conversation can be rendered one ``part`` at a
    time. Concatenating the rendered parts gives the same text as rendering the whole conversation.
    """
    before, loop, after = _split_at_message_loop(fold(parse(source), constants))
    loop, bound_names = [
        node._replace(items=Name(_PART_MESSAGES_KEY)) for node in loop
    ], {"messages", _PART_MESSAGES_KEY}
    render_header, render_loop, render_footer = (
        _compile_body(body, bound_names) for body in (before, loop, after)
    )

    def render(
        messages: list[dict[str, str]], part: ConversationPart | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        start_index, total, required_messages = part or (0, len(messages), {})
        input_messages = [*messages, *required_messages.values()]
        num_chars = sum(
            len(key) + len(_as_text(value))
            for message in input_messages
            for key, value in message.items()
        )
        output = _Output()
        scope = {
            _RENDER_LIMIT_KEY: BASE_RENDER_LIMIT
            + RENDER_LIMIT_PER_CHARACTER * num_chars
        }
        scope["messages"] = _SparseMessages(part) if part else messages
        scope[_PART_MESSAGES_KEY] = _LoopSlice(messages, start_index, total)
        # Later parts need the variables the header sets, but discard its output.
        render_header(scope, output if start_index == 0 else _Output())
        render_loop(scope, output)
        if start_index + len(messages) == total:
            render_footer(scope, output)
        return "".join(output.parts), output.generated

    return render
