"""Compile a template's syntax tree into closures, after constant folding."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, pairwise

from celltrail.llm.template_syntax import (
    Apply,
    Assign,
    Body,
    Conditional,
    Constant,
    Generation,
    Loop,
    Name,
    Node,
    Output,
    TemplateError,
    as_text,
    parse,
)

#: Rendered text, and whether it is inside a generation block.
Fragment = tuple[str, bool]
Scope = dict[str, object]

STANDARD_FILTERS = {
    "default": lambda value, fallback="": fallback if value is None else value,
    "length": len,
    "lower": str.lower,
    "replace": str.replace,
    "title": str.title,
    "trim": str.strip,
    "upper": str.upper,
}


class SequenceChunk:
    """A contiguous chunk of a longer sequence, which a template can iterate over lazily, once.

    Items render independently, so chunks can be rendered separately and concatenated. Only output
    that a chunk produces while `is_own_output` is true belongs in the combined result.
    """

    def __init__(self, items: Iterable, start_index: int = 0, has_more: bool = False):
        self._unread = [items]
        self._n_before = start_index
        self._more_follow = has_more
        self.is_own_output = start_index == 0

    def places(self) -> Iterator[tuple[object, Scope]]:
        """Yield each item with its `loop` variable."""
        if not self._unread:
            raise TemplateError("messages can be looped over only once")
        self.is_own_output, sentinel = True, object()
        pairs = pairwise(chain(self._unread.pop(), [sentinel]))
        for index, (item, next_item) in enumerate(pairs, self._n_before):
            is_last = next_item is sentinel and not self._more_follow
            yield item, {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": is_last,
            }
        self.is_own_output = not self._more_follow


def fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    match node:
        case Assign(name) | Loop(name) if name in constants:
            raise TemplateError(f"{name} is a constant")
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            arguments = tuple(
                fold_constants(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Apply(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold_constants(test, constants), Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return Conditional(
                test,
                fold_constants(then, constants),
                fold_constants(otherwise, constants),
            )
        case Output(value):
            return Output(fold_constants(value, constants))
        case Assign(name, value):
            return Assign(name, fold_constants(value, constants))
        case Loop(name, items, body):
            return Loop(
                name, fold_constants(items, constants), fold_constants(body, constants)
            )
        case Generation(body):
            return Generation(fold_constants(body, constants))
        case Body(statements):
            return _merge_adjacent_text(
                fold_constants(stmt, constants) for stmt in statements
            )
    return node


def _merge_adjacent_text(statements: Iterable[Node]) -> Body:
    merged = []
    for stmt in chain(
        *(stmt.steps if isinstance(stmt, Body) else [stmt] for stmt in statements)
    ):
        match merged[-1:], stmt:
            case _, Output(Constant("" | None)):
                pass
            case [Output(Constant(left))], Output(Constant(right)):
                merged[-1] = Output(Constant(as_text(left) + as_text(right)))
            case _:
                merged.append(stmt)
    return Body(tuple(merged))


def _compile_node(node: Node, generated: bool) -> Callable[[Scope], object]:
    """Compile a node to a function from a scope to an expression's value or a statement's fragments."""
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Apply(function, arguments):
            child_fns = [_compile_node(argument, generated) for argument in arguments]
            return lambda scope: function(*[child_fn(scope) for child_fn in child_fns])
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = (
                _compile_node(child, generated) for child in (test, then, otherwise)
            )
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
        case Output(Constant(value)):
            static_fragments = [(as_text(value), generated)]
            return lambda scope: static_fragments
        case Output(value):
            value_fn = _compile_node(value, generated)
            return lambda scope: [(as_text(value_fn(scope)), generated)]
        case Assign(name, value):
            return _compile_assignment(name, _compile_node(value, generated))
        case Loop(name, items, body):
            return _compile_loop(
                name, _compile_node(items, generated), _compile_node(body, generated)
            )
        case Generation(body):
            return _compile_node(body, generated=True)
        case Body(statements):
            child_fns = [_compile_node(stmt, generated) for stmt in statements]
            return lambda scope: chain.from_iterable(
                child_fn(scope) for child_fn in child_fns
            )


def _compile_assignment(name: str, value_fn: Callable) -> Callable:
    def assign(scope: Scope) -> Iterable[Fragment]:
        scope[name] = value_fn(scope)
        return ()

    return assign


def _compile_loop(name: str, items_fn: Callable, body_fn: Callable) -> Callable:
    def render_loop(scope: Scope) -> Iterator[Fragment]:
        iterable = items_fn(scope) or ()
        for item, loop_context in (
            iterable if isinstance(iterable, SequenceChunk) else SequenceChunk(iterable)
        ).places():
            yield from body_fn(scope | {name: item, "loop": loop_context})

    return render_loop


def compile_template(
    source: str,
    constants: Mapping[str, object] | None = None,
    filters: Mapping[str, Callable] | None = None,
) -> Callable[..., Iterator[Fragment]]:
    """Compile a template to a function that takes variables and lazily yields output fragments.

    Undefined variables evaluate to `none`. Assignments in a loop body are scoped to one iteration.
    """
    tree = fold_constants(
        parse(source, {**STANDARD_FILTERS, **(filters or {})}), constants or {}
    )
    render = _compile_node(tree, generated=False)
    return lambda **variables: render(variables)
