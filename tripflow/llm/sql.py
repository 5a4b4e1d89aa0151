"""Helpers for building Spark SQL expressions."""

from __future__ import annotations


def string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def bind_variables(body: str, /, **bindings: str) -> str:
    """Wrap the SQL expression `body` in let-style `bindings`, which may reference earlier ones.

    Each binding is evaluated once. A column from an earlier projection has no such guarantee: the
    optimizer may inline it into a lambda, where it is re-evaluated for every element.
    """
    for name, expression in reversed(bindings.items()):
        body = f"element_at(transform(array({expression}), {name} -> {body}), 1)"
    return body
