"""Helpers for building SQL expression strings.

Each ``Column`` operation makes several JVM calls, which adds up to many seconds on a table with
thousands of columns. The equivalent SQL string needs only one call.
"""

import json
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Return SQL for an array of the expressions, or a typed empty array if there are none."""
    elements = ", ".join(expressions)
    return (
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def typed_literal(value: list | dict, data_type: str) -> str:
    """Serialize a nested Python value as a single expression that the optimizer constant-folds."""
    # A quote would end the raw string, and a dollar sign could start a variable substitution.
    escaped_json = json.dumps(value).translate(
        {ord(c): f"\\u{ord(c):04x}" for c in "'$"}
    )
    return f"from_json(r'{escaped_json}', '{data_type}')"


def is_in(text: str, values: Iterable[str]) -> str:
    """Return an ``IN`` predicate over any number of values that supports predicate pushdown."""
    # Hex literals need no escaping, whatever the value contains.
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return f"{text} IN ({literals})" if literals else "false"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expression: str) -> str:
    """Evaluate an expensive expression exactly once per row.

    The optimizer inlines a plain projected expression into every filter and lambda that uses it.
    It never inlines generator output, so the expression is wrapped in a single-row generator.
    """
    return f"explode(array({expression}))"
