"""Helpers for building Spark SQL identifiers, literals and arrays."""

from __future__ import annotations

import math
import numbers
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

LONG_SQL_CHARS = 1_500


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal that round-trips exactly. Strings that may need escaping are hex-encoded."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if re.fullmatch(r"[\w ./-]*", value, re.ASCII)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, numbers.Integral):
        return f"{int(value)}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def string_array(values: Iterable[str | None]) -> str:
    """Build an ``array<string>`` literal, which may be empty."""
    return f"CAST({array(map(literal, values))} AS array<string>)"


def double_array(expressions: Iterable[str]) -> str:
    """Build an ``array<double>`` for a projection that stays fast regardless of expression count or length.

    Whole-stage codegen puts all expressions in one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    Appending a no-op higher-order function excludes the projection from whole-stage codegen, so Spark can split it.
    """
    array_expr = f"CAST({array(expressions)} AS array<double>)"
    return (
        array_expr
        if len(array_expr) < LONG_SQL_CHARS
        else f"concat({array_expr}, filter(array(0D), unused -> false))"
    )


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for infinities and NaN (which Spark sorts highest), and null for null."""
    return f"abs({value}) < double('inf')"


def finite_or(value: str, fill_value: float | None) -> str:
    """Return ``value`` if it is finite, otherwise ``fill_value``."""
    return f"if({is_finite(value)}, {value}, {literal(fill_value)})"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
