"""Fuzzy-logic column expressions: memberships and connectives.

Branches are evaluated in the order written, so a value on a breakpoint takes
the first matching branch. Breakpoints are plain Python floats and therefore
exact doubles in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return F.lit(float(v))


def left_shoulder(x, a: float, b: float) -> Column:
    """1 when x <= a; 0 when x >= b; else (b - x) / (b - a)."""
    x = _col(x)
    return (F.when(x <= _lit(a), _lit(1.0))
            .when(x >= _lit(b), _lit(0.0))
            .otherwise((_lit(b) - x) / (_lit(b) - _lit(a))))


def triangular(x, a: float, b: float, c: float) -> Column:
    """0 outside (a, c); 1 at b; linear ramps in between."""
    x = _col(x)
    return (F.when((x <= _lit(a)) | (x >= _lit(c)), _lit(0.0))
            .when(x == _lit(b), _lit(1.0))
            .when(x < _lit(b), (x - _lit(a)) / (_lit(b) - _lit(a)))
            .otherwise((_lit(c) - x) / (_lit(c) - _lit(b))))


def right_shoulder(x, a: float, b: float) -> Column:
    """0 when x <= a; 1 when x >= b; else (x - a) / (b - a)."""
    x = _col(x)
    return (F.when(x <= _lit(a), _lit(0.0))
            .when(x >= _lit(b), _lit(1.0))
            .otherwise((x - _lit(a)) / (_lit(b) - _lit(a))))


def fuzzy_and(*values) -> Column:
    """Fuzzy conjunction: the minimum of the operands."""
    cols = [_col(v) for v in values]
    if not cols:
        raise ValueError("fuzzy_and needs at least one operand")
    return cols[0] if len(cols) == 1 else F.least(*cols)


def fuzzy_or(*values) -> Column:
    """Fuzzy disjunction: the maximum of the operands."""
    cols = [_col(v) for v in values]
    if not cols:
        raise ValueError("fuzzy_or needs at least one operand")
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def fuzzy_not(value) -> Column:
    """Fuzzy negation: one minus the degree."""
    return _lit(1.0) - _col(value)


MEMBERSHIP_SHAPES = {
    "left_shoulder": left_shoulder,
    "triangular": triangular,
    "right_shoulder": right_shoulder,
}


def membership(shape: str, x, *params: float) -> Column:
    """Membership degree of ``x`` for a named shape and its breakpoints."""
    return MEMBERSHIP_SHAPES[shape](x, *params)
