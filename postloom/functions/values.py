"""Column helpers for cleaning values and working with counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row in a ``select`` whose result is later filtered and unpacked.

    Catalyst inlines a projected expression into every filter that it pushes down. Wrapping it in a
    generator prevents that, so an expensive parse is not repeated.
    """
    return F.explode(F.array(expression))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an optionally signed decimal integer. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(sql_type))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)


def poisson_llr(count: str, expected: str) -> Column:
    """Return the one-sided Poisson log-likelihood ratio, or 0 if ``count`` does not exceed ``expected``."""
    return F.expr(
        f"if({count} > {expected}, {count} * ln({count} / {expected}) - {count} + {expected}, 0D)"
    )
