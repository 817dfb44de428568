"""Shared utilities for model training and scoring."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

# By default, models are trained on orders placed before this date.
DEFAULT_CUTOFF = date(2026, 9, 1)


def weighted_sum_sql(
    weights: Iterable[float], features: Iterable[str], intercept: float = 0.0
) -> str:
    """Render a fitted linear model as SQL, so scoring is a plain projection without ML vectors."""
    terms = [
        f"{weight:.17e} * double({feature})"
        for weight, feature in zip(weights, features)
        if weight
    ]
    return f"({' + '.join([f'{intercept:.17e}', *terms])})"
