"""Score expressions: bins from inclusive bounds, and vector arithmetic on arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_score(value: Column, bounds: Sequence[float], scores: Sequence[int], otherwise: int) -> Column:
    """First score whose inclusive upper bound holds the value; NULL falls through."""
    expr = None
    for bound, score in zip(bounds, scores):
        cond = value <= F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(otherwise)).cast("int")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    """Euclidean norm of a double array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column, norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """Cosine similarity; a missing, empty or all-zero side gives 0, never NULL or NaN.

    ``norm_a`` and ``norm_b`` are the sides' norms when they were computed once
    per vector beforehand, which leaves one dot product per pair."""
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    undefined = a.isNull() | b.isNull() | (F.size(a) == 0) | (F.size(b) == 0) | ~(na * nb > 0)
    return F.when(undefined, F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(a, b) / (na * nb))))


def one_hot(index: Column, width: Column) -> Column:
    """Array of ``width`` zeros with 1.0 at ``index``; an index at or past the end stays all zeros."""
    return F.transform(F.array_repeat(F.lit(0.0), width),
                       lambda x, i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))
