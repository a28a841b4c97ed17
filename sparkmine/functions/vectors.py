"""Vector expressions over ``array<double>`` columns.

Dimensions are fixed per job, so distances are written out element by element
instead of with higher-order functions: the result is plain arithmetic that
whole-stage code generation compiles, summed left to right in double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.functions.text import col_of

METRICS = ("sq_euclidean", "euclidean", "manhattan", "cosine")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def valid_vector(features: str | Column, dim: int) -> Column:
    """True when the array is non-null, has exactly ``dim`` elements and all of
    them are non-null and finite."""
    v = col_of(features)
    return (v.isNotNull() & (F.size(v) == dim)
            & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)
                       & (F.abs(x) != F.lit(float("inf")))))


def invalid_reason(features: str | Column, dim: int) -> Column:
    """Why a vector is not valid, or NULL when it is."""
    v = col_of(features)
    return (F.when(v.isNull(), F.lit("null vector"))
            .when(F.size(v) != dim, F.concat(F.lit("expected "), F.lit(str(dim)),
                                             F.lit(" elements, got "), F.size(v).cast("string")))
            .when(F.exists(v, lambda x: x.isNull()), F.lit("null element"))
            .when(F.exists(v, lambda x: F.isnan(x)), F.lit("NaN element"))
            .when(F.exists(v, lambda x: F.abs(x) == F.lit(float("inf"))), F.lit("infinite element")))


def canonical_vector(features: str | Column) -> Column:
    """The vector with -0.0 turned into 0.0, so equal numbers compare equal."""
    return F.transform(col_of(features), lambda x: x + F.lit(0.0))


def _elems(v: str | Column | Sequence[float], dim: int) -> list[Column]:
    if isinstance(v, (list, tuple)):
        return [F.lit(float(x)) for x in v]
    c = col_of(v)
    # get() returns NULL out of bounds instead of raising, which keeps the generated
    # code small; callers validate dimensions beforehand.
    return [F.get(c, F.lit(i)) for i in range(dim)]


def _sum(terms: list[Column]) -> Column:
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    return acc


def sq_euclidean(a, b, dim: int) -> Column:
    """Sum of squared element differences; ``a`` and ``b`` are columns or literal lists."""
    ea, eb = _elems(a, dim), _elems(b, dim)
    return _sum([(x - y) * (x - y) for x, y in zip(ea, eb)])


def manhattan(a, b, dim: int) -> Column:
    ea, eb = _elems(a, dim), _elems(b, dim)
    return _sum([F.abs(x - y) for x, y in zip(ea, eb)])


def dot(a, b, dim: int) -> Column:
    ea, eb = _elems(a, dim), _elems(b, dim)
    return _sum([x * y for x, y in zip(ea, eb)])


def norm(a, dim: int) -> Column:
    return F.sqrt(dot(a, a, dim))


def cosine_distance(a, b, dim: int) -> Column:
    """1 - cos(a, b); NULL when either vector has norm 0."""
    na, nb = norm(a, dim), norm(b, dim)
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(
        F.lit(1.0) - dot(a, b, dim) / (na * nb))


def distance(a, b, dim: int, metric: str = "sq_euclidean") -> Column:
    if metric == "sq_euclidean":
        return sq_euclidean(a, b, dim)
    if metric == "euclidean":
        return F.sqrt(sq_euclidean(a, b, dim))
    if metric == "manhattan":
        return manhattan(a, b, dim)
    if metric == "cosine":
        return cosine_distance(a, b, dim)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
