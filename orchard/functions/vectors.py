"""Dense-vector arithmetic on ``array<float|double>`` columns.

Vectors stay plain arrays so that Parquet, joins and SQL see ordinary columns;
the arithmetic is written with higher-order array functions, which execute in
the JVM without a Python round trip. Everything is computed in double
precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double(vec: Column | str) -> Column:
    """The vector with every entry widened to double."""
    return _c(vec).cast("array<double>")


def is_usable(vec: Column | str) -> Column:
    """True when the vector is present and holds no null or NaN entry."""
    v = _c(vec)
    return v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x))


def dot(a: Column | str, b: Column | str) -> Column:
    """Sum of a[i] * b[i]. Callers ensure equal lengths."""
    products = F.zip_with(as_double(a), as_double(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sq_norm(a: Column | str) -> Column:
    return F.aggregate(as_double(a), F.lit(0.0), lambda acc, x: acc + x * x)


def norm(a: Column | str) -> Column:
    return F.sqrt(sq_norm(a))


def sq_dist(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance, sum of (a[i] - b[i])^2, no square root."""
    diffs = F.zip_with(as_double(a), as_double(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def cosine(a_dot_b: Column, norm_a: Column, norm_b: Column) -> Column:
    """a.b / (|a| |b|), null when either norm is zero."""
    denom = norm_a * norm_b
    return F.when(denom != 0, a_dot_b / denom)


def scale(vec: Column | str, factor: Column) -> Column:
    """Every entry times ``factor``, which is computed once for the vector: inside a lambda it would be for each entry."""
    return F.zip_with(as_double(vec), F.array_repeat(factor, F.size(_c(vec))), lambda x, f: x * f)


def to_ml_vector(vec: Column | str) -> Column:
    """An array column as an ``pyspark.ml`` dense vector, for estimators."""
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(_c(vec))


def from_ml_vector(vec: Column | str) -> Column:
    """An ``pyspark.ml`` vector column as ``array<double>``."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(_c(vec))
