"""Vector arithmetic on ``array<float>`` factor columns, kept in the JVM.

Dot products and norms are higher-order array expressions, so they run inside
whole-stage code generation instead of a Python function per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """a·b in double precision."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(dot(a, a))


def cosine(a: Column | str, b: Column | str) -> Column:
    """a·b / (|a| |b|); null when either vector is null or has zero length."""
    denominator = norm(a) * norm(b)
    return F.when(denominator > 0, dot(a, b) / denominator)
