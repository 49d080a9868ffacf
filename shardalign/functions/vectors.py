"""Column expressions over embedding vectors stored as ``ARRAY<FLOAT>``.

All of them are higher-order functions that run inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_vector(dim: int | Column, element_type: DataType = FloatType()) -> Column:
    """An array of ``dim`` zeros of ``element_type``, the filler for a missing slot."""
    n = dim if isinstance(dim, Column) else F.lit(int(dim))
    return F.array_repeat(F.lit(0).cast(element_type), n)


def has_nan(v: Column | str) -> Column:
    """True when any element is NaN."""
    return F.exists(_col(v), lambda x: F.isnan(x))


def count_nan(v: Column | str) -> Column:
    return F.size(F.filter(_col(v), lambda x: F.isnan(x)))


def count_inf(v: Column | str) -> Column:
    return F.size(F.filter(_col(v), lambda x: (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))))


def is_finite_vector(v: Column | str) -> Column:
    """True when no element is NaN or infinite."""
    return F.forall(_col(v), lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def is_zero_vector(v: Column | str) -> Column:
    """True for a non-empty vector whose elements are all 0.0 or -0.0."""
    c = _col(v)
    return (F.size(c) > 0) & F.forall(c, lambda x: x == F.lit(0.0))


def vectors_equal(a: Column | str, b: Column | str) -> Column:
    """Exact element-wise equality: same length, ``0.0 == -0.0``, NaN never equal.

    Spark's own ``=`` on arrays treats NaN as equal to NaN and ``-0.0`` as equal to
    ``0.0``, so the NaN case is excluded explicitly.  Null when either side is null.
    """
    x, y = _col(a), _col(b)
    return (F.size(x) == F.size(y)) & ~has_nan(x) & ~has_nan(y) & F.forall(
        F.arrays_zip(x.alias("l"), y.alias("r")), lambda p: p["l"] == p["r"]
    )


def l2_norm(v: Column | str) -> Column:
    """Square root of the sum of squared elements, computed in double precision."""
    return F.sqrt(F.aggregate(_col(v), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def canonical_vector(v: Column | str) -> Column:
    """The vector with ``-0.0`` turned into ``0.0``, so equal vectors group together."""
    return F.transform(_col(v), lambda x: F.when(x == F.lit(0.0), F.lit(0.0).cast("float")).otherwise(x))
