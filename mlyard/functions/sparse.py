"""Sparse vectors kept as (indices, values) arrays.

Validation, normalisation and dot products with a small dense vector are
plain array expressions, so they run in whole-stage code generation. Only
``sparse_vector`` crosses into Python, to build the ``VectorUDT`` value
that ``pyspark.ml`` estimators need; Spark SQL has no constructor for it.
"""

from __future__ import annotations

import json

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def well_formed(idx: Column | str, val: Column | str, width: int) -> Column:
    """True when the lists pair up and indices ascend strictly within 1..width.

    Empty lists are a valid zero vector. Null lists or null entries are not.
    """
    i, v = _c(idx), _c(val)
    # Whole lists are compared, so an expression given for them runs a few times a row, not once for every entry.
    ascending = F.sort_array(F.array_distinct(i)) == i
    return F.coalesce(
        i.isNotNull()
        & v.isNotNull()
        & (F.size(i) == F.size(v))
        & ~F.exists(i, lambda x: x.isNull())
        & ~F.exists(v, lambda x: x.isNull())
        & ((F.size(i) == 0) | ((F.array_min(i) >= 1) & (F.array_max(i) <= width)))
        & ascending,
        F.lit(False),
    )


def zero_based(idx: Column | str) -> Column:
    return F.transform(_c(idx), lambda x: x - 1)


def l2_norm(val: Column | str) -> Column:
    return F.sqrt(F.aggregate(_c(val), F.lit(0.0), lambda acc, x: acc + x * x))


def max_abs(val: Column | str) -> Column:
    return F.aggregate(_c(val), F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x)))


def scale_by(val: Column | str, norm: Column) -> Column:
    """Divide every value by ``norm``; a zero norm leaves the values unchanged."""
    v = _c(val)
    return F.when(norm > 0, F.transform(v, lambda x: x / norm)).otherwise(v)


def l2_normalize(val: Column | str) -> Column:
    return scale_by(val, l2_norm(val))


def max_normalize(val: Column | str) -> Column:
    return scale_by(val, max_abs(val))


def squared_norm(val: Column | str) -> Column:
    return F.aggregate(_c(val), F.lit(0.0), lambda acc, x: acc + x * x)


def literal_array(values, element_type: str = "double") -> Column:
    """A constant array built from one JSON literal.

    Parsing a constant is folded once by the optimizer, so the plan holds a
    single array value instead of one literal expression per element.
    """
    cast = float if element_type == "double" else int
    return F.from_json(F.lit(json.dumps([cast(v) for v in values])), f"array<{element_type}>")


def dot_dense(indices: Column | str, values: Column | str, dense: list[float]) -> Column:
    """Dot product of a sparse row (0-based indices) with a small dense vector.

    The dense vector becomes a constant in the plan, so its length must be
    bounded (a model centre or mean, never data-sized).
    """
    centre = literal_array(dense)
    pairs = F.arrays_zip(_c(indices).alias("i"), _c(values).alias("v"))
    return F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + p["v"] * F.element_at(centre, p["i"] + 1))


def sparse_vector(size: int):
    """Arrow-batched Python UDF: (0-based indices, values) -> ``SparseVector``."""

    @F.udf(returnType=VectorUDT(), useArrow=True)
    def build(indices, values):
        return SparseVector(size, list(indices), list(values))

    return build

