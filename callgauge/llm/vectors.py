"""Helpers for embeddings, as Spark columns and as NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from callgauge.llm.arrays import unpack_list_array, parent_indices, element_positions


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(finite, F.lit(False))


def inner_product(left: Column, right: Column) -> Column:
    """Return the inner product of two equal-length vectors of doubles."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def unit_vector(vector: Column) -> Column:
    """L2-normalize a finite, nonzero vector, rescaling first to avoid overflow and underflow."""

    def divide_by_scalar(values: Column, divisor: Column) -> Column:
        # Referencing the divisor inside the lambda would re-evaluate it for every component.
        return F.zip_with(
            values, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
        )

    doubles = vector.cast("array<double>")
    scaled = divide_by_scalar(
        doubles, F.greatest(F.array_max(doubles), -F.array_min(doubles))
    )
    return divide_by_scalar(scaled, F.sqrt(inner_product(scaled, scaled)))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter vectors."""
    offsets, values = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    width = lengths.max(initial=0)
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[parent_indices(lengths), element_positions(lengths)] = values
    return matrix
