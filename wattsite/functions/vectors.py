"""Linear algebra on short ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    transform,
    zip_with,
)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def quadratic_form(matrix: Column, vector: Column) -> Column:
    """Compute ``vector' * matrix * vector`` for a matrix stored as an array of rows."""
    return dot(transform(matrix, lambda row: dot(row, vector)), vector)


def dense_vector(entries: Column, width: Column | int) -> Column:
    """Build an array of length ``width`` from sorted ``(position, value)`` structs, filling gaps with null.

    Positions are zero-based. ``entries`` must be a plain column reference, because it is evaluated per element.
    """

    def pad_before(position: Column, index: Column) -> Column:
        prev_position = coalesce(get(entries, index - 1)["position"], lit(-1))
        return array_repeat(lit(None).cast("double"), position - prev_position - 1)

    padded = transform(
        entries,
        lambda entry, i: array_append(pad_before(entry["position"], i), entry["value"]),
    )
    return concat(flatten(padded), pad_before(lit(width), size(entries)))
