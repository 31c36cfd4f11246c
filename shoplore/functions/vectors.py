"""Vector operations on short array columns, unrolled so they stay within whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size


def element_sql(vector_col: str, index: int) -> str:
    """Return the SQL expression for one element of an array column, cast to double."""
    return f"double(get({vector_col}, {index}))"


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Compute the dot product of two array columns of length `dim`."""
    return expr(
        " + ".join(
            f"{element_sql(left_col, i)} * {element_sql(right_col, i)}"
            for i in range(dim)
        )
    )


def is_finite(value: Column) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < float("inf")


def is_valid_vector(vector_col: str, dim: int) -> Column:
    """Check whether the array column contains exactly `dim` finite values."""
    return (size(vector_col) == dim) & is_finite(dot(vector_col, vector_col, dim))
