"""Numeric expressions that safely handle null, non-finite and zero operands.

Functions that take a schema field are applied to hundreds of columns at a time, so each builds its
expression in a single Spark call and skips checks that the data type makes unnecessary.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _finite_sql(field: StructField) -> str:
    value = f"double({quoted(field.name)})"
    if isinstance(field.dataType, FloatType | DoubleType):
        return f"if(abs({value}) < double('inf'), {value}, null)"
    return value


def finite_or_null(field: StructField) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return F.expr(_finite_sql(field))


def finite_or_zero(field: StructField) -> Column:
    """Cast a column to double, replacing null, NaN and infinite values with 0."""
    return F.expr(f"coalesce({_finite_sql(field)}, 0d)")


def rescaled(field: StructField, low: float | None, high: float | None) -> Column:
    """Min-max scale a column so that ``low`` maps to 0 and ``high`` to 1, without clipping.

    Returns 0 for null or non-finite values, and when the range is unknown or has zero width.
    """
    if low is None or low == high:
        return F.lit(0.0)
    scaled_sql = (
        f"({_finite_sql(field)} - double('{low!r}')) / double('{high - low!r}')"
    )
    return F.expr(f"coalesce({scaled_sql}, 0d)")


def as_array(names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for a null operand or a zero denominator."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def row_mean(first: Column, *others: Column) -> Column:
    """Return the row-wise mean of the given columns."""
    return sum(others, first) / (1 + len(others))
